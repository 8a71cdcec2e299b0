"""Idempotent writes to plain Parquet tables, so a batch can fail at any point and be replayed."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from equipoise.operators.common.frames import union_by_name
from equipoise.sources.files import glob, overwrite_writer
from equipoise.sources.partitioned_table import PartitionedTable
from equipoise.sources.scratch import materialize, short_lived_scratch

MergeFn = Callable[[DataFrame], DataFrame]


@contextmanager
def staged(rows: DataFrame, table: PartitionedTable) -> Iterator[DataFrame]:
    """Materialize ``rows`` in the Spark session of ``table`` for the duration of the block."""
    with short_lived_scratch():
        yield materialize(rows, "batch", spark=table.spark)


def deduplicate_across_batches(
    rows: DataFrame, batch_id: int, log_table: PartitionedTable, keys: Sequence[str]
) -> DataFrame:
    """Return the distinct rows whose keys did not appear in an earlier batch.

    They are written to ``log_table``, which is partitioned by time period and then by ``batch_id``.
    Duplicates are exact copies and so share a period, which means only the keys in this batch's
    periods are read. A replayed batch overwrites its own rows.
    """
    periods = log_table.partitions_of(rows)
    seen_keys = log_table.read(periods).filter(col("batch_id") < batch_id).select(*keys)
    new_rows = rows.distinct().join(seen_keys, list(keys), "left_anti")
    log_table.overwrite_partitions(new_rows.withColumn("batch_id", lit(batch_id)))
    return log_table.read([(*period, batch_id) for period in periods]).drop("batch_id")


def upsert(
    rows: DataFrame, batch_id: int, table: PartitionedTable, merge: MergeFn
) -> list[tuple]:
    """Combine existing and new ``rows`` with ``merge`` and overwrite the affected partitions.

    Spark deletes a partition before replacing it, so the merged rows first go to a write-ahead
    journal. A replayed batch restores the table from the journal instead of merging again, so
    non-idempotent merges such as sums are safe. Returns the affected partitions.
    """
    partitions = table.partitions_of(rows)
    if partitions and not restore_from_journal(table, batch_id):
        merged = merge(union_by_name(table.read(partitions), rows)).select(
            *table.columns
        )
        journal_writer = overwrite_writer(merged.withColumn("batch_id", lit(batch_id)))
        journal_writer.parquet(_journal_path(table), partitionBy="batch_id")
        restore_from_journal(table, batch_id)
    return partitions


def restore_from_journal(table: PartitionedTable, batch_id: int) -> bool:
    """Apply the batch's committed :func:`upsert` journal entry, and return whether one exists."""
    spark = table.spark
    entry_path = f"{_journal_path(table)}/batch_id={batch_id}"
    is_committed = bool(
        glob(spark, entry_path) and glob(spark, f"{_journal_path(table)}/_SUCCESS")
    )
    if is_committed:
        table.overwrite_partitions(spark.read.schema(table.schema).parquet(entry_path))
    return is_committed


def _journal_path(table: PartitionedTable) -> str:
    return f"{table.path}_journal"

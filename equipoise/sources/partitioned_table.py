"""Plain partitioned Parquet tables that support partition-level merges."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from equipoise.sources.files import glob, partition_value, read_partitions


def ticker_bucket(num_buckets: int) -> Column:
    """Return the hash bucket of each row's ``ticker``."""
    return pmod(F.hash("ticker"), lit(num_buckets))


class PartitionedTable:
    """A partitioned table that reads as empty until its first write creates it.

    Partition columns must hold periods or bucket numbers, so that a batch affects a bounded
    number of partitions. A merge reads and rewrites only those partitions.

    Rows are rebalanced by the partition columns to avoid small files. Set ``grouped`` to skip
    this shuffle when the input is already clustered so that each task writes few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *partition_by: str,
        grouped: bool = False,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.partition_by = partition_by
        self.grouped = grouped
        self.columns = StructType.fromDDL(schema).names

    def stored_partitions(self) -> set[str]:
        """Return the stored values of the first partition column, as strings."""
        return set(map(partition_value, self._folders(["*"])))

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions.

        Each partition is a value of the first partition column, or a tuple of values for the
        leading partition columns.
        """
        folders = (
            self._folders(["*"]) if partitions is None else self._folders_of(partitions)
        )
        return read_partitions(self.spark, self.path, folders, self.schema).select(
            *self.columns
        )

    def partitions_of(self, df: DataFrame) -> list[tuple]:
        """Return the distinct value tuples of the partition columns present in ``df``."""
        partition_cols = [
            column for column in self.partition_by if column in df.columns
        ]
        return list(map(tuple, df.select(*partition_cols).distinct().collect()))

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``."""
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self.path)

    def append(self, df: DataFrame) -> None:
        """Append ``df`` to the table."""
        self._writer(df).mode("append").parquet(self.path)

    def append_new(self, df: DataFrame, keys: Sequence[str]) -> list[tuple]:
        """Append the rows whose keys are not stored yet, and return the partitions of ``df``.

        Keys must be unique in ``df``, and a key must always map to the same partition.
        ``df`` is evaluated twice.
        """
        affected_partitions = self.partitions_of(df)
        if affected_partitions:
            self.append(
                df.join(self.read(affected_partitions), list(keys), "left_anti")
            )
        return affected_partitions

    def _folders(self, patterns: Sequence[str]) -> list[str]:
        segments = [
            f"{column}={pattern}"
            for column, pattern in zip(self.partition_by, patterns)
        ]
        return glob(self.spark, "/".join([self.path, *segments]))

    def _folders_of(self, partitions: Iterable) -> list[str]:
        requested = {
            tuple(map(str, p if isinstance(p, tuple) else [p])) for p in partitions
        }
        patterns = ["{" + ",".join(set(values)) + "}" for values in zip(*requested)]
        return [
            folder
            for folder in (self._folders(patterns) if requested else [])
            if tuple(map(partition_value, folder.split("/")[-len(patterns) :]))
            in requested
        ]

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        df = df.select(*self.columns)
        clustered_df = df if self.grouped else df.hint("rebalance", *self.partition_by)
        return clustered_df.write.partitionBy(*self.partition_by)

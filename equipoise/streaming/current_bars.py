"""Maintain the latest price bars from a polled feed that includes duplicates and corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from equipoise.calendars import Calendar
from equipoise.operators.common.skew import estimate_num_partitions
from equipoise.operators.market.bars import (
    BAR_KEY,
    get_latest_bars,
    replace_nan_with_null,
)
from equipoise.sources.files import read_json_metadata, write_json_metadata
from equipoise.sources.partitioned_table import PartitionedTable
from equipoise.sources.schemas import LANDED_SCHEMAS
from equipoise.streaming.base import StreamJob
from equipoise.streaming.sinks import upsert


class CurrentBars(StreamJob):
    """Upserts by date and ticker, keeping the latest fetch so that rows may arrive out of order.

    Each batch is written as a delta that :meth:`bars` merges on read. Every ``merge_every``
    batches, the deltas are merged into the base table's date partitions and their slots are
    reused. Merged deltas are skipped until overwritten, although rereading them would be harmless.
    """

    source = "price_bars"
    arrival_order = "fetched_at"

    def __init__(self, spark: SparkSession, output_dir: str, merge_every: int = 30):
        schema = LANDED_SCHEMAS[self.source]
        delta_schema = f"{schema}, batch_id bigint, slot int"
        self.table = PartitionedTable(
            spark, f"{output_dir}/current_bars", schema, "trade_date", grouped=True
        )
        self.deltas = PartitionedTable(
            spark, f"{output_dir}/bar_deltas", delta_schema, "slot", grouped=True
        )
        self.merge_every = merge_every
        self._progress = f"{self.deltas.path}/_progress.json"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return replace_nan_with_null(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        slot = batch_id - self._first_unmerged_batch()
        if slot < 0:
            return
        metadata_cols = {"batch_id": lit(batch_id).cast("bigint"), "slot": lit(slot)}
        self.deltas.overwrite_partitions(
            get_latest_bars(batch_df).withColumns(metadata_cols)
        )
        if slot + 1 >= self.merge_every:
            upsert(
                self._unmerged(),
                batch_id,
                self.table,
                _deduplicate_and_partition_by_date,
            )
            write_json_metadata(
                self.table.spark, self._progress, {"first_unmerged_batch": batch_id + 1}
            )

    def bars(self) -> DataFrame:
        """Return the latest version of each bar, shuffling only dates with unmerged deltas."""
        deltas_df = self._unmerged()
        base_df = self.table.read()
        has_delta = Calendar.of(deltas_df, "trade_date").covers("trade_date")
        updated_df = get_latest_bars(base_df.filter(has_delta).unionByName(deltas_df))
        return base_df.filter(~has_delta).unionByName(updated_df)

    def _first_unmerged_batch(self) -> int:
        return read_json_metadata(self.table.spark, self._progress).get(
            "first_unmerged_batch", 0
        )

    def _unmerged(self) -> DataFrame:
        """Return the deltas written since the last merge, plus any with a null ``batch_id``."""
        is_pending = isnull("batch_id") | (
            col("batch_id") >= self._first_unmerged_batch()
        )
        return self.deltas.read().filter(is_pending).drop("batch_id", "slot")


def _deduplicate_and_partition_by_date(bars: DataFrame) -> DataFrame:
    """Keep the latest version of each bar and cluster the result by date in a single shuffle."""
    num_partitions = estimate_num_partitions(bars.sparkSession, bars.count())
    return get_latest_bars(bars.repartitionByRange(num_partitions, *BAR_KEY))

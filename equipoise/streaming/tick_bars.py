"""Five-minute bars from the live trade feed."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from equipoise.functions.dates import format_hour_partition
from equipoise.operators.market import trades
from equipoise.sources.outputs import run_concurrently
from equipoise.sources.partitioned_table import PartitionedTable
from equipoise.sources.schemas import LANDED_SCHEMAS
from equipoise.streaming.base import StreamJob
from equipoise.streaming.sinks import deduplicate_across_batches, upsert

ARRIVALS_SCHEMA = (
    f"{LANDED_SCHEMAS['trade_ticks']}, received_hour string, batch_id bigint"
)
BARS_SCHEMA = (
    "ticker string, window_start timestamp_ntz, open double, high double, low double,"
    f" close double, volume bigint, vwap double, trades bigint, first_trade {trades.TRADE_TYPE},"
    f" last_trade {trades.TRADE_TYPE}, turnover double, hour string"
)
QUARANTINE_SCHEMA = f"{LANDED_SCHEMAS['trade_ticks']}, problem string, batch_id bigint"


class TickBarAggregator(StreamJob):
    """Aggregates valid trades into bars, and quarantines late and invalid ones.

    Lateness depends only on a trade's own two timestamps, so batch boundaries and file order do
    not affect the result. Open windows are also published, and updated as trades arrive.
    """

    source = "trade_ticks"
    arrival_order = "received_at"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        width: str = "5 minutes",
        max_delay: timedelta = timedelta(minutes=10),
    ):
        self.arrivals = PartitionedTable(
            spark, f"{out_dir}/bar_trades", ARRIVALS_SCHEMA, "received_hour", "batch_id"
        )
        self.table = PartitionedTable(
            spark, f"{out_dir}/tick_bars", BARS_SCHEMA, "hour"
        )
        self.quarantine = PartitionedTable(
            spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA, "batch_id"
        )
        self.width = width
        self.max_delay = max_delay

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.withColumn(
            "received_hour", format_hour_partition(col("received_at"))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_trades = deduplicate_across_batches(
            batch, batch_id, self.arrivals, ["trade_id"]
        )
        ticks = trades.validate_trades(new_trades, self.max_delay)
        is_valid = col("problem").isNull()
        rejected = ticks.filter(~is_valid).withColumn("batch_id", lit(batch_id))
        partial_bars = _with_hour(
            trades.aggregate_partial_bars(ticks.filter(is_valid), self.width)
        )
        run_concurrently(
            self.table.spark,
            partial(self.quarantine.overwrite_partitions, rejected),
            partial(upsert, partial_bars, batch_id, self.table, _build_hourly_bars),
        )

    def bars(self) -> DataFrame:
        """Return all stored bars, without the internal columns used for incremental merges."""
        return self.table.read().drop("first_trade", "last_trade", "turnover", "hour")


def _with_hour(df: DataFrame) -> DataFrame:
    """Derive the ``hour`` partition from ``window_start``; a live batch spans one or two hours."""
    return df.withColumn("hour", format_hour_partition(col("window_start")))


def _build_hourly_bars(parts: DataFrame) -> DataFrame:
    return _with_hour(trades.merge_partial_bars(parts))

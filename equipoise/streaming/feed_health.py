"""Windowed volume, latency and data quality metrics for the live trade feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from equipoise.operators.market.trades import validate_trades
from equipoise.sources.partitioned_table import PartitionedTable
from equipoise.streaming.base import StreamJob
from equipoise.streaming.sinks import upsert

HEALTH_SCHEMA = (
    "window_start timestamp_ntz, received bigint, late bigint, faulty bigint,"
    " max_delay_seconds double, date date"
)


class FeedHealth(StreamJob):
    """Counts received, late and invalid rows per tumbling window, including duplicates.

    Each batch's counts are added to the stored totals, regardless of the window's age.
    """

    source = "trade_ticks"
    arrival_order = "received_at"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        width: str = "5 minutes",
        max_delay: timedelta = timedelta(minutes=10),
    ):
        self.windows = PartitionedTable(
            spark, f"{output_dir}/feed_health", HEALTH_SCHEMA, "date"
        )
        self.width = width
        self.max_delay = max_delay

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        delay = (
            (col("received_at") - col("traded_at"))
            .cast("decimal(20, 6)")
            .cast("double")
        )
        batch_metrics = (
            validate_trades(batch_df, self.max_delay)
            .withColumn("window_start", window("received_at", self.width)["start"])
            .groupBy("window_start", col("window_start").cast("date").alias("date"))
            .agg(
                count("*").alias("received"),
                count_if(col("problem") == "late").alias("late"),
                count_if(col("problem") != "late").alias("faulty"),
                F.max(delay).alias("max_delay_seconds"),
            )
        )
        upsert(batch_metrics, batch_id, self.windows, _merge_window_metrics)


def _merge_window_metrics(parts: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in ("received", "late", "faulty")]
    max_delay = F.max("max_delay_seconds").alias("max_delay_seconds")
    return parts.groupBy("window_start", "date").agg(*sums, max_delay)

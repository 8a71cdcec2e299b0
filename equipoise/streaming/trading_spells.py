"""Sessionization of the live trade feed."""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from equipoise.functions.dates import format_hour_partition
from equipoise.operators.market.trades import aggregate_partial_spells, whole_spells
from equipoise.sources.partitioned_table import PartitionedTable, ticker_bucket
from equipoise.streaming.base import StreamJob
from equipoise.streaming.sinks import deduplicate_across_batches, upsert

ARRIVALS_SCHEMA = (
    "trade_id bigint, ticker string, traded_at timestamp_ntz, quantity bigint,"
    " received_hour string, batch_id bigint"
)
TRADE_SESSIONS_SCHEMA = (
    "ticker string, first_trade_at timestamp_ntz, last_trade_at timestamp_ntz, trades bigint,"
    " volume bigint, trade_date date, bucket int"
)


class TradeSessionizer(StreamJob):
    """Splits each ticker's trades into sessions at gaps longer than ``max_pause``.

    New trades are merged into the stored sessions for their date and ticker hash bucket, where a
    late trade may merge two sessions. ``buckets`` must not change for an existing output directory.
    """

    source = "trade_ticks"
    arrival_order = "received_at"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        max_pause: timedelta = timedelta(minutes=15),
        buckets: int = 4,
    ):
        self.arrivals = PartitionedTable(
            spark,
            f"{out_dir}/spell_trades",
            ARRIVALS_SCHEMA,
            "received_hour",
            "batch_id",
        )
        self.table = PartitionedTable(
            spark, f"{out_dir}/spells", TRADE_SESSIONS_SCHEMA, "trade_date", "bucket"
        )
        self.max_pause = max_pause
        self.buckets = buckets

    def prepare(self, stream: DataFrame) -> DataFrame:
        received_hour = format_hour_partition(col("received_at")).alias("received_hour")
        return stream.select(
            "trade_id", "ticker", "traded_at", "quantity", received_hour
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_trades = deduplicate_across_batches(
            batch, batch_id, self.arrivals, ["trade_id"]
        )
        partial_sessions = aggregate_partial_spells(
            new_trades, self.max_pause
        ).withColumn("bucket", ticker_bucket(self.buckets))
        keys = ["ticker", *self.table.partition_by]
        merge_sessions = partial(whole_spells, keys=keys, max_pause=self.max_pause)
        upsert(partial_sessions, batch_id, self.table, merge_sessions)

    def spells(self) -> DataFrame:
        """Return all stored sessions, merging those that span midnight."""
        return whole_spells(self.table.read(), ["ticker"], self.max_pause)

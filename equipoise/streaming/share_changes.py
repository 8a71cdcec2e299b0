"""Detect large changes in share counts as lookups arrive."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from equipoise.functions.dates import truncate_to_month
from equipoise.operators.market import shares
from equipoise.sources.partitioned_table import PartitionedTable, ticker_bucket
from equipoise.sources.scratch import materialize, short_lived_scratch
from equipoise.streaming.base import StreamJob
from equipoise.streaming.sinks import (
    deduplicate_across_batches,
    restore_from_journal,
    upsert,
)

log = logging.getLogger(__name__)

COUNTS_SCHEMA = "ticker string, shares_outstanding double, fetched_at timestamp_ntz"
SIGNALS_SCHEMA = (
    "ticker string, fetched_at timestamp_ntz, previous_shares double, shares_outstanding double,"
    " month date"
)


class ShareChanges(StreamJob):
    """Compares each valid lookup with the previous one for the same ticker.

    Signals cannot be retracted, so a lookup that arrives after a newer one for its ticker has been
    processed goes to ``late_lookups`` instead. The latest counts are stored in a table with hash
    ``buckets`` rather than in per-key stream state, which would route a hot ticker to a single task.
    """

    source = "share_payloads"
    arrival_order = "fetched_at"

    def __init__(self, spark: SparkSession, out_dir: str, buckets: int = 4):
        def make_table(name: str, schema: str, *partition_by: str) -> PartitionedTable:
            return PartitionedTable(spark, f"{out_dir}/{name}", schema, *partition_by)

        lookup_schema = f"{COUNTS_SCHEMA}, month date"
        self.arrivals = make_table(
            "good_lookups", f"{lookup_schema}, batch_id bigint", "month", "batch_id"
        )
        self.late_lookups = make_table("late_lookups", lookup_schema, "month")
        self.last_counts = make_table(
            "last_counts", f"{COUNTS_SCHEMA}, bucket int", "bucket"
        )
        self.signals = make_table("share_changes", SIGNALS_SCHEMA, "month")
        self.buckets = buckets

    def prepare(self, stream: DataFrame) -> DataFrame:
        return _with_month(
            shares.filter_valid_lookups(shares.parse_share_lookups(stream))
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        # The counts are written last, so a journal entry means the batch's other writes finished.
        if restore_from_journal(self.last_counts, batch_id):
            return
        new_lookups = deduplicate_across_batches(
            batch, batch_id, self.arrivals, shares.LOOKUP_KEY
        )
        lookups = new_lookups.withColumn("bucket", ticker_bucket(self.buckets))
        stored_counts = self.last_counts.read(self.last_counts.partitions_of(lookups))
        if self.late_lookups.append_new(
            shares.find_out_of_order_lookups(lookups, stored_counts), shares.LOOKUP_KEY
        ):
            log.warning("lookups landed out of order; see %s", self.late_lookups.path)
        with short_lived_scratch():
            signals = _with_month(
                shares.find_large_share_changes(stored_counts, lookups)
            )
            self.signals.append_new(materialize(signals, "signals"), shares.LOOKUP_KEY)
        upsert(lookups, batch_id, self.last_counts, shares.latest_lookups)


def _with_month(lookups: DataFrame) -> DataFrame:
    return lookups.withColumn("month", truncate_to_month(col("fetched_at")))

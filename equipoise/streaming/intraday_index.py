"""Compute intraday index levels from the live trade feed."""

from itertools import product

from pyspark.sql import DataFrame

from equipoise.calendars import Calendar
from equipoise.operators.index.intraday import (
    MARKS_PER_DAY,
    last_trades,
    compute_intraday_levels,
    with_mark_number,
)
from equipoise.operators.market.trades import TRADE_TYPE
from equipoise.scope import DEFAULT_RULES, IndexRules
from equipoise.sources.partitioned_table import PartitionedTable
from equipoise.sources.store import IndexStore
from equipoise.streaming.base import StreamJob
from equipoise.streaming.sinks import upsert

LAST_TRADES_SCHEMA = (
    f"ticker string, mark_number int, trade {TRADE_TYPE}, trade_date date"
)
LEVELS_SCHEMA = "mark timestamp_ntz, value double, traded_members bigint, date date, mark_number int"


class IntradayIndex(StreamJob):
    """Publishes the index level at each half-hour mark and recomputes it as earlier trades arrive.

    Only each ticker's last trade per mark is stored. A batch rewrites the half-hour partitions it
    has trades for, and recomputes each day from its earliest affected mark onward. Each day starts
    from the previous day's panel and index level in the daily ``store``.
    """

    source = "trade_ticks"
    arrival_order = "received_at"

    def __init__(
        self, store: IndexStore, output_dir: str, rules: IndexRules = DEFAULT_RULES
    ):
        spark = store.spark
        self.trades = PartitionedTable(
            spark,
            f"{output_dir}/last_trades",
            LAST_TRADES_SCHEMA,
            "trade_date",
            "mark_number",
        )
        self.marks = PartitionedTable(
            spark, f"{output_dir}/intraday_levels", LEVELS_SCHEMA, "date", "mark_number"
        )
        self.store = store
        self.rules = rules

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return with_mark_number(stream_df)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        affected_partitions = upsert(batch_df, batch_id, self.trades, last_trades)
        first_affected_mark = dict(sorted(affected_partitions, reverse=True))
        dates = Calendar(first_affected_mark)
        published = set(self.marks.partitions_of(self.marks.read(dates)))
        stale_marks = [
            (day, mark)
            for day, mark in product(dates, range(MARKS_PER_DAY))
            if mark >= first_affected_mark[day] or (day, mark) not in published
        ]
        if stale_marks:
            prior_dates = dates.yesterdays()
            panel = self.store.stocks_base.read(prior_dates)
            levels = self.store.levels(prior_dates)
            updated_df = compute_intraday_levels(
                self.trades.read(dates), panel, levels, self.rules, stale_marks
            )
            self.marks.overwrite_partitions(updated_df)

"""Incrementally update the stored index and its reports as daily price files arrive."""

import logging
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from equipoise.calendars import Calendar
from equipoise.operators.market.bars import get_latest_closes
from equipoise.plans import pipeline
from equipoise.scope import DEFAULT_RULES, IndexRules, Scope
from equipoise.sources.files import empty_dataframe
from equipoise.sources.partitioned_table import PartitionedTable
from equipoise.sources.store import IndexStore
from equipoise.streaming.base import StreamJob
from equipoise.streaming.sinks import staged

log = logging.getLogger(__name__)

CLOSES_SCHEMA = "trade_date date, ticker string, close double"


class DailyIndex(StreamJob):
    """Appends to ``store`` from files that contain complete trade dates and arrive in order.

    All state is in the store. Each batch resumes after the last stored level, or from ``start``,
    with no upper bound unless ``end`` is set. It also saves the closes of its last trading day,
    so that the next batch can forward-fill a weekend without rereading earlier files.
    """

    source = "price_bars"
    arrival_order = "trade_date"

    def __init__(
        self,
        store: IndexStore,
        stocks: DataFrame,
        start: date,
        end: date | None = None,
        rules: IndexRules = DEFAULT_RULES,
    ):
        store.check_rules(rules)
        path = f"{store.folder}/last_closes"
        self.last_closes = PartitionedTable(
            store.spark, path, CLOSES_SCHEMA, "trade_date"
        )
        self.store = store
        self.stocks = stocks
        self.first_date = start
        self.last_date = end or date.max
        self.rules = rules

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        eligible_closes = get_latest_closes(batch_df).join(
            self.stocks, "ticker", "left_semi"
        )
        with staged(eligible_closes, self.last_closes) as closes:
            batch_dates = Calendar.of(closes, "trade_date")
            if not batch_dates:
                return
            dates_in_range = list(batch_dates.through(self.last_date))
            if dates_after_end := batch_dates - dates_in_range:
                log.warning(
                    "bars of %s lie beyond the end and are not loaded", dates_after_end
                )
            is_latest_date = Calendar(dates_in_range[-1:]).covers("trade_date")
            self.last_closes.overwrite_partitions(closes.filter(is_latest_date))
            self._extend(min(batch_dates.last, self.last_date), closes, batch_dates)
        pipeline.publish_reports(self.store)

    def fill_through(self, end_date: date) -> None:
        """Forward-fill non-trading days through ``end_date``, once no files are expected for them."""
        if self._extend(
            end_date, empty_dataframe(self.store.spark, CLOSES_SCHEMA), Calendar()
        ):
            pipeline.publish_reports(self.store)

    def _extend(self, end_date: date, closes: DataFrame, batch_dates: Calendar) -> bool:
        """Load the dates after the last stored level, and return whether there were any."""
        last_loaded_date = self.store.levels().agg(F.max("date")).first()[0]
        start_date = (
            last_loaded_date + timedelta(1) if last_loaded_date else self.first_date
        )
        scope = Scope(Calendar.between(start_date, end_date), self.rules)
        if scope.dates:
            stored_closes = self.last_closes.read(
                scope.dates.reaching_back(self.rules.max_age_days) - batch_dates
            )
            pipeline.load_panel(
                self.store, closes.unionByName(stored_closes), self.stocks, scope
            )
            pipeline.load_from_panel(self.store, scope)
        return bool(scope.dates)

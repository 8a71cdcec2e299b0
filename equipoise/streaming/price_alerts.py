"""Alerts for live trades whose price deviates too far from the previous close."""

from pyspark.sql import DataFrame, SparkSession

from equipoise.calendars import Calendar
from equipoise.operators.market.trades import (
    find_outlier_trades,
    get_previous_closes,
    with_trade_date,
)
from equipoise.sources.landed import read_landed
from equipoise.sources.partitioned_table import PartitionedTable
from equipoise.streaming.base import StreamJob
from equipoise.streaming.sinks import staged

ALERTS_SCHEMA = (
    "trade_id bigint, ticker string, traded_at timestamp_ntz, price double,"
    " previous_close double, direction string, trade_date date"
)


class PriceAlerts(StreamJob):
    """Appends one alert per outlier trade, even when trades arrive late or out of order.

    Each batch rereads the daily bars in ``data_dir``, limited to a lookback window before its trade
    dates. Alerts are deduplicated against those stored for these dates, so the stream is stateless.
    """

    source = "trade_ticks"
    arrival_order = "received_at"

    def __init__(
        self,
        spark: SparkSession,
        out_dir: str,
        data_dir: str,
        tolerance: float = 0.05,
        max_age_days: int = 10,
    ):
        self.alerts = PartitionedTable(
            spark, f"{out_dir}/alerts", ALERTS_SCHEMA, "trade_date"
        )
        self.data_dir = data_dir
        self.tolerance = tolerance
        self.max_age_days = max_age_days

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_trade_date(
            stream.select("trade_id", "ticker", "traded_at", "price")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        bars = read_landed(batch.sparkSession, self.data_dir, "price_bars")
        closes = get_previous_closes(
            bars, Calendar.of(batch, "trade_date"), self.max_age_days
        )
        with (
            staged(batch.distinct(), self.alerts) as trades,
            staged(
                find_outlier_trades(trades, closes, self.tolerance), self.alerts
            ) as alerts,
        ):
            self.alerts.append_new(alerts, ["trade_id"])

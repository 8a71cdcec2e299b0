"""Expand logged run requests into dates and determine which request loads each date first."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    lag,
    least,
    lit,
    sequence,
    struct,
    when,
)

from equipoise.functions.dates import parse_iso_date
from equipoise.operators.common.days import date_ordered_window

_DAYS_PER_CHUNK = 1000


def explode_request_dates(requests: DataFrame) -> DataFrame:
    """Return one row per request and ``date`` in its range, skipping invalid or reversed ranges.

    Ranges are chunked and repartitioned because a mistyped year can span millions of days.
    """
    num_partitions = int(requests.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    offsets = sequence(lit(0), datediff("end", "start"), lit(_DAYS_PER_CHUNK))
    chunk_start = date_add("start", col("offset"))
    chunk_end = least("end", date_add(chunk_start, _DAYS_PER_CHUNK - 1))
    return (
        _with_date_range(requests)
        .filter(col("start") <= col("end"))
        .withColumn("offset", explode(offsets))
        .repartition(num_partitions, "run_id", "offset")
        .select(
            "run_id",
            "submitted_at",
            explode(sequence(chunk_start, chunk_end)).alias("date"),
        )
    )


def find_invalid_requests(requests: DataFrame) -> DataFrame:
    """Return requests with an invalid date range, each with its ``problem``."""
    problem = (
        when(col("start").isNull(), "invalid_start")
        .when(col("end").isNull(), "invalid_end")
        .when(col("start") > col("end"), "start_after_end")
    )
    validated = _with_date_range(requests).select(
        *requests.columns, problem.alias("problem")
    )
    return validated.filter(col("problem").isNotNull())


def find_missing_dates(request_dates: DataFrame, table: DataFrame) -> DataFrame:
    """Return requested dates that are missing from ``table``, with the number of ``requests``."""
    request_counts = request_dates.groupBy("date").agg(count("*").alias("requests"))
    return request_counts.join(
        broadcast(table.select("date").distinct()), "date", "left_anti"
    )


def exhausted_requests(resolved_dates: DataFrame) -> DataFrame:
    """Return requests that reach a date with no ``trade_date``, with the first such date."""
    unresolved_dates = resolved_dates.filter(col("trade_date").isNull())
    return unresolved_dates.groupBy("run_id").agg(F.min("date").alias("stopped_on"))


def get_first_load_per_date(resolved_dates: DataFrame) -> DataFrame:
    """Return the first request to load each ``date`` when requests run in submission order.

    ``resolved_dates`` has each request's dates with their ``trade_date``; a request stops at its
    first date without one. ``out_of_order`` flags a date that was loaded before the preceding day
    and therefore could not be chained from it.
    """
    first_loads = (
        resolved_dates.filter(col("trade_date").isNotNull())
        .join(exhausted_requests(resolved_dates), "run_id", "left")
        .filter(col("stopped_on").isNull() | (col("date") < col("stopped_on")))
        .groupBy("date", "trade_date")
        .agg(F.min(struct("submitted_at", "run_id")).alias("turn"))
    )
    out_of_order = coalesce(
        lag("turn").over(date_ordered_window()) > col("turn"), lit(False)
    )
    return first_loads.select(
        "date", "trade_date", "turn.run_id", out_of_order.alias("out_of_order")
    )


def _with_date_range(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {
            "start": _parse_date_argument("start_arg"),
            "end": _parse_date_argument("end_arg"),
        }
    )


def _parse_date_argument(col_name: str) -> Column:
    """Parse a date argument, returning the submission date if missing and null if invalid."""
    raw_value = col(col_name)
    return when(raw_value.isNull(), col("submitted_at").cast("date")).otherwise(
        parse_iso_date(raw_value)
    )

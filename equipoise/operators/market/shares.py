"""Share counts and company facts, parsed from raw JSON lookup responses."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count_if,
    desc,
    equal_null,
    isnotnull,
    isnull,
    lit,
    max_by,
    nullif,
    struct,
    when,
    zeroifnull,
)

from equipoise.functions.arrays import evaluate_once
from equipoise.functions.dates import truncate_to_month
from equipoise.functions.json import (
    extract_nested_field,
    variant_to_double,
    parse_json_object,
    variant_to_string,
)
from equipoise.operators.common.frames import union_by_name
from equipoise.operators.common.sequences import with_rank_and_lag
from equipoise.operators.common.skew import salted_join
from equipoise.operators.market.universe import HTTP_OK

# Response keys for the share count and the free-float percentage.
SHARES_KEY = "sharesOutstanding"
FREE_FLOAT_KEY = "floatPercent"

LOOKUP_KEY = ["ticker", "fetched_at"]
LOOKUPS_SCHEMA = (
    "ticker string, fetched_at timestamp_ntz, status string, shares_outstanding double"
)


def parse_company_facts(payloads: DataFrame) -> DataFrame:
    """Add each response's ``status`` and typed company facts, which are null unless ``ok``."""
    parsed = _parse_payloads(payloads, "longName", SHARES_KEY, "fullTimeEmployees")
    response = col("answer")
    valid_payload = when(col("status") == "ok", col("payload"))
    return parsed.withColumns(
        {
            "long_name": variant_to_string(response["longName"]),
            "city": variant_to_string(
                extract_nested_field(valid_payload, "address", "city")
            ),
            "shares_outstanding": variant_to_double(response[SHARES_KEY]),
            "employees": variant_to_double(response["fullTimeEmployees"]),
        }
    ).drop("answer")


def parse_share_lookups(payloads: DataFrame) -> DataFrame:
    """Return ``ticker``, ``fetched_at``, ``status`` and ``shares_outstanding`` for each response.

    A lookup is valid if its share count is a nonzero JSON number; otherwise the count is null.
    Parsing happens before any shuffle to avoid sending the large payloads over the network.
    """
    return _parse_payloads(payloads, SHARES_KEY).select(
        "ticker", "fetched_at", "status", _share_count().alias("shares_outstanding")
    )


def parse_free_float_lookups(payloads: DataFrame) -> DataFrame:
    """Parse responses like :func:`parse_share_lookups`, counting only free-float shares.

    The free-float percentage defaults to 100 if it is missing or outside (0, 100].
    """
    percent = variant_to_double(col("answer")[FREE_FLOAT_KEY])
    free_float_factor = when((percent > 0) & (percent <= 100), percent / 100).otherwise(
        1.0
    )
    return _parse_payloads(payloads, SHARES_KEY, FREE_FLOAT_KEY).select(
        "ticker",
        "fetched_at",
        "status",
        (_share_count() * free_float_factor).alias("shares_outstanding"),
    )


def filter_valid_lookups(lookups: DataFrame) -> DataFrame:
    """Return the lookups with a non-null share count."""
    valid_lookups = lookups.filter(col("shares_outstanding").isNotNull())
    return valid_lookups.select("ticker", "shares_outstanding", "fetched_at")


def latest_lookups(lookups: DataFrame) -> DataFrame:
    """Return each ticker's latest lookup, whether valid or failed."""
    value_cols = [name for name in lookups.columns if name != "ticker"]
    return lookups.groupBy("ticker").agg(
        *[max_by(name, "fetched_at").alias(name) for name in value_cols]
    )


def get_current_shares(lookups: DataFrame) -> DataFrame:
    """Return each ticker's latest share count if valid, with no fallback to older lookups."""
    return filter_valid_lookups(latest_lookups(lookups))


def filter_failed_lookups(lookups: DataFrame) -> DataFrame:
    """Return the failed lookups, each with its ``problem``."""
    problem = when(col("status") == "ok", "no_share_count").otherwise(col("status"))
    failed_lookups = lookups.filter(col("shares_outstanding").isNull())
    return failed_lookups.select("ticker", "fetched_at", problem.alias("problem"))


def get_daily_shares(lookups: DataFrame) -> DataFrame:
    """Return the latest valid share count per ``ticker`` and lookup ``date``."""
    return (
        filter_valid_lookups(lookups)
        .groupBy("ticker", col("fetched_at").cast("date").alias("date"))
        .agg(max_by("shares_outstanding", "fetched_at").alias("shares_outstanding"))
    )


def build_share_periods(lookups: DataFrame) -> DataFrame:
    """Build contiguous validity periods (SCD Type 2) for each ticker's share count."""
    valid_lookups = filter_valid_lookups(lookups).distinct()
    period_starts = (
        with_rank_and_lag(
            valid_lookups, ["ticker"], [asc("fetched_at")], ["shares_outstanding"]
        )
        .filter(~equal_null("previous.shares_outstanding", "shares_outstanding"))
        .withColumn("remaining", col("group_size") - col("rank") + 1)
        .select("ticker", "fetched_at", "shares_outstanding", "remaining")
    )
    ranked_desc = with_rank_and_lag(
        period_starts, ["ticker"], [desc("fetched_at")], ["fetched_at", "remaining"]
    )
    next_period = col("previous")
    return ranked_desc.select(
        "ticker",
        col("fetched_at").alias("valid_from"),
        next_period["fetched_at"].alias("valid_to"),
        "shares_outstanding",
        (col("remaining") - zeroifnull(next_period["remaining"])).alias("lookups"),
    )


def find_large_share_changes(
    latest_known: DataFrame, lookups: DataFrame, threshold_divisor: int = 20
) -> DataFrame:
    """Find valid lookups whose count changed by more than ``1 / threshold_divisor`` (default 5%).

    ``latest_known`` holds each ticker's latest valid lookup so far. Lookups at or before it are
    excluded; see :func:`find_out_of_order_lookups`.
    """
    history = (
        filter_valid_lookups(latest_known)
        .unionByName(filter_valid_lookups(lookups))
        .distinct()
    )
    previous_shares = col("previous.shares_outstanding")
    current_shares = col("shares_outstanding")
    return (
        with_rank_and_lag(
            history, ["ticker"], [asc("fetched_at")], ["shares_outstanding"]
        )
        .filter(
            threshold_divisor * F.abs(current_shares - previous_shares)
            > F.abs(previous_shares)
        )
        .join(
            latest_known.select("ticker", col("fetched_at").alias("known_at")),
            "ticker",
            "left",
        )
        .filter(isnull("known_at") | (col("fetched_at") > col("known_at")))
        .select(
            "ticker",
            "fetched_at",
            previous_shares.alias("previous_shares"),
            current_shares,
        )
    )


def find_out_of_order_lookups(lookups: DataFrame, latest_known: DataFrame) -> DataFrame:
    """Return the lookups that are older than their ticker's lookup in ``latest_known``."""
    high_water_marks = latest_known.select(
        "ticker", col("fetched_at").alias("known_at")
    )
    joined = salted_join(lookups, high_water_marks, ["ticker"], "fetched_at")
    return joined.filter(col("fetched_at") < col("known_at")).drop("known_at")


def build_monthly_cache_states(
    existing_lookups: DataFrame, new_lookups: DataFrame
) -> DataFrame:
    """Compute the cache state at the end of each ``month`` for the tickers in ``new_lookups``.

    Each row holds the latest valid lookup and the ``failures_since`` count. State is recomputed
    from the ticker's full history to handle late-arriving lookups. States before the ticker's
    latest month in ``existing_lookups`` are stale and are dropped. The inputs must be
    deduplicated, and are read more than once.
    """
    history = salted_join(
        existing_lookups,
        new_lookups.select("ticker").distinct(),
        ["ticker"],
        "fetched_at",
    )
    month = truncate_to_month(col("fetched_at"))
    keys = ["ticker", "month"]
    lookups = union_by_name(
        history.withColumn("seen_month", month), new_lookups
    ).withColumn("month", month)
    latest_valid = lookups.dropna(subset="shares_outstanding").groupBy(*keys)
    latest_valid = latest_valid.agg(F.max("fetched_at").alias("good_at"))
    is_after_latest_valid = isnull("good_at") | (col("fetched_at") > col("good_at"))
    valid_lookup = when(
        isnotnull("shares_outstanding"), struct("fetched_at", "shares_outstanding")
    )
    ticker_window = Window.partitionBy("ticker")
    failure_streak_window = Window.partitionBy("ticker", "good")
    return (
        salted_join(lookups, latest_valid, keys, "fetched_at", "left")
        .groupBy(*keys)
        .agg(
            F.max(valid_lookup).alias("good"),
            count_if(is_after_latest_valid).alias("failures"),
            F.max("seen_month").alias("seen_month"),
        )
        .withColumn("good", F.max("good").over(ticker_window.orderBy("month")))
        .withColumn(
            "failures_since",
            F.sum("failures").over(failure_streak_window.orderBy("month")),
        )
        .withColumn(
            "seen_month", coalesce(F.max("seen_month").over(ticker_window), "month")
        )
        .filter(isnotnull("good") & (col("month") >= col("seen_month")))
        .select(*keys, "good.*", "failures_since")
    )


def _share_count() -> Column:
    return nullif(variant_to_double(col("answer")[SHARES_KEY]), lit(0.0))


def _parse_payloads(payloads: DataFrame, *keys: str) -> DataFrame:
    """Parse the JSON ``keys`` into ``answer`` and add a ``status``: ok, http_error or malformed."""
    is_http_ok = col("http_status").eqNullSafe(HTTP_OK)
    status = (
        when(~is_http_ok, "http_error")
        .when(col("answer").isNull(), "malformed")
        .otherwise("ok")
    )
    response = parse_json_object(when(is_http_ok, col("payload")), keys)
    return payloads.withColumn("answer", evaluate_once(response)).withColumn(
        "status", status
    )

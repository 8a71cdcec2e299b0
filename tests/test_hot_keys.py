"""Hot keys are distributed across tasks without changing the result."""

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct, spark_partition_id

from equipoise.calendars import Calendar
from equipoise.operators.index.family import validate_specs, select_family_members
from equipoise.operators.market.requests import explode_request_dates
from equipoise.operators.market.universe import compute_daily_list_changes
from equipoise.plans.market import Market
from equipoise.scope import Scope
from equipoise.sources.scratch import materialize
from tests.support import (
    day,
    frame,
    make_universe_page,
    parse_timestamp,
    collect_sorted_rows,
)


def test_distributed_ranking_of_large_lists_selects_same_members(spark, sample_market):
    scope = Scope(Calendar.between("2024-06-20", "2024-06-22"))
    market = Market(spark, sample_market, scope)
    specs = validate_specs(market.landed("index_specs"), scope.rules)
    lists = materialize(market.lists, "lists")
    sizes = [
        size for _, size in collect_sorted_rows(lists.select("url", "size").distinct())
    ]
    expected = collect_sorted_rows(
        select_family_members(specs, lists, market.quotes, scope)
    )
    result = select_family_members(
        specs, lists, market.quotes, scope, sorted(sizes)[len(sizes) // 2]
    )
    assert expected and collect_sorted_rows(result) == expected


def test_partitioned_list_diff_captures_all_changes(spark):
    tickers = [f"T{number}" for number in range(100)]
    snapshots = {"01-01": tickers, "01-02": tickers, "01-05": ["T0"], "01-09": ["T1"]}
    pages = [
        (
            page_id,
            "list",
            parse_timestamp(f"{fetch_date} 06:00"),
            200,
            make_universe_page(*symbols),
        )
        for page_id, (fetch_date, symbols) in enumerate(snapshots.items())
    ]
    assert collect_sorted_rows(
        compute_daily_list_changes(frame(spark, pages, "universe_pages"))
    ) == sorted(
        [(ticker, day("01-01"), 1) for ticker in tickers]
        + [(ticker, day("01-05"), -1) for ticker in tickers[1:]]
        + [("T0", day("01-09"), -1), ("T1", day("01-09"), 1)]
    )


def test_large_date_range_is_exploded_across_partitions(spark):
    requests = frame(
        spark,
        [(1, parse_timestamp("01-02 18:00"), "1024-01-02", "2024-01-02")],
        "run_requests",
    )
    days = explode_request_dates(requests).withColumn("task", spark_partition_id())
    num_days = (date(2024, 1, 2) - date(1024, 1, 2)).days + 1
    date_bounds = (agg_func("date").cast("string") for agg_func in (F.min, F.max))
    assert days.agg(count_distinct("date"), *date_bounds).first() == (
        num_days,
        "1024-01-02",
        "2024-01-02",
    )
    partition_sizes = [
        size for _, size in collect_sorted_rows(days.groupBy("task").count())
    ]
    assert sum(partition_sizes) == num_days and max(partition_sizes) < num_days / 4

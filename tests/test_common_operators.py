"""Compare common operators with brute force, using low thresholds to cover large-input paths."""

import random
from collections import Counter
from itertools import accumulate, groupby, pairwise

import pytest
from pyspark.sql.functions import asc, col, desc, lit, spark_partition_id

from equipoise.functions.arrays import scan
from equipoise.operators.common.components import connected_components
from equipoise.operators.common.ranking import rank_within_groups, top_n_per_group
from equipoise.operators.common.sequences import with_rank_and_lag
from equipoise.operators.common.skew import salted_join
from tests.support import frame, collect_sorted_rows


def test_scan_returns_all_intermediate_states_across_chunks(spark):
    lengths = [1, 31, 32, 33, 100]
    arrays = frame(spark, [(list(range(n)),) for n in lengths], "items array<int>")
    sums = arrays.select(
        scan(col("items"), lit(0), lambda acc, x: acc + x).alias("sums")
    )
    assert collect_sorted_rows(sums) == [(list(accumulate(range(n))),) for n in lengths]


@pytest.fixture(scope="module")
def scores(spark):
    """Return a DataFrame with skewed group sizes and its rows with their expected ranks."""
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaaaabbbc"), rng.randrange(50), row_id) for row_id in range(3000)
    ]
    rows.append(("alone", 1, -1))
    sorted_rows = sorted(rows, key=lambda row: (row[0], -row[1], row[2]))
    ranked_rows = [
        (*row, rank)
        for _, group in groupby(sorted_rows, key=lambda row: row[0])
        for rank, row in enumerate(group, start=1)
    ]
    return frame(spark, rows, "name string, score int, id int").repartition(7), sorted(
        ranked_rows
    )


@pytest.mark.parametrize("limit", [1, 40, 1500])
def test_top_n_per_group_returns_highest_ranked_rows(scores, limit):
    df, ranked_rows = scores
    top_df = top_n_per_group(df, ["name"], [desc("score"), asc("id")], limit, fan_in=2)
    assert collect_sorted_rows(top_df) == [
        row for row in ranked_rows if row[3] <= limit
    ]


def test_group_ranks_are_consecutive_across_partitions(scores, with_settings):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df, ranked_rows = scores
    group_sizes = Counter(row[0] for row in ranked_rows)
    result = rank_within_groups(df, ["name"], [desc("score"), asc("id")])
    assert collect_sorted_rows(result) == [
        (*row, group_sizes[row[0]]) for row in ranked_rows
    ]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = ["hot"] * 200 + ["unmatched"] * 50 + [None] * 50 + ["cold"]
    left = frame(spark, list(zip(keys, range(len(keys)))), "key string, id int")
    right = frame(
        spark, [("hot", 1), ("hot", 2), ("cold", 3), (None, 4)], "key string, n int"
    )
    salted = salted_join(left, right, ["key"], "id", how, rows_per_task=10)
    assert collect_sorted_rows(salted) == collect_sorted_rows(
        left.join(right, "key", how)
    )


def test_salted_join_distributes_hot_key_across_partitions(spark, with_settings):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    left = spark.range(8000).withColumn("key", lit("hot"))
    joined = salted_join(
        left, frame(spark, [("hot",)], "key string"), ["key"], "id", "left", 100
    )
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in joined.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) < 2000


@pytest.mark.parametrize("rows_per_task", [500, 10_000])
def test_lag_returns_previous_row_for_hot_and_regular_keys(
    scores, with_settings, rows_per_task
):
    with_settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df, ranked_rows = scores
    group_sizes = Counter(row[0] for row in ranked_rows)
    id_by_group_rank = {(name, rank): row_id for name, _, row_id, rank in ranked_rows}
    result = with_rank_and_lag(
        df, ["name"], [desc("score"), asc("id")], ["id"], rows_per_task
    )
    assert collect_sorted_rows(
        result, *df.columns, "rank", "group_size", "previous.id"
    ) == [
        (*row, group_sizes[row[0]], id_by_group_rank.get((row[0], row[3] - 1)))
        for row in ranked_rows
    ]


@pytest.mark.parametrize("edges_per_task", [40, 10_000])
def test_connected_components_handles_chains_stars_and_cycles(spark, edges_per_task):
    chain = [f"c{number:03d}" for number in random.Random(2).sample(range(150), 150)]
    star = [f"h{number:02d}" for number in range(60)]
    pairs = [[f"p{number}", f"q{number}"] for number in range(20)]
    edges = [*pairwise(chain), *[("h30", node) for node in star], *map(tuple, pairs)]
    edges += [("x", "y"), ("y", "z"), ("z", "x"), ("y", "x"), ("self", "self")]
    edges_df = frame(spark, edges, "old string, new string")
    assert collect_sorted_rows(
        connected_components(edges_df, "old", "new", edges_per_task)
    ) == sorted(
        (node, min(nodes))
        for nodes in (chain, star, "xyz", ["self"], *pairs)
        for node in nodes
    )

"""Stock return correlations: exact within lists, and via locality-sensitive hashing market-wide."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, least, lit, posexplode

from equipoise.operators.common.components import connected_components
from equipoise.operators.common.kernels import (
    intersection_sizes,
    hamming_distances,
    find_matching_pairs,
    pairwise_moments,
    label_components,
)
from equipoise.operators.common.skew import salted_join
from equipoise.operators.common.tiles import (
    BLOCK_SIZE,
    merge_overlapping_groups,
    group_into_block_pairs,
)
from equipoise.operators.market.universe import build_universe
from equipoise.operators.stats.vectors import dot, build_sparse_series
from equipoise.sources.scratch import materialize

_PAIR_SCHEMA = "ticker_a string, ticker_b string"
_SKETCH_BITS = 512
_SERIES_PER_TASK = 50_000


def compute_covariances(
    returns: DataFrame, min_days: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Compute the upper triangle of the covariance and correlation matrices for a portfolio.

    Each pair of stocks uses only its overlapping days, and requires at least ``min_days`` of them.
    """

    def compare_blocks(left: pd.DataFrame, right: pd.DataFrame):
        moments = pairwise_moments(left, right)
        return moments["observations"] >= min_days, moments

    series = materialize(
        build_sparse_series(returns).withColumn("portfolio", lit(0)), "series"
    )
    return group_into_block_pairs(series, ["portfolio"], block_size).applyInPandas(
        lambda block_pair: find_matching_pairs(block_pair, compare_blocks),
        f"{_PAIR_SCHEMA}, observations bigint, covariance double, correlation double",
    )


def find_correlated_groups(
    lists: DataFrame,
    returns: DataFrame,
    min_correlation: float,
    min_days: int,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find connected components of correlated stocks that share a list, labelled by min ticker.

    Heavily overlapping lists are merged for comparison, with a mask selecting the pairs that
    actually share a list. Each block pair reduces its edges to a spanning forest, so it emits no
    more edges than it has tickers, even when many stocks are identical.
    """

    def compare_blocks(left: pd.DataFrame, right: pd.DataFrame):
        moments = pairwise_moments(left, right)
        has_min_days = moments["observations"] >= min_days
        has_common_list = intersection_sizes(left["groups"], right["groups"]) > 0
        return (
            has_common_list
            & has_min_days
            & (moments["correlation"] >= min_correlation),
            {},
        )

    def build_spanning_forest(block_pair: pd.DataFrame) -> pd.DataFrame:
        pairs = find_matching_pairs(block_pair, compare_blocks)
        return label_components(pairs.get("ticker_a", []), pairs.get("ticker_b", []))

    lists = materialize(lists.select("url", "ticker"), "lists")
    merged_lists = merge_overlapping_groups(lists, "url", "ticker")
    member_series = salted_join(
        merged_lists,
        build_sparse_series(returns),
        ["ticker"],
        "family",
        rows_per_task=_SERIES_PER_TASK,
    )
    edges = group_into_block_pairs(
        materialize(member_series, "series"), ["family"], block_size
    ).applyInPandas(build_spanning_forest, "node string, component string")
    components = connected_components(edges, "node", "component").toDF(
        "ticker", "group_ticker"
    )
    group_sizes = components.groupBy("group_ticker").agg(count("*").alias("group_size"))
    group_members = salted_join(components, group_sizes, ["group_ticker"], "ticker")
    return (
        build_universe(lists)
        .join(group_members, "ticker", "left")
        .withColumn("group_ticker", coalesce("group_ticker", "ticker"))
        .fillna(1, ["group_size"])
    )


def find_similar_pairs(
    vectors: DataFrame,
    num_dimensions: int,
    min_correlation: float,
    false_negative_rate: float = 0.005,
    bucket_size: int = 250,
    seed: int = 0,
) -> DataFrame:
    """Find pairs of centred unit vectors with exact ``correlation`` at least ``min_correlation``.

    Random-hyperplane LSH (Charikar, STOC 2002) hashes tickers into buckets of about
    ``bucket_size``, with enough bands that a pair at the threshold is missed with probability at
    most ``false_negative_rate``. Only a compact sign sketch is shuffled to the buckets, where it
    prunes nearly all random collisions. The remaining candidates are verified against the full
    vectors, so there are no false positives.
    """
    bit_flip_prob = math.acos(min_correlation) / math.pi
    bits_per_band = max(math.ceil(math.log2(max(vectors.count(), 1) / bucket_size)), 1)
    num_bands = math.ceil(
        -math.log(false_negative_rate) / (1 - bit_flip_prob) ** bits_per_band
    )
    expected_distance = _SKETCH_BITS * bit_flip_prob
    max_distance = expected_distance + 4 * math.sqrt(
        expected_distance * (1 - bit_flip_prob)
    )

    def compare_blocks(left: pd.DataFrame, right: pd.DataFrame):
        return hamming_distances(left["sketch"], right["sketch"]) <= max_distance, {}

    hashed = materialize(
        _compute_lsh_buckets(vectors, num_dimensions, num_bands, bits_per_band, seed),
        "sketches",
    )
    bucketed = hashed.select(
        "ticker", "sketch", posexplode("buckets").alias("band", "bucket")
    )
    candidates = (
        group_into_block_pairs(bucketed, ["band", "bucket"])
        .applyInPandas(
            lambda block_pair: find_matching_pairs(block_pair, compare_blocks),
            _PAIR_SCHEMA,
        )
        .where(col("ticker_a") < col("ticker_b"))
        .distinct()
    )
    return (
        candidates.join(vectors.toDF("ticker_a", "vector_a"), "ticker_a")
        .join(vectors.toDF("ticker_b", "vector_b"), "ticker_b")
        .select(
            "ticker_a", "ticker_b", dot("vector_a", "vector_b").alias("correlation")
        )
        .where(col("correlation") >= min_correlation)
        .withColumn("correlation", least("correlation", lit(1.0)))
    )


def _compute_lsh_buckets(
    vectors: DataFrame,
    num_dimensions: int,
    num_bands: int,
    bits_per_band: int,
    seed: int,
) -> DataFrame:
    """Compute each ticker's sign ``sketch`` and, from separate hyperplanes, its bucket per band."""

    def hash_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hyperplanes = np.random.default_rng(seed).standard_normal(
            (num_dimensions, _SKETCH_BITS + num_bands * bits_per_band)
        )
        for batch in batches:
            signs = np.stack(batch["vector"].to_list()) @ hyperplanes > 0
            sketches = [
                row.tobytes() for row in np.packbits(signs[:, :_SKETCH_BITS], axis=1)
            ]
            buckets = signs[:, _SKETCH_BITS:].reshape(-1, num_bands, bits_per_band) @ (
                1 << np.arange(bits_per_band)
            )
            yield batch[["ticker"]].assign(sketch=sketches, buckets=list(buckets))

    return vectors.mapInPandas(
        hash_batches, "ticker string, sketch binary, buckets array<bigint>"
    )

"""Exact nearest-neighbour search over ticker lists, without a full self-join on ticker.

Tickers are bucketed into frequency tiers by the number of lists that contain them. Two lists whose
rarest common ticker is in a given tier share only tickers of that tier or above. Among lists that
are identical on those tiers, the shortest is therefore the best match, or the second shortest for
the shortest itself. Each ticker's lists are paired only with these candidates, so a ticker on a
third of all lists adds two candidates to each. Set equality is checked by a 128-bit fingerprint.

When lists hold many different combinations of frequent tickers, even the candidates are too many
to pair. The lists of such a hot ticker are compared block by block instead, keeping only the best
match. Hot tickers with largely the same lists are grouped, so those lists are compared only once.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    floor,
    lit,
    log,
    min_by,
    struct,
    when,
    xxhash64,
)

from equipoise.operators.common.kernels import closest_in_tile
from equipoise.operators.common.ranking import top_n_per_group
from equipoise.operators.common.skew import salted_join
from equipoise.operators.common.tiles import (
    BLOCK_SIZE,
    merge_overlapping_groups,
    group_into_block_pairs,
)
from equipoise.sources.scratch import materialize

_FINGERPRINT_COLUMNS = ("hash_1", "hash_2")
_LISTS_PER_TASK = 10_000


def find_nearest_lists(
    lists: DataFrame,
    tier_base: int = 4,
    max_candidates: int = 100,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each list's ``closest_url`` by Jaccard ``similarity``, with the ``shared`` ticker count.

    ``lists`` must be unique on ``url`` and ``ticker`` and include each list's ``size``. Ties go to
    the smaller URL, and a list that overlaps no other gets a null ``closest_url`` and zeros. The
    other parameters affect only performance.
    """
    lists = materialize(lists.select("url", "size", "ticker"), "lists")
    entries = materialize(_get_shared_entries(lists, tier_base), "entries")
    candidates = materialize(_collect_champions_by_ticker(entries), "champions")
    hot_tickers = (
        candidates.groupBy("ticker")
        .count()
        .where(col("count") > max_candidates)
        .drop("count")
    )
    if hot_tickers.isEmpty():
        overlaps = _compute_pairwise_overlaps(entries, candidates)
    else:
        hot_tickers = materialize(hot_tickers, "crowded")
        pairwise = _compute_pairwise_overlaps(
            entries, candidates.join(hot_tickers, "ticker", "left_anti")
        )
        overlaps = pairwise.unionByName(
            _compute_blockwise_overlaps(entries, hot_tickers, block_size)
        )

    similarity = col("shared") / (col("sizes") - col("shared"))
    match = struct(
        col("other").alias("closest_url"), "shared", similarity.alias("similarity")
    )
    most_similar = min_by(match, struct(-similarity, "other"))
    best_matches = overlaps.groupBy("url").agg(most_similar.alias("best"))
    urls = lists.select("url").distinct()
    return urls.join(best_matches, "url", "left").select("url", "best.*").fillna(0)


def _get_shared_entries(lists: DataFrame, tier_base: int) -> DataFrame:
    """Keep entries whose ticker appears in multiple lists, and add its frequency ``tier``."""
    tiers = (
        lists.groupBy("ticker")
        .count()
        .where(col("count") > 1)
        .select("ticker", floor(log(float(tier_base), "count")).alias("tier"))
    )
    return salted_join(lists, tiers, ["ticker"], "url")


def _collect_champions_by_ticker(entries: DataFrame) -> DataFrame:
    """Return the candidate lists for each ``ticker``, as ``other`` and ``other_size``."""
    tier_and_above = Window.partitionBy("url").orderBy(desc("tier"))
    fingerprints = (
        entries.groupBy("url", "size", "tier")
        .agg(
            *[
                bit_xor(xxhash64(lit(name), "ticker")).alias(name)
                for name in _FINGERPRINT_COLUMNS
            ]
        )
        .withColumns(
            {name: bit_xor(name).over(tier_and_above) for name in _FINGERPRINT_COLUMNS}
        )
    )
    candidates = top_n_per_group(
        fingerprints, ["tier", *_FINGERPRINT_COLUMNS], [asc("size"), asc("url")], 2
    )
    return entries.join(candidates, ["url", "tier"], "left_semi").select(
        "ticker", col("url").alias("other"), col("size").alias("other_size")
    )


def _compute_pairwise_overlaps(entries: DataFrame, candidates: DataFrame) -> DataFrame:
    """Count ``shared`` tickers per ``url`` and ``other`` candidate, with their summed ``sizes``.

    The tickers of the shorter list are looked up in the longer, so a huge list is never expanded.
    """
    url, other = col("url"), col("other")
    is_shorter = col("size") <= col("other_size")
    joined = salted_join(
        entries, candidates, ["ticker"], "url", rows_per_task=_LISTS_PER_TASK
    )
    pairs = joined.where(url != other).select(
        url,
        other,
        (col("size") + col("other_size")).alias("sizes"),
        when(is_shorter, url).otherwise(other).alias("shorter"),
        when(is_shorter, other).otherwise(url).alias("longer"),
    )
    pairs = materialize(pairs.distinct(), "pairs")
    tickers = entries.select(url.alias("shorter"), "ticker")
    return (
        salted_join(
            pairs, tickers, ["shorter"], "longer", rows_per_task=_LISTS_PER_TASK
        )
        .join(
            entries.select(url.alias("longer"), "ticker"),
            ["longer", "ticker"],
            "left_semi",
        )
        .groupBy("url", "other", "sizes")
        .agg(count("*").alias("shared"))
    )


def _compute_blockwise_overlaps(
    entries: DataFrame, hot_tickers: DataFrame, block_size: int
) -> DataFrame:
    """Compute overlaps for lists containing ``hot_tickers``, keeping each one's best per block."""
    hot_entries = salted_join(
        entries.select("ticker", "url"), hot_tickers, ["ticker"], "url"
    )
    merged_groups = merge_overlapping_groups(
        materialize(hot_entries, "crowds"), "ticker", "url"
    ).drop("groups")
    tickers_by_list = entries.groupBy("url", "size").agg(
        collect_list("ticker").alias("held")
    )
    grouped_lists = materialize(merged_groups.join(tickers_by_list, "url"), "holders")
    return group_into_block_pairs(
        grouped_lists, ["family"], block_size, item="url"
    ).applyInPandas(
        closest_in_tile, "url string, other string, sizes int, shared bigint"
    )

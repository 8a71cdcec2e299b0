"""Blocked pairwise comparison within groups, without generating a row per pair."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    ceil,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from equipoise.operators.common.skew import salted_join
from equipoise.sources.scratch import materialize

BLOCK_SIZE = 1000

_GROUPS_PER_FAMILY = 1000
# Merging groups is only worth the cost if the average item is in more groups than this.
_MIN_REPETITION = 4


def group_into_block_pairs(
    df: DataFrame,
    group_cols: Sequence[str],
    block_size: int = BLOCK_SIZE,
    item: str = "ticker",
) -> GroupedData:
    """Group ``df`` so that each pair of items in a group is compared in exactly one tile.

    Each group is hashed by ``item`` into blocks of about ``block_size`` rows, and each pair of
    blocks is a tile. A task holds two blocks regardless of group size, compares them by matrix
    multiplication, and emits only the matches; see ``kernels``. ``df`` is read more than once.
    """
    block_counts = df.groupBy(*group_cols).agg(
        ceil(count("*") / block_size).alias("blocks")
    )
    item_block = pmod(xxhash64(item), "blocks")
    partner_block = col("partner")
    tiled = (
        salted_join(df, block_counts, group_cols, item, rows_per_task=block_size)
        .withColumn("partner", explode(sequence(lit(0), col("blocks") - 1)))
        .select(
            *df.columns,
            least(item_block, partner_block).alias("left_block"),
            greatest(item_block, partner_block).alias("right_block"),
            (item_block <= partner_block).alias("is_left"),
        )
    )
    return tiled.groupBy(*group_cols, "left_block", "right_block")


def merge_overlapping_groups(
    memberships: DataFrame, group: str, item: str
) -> DataFrame:
    """Merge heavily overlapping groups into families, so shared pairs are compared once.

    ``memberships`` is a materialized table of distinct (group, item) pairs. Returns one row per
    ``family`` and ``item``, with the hashes of the item's ``groups`` in that family. A group is
    never split across families.

    Each item votes for its largest group, and each group is assigned to the head group with the
    most votes from its items. This merges identical, near-identical and nested groups, but not
    those that share only a few common items. A merge is skipped if it would increase the pair count.
    """
    singleton_family = struct(
        col(group).alias("head"), lit(-1).cast("bigint").alias("part")
    )
    num_rows, num_items = memberships.agg(
        count("*"), approx_count_distinct(item)
    ).first()
    if num_rows <= _MIN_REPETITION * num_items:
        return memberships.select(
            singleton_family.alias("family"),
            item,
            array(xxhash64(group)).alias("groups"),
        )

    group_sizes = memberships.groupBy(group).agg(count("*").alias("size"))
    item_heads = salted_join(memberships, group_sizes, [group], item).groupBy(item)
    item_heads = item_heads.agg(max_by(group, struct("size", group)).alias("head"))
    votes = (
        salted_join(memberships, item_heads, [item], group)
        .groupBy(group, "head")
        .count()
    )
    top_head = max_by("head", struct("count", "head")).alias("head")
    group_heads = materialize(
        votes.groupBy(group).agg(top_head, F.sum("count").alias("size")), "heads"
    )

    part_counts = group_heads.groupBy("head").agg(
        ceil(count("*") / _GROUPS_PER_FAMILY).alias("parts")
    )
    family = struct("head", pmod(xxhash64(group), "parts").alias("part")).alias(
        "family"
    )
    candidates = salted_join(group_heads, part_counts, ["head"], group).select(
        group, "size", family
    )
    candidates = materialize(
        salted_join(memberships, candidates, [group], item), "families"
    )
    # Summing a group's size over its rows gives the size squared.
    should_merge = (F.pow(count_distinct(item), 2) <= F.sum("size")).alias("pays")
    return (
        salted_join(
            candidates, candidates.groupBy("family").agg(should_merge), ["family"], item
        )
        .groupBy(
            when(col("pays"), col("family"))
            .otherwise(singleton_family)
            .alias("family"),
            item,
        )
        .agg(collect_list(xxhash64(group)).alias("groups"))
    )

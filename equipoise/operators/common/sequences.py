"""Skew-aware rank and lag that avoid sorting a hot key in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, count, lag, row_number, struct

from equipoise.operators.common.ranking import rank_within_groups
from equipoise.operators.common.skew import ROWS_PER_TASK, find_hot_keys
from equipoise.sources.scratch import materialize


def with_rank_and_lag(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    value_cols: Sequence[str],
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Add each row's ``rank`` within its key, the key's ``group_size``, and ``previous``.

    ``previous`` is a struct of the preceding row's ``value_cols``, or null for a key's first row.
    ``order_by`` must have no ties within a key. Regular keys use window functions. Hot keys are
    ranked with a distributed sort instead, then self-joined on the previous rank.
    """
    keys, key_window = list(keys), Window.partitionBy(*keys)
    ordered_window = key_window.orderBy(*order_by)
    window_cols = {
        "rank": row_number().over(ordered_window).cast("long"),
        "group_size": count("*").over(key_window),
        "previous": lag(struct(*value_cols)).over(ordered_window),
    }
    df = materialize(df, "sequence")
    hot_keys = find_hot_keys(df, keys, rows_per_task)
    if hot_keys is None:
        return df.withColumns(window_cols)

    regular_df = df.join(hot_keys, keys, "left_anti").withColumns(window_cols)
    hot_df = rank_within_groups(df.join(hot_keys, keys, "left_semi"), keys, order_by)
    next_rank = (col("rank") + 1).alias("rank")
    lagged_df = hot_df.select(*keys, next_rank, struct(*value_cols).alias("previous"))
    return regular_df.unionByName(hot_df.join(lagged_df, [*keys, "rank"], "left"))

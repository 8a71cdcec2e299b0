"""Ranking within groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from equipoise.sources.scratch import materialize

_GROUP_LIMIT_CONFIG_KEY = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    fan_in: int = 1000,
) -> DataFrame:
    """Return the top ``limit`` rows per group with their ``rank``. ``order_by`` must have no ties.

    Spark's window group limit keeps only ``limit`` rows per group in each input partition before
    the shuffle. One window ranks the remaining rows in buckets of ``fan_in`` partitions, and a
    second ranks the top rows of all buckets, so each task processes only a small part of a group.
    Spark applies this optimisation only to small limits; larger ones use a distributed sort.
    """
    if limit > int(df.sparkSession.conf.get(_GROUP_LIMIT_CONFIG_KEY)):
        top_rows = rank_within_groups(df, group_cols, order_by).filter(
            col("rank") <= limit
        )
        return top_rows.select(*df.columns, col("rank").cast("int"))

    def select_top_n(candidates: DataFrame, *partition_cols: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn("rank", rank).filter(col("rank") <= limit)

    bucketed_df = df.withColumn("heat", floor(spark_partition_id() / fan_in))
    return select_top_n(
        select_top_n(bucketed_df, *group_cols, "heat").drop("heat"), *group_cols
    )


def rank_within_groups(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Add each row's exact 1-based ``rank`` within its group and its ``group_size``.

    ``order_by`` must have no ties and ``group_cols`` no nulls. A range-partitioned sort splits
    groups across evenly sized partitions. A row's rank is its position among its group's rows in
    the same partition, plus the group's row count in all preceding partitions.
    """
    sorted_df = df.orderBy(*group_cols, *order_by).withColumns(
        {"slice": spark_partition_id(), "place": monotonically_increasing_id()}
    )
    sorted_df = materialize(sorted_df, "sorted")

    group_window = Window.partitionBy(*group_cols)
    cumulative_count = F.sum("rows").over(group_window.orderBy("slice"))
    offsets = (
        sorted_df.groupBy(*group_cols, "slice")
        .agg(count("*").alias("rows"), F.max("place").alias("last_place"))
        .select(
            *group_cols,
            "slice",
            (cumulative_count - col("last_place")).alias("offset"),
            F.sum("rows").over(group_window).alias("group_size"),
        )
    )
    return sorted_df.join(offsets, [*group_cols, "slice"]).select(
        *df.columns, (col("place") + col("offset")).alias("rank"), "group_size"
    )

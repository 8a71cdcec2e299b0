"""Partition sizing, hot key detection and salted joins for large or skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from equipoise.operators.common.frames import unique_column_name

ROWS_PER_TASK = 100_000
# Maximum narrow rows per task for a sort or aggregation. Each such step uses about 100 MB.
HELD_ROWS = 500_000

_MAX_HOT_KEYS = 10_000
_MAX_SALT_BUCKETS = 8192


def estimate_num_partitions(spark: SparkSession, size: int) -> int:
    """Return a partition count for ``size`` rows: at most ``HELD_ROWS`` each, using every core."""
    return max(math.ceil(size / HELD_ROWS), spark.sparkContext.defaultParallelism)


def repartition_by_size(df: DataFrame, size: int, *keys: str) -> DataFrame:
    """Repartition about ``size`` rows for downstream aggregations, windows and joins on ``keys``.

    Spark sizes tasks by compressed bytes, but narrow rows take ten times that space in a hash
    table or sort. This shuffle is sized by row count and replaces the one Spark would add.
    A DataFrame that fits in one task is returned unchanged.
    """
    if size <= HELD_ROWS:
        return df
    return df.repartition(estimate_num_partitions(df.sparkSession, size), *keys)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int
) -> DataFrame | None:
    """Return the keys with more than ``rows_per_task`` rows, or None if there are none.

    ``ways`` is each key's salt bucket count. The result has a broadcast hint and a fixed size
    limit. Hot keys beyond the limit are treated as regular keys, which is slower but still correct.
    """
    num_buckets = least(ceil(count("*") / rows_per_task), lit(_MAX_SALT_BUCKETS))
    hot_keys = df.groupBy(*keys).agg(num_buckets.alias("ways")).filter(col("ways") > 1)
    top_keys = hot_keys.orderBy(desc("ways")).limit(_MAX_HOT_KEYS).toArrow()
    if top_keys.num_rows == 0:
        return None
    return broadcast(df.sparkSession.createDataFrame(top_keys, hot_keys.schema))


def salted_join(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Run an inner or left join, salting the hot keys of ``skewed`` to spread them across tasks.

    Adaptive query execution only splits large input partitions read directly from a shuffle.
    Salting also handles joins to an aggregate, and joins where a few rows have a high fan-out.

    The keys are counted first, so ``skewed`` should be cheap to read twice. Hot keys are salted
    with a hash of ``salt_by``, and only their matching rows in ``other`` are replicated.
    """
    keys = list(keys)
    hot_keys = find_hot_keys(skewed, keys, rows_per_task)
    if hot_keys is None:
        return skewed.join(other, keys, how)

    buckets_col, salt_col = (
        unique_column_name(prefix, skewed, other) for prefix in ("ways", "salt")
    )
    hot_keys = hot_keys.withColumnRenamed("ways", buckets_col)
    num_buckets = coalesce(buckets_col, lit(1))
    row_salt = pmod(xxhash64(lit("salt"), salt_by), num_buckets)
    all_salts = explode(sequence(lit(0), num_buckets - 1))
    salted = (
        skewed.join(hot_keys, keys, "left")
        .withColumn(salt_col, row_salt)
        .drop(buckets_col)
    )
    replicated = (
        other.join(hot_keys, keys, "left")
        .withColumn(salt_col, all_salts)
        .drop(buckets_col)
    )
    # Force a sort-merge join: Spark's broadcast size estimate ignores the replicated rows.
    return salted.join(replicated.hint("merge"), [*keys, salt_col], how).drop(salt_col)

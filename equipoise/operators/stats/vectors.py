"""Per-ticker return series stored as arrays. Array length is bounded by the calendar length."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    date_from_unix_date,
    explode,
    lit,
    size,
    struct,
    unix_date,
    zip_with,
)

from equipoise.calendars import Calendar
from equipoise.operators.common.kernels import slice_batches, on_calendar
from equipoise.sources.scratch import materialize


def build_sparse_series(returns: DataFrame) -> DataFrame:
    """Collect each ticker's ``returns`` and their Unix epoch ``days`` into parallel arrays."""
    entry = struct(unix_date("trade_date").alias("day"), "total_return")
    series = returns.groupBy("ticker").agg(collect_list(entry).alias("series"))
    return series.select(
        "ticker",
        col("series.day").alias("days"),
        col("series.total_return").alias("returns"),
    )


def build_unit_vectors(
    returns: DataFrame, min_observations: int, centred: bool = False
) -> tuple[DataFrame, Calendar]:
    """Return a materialized unit ``vector`` per ticker, and the dates that index its entries.

    Every date with any return has an entry, which is zero where the ticker has none. The dot
    product of two ``centred`` vectors is their correlation. Tickers with fewer than
    ``min_observations`` returns, or whose vector would have zero norm, are dropped.
    """
    series = materialize(build_sparse_series(returns), "series")
    days = series.select(explode("days").alias("day"))
    dates = Calendar.of(days.select(date_from_unix_date("day").alias("date")))
    epoch_days = np.array(list(dates), dtype="datetime64[D]").astype(np.int64)

    def normalize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, len(epoch_days)):
            matrix, _ = on_calendar(batch.to_pandas(use_threads=False), epoch_days)
            valid_mask = np.ptp(matrix, axis=1) > 0 if centred else matrix.any(axis=1)
            if valid_mask.any():
                matrix = matrix[valid_mask]
                if centred:
                    matrix -= matrix.mean(axis=1, keepdims=True)
                matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
                offsets = np.arange(len(matrix) + 1, dtype=np.int32) * len(epoch_days)
                vector = pa.ListArray.from_arrays(offsets, matrix.ravel())
                yield pa.record_batch(
                    {"ticker": batch["ticker"].filter(valid_mask), "vector": vector}
                )

    eligible_series = series.where(size("days") >= min_observations)
    vectors = eligible_series.mapInArrow(
        normalize_batches, "ticker string, vector array<double>"
    )
    return materialize(vectors, "vectors"), dates


def compute_gram_matrix(vectors: DataFrame, dimension: int) -> np.ndarray:
    """Sum the outer products of each row's ``vector``, which has ``dimension`` entries.

    Each task computes a partial matrix and Spark sums them, so only ``dimension`` squared values
    are collected to the driver, regardless of the row count.
    """

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimension, dimension))
        for batch in slice_batches(batches, dimension):
            matrix = np.asarray(batch["vector"].flatten()).reshape(
                len(batch), dimension
            )
            total += matrix.T @ matrix
        yield pa.record_batch({"cell": np.arange(total.size), "sum": total.ravel()})

    partial_sums = vectors.select("vector").mapInArrow(
        compute_partial_gram, "cell bigint, sum double"
    )
    cells = partial_sums.groupBy("cell").agg(F.sum("sum").alias("sum")).toArrow()
    gram = np.zeros(dimension * dimension)
    gram[cells["cell"].to_numpy()] = cells["sum"].to_numpy()
    return gram.reshape(dimension, dimension)


def dot(left: Column | str, right: Column | str) -> Column:
    """Return the dot product of two arrays of equal length."""
    return aggregate(
        zip_with(left, right, lambda a, b: a * b), lit(0.0), lambda acc, x: acc + x
    )

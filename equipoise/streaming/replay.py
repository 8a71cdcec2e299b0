"""Replay landed history through a streaming job, for backfills or test runs."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, percentile_approx

from equipoise.sources.files import MARK_SUCCESS, glob
from equipoise.sources.landed import read_landed_stream
from equipoise.streaming.base import StreamJob


def process_available_files(
    spark: SparkSession,
    job: StreamJob,
    landing_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 0,
) -> None:
    """Run ``job`` on the files that have arrived since its checkpoint, then stop."""
    stream = read_landed_stream(spark, landing_dir, job.source, files_per_batch)
    job.start(stream, checkpoint_dir).awaitTermination()


def split_by_time(df: DataFrame, column: str, num_slices: int) -> list[DataFrame]:
    """Split ``df`` on a date or timestamp column into roughly equal slices, oldest first.

    Rows with the same value always fall into the same slice.
    """
    time_col = col(column)
    fractions = [i / num_slices for i in range(1, num_slices)]
    quantiles = (
        df.agg(percentile_approx(time_col, fractions, 100)).first()[0]
        if fractions
        else None
    )
    if not quantiles:
        return [df]
    bounds = [
        lit(value.isoformat()).cast(df.schema[column].dataType) for value in quantiles
    ]
    inner_filters = [
        (time_col > lower) & (time_col <= upper) for lower, upper in pairwise(bounds)
    ]
    return [
        df.filter(condition)
        for condition in (time_col <= bounds[0], *inner_filters, time_col > bounds[-1])
    ]


def replay(
    job: StreamJob, deliveries: list[DataFrame], landing_dir: str, checkpoint_dir: str
) -> None:
    """Write each delivery to ``landing_dir`` and run ``job``, resuming from the checkpoint each time.

    Deliveries that were already written are not rewritten, so an interrupted replay can be rerun.
    """
    for i, df in enumerate(deliveries):
        delivery_dir = f"{landing_dir}/delivery-{i:05d}"
        if not glob(df.sparkSession, f"{delivery_dir}/_SUCCESS"):
            df.write.option(MARK_SUCCESS, "true").parquet(delivery_dir, mode="append")
        process_available_files(df.sparkSession, job, landing_dir, checkpoint_dir)

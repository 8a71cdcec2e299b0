"""Named side outputs that a job writes in addition to its main result."""

import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from equipoise.sources.files import overwrite_writer
from equipoise.sources.scratch import create_scratch_dir

log = logging.getLogger(__name__)


class Outputs:
    """A job's output directory. Defaults to a scratch directory deleted when Spark exits."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None):
        self.spark = spark
        self.folder = output_dir or create_scratch_dir(spark, "outputs")

    def path(self, name: str) -> str:
        """Return the path of the dataset ``name``."""
        return f"{self.folder}/{name}"

    def write(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite the Parquet dataset ``name`` with ``df`` and read it back."""
        overwrite_writer(df).parquet(self.path(name), partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def report(self, name: str, issues_df: DataFrame) -> None:
        """Write rows that need review and, if there are any, log a warning with their count."""
        count = self.write(name, issues_df).count()
        if count:
            log.warning("%s: %d, listed in %s", name, count, self.path(name))


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        targets = map(inheritable_thread_target(spark), actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]

"""Intermediate results, written to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from equipoise.sources.files import hadoop_path

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Make a new, empty folder under ``spark.checkpoint.dir`` that lasts until Spark exits."""
    scratch_dir = f"{_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, fs_path = hadoop_path(spark, scratch_dir)
    fs.mkdirs(fs_path)
    if cleanup := _cleanup.get():
        cleanup.callback(fs.delete, fs_path, True)
    else:
        fs.deleteOnExit(fs_path)
    return scratch_dir


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete scratch directories created in this block on exit; save results elsewhere first."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def materialize(
    df: DataFrame,
    prefix: str,
    partition_by: str | None = None,
    spark: SparkSession | None = None,
) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, by default in the same session.

    Besides truncating the lineage, Parquet gives downstream steps column pruning and accurate
    size statistics, which Spark uses to decide whether to use a broadcast join.
    """
    spark = spark or df.sparkSession
    scratch_dir = create_scratch_dir(spark, prefix)
    df.write.parquet(scratch_dir, mode="append", partitionBy=partition_by)
    return spark.read.schema(df.schema).parquet(scratch_dir)


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_root()


@cache
def _local_root() -> str:
    """Return a fallback temp directory for local mode when no checkpoint directory is set."""
    return Path(tempfile.mkdtemp(prefix="equipoise-")).as_uri()

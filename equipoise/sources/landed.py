"""Readers for the raw landing tables written by the fetchers, one Parquet dataset each."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from equipoise.functions.dates import timestamp_ntz_literal
from equipoise.sources.schemas import LANDED_SCHEMAS


def read_landed(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    fetched_before: datetime | None = None,
) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``.

    ``fetched_before`` excludes rows fetched at or after that time, to reproduce a past run.
    """
    df = spark.read.schema(LANDED_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
    if fetched_before is not None and "fetched_at" in df.columns:
        return df.filter(col("fetched_at") < timestamp_ntz_literal(fetched_before))
    return df


def read_landed_stream(
    spark: SparkSession, source_dir: str, table_name: str, files_per_batch: int = 0
) -> DataFrame:
    """Stream a landing table's Parquet files from ``source_dir`` and its subdirectories.

    ``files_per_batch`` limits the number of files per micro-batch; zero means no limit.
    """
    reader = spark.readStream.schema(LANDED_SCHEMAS[table_name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir, recursiveFileLookup=True)

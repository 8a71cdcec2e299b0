"""File I/O helpers that resolve paths through Spark's Hadoop file system configuration."""

import json
from contextlib import closing

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

# Write option that enables the _SUCCESS marker; some clusters disable it by default.
MARK_SUCCESS = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    fs_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return fs_path.getFileSystem(spark._jsc.hadoopConfiguration()), fs_path


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match ``pattern``."""
    fs, fs_path = hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(fs_path) or []
    )


def read_json_metadata(spark: SparkSession, path: str) -> dict:
    """Read a small JSON file; return ``{}`` if it is missing or a failed write left it empty."""
    fs, fs_path = hadoop_path(spark, path)
    if not fs.exists(fs_path):
        return {}
    with closing(fs.open(fs_path)) as stream:
        return json.loads(bytes(stream.readAllBytes()) or b"{}")


def write_json_metadata(spark: SparkSession, path: str, metadata: dict) -> None:
    """Write a small JSON file without starting a Spark job."""
    fs, fs_path = hadoop_path(spark, path)
    with closing(fs.create(fs_path)) as stream:
        stream.write(json.dumps(metadata).encode())


def partition_value(folder: str) -> str:
    """Extract the value from a ``column=value`` partition directory name."""
    return folder.rpartition("=")[2]


def read_partitions(
    spark: SparkSession, base_path: str, paths: list[str], schema: str
) -> DataFrame:
    """Read the given Parquet partitions, or return an empty DataFrame if there are none."""
    if not paths:
        return empty_dataframe(spark, schema)
    return spark.read.schema(schema).option("basePath", base_path).parquet(*paths)


def overwrite_writer(df: DataFrame) -> DataFrameWriter:
    """Return a full-overwrite writer that emits ``_SUCCESS``, regardless of session settings."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    return writer.option(MARK_SUCCESS, "true")


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that Catalyst recognizes as empty, so it can optimize away joins."""
    columns = [
        lit(None).cast(f.dataType).alias(f.name) for f in StructType.fromDDL(schema)
    ]
    return spark.range(1).select(*columns).limit(0)

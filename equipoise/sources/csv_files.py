"""CSV reader and writer with matching options, so that data round-trips."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from equipoise.sources.files import overwrite_writer

# By default, Spark trims whitespace on write, escapes with backslashes and ends a record at any
# newline. These options use RFC 4180 quoting and preserve every character.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Multiline CSV files are not splittable, so read parallelism depends on
# the number of files.
_ROWS_PER_FILE = 2_000_000


def write_csv(df: DataFrame, path: str, *partition_by: str) -> None:
    """Write ``df`` as CSV with a header, overwriting any previous export."""
    writer = overwrite_writer(df).option("maxRecordsPerFile", _ROWS_PER_FILE)
    writer.options(**_CSV_OPTIONS).partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read CSV files. Empty strings are read as null; a type mismatch fails the job."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine="true", mode="FAILFAST"
    )
    return reader.csv(path)

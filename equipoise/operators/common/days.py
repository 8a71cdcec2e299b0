"""Helpers for DataFrames with one row per date, small enough to broadcast or sort in one task."""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lead, row_number


def date_ordered_window(column: str = "date") -> WindowSpec:
    """Return an unpartitioned, date-ordered window. Use only on data with one row per date."""
    return Window.orderBy(column)


def build_date_index(df: DataFrame, column: str = "date") -> DataFrame:
    """Return a column's distinct dates with ``day_number``, ``previous_day`` and ``next_day``."""
    window = date_ordered_window(column)
    return (
        df.select(column)
        .distinct()
        .select(
            column,
            row_number().over(window).alias("day_number"),
            lag(column).over(window).alias("previous_day"),
            lead(column).over(window).alias("next_day"),
        )
    )


def filter_to_latest_date(df: DataFrame) -> DataFrame:
    """Return the rows with the latest ``date``. ``df`` is scanned twice."""
    return df.filter(col("date") == df.agg(F.max("date")).first()[0])

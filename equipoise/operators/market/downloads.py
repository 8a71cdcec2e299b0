"""Parse and merge bulk price downloads: wide CSV text with one column per field and ticker."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    inline,
    lit,
    max_by,
    posexplode,
    size,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from equipoise.functions.arrays import evaluate_once
from equipoise.functions.dates import parse_iso_date
from equipoise.functions.numbers import is_finite
from equipoise.operators.market.bars import BAR_KEY

CLOSE_FIELD = "Close"
_HEADER_LINES = 2
_DECIMAL = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def unpivot_closes(files: DataFrame) -> DataFrame:
    """Unpivot to one ``close`` per file, ``trade_date`` and ``ticker``, keeping ``fetched_at``.

    The first header line holds each column's field and the second its ticker. Lines with the
    wrong column count or no valid date are dropped, as are cells that are not finite numbers.
    Duplicate closes within a file resolve to the last occurrence, by line and then column.
    """
    fields, tickers = (split(get("lines", i), ",") for i in range(_HEADER_LINES))
    lines = (
        files.withColumn("lines", evaluate_once(split("body", r"\r?\n")))
        .withColumns(
            {"width": size(fields), "columns": _close_columns(fields, tickers)}
        )
        .select("*", posexplode("lines").alias("line_number", "line"))
        .filter(col("line_number") >= _HEADER_LINES)
        .withColumn("cells", evaluate_once(split("line", ",")))
        .withColumn("trade_date", parse_iso_date(get("cells", 0)))
        .filter((size("cells") == col("width")) & col("trade_date").isNotNull())
    )
    close_cells = transform(
        "columns", lambda c: c.withField("cell", get("cells", c["column"]))
    )
    cell = col("cell")
    return (
        lines.select(
            "file_id", "fetched_at", "trade_date", "line_number", inline(close_cells)
        )
        .withColumn("close", when(cell.rlike(_DECIMAL), cell.try_cast("double")))
        .filter(is_finite(col("close")))
        .groupBy("file_id", "fetched_at", *BAR_KEY)
        .agg(max_by("close", struct("line_number", "column")).alias("close"))
    )


def deduplicate_closes(closes: DataFrame) -> DataFrame:
    """Keep the most recently fetched close per date and ticker; break ties by highest file ID."""
    return closes.groupBy(*BAR_KEY).agg(
        max_by("close", struct("fetched_at", "file_id")).alias("close"),
        F.max("fetched_at").alias("fetched_at"),
    )


def merge_closes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert ``incoming`` closes into ``stored``, marking each row as inserted, updated or kept.

    A stored row is updated only if the incoming ``fetched_at`` is strictly later.
    """
    stored_ts = col("stored.fetched_at")
    incoming_ts = col("incoming.fetched_at")
    action = when(stored_ts.isNull(), "inserted").when(
        incoming_ts > stored_ts, "updated"
    )

    def merge_column(name: str) -> Column:
        stored_value = col(f"stored.{name}")
        incoming_value = col(f"incoming.{name}")
        return when(action.isNull(), stored_value).otherwise(incoming_value).alias(name)

    joined = stored.alias("stored").join(incoming.alias("incoming"), BAR_KEY, "full")
    return joined.select(
        *BAR_KEY,
        merge_column("close"),
        merge_column("fetched_at"),
        coalesce(action, lit("kept")).alias("action"),
    )


def _close_columns(fields: Column, tickers: Column) -> Column:
    """Return the position and ticker of each close price column."""
    close_tickers = zip_with(
        fields, tickers, lambda field, ticker: when(field == CLOSE_FIELD, ticker)
    )
    columns = transform(
        close_tickers, lambda t, i: struct(i.alias("column"), t.alias("ticker"))
    )
    return F.filter(columns, lambda column: column["ticker"] != "")

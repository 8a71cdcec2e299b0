"""Point-in-time mapping of symbols to securities, and price histories across symbol changes.

A security is identified by its current symbol. A symbol is resolved through its next rename after
the given date. If that rename reassigns the symbol to another stock, it cannot be resolved: on
that date it belonged to an earlier company for which there is no other data.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    isnull,
    lead,
    lit,
    max_by,
    sequence,
    sort_array,
    struct,
    substr,
    try_divide,
    when,
)

from equipoise.calendars import Calendar
from equipoise.functions.numbers import is_positive
from equipoise.operators.common.components import connected_components
from equipoise.operators.common.frames import create_local_dataframe
from equipoise.operators.common.skew import repartition_by_size
from equipoise.operators.market.actions import extract_renames, with_split_factor
from equipoise.sources.scratch import materialize

# Graph node ID prefixes. Current symbols sort first, so they become the component labels.
_PRESENT, _SINCE, _UNTIL = "0", "1", "2"


def build_symbol_spans(notices: DataFrame) -> DataFrame:
    """Build the ``spans`` of each ``ticker`` in a rename: a ``security`` and its ``until`` date.

    Renames are deduplicated per symbol and day, keeping the latest notice. Each rename splits a
    symbol's history into spans and links the ending span to the starting one, so chains of any
    length resolve as connected components. A symbol has at most one span per date.
    """
    renames = (
        extract_renames(notices).dropna(subset="ex_date").groupBy("ticker", "ex_date")
    )
    renames = renames.agg(max_by("new_ticker", "action_id").alias("new_ticker"))
    both_symbols = explode(array("ticker", "new_ticker")).alias("ticker")
    boundaries = renames.select(both_symbols, "ex_date").distinct()

    def build_node_id(
        prefix: str, symbol_col: str, date: Column = col("ex_date")
    ) -> Column:
        return concat(lit(prefix), date.cast("string"), lit(" "), symbol_col)

    next_boundary = lead("ex_date").over(
        Window.partitionBy("ticker").orderBy("ex_date")
    )
    span_end = coalesce(
        build_node_id(_UNTIL, "ticker", next_boundary), concat(lit(_PRESENT), "ticker")
    )
    span_edges = boundaries.select(build_node_id(_SINCE, "ticker"), span_end)
    rename_edges = renames.select(
        build_node_id(_UNTIL, "ticker"), build_node_id(_SINCE, "new_ticker")
    )
    components = connected_components(
        span_edges.union(rename_edges).toDF("one", "other"), "one", "other"
    )

    security = when(col("component").startswith(_PRESENT), substr("component", lit(2)))
    span = struct(col("ex_date").alias("until"), security.alias("security"))
    spans = boundaries.join(
        components, build_node_id(_UNTIL, "ticker") == col("node"), "left"
    ).groupBy("ticker")
    return materialize(
        spans.agg(sort_array(collect_list(span)).alias("spans")), "symbols"
    )


def with_security(df: DataFrame, spans: DataFrame, date_col: str) -> DataFrame:
    """Add the ``security`` that ``ticker`` referred to as of the date in ``date_col``.

    For an unresolved symbol it is null, and ``symbol_lost_on`` is the end of the symbol's span.
    """
    active_span = get(F.filter("spans", lambda span: span.until > col(date_col)), 0)
    security_columns = {
        "security": when(active_span.isNull(), col("ticker")).otherwise(
            active_span.security
        ),
        "symbol_lost_on": when(active_span.security.isNull(), active_span.until),
    }
    return df.join(spans, "ticker", "left").withColumns(security_columns).drop("spans")


def is_duplicate_security_close() -> Column:
    """Check whether the security has a valid close that day under a symbol that sorts earlier."""
    valid_symbol = when(col("problem").isNull(), col("ticker"))
    return col("ticker") > F.min(valid_symbol).over(
        Window.partitionBy("security", "trade_date")
    )


def map_closes_to_securities(
    closes: DataFrame,
    spans: DataFrame,
    listings: DataFrame,
    sessions: Calendar,
    estimated_rows: int = 0,
) -> DataFrame:
    """Add each close's ``security``, that security's ``delisted_on`` date and any ``problem``.

    ``estimated_rows`` is the approximate number of closes and determines the partition count.
    """
    problem = (
        when(~sessions.covers("trade_date"), "no_session")
        .when(~is_positive(col("close")), "no_close")
        .when(col("security").isNull(), "untraceable")
        .when(col("trade_date") >= col("delisted_on"), "delisted")
    )
    delistings = listings.select(col("ticker").alias("security"), "delisted_on")
    return (
        repartition_by_size(
            with_security(closes, spans, "trade_date"), estimated_rows, "security"
        )
        .join(delistings, "security", "left")
        .withColumn("problem", problem)
        .withColumn(
            "problem",
            coalesce("problem", when(is_duplicate_security_close(), "other_symbol")),
        )
    )


def build_price_histories(
    valid_closes: DataFrame, actions: DataFrame, spans: DataFrame, sessions: Calendar
) -> DataFrame:
    """Return each security's ``adjusted_close`` per session, from first close until delisting.

    ``valid_closes`` holds the rows from :func:`map_closes_to_securities` with no ``problem``.
    Sessions without a close are flagged as ``halted`` and forward-filled from the last close.
    """
    session_index = create_local_dataframe(
        valid_closes.sparkSession, enumerate(sessions), "number int, date date"
    )
    splits = with_security(actions, spans, "ex_date").withColumn(
        "ticker", col("security")
    )
    closes = valid_closes.withColumns(
        {"symbol": col("ticker"), "ticker": col("security")}
    )
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    return (
        with_split_factor(closes, splits)
        .join(broadcast(session_index.toDF("first", "trade_date")), "trade_date")
        .withColumn("stop", lead("first", default=len(sessions)).over(ticker_window))
        .withColumn("number", explode(sequence("first", col("stop") - 1)))
        .join(broadcast(session_index), "number")
        .filter(isnull("delisted_on") | (col("date") < col("delisted_on")))
        .select(
            "security",
            "date",
            col("symbol").alias("ticker"),
            (col("trade_date") < col("date")).alias("halted"),
            try_divide("close", "factor").alias("adjusted_close"),
        )
    )

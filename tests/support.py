"""Helpers for building small test inputs and comparing results."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date, datetime, time
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from equipoise.definitions import expand_sql_references
from equipoise.sources.schemas import LANDED_SCHEMAS

EARLY_TIMESTAMP = datetime(2023, 12, 1)


def day(month_and_day: str) -> date:
    """Parse MM-DD as a date in 2024."""
    return date.fromisoformat(f"2024-{month_and_day}")


def parse_timestamp(text: str) -> datetime:
    """Parse MM-DD HH:MM, with optional seconds, as a timestamp in 2024."""
    return datetime.fromisoformat(f"2024-{text}")


def make_bar(
    trade_date: date | str,
    ticker: str,
    close: float | None,
    fetch_time: str | None = None,
) -> tuple:
    """Build a ``price_bars`` row with equal OHLC prices, fetched at 17:00 that day by default."""
    trade_date = day(trade_date) if isinstance(trade_date, str) else trade_date
    fetched_at = (
        parse_timestamp(fetch_time)
        if fetch_time
        else datetime.combine(trade_date, time(17))
    )
    return (trade_date, ticker, close, close, close, close, 1000, fetched_at)


def make_share_payload(
    ticker: str, shares: float | str, fetch_time: str | None = None
) -> tuple:
    """Build a ``share_payloads`` row; ``shares`` is inserted into the JSON verbatim."""
    fetched_at = parse_timestamp(fetch_time) if fetch_time else EARLY_TIMESTAMP
    return (ticker, fetched_at, 200, f'{{"sharesOutstanding": {shares}}}')


def make_universe_page(*symbols: str) -> str:
    """Build an HTML page whose first table lists ``symbols``."""
    rows = "".join(
        f"<tr><td>Name</td><td><a href='#'>{s}</a>\n</td></tr>" for s in symbols
    )
    return (
        f"<html><table><tr><th>Security</th><th>Symbol</th></tr>{rows}</table></html>"
    )


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from rows, padding short rows with nulls."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row)) for row in rows]
    return pa.Table.from_pylist(records, to_arrow_schema(spark_schema))


def frame(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from rows; ``schema`` is a DDL string or the name of a landed table."""
    schema = LANDED_SCHEMAS.get(schema, schema)
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def write_landed_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all landed tables, empty unless provided, and return ``data_dir`` as a string."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in LANDED_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def write_market(
    data_dir: Path, bars: list[tuple], shares: dict, **tables: list[tuple]
) -> str:
    """Write market data with a single universe list containing the tickers in ``shares``."""
    return write_landed_tables(
        data_dir,
        price_bars=bars,
        universe_pages=[(1, "list", EARLY_TIMESTAMP, 200, make_universe_page(*shares))],
        share_payloads=[
            make_share_payload(ticker, count) for ticker, count in shares.items()
        ],
        **tables,
    )


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    rows = map(tuple, df.select(*(columns or df.columns)).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


@contextmanager
def stage_widths(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the task count of each stage run in the block."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    task_counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield task_counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    task_counts += [
        stage.numTasks for stage in stages if stage and stage.numCompletedTasks
    ]


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run SQL over the landed tables in DuckDB, expanding ``$name`` references to definitions."""
    with duckdb.connect() as conn:
        for name in LANDED_SCHEMAS:
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
        return conn.sql(expand_sql_references(sql)).to_arrow_table()


def build_return_matrix(data_dir: str, min_returns: int = 60) -> pd.DataFrame:
    """Pivot total returns into a ticker-by-date matrix, filling missing values with zero."""
    returns = run_sql(data_dir, "$total_returns").to_pandas()
    matrix = returns.pivot(index="ticker", columns="trade_date", values="total_return")
    return matrix.dropna(thresh=min_returns).fillna(0)


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that tables match, ignoring row order; floats use a relative tolerance of 1e-9."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = [
        (name, "ascending") for name in actual.column_names if name not in float_columns
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name].cast(actual[name].type)
        if name in float_columns:
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name

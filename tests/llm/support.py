"""Test helpers for building synthetic documents, especially edge cases."""

import random

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from equipoise.definitions import load_sql_definition
from equipoise.llm.tables import CORPUS_SCHEMAS
from tests.support import frame

_SYLLABLES = "the an in er on re ed ha at en es of or nt ea ti to it st io le is ou ar as".split()

# Names that operators use for output and intermediate columns, and one that needs quoting.
CONFLICTING_COLUMNS = (
    "key row salt ways count rank part score spans fingerprint masked rest sound earlier rare tail"
    " cohort bands kept script n_words n_tokens digest folder own notice license fits verdict a.b"
).split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of random syllables; texts from different seeds share no passages."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )
    return " ".join(
        word + rng.choices(["", ",", ".", ".\n"], [30, 2, 2, 1])[0] for word in words
    )


def make_edge_case_rows() -> list[tuple]:
    """Return (id, text) rows with nulls, blanks, duplicate rows and IDs, Unicode and long texts."""
    return [
        (1, generate_text(1)),
        (1, generate_text(1)),
        (1, generate_text(2)),
        (None, generate_text(3)),
        (None, None),
        (4, None),
        (5, ""),
        (6, " \t\r\n\x0b\x0c"),
        (7, "One"),
        (8, "ÉCOLE Straße İ\u00a0x \U0001d400 中文\x00 <|endoftext|>  e\u0301 \u0301"),
        (2**62, generate_text(4, 30_000)),
        (-9, "x" * 20_000),
    ]


def make_documents_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a DataFrame with the ``documents`` schema, padding short rows with nulls."""
    return frame(spark, rows, CORPUS_SCHEMAS["documents"])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add extra columns whose names are likely to collide with an operator's own columns."""
    return df.select("*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS))


def read_corpus_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a corpus table without Spark."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
    return list(zip(*arrow_table.to_pydict().values()))


def run_sql_definition(data_dir: str, name: str) -> pa.Table:
    """Run a SQL definition over the corpus tables in DuckDB."""
    with duckdb.connect() as connection:
        for table in CORPUS_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'"
            )
        return connection.sql(load_sql_definition(name)).to_arrow_table()

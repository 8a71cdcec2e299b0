"""Index storage: three dated tables and the published reports, under one root directory."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from equipoise.calendars import Calendar
from equipoise.scope import IndexRules
from equipoise.sources.csv_files import read_csv, write_csv
from equipoise.sources.dated_table import DatedTable
from equipoise.sources.files import glob, empty_dataframe, overwrite_writer
from equipoise.sources.outputs import Outputs
from equipoise.sources.schemas import (
    DISPLAY_LABELS,
    INDEX_TABLE_SCHEMAS,
    REPORT_SCHEMAS,
)
from equipoise.sources.scratch import create_scratch_dir

REPORT_FORMATS = ("parquet", "csv")
CUMULATIVE_BASES = ("second", "first")

# Only the panel grows with the number of tickers; a year of members or levels is one small file.
_PARTITION_PERIODS = {
    "stocks_base": "month",
    "index_stocks": "year",
    "index_values": "year",
}


@dataclass(frozen=True)
class StoreLayout:
    """Table and report locations for one index. Multiple indices may share a panel.

    Attributes:
        panel_table: Subdirectory of the panel table within the store.
        members_table: Subdirectory of the index members table.
        levels_table: Subdirectory of the index levels table.
        report_dir: Output directory for reports; defaults to one within the store.
        cumulative_base: Base level for the performance report's cumulative returns, either
            ``"second"`` or ``"first"``.
    """

    panel_table: str = "stocks_base"
    members_table: str = "index_stocks"
    levels_table: str = "index_values"
    report_dir: str | None = None
    cumulative_base: str = CUMULATIVE_BASES[0]

    def __post_init__(self):
        names = {self.panel_table, self.members_table, self.levels_table}
        if len(names) < 3 or not all(name.isidentifier() for name in names):
            raise ValueError(f"the tables need three different plain names: {self}")
        if self.cumulative_base not in CUMULATIVE_BASES:
            raise ValueError(
                f"the cumulative base is one of {CUMULATIVE_BASES}: {self}"
            )


DEFAULT_LAYOUT = StoreLayout()


class ReportSet:
    """Published reports, each in its own subdirectory with display labels as column names."""

    def __init__(
        self, spark: SparkSession, report_dir: str, file_format: str = "parquet"
    ):
        if file_format not in REPORT_FORMATS:
            raise ValueError(
                f"reports are written as one of {REPORT_FORMATS}, not {file_format!r}"
            )
        self.spark = spark
        self.folder = report_dir
        self.file_format = file_format

    def replace(self, name: str, report_df: DataFrame) -> None:
        """Overwrite one report, leaving the others unchanged."""
        labelled_df = report_df.toDF(*self._labelled_schema(name).names)
        if self.file_format == "csv":
            write_csv(labelled_df, f"{self.folder}/{name}")
        else:
            overwrite_writer(labelled_df).parquet(f"{self.folder}/{name}")

    def read(self, name: str) -> DataFrame:
        """Read a report with its internal column names; an unpublished report reads as empty."""
        path = f"{self.folder}/{name}"
        schema = self._labelled_schema(name)
        if not glob(self.spark, path):
            return empty_dataframe(self.spark, REPORT_SCHEMAS[name])
        if self.file_format == "csv":
            report_df = read_csv(self.spark, path, schema).fillna("")
        else:
            report_df = self.spark.read.schema(schema).parquet(path)
        return report_df.toDF(*StructType.fromDDL(REPORT_SCHEMAS[name]).names)

    @staticmethod
    def _labelled_schema(name: str) -> StructType:
        schema = StructType.fromDDL(REPORT_SCHEMAS[name])
        return StructType(
            [
                StructField(DISPLAY_LABELS.get(f.name, f.name), f.dataType)
                for f in schema
            ]
        )


class IndexStore:
    """All datasets persisted by the daily job. Uses a scratch directory if no path is given.

    Attributes:
        stocks_base: Close, share count and market cap per calendar date and ticker.
        index_stocks: Index members and their ranks per date.
        index_values: The index level per date.
        reports: The published reports.
        problems: Records excluded by the latest run, with the reasons.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str | None = None,
        report_format: str = "parquet",
        layout: StoreLayout = DEFAULT_LAYOUT,
    ):
        self.spark = spark
        self.is_scratch = not store_dir
        self.folder = store_dir or create_scratch_dir(spark, "store")
        self.layout = layout
        subfolders = layout.panel_table, layout.members_table, layout.levels_table
        self.tables = {
            name: DatedTable(
                spark, f"{self.folder}/{subfolder}", INDEX_TABLE_SCHEMAS[name], period
            )
            for (name, period), subfolder in zip(_PARTITION_PERIODS.items(), subfolders)
        }
        self.stocks_base = self.tables["stocks_base"]
        self.index_stocks = self.tables["index_stocks"]
        self.index_values = self.tables["index_values"]
        is_main_index = layout.levels_table == DEFAULT_LAYOUT.levels_table
        suffix = "" if is_main_index else f"_{layout.levels_table}"
        report_dir = layout.report_dir or f"{self.folder}/reports{suffix}"
        self.reports = ReportSet(spark, report_dir, report_format)
        self.problems = Outputs(spark, f"{self.folder}/problems{suffix}")

    def check_rules(self, rules: IndexRules, up_to: str = "index_values") -> None:
        """Raise ``RulesMismatchError`` if ``up_to`` or an upstream table has different rules."""
        names = list(self.tables)
        for name in names[: names.index(up_to) + 1]:
            self.tables[name].check(self._definition(name, rules))

    def record_rules(self, name: str, rules: IndexRules) -> None:
        """Save the applicable ``rules`` in a table's metadata before writing to it."""
        self.tables[name].record(self._definition(name, rules))

    def levels(self, dates: Calendar | None = None) -> DataFrame:
        """Read the stored index ``value`` for each ``date``."""
        return self.index_values.read(dates)

    def members(self, dates: Calendar | None = None) -> DataFrame:
        """Read the index members, renaming ``tickers`` to ``ticker`` to match other tables."""
        return self.index_stocks.read(dates).withColumnRenamed("tickers", "ticker")

    def create_views(self) -> None:
        """Register a snapshot of each table as a temporary view for ``spark.sql``."""
        for name, table in self.tables.items():
            table.read().createOrReplaceTempView(name)

    def _definition(self, name: str, rules: IndexRules) -> dict:
        """Return the settings a table depends on, excluding those of its upstream tables."""
        return {
            "stocks_base": {"max_age_days": rules.max_age_days},
            "index_stocks": {"panel": self.layout.panel_table, "top_n": rules.top_n},
            "index_values": {
                "members": self.layout.members_table,
                "base_value": rules.base_value,
            },
        }[name]

"""Parquet tables that are loaded incrementally, one or more complete dates at a time."""

import posixpath
from collections import Counter
from collections.abc import Callable
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, trunc

from equipoise.calendars import Calendar
from equipoise.sources.files import (
    MARK_SUCCESS,
    glob,
    hadoop_path,
    partition_value,
    read_partitions,
    read_json_metadata,
    write_json_metadata,
)


class RulesMismatchError(ValueError):
    """Raised when the requested rules differ from those a table was created with."""


class DatedTable:
    """A table with a ``date`` column, in which each date is written atomically.

    Each write goes to its own directory, ``load=<number>-<kind>/period=<first day>/``, and is
    committed once Spark writes the load's ``_SUCCESS`` marker. Readers therefore never see a
    partial write, and data files are immutable. The first write creates the table; until then
    it reads as empty. Concurrent writers are not supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        period: Literal["month", "year"],
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.period = period
        self._own_loads: set[str] = set()

    def read(self, dates: Calendar | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally filtered to ``dates``."""
        return self._rows(self._folders(dates), dates)

    def check(self, rules: dict) -> bool:
        """Return whether rules are stored; raise ``RulesMismatchError`` if they differ."""
        stored_rules = read_json_metadata(self.spark, f"{self.path}/_rules.json")
        if stored_rules and stored_rules != rules:
            raise RulesMismatchError(
                f"{self.path} is kept under {stored_rules}, not {rules}"
            )
        return bool(stored_rules)

    def record(self, rules: dict) -> None:
        """Save ``rules`` before a write, unless they are already stored; see :meth:`check`."""
        if not self.check(rules):
            write_json_metadata(self.spark, f"{self.path}/_rules.json", rules)

    def missing(self, dates: Calendar) -> Calendar:
        """Return the subset of ``dates`` with no stored rows."""
        return dates - Calendar.of(self.read(dates)) if self._folders(dates) else dates

    def fill(
        self, dates: Calendar, build_df: Callable[[Calendar], DataFrame]
    ) -> Calendar:
        """Append rows for any of ``dates`` not yet stored, and return those dates.

        Existing dates are never overwritten. ``build_df`` is called with only the missing
        dates, and is not called if there are none.
        """
        missing_dates = self.missing(dates)
        if missing_dates:
            self._write(
                build_df(missing_dates).filter(missing_dates.covers("date")), "append"
            )
        return missing_dates

    def replace(self, df: DataFrame) -> None:
        """Insert or replace every date in ``df``, leaving other dates unchanged."""
        self._write(df, "replace")

    def compact(self) -> None:
        """Compact periods that span multiple loads into a single load, without changing the data.

        Once that load is committed, readers skip the older directories for its periods. Those
        written by this instance are deleted. Another job may still be reading those from earlier
        runs, so their cleanup is left to the caller; see :meth:`replaced_folders`.
        """
        folders = self._folders(None)
        load_counts = Counter(map(partition_value, folders))
        if fragmented := [
            folder for folder in folders if load_counts[partition_value(folder)] > 1
        ]:
            self._write(self._rows(fragmented), "compact")
        active_loads = set(map(_parse_load_id, self._folders(None)))
        for folder in self.replaced_folders():
            if _parse_load_id(folder) in self._own_loads:
                stale_dir = (
                    folder
                    if _parse_load_id(folder) in active_loads
                    else posixpath.dirname(folder)
                )
                fs, fs_path = hadoop_path(self.spark, stale_dir)
                fs.delete(fs_path, True)

    def replaced_folders(self) -> list[str]:
        """Return the directories superseded by compaction, which new readers ignore."""
        return sorted(set(self._finished_folders("*")).difference(self._folders(None)))

    def next_load(self, load_type: str) -> str:
        """Return the next load's path, numbered after all loads, including uncommitted ones."""
        load_ids = map(partition_value, glob(self.spark, f"{self.path}/load=*"))
        last_sequence = max(
            (int(load_id.partition("-")[0]) for load_id in load_ids), default=0
        )
        return f"{self.path}/load={last_sequence + 1:08d}-{load_type}"

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer that partitions ``df`` by period and sorts it by date.

        Rebalancing splits a large period over many files and keeps a small one in a single
        file. Sorting lets readers use Parquet statistics to skip other dates in the period.
        """
        return (
            df.withColumn("period", trunc("date", self.period))
            .hint("rebalance", "period")
            .sortWithinPartitions("period", "date")
            .write.option(MARK_SUCCESS, "true")
            .partitionBy("period")
        )

    def _write(self, df: DataFrame, load_type: str) -> None:
        load_path = self.next_load(load_type)
        self.writer(df).parquet(load_path)
        self._own_loads.add(partition_value(load_path))

    def _rows(self, folders: list[str], dates: Calendar | None = None) -> DataFrame:
        schema = f"{self.schema}, load string, period date"
        df = read_partitions(self.spark, self.path, folders, schema)
        if dates is not None:
            df = df.filter(dates.covers("date"))
        oldest_by_period = {
            partition_value(folder): folder for folder in reversed(folders)
        }
        later_load_ids = map(
            _parse_load_id, set(folders).difference(oldest_by_period.values())
        )
        if any(load_id.endswith("-replace") for load_id in later_load_ids):
            latest_load_per_date = df.groupBy("date").agg(F.max("load").alias("load"))
            df = df.join(broadcast(latest_load_per_date), ["date", "load"], "left_semi")
        return df.drop("load", "period")

    def _folders(self, dates: Calendar | None) -> list[str]:
        """List the active partition directories that may contain ``dates``, oldest load first."""
        periods = {str(self._period_of(day)) for day in dates or ()}
        folders = self._finished_folders(
            "*" if dates is None else "{" + ",".join(periods) + "}"
        )
        compacted = {
            partition_value(f): f
            for f in folders
            if _parse_load_id(f).endswith("-compact")
        }
        return [f for f in folders if f >= compacted.get(partition_value(f), "")]

    def _finished_folders(self, period_glob: str) -> list[str]:
        committed = set(
            map(_parse_load_id, glob(self.spark, f"{self.path}/load=*/_SUCCESS"))
        )
        folders = (
            glob(self.spark, f"{self.path}/load=*/period={period_glob}")
            if committed
            else []
        )
        return [folder for folder in folders if _parse_load_id(folder) in committed]

    def _period_of(self, day: date) -> date:
        return date(day.year, day.month if self.period == "month" else 1, 1)


def _parse_load_id(path: str) -> str:
    """Extract the ``<number>-<kind>`` load ID from a partition or ``_SUCCESS`` marker path."""
    return partition_value(posixpath.dirname(path))

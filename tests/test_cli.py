"""Tests for the command-line interface."""

import re
from pathlib import Path

import pytest

from equipoise.catalog import JOBS
from equipoise.cli import main
from tests.support import make_bar, day, collect_sorted_rows, write_market


@pytest.fixture
def data_dir(spark, tmp_path):
    closes = [
        ("01-02", "A", 10),
        ("01-03", "A", 12),
        ("01-02", "B", 5),
        ("01-03", "B", 5),
    ]
    return write_market(
        tmp_path / "data", [make_bar(*row) for row in closes], {"A": 1, "B": 1}
    )


def test_store_can_be_updated_and_queried(data_dir, tmp_path, capsys):
    store_dir = f"{tmp_path}/store"
    assert (
        main(
            ["update", data_dir, store_dir, "2024-01-02", "2024-01-03", "--top-n", "1"]
        )
        == 0
    )
    capsys.readouterr()
    assert (
        main(["sql", store_dir, "SELECT -value AS v FROM index_values", "--sort", "v"])
        == 0
    )
    assert re.findall(r"-\d+\.0", capsys.readouterr().out) == ["-120.0", "-100.0"]


def test_update_uses_custom_table_names_and_rejects_rule_changes(
    spark, data_dir, tmp_path, caplog
):
    update_args = ["update", data_dir, f"{tmp_path}/store", "2024-01-02", "2024-01-03"]
    update_args += ["--members-table", "solo_stocks", "--levels-table", "solo_values"]
    update_args += ["--report-dir", f"{tmp_path}/out", "--cumulative-base", "first"]
    assert main([*update_args, "--top-n", "1"]) == 0
    report = spark.read.parquet(f"{tmp_path}/out/index_performance")
    assert collect_sorted_rows(report, "cumulative_pct_return") == [(20,)]
    assert main(update_args) == 1
    assert "solo_stocks is kept under" in caplog.text


def test_job_reads_parameters_and_scope_from_options(spark, data_dir, tmp_path):
    options = ["--sizes", "1", "--end", "2024-01-03", "--base-value", "10"]
    assert (
        main(
            ["run", "index_size_sweep", data_dir, *options, "--save", f"{tmp_path}/out"]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/out").filter("value > 10")
    ) == [
        ("1", day("01-03"), 12),
        ("all", day("01-03"), 11),
    ]


def test_exceeded_lookback_logs_error_and_exits_nonzero(data_dir, tmp_path, caplog):
    assert (
        main(["update", data_dir, f"{tmp_path}/store", "2024-01-02", "2024-01-14"]) == 1
    )
    assert "[2024-01-13..2024-01-14]" in caplog.text


@pytest.mark.parametrize(
    "command", ["update data store", "run index_values data --start"]
)
def test_invalid_date_is_rejected_before_spark_starts(command):
    with pytest.raises(SystemExit, match="2"):
        main([*command.split(), "2024-13-01"])


def test_readme_lists_every_job():
    readme = Path(__file__).parents[1].joinpath("README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"- `{name}`:" not in readme] == []


@pytest.mark.parametrize("name", JOBS)
def test_every_job_has_help_text(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        main(["run", name, "--help"])
    assert "Returns:" in capsys.readouterr().out

"""Tests for the tables maintained by the ingest and validation jobs across multiple runs."""

import csv
import math
from pathlib import Path
from types import SimpleNamespace

import pytest

from equipoise.plans.ingest import jobs
from equipoise.plans.quality.jobs import bar_validation
from equipoise.sources.csv_files import read_csv, write_csv
from equipoise.sources.scratch import (
    materialize,
    create_scratch_dir,
    short_lived_scratch,
)
from tests.support import (
    make_bar,
    day,
    frame,
    make_share_payload,
    parse_timestamp,
    collect_sorted_rows,
    write_landed_tables,
)


def test_ingest_deduplicates_payloads_and_quarantines_malformed_ones(spark, tmp_path):
    # The second payload is deliberately truncated.
    initial_payloads = [
        make_share_payload("A", 1, "01-01 04:00"),
        ("B", parse_timestamp("01-01 04:00"), 200, '{"cut'),
    ]
    for run_index, payloads in enumerate(
        [
            initial_payloads,
            [*initial_payloads, make_share_payload("A", 2, "01-20 04:00")],
        ]
    ):
        data_dir = write_landed_tables(
            tmp_path / f"data{run_index}", share_payloads=payloads * 2
        )
        ingested_df = jobs.payload_ingest(spark, data_dir, out_dir=str(tmp_path))
    assert collect_sorted_rows(
        ingested_df, "ticker", "status", "shares_outstanding"
    ) == [
        ("A", "ok", 1),
        ("A", "ok", 2),
        ("B", "malformed", None),
    ]
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantined_payloads")
    assert collect_sorted_rows(quarantined_df, "payload") == [('{"cut',)]


def test_shares_cache_is_independent_of_refresh_timing(spark, tmp_path):
    payloads = [
        make_share_payload("A", 5, "01-01 04:00"),
        make_share_payload("B", 7, "01-01 04:00"),
        make_share_payload("NEVER", 0, "01-01 04:00"),
        make_share_payload("A", 0, "02-01 04:00"),
        make_share_payload("B", 0, "02-01 04:00"),
        make_share_payload("A", 0, "02-20 04:00"),
        make_share_payload("B", 8, "02-20 04:00"),
        make_share_payload("B", 0, "02-21 04:00"),
    ]
    for run_index, batch in enumerate([payloads[:5], payloads, payloads]):
        data_dir = write_landed_tables(
            tmp_path / f"data{run_index}", share_payloads=batch * 2
        )
        cache = jobs.shares_cache_merge(spark, data_dir, out_dir=str(tmp_path))
    assert collect_sorted_rows(cache) == [
        ("A", 5, parse_timestamp("01-01 04:00"), 2),
        ("B", 8, parse_timestamp("02-20 04:00"), 1),
    ]


def test_late_arriving_lookup_is_merged_in_order_and_rewrites_only_its_bucket(
    spark, tmp_path
):
    first_batch = [
        make_share_payload("A", 5, "01-01 04:00"),
        make_share_payload("A", 0, "03-01 04:00"),
        make_share_payload("B", 7),
    ]
    # Corrupt the previously processed rows to verify that they are not parsed again.
    second_batch = [(*row[:3], "spoiled") for row in first_batch] + [
        make_share_payload("A", 9, "02-01 04:00")
    ]
    files_per_run = []
    for batch in (first_batch, second_batch):
        data_dir = write_landed_tables(tmp_path / "data", share_payloads=batch)
        cache = jobs.shares_cache_merge(
            spark, data_dir, out_dir=str(tmp_path), buckets=1000
        )
        files_per_run.append(set(tmp_path.glob("shares_cache/*/*.parquet")))
    assert collect_sorted_rows(
        cache, "ticker", "shares_outstanding", "failures_since"
    ) == [
        ("A", 9, 1),
        ("B", 7, 0),
    ]
    assert len(files_per_run[0] & files_per_run[1]) == 1


def test_price_merge_is_idempotent_and_rewrites_only_affected_partitions(
    spark, tmp_path
):
    bars = [
        make_bar("01-02", "A", 1),
        make_bar("01-03", "A", 2),
        make_bar("01-03", "B", 3, "01-04 09:00"),
    ]
    body = "Price,Close,Close,Close\nTicker,A,B,C\n2024-01-03,20,30,40"
    files = [
        (1, parse_timestamp("01-04 09:00"), body),
        (2, parse_timestamp("01-05 09:00"), "Try again later"),
    ]
    jobs.price_merge(
        spark,
        write_landed_tables(tmp_path / "old", price_bars=bars),
        out_dir=str(tmp_path),
    )
    unaffected_files = list(tmp_path.glob("closes/trade_date=2024-01-02/*.parquet"))

    data_dir = write_landed_tables(tmp_path / "new", price_files=files)
    for expected_actions in (["kept", "updated", "kept", "inserted"], ["kept"] * 4):
        merged = collect_sorted_rows(
            jobs.price_merge(spark, data_dir, out_dir=str(tmp_path))
        )
        assert [(row[2], row[4]) for row in merged] == list(
            zip([1, 20, 3, 40], expected_actions)
        )
    assert (
        list(tmp_path.glob("closes/trade_date=2024-01-02/*.parquet"))
        == unaffected_files
    )

    jobs.price_unpivot(spark, data_dir, out_dir=str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/files_without_closes"), "file_id"
    ) == [(2,)]


def test_every_distinct_bar_is_either_accepted_or_quarantined(spark, tmp_path):
    bars = [
        make_bar("01-02", "FINE", 1),
        make_bar("01-02", "NAN", math.nan),
        make_bar("01-02", "ZERO", 0),
    ]
    data_dir = write_landed_tables(tmp_path / "data", price_bars=bars * 2)
    bar_validation(spark, data_dir, out_dir=str(tmp_path))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/checked_bars"), "ticker", "verdict"
    ) == [
        ("FINE", "accepted"),
        ("NAN", "quarantined"),
        ("ZERO", "quarantined"),
    ]
    violation_counts = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/fault_counts")
    )
    assert violation_counts == [("no_close", 1), ("no_range", 1), ("not_positive", 1)]


def test_csv_round_trip_is_lossless_with_spark_and_stdlib_readers(spark, tmp_path):
    texts = [
        " a ",
        'b, "c"',
        "d\ne",
        "f\r\ng",
        "h\ri",
        "j\\",
        '""',
        "#k",
        "ü中\U0001d400",
        "null",
    ]
    numbers = [0.1 + 0.2, 1e-300, -1.7976931348623157e308, math.inf]
    rows = [(day("01-02"), text, number) for text in texts for number in numbers]
    df = frame(spark, rows, "date date, text string, number double")
    path = f"{tmp_path}/export"
    write_csv(df.limit(1), path)
    write_csv(df, path)
    assert collect_sorted_rows(read_csv(spark, path, df.schema)) == sorted(rows)

    records = []
    for file in Path(path).glob("*.csv"):
        with file.open(newline="", encoding="utf-8") as csv_file:
            records += [
                (r["text"], float(r["number"])) for r in csv.DictReader(csv_file)
            ]
    assert sorted(records) == sorted(row[1:] for row in rows)


def test_materialize_writes_to_checkpoint_dir(spark):
    [file] = materialize(spark.range(1, numPartitions=1), "numbers").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_short_lived_scratch_removes_only_dirs_created_in_its_context(spark):
    dir_before = Path(create_scratch_dir(spark, "earlier"))
    with short_lived_scratch():
        dir_inside = Path(create_scratch_dir(spark, "inside"))
        assert dir_inside.exists()
    dir_after = Path(create_scratch_dir(spark, "later"))
    assert [path.exists() for path in (dir_before, dir_inside, dir_after)] == [
        True,
        False,
        True,
    ]


def test_create_scratch_dir_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(SimpleNamespace(conf={}, sparkContext=context), "numbers")

"""Tests for parsing HTML pages, JSON payloads and bulk downloads. Malformed inputs are synthetic."""

import json

from equipoise.operators.market import downloads, shares, universe
from equipoise.plans.ingest import jobs
from tests.support import (
    EARLY_TIMESTAMP,
    day,
    frame,
    make_universe_page,
    make_share_payload,
    parse_timestamp,
    collect_sorted_rows,
    write_landed_tables,
)


def make_pages_df(spark, *html_pages):
    rows = [
        (page_id, f"list{page_id}", EARLY_TIMESTAMP, 200, html)
        for page_id, html in enumerate(html_pages)
    ]
    return frame(spark, rows, "universe_pages")


def test_parses_first_symbol_column_of_first_table(spark):
    html = """
        <TABLE title="a > b"><thead><TR><Th>Former Symbol</Th><th> <b>Symbol</b>
        </th><th>Symbol</th></TR></thead>
        <tr><td>OLD</td><td><a href='x>y'>BRK.B.X</a> </td><td>SECOND</td></tr>
        <tr><th>OLD</th><TD>é a</TD></tr>
        <tr><td>SHORT</td></tr>
        <tr><td></td><td> </td></tr>
        <tr><td></td><td>BRK-B-X</td></tr></TABLE>
    """
    lists = universe.parse_current_lists(
        make_pages_df(spark, html + make_universe_page("LATER"))
    )
    assert collect_sorted_rows(lists, "ticker") == [("BRK-B-X",), ("é a",)]


def test_large_list_is_not_truncated(spark):
    html = make_universe_page(*[f"S{number}" for number in range(30_000)])
    assert universe.parse_current_lists(make_pages_df(spark, html)).count() == 30_000


def test_failed_fetches_leave_list_unchanged_and_are_reported(spark, tmp_path):
    fetches = [
        (1, "list", parse_timestamp("01-01 00:00"), 200, make_universe_page("OLD")),
        (2, "list", parse_timestamp("01-01 00:00"), 200, make_universe_page("NEW")),
        (3, "list", parse_timestamp("02-01 00:00"), None, make_universe_page("ERROR")),
        (4, "list", parse_timestamp("03-01 00:00"), 200, None),
        (
            5,
            "list",
            parse_timestamp("04-01 00:00"),
            200,
            "<table><tr><td>symbol</td></tr></table>",
        ),
    ]
    data_dir = write_landed_tables(tmp_path / "data", universe_pages=fetches)
    lists = jobs.universe_from_html(spark, data_dir, out_dir=str(tmp_path))
    assert collect_sorted_rows(lists) == [("list", "NEW", 2)]
    invalid_pages = spark.read.parquet(f"{tmp_path}/unusable_pages")
    assert collect_sorted_rows(invalid_pages, "page_id", "problem") == [
        (3, "http_error"),
        (4, "no_table"),
        (5, "no_symbol_column"),
    ]


def test_invalid_latest_payload_drops_only_its_ticker_and_is_reported(spark, tmp_path):
    payloads = [
        make_share_payload("FINE", "1e3"),
        make_share_payload("NEGATIVE", -5),
        make_share_payload("QUOTED", '"12"'),
        make_share_payload("ZERO", 0),
        make_share_payload("BROKEN", 7),
        make_share_payload("BROKEN", "7,", "01-01 00:00"),
    ]
    data_dir = write_landed_tables(tmp_path / "data", share_payloads=payloads)
    share_counts = jobs.shares_from_json(spark, data_dir, out_dir=str(tmp_path))
    assert collect_sorted_rows(share_counts, "ticker", "shares_outstanding") == [
        ("FINE", 1000),
        ("NEGATIVE", -5),
    ]
    rejected_tickers = spark.read.parquet(f"{tmp_path}/tickers_without_shares")
    assert collect_sorted_rows(rejected_tickers, "ticker", "problem") == [
        ("BROKEN", "malformed"),
        ("QUOTED", "no_share_count"),
        ("ZERO", "no_share_count"),
    ]


COMPLETE_PAYLOAD = (
    '{"longName": "A \\u00e9\\"", "address": {"city": "B", "lines": [1, null]},'
    ' "other": {"x": [true, "y"]}, "sharesOutstanding": 12.5, "fullTimeEmployees": 3}'
)


def test_mutated_payload_status_matches_strict_json_parser(spark):
    def get_expected_status(text):
        try:
            return "ok" if isinstance(json.loads(text), dict) else "malformed"
        except ValueError:
            return "malformed"

    texts = {
        COMPLETE_PAYLOAD[:offset] + inserted + COMPLETE_PAYLOAD[offset + num_deleted :]
        for offset in range(len(COMPLETE_PAYLOAD) + 1)
        for num_deleted in range(4)
        for inserted in ("", *"{}[],:\"'\\ 0e-\n", "]}", "{}", "},")
    }
    payloads = frame(
        spark, [("A", EARLY_TIMESTAMP, 200, text) for text in texts], "share_payloads"
    )
    statuses = collect_sorted_rows(
        shares.parse_company_facts(payloads), "payload", "status"
    )
    assert dict(statuses) == {text: get_expected_status(text) for text in texts}


def test_unexpected_address_format_affects_only_city(spark):
    cities = {
        '{"city": "A", "city": "B"}': "B",
        '[{"city": "A"}]': None,
        '"A"': None,
        "{}": None,
    }
    payloads = [
        make_share_payload(address, f'7, "address": {address}') for address in cities
    ]
    facts = shares.parse_company_facts(frame(spark, payloads, "share_payloads"))
    assert (
        dict(
            collect_sorted_rows(
                facts.filter("shares_outstanding = 7"), "ticker", "city"
            )
        )
        == cities
    )


def test_only_undecodable_field_is_null_and_injected_end_marker_is_rejected(spark):
    expected = {
        '{"sharesOutstanding":5,"longName":{"a":1,"a":2}}': ("ok", 5, None),
        '{"longName":{"x":{"a":1,"a":2},"longName":"in"},"sharesOutstanding":5}': (
            "ok",
            5,
            None,
        ),
        '{"sharesOutstanding":5},{"end_of_document":1}]}': ("malformed", None, None),
        '{}], "wrapped_document": [{"sharesOutstanding":5}': ("malformed", None, None),
    }
    payloads = frame(
        spark,
        [("A", EARLY_TIMESTAMP, 200, text) for text in expected],
        "share_payloads",
    )
    facts = shares.parse_company_facts(payloads).collect()
    assert {
        f.payload: (f.status, f.shares_outstanding, f.long_name) for f in facts
    } == expected


def test_free_float_adjustment_requires_valid_percentage(spark):
    percents = {"HALF": 50, "NONE": 0, "OVER": 140, "TEXT": '"50"'}
    payloads = [
        make_share_payload(ticker, f'10, "floatPercent": {p}')
        for ticker, p in percents.items()
    ]
    share_counts = shares.parse_free_float_lookups(
        frame(spark, payloads, "share_payloads")
    )
    assert dict(collect_sorted_rows(share_counts, "ticker", "shares_outstanding")) == {
        "HALF": 5,
        "NONE": 10,
        "OVER": 10,
        "TEXT": 10,
    }


def test_unpivot_closes_keeps_last_numeric_close_per_ticker_from_complete_lines(spark):
    lines = [
        "Price,Adj Close,Close,Close,Close,Close",
        "Ticker,A,A,B,A,",
        "Date,,,,,",
        "2024-01-02,9,1,n/a,2,7",
        "2024-01-03,9,3,-0.5,NaN,7",
        "2024-01-04,9,4",
    ]
    files = frame(
        spark,
        [(1, EARLY_TIMESTAMP, "\r\n".join(lines)), (2, EARLY_TIMESTAMP, None)],
        "price_files",
    )
    assert collect_sorted_rows(
        downloads.unpivot_closes(files), "trade_date", "ticker", "close"
    ) == [
        (day("01-02"), "A", 2),
        (day("01-03"), "A", 3),
        (day("01-03"), "B", -0.5),
    ]


def test_requests_with_invalid_date_ranges_are_reported(spark, tmp_path):
    requested_at = parse_timestamp("03-05 18:00")
    requests = [
        (1, requested_at, "2024-03-04", None),
        (2, requested_at, "", None),
        (3, requested_at, None, "2024-02-30"),
        (4, requested_at, None, "2024-03-04"),
    ]
    data_dir = write_landed_tables(tmp_path / "data", run_requests=requests)
    days = jobs.calendar_days(spark, data_dir, out_dir=str(tmp_path))
    assert collect_sorted_rows(days) == [(1, day("03-04")), (1, day("03-05"))]
    rejected_requests = spark.read.parquet(f"{tmp_path}/rejected_requests")
    assert collect_sorted_rows(rejected_requests, "run_id", "problem") == [
        (2, "invalid_start"),
        (3, "invalid_end"),
        (4, "start_after_end"),
    ]

"""Generate a small synthetic market dataset with edge cases and data quality problems.

The data satisfies only the guarantees of the landed tables: keys are never null, and rows with
equal keys are exact duplicates.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta
from itertools import pairwise
from pathlib import Path

from tests.support import make_universe_page, write_landed_tables

# The last two sort in opposite orders by code point and by UTF-16 code unit.
EDGE_CASE_TICKERS = ["a", "AA-B", "A,B", 'Q"T', "x y", "É", "中", "～", "\U0001d400"]
LISTED_TICKERS = [f"T{i:03d}" for i in range(150)] + EDGE_CASE_TICKERS
UNLISTED = ["T001 ", "t002", "AA.B", "", "HUGE"]
NEW_TICKERS = ["NEW1", "NEW2"]
BUSY = "T000"
TWINS = ("T010", "T011", "～", "\U0001d400")
FROZEN = "T020"
BAD_NUMBERS = [None, math.nan, math.inf, -math.inf, 0.0, -3.5]

MARKET_CLOSURE_RANGE = (date(2024, 8, 3), date(2024, 8, 11))
UNPRICED_DAYS = (
    date(2024, 3, 8),
    date(2024, 5, 31),
    date(2024, 10, 1),
    date(2024, 12, 31),
)
ONLY_NEWCOMERS = date(2024, 4, 17)
ONLY_UNLISTED = date(2024, 11, 6)
PLACEHOLDER_TIMES = (datetime.min, datetime(1970, 1, 1), datetime(9999, 12, 31))

BAD_PAYLOADS = [
    None,
    "",
    "oops",
    "null",
    "{}",
    '[{"sharesOutstanding": 5}]',
    '{"sharesOutstanding": 5',
    '{"sharesOutstanding": 5} trailing',
    '{"sharesOutstanding": 5}{"sharesOutstanding": 6}',
    '{"sharesOutstanding": 5}, {"sharesOutstanding": 6}',
    '{"sharesOutstanding": 5, "address": {"city": oops}}',
    '{"sharesOutstanding": 5, "longName": oops}',
    '{"sharesOutstanding": 5, "longName": "bad \\x escape"}',
    '{"sharesOutstanding": 5, "longName": "raw\nline feed"}',
    '{"sharesOutstanding": 5, "other": [1 2]}',
    '{"sharesOutstanding": 05}',
    "{'sharesOutstanding': 5}",
    '{"sharesOutstanding": "5", "longName": 7, "address": "Nowhere", "fullTimeEmployees": true}',
    '{"sharesOutstanding": "NaN", "address": {"city": ["a"]}, "longName": ""}',
    '{"sharesOutstanding": 0.0, "fullTimeEmployees": -1.5e2}',
    '{"sharesOutstanding": null, "address": [{"city": "a"}]}',
    '{"sharesOutstanding": [5], "address": {"City": "a"}}',
    '{"SharesOutstanding": 5, "priorYear": {"sharesOutstanding": 5}}',
]


def write_edge_case_market(out_dir: Path, seed: int = 0) -> str:
    """Write all landed tables to ``out_dir`` and return its path for use as a ``data_dir``."""
    rng = random.Random(seed)
    bars = _generate_bars(rng)
    tables = {
        "price_bars": bars,
        "price_files": _generate_files(rng),
        "universe_pages": _generate_pages(rng),
        "share_payloads": _generate_payloads(rng),
        "listings": _generate_listings(rng),
        "corporate_actions": _generate_corporate_actions(rng),
        "trade_ticks": _generate_ticks(rng, bars),
        "index_specs": _generate_index_specs(rng),
        "run_requests": _generate_requests(rng),
    }
    for rows in tables.values():
        rng.shuffle(rows)
    tables["corporate_actions"] += _generate_ticker_renames()
    return write_landed_tables(
        out_dir, exchange_calendar=_generate_calendar(), **tables
    )


def _maybe_corrupt(
    rng: random.Random, value, probability: float = 0.01, by=BAD_NUMBERS
):
    return rng.choice(by) if rng.random() < probability else value


def _with_duplicates(rng: random.Random, rows: list) -> list:
    return rows + rng.choices(rows, k=len(rows) // 20)


def _random_date(rng: random.Random) -> date:
    return date(2023, 12, 20) + timedelta(rng.randrange(390))


def _generate_bars(rng: random.Random) -> list[tuple]:
    days = [date(2023, 12, 27) + timedelta(offset) for offset in range(374)]
    days = [
        day
        for day in days
        if day.weekday() < 5
        and not MARKET_CLOSURE_RANGE[0] <= day <= MARKET_CLOSURE_RANGE[1]
    ]
    closes = {
        ticker: rng.uniform(20, 200)
        for ticker in LISTED_TICKERS + UNLISTED + NEW_TICKERS
    }
    bars_by_key = {}
    for day in days:
        group_returns = [rng.gauss(0, 0.015) for _ in range(8)]
        for i, ticker in enumerate(closes):
            closes[ticker] *= math.exp(group_returns[i % 8] + rng.gauss(0, 0.007))
        closes.update(dict.fromkeys(TWINS, closes[TWINS[0]]) | {FROZEN: 500.0})
        quoted_tickers = {ONLY_NEWCOMERS: NEW_TICKERS, ONLY_UNLISTED: UNLISTED}.get(
            day, LISTED_TICKERS + UNLISTED
        )
        for ticker in quoted_tickers:
            is_halted = ticker.endswith("7") and day.month == int(ticker[-2]) + 1
            if is_halted or rng.random() < 0.01:
                continue
            for fetched_at in _generate_fetch_times(rng, day, ticker):
                close = round(
                    closes[ticker] * _maybe_corrupt(rng, 1, 0.001, [0.5, 2]), 2
                )
                prices = [
                    _maybe_corrupt(rng, p) for p in (close, close + 1, close - 1, close)
                ]
                if day in UNPRICED_DAYS:
                    prices[3] = math.nan
                volume = _maybe_corrupt(rng, rng.randrange(1, 10**6), by=[None, 0, -1])
                bars_by_key[day, ticker, fetched_at] = (
                    day,
                    ticker,
                    *prices,
                    volume,
                    fetched_at,
                )
    placeholder_rows = [
        (ts.date(), "HUGE", 1, 1, 1, 1, 1, ts) for ts in PLACEHOLDER_TIMES
    ]
    return _with_duplicates(rng, [*bars_by_key.values(), *placeholder_rows])


def _generate_fetch_times(rng: random.Random, day: date, ticker: str) -> list[datetime]:
    scheduled_at = datetime.combine(day, time(17))
    if ticker == BUSY:
        return [
            scheduled_at + timedelta(seconds=rng.uniform(0, 150)) for _ in range(12)
        ]
    delayed_at = scheduled_at + timedelta(rng.randrange(1, 20))
    return _maybe_corrupt(
        rng, [scheduled_at], 0.04, [[delayed_at], [scheduled_at, delayed_at]]
    )


def _generate_files(rng: random.Random) -> list[tuple]:
    bodies = [
        None,
        "",
        "Too many requests",
        "Price,Close",
        "Price,Close\nTicker\n2024-12-30,1",
    ]
    for _ in range(12):
        fields = rng.choices(["Close", "Close", "Adj Close", "close", "Volume"], k=8)
        tickers = rng.choices(["T001", "T002", "T003", "T001 ", "É", "", "FRESH"], k=8)
        lines = [["Price", *fields], ["Ticker", *tickers], ["Date"] + [""] * 8]
        for day in rng.choices(
            ["2024-12-30", "2025-01-07", "2024-02-30", "2025-1-7"], k=5
        ):
            bad_cells = [
                "",
                "NaN",
                "n/a",
                "inf",
                " 5",
                "5d",
                "0x10",
                "1e999",
                "0",
                "-2.5",
            ]
            cells = [
                _maybe_corrupt(rng, f"{rng.uniform(1, 99):.2f}", 0.3, bad_cells)
                for _ in fields
            ]
            lines.append([day, *cells[: _maybe_corrupt(rng, 8, 0.2, [3])]])
        bodies.append(rng.choice(["\n", "\r\n"]).join(map(",".join, lines)))
    fetch_times = [datetime(2024, 12, 30, hour) for hour in (12, 17, 20)]
    return [
        (file_id, rng.choice(fetch_times), body) for file_id, body in enumerate(bodies)
    ]


def _generate_pages(rng: random.Random) -> list[tuple]:
    def sample_symbols(size: int) -> list[str]:
        return [
            ticker.replace("-", ".")
            for ticker in [BUSY, *rng.sample(LISTED_TICKERS, size)]
        ]

    pages = []
    for month in range(1, 13):
        fetched_at = datetime(2024, month, 1, 3)
        pages.append(
            (
                "broad",
                fetched_at,
                200,
                make_universe_page(*sample_symbols(150), *NEW_TICKERS, "NOBARS"),
            )
        )
        for url in ("mid", "small", "small", "Été", "tiny"):
            html = make_universe_page(
                *sample_symbols({"mid": 40, "tiny": 1}.get(url, 8)), "", " "
            )
            invalid_pages = [
                None,
                "<p>Moved</p>",
                f"<table><tr><td>Notice</td></tr></table>{html}",
            ]
            status = _maybe_corrupt(rng, 200, 0.15, [None, 503])
            pages.append(
                (
                    url,
                    fetched_at,
                    status,
                    _maybe_corrupt(
                        rng, html, 0.2, [*invalid_pages, make_universe_page()]
                    ),
                )
            )
    fetched_at = datetime(2024, 6, 1)
    pages += [
        (url, fetched_at, 200, make_universe_page("T030", "T031"))
        for url in ("copy1", "copy2", "copy3")
    ]
    pages += [
        ("alone", fetched_at, 200, make_universe_page("NOWHERE")),
        ("dead", fetched_at, 404, make_universe_page("HUGE")),
    ]
    return [(page_id, *page) for page_id, page in enumerate(pages)]


def _generate_payloads(rng: random.Random) -> list[tuple]:
    responses = {}
    for ticker in LISTED_TICKERS + UNLISTED + NEW_TICKERS:
        has_fixed_shares = ticker in (*TWINS, *NEW_TICKERS, FROZEN)
        shares = 10**6 if has_fixed_shares else rng.randrange(10**6, 3 * 10**6)
        shares *= {"HUGE": 1000, "T040": -1}.get(ticker, 1)
        for month in range(1, 13):
            for _ in range(15 if ticker == BUSY else 1):
                fetched_at = datetime(2024, month, 1, 4) + timedelta(
                    seconds=rng.uniform(0, 200)
                )
                shares *= (
                    1
                    if has_fixed_shares
                    else _maybe_corrupt(rng, 1, 0.25, [2, 0.5, 1.05, 1.01])
                )
                profile = {
                    "longName": f'{ticker} "Société"\n',
                    "address": {"city": "Zürich"},
                }
                text = json.dumps(
                    profile | {"sharesOutstanding": shares}, indent=month % 2 or None
                )
                error_rate = 0 if has_fixed_shares else 0.06
                status = _maybe_corrupt(rng, 200, error_rate / 3, [None, 429])
                payload = _maybe_corrupt(rng, text, error_rate, BAD_PAYLOADS)
                responses[ticker, fetched_at] = (ticker, fetched_at, status, payload)
    bad_payload_rows = [
        ("NOBARS", datetime(2024, 2, 1, 0, minute), 200, text)
        for minute, text in enumerate(BAD_PAYLOADS)
    ]
    placeholder_rows = [
        ("NOBARS", ts, 200, '{"sharesOutstanding": 1}') for ts in PLACEHOLDER_TIMES
    ]
    return _with_duplicates(
        rng, [*responses.values(), *bad_payload_rows, *placeholder_rows]
    )


def _generate_listings(rng: random.Random) -> list[tuple]:
    names = [
        None,
        "",
        " padded ",
        'a, "b"',
        "two\nlines",
        "c\r\nd",
        "e\rf",
        "back\\",
        '""',
        "Ünï",
    ]
    venues = [None, "MAIN", "All"]
    sectors = [None, "Unknown", "All", "Tech", "Tech", "tech"]
    rows = [
        (t, rng.choice(names), rng.choice(venues), rng.choice(sectors))
        for t in LISTED_TICKERS[3:]
    ]
    return [*rows, ("T001", "Solo", "MAIN", "Tiny", None, date(2024, 7, 5))]


def _generate_corporate_actions(rng: random.Random) -> list[tuple]:
    actions = []
    for ticker in rng.choices(LISTED_TICKERS[:9] + LISTED_TICKERS[100:], k=150):
        ex_date = _maybe_corrupt(rng, _random_date(rng), 0.05, [None])
        for action_type in rng.choices(
            ["split", "dividend", "dividend", "Split"], k=rng.randrange(1, 4)
        ):
            amount = (
                rng.choice([2.0, 0.5, 1.5])
                if action_type == "split"
                else rng.uniform(0.1, 2)
            )
            actions.append(
                (ticker, action_type, ex_date, _maybe_corrupt(rng, amount, 0.2), None)
            )
    rename_chain = [f"OLD{i}" for i in rng.sample(range(100), 40)]
    renames = [
        *pairwise(rename_chain),
        ("R1", "R2"),
        ("R2", "R1"),
        ("SELF", "SELF"),
        ("LOST", None),
    ]
    renames.append(("\U0001d400", "～"))
    for old, new in renames:
        actions.append((old, "rename", rng.choice([None, date(2020, 1, 2)]), None, new))
    return _with_duplicates(
        rng, [(action_id, *action) for action_id, action in enumerate(actions)]
    )


def _generate_ticker_renames() -> list[tuple]:
    """Return a rename chain with a correction, a swap, a many-to-one rename and a self-rename."""
    renames = [
        (100, 149, 3),
        (100, 101, 3),
        (101, 102, 6),
        (103, 104, 5),
        (104, 103, 5),
    ]
    renames += [(105, 107, 9), (106, 107, 9), (108, 108, 2)]
    return [
        (1000 + i, f"T{old}", "rename", date(2024, month, 6), None, f"T{new}")
        for i, (old, new, month) in enumerate(renames)
    ]


def _generate_calendar() -> list[tuple]:
    days = [date(2023, 12, 20) + timedelta(offset) for offset in range(390)] * 2
    return [(i, day, day.weekday() < 5 and day.day != 4) for i, day in enumerate(days)]


def _generate_ticks(rng: random.Random, bars: list[tuple]) -> list[tuple]:
    highs = {(day, ticker): high for day, ticker, _, high, *_ in bars}
    days = [date(2024, 3, 9), date(2024, 4, 18), date(2024, 8, 12), date(2024, 8, 13)]
    delays = [
        timedelta(minutes=10),
        timedelta(minutes=10, microseconds=1),
        timedelta(hours=30),
    ]
    rows = []
    for trade_id in range(3000):
        day, ticker = rng.choice(days), rng.choice(
            [BUSY, rng.choice(LISTED_TICKERS + UNLISTED)]
        )
        window_start = datetime.combine(day, time.min) + timedelta(
            minutes=5 * rng.randrange(288)
        )
        traded_at = window_start + timedelta(
            microseconds=rng.choice([0, 0, 1, -1, 10**8])
        )
        delay = _maybe_corrupt(
            rng, timedelta(seconds=1), 0.2, [*delays, timedelta(hours=-5)]
        )
        price = (highs.get((day, ticker)) or 50) * rng.uniform(0.9, 1.1)
        quantity = _maybe_corrupt(rng, rng.randrange(1, 500), 0.05, [None, 0, -5])
        conditions = rng.choice([[], [], None, ["off_book"], ["odd_lot", None]])
        trade = (
            traded_at,
            traded_at + delay,
            _maybe_corrupt(rng, price, 0.05),
            quantity,
            conditions,
        )
        rows.append((trade_id, ticker, *trade))
    rows += [(-ts.year, BUSY, ts, ts, 50, 1) for ts in PLACEHOLDER_TIMES]
    return _with_duplicates(rng, rows)


def _generate_index_specs(rng: random.Random) -> list[tuple]:
    return [
        (
            index_id,
            f"Index {index_id}",
            rng.choice(
                ["broad", "broad", "mid", "small", "tiny", "alone", "unknown", None]
            ),
            rng.choice([None, None, -1, 0, 1, 2, 30, 2**31 - 1]),
            _maybe_corrupt(rng, rng.choice([None, 1000.0, 12.345]), 0.15),
            rng.choice([None, _random_date(rng)]),
        )
        for index_id in range(40)
    ]


def _generate_requests(rng: random.Random) -> list[tuple]:
    invalid_dates = [
        None,
        "",
        "2024-02-30",
        "2024-3-01",
        " 2024-03-01",
        "2024-03-01\n",
        "２０２４-03-01",
    ]
    rows = []
    for run_id in range(80):
        start = _random_date(rng)
        date_range = (start, start + timedelta(rng.randrange(-2, 15)))
        submitted_at = datetime(2024, rng.randrange(1, 13), 1, 18)
        rows.append(
            (
                run_id,
                submitted_at,
                *[_maybe_corrupt(rng, str(d), 0.1, invalid_dates) for d in date_range],
            )
        )
    return rows

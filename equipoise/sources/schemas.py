"""Explicit schemas for the landing tables and the stored index. Schemas are never inferred."""

LANDED_SCHEMAS = {
    "price_bars": (
        "trade_date date, ticker string, open double, high double, low double, close double,"
        " volume bigint, fetched_at timestamp_ntz"
    ),
    "price_files": "file_id bigint, fetched_at timestamp_ntz, body string",
    "universe_pages": (
        "page_id bigint, url string, fetched_at timestamp_ntz, http_status int, html string"
    ),
    "share_payloads": "ticker string, fetched_at timestamp_ntz, http_status int, payload string",
    "listings": (
        "ticker string, company_name string, venue string, sector string, listed_on date,"
        " delisted_on date"
    ),
    "corporate_actions": (
        "action_id bigint, ticker string, kind string, ex_date date, amount double,"
        " new_ticker string, announced_at timestamp_ntz"
    ),
    "trade_ticks": (
        "trade_id bigint, ticker string, traded_at timestamp_ntz, received_at timestamp_ntz,"
        " price double, quantity bigint, conditions array<string>"
    ),
    "index_specs": (
        "index_id bigint, index_name string, url string, top_n int, base_value double,"
        " start_date date"
    ),
    "run_requests": "run_id bigint, submitted_at timestamp_ntz, start_arg string, end_arg string",
    "exchange_calendar": "day_id bigint, calendar_date date, is_open boolean",
}

INDEX_TABLE_SCHEMAS = {
    "stocks_base": (
        "date date, ticker string, close double, shares_outstanding double, market_cap double"
    ),
    "index_stocks": "date date, tickers string, rank int",
    "index_values": "date date, value double",
}

REPORT_SCHEMAS = {
    "index_performance": (
        "date date, value double, daily_pct_return double, cumulative_pct_return double"
    ),
    "index_composition": "date date, index_tickers string",
    "index_summary": (
        "latest_date date, latest_value double, best_day date, best_day_return double,"
        " worst_day date, worst_day_return double, aggregate_return double"
    ),
    "index_composition_change": (
        "date date, tickers_added string, tickers_removed string, tickers_retained string"
    ),
}

# Human-readable column headers for the published summary.
DISPLAY_LABELS = {
    "latest_date": "Latest Date",
    "latest_value": "Latest Index Value",
    "best_day": "Best Day",
    "best_day_return": "Best Day Return (%)",
    "worst_day": "Worst Day",
    "worst_day_return": "Worst Day Return (%)",
    "aggregate_return": "Aggregate Return (%)",
}

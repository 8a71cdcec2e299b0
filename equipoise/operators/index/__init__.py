"""Operators that compute index members, levels and reports from market data.

These modules use consistent names for the DataFrames they share:

- ``stocks``: one row per eligible ticker, with its share count.
- ``quotes``: close and market cap per ``trade_date`` and ticker.
- ``sessions``: any rows keyed by ``trade_date``, before forward-filling to calendar dates.
- ``panel``: the valid quotes per calendar ``date``, including non-trading days.
- ``members``: the largest stocks on each date, with their ``rank``.
- ``moves``: members with the ``ratio`` of today's close to yesterday's.
- ``levels``: the index ``value`` per date.
"""

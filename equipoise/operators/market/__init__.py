"""Transform raw pages, lookups, bars, notices and trades into clean market data."""

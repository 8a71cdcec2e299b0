"""Equal-weighted stock indices on Spark, from raw market data to published reports."""

__version__ = "0.1.0"

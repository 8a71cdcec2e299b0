"""Exact analyses of the index, the market and individual stocks."""

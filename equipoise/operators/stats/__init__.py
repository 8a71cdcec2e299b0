"""Per-stock, pairwise and market-wide statistics."""

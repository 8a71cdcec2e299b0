"""Index variants over the same market: families, benchmarks and more robust methodologies."""

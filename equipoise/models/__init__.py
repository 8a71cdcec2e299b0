"""Model fitting. Spark aggregates the data; only calendar- or index-sized matrices are collected."""

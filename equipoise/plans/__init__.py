"""Batch jobs that connect operators to landed inputs and to outputs.

Every job is a function ``(spark, data_dir, ...)`` that returns a DataFrame. A job that depends on
the index takes a :class:`equipoise.scope.Scope`. A job that writes takes ``store_dir`` or
``out_dir``; if omitted, it uses scratch space that lasts until Spark exits.

Tickers are always matched exactly, the latest fetch of a bar supersedes earlier ones, and
redelivered rows are deduplicated.
"""

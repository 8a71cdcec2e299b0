"""Structured Streaming jobs that ingest files from landing directories.

Each module has a class that owns its output tables, handles one micro-batch in ``process``,
and starts the streaming query in ``start``. Processing is idempotent: a batch can be replayed,
as happens when a query restarts, without losing or duplicating rows.
"""

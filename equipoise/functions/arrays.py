"""Higher-order helpers that Spark lacks."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    element_at,
    explode,
    flatten,
    lit,
    sequence,
    size,
    transform,
)

_SCAN_CHUNK = 32


def scan(
    items: Column, initial: Column, step: Callable[[Column, Column], Column]
) -> Column:
    """Fold ``step(state, item)`` over a non-empty array and return the state after each item.

    Use this for recurrences that window functions cannot express, such as an index level that is
    rounded before the next day's calculation. Appending to an array copies it, so states are
    accumulated in small chunks and flattened once at the end.
    """

    def last(array: Column) -> Column:
        return element_at(array, -1)

    def append_state(states: Column, item: Column) -> Column:
        return array_append(states, step(last(states), item))

    def append_chunk(chunks: Column, start: Column) -> Column:
        chunk = F.slice(items, start, _SCAN_CHUNK)
        states = aggregate(chunk, F.array(last(last(chunks))), append_state)
        return array_append(chunks, F.slice(states, 2, _SCAN_CHUNK))

    chunk_starts = sequence(lit(1), size(items), lit(_SCAN_CHUNK))
    chunks = aggregate(chunk_starts, F.array(F.array(initial)), append_chunk)
    return F.slice(flatten(chunks), 2, size(items))


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a one-row generator so an expensive parse is not repeated downstream.

    Catalyst inlines a plain expression into every filter that it pushes down, but it never
    pushes a filter into a generator.
    """
    return explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(F.array(value), body)[0]

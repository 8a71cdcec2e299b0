"""Parse flat HTML tables with closed tags. Nested tables, rowspan and colspan are unsupported."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
)

# Matches the rest of a tag through its closing ">", skipping any ">" in quoted attribute values.
_TAG_REST = r"""(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+>"""
_ANY_TAG = rf"</?[A-Za-z]{_TAG_REST}"
_SURROUNDING_WHITESPACE = r"(?U)\A\s++|(?<!\s)\s++\z"


def _element_pattern(tag: str) -> str:
    """Build a case-insensitive regex that captures an element's content in group 1."""
    return rf"(?is)<{tag}(?=[\s>]){_TAG_REST}(.*?)</{tag}\s*>"


def extract_first_table(html: Column) -> Column:
    """Return the content of the first table, or an empty string if there is none."""
    return regexp_extract(html, _element_pattern("table"), 1)


def extract_first_row(table: Column) -> Column:
    """Return the content of the first row, or an empty string if there is none."""
    return regexp_extract(table, _element_pattern("tr"), 1)


def extract_data_rows(table: Column) -> Column:
    """Return the content of every row except the first."""
    rows = regexp_extract_all(table, lit(_element_pattern("tr")), 1)
    return F.filter(rows, lambda _, index: index > 0)


def cells(row: Column) -> Column:
    """Return the content of every header and data cell in a row."""
    return regexp_extract_all(row, lit(_element_pattern("t[dh]")), 1)


def cell_text(cell: Column) -> Column:
    """Strip tags and surrounding whitespace from a cell."""
    return regexp_replace(
        regexp_replace(cell, _ANY_TAG, ""), _SURROUNDING_WHITESPACE, ""
    )

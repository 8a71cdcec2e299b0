"""Reference SQL definitions of job results, used to test the Spark code.

Each definition is a ``.sql`` file next to its job that queries the raw tables in DuckDB's dialect.
Definitions favour readability over speed. A ``$name`` placeholder references another definition.
"""

from pathlib import Path
from string import Template

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def has_sql_definition(name: str) -> bool:
    """Return whether ``name`` has a SQL definition. Models and sketches have no SQL equivalent."""
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load the definition called ``name`` as one self-contained query."""
    return expand_sql_references(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_references(sql: str) -> str:
    """Recursively replace ``$name`` placeholders in ``sql`` with their definitions."""
    template = Template(sql)
    return template.safe_substitute(
        {n: load_sql_definition(n) for n in template.get_identifiers()}
    )

"""Reference SQL definitions for cross-checking job results with DuckDB.

Each package stores them in its ``sql`` folder, one file per result. The queries favor clarity over
scalability. A ``${name}`` placeholder expands to the definition with that name.
"""

from pathlib import Path
from string import Template

_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def list_sql_definitions() -> list[str]:
    """Return the sorted names of all SQL definitions."""
    return sorted(_FILES)


def expand_sql(sql: str) -> str:
    """Replace each ``${name}`` placeholder in ``sql`` with the named definition."""
    template = Template(sql)
    return template.safe_substitute(
        {n: load_sql_definition(n) for n in template.get_identifiers()}
    )


def load_sql_definition(name: str) -> str:
    """Load a fully expanded DuckDB query over views named after the recorded tables."""
    return expand_sql(_FILES[name].read_text(encoding="utf-8"))

"""Reference SQL queries that specify the jobs' expected results.

Each package keeps them in its ``sql`` directory, one file per result, in DuckDB's dialect over views
named after the raw datasets. They favour readability over performance, and the tests compare the
Spark jobs against them. A ``${name}`` placeholder expands to the query with that name.
"""

from pathlib import Path
from string import Template

_PACKAGE = Path(__file__).parent


def list_spec_names() -> set[str]:
    """Return the names of all results that have a reference query."""
    return {path.stem for path in _PACKAGE.glob("*/sql/*.sql")}


def load_spec_sql(name: str) -> str:
    """Load the reference query for a result, with all placeholders expanded."""
    (path,) = _PACKAGE.glob(f"*/sql/{name}.sql")
    return expand(path.read_text(encoding="utf-8"))


def expand(statement: str) -> str:
    """Replace each ``${name}`` placeholder with the named query, in parentheses."""
    template = Template(statement.strip())
    return template.substitute(
        {n: f"(\n{load_spec_sql(n)}\n)" for n in template.get_identifiers()}
    )

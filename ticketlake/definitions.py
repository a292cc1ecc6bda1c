"""Reference SQL definitions of the named queries.

Each package stores them in its ``sql`` folder, in the DuckDB dialect. The jobs never run them: the tests use
them to compute expected results independently. A ``{{name}}`` placeholder references another SQL file.
"""

import re
from pathlib import Path


def load_sql_definition(name: str) -> str:
    """Load ``<package>/sql/<name>.sql`` and expand its references."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return expand_sql_references(path.read_text(encoding="utf-8"))


def expand_sql_references(statement: str) -> str:
    """Replace each ``{{name}}`` placeholder with the referenced definition as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}",
        lambda match: f"(\n{load_sql_definition(match[1])})",
        statement,
    )

"""Reference SQL statements (DuckDB dialect) that define each query's expected output.

Each statement lives in the ``sql`` directory next to its query and favors readability over
performance. The tests compare every query against its reference statement. A ``{{name}}``
placeholder references another statement.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_statement(name: str) -> bool:
    """Return whether a statement with the given name exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named statement and expand its placeholders."""
    return expand_subqueries(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_subqueries(sql: str) -> str:
    """Replace each ``{{name}}`` placeholder in ``sql`` with the named statement as a subquery."""
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_statement(match[1])})", sql
    )

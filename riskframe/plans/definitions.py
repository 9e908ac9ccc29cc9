"""Load the reference SQL for a job, used to validate its output on another engine.

The SQL uses the DuckDB dialect and reads each input table from a view of the same name. A ``{name}``
placeholder expands to the statement in ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def sql_definition(name: str) -> str:
    """Return the named SQL statement with all placeholders recursively expanded into subqueries."""
    return re.sub(
        r"\{([a-z_]+)\}",
        lambda match: f"(\n{sql_definition(match[1])})",
        _SQL_FILES[name].read_text(),
    )

"""Reference SQL queries for validating job output with DuckDB.

Each query is named after its job and stored in an adjacent ``sql`` directory. ``{{name}}`` inlines another query.
"""

import re
from pathlib import Path

PACKAGE = Path(__file__).resolve().parent.parent


def sql_files() -> dict[str, Path]:
    """Return the paths of all SQL files, keyed by file stem."""
    return {path.stem: path for path in PACKAGE.glob("**/sql/*.sql")}


def equivalent_sql(name: str) -> str:
    """Return the named query with placeholders expanded. It expects views named after the input tables."""
    template = sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{equivalent_sql(match[1])})", template
    )

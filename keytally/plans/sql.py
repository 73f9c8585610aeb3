"""Loads the reference DuckDB SQL that defines the queries' expected results."""

from __future__ import annotations

import re
from collections.abc import Callable
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def sql_for(query: Callable) -> str | None:
    """Return the reference SQL for a query function, or None if it has no SQL equivalent."""
    return load_sql(query.__name__) if query.__name__ in _SQL_FILES else None


def load_sql(name: str) -> str:
    """Read ``<name>.sql``, recursively replacing each ``{{other}}`` placeholder with that file as a subquery."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql(match[1])})", template)

"""Reference implementations of the jobs in plain DuckDB SQL, used as executable documentation by the tests.

Each statement is a ``.sql`` file next to its job, and reads the input tables as views. A ``${name}``
placeholder expands to the contents of another such file.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path


@cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def plain_sql_names() -> list[str]:
    """Return the names of all statements, including shared subqueries that don't correspond to a job."""
    return sorted(_find_sql_files())


def plain_sql(name: str) -> str:
    """Return the named statement with its placeholders recursively expanded into subqueries."""
    template = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{plain_sql(match[1])})", template)

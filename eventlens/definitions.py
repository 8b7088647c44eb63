"""Reference SQL definitions for the queries.

A ``.sql`` file next to each query provides a simple reference implementation in DuckDB SQL, using
views named after the stored feeds. Jobs never run this SQL; tests use it to verify their results.
Within these files, ``$name`` expands to the subquery defined in ``name.sql``.
"""

from __future__ import annotations

import re
from pathlib import Path


def definition(name: str) -> str:
    """Load the SQL for ``name``, recursively expanding references to other definitions."""
    paths = list(Path(__file__).parent.rglob(f"{name}.sql"))
    if len(paths) != 1:
        raise LookupError(f"Expected one SQL definition of {name}, found {len(paths)}.")
    sql = paths[0].read_text(encoding="utf-8")
    return re.sub(r"\$(\w+)", lambda match: f"(\n{definition(match[1])})", sql)

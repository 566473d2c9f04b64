"""Reference SQL for the batch jobs.

Each ``<job>.sql`` file beside the job modules states, in DuckDB SQL over the
input tables (one view per table name), what the job of the same name
returns. Shared common table expressions live in ``_<name>.sql`` files and
are included with ``{{name}}``. Tests run both sides and compare.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def expand_includes(text: str, depth: int = 0) -> str:
    """Replace each ``{{name}}`` with the common table expression in ``_name.sql``."""
    if depth > 8:
        raise ValueError("include nesting too deep")

    def include(m: re.Match) -> str:
        return expand_includes((_HERE / f"_{m.group(1)}.sql").read_text().strip(), depth + 1)

    return _INCLUDE.sub(include, text)


def reference_sql() -> dict[str, str]:
    """Map of job name to its complete reference SQL."""
    return {p.stem: expand_includes(p.read_text()) for p in sorted(_HERE.glob("[!_]*.sql"))}

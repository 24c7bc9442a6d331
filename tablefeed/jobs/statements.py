"""Reference DuckDB SQL that computes each job's expected output from the same tables, for use in tests.

The statements join rows to explicit window lists and number them in one pass, so they are independent
of the jobs' arithmetic. ``${name}`` expands to the contents of ``sql/parts/<name>.sql``.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_DIR = files("tablefeed.jobs") / "sql"


def load_statement(job_name: str) -> str:
    """Load a job's reference SQL with its includes expanded."""
    return expand_includes((_SQL_DIR / f"{job_name}.sql").read_text(encoding="utf-8"))


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have reference SQL."""
    return sorted(
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.name.endswith(".sql")
    )


def expand_includes(sql: str) -> str:
    """Recursively replace each ``${name}`` placeholder with its shared SQL fragment."""
    return re.sub(
        r"\$\{(\w+)\}", lambda match: load_statement(f"parts/{match[1]}").strip(), sql
    )

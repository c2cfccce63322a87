"""Reference implementations of the jobs in plain DuckDB SQL.

Each query is stored next to its job as ``<job>.sql``. The queries ignore scalability and share no logic
with the Spark code, so they serve as both a precise specification and an independent test.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_SAMPLES_SQL_PATH = Path(__file__).with_name("first_logged_samples.sql")


def get_sql_path(job: Callable, name: str | None = None) -> Path:
    """Return a job's SQL path, which may not exist. ``name`` selects a query for only the exact part of its result."""
    return Path(inspect.getfile(job)).with_name(f"{name or job.__name__}.sql")


def load_job_sql(job: Callable) -> str:
    """Load a job's reference query, ready to run once the archive tables are registered under their names."""
    return with_sample_tables(get_sql_path(job).read_text())


def with_sample_tables(query: str) -> str:
    """Wrap a query with the definitions of the shared ``<value type>_samples`` tables."""
    return f"{_SAMPLES_SQL_PATH.read_text()}SELECT * FROM (\n{query})"

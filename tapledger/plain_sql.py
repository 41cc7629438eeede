"""Locate and read the reference ``.sql`` files stored alongside the jobs.

Each file defines a job's expected output in plain DuckDB SQL, for its default parameters or its request in
``examples.py``. The queries are not written to scale; they document the jobs, and tests check job output against them.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_sql_path(job: Callable) -> Path:
    """Return the path of the job's reference SQL file, which may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def read_job_sql(job: Callable) -> str:
    """Read the job's reference SQL."""
    return get_sql_path(job).read_text(encoding="utf-8")

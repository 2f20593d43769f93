"""Predefined jobs, organized by domain.

A job is a public function that takes `spark` followed by a `data_dir` of Parquet tables or an `input_dir` of files. It
returns its main table and passes any secondary outputs to `report` (see `runtime.reporting`).

If a job can be expressed in SQL, an adjacent `NAME.sql` file provides an independent DuckDB reference implementation,
and the tests compare the two results.
"""

import inspect
from collections.abc import Callable
from pathlib import Path


def get_job_sql(job: Callable) -> str | None:
    """Return the reference SQL for `job`, or None if it has no SQL file."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None

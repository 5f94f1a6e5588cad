"""Load the jobs' reference SQL queries, which the tests run in DuckDB."""

from __future__ import annotations

import re
from collections.abc import Callable
from importlib import resources
from importlib.resources.abc import Traversable

_INCLUDE = re.compile(r"^-- include (\S+)\n", re.MULTILINE)


def load_job_sql(job: Callable) -> str | None:
    """Return the query in ``<job name>.sql`` next to the job's module, or None if there is none.

    Each ``-- include <package-relative path>`` line is replaced with the shared SQL in that file.
    """
    package = job.__module__.rpartition(".")[0]
    if not package:
        return None
    file = resources.files(package) / f"{job.__name__}.sql"
    return _expand_includes(file) if file.is_file() else None


def _expand_includes(file: Traversable) -> str:
    root = resources.files(__package__)
    return _INCLUDE.sub(
        lambda match: _expand_includes(root / match[1]),
        file.read_text(encoding="utf-8"),
    )

"""Helpers for looking up each job's reference SQL and documented columns."""

import importlib
import importlib.util
import re
from pathlib import Path

from reviewlens.jobs import JOBS


def get_reference_sql(job_name: str) -> str | None:
    """Return the constant named after the job in its sibling ``*_sql`` module, if any."""
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


def read_documented_columns() -> dict[str, list[str]]:
    """Return the columns listed for each job in ``docs/jobs.md``."""
    text = (Path(__file__).parents[2] / "docs" / "jobs.md").read_text(encoding="utf-8")
    rows = re.findall(r"^\| `(\w+)` \| [^|]+ \| ([^|]+) \|", text, re.MULTILINE)
    return {job_name: columns.split(", ") for job_name, columns in rows}

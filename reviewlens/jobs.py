"""Registry of the jobs available to the CLI, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from reviewlens.plans import (
    audits,
    dashboard,
    enrichment,
    geography,
    ingest,
    learning,
    overview,
    reading,
    registers,
    star_schema,
    storage,
    text,
    topics,
)
from reviewlens.streaming import responses, reviews

_MODULES = (
    reading,
    ingest,
    registers,
    text,
    learning,
    topics,
    enrichment,
    star_schema,
    dashboard,
    geography,
    audits,
    overview,
    storage,
    responses,
    reviews,
)


def _is_job(member: object, module: ModuleType) -> bool:
    """Check for a public function defined in ``module`` that takes ``(spark, data_dir, ...)``."""
    return (
        inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )


def discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs defined in the given modules, keyed by name."""
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if _is_job(member, module)
    }


JOBS = discover_jobs(*_MODULES)

"""Resumable pipeline stages: a restarted job skips the stages it has already completed."""

import hashlib
import logging
from collections.abc import Callable, Iterable

from reviewlens import files
from reviewlens.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_stage(
    warehouse: Warehouse,
    stage: Callable[[], object],
    input_tables: Iterable[str],
    output_tables: Iterable[str],
    input_paths: Iterable[str] = (),
) -> None:
    """Run a stage unless its input tables and paths are unchanged since its last successful run.

    A skipped stage's output tables are still published, in case the catalog has been lost.
    """
    versions = [
        part.path for name in input_tables for part in warehouse.table(name).parts()
    ]
    versions += [files.fingerprint_files(warehouse.spark, path) for path in input_paths]
    fingerprint = hashlib.sha256("\n".join(versions).encode()).hexdigest()[:16]

    checkpoint = warehouse.table(f"finished_stages/{stage.__name__}")
    if [part.tag for part in checkpoint.parts()] == [fingerprint]:
        log.info("%s is up to date", stage.__name__)
        for name in output_tables:
            warehouse.publish(name)
    else:
        stage()
        checkpoint.replace(
            warehouse.spark.sql("SELECT current_timestamp() AS finished_at"),
            fingerprint,
        )

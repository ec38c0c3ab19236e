"""Spark session configuration and helpers for running independent jobs concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# These settings do not affect results, so jobs can also run in an externally created session.
SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Recording the Python call site of every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("reviewlens")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def override_arrow_batch_size(
    spark: SparkSession, n_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily set the target size of Arrow batches sent to Python. Does not affect results."""
    return _override_size_conf(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", n_bytes
    )


def override_partition_size(
    spark: SparkSession, n_bytes: int
) -> AbstractContextManager[None]:
    """Temporarily set the target size of coalesced shuffle partitions. Does not affect results."""
    return _override_size_conf(
        spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", n_bytes
    )


def create_local_dataframe(
    spark: SparkSession, schema: StructType, rows: Iterable[Sequence] = ()
) -> DataFrame:
    """Create a small or empty DataFrame with size statistics available to the optimizer."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order.

    All steps finish before the first exception, if any, is raised.
    """
    with ThreadPoolExecutor(max_workers=max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


@contextmanager
def _override_size_conf(spark: SparkSession, name: str, n_bytes: int) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, n_bytes)
    try:
        yield
    finally:
        # When overrides overlap across threads, only the first has the original value to restore.
        if previous_value != str(n_bytes):
            spark.conf.set(name, previous_value)

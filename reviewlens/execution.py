"""Size estimation, repartitioning and materialization of intermediate results."""

from collections.abc import Callable
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    lit,
    map_keys,
    map_values,
    octet_length,
    struct,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from reviewlens import files

# Minimum on-disk size that justifies a separate task when each row is expensive to process.
_MIN_BYTES_PER_TASK = 64 * 1024
# Inputs of at least this size have enough row groups to use many cores without repartitioning.
_LARGE_INPUT_BYTES = 1024**3
# In memory, every value takes a fixed-width slot in addition to its variable-length content.
_SLOT_BYTES = 8

# Scratch directory of each `materialize` result. Only these directories are ever deleted.
_materialized_dirs: WeakKeyDictionary[DataFrame, files.ScratchDirectory] = (
    WeakKeyDictionary()
)
# DataFrames materialized within each active `run_with_cleanup` call.
_cleanup_scopes: ContextVar[tuple[list[DataFrame], ...]] = ContextVar(
    "open_steps", default=()
)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which assumes filters and aggregations drop no rows."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def measure_size_bytes(rows: DataFrame) -> int:
    """Measure the DataFrame's in-memory size with a single scan."""
    (total_bytes,) = rows.agg(
        F.sum(_value_size_bytes(struct("*"), rows.schema))
    ).collect()[0]
    return total_bytes or 0


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within ``spark.sql.autoBroadcastJoinThreshold``.

    Repetitive rows shrink to almost nothing in a file, so rows that look small are measured.
    """
    threshold = rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    return (
        estimate_size_bytes(rows) <= threshold and measure_size_bytes(rows) <= threshold
    )


def repartition_small_input(rows: DataFrame, max_tasks: int | None = None) -> DataFrame:
    """Repartition an input of a few small files to parallelize expensive per-row work.

    Other inputs are returned unchanged, including streaming DataFrames, whose size is unknown.
    """
    if rows.isStreaming:
        return rows
    size_bytes = estimate_size_bytes(rows)
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = min(max_tasks or parallelism, size_bytes // _MIN_BYTES_PER_TASK)
    if size_bytes >= _LARGE_INPUT_BYTES or n_partitions < 2 * max(
        len(rows.inputFiles()), 1
    ):
        return rows
    return rows.repartition(n_partitions)


def materialize(
    rows: DataFrame, partition_by: str | None = None, **options: str
) -> DataFrame:
    """Write the DataFrame as Parquet to the shared checkpoint directory and read it back.

    This truncates the lineage, survives executor loss, and gives downstream steps size statistics
    and column pruning. The files persist until `release` is called or the application exits.
    """
    scratch_dir = files.ScratchDirectory(rows.sparkSession)
    path = f"{scratch_dir.path}/rows"
    rows.write.options(**options).parquet(path, partitionBy=partition_by)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(path)
    _materialized_dirs[materialized_df] = scratch_dir
    for scope in _cleanup_scopes.get():
        scope.append(materialized_df)
    return materialized_df


def is_materialized(rows: DataFrame) -> bool:
    """Return whether the DataFrame is a result of `materialize`."""
    return rows in _materialized_dirs


def release(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames that will not be read again.

    DataFrames not returned by `materialize` are ignored.
    """
    for df in dfs:
        if scratch_dir := _materialized_dirs.pop(df, None):
            scratch_dir.remove()


def run_with_cleanup(step: Callable[[], DataFrame]) -> DataFrame:
    """Run a step that returns a materialized DataFrame, then `release` its intermediate results."""
    scope: list[DataFrame] = []
    token = _cleanup_scopes.set((*_cleanup_scopes.get(), scope))
    try:
        result_df = step()
    finally:
        _cleanup_scopes.reset(token)
    if not is_materialized(result_df):
        raise ValueError(
            "the step's result must be stored, as its inputs are about to go"
        )
    release(*(df for df in scope if df is not result_df))
    return result_df


def _value_size_bytes(value: Column, data_type: DataType) -> Column:
    slot_bytes = lit(_SLOT_BYTES).cast("long")
    if isinstance(data_type, StringType | BinaryType):
        return slot_bytes + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _value_size_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            slot_bytes,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value,
            slot_bytes,
            lambda acc, x: acc + _value_size_bytes(x, data_type.elementType),
        )
        return coalesce(array_bytes, slot_bytes)
    if isinstance(data_type, MapType):
        key_bytes = _value_size_bytes(map_keys(value), ArrayType(data_type.keyType))
        return key_bytes + _value_size_bytes(
            map_values(value), ArrayType(data_type.valueType)
        )
    return slot_bytes

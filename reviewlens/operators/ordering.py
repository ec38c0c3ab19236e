"""Row numbering, deduplication and top-N, without sorting a whole table or group in one task."""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    shiftright,
    struct,
)

from reviewlens.execution import materialize

# monotonically_increasing_id stores the position within the partition in its lower 33 bits.
_POSITION_BITS = 33


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], column: str, start: int = 0
) -> DataFrame:
    """Add ``column`` with consecutive row numbers in the given order, beginning at ``start``.

    The sorted rows are materialized with their position within each partition, so the numbers are
    stable across task retries. Only one count per partition is collected to the driver.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn(column, monotonically_increasing_id())
    )
    partition_id = shiftright(column, _POSITION_BITS).cast("int")
    position = col(column).bitwiseAND(2**_POSITION_BITS - 1)
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    ordered_sizes = (sizes.get(index, 0) for index in range(max(sizes, default=0)))
    offsets = ", ".join(
        f"{offset}L" for offset in itertools.accumulate(ordered_sizes, initial=start)
    )
    return sorted_df.withColumn(
        column, get(expr(f"array({offsets})"), partition_id) + position
    )


def get_next_id(df: DataFrame, column: str = "id") -> int:
    """Return the maximum id plus one, or 1 for an empty table."""
    (max_id,) = df.agg(F.max(column)).first()
    return 1 if max_id is None else max_id + 1


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. Map-side partial aggregation keeps hot keys cheap."""
    return _deduplicate_by_key(df, keys, order_by, min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key; see `first_per_key`."""
    return _deduplicate_by_key(df, keys, order_by, max_by)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based ``rank``.

    Spark also applies this window group limit within each task before the shuffle.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    values = struct(*(name for name in df.columns if name not in keys))
    deduplicated = df.groupBy(*keys).agg(
        agg_func(values, struct(*order_by)).alias("picked")
    )
    return deduplicated.select(
        *(name if name in keys else f"picked.{name}" for name in df.columns)
    )

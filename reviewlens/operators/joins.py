"""Lookup joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed join only if both sides come directly from a
shuffle. A lookup that was just grouped by the join key does not, so hot keys are salted explicitly.
"""

import functools
import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from reviewlens.execution import (
    fits_broadcast,
    is_materialized,
    materialize,
    get_shuffle_partitions,
)

# A key is salted if its row count exceeds this fraction of the average rows per task.
_HOT_KEY_TASK_FRACTION = 0.25
# Salt buckets are hash-partitioned, so several small ones per partition balance better than one.
_SALTS_PER_PARTITION = 32
# Spark's limit on the keys that its frequent-items sketch tracks.
_MAX_KEYS_TRACKED = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same columns, matching columns by name."""
    return functools.reduce(DataFrame.unionByName, dfs)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    profile: DataFrame | None = None,
) -> DataFrame:
    """Left, inner or anti join ``df`` to a ``lookup`` that has few rows per key.

    The lookup is broadcast if its measured size is within the session's broadcast threshold.
    Otherwise, one extra scan detects hot keys, which are salted across several tasks. If given,
    ``profile`` is scanned instead of ``df``; it should be cheaper to read and have a similar key
    distribution, such as the source table of ``df``.
    """
    if how not in ("left", "inner", "left_anti"):
        raise ValueError(f"a lookup is a left, inner or left_anti join, not {how!r}")
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), keys, how)
    if not is_materialized(lookup):
        # Spark greatly overestimates a grouped or joined lookup; materialize it to get its size.
        return join_lookup(df, materialize(lookup), keys, how, profile)

    hot_keys = _find_hot_keys(df if profile is None else profile, keys)
    if hot_keys is None:
        return df.join(lookup.hint("merge"), keys, how)
    salted, replicated = _salt_hot_keys(df, lookup, keys, hot_keys)
    return salted.join(replicated.hint("merge"), [*keys, "salt"], how).drop("salt")


def join_many_to_many(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Left join two materialized DataFrames that may both have many rows per key.

    Keys are salted by output row count. The partition count is fixed because AQE would otherwise
    coalesce partitions based on the small input size.
    """
    partitions = get_shuffle_partitions(left.sparkSession)
    left_counts = left.groupBy(key).count()
    right_counts = right.groupBy(key).agg(count("*").alias("n_many"))
    n_out = (col("count") * coalesce("n_many", lit(1))).alias("n_out")
    key_hash = xxhash64(key).alias("hot_key")
    output_counts = materialize(
        left_counts.join(right_counts, key, "left").select(key_hash, n_out)
    )
    (total,) = output_counts.agg(zeroifnull(F.sum("n_out"))).first()
    n_salts = ceil(col("n_out") / max(total / (partitions * _SALTS_PER_PARTITION), 1))
    hot_keys = output_counts.select("hot_key", n_salts.alias("n_slices")).filter(
        "n_slices > 1"
    )
    sides = _salt_hot_keys(left, right, [key], hot_keys)
    salted, replicated = (side.repartition(partitions, key, "salt") for side in sides)
    return salted.join(replicated.hint("merge"), [key, "salt"], "left").drop("salt")


def _salt_hot_keys(
    df: DataFrame, lookup: DataFrame, keys: list[str], hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to ``df`` and replicate each lookup row for every salt of its key.

    Each hot key holds a minimum share of all rows, so the partition count bounds their number.
    """

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        hashed = side.withColumn("hot_key", xxhash64(*keys))
        with_salt_counts = hashed.join(broadcast(hot_keys), "hot_key", "left")
        return with_salt_counts.withColumn("salt", salt).drop("hot_key", "n_slices")

    n_salts = coalesce("n_slices", lit(1))
    all_salts = explode(sequence(lit(0), n_salts - 1))
    return add_salt(df, pmod(_row_hash(df), n_salts)), add_salt(lookup, all_salts)


def _row_hash(df: DataFrame) -> Column:
    """Hash each row with its partition id, to spread duplicates from different partitions.

    The hash is deterministic and independent of row order, so it is stable across task retries.
    """
    names = (
        name
        for name, dtype in df.dtypes
        if "map<" not in dtype and "variant" not in dtype
    )
    return F.hash(
        spark_partition_id(), *("`" + name.replace("`", "``") + "`" for name in names)
    )


def _find_hot_keys(df: DataFrame, keys: list[str]) -> DataFrame | None:
    """Return each hot key's hash (``hot_key``) and salt count (``n_slices``), or None if no skew.

    Salt counts are proportional to row counts. There are at most four hot keys per shuffle
    partition.
    """
    partitions = get_shuffle_partitions(df.sparkSession)
    max_hot_keys = min(
        math.ceil(partitions / _HOT_KEY_TASK_FRACTION), _MAX_KEYS_TRACKED
    )
    n_tracked = min(max(10 * max_hot_keys, 10_000), _MAX_KEYS_TRACKED)
    sketch = expr(f"approx_top_k(key, {max_hot_keys}, {n_tracked})")
    n_rows, top_keys = (
        df.select(xxhash64(*keys).alias("key")).agg(count("*"), sketch).first()
    )
    rows_per_salt = max(n_rows / (partitions * _SALTS_PER_PARTITION), 1)
    threshold = max(rows_per_salt, n_rows / max_hot_keys)
    hot_keys = [
        f"({item}L, {math.ceil(n / rows_per_salt)})"
        for item, n in top_keys
        if n > threshold
    ]
    if not hot_keys:
        return None
    return df.sparkSession.sql(
        f"VALUES {', '.join(hot_keys)} AS hot(hot_key, n_slices)"
    )

"""Balanced sharding with a consistent-hashing lookup table (Eisenbud et al., "Maglev", 2016).

Each shard has its own permutation of the slots in a prime-sized table, and shards take their next
free slot in round-robin order. This spreads slots evenly, and adding or removing a shard moves few
rows between the others. Each row's key is hashed to a slot, which the broadcast table maps to a
shard.
"""

import hashlib
import itertools
import math
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

from reviewlens.llm.corpus import pack_columns, unpack_columns

# With at least 100 slots per shard, shards are balanced to within 1%.
DEFAULT_N_SLOTS = 65_537
# Caps the broadcast size regardless of data volume.
_MAX_SLOTS = 2**21

ShardSpec = int | Mapping[int, int]


def fill_slots(shards: ShardSpec, n_slots: int = DEFAULT_N_SLOTS) -> list[int]:
    """Return the shard ID for each slot.

    ``shards`` is either a shard count or a mapping from shard ID to weight (slots per round).
    """
    weights = dict.fromkeys(range(shards), 1) if isinstance(shards, int) else shards
    if not weights or min(weights.values()) < 1:
        raise ValueError("there must be a shard, and every weight must be 1 or more")
    if not sum(weights.values()) <= n_slots <= _MAX_SLOTS or not _is_prime(n_slots):
        raise ValueError(
            f"n_slots must be a prime between the shards' weight and {_MAX_SLOTS}"
        )

    preferences = {shard: _slot_permutation(shard, n_slots) for shard in weights}
    round_robin = itertools.cycle(
        shard for shard in sorted(weights) for _ in range(weights[shard])
    )
    assignments: dict[int, int] = {}
    for shard in itertools.islice(round_robin, n_slots):
        assignments[
            next(slot for slot in preferences[shard] if slot not in assignments)
        ] = shard
    return [assignments[slot] for slot in range(n_slots)]


def build_lookup_table(
    spark: SparkSession, shards: ShardSpec, n_slots: int = DEFAULT_N_SLOTS
) -> DataFrame:
    """Build a DataFrame that maps each ``slot`` to its ``shard``."""
    shard_csv = lit(",".join(map(str, fill_slots(shards, n_slots))))
    shard_ids = split(shard_csv, ",").cast("array<int>")
    return spark.range(1, numPartitions=1).select(
        posexplode(shard_ids).alias("slot", "shard")
    )


def assign_shards(
    df: DataFrame,
    shards: ShardSpec,
    key: str = "doc_id",
    n_slots: int = DEFAULT_N_SLOTS,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns without a shuffle.

    Both depend only on the key cast to a string, so duplicate rows share a shard, as do all rows
    with a null key. The text has no effect unless it is the key. All rows are preserved, as are
    all columns whose names do not collide with an output column.
    """
    slot = pmod(xxhash64(col(key).cast("string")), lit(n_slots)).cast("int")
    lookup = broadcast(build_lookup_table(df.sparkSession, shards, n_slots))
    return unpack_columns(
        pack_columns(df, slot=slot).join(lookup, "slot", "left"), "slot", "shard"
    )


def write_shards(df: DataFrame, path: str) -> DataFrame:
    """Write a ``shard=N`` Parquet partition for each non-empty shard and read the result back.

    ``path`` must not exist yet. Skewed shards, such as those with a hot key, are split across tasks.
    """
    rebalanced = df.hint("rebalance", "shard")
    rebalanced.write.parquet(path, partitionBy="shard", compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _slot_permutation(shard: int, n_slots: int) -> Iterator[int]:
    """Return the shard's slot order. With a prime ``n_slots``, any step visits every slot once."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8], "big")
    step = int.from_bytes(digest[8:16], "big") % (n_slots - 1) + 1
    return ((offset + i * step) % n_slots for i in range(n_slots))


def _is_prime(number: int) -> bool:
    return number > 1 and all(
        number % factor for factor in range(2, math.isqrt(number) + 1)
    )

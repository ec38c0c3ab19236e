"""Shared corpus helpers for reading input tables, normalizing text and materializing results."""

import os
import string
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    floor,
    lit,
    log2,
    make_valid_utf8,
    struct,
    transform,
    translate,
)

from reviewlens.execution import materialize, repartition_small_input
from reviewlens.sources.inputs import input_path

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Processing a text batch takes tens of times its size in memory.
_BATCH_BYTES = 4 * 1024**2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table, inferring the schema from its Parquet files."""
    return spark.read.parquet(input_path(data_dir, name))


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file. The directory defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return Path(tokenizer_dir, name)


def sanitize_text(text: Column | str) -> Column:
    """Convert the text to valid UTF-8 and replace null with an empty string."""
    column = col(text) if isinstance(text, str) else text
    return coalesce(make_valid_utf8(column.cast("string")), lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), body)[0]


def prepare_for_text_kernels(df: DataFrame) -> DataFrame:
    """Repartition a small input across the cores and limit Arrow batches to a few megabytes.

    The batch size is a session-level config. An existing value is not overridden.
    """
    conf = df.sparkSession.conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return repartition_small_input(df)


def materialize_and_clean_shuffle(df: DataFrame) -> DataFrame:
    """Call `materialize` on the DataFrame and immediately delete its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_SETTING)
    conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        return materialize(df, compression="zstd")
    finally:
        conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def filter_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Keep the rows whose count ``n`` exceeds a cutoff chosen to leave at most ``limit`` rows.

    The cutoff comes from a histogram of a few hundred bins, so no task has to rank the rows.
    """
    bin_expr, cutoff = floor(8 * log2("n")), -1
    for bin_id, n_rows in sorted(
        counts.groupBy(bin_expr).count().collect(), reverse=True
    ):
        if (limit := limit - n_rows) < 0:
            cutoff = bin_id
            break
    return counts.filter(bin_expr > cutoff)


def pack_columns(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions with the extra ones."""
    aliased = (column.alias(name) for name, column in extra_columns.items())
    return df.select(struct("*").alias("row"), *aliased)


def unpack_columns(packed: DataFrame, *results: str) -> DataFrame:
    """Reverse `pack_columns` and append ``results``, which replace columns of the same name."""
    names = [
        name
        for name in packed.schema["row"].dataType.names
        if name.lower() not in results
    ]
    return packed.select(*(col("row")[name].alias(name) for name in names), *results)

"""Detect benchmark passages in a corpus using a positional inverted index.

The index is partitioned by document into *segments* of a few megabytes of text. This avoids skew:
every posting list fits in a task regardless of term frequency, and even a passage found in a third
of all documents is distributed as evenly as the documents. The index is built in one pass without
a shuffle and can be reused across benchmarks. A search groups the posting lists of the benchmark's
terms by segment and intersects them, starting with the rarest term of each phrase.

Words are sequences of digits, ASCII letters and non-ASCII characters. ASCII letters are lowercased.
"""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    broadcast,
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    lit,
    md5,
    pmod,
    posexplode,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    unhex,
    xxhash64,
)

from reviewlens.execution import measure_size_bytes, release
from reviewlens.functions.evaluation import evaluate_once
from reviewlens.llm.corpus import (
    ascii_lower,
    prepare_for_text_kernels,
    pack_columns,
    materialize_and_clean_shuffle,
    unpack_columns,
    sanitize_text,
)
from reviewlens.llm.kernels.postings import BOUNDARY, PhraseBlock, index_segments
from reviewlens.llm.kernels.words import ALPHANUMERIC_TOKEN_PATTERN
from reviewlens.operators.joins import join_lookup, union_all

WINDOW_SIZE = 10
# Windows are broadcast in blocks of about this size, with one search pass per block.
BLOCK_BYTES = 64 * 1024**2

_DOCUMENT_KEY = ["segment", "document"]


def build_index(
    docs: DataFrame, key: Column | str = "doc_id", text: str = "text"
) -> DataFrame:
    """Build and materialize a full-text index of ``positions`` per ``segment`` and ``term``.

    The result is a regular table that can be saved and searched later. Each row of ``docs`` is a
    separate document, even if its key is null or duplicated. Null text is treated as empty.
    """
    texts = docs.select(key, sanitize_text(text)).toDF("key", "text")
    schema = f"segment BIGINT, term STRING, positions ARRAY<INT>, keys ARRAY<{texts.dtypes[0][1]}>"
    return materialize_and_clean_shuffle(
        prepare_for_text_kernels(texts).mapInArrow(index_segments, schema)
    )


def build_item_windows(items: DataFrame, size: int = WINDOW_SIZE) -> DataFrame:
    """Return the distinct sliding windows of ``size`` words for each ``item_id``.

    Each row has the window's ``words`` and ``item_word``, the offset of its first occurrence.
    An item shorter than ``size`` yields one window, and an item with no words yields none.
    """
    words = regexp_extract_all(
        ascii_lower(sanitize_text("text")), lit(ALPHANUMERIC_TOKEN_PATTERN), 0
    )
    starts = sequence(lit(0), greatest(F.size("words") - size, lit(0)))
    return (
        items.select("item_id", evaluate_once(words).alias("words"))
        .filter(F.size("words") > 0)
        .withColumn("start", explode(starts))
        .groupBy("item_id", F.slice("words", col("start") + 1, size).alias("words"))
        .agg(F.min("start").alias("item_word"))
    )


def find_matches(
    index: DataFrame, windows: DataFrame, slop: int = 0, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Find all occurrences of the windows from `build_item_windows`, including overlapping ones.

    Each row has the document's ``key``, the match's zero-based ``first_word`` and ``n_words``,
    the window's ``item_id`` and ``item_word``, and the document's location in the index. ``slop``
    is the maximum total number of extra words allowed between a window's words. Among matches
    that start at the same word, the shortest is returned.
    """
    windows = materialize_and_clean_shuffle(windows)
    n_blocks = max(math.ceil(measure_size_bytes(windows) / block_bytes), 1)
    block_id = pmod(xxhash64("item_id", "words"), lit(n_blocks))
    block_matches = [
        _search_block(index, windows.filter(block_id == i), slop)
        for i in range(n_blocks)
    ]
    release(windows)
    return union_all(block_matches)


def summarize_matches(index: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``key``, ``n_words``, ``n_hit`` and matched ``item_ids`` for each indexed document.

    ``n_hit`` is the number of words covered by a match. Items with a null id count toward it but
    are omitted from ``item_ids``.
    """
    boundaries = col("positions")
    doc_index = col("document")
    n_words = (boundaries[doc_index + 1] - boundaries[doc_index] - 1).cast("long")
    documents = (
        index.filter(col("term") == BOUNDARY)
        .select("segment", "positions", posexplode("keys").alias("document", "key"))
        .select(*_DOCUMENT_KEY, "key", n_words.alias("n_words"))
    )
    span = struct("first_word", (col("first_word") + col("n_words")).alias("end"))
    hits = matches.groupBy(*_DOCUMENT_KEY).agg(
        _span_union_length(sort_array(collect_set(span))).alias("n_hit"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return documents.join(hits, _DOCUMENT_KEY, "left").select(
        "key",
        "n_words",
        coalesce("n_hit", lit(0)).alias("n_hit"),
        coalesce("item_ids", array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    window_size: int = WINDOW_SIZE,
    slop: int = 0,
    text: str = "text",
) -> DataFrame:
    """Drop documents that contain any benchmark item window, preserving all columns.

    Matching uses only the text, so exact duplicates are kept or dropped together. Documents with
    null or empty text are kept.
    """
    digest = unhex(md5(sanitize_text(text)))
    index = build_index(docs, digest, text)
    matches = find_matches(index, build_item_windows(items, window_size), slop)
    release(index)
    contaminated = materialize_and_clean_shuffle(matches.select("key").distinct())
    return unpack_columns(
        join_lookup(pack_columns(docs, key=digest), contaminated, "key", "left_anti")
    )


def _search_block(index: DataFrame, block: DataFrame, slop: int) -> DataFrame:
    """Materialize the matches for one block of windows. The block size bounds both broadcasts."""
    phrases = index.sparkSession.sparkContext.broadcast(PhraseBlock(block.toArrow()))
    terms = block.select(
        explode(array_append("words", BOUNDARY)).alias("term")
    ).distinct()

    def search_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from phrases.value.search(pa.Table.from_batches(batches), slop)

    key_type = index.schema["keys"].dataType.elementType.simpleString()
    schema = (
        f"segment BIGINT, document INT, key {key_type}, first_word BIGINT, n_words BIGINT, "
        f"item_id {dict(block.dtypes)['item_id']}, item_word INT"
    )
    postings = index.join(broadcast(terms), "term", "left_semi")
    matches = materialize_and_clean_shuffle(
        postings.groupBy("segment").applyInArrow(search_segment, schema)
    )
    phrases.destroy()
    return matches


def _span_union_length(spans: Column) -> Column:
    """Return the length of the union of the spans, which must be sorted by start position."""

    def merge_span(acc: Column, span: Column) -> Column:
        start, end = (
            greatest(acc["end"], span[field]) for field in ("first_word", "end")
        )
        return struct((acc["n"] + end - start).alias("n"), end.alias("end"))

    zero = lit(0).cast("long")
    return aggregate(spans, struct(zero.alias("n"), zero.alias("end")), merge_span)["n"]

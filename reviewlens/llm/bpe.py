"""Byte-level byte-pair encoding (BPE) and decoding.

Text is pre-tokenized with a regex. Within each pre-token, the leftmost lowest-ranked pair of
adjacent tokens is merged until no pair is in the vocabulary. A segment tree over the byte positions
holds that pair at its root, and a merge updates three leaves, so a pre-token of n bytes takes
O(n log n) steps. Encoding runs map-side, without a shuffle.
"""

import base64
import hashlib
import itertools
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from reviewlens.llm.corpus import prepare_for_text_kernels, sanitize_text
from reviewlens.llm.kernels.arrays import flatten_lists
from reviewlens.llm.kernels.byte_pairs import BytePairTokenizer

# Pre-tokenization pattern of the public 50,000-token byte-level vocabularies. Matches English
# contractions; letters, digits or other symbols after an optional space; and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def load_vocabulary(
    path: str | Path, pattern: str = SPLIT_PATTERN
) -> BytePairTokenizer:
    """Load a tokenizer from a rank file with one Base64-encoded token and its rank per line."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return BytePairTokenizer(
        {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
    )


def encode(
    df: DataFrame,
    tokenizer: BytePairTokenizer,
    text_col: str = "text",
    output_col: str = "token_ids",
) -> DataFrame:
    """Add an integer array column with the token IDs of each text, without truncation.

    Null and empty texts yield empty arrays, and special-token strings are encoded as ordinary text.
    All rows, including duplicates, are preserved, as is every column other than ``output_col``.
    """

    @arrow_udf("array<int>")
    def encode_batch(texts: pa.Array) -> pa.Array:
        return tokenizer.encode(texts)

    # Mark the UDF nondeterministic so the optimizer does not rerun it for each use of the column.
    return prepare_for_text_kernels(df).withColumn(
        output_col, encode_batch.asNondeterministic()(sanitize_text(text_col))
    )


def decode(
    df: DataFrame,
    tokenizer: BytePairTokenizer,
    ids_col: str = "token_ids",
    output_col: str = "decoded",
) -> DataFrame:
    """Decode each array of token IDs into a binary column; cast it to string to get the text.

    The result is null if the array is null or contains a null or out-of-vocabulary ID.
    Rows and other columns are preserved as in `encode`.
    """

    @arrow_udf("binary")
    def decode_batch(id_lists: pa.Array) -> pa.Array:
        return tokenizer.decode(id_lists)

    return df.withColumn(output_col, decode_batch(ids_col))


def ids_sha256(token_ids: Column | str) -> Column:
    """Return the SHA-256 hex digest of the IDs in token file format (little-endian uint32)."""

    @arrow_udf("string")
    def hash_batch(id_lists: pa.Array) -> pa.Array:
        values, offsets = flatten_lists(id_lists)
        packed = values.astype("<u4")
        ids_by_row = (packed[start:stop] for start, stop in itertools.pairwise(offsets))
        return pa.array(
            [hashlib.sha256(ids).hexdigest() for ids in ids_by_row], pa.string()
        )

    return hash_batch(token_ids)

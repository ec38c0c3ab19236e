"""Tokenize a batch of texts into words."""

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reviewlens.llm.kernels.arrays import flatten_strings

# A token delimited by ASCII whitespace.
WHITESPACE_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# A run of digits, lower-case ASCII letters and non-ASCII characters.
ALPHANUMERIC_TOKEN_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class TokenizedTexts(NamedTuple):
    """The words of text ``i`` are ``terms[codes[offsets[i]:offsets[i + 1]]]``."""

    terms: pa.Array
    codes: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array, token_pattern: str) -> TokenizedTexts:
    """Lower-case ASCII letters and extract the tokens matching ``token_pattern``.

    The pattern must be a repeated character class that includes all non-ASCII characters, so
    that token boundaries can be detected byte by byte.
    """
    data, text_offsets = flatten_strings(pc.ascii_lower(texts))
    in_token = np.array(
        [bool(re.match(token_pattern, chr(byte))) for byte in range(256)]
    )[data]
    prev_in_token = np.concatenate([[False], in_token])
    prev_in_token[text_offsets] = False
    is_start = in_token & ~prev_in_token[:-1]

    token_bytes = data[in_token]
    byte_offsets = np.append(
        np.flatnonzero(is_start[in_token]), len(token_bytes)
    ).astype(np.int32)
    tokens = pa.StringArray.from_buffers(
        len(byte_offsets) - 1, *map(pa.py_buffer, (byte_offsets, token_bytes))
    )
    encoded = tokens.dictionary_encode()
    offsets = np.searchsorted(np.flatnonzero(is_start), text_offsets)
    return TokenizedTexts(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def hash_terms(terms: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each term."""
    encoded = terms.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(terms))

"""Dictionary-encoded equivalent of `reviewlens.functions.text.tokens`."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_CHUNK_BYTES = 2 * 1024**2


class Tokens(NamedTuple):
    """A batch's tokens in order, each stored as a row index and an index into ``vocabulary``."""

    rows: np.ndarray
    terms: np.ndarray
    vocabulary: pa.Array

    def only(self, term_mask: pa.Array) -> "Tokens":
        """Keep the tokens whose term is selected by ``term_mask``, deduplicating the vocabulary."""
        encoded = self.vocabulary.filter(term_mask).dictionary_encode()
        index_map = np.full(len(term_mask), -1)
        index_map[np.flatnonzero(term_mask)] = encoded.indices
        terms = index_map[self.terms]
        token_mask = terms >= 0
        return Tokens(self.rows[token_mask], terms[token_mask], encoded.dictionary)

    def spelt_out(self, n_rows: int) -> pa.Array:
        """Decode the tokens into one list of strings per row."""
        offsets = pa.array(
            np.searchsorted(self.rows, np.arange(n_rows + 1)), pa.int32()
        )
        return pa.ListArray.from_arrays(offsets, self.vocabulary.take(self.terms))


def lookup_term_indices(vocabulary: pa.Array, known_terms: pa.ChunkedArray) -> pa.Array:
    """Return each term's index in ``known_terms``, or null. Only the small vocabulary is hashed."""
    matched_indices = pc.indices_nonzero(
        pc.is_in(known_terms, vocabulary).combine_chunks()
    )
    return matched_indices.take(
        pc.index_in(vocabulary, known_terms.take(matched_indices))
    )


def split_into_chunks(texts: pa.Array) -> list[pa.Array]:
    """Split a batch into ordered chunks of a few megabytes to bound memory use on long texts."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy()) // _CHUNK_BYTES
    )
    indices_by_chunk = np.split(
        np.arange(len(texts)), np.flatnonzero(np.diff(chunk_ids)) + 1
    )
    return [texts.take(row_indices) for row_indices in indices_by_chunk]


def tokenize(texts: pa.Array) -> Tokens:
    """Split the texts on whitespace, then remove punctuation from each distinct token."""
    raw_tokens = pc.utf8_split_whitespace(texts)
    encoded = raw_tokens.flatten().dictionary_encode()
    row_indices = pc.list_parent_indices(raw_tokens).to_numpy()
    cleaned = pc.replace_substring_regex(encoded.dictionary, r"[^\pL\pN_]", "")
    return Tokens(row_indices, encoded.indices.to_numpy(), cleaned).only(
        pc.not_equal(cleaned, "")
    )

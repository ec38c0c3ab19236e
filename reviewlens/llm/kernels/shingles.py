"""Build word shingle sets (sorted 64-bit hashes) and their prefixes under a global ordering."""

import math
from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from reviewlens.llm.kernels import arrays
from reviewlens.llm.kernels.words import (
    WHITESPACE_TOKEN_PATTERN,
    split_words,
    hash_terms,
)

# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the distinct hashes of each text's ``width``-word shingles.

    A text shorter than ``width`` words has one shingle, and a text without words has none.
    """
    tokens = split_words(texts, WHITESPACE_TOKEN_PATTERN)
    padded = np.insert(
        hash_terms(tokens.terms)[tokens.codes], tokens.offsets[1:].repeat(width), 0
    )
    hashes = np.zeros(max(len(padded) - width, 0), np.uint64)
    for offset in range(width):
        hashes = (hashes + padded[offset : offset + len(hashes)]) * _HASH_MULTIPLIER
        hashes ^= hashes >> np.uint64(32)

    n_words = np.diff(tokens.offsets)
    starts = tokens.offsets[:-1] + width * np.arange(len(texts))
    stops = starts + np.maximum(n_words - width + 1, n_words > 0)
    sorted_hashes = (
        np.sort(hashes[start:stop].view(np.int64)) for start, stop in zip(starts, stops)
    )
    return [shingles[arrays.run_start_mask(shingles)] for shingles in sorted_hashes]


def prefix_length(size: int, threshold: Fraction) -> int:
    """Return the prefix length for prefix filtering.

    Under any common ordering, the prefixes of two similar sets share at least one shingle.
    """
    return size - math.ceil(threshold * size) + 1


def crowding(
    batches: Iterable[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield the per-batch set count ``n`` of each ``shingle`` that could have a long posting list.

    Only shingles that would be in a prefix or that occur in several of the batch's sets are emitted.
    """
    for batch in batches:
        sets = build_shingle_sets(batch["text"], width)
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        prefixes = np.concatenate(
            [
                shingle_set[: prefix_length(len(shingle_set), threshold)]
                for shingle_set in sets
            ]
        )
        should_emit = counts > 1
        should_emit[np.searchsorted(shingles, prefixes)] = True
        yield pa.record_batch(
            {"shingle": shingles[should_emit], "n": counts[should_emit]}
        )


class ShingleOrder:
    """Global ordering: rare shingles first, then frequent ones by log2 count tier, ties by hash."""

    def __init__(self, frequent_counts: pa.Table) -> None:
        sorted_counts = frequent_counts.sort_by("shingle")
        self.shingles = sorted_counts["shingle"].to_numpy()
        self.tiers = np.append(np.frexp(sorted_counts["n"].to_numpy())[1], 0).astype(
            np.int8
        )

    def describe(
        self, sets: list[np.ndarray], threshold: Fraction
    ) -> dict[str, pa.Array]:
        """Return each set's digest, size, prefix and ``anchor``.

        The anchor is a blocking key that similar sets tend to share: the minimum hash of the set's
        rare shingles, or of its frequent ones if they are the majority. This keeps boilerplate
        and small edits to a heavily duplicated text from determining it.
        """
        prefixes, anchors = [], []
        for shingle_set in sets:
            tiers = self.tiers[arrays.lookup_sorted(self.shingles, shingle_set)]
            prefix_idx = np.argsort(tiers, kind="stable")[
                : prefix_length(len(shingle_set), threshold)
            ]
            anchor_candidates = shingle_set[
                (tiers > 0) == (2 * np.count_nonzero(tiers) > len(shingle_set))
            ]
            prefixes.append(shingle_set[prefix_idx])
            anchors.append(anchor_candidates[0] if len(shingle_set) else None)
        return {
            "set_id": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "size": pa.array(map(len, sets), pa.int64()),
            "anchor": pa.array(anchors, pa.int64()),
            "prefix": arrays.to_list_array(prefixes),
        }

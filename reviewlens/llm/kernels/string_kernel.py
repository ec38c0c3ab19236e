"""The gap-weighted subsequence kernel between words (Lodhi et al., 2002)."""

import itertools
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from reviewlens.llm.kernels import arrays

# Small enough for a batch's word-by-landmark similarity matrix to fit in the CPU cache.
_WORDS_PER_BATCH = 256
_WORD_BITS, _GAP_BITS = 16, 4
# An odd constant with well-mixed bits: 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class SubsequenceKernel:
    """Compares words by their subsequences of ``length`` characters, including word boundaries.

    An occurrence may skip up to ``max_gaps`` characters, each multiplying its weight by ``decay``,
    so an inserted character weakens a match without breaking it. The normalised dot product is
    raised to ``degree``, which pushes the similarity of unrelated words towards 0.
    """

    length: int = 3
    max_gaps: int = 2
    decay: float = 0.7
    degree: int = 2

    def features(
        self, words: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse unit vectors as sorted subsequence hashes, word indices and weights."""
        padded = "".join(f" {word} " for word in words).encode("utf-32-le")
        chars = np.frombuffer(padded, np.uint32).astype(np.uint64)
        char_to_word = arrays.parent_indices(
            np.array([len(word) + 2 for word in words], np.int64)
        )
        occurrences = []
        for offsets in itertools.combinations(
            range(1, self.length + self.max_gaps), self.length - 1
        ):
            starts = np.flatnonzero(
                char_to_word[: -offsets[-1]] == char_to_word[offsets[-1] :]
            )
            hashes = chars[starts] * _HASH_MULTIPLIER
            for offset in offsets:
                hashes = (
                    (hashes ^ hashes >> np.uint64(29)) + chars[starts + offset]
                ) * _HASH_MULTIPLIER
            hashes = hashes.view(np.int64) >> _WORD_BITS + _GAP_BITS
            n_gaps = offsets[-1] + 1 - self.length
            occurrences.append(
                (hashes << _WORD_BITS | char_to_word[starts]) << _GAP_BITS | n_gaps
            )

        sorted_occurrences = np.sort(np.concatenate(occurrences))
        entries = sorted_occurrences >> _GAP_BITS
        gaps = sorted_occurrences & 2**_GAP_BITS - 1
        is_first = arrays.run_start_mask(entries)
        decay_factors = self.decay ** np.arange(self.max_gaps + 1)
        weights = np.bincount(np.cumsum(is_first) - 1, decay_factors[gaps])
        subsequences = entries[is_first] >> _WORD_BITS
        word_idx = entries[is_first] & 2**_WORD_BITS - 1
        return (
            subsequences,
            word_idx,
            weights / np.sqrt(np.bincount(word_idx, weights**2))[word_idx],
        )


class LandmarkIndex:
    """An inverted index from subsequences to a small set of landmark words, for bulk comparison."""

    def __init__(self, words: Sequence[str], kernel: SubsequenceKernel) -> None:
        self.words, self.kernel = list(words), kernel
        subsequences, self.holders, self.weights = kernel.features(words)
        self.subsequences, self.starts, self.n_holders = np.unique(
            subsequences, return_index=True, return_counts=True
        )

    def similarities(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in blocks of rows."""
        for start in range(0, max(len(words), 1), _WORDS_PER_BATCH):
            chunk = words[start : start + _WORDS_PER_BATCH]
            subsequences, word_idx, weights = self.kernel.features(chunk)
            list_idx = arrays.lookup_sorted(self.subsequences, subsequences)
            word_idx = word_idx[list_idx >= 0]
            weights = weights[list_idx >= 0]
            list_idx = list_idx[list_idx >= 0]
            n_postings = self.n_holders[list_idx]
            posting_idx = arrays.concat_ranges(self.starts[list_idx], n_postings)
            flat_idx = self.holders.take(posting_idx)
            products = self.weights.take(posting_idx)
            flat_idx += (word_idx * len(self.words)).repeat(n_postings)
            products *= weights.repeat(n_postings)
            kernel_values = np.bincount(
                flat_idx, products, len(chunk) * len(self.words)
            )
            kernel_values **= self.kernel.degree
            yield kernel_values.reshape(len(chunk), len(self.words))

    def scores(self, words: Sequence[str], coefficients: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each word's similarities to the landmarks."""
        return np.concatenate(
            [block @ coefficients for block in self.similarities(words)]
        )

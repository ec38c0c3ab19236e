"""Split texts into short sentences of normalised words and rank them by word scores."""

import itertools
import re
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reviewlens.llm.kernels import arrays

# Longer sentences and words are split, so the whole text is processed in bounded chunks.
MAX_WORDS, MAX_CHARS = 16, 40
_SPACED_LETTERS = re.compile(r" \w(?: \w){3,}\b")
_WORD_CACHE_SIZE = 2**19

WordScorer = Callable[[Sequence[str]], np.ndarray]


class TokenizedSentences(NamedTuple):
    """Dictionary-encoded sentences.

    ``codes`` index into ``terms``. ``offsets`` groups the codes into sentences, and
    ``text_offsets`` groups the sentences into texts.
    """

    terms: list[str]
    codes: np.ndarray
    offsets: np.ndarray
    text_offsets: np.ndarray


def split_sentences(texts: pa.Array) -> TokenizedSentences:
    """Split texts into sentences of lower-case, letter-only words.

    ``i d i o t`` and ``I.D.I.O.T`` normalise to the same word. Words are deduplicated within a
    sentence. A word without letters becomes the empty string, so every text has at least one
    sentence and every sentence at least one word.
    """
    joined = (
        _SPACED_LETTERS.sub(_join_spaced_letters, f" {text}")[1:]
        for text in texts.to_pylist()
    )
    normalised = pc.replace_substring(
        pc.utf8_lower(pa.array(joined, pa.string())), "\n", ". "
    )
    token_lists = pc.utf8_split_whitespace(
        pc.replace_substring_regex(normalised, r"\S" * MAX_CHARS, r"\0 ")
    )
    tokens = token_lists.flatten().dictionary_encode()
    letters_only = pc.replace_substring_regex(
        tokens.dictionary, r"\PL+", ""
    ).dictionary_encode()
    ends_sentence = pc.match_substring_regex(tokens.dictionary, "[.!?]$").to_numpy(
        zero_copy_only=False
    )

    codes = tokens.indices.to_numpy()
    word_offsets = arrays.lengths_to_offsets(token_lists.value_lengths())
    is_start = np.append(True, ends_sentence[codes])
    is_start[word_offsets] = True
    lengths = np.diff(np.flatnonzero(is_start))
    is_start = arrays.concat_ranges(np.zeros_like(lengths), lengths) % MAX_WORDS == 0
    occurrences = np.sort(
        (np.cumsum(is_start) - 1) << 32 | letters_only.indices.to_numpy()[codes]
    )
    sentence_idx, codes = np.divmod(
        occurrences[arrays.run_start_mask(occurrences)], 2**32
    )
    terms = letters_only.dictionary.to_numpy(zero_copy_only=False).tolist()
    offsets = arrays.lengths_to_offsets(np.bincount(sentence_idx))
    return TokenizedSentences(
        terms, codes, offsets, arrays.lengths_to_offsets(is_start)[word_offsets]
    )


def documents_per_word(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the ``toxic`` and non-toxic texts that contain each ``word``, per batch."""
    for batch in batches:
        sentences = split_sentences(batch["text"])
        occurrences = np.sort(
            arrays.parent_indices(np.diff(sentences.offsets[sentences.text_offsets]))
            << 32
            | sentences.codes
        )
        text_idx, codes = np.divmod(
            occurrences[arrays.run_start_mask(occurrences)], 2**32
        )
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_idx]
        counts = (
            np.bincount(codes[mask], minlength=len(sentences.terms))
            for mask in (is_toxic, ~is_toxic)
        )
        yield pa.record_batch(
            [sentences.terms, *counts], ["word", "n_toxic", "n_clean"]
        )


def listed_scores(scores: Mapping[str, float], words: Sequence[str]) -> np.ndarray:
    """Look up each word's score, defaulting to 0."""
    return np.array([scores.get(word, 0.0) for word in words])


class SentenceRanker:
    """Ranks each text's sentences by margin: a bias plus the sum of their word scores."""

    def __init__(self, word_scorer: WordScorer, bias: float) -> None:
        self.word_scores, self.bias = word_scorer, bias
        self.remembered: dict[str, float] = {}

    def highest_margins(self, texts: pa.Array, top_k: int) -> np.ndarray:
        """Return each text's ``top_k`` margins in descending order, padded with ``-inf``."""
        sentences = split_sentences(texts)
        _, text_idx, rank, margins = self._ranked(
            sentences, self._scores(sentences.terms), top_k
        )
        top_margins = np.full((len(texts), top_k), -np.inf)
        top_margins[text_idx, rank] = margins
        return top_margins

    def worst_sentences(self, texts: pa.Array, top_k: int) -> tuple[np.ndarray, dict]:
        """Return the text indices and columns of each text's ``top_k`` sentences by margin.

        The columns are ``rank``, ``margin``, ``worst`` (the highest-scoring word) and ``words``.
        """
        sentences = split_sentences(texts)
        scores = self._scores(sentences.terms)
        sentence_idx, text_idx, rank, margins = self._ranked(sentences, scores, top_k)
        columns = {"rank": rank, "margin": margins, "worst": [], "words": []}
        for start, stop in zip(
            sentences.offsets[sentence_idx], sentences.offsets[sentence_idx + 1]
        ):
            codes = sorted(sentences.codes[start:stop], key=sentences.terms.__getitem__)
            columns["worst"].append(sentences.terms[max(codes, key=scores.__getitem__)])
            columns["words"].append(" ".join(sentences.terms[code] for code in codes))
        return text_idx, columns

    def _scores(self, words: list[str]) -> np.ndarray:
        """Score words with caching, rounding to binary fixed point so sums are exact in any order."""
        # Frequent words are seen early, so evict the most recently added entries (LIFO).
        while len(self.remembered) > _WORD_CACHE_SIZE:
            self.remembered.popitem()
        cached_scores = map(self.remembered.get, words, itertools.repeat(np.nan))
        scores = np.fromiter(cached_scores, float, len(words))
        is_uncached = np.isnan(scores)
        uncached_words = list(itertools.compress(words, is_uncached.tolist()))
        scores[is_uncached] = np.round(self.word_scores(uncached_words) * 2**20) / 2**20
        self.remembered.update(zip(uncached_words, scores[is_uncached].tolist()))
        return scores

    def _ranked(
        self, sentences: TokenizedSentences, scores: np.ndarray, top_k: int
    ) -> list[np.ndarray]:
        margins = (
            np.add.reduceat(scores[sentences.codes], sentences.offsets[:-1]) + self.bias
        )
        text_idx = arrays.parent_indices(np.diff(sentences.text_offsets))
        order = np.lexsort((-margins, text_idx))
        rank = np.arange(len(text_idx)) - sentences.text_offsets[text_idx]
        return [
            column[rank < top_k] for column in (order, text_idx, rank, margins[order])
        ]


def _join_spaced_letters(letters: re.Match) -> str:
    return " " + letters[0].replace(" ", "")

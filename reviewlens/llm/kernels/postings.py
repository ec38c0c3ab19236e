"""Build and search a positional inverted index per segment (a batch of whole documents)."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext

from reviewlens.llm.kernels import arrays
from reviewlens.llm.kernels.words import ALPHANUMERIC_TOKEN_PATTERN, split_words

# Sentinel term placed before each document and after the last. Safe because no word is empty.
BOUNDARY = ""
_POSITION_BITS = 32
_CANDIDATES_PER_BATCH = 2**20


def index_segments(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield the sorted ``positions`` of every ``term`` for each batch of ``key`` and ``text``.

    The `BOUNDARY` row also stores the document ``keys``.
    """
    for batch_idx, batch in enumerate(batches):
        tokens = split_words(batch["text"], ALPHANUMERIC_TOKEN_PATTERN)
        n_terms = len(tokens.terms) + 1
        codes = np.insert(tokens.codes.astype(np.int64), tokens.offsets, n_terms - 1)
        positions = np.sort(codes << _POSITION_BITS | np.arange(len(codes))).astype(
            np.int32
        )
        yield pa.record_batch(
            {
                "segment": np.full(
                    n_terms, TaskContext.get().partitionId() << 32 | batch_idx
                ),
                "term": pa.concat_arrays([tokens.terms, pa.array([BOUNDARY])]),
                "positions": arrays.make_list_array(
                    arrays.lengths_to_offsets(np.bincount(codes)), positions
                ),
                "keys": arrays.make_list_array(
                    np.append(np.zeros(n_terms), len(batch)), batch["key"]
                ),
            }
        )


class PhraseBlock:
    """A block of phrase queries (``item_id``, ``item_word``, ``words``), encoded for lookup."""

    def __init__(self, phrases: pa.Table) -> None:
        words = phrases["words"].combine_chunks()
        encoded = words.flatten().dictionary_encode()
        lengths = words.value_lengths().to_numpy()
        codes = encoded.indices.to_numpy()
        starts = arrays.lengths_to_offsets(lengths)
        self.terms = encoded.dictionary
        self.origins = {
            name: phrases[name].combine_chunks() for name in ("item_id", "item_word")
        }
        self.by_length = []
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            self.by_length.append((rows, codes[starts[rows, None] + np.arange(length)]))

    def search(self, postings: pa.Table, slop: int) -> Iterator[pa.RecordBatch]:
        """Yield all phrase matches in a segment, given its postings for this block's terms."""
        segment = _IndexSegment(postings)
        list_ids = (
            pc.index_in(self.terms, segment.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        for rows, codes in self.by_length:
            has_all_terms = (list_ids >= 0)[codes].all(axis=1)
            rows, phrases = rows[has_all_terms], list_ids[codes[has_all_terms]]
            n_candidates = segment.sizes[phrases].min(axis=1) * (slop + 1)
            for chunk in arrays.slice_by_budget(n_candidates, _CANDIDATES_PER_BATCH):
                phrase_idx, match_columns = segment.occurrences(phrases[chunk], slop)
                origin_columns = {
                    name: col.take(rows[chunk][phrase_idx])
                    for name, col in self.origins.items()
                }
                yield pa.record_batch(match_columns | origin_columns)


class _IndexSegment:
    """One segment's posting lists, with row indices as IDs. A phrase is a row of list IDs."""

    def __init__(self, postings: pa.Table) -> None:
        self.number = postings["segment"][0].as_py()
        self.terms = postings["term"].combine_chunks()
        self.positions, self.offsets = arrays.flatten_lists(
            postings["positions"].combine_chunks()
        )
        self.sizes = np.diff(self.offsets)
        entries = arrays.parent_indices(self.sizes) << _POSITION_BITS | self.positions
        self.entries = np.append(entries, np.iinfo(np.int64).max)
        boundary_row = pc.index(self.terms, BOUNDARY).as_py()
        self.boundaries = self.positions[
            self.offsets[boundary_row] : self.offsets[boundary_row + 1]
        ]
        self.keys = postings["keys"][boundary_row].values

    def occurrences(self, phrases: np.ndarray, slop: int) -> tuple[np.ndarray, dict]:
        """Return the phrase index and the location columns of each match."""
        phrase_idx, first = self._intersect(phrases, slop)
        last = first
        for offset in range(1, phrases.shape[1]):
            last = self._next(phrases[phrase_idx, offset], last + 1)
        doc_idx = np.searchsorted(self.boundaries, first) - 1
        is_match = (last - first < phrases.shape[1] + slop) & (
            last < self.boundaries[doc_idx + 1]
        )
        phrase_idx, first, last, doc_idx = (
            arr[is_match] for arr in (phrase_idx, first, last, doc_idx)
        )
        return phrase_idx, {
            "segment": np.full(len(phrase_idx), self.number),
            "document": doc_idx.astype(np.int32),
            "key": self.keys.take(doc_idx),
            "first_word": first - self.boundaries[doc_idx] - 1,
            "n_words": last - first + 1,
        }

    def _intersect(
        self, phrases: np.ndarray, slop: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Find candidate phrase starts by intersecting posting lists shifted by word offset.

        The rarest term generates the candidates. The rest are checked in order of increasing
        frequency, so long lists are only probed at the few remaining start positions.
        """
        probe_order = np.argsort(self.sizes[phrases], axis=1, kind="stable")
        rarest = np.take_along_axis(phrases, probe_order[:, :1], axis=1)[:, 0]
        phrase_idx = arrays.parent_indices(self.sizes[rarest])
        anchors = self.positions[
            arrays.concat_ranges(self.offsets[rarest], self.sizes[rarest])
        ]
        starts = (anchors - probe_order[phrase_idx, 0])[:, None] - np.arange(slop + 1)
        candidates = np.unique(
            (phrase_idx[:, None] << _POSITION_BITS | starts)[starts >= 0]
        )
        phrase_idx, start = np.divmod(candidates, 1 << _POSITION_BITS)
        for offsets in probe_order.T:
            offset = offsets[phrase_idx]
            gap = (
                self._next(phrases[phrase_idx, offset], start + offset) - start - offset
            )
            within_slop = gap <= np.where(offset > 0, slop, 0)
            phrase_idx = phrase_idx[within_slop]
            start = start[within_slop]
        return phrase_idx, start

    def _next(self, list_ids: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each list's first posting at or after a position, or an out-of-range sentinel."""
        base = list_ids << _POSITION_BITS
        next_entries = self.entries[np.searchsorted(self.entries, base + positions)]
        return np.minimum(next_entries - base, 1 << _POSITION_BITS)

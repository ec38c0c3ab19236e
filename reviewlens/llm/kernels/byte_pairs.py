"""Byte-pair encoding using a segment tree over the byte positions of each pre-tokenized piece."""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from reviewlens.llm.kernels import arrays

# Sentinel used as the id where no token starts and as the rank of a pair that cannot be merged.
_NO_RANK = 2**31 - 1
# Byte positions per vectorized merge batch. Bounds the memory used by the segment trees.
_POSITIONS_PER_BATCH = 2**18


class BytePairTokenizer:
    """Batch encoder and decoder for a byte-level BPE vocabulary whose ranks are its token ids."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        by_rank = {rank: token for token, rank in ranks.items()}
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        self.pattern = regex.compile(pattern)
        self.tokens = pa.array(
            [by_rank.get(rank) for rank in range(max(by_rank) + 1)], pa.binary()
        )
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self.pairs = np.array([pair for pair, _ in merges], np.int64)
        self.pair_ranks = np.array([*(rank for _, rank in merges), _NO_RANK])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as token ids, merging each distinct piece only once per batch."""
        pieces_per_text = [
            pa.array(self.pattern.findall(text), pa.binary())
            for text in texts.to_pylist()
        ]
        pieces = (
            pa.chunked_array(pieces_per_text, pa.binary())
            .combine_chunks()
            .dictionary_encode()
        )
        ids, offsets = arrays.flatten_lists(
            self._ids_of(pieces.dictionary).take(pieces.indices)
        )
        return arrays.make_list_array(
            offsets[
                arrays.lengths_to_offsets([len(chunk) for chunk in pieces_per_text])
            ],
            ids,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or null if it is null or contains an unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self.tokens))
        )
        offsets = arrays.lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        tokens = arrays.make_list_array(
            offsets, self.tokens.take(pc.if_else(in_range, flat_ids, None))
        )
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens, b""), None)

    def _ids_of(self, pieces: pa.Array) -> pa.ListArray:
        """Encode each piece. A piece in the vocabulary is one token, even if no merges yield it."""
        vocab_ids = pc.index_in(pieces, self.tokens).fill_null(_NO_RANK).to_numpy()
        row_batches = [np.flatnonzero(vocab_ids != _NO_RANK)]
        id_batches = [
            arrays.make_list_array(
                np.arange(len(row_batches[0]) + 1), vocab_ids[row_batches[0]]
            )
        ]

        data, offsets = arrays.flatten_strings(pieces)
        lengths = np.diff(offsets)
        # Pad to the next larger power of two, so every piece has at least one trailing position.
        widths = 1 << np.frexp(lengths)[1].astype(np.int64)
        for width in np.unique(widths):
            bucket_rows = np.flatnonzero((widths == width) & (vocab_ids == _NO_RANK))
            for batch_slice in arrays.slice_by_budget(
                widths[bucket_rows], _POSITIONS_PER_BATCH
            ):
                rows = bucket_rows[batch_slice]
                ids = np.full((len(rows), width), _NO_RANK)
                piece_bytes = data[arrays.concat_ranges(offsets[rows], lengths[rows])]
                ids[np.arange(width) < lengths[rows, None]] = self.byte_ids[piece_bytes]
                self._merge(ids)
                token_mask = ids != _NO_RANK
                row_batches.append(rows)
                token_offsets = arrays.lengths_to_offsets(token_mask.sum(axis=1))
                id_batches.append(
                    arrays.make_list_array(
                        token_offsets, ids[token_mask].astype(np.int32)
                    )
                )
        return pa.concat_arrays(id_batches).take(
            np.argsort(np.concatenate(row_batches))
        )

    def _merge(self, ids: np.ndarray) -> None:
        """Merge each row's leftmost lowest-rank pair in place until no mergeable pairs remain.

        Tokens form a doubly linked list, each stored at the position of its first byte. The last
        position in a row is padding and acts as the sentinel node for both ends.
        """
        rows = np.arange(len(ids))
        positions = np.arange(ids.shape[1])
        next_pos = np.tile(np.roll(positions, -1), (len(ids), 1))
        prev_pos = np.tile(np.roll(positions, 1), (len(ids), 1))
        trees = MinSegmentTrees(self._rank(ids, np.roll(ids, -1, axis=1)))
        while len(rows := rows[trees.leftmost_minimum(rows)[0] != _NO_RANK]):
            merged_ids, left = trees.leftmost_minimum(rows)
            before = prev_pos[rows, left]
            right = next_pos[rows, left]
            after = next_pos[rows, right]
            ids[rows, left], ids[rows, right] = merged_ids, _NO_RANK
            next_pos[rows, left], prev_pos[rows, after] = after, left
            trees.update(rows, right, _NO_RANK)
            trees.update(rows, left, self._rank(merged_ids, ids[rows, after]))
            trees.update(rows, before, self._rank(ids[rows, before], merged_ids))

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_ranks[arrays.lookup_sorted(self.pairs, left << 32 | right)]


class MinSegmentTrees:
    """One min segment tree per row of ``values``. The row width must be a power of two.

    Nodes store ``value * width + position``, so ties resolve to the leftmost position.
    """

    def __init__(self, values: np.ndarray) -> None:
        self.width = values.shape[1]
        self.levels = np.arange(self.width.bit_length())
        layers = [values * self.width + np.arange(self.width)]
        while layers[-1].shape[1] > 1:
            layers.append(np.minimum(layers[-1][:, ::2], layers[-1][:, 1::2]))
        # Node 1 is the root, node n has children 2n and 2n + 1, and node 0 is padding.
        self.nodes = np.hstack([layers[-1], *reversed(layers)])

    def leftmost_minimum(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum value and its first position for each given row."""
        return np.divmod(self.nodes[rows, 1], self.width)

    def update(
        self, rows: np.ndarray, positions: np.ndarray, values: np.ndarray | int
    ) -> None:
        """Set one leaf per row and recompute its ancestors from the siblings along the path."""
        path = (self.width + positions)[:, None] >> self.levels
        candidates = np.empty_like(path)
        candidates[:, 0] = values * self.width + positions
        candidates[:, 1:] = self.nodes[rows[:, None], path[:, :-1] ^ 1]
        self.nodes[rows[:, None], path] = np.minimum.accumulate(candidates, axis=1)

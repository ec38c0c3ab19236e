"""Set similarity join optimisations: index skipping and sharing work between similar sets."""

from collections.abc import Iterable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from reviewlens.llm.kernels import arrays

_PAIRS_PER_BATCH = 2**20
_SHINGLES_PER_BATCH = 2**12


def probe_lists(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield candidate family pairs ``a`` < ``b`` from the ``entries`` of each posting list.

    Each list is split into blocks by set size, each sorted by the shingle's position in the set.
    If this is the first shingle two sets share, only later shingles can add to the overlap. An
    entry therefore probes only blocks of a compatible size (length filter), and skips the rest of
    a block once the position is too large (positional filter). Entries with the same ``side``
    are never paired.
    """
    num, den = threshold.as_integer_ratio()
    for batch in batches:
        entries, lengths = (
            batch["entries"].flatten(),
            batch["entries"].value_lengths().to_numpy(),
        )
        list_idx = arrays.parent_indices(lengths)
        size, position, family, side = (field.to_numpy() for field in entries.flatten())
        order = np.lexsort((position, size, list_idx))
        size, position, family, side = (
            arr[order] for arr in (size, position, family, side)
        )

        is_block_start = arrays.run_start_mask(list_idx, size)
        block_starts = np.flatnonzero(is_block_start)
        block_keys = (list_idx << 32 | size)[is_block_start]
        position_keys = (np.cumsum(is_block_start) - 1) << 32 | position
        min_size = -(-num * size // den)
        max_size = np.clip((size - position) * (den + num) // num - size, 0, size)
        first_block = np.searchsorted(block_keys, list_idx << 32 | min_size)
        n_blocks = np.maximum(
            np.searchsorted(block_keys, list_idx << 32 | max_size, "right")
            - first_block,
            0,
        )

        for chunk in arrays.slice_by_budget(lengths[list_idx], _PAIRS_PER_BATCH):
            probe_idx = arrays.parent_indices(n_blocks[chunk]) + chunk.start
            block_idx = arrays.concat_ranges(first_block[chunk], n_blocks[chunk])
            start = block_starts[block_idx]
            max_position = size[start] - _min_overlap(
                size[probe_idx], size[start], threshold
            )
            n_candidates = (
                np.searchsorted(position_keys, block_idx << 32 | max_position, "right")
                - start
            )
            left = probe_idx.repeat(n_candidates)
            right = arrays.concat_ranges(start, n_candidates)
            sides_differ = side[left] != side[right]
            left = family[left[sides_differ]]
            right = family[right[sides_differ]]
            pairs = pa.table(
                {"a": np.minimum(left, right), "b": np.maximum(left, right)}
            )
            yield from pairs.group_by(["a", "b"], use_threads=False).aggregate(
                []
            ).to_batches()


def as_differences(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Delta-encode the ``members`` of each family against its most representative set."""
    for batch in batches:
        families = [
            _delta_encode_family(members.values) for members in batch["members"]
        ]
        yield pa.record_batch(
            {"family": batch["family"], "sets": pa.concat_arrays(families)}
        )


def link_families(
    batches: Iterable[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Link similar sets between ``left`` and ``right``, or within ``left`` if ``right`` is null.

    Individual links are not emitted. Each linked set gets one row with its link count (including
    duplicate copies) and the ``root`` of its connected component.
    """
    for batch in batches:
        columns = {"set_id": [], "root": [], "n_links": []}
        for left_sets, right_sets in zip(batch["left"], batch["right"]):
            left = _Family(left_sets)
            right = _Family(right_sets) if right_sets.is_valid else left
            required_overlap = _min_overlap(left.sizes[:, None], right.sizes, threshold)
            adjacency = left.overlaps(right) >= required_overlap
            if not adjacency.any():
                continue
            left_roots, right_roots = _find_component_roots(adjacency)
            if right is left:
                sides = [(left, left_roots, adjacency @ left.n_copies - left.n_copies)]
            else:
                sides = [(left, left_roots, adjacency @ right.n_copies)]
                sides.append((right, right_roots, left.n_copies @ adjacency))
            for family, roots, n_links in sides:
                columns["set_id"].extend(family.ids[n_links > 0])
                columns["root"].extend(left.ids[roots[n_links > 0]])
                columns["n_links"].extend(n_links[n_links > 0])
        if columns["set_id"]:
            yield pa.record_batch(columns)


class _Family:
    """Sets stored as deltas from a pivot: ``sign`` is 1 for an added shingle, -1 for a removed one."""

    def __init__(self, sets: pa.StructScalar) -> None:
        self.pivot, self.n_copies = (
            sets[name].values.to_numpy() for name in ("pivot", "n_copies")
        )
        self.ids = sets["ids"].values.to_numpy(zero_copy_only=False)
        self.shingle, offsets = arrays.flatten_lists(sets["changes"].values)
        self.member = arrays.parent_indices(np.diff(offsets))
        self.sign = np.where(self.in_pivot(self.shingle), -1, 1)
        self.sizes = len(self.pivot) + self.net_changes(True)

    def in_pivot(self, shingles: np.ndarray) -> np.ndarray:
        """Return a mask of the shingles that are in the pivot."""
        return arrays.lookup_sorted(self.pivot, shingles) >= 0

    def net_changes(self, mask: np.ndarray | bool) -> np.ndarray:
        """Sum the signs of the deltas selected by ``mask``, per set."""
        return np.bincount(self.member, self.sign * mask, len(self.ids)).astype(
            np.int64
        )

    def overlaps(self, other: "_Family") -> np.ndarray:
        """Return the pairwise intersection sizes of this family's sets and those of ``other``.

        Only the pivots are intersected. Each result adjusts that overlap for each side's deltas
        that are in the other's pivot, and for the deltas that the two sets share.
        """
        self_correction = self.net_changes(other.in_pivot(self.shingle))
        other_correction = other.net_changes(self.in_pivot(other.shingle))
        overlaps = (
            np.count_nonzero(other.in_pivot(self.pivot))
            + self_correction[:, None]
            + other_correction
        )

        changed, n_sets = np.unique(self.shingle, return_counts=True)
        shared = changed[
            n_sets > 1 if other is self else np.isin(changed, other.shingle)
        ]
        for start in range(0, len(shared), _SHINGLES_PER_BATCH):
            chunk = shared[start : start + _SHINGLES_PER_BATCH]
            overlaps += (self._signs(chunk) @ other._signs(chunk).T).astype(np.int64)
        if other is self:
            np.fill_diagonal(overlaps, self.sizes)
        return overlaps

    def _signs(self, shingles: np.ndarray) -> np.ndarray:
        """Build the set-by-shingle matrix of delta signs.

        Deltas for any other shingles are written to an extra last column, which is dropped.
        """
        signs = np.zeros((len(self.ids), len(shingles) + 1), np.float32)
        signs[self.member, arrays.lookup_sorted(shingles, self.shingle)] = self.sign
        return signs[:, :-1]


def _min_overlap(
    sizes: np.ndarray, other_sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    num, den = threshold.as_integer_ratio()
    return -(-num * (sizes + other_sizes) // (den + num))


def _delta_encode_family(members: pa.StructArray) -> pa.StructArray:
    """Delta-encode one family. The pivot is the set that minimises the total number of deltas."""
    ids, n_copies, shingles = members.flatten()
    values, offsets = arrays.flatten_lists(shingles)
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    sets = np.split(values, offsets[1:-1])
    pivot = sets[
        np.add.reduceat(2 * counts[inverse] - len(sets), offsets[:-1]).argmax()
    ]
    changes = arrays.to_list_array(
        [np.setxor1d(member, pivot, assume_unique=True) for member in sets]
    )
    fields = {"pivot": pivot, "ids": ids, "n_copies": n_copies, "changes": changes}
    list_arrays = [
        arrays.make_list_array([0, len(field)], field) for field in fields.values()
    ]
    return pa.StructArray.from_arrays(list_arrays, list(fields))


def _find_component_roots(adjacency: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label each row and linked column with the lowest row index in its connected component."""
    row_roots = np.arange(len(adjacency))
    sentinel = len(adjacency)
    while True:
        column_roots = np.where(adjacency, row_roots[:, None], sentinel).min(axis=0)
        new_roots = np.minimum(
            row_roots, np.where(adjacency, column_roots, sentinel).min(axis=1)
        )
        if (new_roots == row_roots).all():
            return row_roots, column_roots
        row_roots = new_roots[new_roots]

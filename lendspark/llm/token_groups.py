"""Executor-side steps of the Jaccard join: build groups, generate probes and verify candidates."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lendspark.llm.arrays import (
    expand_run_indices,
    to_list_array,
    sizes_to_offsets,
    to_struct_array,
)

GROUP_SCHEMA = "struct<union: array<long>, nodes: array<long>, sizes: array<long>, cells: array<int>>"
COLUMN_BATCH_SIZE = 2048


class Group(NamedTuple):
    """Similar token sets, dictionary-encoded as their union and each set's indices into it."""

    union: np.ndarray
    nodes: np.ndarray
    sizes: np.ndarray
    cells: np.ndarray

    @staticmethod
    def of(nodes: np.ndarray, sizes: np.ndarray, tokens: np.ndarray) -> "Group":
        union, token_indices = np.unique(tokens, return_inverse=True)
        return Group(
            union, nodes, sizes.astype(np.int64), token_indices.astype(np.int32)
        )

    @staticmethod
    def read(struct: pa.StructScalar) -> "Group":
        return Group(*(struct[field].values.to_numpy() for field in Group._fields))

    def stored(self) -> pa.StructArray:
        return to_struct_array(
            **{
                name: to_list_array([len(values)], values)
                for name, values in self._asdict().items()
            }
        )

    def probes(self, token_freqs: np.ndarray, percent: int) -> pa.RecordBatch:
        """Return each member's prefix-filter tokens, given how many groups contain each token.

        With tokens sorted by ascending frequency, the first token that two similar sets share lies
        in the larger set's prefix and in the smaller set's shorter `leading` prefix. From that
        token on, each set's remaining length (`offers`) is at least the other's minimum required
        overlap (`needs`).
        """
        freq_order = np.argsort(token_freqs, kind="stable")
        member_indices, positions = expand_run_indices(self.sizes)
        ranks = np.sort(
            member_indices * len(token_freqs) + np.argsort(freq_order)[self.cells]
        ) % len(token_freqs)
        token_indices = freq_order[ranks]
        set_sizes = self.sizes[member_indices]
        min_overlap = -(-percent * set_sizes // 100)
        max_overlap = set_sizes - positions
        is_probe = (max_overlap >= min_overlap) & (token_freqs[token_indices] > 1)
        columns = {
            "token": self.union[token_indices],
            "node": self.nodes[member_indices],
            "needs": min_overlap,
            "offers": max_overlap,
            "leading": (100 + percent) * max_overlap >= 2 * percent * set_sizes,
        }
        return pa.record_batch(
            {name: values[is_probe] for name, values in columns.items()}
        )

    def overlap_bounds(self, shared_mask: np.ndarray) -> np.ndarray:
        """Count each member's tokens selected by `shared_mask`, a mask over the union."""
        return np.add.reduceat(
            shared_mask[self.cells], sizes_to_offsets(self.sizes)[:-1], dtype=np.int64
        )


def links_within(group: Group, percent: int) -> np.ndarray:
    """Return a group's overlap matrix, with 0 for self-pairs and pairs below the threshold."""
    shared_mask = np.bincount(group.cells) > 1
    overlaps = _compare_members(group, shared_mask, group, shared_mask, percent)
    np.fill_diagonal(overlaps, 0)
    return overlaps


def links_between(left: Group, right: Group, percent: int) -> np.ndarray:
    """Return the overlap matrix of left and right members, with 0 for pairs below the threshold."""

    def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
        return (
            sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
            == values
        )

    left_shared = isin_sorted(left.union, right.union)
    right_shared = isin_sorted(right.union, left.union)
    return _compare_members(left, left_shared, right, right_shared, percent)


def _compare_members(
    left: Group,
    left_shared: np.ndarray,
    right: Group,
    right_shared: np.ndarray,
    percent: int,
) -> np.ndarray:
    """Verify pairs exactly, pruning members that overlap the other group's union too little."""
    overlaps = np.zeros((len(left.nodes), len(right.nodes)), np.int64)
    left_candidates = 100 * left.overlap_bounds(left_shared) >= percent * left.sizes
    right_candidates = 100 * right.overlap_bounds(right_shared) >= percent * right.sizes
    if not (left_candidates.any() and right_candidates.any()):
        return overlaps
    blocks = zip(
        _blocks(left, left_candidates, left_shared),
        _blocks(right, right_candidates, right_shared),
    )
    overlaps[np.ix_(left_candidates, right_candidates)] = sum(
        (a @ b.T).astype(np.int64) for a, b in blocks
    )
    union_sizes = left.sizes[:, None] + right.sizes - overlaps
    return np.where(100 * overlaps >= percent * union_sizes, overlaps, 0)


def _blocks(
    group: Group, member_mask: np.ndarray, tokens: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the binary incidence matrix of the selected members and tokens in column batches."""
    member_indices, _ = expand_run_indices(group.sizes)
    is_selected = member_mask[member_indices] & tokens[group.cells]
    rows = (np.cumsum(member_mask) - 1)[member_indices[is_selected]]
    columns = (np.cumsum(tokens) - 1)[group.cells[is_selected]]
    n_rows = member_mask.sum()
    n_columns = tokens.sum()
    for start in range(0, n_columns, COLUMN_BATCH_SIZE):
        block = np.zeros(
            (n_rows, min(COLUMN_BATCH_SIZE, n_columns - start)), np.float32
        )
        in_block = (columns >= start) & (columns < start + COLUMN_BATCH_SIZE)
        block[rows[in_block], columns[in_block] - start] = 1
        yield block

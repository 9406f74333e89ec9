"""Distributed exchange clustering (Kneser and Ney, 1993; Uszkoreit and Brants, 2008).

Units, which represent words, are reassigned between classes to increase the likelihood of the class
bigram model of Brown et al. (1992). Unit 0 is the end-of-text marker, and class 0 is reserved for it.

Bigram counts are stored in a table of blocks. Each block holds the sparse successor and predecessor
counts for a subset of units, so a task can evaluate every move of those units independently. Only
the class assignment (one byte per unit for up to 256 classes) is collected and sent to every task.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial as bind
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.llm.arrays import mix64, run_starts, sum_by_key

MIN_BLOCKS = 512
TOKENS_PER_BLOCK = 1 << 19
BLOCK_SCHEMA = "block int, size long, width int, packed binary"
MAX_BUFFERED_KEYS = 1 << 21
GAIN_BATCH_SIZE = 256

Counts = tuple[np.ndarray, np.ndarray]


class BlockLayout(NamedTuple):
    """Round-robin assignment of units to blocks. The block count grows with the corpus size."""

    units: int
    tokens: int

    @property
    def blocks(self) -> int:
        return max(MIN_BLOCKS, self.tokens // TOKENS_PER_BLOCK)


def count_bigram_blocks(
    streams: Iterable[tuple[np.ndarray, np.ndarray]], layout: BlockLayout
) -> Iterator[pa.RecordBatch]:
    """Count bigrams in streams of unit ids, buffering a few million at a time.

    Each stream is paired with a mask that selects the first unit of each bigram to count.
    """
    bigram_keys = (
        (stream.astype(np.int64) * layout.units + np.roll(stream, -1))[mask]
        for stream, mask in streams
    )
    for buffer in _batched(filter(len, bigram_keys), len):
        bigram_counts = np.unique(np.concatenate(buffer), return_counts=True)
        buffer.clear()
        yield from _encode_blocks(*bigram_counts, layout.units, layout.blocks)


def build_context_table(partial_counts: DataFrame, layout: BlockLayout) -> DataFrame:
    """Aggregate the per-task blocks and index each bigram by both of its units.

    A key is unit * 2 * units + neighbour, plus `units` if the neighbour comes first. The first
    aggregation is salted because even one block of a large corpus is too big for a single task.
    """
    num_units = layout.units

    def key_by_both_units(keys: np.ndarray, counts: np.ndarray) -> Counts:
        first, second = np.divmod(keys, num_units)
        context_keys = [
            first * 2 * num_units + second,
            second * 2 * num_units + num_units + first,
        ]
        return np.concatenate(context_keys), np.tile(counts, 2)

    num_partitions = int(
        partial_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    salt = F.pmod(F.xxhash64("packed"), F.lit(-(-num_partitions // layout.blocks)))
    rekeyed = _sum_blocks(
        partial_counts.repartition("block", salt), layout, key_by_both_units
    )
    return _sum_blocks(rekeyed.repartition("block"), layout, lambda *sums: sums)


def cluster_units(
    contexts: DataFrame, layout: BlockLayout, num_classes: int, num_rounds: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit's class and the class bigram counts under that assignment.

    Each round moves a random sample of units to their best classes, all evaluated against the same
    counts. If the likelihood drops, the round is rejected and the sampling fraction is halved. A
    final round covers the units that were not sampled in any accepted round.
    """
    class_ids = np.arange(1, num_classes).astype(np.min_scalar_type(num_classes - 1))
    assignment = np.insert(np.resize(class_ids, layout.units - 1), 0, 0)
    transitions, fraction = (
        _count_transitions(contexts, layout, assignment, num_classes),
        0.5,
    )
    accepted_selectors = []

    def is_sampled(unit_ids: np.ndarray, round_idx: int, fraction: float) -> np.ndarray:
        return (
            mix64((round_idx * layout.units + unit_ids).astype(np.uint64)) / 2.0**64
            < fraction
        )

    def is_unsampled(unit_ids: np.ndarray) -> np.ndarray:
        return ~np.any(
            [was_sampled(unit_ids) for was_sampled in accepted_selectors], axis=0
        )

    for round_idx in range(num_rounds + 1 if num_rounds else 0):
        selector = (
            bind(is_sampled, round_idx=round_idx, fraction=fraction)
            if round_idx < num_rounds
            else is_unsampled
        )
        proposal = _find_best_classes(
            contexts, layout, assignment, transitions, selector
        )
        proposed_transitions = _count_transitions(
            contexts, layout, proposal, num_classes
        )
        if log_likelihood(proposed_transitions) >= log_likelihood(transitions):
            assignment = proposal
            transitions = proposed_transitions
            accepted_selectors.append(selector)
        else:
            fraction /= 2
    return assignment, transitions


def log_likelihood(transitions: np.ndarray) -> float:
    """Return the class-dependent part of the training text's log-likelihood."""
    return _n_log_n(transitions).sum() - 2 * _n_log_n(transitions.sum(axis=1)).sum()


def compute_move_gains(
    transitions: np.ndarray,
    current_class: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
    self_counts: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood gain of adding a unit to each class after removing it from its own.

    `next_counts` and `prev_counts` count the other units that follow and precede it, by class.
    `self_counts` counts how often it follows itself. Given one input row per unit, the result has
    one row per unit.
    """
    shape = next_counts.shape
    current_class = np.atleast_1d(current_class)
    self_counts = np.reshape(self_counts, (-1, 1))
    next_counts, prev_counts = np.atleast_2d(next_counts, prev_counts)
    is_current = current_class[:, None] == np.arange(len(transitions))
    intra_counts = next_counts + prev_counts + self_counts
    unit_counts = next_counts.sum(axis=1, keepdims=True) + self_counts
    gains = (
        _cross_class_gains(transitions, current_class, next_counts, prev_counts)
        + _cross_class_gains(transitions.T, current_class, prev_counts, next_counts)
        + _n_log_n_delta(
            transitions.diagonal() - is_current * intra_counts, intra_counts
        )
        - 2
        * _n_log_n_delta(
            transitions.sum(axis=1) - is_current * unit_counts, unit_counts
        )
    )
    return gains.reshape(shape)


def _cross_class_gains(
    transitions: np.ndarray,
    current_class: np.ndarray,
    next_counts: np.ndarray,
    prev_counts: np.ndarray,
) -> np.ndarray:
    """Return the `compute_move_gains` term for transitions from the new class to other classes."""
    num_classes = len(transitions)
    is_current = current_class[:, None] == np.arange(num_classes)
    other_counts = np.where(is_current, 0, next_counts)
    # Most unit-to-class counts are small, so evaluate each distinct (class, count) pair only once.
    unit_idx, next_classes = np.nonzero((other_counts > 0) | is_current)
    pair_keys = (
        other_counts[unit_idx, next_classes].astype(np.int64) * num_classes
        + next_classes
    )
    pair_keys, inverse = np.unique(pair_keys, return_inverse=True)
    counts, next_classes = np.divmod(pair_keys, num_classes)
    terms = _n_log_n_delta(transitions.T[next_classes], counts[:, None])
    terms[np.arange(len(next_classes)), next_classes] = 0
    gains = np.add.reduceat(terms[inverse], run_starts(unit_idx))
    # The row and column of a unit's current class still include that unit's counts.
    gains += _n_log_n_delta(
        transitions.T[current_class] - prev_counts, next_counts[is_current][:, None]
    )
    gains[is_current] = _n_log_n_delta(
        transitions[current_class] - other_counts, other_counts
    ).sum(axis=1)
    return gains


def _n_log_n_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
    return _n_log_n(counts + increment) - _n_log_n(counts)


def _n_log_n(counts: np.ndarray) -> np.ndarray:
    return counts * np.log(np.maximum(counts, 1))


def _count_transitions(
    contexts: DataFrame, layout: BlockLayout, assignment: np.ndarray, num_classes: int
) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_classes, num_classes))
        for unit_ids, next_counts, _, self_counts in _iter_class_contexts(
            batches, layout, assignment, num_classes
        ):
            np.add.at(sums, assignment[unit_ids], next_counts)
            np.add.at(sums, (assignment[unit_ids], assignment[unit_ids]), self_counts)
        yield pa.record_batch({"cell": np.arange(sums.size), "count": sums.ravel()})

    partial_counts = contexts.mapInArrow(count_partition, "cell long, count double")
    cell_counts = (
        partial_counts.groupBy("cell").agg(F.sum("count").alias("count")).toArrow()
    )
    sums = np.bincount(
        cell_counts["cell"].to_numpy(), cell_counts["count"].to_numpy(), num_classes**2
    )
    return sums.reshape(num_classes, num_classes).astype(float)


def _find_best_classes(
    contexts: DataFrame,
    layout: BlockLayout,
    assignment: np.ndarray,
    transitions: np.ndarray,
    selector: Callable[[np.ndarray], np.ndarray],
) -> np.ndarray:
    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unit_ids, *context_counts in _iter_class_contexts(
            batches, layout, assignment, len(transitions)
        ):
            block_classes = assignment[unit_ids]
            movable = np.flatnonzero(
                (unit_ids > 0) & selector(unit_ids) & context_counts[0].any(axis=1)
            )
            for start in range(0, len(movable), GAIN_BATCH_SIZE):
                indices = movable[start : start + GAIN_BATCH_SIZE]
                gains = compute_move_gains(
                    transitions,
                    block_classes[indices],
                    *(counts[indices] for counts in context_counts)
                )
                block_classes[indices] = 1 + gains[:, 1:].argmax(axis=1)
            yield pa.record_batch(
                {"block": unit_ids[:1], "chosen": [block_classes.tobytes()]}
            )

    proposal = assignment.copy()
    for block, block_classes in contexts.mapInArrow(
        assign_classes, "block long, chosen binary"
    ).collect():
        proposal[block :: layout.blocks] = np.frombuffer(
            block_classes, assignment.dtype
        )
    return proposal


def _iter_class_contexts(
    batches: Iterator[pa.RecordBatch],
    layout: BlockLayout,
    assignment: np.ndarray,
    num_classes: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each block's unit ids with the per-unit counts that `compute_move_gains` takes."""
    num_units = layout.units
    for block, keys, counts in _decode_blocks(batches):
        unit_ids = np.arange(block, num_units, layout.blocks)
        # Keys are sorted, so each unit has one contiguous run of successors and one of predecessors.
        base_keys = (2 * num_units * unit_ids[:, None] + [0, num_units]).ravel()
        run_lengths = np.diff(np.searchsorted(keys, base_keys), append=len(keys))
        cells = np.repeat(np.arange(len(base_keys)) * num_classes, run_lengths)
        cells += assignment[keys - np.repeat(base_keys, run_lengths)]
        sums = np.bincount(cells, counts, len(base_keys) * num_classes).reshape(
            -1, 2, num_classes
        )

        self_keys = base_keys[::2] + unit_ids
        positions = np.minimum(np.searchsorted(keys, self_keys), len(keys) - 1)
        self_counts = np.where(keys[positions] == self_keys, counts[positions], 0.0)
        sums[np.arange(len(unit_ids)), :, assignment[unit_ids]] -= self_counts[:, None]
        yield unit_ids, sums[:, 0], sums[:, 1], self_counts


def _sum_blocks(
    partitioned: DataFrame, layout: BlockLayout, rekey: Callable[..., Counts]
) -> DataFrame:
    def iter_block_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[Counts]:
        for _, rows in groupby(_decode_blocks(batches), lambda row: row[0]):
            total = []
            for buffer in _batched(
                (row[1:] for row in rows), lambda chunk: len(chunk[0])
            ):
                total = [sum_by_key(*map(np.concatenate, zip(*total, *buffer)))]
            yield rekey(*total[0])

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buffer in _batched(iter_block_totals(batches), lambda chunk: len(chunk[0])):
            keys, counts = map(np.concatenate, zip(*buffer))
            buffer.clear()
            yield from _encode_blocks(keys, counts, 2 * layout.units, layout.blocks)

    return partitioned.sortWithinPartitions("block").mapInArrow(
        sum_partition, BLOCK_SCHEMA
    )


def _batched(chunks: Iterable, size_of: Callable) -> Iterator[list]:
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        size += size_of(chunk)
        if size >= MAX_BUFFERED_KEYS:
            yield buffer
            buffer, size = [], 0
    if buffer:
        yield buffer


def _encode_blocks(
    keys: np.ndarray, counts: np.ndarray, keys_per_unit: int, num_blocks: int
) -> Iterator[pa.RecordBatch]:
    """Yield one compressed row per block, holding its sorted, delta-encoded keys and their counts.

    Most values are small, so they are stored as byte planes: all least significant bytes first, then
    all second bytes, up to the byte `width` of the largest value.
    """
    block_ids = (keys // keys_per_unit % num_blocks).astype(
        np.min_scalar_type(num_blocks)
    )
    order = np.argsort(block_ids, kind="stable")
    for indices in np.split(order, run_starts(block_ids[order])[1:]):
        indices = indices[np.argsort(keys[indices], kind="stable")]
        values = np.concatenate(
            [np.diff(keys[indices], prepend=0), counts[indices]], dtype="<i8"
        )
        width = (int(values.max()).bit_length() + 7) // 8
        planes = values.view(np.uint8).reshape(-1, 8)[:, :width].flatten("F")
        yield pa.record_batch(
            {
                "block": block_ids[indices[:1]].astype(np.int32),
                "size": [planes.nbytes],
                "width": np.array([width], np.int32),
                "packed": [pa.compress(planes, "zstd", asbytes=True)],
            }
        )


def _decode_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block, size, width, packed in zip(*batch.columns):
            planes = pa.decompress(packed.as_buffer(), size.as_py(), "zstd")
            planes = np.frombuffer(planes, np.uint8).reshape(width.as_py(), -1)
            value_bytes = np.zeros((planes.shape[1], 8), np.uint8)
            for byte_idx, plane in enumerate(planes):
                value_bytes[:, byte_idx] = plane
            deltas, counts = value_bytes.view("<i8").reshape(2, -1)
            yield block.as_py(), np.cumsum(deltas), counts

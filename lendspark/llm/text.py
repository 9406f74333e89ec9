"""Vectorized tokenization of text batches into words and n-grams, with no per-word objects."""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lendspark.llm.arrays import expand_run_indices, mix64, sizes_to_offsets, run_starts

SLICE_BYTES = 1 << 19
BYTES_PER_ROW = 128
WHITESPACE = b" \t\n\x0b\x0c\r"

# A token is a run of bytes with the same non-zero class. This table splits on whitespace.
WORD_BYTE_CLASSES = np.ones(256, np.uint8)
WORD_BYTE_CLASSES[list(WHITESPACE)] = 0

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def iter_slices(values: pa.Array, target_size: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about `target_size` bytes or list elements, never splitting a row."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    offsets = sizes_to_offsets(
        length_fn(values).fill_null(0).to_numpy() + BYTES_PER_ROW
    )[:-1]
    for start, end in pairwise(
        [*run_starts(offsets // target_size).tolist(), len(values)]
    ):
        yield slice(start, end)


class Tokens(NamedTuple):
    """The 64-bit hash and source row index of each token in a batch, in text order."""

    hashes: np.ndarray
    rows: np.ndarray

    def ngrams(self, size: int) -> tuple["Tokens", np.ndarray]:
        """Return the hashed n-grams of `size` tokens within each text, and their start indices."""
        count = max(len(self.rows) - size + 1, 0)
        hashes = self.hashes[:count]
        for shift in range(1, size):
            hashes = mix64(hashes) + self.hashes[shift : shift + count]
        starts = np.flatnonzero(self.rows[:count] == self.rows[size - 1 :])
        return Tokens(hashes[starts], self.rows[starts]), starts


class TextBytes:
    """The UTF-8 bytes of a batch of non-null texts, each terminated by a newline."""

    def __init__(self, texts: pa.Array):
        terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", "\n")
        self.offsets = sizes_to_offsets(pc.binary_length(terminated).to_numpy())
        self.data = np.frombuffer(terminated.buffers()[2], np.uint8, self.offsets[-1])

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.add.reduceat(mask, self.offsets[:-1], dtype=np.int64)

    def tokens(self, byte_classes: np.ndarray = WORD_BYTE_CLASSES) -> Tokens:
        """Tokenize into runs of bytes that have the same non-zero class in `byte_classes`."""
        class_ids = byte_classes.take(self.data)
        boundaries = run_starts(class_ids)
        token_runs = np.flatnonzero(class_ids[boundaries])
        return self.spans(boundaries[token_runs], boundaries[token_runs + 1])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Tokens:
        """Hash the given non-empty, ascending byte ranges into tokens, eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        block_counts = (ends - starts + 7) >> 3
        span_indices, block_indices = expand_run_indices(block_counts)
        block_starts = starts[span_indices] + 8 * block_indices
        remaining_bytes = ends[span_indices] - block_starts
        block_hashes = mix64(
            uint64_view[block_starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        block_hashes = mix64(
            block_hashes + remaining_bytes.astype(np.uint64) * _GOLDEN_RATIO
        )
        spans_per_text = np.diff(np.searchsorted(starts, self.offsets))
        rows = np.repeat(np.arange(len(spans_per_text)), spans_per_text)
        return Tokens(
            np.add.reduceat(block_hashes, sizes_to_offsets(block_counts)[:-1]), rows
        )


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle count and the shingle hashes, sorted within each text."""
    words = TextBytes(pc.ascii_lower(texts)).tokens()
    n_words = np.bincount(words.rows, minlength=len(texts))
    offsets = sizes_to_offsets(np.maximum(n_words - size + 1, n_words > 0))
    rows = np.repeat(np.arange(len(texts)), np.diff(offsets))

    widths = np.minimum(n_words, size)
    hashes = np.empty(len(rows), np.uint64)
    for width in set(widths.tolist()) - {0}:
        mask = widths[words.rows] == width
        shingles, _ = Tokens(words.hashes[mask], words.rows[mask]).ngrams(width)
        hashes[widths[rows] == width] = mix64(shingles.hashes)

    for start, end in pairwise(offsets.tolist()):
        hashes[start:end].sort()
    distinct_indices = run_starts(hashes + rows.astype(np.uint64))
    return (
        np.bincount(rows[distinct_indices], minlength=len(texts)),
        hashes[distinct_indices],
    )

"""Per-task cache that tokenizes each distinct word once instead of once per occurrence."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa

from lendspark.llm.arrays import lookup_indices

MAX_CACHED_BYTES = 1 << 25


def read_tokenizer_file(path: str) -> bytes:
    """Read a tokenizer file on the submitting host. Relative paths resolve in `$TOKENIZER_DIR`."""
    return Path(os.environ.get("TOKENIZER_DIR", ""), path).read_bytes()


class WordCache:
    """Caches token ids for up to `capacity` words, calling `encode` on cache misses."""

    def __init__(self, encode: Callable[[pa.Array], pa.ListArray], capacity: int):
        self._encode = encode
        self._capacity = capacity
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids(self, word_lists: pa.ListArray) -> pa.ListArray:
        """Return the concatenated token ids for each list of words."""
        dict_encoded = word_lists.values.cast(pa.string()).dictionary_encode()
        cache_indices = lookup_indices(dict_encoded.dictionary, self._words)
        new_words = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))

        self._words = pa.concat_arrays([self._words, new_words])
        self._ids = pa.concat_arrays([self._ids, self._encode(new_words)])
        token_ids = self._ids.take(cache_indices).take(dict_encoded.indices)

        # Evict the newest entries, since words seen early tend to be the most frequent.
        while len(self._words) > self._capacity or self._ids.nbytes > MAX_CACHED_BYTES:
            half = len(self._words) // 2
            self._words, self._ids = self._words[:half], self._ids[:half]
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(word_lists.offsets), token_ids.values
        )

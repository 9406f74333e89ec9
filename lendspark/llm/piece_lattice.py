"""Shared-prefix Viterbi segmentation of words into the pieces of a SentencePiece vocabulary.

Processing words in sorted order is a depth-first traversal of their trie, so they can share one
stack of forward states. For each word, the stack is truncated to the common prefix with the
previous word and extended with the remaining characters. Each trie node is computed once.

For a unigram model, a path's score is the sum of its piece scores. For a BPE model, that sum would
not reproduce the model's ids. Instead, a path is the BPE encoding if and only if every adjacent
pair of pieces is unchanged when re-encoded in isolation (Berglund and van der Merwe, 2023). Scoring
those transitions 0 and all others minus infinity makes the same recurrence exact for BPE.
"""

from collections.abc import Iterable, Iterator
from itertools import pairwise
from math import inf

MAX_CACHE_ENTRIES = 1 << 18
# A unigram model scores an unknown character as the minimum piece score minus this penalty.
UNKNOWN_PENALTY = 10.0


class _BoundedCache(dict):
    """Memoization cache that computes values on a miss and is cleared when full."""

    def __init__(self, compute):
        self._compute = compute

    def __missing__(self, key):
        if len(self) >= MAX_CACHE_ENTRIES:
            self.clear()
        self[key] = value = self._compute(key)
        return value


class Lattice:
    """Segments words using per-piece `scores`, as BPE if `merges` is true and unigram otherwise."""

    def __init__(self, scores: dict[str, float], merges: bool):
        self._scores = scores
        self._unknown = min(scores.values()) - UNKNOWN_PENALTY
        self._beginnings = {
            piece[:end] for piece in scores for end in range(len(piece) + 1)
        }
        self._endings = _BoundedCache(self._pieces_ending)
        self._neighbours = _BoundedCache(self._stay_apart)
        self._best = self._only_path if merges else self._likeliest_path
        self.nodes_visited = 0

    def segment(self, sorted_words: Iterable[str]) -> Iterator[list[str]]:
        """Yield the pieces of each word. An out-of-vocabulary character becomes its own piece."""
        # State per prefix: (longest suffix that can start a piece, last piece, forward score).
        stack, prev_word = [("", "", 0.0)], ""
        suffix_cache = self._endings
        best_state = self._best
        for word in sorted_words:
            prefix_len = min(len(word), len(prev_word))
            if word[:prefix_len] != prev_word[:prefix_len]:
                prefix_len = 0
                while word[prefix_len] == prev_word[prefix_len]:
                    prefix_len += 1
            del stack[prefix_len + 1 :]
            active_suffix = stack[-1][0]
            for char in word[prefix_len:]:
                active_suffix, candidates = suffix_cache[active_suffix + char]
                stack.append(best_state(stack, active_suffix, candidates))
            self.nodes_visited += len(word) - prefix_len

            pieces, end, prev_word = [], len(word), word
            while end:
                pieces.append(piece := stack[end][1])
                end -= len(piece)
            yield pieces[::-1]

    def _pieces_ending(self, text: str) -> tuple[str, list[str]]:
        suffixes = [text[start:] for start in range(len(text) + 1)]
        active_suffix = next(
            suffix for suffix in suffixes if suffix in self._beginnings
        )
        return active_suffix, [
            suffix for suffix in suffixes if suffix in self._scores or len(suffix) == 1
        ]

    def _likeliest_path(
        self, stack: list, active_suffix: str, candidates: list[str]
    ) -> tuple:
        path_scores = [
            stack[-len(p)][2] + self._scores.get(p, self._unknown) for p in candidates
        ]
        return (
            active_suffix,
            candidates[path_scores.index(max(path_scores))],
            max(path_scores),
        )

    def _only_path(
        self, stack: list, active_suffix: str, candidates: list[str]
    ) -> tuple:
        for piece in candidates:
            # Exactly one candidate is valid, so the last (a single character) needs no check.
            if len(piece) == 1 or self._neighbours[stack[-len(piece)][1], piece]:
                return active_suffix, piece, 0.0

    def _stay_apart(self, pair: tuple[str, str]) -> bool:
        """Check whether BPE-encoding the concatenated pair reproduces the same pieces.

        Merges are applied highest score first, with ties going to the leftmost.
        """
        symbols = list(pair[0] + pair[1])
        get_score = self._scores.get
        merge_scores = [
            get_score(left + right, -inf) for left, right in pairwise(symbols)
        ]
        while merge_scores and (best_score := max(merge_scores)) > -inf:
            idx = merge_scores.index(best_score)
            symbols[idx] += symbols.pop(idx + 1)
            del merge_scores[idx]
            if idx:
                merge_scores[idx - 1] = get_score(symbols[idx - 1] + symbols[idx], -inf)
            if idx < len(merge_scores):
                merge_scores[idx] = get_score(symbols[idx] + symbols[idx + 1], -inf)
        return symbols[-1] == pair[1] and len(symbols) <= 2

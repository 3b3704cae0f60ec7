"""Streaming Viterbi segmentation of characters into vocabulary pieces, using a sliding window.

For each position, the search stores a backpointer for the best path that ends there. Only positions
within the maximum piece length of the end can still be extended. Once all their paths converge on
the same boundary, the pieces before it are final and are emitted.

The best path depends on the vocabulary type. With unigram scores it has the highest total score.
With merge ranks it is the unique path on which re-encoding any two adjacent pieces produces the
same pair, which exactly matches byte-pair encoding (BPE) of the full text.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Hashable, Iterable, Iterator, Mapping

_UNKNOWN_PENALTY = 10.0
_STEP_CACHE_SIZE = 340_000


class BoundedCache(dict):
    """A bounded memoization cache. When full, it evicts the newer half, which holds rarer keys."""

    def __init__(self, compute: Callable, size: int) -> None:
        super().__init__()
        self._compute, self._size = compute, size

    def __missing__(self, key: Hashable) -> object:
        if len(self) >= self._size:
            for _ in range(self._size // 2):
                self.popitem()
        value = self[key] = self._compute(key)
        return value


class Segmenter:
    """Finds the best segmentation of a text into vocabulary pieces.

    ``scores`` are log probabilities, or merge priorities if ``merges`` is true. An
    out-of-vocabulary character is emitted as its own piece.
    """

    def __init__(self, scores: Mapping[str, float], merges: bool) -> None:
        self._scores, self._merges = dict(scores), merges
        self._longest = max(map(len, scores), default=1)
        self._beginnings = {
            piece[:end] for piece in scores for end in range(len(piece))
        }
        self._unknown_score = min(scores.values(), default=0.0) - _UNKNOWN_PENALTY
        self._matches = BoundedCache(self._match, _STEP_CACHE_SIZE)
        self._stable_pairs = BoundedCache(self._is_stable, _STEP_CACHE_SIZE)

    def pieces(self, characters: Iterable[str]) -> Iterator[str]:
        """Yield pieces in order, each shortly after further input can no longer change it."""
        # For each boundary since the last emitted one: its best path's last piece and total score.
        window, path_scores = [""], [0.0]
        prefix, flush_threshold = "", self._longest
        matches = self._matches
        stable_pairs = self._stable_pairs
        for character in characters:
            prefix, candidates = matches[prefix + character]
            if self._merges:
                # Exactly one transition is stable, so the single-character fallback needs no check.
                for piece in candidates:
                    if stable_pairs[window[-len(piece)], piece]:
                        break
                else:
                    piece = character
            else:
                piece = self._highest_scoring((*candidates, character), path_scores)
            window.append(piece)
            if len(window) > flush_threshold:
                convergence_point = _find_convergence_point(window, len(prefix))
                yield from _backtrack(window, convergence_point)
                del window[:convergence_point], path_scores[:convergence_point]
                # Back off exponentially while paths have not converged to keep the runtime linear.
                flush_threshold = max(self._longest, 2 * len(window))
        yield from _backtrack(window, len(window) - 1)

    def _match(self, text: str) -> tuple[str, tuple[str, ...]]:
        """Match the suffixes of ``text`` against the vocabulary.

        Returns the longest suffix that is a proper prefix of a piece, and all multi-character
        suffixes that are pieces.
        """
        suffixes = [text[start:] for start in range(len(text))]
        prefix = next(filter(self._beginnings.__contains__, suffixes), "")
        return prefix, tuple(
            map(sys.intern, filter(self._scores.__contains__, suffixes[:-1]))
        )

    def _highest_scoring(
        self, pieces: tuple[str, ...], path_scores: list[float]
    ) -> str:
        """Return the best piece ending at a new boundary; append its total to ``path_scores``."""
        scores = [
            path_scores[-len(p)] + self._scores.get(p, self._unknown_score)
            for p in pieces
        ]
        path_scores.append(max(scores))
        return pieces[scores.index(path_scores[-1])]

    def _is_stable(self, pair: tuple[str, str]) -> bool:
        return self._merged("".join(pair))[-1] == pair[1]

    def _merged(self, text: str) -> list[str]:
        """Apply BPE to a short text, merging the highest-priority pair first (leftmost on ties)."""
        parts, get_priority = list(text), self._scores.get
        priorities = [
            get_priority(left + right, -math.inf)
            for left, right in zip(parts, parts[1:])
        ]
        while priorities and (best := max(priorities)) > -math.inf:
            index = priorities.index(best)
            parts[index] += parts.pop(index + 1)
            del priorities[index]
            for left in range(max(index - 1, 0), min(index + 1, len(priorities))):
                priorities[left] = get_priority(
                    parts[left] + parts[left + 1], -math.inf
                )
        return parts


def _find_convergence_point(window: list[str], prefix_length: int) -> int:
    """Return the latest boundary shared by all paths that can still be extended."""
    frontier = set(range(len(window) - 1 - prefix_length, len(window)))
    while len(frontier) > 1:
        latest = max(frontier)
        frontier.remove(latest)
        frontier.add(latest - len(window[latest]))
    return frontier.pop()


def _backtrack(window: list[str], boundary: int) -> Iterator[str]:
    reversed_pieces = []
    while boundary:
        reversed_pieces.append(window[boundary])
        boundary -= len(window[boundary])
    return reversed(reversed_pieces)

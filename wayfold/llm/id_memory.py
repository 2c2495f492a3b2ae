"""A worker's memory of the token ids of words it has met, so that recurring words are encoded once."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from wayfold.llm.wordhash import gather_runs

#: Words learned before starting afresh; about 40 bytes each.
REMEMBERED = 500_000


def flat_lists(lists: list) -> tuple[np.ndarray, np.ndarray]:
    """The ids of several lists, one after the other, and how many each list has."""
    sizes = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter((i for ids in lists for i in ids), np.int32, int(sizes.sum())), sizes


class IdMemory:
    """Id lists by 64-bit word hash, held in flat arrays.

    Words given at the start are never forgotten; they are given as to :meth:`add`.
    """

    def __init__(self, *words: np.ndarray) -> None:
        self.known, self.place = np.empty(0, np.uint64), np.empty(0, np.int64)
        self.first, self.ids = np.zeros(1, np.int64), np.empty(0, np.int32)
        if words:
            self.add(*words)
        # Adding makes new arrays, so these stay as they are.
        self._given = self.known, self.place, self.first, self.ids

    def forget(self) -> None:
        """Forget all words learned since the start."""
        self.known, self.place, self.first, self.ids = self._given

    def add(self, hashes: np.ndarray, ids: np.ndarray, sizes: np.ndarray) -> None:
        """Remember the ids of new words, given one after the other, and how many each word has."""
        new = len(self.first) - 1 + np.arange(len(sizes))
        order = np.argsort(hashes)
        at = np.searchsorted(self.known, hashes[order])
        self.known, self.place = np.insert(self.known, at, hashes[order]), np.insert(self.place, at, new[order])
        self.first = np.concatenate([self.first, self.first[-1] + np.cumsum(sizes)])
        self.ids = np.concatenate([self.ids, ids.astype(np.int32)])

    def ids_of(self, hashes: np.ndarray, encode: Callable[[np.ndarray], tuple]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a sequence of words, and how many each word has.

        ``encode`` gives the same for the words at the given positions; it is called for one
        occurrence of each unknown word.
        """
        words, at, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) - len(self._given[0]) > REMEMBERED:
            self.forget()
        spot = np.minimum(np.searchsorted(self.known, words), max(len(self.known) - 1, 0))
        new = self.known[spot] != words if len(self.known) else np.ones(len(words), bool)
        if new.any():
            self.add(words[new], *encode(at[new]))
            spot = np.searchsorted(self.known, words)
        row = self.place[spot][which]
        sizes = np.diff(self.first)[row]
        return gather_runs(self.ids, self.first[row], sizes), sizes

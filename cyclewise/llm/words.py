"""Encode texts word by word: each distinct word is encoded once and its ids are reused."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import numpy as np


def gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indexes of the runs ``starts[k] ... starts[k] + lengths[k] - 1``, one after another."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(total)


class WordCodec:
    """Turns texts into ids through a table of words.

    ``split`` cuts a text into words whose ids do not depend on their neighbours, ``encode``
    gives the ids of new words. The table starts afresh beyond ``keep`` words, which bounds its
    memory and changes no result.
    """

    def __init__(
        self,
        split: Callable[[str], list[str]],
        encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]],
        keep: int = 200_000,
    ):
        self._split, self._encode, self._keep = split, encode, keep
        self._forget()

    def _forget(self) -> None:
        self._index: dict[str, int] = {}
        self._ids, self._lengths = np.zeros(0, np.int32), np.zeros(0, np.int64)
        self._starts = np.zeros(0, np.int64)

    def _learn(self, new: list[str]) -> None:
        ids, lengths = self._encode(new)
        self._index.update(zip(new, range(len(self._lengths), len(self._lengths) + len(new))))
        self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
        self._lengths = np.concatenate([self._lengths, lengths])
        self._starts = np.cumsum(self._lengths) - self._lengths

    def encode(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the texts in one array, and the number of ids of each text."""
        words = [self._split(t) for t in texts]
        flat = list(chain.from_iterable(words))
        new = set(flat).difference(self._index)
        if new and len(self._index) + len(new) > self._keep:
            self._forget()
            new = set(flat)
        if new:
            self._learn(list(new))
        at = np.fromiter(map(self._index.__getitem__, flat), np.int64, len(flat))
        lengths = self._lengths[at]
        before = np.concatenate([[0], np.cumsum(lengths)])
        ends = np.cumsum([len(w) for w in words])
        counts = np.diff(before[np.concatenate([[0], ends]).astype(np.int64)]) if words else np.zeros(0, np.int64)
        return self._ids[gather(self._starts[at], lengths)], counts


def slices(texts: list[str], characters: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Cut a list into runs of about so many characters; a longer text is a run of its own."""
    start = size = 0
    for k, text in enumerate(texts):
        if size and size + len(text) > characters:
            yield start, k
            start, size = k, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)

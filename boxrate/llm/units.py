"""Encode texts by their distinct units, which are far fewer than all units."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

import numpy as np

#: Units that a task remembers, some 200 MB of them.
MOST_UNITS = 1_000_000


class Encoder:
    """Ids of texts that are cut into units, each encoded by itself.

    ``cut`` gives the units of a text, ``encode`` the ids of a sorted list of units.
    Ids are kept as the bytes of ``kind``, so those of a text are joined at once.
    """

    def __init__(self, cut: Callable[[str], list[str]], encode: Callable[[list[str]], Iterable[list[int]]], kind: str):
        self.cut, self.encode, self.kind, self.known = cut, encode, kind, {}

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        cut = [self.cut(text) for text in texts]
        distinct = set(chain.from_iterable(cut))
        new = sorted(distinct - self.known.keys())
        if len(self.known) + len(new) > MOST_UNITS:
            self.known = {}
            new = sorted(distinct)
        made = list(self.encode(new))
        ends = np.cumsum([len(ids) for ids in made], dtype=np.int64) * np.dtype(self.kind).itemsize
        whole = np.fromiter(chain.from_iterable(made), self.kind).tobytes()
        start = 0
        for unit, end in zip(new, ends.tolist()):
            self.known[unit] = whole[start:end]
            start = end
        return [np.frombuffer(b"".join(map(self.known.__getitem__, units)), self.kind) for units in cut]

"""Token ids of many short strings, each distinct string encoded once.

Texts repeat their words, so a worker that remembers the ids of every string
it has met spends its time on the new ones only.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import repeat

import numpy as np
import pyarrow as pa

from foodlens.llm.text_arrays import ragged

# A tokenizer's results take far more memory than their ids.
_AT_ONCE = 4096


class TokenCache:
    """``encode`` turns a list of strings into a list of ids each, or into all ids and how many each string has.

    ``most`` bounds the strings remembered.
    """

    def __init__(self, encode: Callable[[list[str]], Sequence[Sequence[int]] | tuple[np.ndarray, np.ndarray]], most: int = 1_000_000):
        self.encode, self.most = encode, most
        self.forget()

    def forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.zeros(1 << 16, np.uint32)
        self.ends = np.zeros(1 << 14, np.int64)

    def _remember(self, new: list[str]) -> None:
        found = self.encode(new)
        if isinstance(found, tuple):
            ids, size = found
        else:
            size = [len(x) for x in found]
            ids = np.fromiter((i for x in found for i in x), np.uint32, int(sum(size)))
        n = len(self.slots)
        ends = np.cumsum(size) + self.ends[n]
        while n + len(new) + 1 > len(self.ends):
            self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
        while ends[-1] > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[self.ends[n]:ends[-1]] = ids
        self.ends[n + 1:n + 1 + len(new)] = ends
        self.slots.update(zip(new, range(n, n + len(new))))

    def __call__(self, strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all strings in one array, and how many each string has."""
        if not len(strings):
            return np.zeros(0, np.uint32), np.zeros(0, np.int64)
        coded = strings.dictionary_encode()
        distinct = coded.dictionary.to_pylist()
        if len(self.slots) + len(distinct) > self.most:
            self.forget()
        new = [x for x in distinct if x not in self.slots]
        for k in range(0, len(new), _AT_ONCE):
            self._remember(new[k:k + _AT_ONCE])
        slot = np.fromiter(map(self.slots.get, distinct, repeat(-1)), np.int64, len(distinct))[coded.indices.to_numpy()]
        lengths = self.ends[slot + 1] - self.ends[slot]
        return self.ids[ragged(self.ends[slot], lengths)], lengths

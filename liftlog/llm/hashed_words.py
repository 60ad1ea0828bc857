"""64-bit word hashes of many texts at once, with numpy.

A word is a run of anything but spaces and the controls from tab to return; A-Z
count as a-z. Equal words always get equal hashes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes hashed in one go; a longer word still stays whole.
SLICE_BYTES = 1 << 20
MULTIPLIER = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(MULTIPLIER, -1, 1 << 64)

_is_space = np.zeros(256, bool)
_is_space[[32, *range(9, 14)]] = True
_byte_value = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64)
_byte_value[65:91] = _byte_value[97:123]


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n, base, np.uint64)])


class WordHasher:
    """Hashes words by a polynomial over their bytes, read off running sums."""

    def __init__(self) -> None:
        self.up = _powers(MULTIPLIER, 0)
        self.down = _powers(INVERSE, 0)

    def _slice(self, data: np.ndarray, spaces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        n = len(data)
        if n >= len(self.up):
            self.up, self.down = _powers(MULTIPLIER, 2 * n), _powers(INVERSE, 2 * n)
        edges = np.diff(np.r_[True, spaces, True].view(np.int8))
        starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_byte_value[data] * self.up[:n], out=sums[1:])
        return mixed((sums[ends] - sums[starts]) * self.down[starts]), starts

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all words in order, and where each text's words begin and end."""
        encoded = [(t or "").encode("utf-8", "surrogatepass") for t in texts]
        data = np.frombuffer(b" ".join(encoded) + b" ", np.uint8)
        text_ends = np.cumsum([len(t) + 1 for t in encoded])
        spaces = _is_space[data]
        hashes, places, at = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
        while at < len(data):
            end = min(at + SLICE_BYTES, len(data))
            while end < len(data) and not spaces[end - 1]:
                end += 1 + int(np.argmax(spaces[end:]))
            found, starts = self._slice(data[at:end], spaces[at:end])
            hashes.append(found)
            places.append(starts + at)
            at = end
        bounds = np.searchsorted(np.concatenate(places), np.r_[0, text_ends])
        return np.concatenate(hashes), bounds


def shingle_sets(hasher: WordHasher, texts: list[str], size: int) -> Iterator[np.ndarray]:
    """The distinct hashed ``size``-word shingles of each text, sorted.

    A text of fewer words has one shingle of all its words; one without words none.
    """
    words, bounds = hasher.words(texts)
    if len(words) >= size:
        joined = np.zeros(len(words) - size + 1, np.uint64)
        for k in range(size):
            joined = joined * np.uint64(MULTIPLIER) + words[k : k + len(joined)]
        joined = mixed(joined)
    for start, end in zip(bounds[:-1], bounds[1:], strict=True):
        if end - start >= size:
            yield np.unique(joined[start : end - size + 1])
        elif end > start:
            short = np.array([end - start], np.uint64)
            for k in range(start, end):
                short = short * np.uint64(MULTIPLIER) + words[k : k + 1]
            yield mixed(short)
        else:
            yield np.empty(0, np.uint64)

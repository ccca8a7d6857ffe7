"""Split a column of texts into words and hash them, many documents at a time.

Works on the bytes of an Arrow string column with NumPy, in pieces of a few
MB, so the memory needed doesn't depend on the size of a batch. Only a single
document larger than a piece needs more.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit hashes over all bits."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


@dataclass
class Words:
    """The words of some consecutive documents.

    ``first`` is the document's place in the batch. Words ``at[i]`` to
    ``at[i + 1]`` belong to document ``i``. ``raw`` holds the bytes and
    ``data`` the same with A-Z in lower case; word ``j`` lies from
    ``starts[j]`` to ``ends[j]``. Document ``i``'s bytes begin at ``offsets[i]``.
    """

    first: int
    at: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    data: np.ndarray
    raw: np.ndarray
    offsets: np.ndarray
    sums: np.ndarray
    inverse: np.ndarray

    def prefixes(self, n: int) -> np.ndarray:
        """Hash of each word's first ``n`` bytes; that of the word if it is shorter."""
        return mixed((self.sums[np.minimum(self.starts + n, self.ends)] - self.sums[self.starts]) * self.inverse[self.starts])

    def shingles(self, n: int) -> np.ndarray:
        """Hash of the ``n`` words from each word on; those near the end of the piece run out and are 0."""
        out = np.zeros(len(self.hashes), np.uint64)
        m = len(self.hashes) - n + 1
        if m > 0:
            total = np.full(m, n, np.uint64)
            for k in range(n):
                total = total * np.uint64(BASE) + self.hashes[k : k + m]
            out[:m] = mixed(total)
        return out


class Splitter:
    """Finds words: runs of bytes that ``is_word`` (256 booleans) marks."""

    def __init__(self, is_word: np.ndarray):
        self.is_word = is_word
        self.lower = np.arange(256, dtype=np.uint8)
        self.lower[65:91] += 32
        self.code = np.random.RandomState(5).randint(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        self.powers = self.inverse = np.ones(0, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.powers) < n:
            for name, factor in (("powers", BASE), ("inverse", pow(BASE, -1, 1 << 64))):
                factors = np.full(max(n, PIECE_BYTES + 1), factor, np.uint64)
                factors[0] = 1
                setattr(self, name, np.cumprod(factors))

    def words(self, texts: pa.Array) -> Iterator[Words]:
        """All documents of a string column in order; null is as empty."""
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        if texts.null_count:
            texts = texts.fill_null("")
        kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
        offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        body = texts.buffers()[2]
        data = np.frombuffer(body, np.uint8) if body is not None else np.zeros(0, np.uint8)
        first = 0
        while first < len(texts):
            last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + PIECE_BYTES, "right")) - 1)
            yield self._piece(first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first])
            first = last

    def _piece(self, first: int, raw: np.ndarray, offsets: np.ndarray) -> Words:
        n = len(raw)
        self._grow(n + 1)
        data, word = self.lower[raw], self.is_word[raw]
        begins, ends = word.copy(), word.copy()
        begins[1:] &= ~word[:-1]
        ends[:-1] &= ~word[1:]
        edge = offsets[:-1][offsets[:-1] < n]
        begins[edge] = word[edge]
        edge = offsets[1:][offsets[1:] > 0] - 1
        ends[edge] = word[edge]
        starts, ends = np.flatnonzero(begins), np.flatnonzero(ends) + 1
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(self.code[data] * self.powers[:n], out=total[1:])
        hashes = mixed((total[ends] - total[starts]) * self.inverse[starts])
        return Words(first, np.searchsorted(starts, offsets), starts, ends, hashes, data, raw, offsets, total, self.inverse)


def space_separated() -> Splitter:
    """Words are runs of bytes other than space, tab, line feed, vertical tab, form feed, carriage return."""
    is_word = np.ones(256, bool)
    is_word[[9, 10, 11, 12, 13, 32]] = False
    return Splitter(is_word)


def letters_and_digits() -> Splitter:
    """Words are runs of ASCII letters and digits and of all characters beyond ASCII."""
    is_word = np.zeros(256, bool)
    for a, b in ((48, 58), (65, 91), (97, 123), (128, 256)):
        is_word[a:b] = True
    return Splitter(is_word)

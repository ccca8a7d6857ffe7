"""Count hashed contexts over a whole corpus, and send the totals back to where they are needed.

Each block of data lists its distinct contexts with what it counted itself.
The lists are cut by ranges of the hash. Tasks add up one range each, over all
blocks, and answer every block in the order of its list. The number of ranges
grows with the corpus, so no context shares its count with others for lack of
space, and no task holds more than a few million contexts.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Contexts that blocks list in a range, about.
RANGE = 1 << 22
REQUEST = pa.schema([("block", pa.int64()), ("range", pa.int64()), ("size", pa.int64()), ("keys", pa.binary()), ("counts", pa.binary())])


def packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0, compressed byte by byte: first the lowest bytes of all, then the next ones."""
    return pa.compress(np.ascontiguousarray(numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T).tobytes(), "zstd", asbytes=True)


def unpacked(data: bytes, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, size * 8, "zstd", asbytes=True), np.uint8).reshape(8, size)
    return np.ascontiguousarray(planes.T).view("<u8").reshape(-1)


def squeezed(text: bytes) -> bytes:
    """``text`` compressed, after its length."""
    return len(text).to_bytes(8, "little") + pa.compress(text, "zstd", asbytes=True)


def restored(data: bytes) -> bytes:
    return pa.decompress(data[8:], int.from_bytes(data[:8], "little"), "zstd", asbytes=True)


def runs(of: np.ndarray) -> list[tuple[int, int, int]]:
    """Each value of ``of``, which is in order, with the start and end of its run."""
    values, starts = np.unique(of, return_index=True)
    return list(zip(values.tolist(), starts.tolist(), [*starts[1:].tolist(), len(of)]))


def added_up(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, the sum of their counts, and each key's place among them."""
    order = np.argsort(keys)
    ordered = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ordered[1:] != ordered[:-1]
    place = np.empty(len(keys), np.int64)
    place[order] = np.cumsum(new) - 1
    first = np.flatnonzero(new)
    return ordered[first], np.add.reduceat(counts[order], first) if len(keys) else counts, place


def requests(block: int, keys: np.ndarray, counts: np.ndarray, ranges: int, bits: int) -> pa.RecordBatch:
    """Rows that ask for the totals of a block's distinct ``keys`` of so many ``bits``, which are in order."""
    of = (keys >> np.uint64(bits - 24)).astype(np.int64) * ranges >> 24
    rows = [{"block": block, "range": r, "size": b - a, "keys": packed(np.diff(keys[a:b], prepend=np.uint64(0))), "counts": packed(counts[a:b])} for r, a, b in runs(of)]
    return pa.RecordBatch.from_pylist(rows, REQUEST)


Answer = Callable[[np.ndarray, np.ndarray, list[np.ndarray]], list[np.ndarray]]


def totals(asked: DataFrame, answer: Answer = lambda keys, sums, places: [sums[p] for p in places]) -> DataFrame:
    """One row per ``block`` with ``totals``, to be read by :func:`answered`. ``answer`` makes
    them from the distinct keys of a range, their sums, and the places of each block's own keys."""

    def add(table: pa.Table) -> pa.Table:
        sizes = table["size"].to_pylist()
        keys = np.concatenate([np.cumsum(unpacked(k.as_py(), n), dtype=np.uint64) for k, n in zip(table["keys"], sizes)])
        counts = np.concatenate([unpacked(c.as_py(), n) for c, n in zip(table["counts"], sizes)])
        distinct, sums, place = added_up(keys, counts)
        answers = answer(distinct, sums, np.split(place, np.cumsum(sizes)[:-1]))
        return pa.table([table["block"], table["range"], pa.array([len(a) for a in answers], pa.int64()), pa.array([packed(a) for a in answers], pa.binary())], ["block", "range", "size", "counts"])

    summed = asked.groupBy("range").applyInArrow(add, "block long, range long, size long, counts binary")
    return summed.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("range", "size", "counts"))).alias("totals"))


def answered(totals: list[dict] | None) -> np.ndarray:
    """The totals of a block's distinct keys, in the order of the keys."""
    return np.concatenate([np.zeros(0, np.uint64)] + [unpacked(t["counts"], t["size"]) for t in totals or []])

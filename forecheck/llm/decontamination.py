"""Find passages of benchmark items in documents by a prefix-filtered join.

An item is cut into windows of ten words. A document contains a window only if
it contains every shingle (short run of words) of it, so one shingle is enough
to look for: the one that is rarest in the documents. This is the prefix filter
(Chaudhuri, Ganti and Kaushik, 2006) for full containment. Places where such a
shingle occurs are joined with the windows; those whose words would not fit
into the document are dropped, and the rest are compared word for word.

Tasks recognise the shingles by a table of bits of fixed size, whatever the
number of items; the join removes what the table lets through by chance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from forecheck.llm.shared import materialize, sent_whole
from forecheck.llm.tokens import letters_and_digits

WINDOW = 10
SHINGLE = 3
#: Slots of the bit table.
SLOTS = 1 << 22


def _texts(words, a: int, b: int, raw: bytes) -> str:
    return " ".join(raw[words.starts[j] : words.ends[j]].decode() for j in range(a, b))


def item_windows(benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """Every window of every item with its shingles: ``item``, ``window``
    (words joined by spaces), ``size`` in words, and one row for each
    ``shingle`` with its ``offset`` in the window and its ``width``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = letters_and_digits()
        for batch in batches:
            for words in splitter.words(batch.column(1)):
                raw, rows = words.data.tobytes(), []
                hashes = {k: words.shingles(k).view(np.int64) for k in range(1, shingle + 1)}
                for i, (a, b) in enumerate(zip(words.at[:-1], words.at[1:])):
                    size = min(window, b - a)
                    width = min(shingle, size)
                    for s in range(a, b - size + 1) if size else ():
                        text = _texts(words, s, s + size, raw)
                        rows += [(batch.column(0)[words.first + i].as_py(), text, size, int(hashes[width][s + o]), o, width) for o in range(size - width + 1)]
                names = ("item", "window", "size", "shingle", "offset", "width")
                yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in rows], _arrow_schema)

    _arrow_schema = pa.schema([("item", pa.string()), ("window", pa.string()), ("size", pa.int32()), ("shingle", pa.int64()), ("offset", pa.int32()), ("width", pa.int32())])
    return benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(
        cut, "item string, window string, size int, shingle long, offset int, width int"
    )


def _bit_table(shingles: DataFrame) -> tuple[np.ndarray, list[int]]:
    """Which slots the shingles fall into, and their widths. At most ``SLOTS`` numbers reach the driver."""
    slots = shingles.select(F.pmod("shingle", F.lit(SLOTS)).cast("int").alias("s")).distinct().toPandas()["s"].to_numpy()
    bits = np.zeros(SLOTS, bool)
    bits[slots.astype(np.int64)] = True
    return np.packbits(bits), [r[0] for r in shingles.select("width").distinct().collect()]


def _places(words, width: int, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words where a shingle of the table may begin, their documents and the shingles' hashes."""
    hashes = words.shingles(width)
    at = np.flatnonzero(bits[(hashes & np.uint64(SLOTS - 1)).astype(np.int64)])
    doc = np.searchsorted(words.at, at, "right") - 1
    whole = at + width <= words.at[doc + 1]
    return at[whole], doc[whole], hashes[at[whole]]


def shingle_counts(documents: DataFrame, shingles: DataFrame) -> DataFrame:
    """How often the shingles occur in all documents, by ``slot`` of the bit table."""
    packed, widths = _bit_table(shingles)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, splitter = np.unpackbits(packed).view(bool), letters_and_digits()
        counts = np.zeros(SLOTS, np.int64)
        for batch in batches:
            for words in splitter.words(batch.column(0)):
                for width in widths:
                    slots = (_places(words, width, bits)[2] & np.uint64(SLOTS - 1)).astype(np.int64)
                    np.add.at(counts, slots, 1)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots, pa.int64()), pa.array(counts[slots], pa.int64())], ["slot", "n"])

    return documents.select("text").mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n"))


def rarest_shingles(windows: DataFrame, counts: DataFrame) -> DataFrame:
    """For each window its rarest shingle; equal counts are ordered by hash."""
    slot = F.pmod("shingle", F.lit(SLOTS))
    return (
        windows.withColumn("slot", slot)
        .join(counts, "slot", "left")
        .groupBy("item", "window", "size", "width")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")).alias("rarest"))
        .select("item", "window", "size", "width", "rarest.shingle", "rarest.offset")
    )


def _candidates(documents: DataFrame, index: DataFrame, window: int) -> DataFrame:
    """Each document's number of words and the places where a shingle of ``index`` may occur, with the words around."""
    packed, widths = _bit_table(index)
    place = pa.struct([("shingle", pa.int64()), ("at", pa.int32()), ("left", pa.string()), ("right", pa.string())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, splitter = np.unpackbits(packed).view(bool), letters_and_digits()
        for batch in batches:
            for words in splitter.words(batch.column(1)):
                n = len(words.at) - 1
                places: list[list] = [[] for _ in range(n)]
                raw = None
                for width in widths:
                    for at, doc, shingle in zip(*(x.tolist() for x in _places(words, width, bits))):
                        raw = raw or words.data.tobytes()
                        a, b = int(words.at[doc]), int(words.at[doc + 1])
                        left = _texts(words, max(a, at - window), at, raw)
                        right = _texts(words, at, min(b, at + window), raw)
                        places[doc].append({"shingle": shingle - (1 << 64) if shingle >> 63 else shingle, "at": at - a, "left": left, "right": right})
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.first, n), pa.array(np.diff(words.at), pa.int64()), pa.array(places, pa.list_(place))], ["doc_id", "n_words", "places"]
                )

    row = T.StructType().add("shingle", "long").add("at", "integer").add("left", "string").add("right", "string")
    schema = T.StructType().add("doc_id", documents.schema["doc_id"].dataType).add("n_words", "long").add("places", T.ArrayType(row))
    return documents.select("doc_id", "text").mapInArrow(find, schema)


def find_contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """Which words of each document lie in passages of benchmark items.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case. An item of fewer than ``window`` words is one window; an item or
    document without words, or null, matches nothing. Returns ``doc_id``,
    ``n_words``, ``n_hit`` (words inside any occurrence of a window),
    ``n_items`` (items with an occurring window), ``items`` (their ids as
    sorted strings) and ``contaminated`` (``n_hit`` > 0). Repeated documents
    and null ids keep a row each; equal items all count; items without an id
    count in ``n_hit`` only; other columns are ignored.
    """
    windows = materialize(item_windows(benchmark, window, shingle).distinct())
    index = materialize(rarest_shingles(windows, shingle_counts(documents, windows)))
    scanned = materialize(_candidates(documents, index, window).withColumn("row", F.monotonically_increasing_id()))
    near = scanned.filter(F.size("places") > 0).select("row", "n_words", F.explode("places").alias("p")).select("row", "n_words", "p.*")
    start = F.col("at") - F.col("offset")
    words = F.concat_ws(
        " ",
        F.when(F.col("offset") > 0, F.expr("substring_index(left, ' ', -offset)")),
        F.expr("substring_index(right, ' ', size - offset)"),
    )
    hits = (
        near.join(index, "shingle")
        .filter((start >= 0) & (start + F.col("size") <= F.col("n_words")) & (words == F.col("window")))
        .groupBy("row")
        .agg(F.array_sort(F.collect_set(F.struct(start.alias("start"), (start + F.col("size")).alias("end")))).alias("spans"), F.array_sort(F.collect_set("item")).alias("items"))
    )
    zero = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))
    covered = F.aggregate(
        "spans",
        zero,
        lambda s, x: F.struct(
            F.greatest(s["end"], x["end"]).alias("end"), (s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["end"], x["start"]))).cast("long").alias("n")
        ),
        lambda s: s["n"],
    )
    n_hit = F.coalesce(covered, F.lit(0).cast("long"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return (
        scanned.drop("places")
        .join(hits, "row", "left")
        .select("doc_id", "n_words", n_hit.alias("n_hit"), F.size(items).cast("long").alias("n_items"), items.alias("items"), (n_hit > 0).alias("contaminated"))
    )


def drop_contaminated(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, shingle: int = SHINGLE) -> DataFrame:
    """The documents without any window of a benchmark item, with all their columns.

    The same text is judged alike, so rows are told apart by their text's hash.
    """
    by_text = documents.select(F.xxhash64(F.coalesce("text", F.lit(""))).alias("doc_id"), "text")
    bad = find_contamination(by_text, benchmark, window, shingle).filter("contaminated").select("doc_id").distinct()
    bad = sent_whole(bad, 1_000_000)
    return documents.join(bad, F.xxhash64(F.coalesce(documents["text"], F.lit(""))) == bad["doc_id"], "left_anti")

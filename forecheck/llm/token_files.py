"""Documents as token ids in Parquet files, made for partial reads.

Documents lie in ascending order of their id, over files and within them. Ids
of tokens are dictionary-encoded lists, the other columns are delta-encoded.
Row groups and pages are small and indexed, so a reader who wants the lengths
leaves the tokens alone, and one who wants a few documents reads their pages only.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 128 << 10
#: How many pieces of text a Python worker remembers the ids of.
REMEMBERED = 500_000
#: Longer pieces are encoded each time.
LONGEST_REMEMBERED = 64
#: White space and the run of other characters after it. No token reaches over the end of such a piece.
PIECE = re.compile(r"\s*\S+|\s+")
#: Nor does one over the end of a letter before a mark.
LETTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyzäöüßàâçèéêëîïôùûáíóúñ")
MARKS = frozenset(".,;:!?")
#: Byte-level models write a byte as the character of its number if that is visible, and the others as those from 256 on.
VISIBLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTES = {b: 256 + i for i, b in enumerate(sorted(set(range(256)) - VISIBLE))}
SPACE = chr(BYTES[32])


class Pieces(dict):
    """The token ids of pieces of text, as bytes of 32-bit integers. A new piece is encoded when it is asked for."""

    def __init__(self, library):
        self.library, self.model = library, library.model

    def __missing__(self, piece: str) -> bytes:
        word = piece[1:] if piece[0] == " " else piece
        if word.isalpha() and (word.isascii() or max(word) <= "ÿ"):  # nothing to split: the model takes its bytes as they are
            written = piece.replace(" ", SPACE) if word.isascii() else piece.encode().decode("latin-1").translate(BYTES)
            ids = array("i", [t.id for t in self.model.tokenize(written)]).tobytes()
        elif piece[-1] in MARKS and piece[-2:-1] in LETTERS:
            ids = self[piece[:-1]] + self[piece[-1]]
        elif piece[0] == "\n" and piece[1:2].isalpha():
            ids = self["\n"] + self[piece[1:]]
        else:
            ids = array("i", self.library.encode(piece, add_special_tokens=False).ids).tobytes()
        if len(piece) <= LONGEST_REMEMBERED:
            self[piece] = ids
        return ids


class Encoder:
    """Gives a text's token ids as bytes of 32-bit integers, by a byte-level
    tokenizer in the JSON form of the ``tokenizers`` library. Names of special
    tokens in a text are ordinary text. Pieces of text that come again are looked up."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        library = Tokenizer.from_str(tokenizer)
        library.encode_special_tokens = True
        self.pieces = Pieces(library)

    def encode(self, text: str) -> bytes:
        if len(self.pieces) > REMEMBERED:
            self.pieces.clear()
        return b"".join(map(self.pieces.__getitem__, PIECE.findall(text)))


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> Encoder:
    """The encoder of a Python worker; the next task finds it as this one left it."""
    return Encoder(tokenizer)


def write_token_files(documents: DataFrame, tokenizer_file: str, folder: str, end: int = 0) -> None:
    """Write ``doc_id`` and ``text`` of ``documents`` as token ids to the new folder ``folder``.

    ``tokenizer_file`` is read here, on the driver, and sent along; executors
    needn't have it. Each document ends with the id ``end``; a null or empty text is
    that alone. Documents that share an id all count, in a fixed order; those without
    one come first. Other columns are ignored. There are as many files as shuffle partitions.

    Columns: ``part`` (the file's number, in order), ``doc_id``, ``start`` (ids
    before the document in its file), ``n_tokens``, ``tokens``.
    """
    spark = documents.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # equal ids are told apart by their text, equal rows by their place, so that many of them spread over files
    rows = documents.select("doc_id", "text", F.xxhash64("text").alias("_text"), F.monotonically_increasing_id().alias("_row"))
    order = ["doc_id", "_text", "_row"]
    rows = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order).select("doc_id", "text")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        encode = encoder(tokenizer.value).encode
        part, start = TaskContext.get().partitionId(), 0
        last = np.array([end], "<i4").tobytes()

        def batch(ids: pa.Array, lists: list[bytes]) -> pa.RecordBatch:
            nonlocal start
            sizes = np.array([len(x) // 4 for x in lists], np.int64)
            edges = np.concatenate([[0], np.cumsum(sizes)])
            tokens = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.frombuffer(b"".join(lists), "<i4")))
            columns = [pa.array(np.full(len(ids), part, np.int32)), ids, pa.array(start + edges[:-1]), pa.array(sizes), tokens]
            start += int(edges[-1])
            return pa.RecordBatch.from_arrays(columns, ["part", "doc_id", "start", "n_tokens", "tokens"])

        for rows in batches:
            first, size, lists = 0, 0, []
            for i, text in enumerate(rows.column(1)):
                lists.append(encode(text.as_py() or "") + last)
                size += len(lists[-1])
                if size > ROW_GROUP_BYTES // 8 or i == len(rows) - 1:
                    yield batch(rows.column(0)[first : i + 1], lists)
                    first, size, lists = i + 1, 0, []

    kind = documents.schema["doc_id"].dataType.simpleString()
    tokens = rows.mapInArrow(encoded, f"part int, doc_id {kind}, start long, n_tokens long, tokens array<int>")
    options = {
        "parquet.block.size": ROW_GROUP_BYTES,
        "parquet.page.size": PAGE_BYTES,
        "parquet.writer.version": "PARQUET_2_0",  # delta encoding where there is no dictionary
        "parquet.enable.dictionary": "false",
        "parquet.enable.dictionary#tokens.list.element": "true",
    }
    tokens.write.options(**options).parquet(folder)


def read_tokens(spark: SparkSession, folder: str, which: Column | None = None) -> DataFrame:
    """``doc_id`` and ``tokens`` of the documents for which ``which``, a
    condition on ``doc_id``, holds; of all without it. Pages that have none aren't read."""
    rows = spark.read.parquet(folder)
    return (rows if which is None else rows.filter(which)).select("doc_id", "tokens")


def _checksums(rows: DataFrame) -> DataFrame:
    """``rows`` of token files with ``ids_crc32`` in place of the tokens."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(4)
            ids, edges = np.asarray(lists.values), np.asarray(lists.offsets)
            sums = [zlib.crc32(ids[a:b].astype("<u4").tobytes()) for a, b in zip(edges[:-1], edges[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(sums, pa.int64())], [*batch.schema.names[:4], "ids_crc32"])

    kind = rows.schema["doc_id"].dataType.simpleString()
    rows = rows.select("part", "doc_id", "start", "n_tokens", "tokens")
    return rows.mapInArrow(sums, f"part int, doc_id {kind}, start long, n_tokens long, ids_crc32 long")


def token_index(spark: SparkSession, folder: str, checksums: bool = False) -> DataFrame:
    """Where each document lies in the row of all ids: ``doc_id``, ``start``
    (ids of all documents before it), ``n_tokens``. Tokens are read only for
    ``checksums``: ``ids_crc32``, the CRC-32 of a document's ids as little-endian 32-bit integers.

    One row a file, its number of ids, passes through one task.
    """
    rows = spark.read.parquet(folder)
    sizes = rows.groupBy("part").agg(F.sum("n_tokens").alias("_size"))
    before = sizes.select("part", (F.sum("_size").over(Window.orderBy("part")) - F.col("_size")).alias("_before"))
    found = _checksums(rows) if checksums else rows.select("part", "doc_id", "start", "n_tokens")
    columns = [F.col(c) for c in found.columns if c not in ("part", "doc_id", "start")]
    return found.join(before, "part").select("doc_id", (F.col("start") + F.col("_before")).alias("start"), *columns)

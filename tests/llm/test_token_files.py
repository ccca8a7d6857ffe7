"""Token files against direct encoding. All texts are made up for these tests."""

from __future__ import annotations

import glob
import os
import random
import zlib

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forecheck.llm import token_files

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
COLUMNS = "doc_id long, text string, tokens string, start int, part int"


@pytest.fixture(scope="module")
def library():
    tokenizer = Tokenizer.from_file(FILE)
    tokenizer.encode_special_tokens = True
    return tokenizer


def test_pieces_give_the_ids_of_the_whole_text(library):
    r = random.Random(3)
    parts = ["a", "word", "Été", "b'", "'s", "'ll", " ", "  ", "\n", "\t", "\r\n", "9", "\xa0", "　", "\x1c", "\x85", "!", "...", ",", "日本", "²", "<|endoftext|>"]
    encoder = token_files.Encoder(open(FILE, encoding="utf-8").read())
    for _ in range(3000):
        text = "".join(r.choices(parts, k=r.randint(0, 30)))
        assert np.frombuffer(encoder.encode(text), "<i4").tolist() == library.encode(text, add_special_tokens=False).ids, repr(text)


def test_files_hold_every_document_in_order(spark, library, tmp_path):
    texts = ["One, two; three.", None, "", "one " * 50_000, *[f"Text {i}, again." for i in range(40)]]
    rows = [(i * 7 % 44, t, "clash", 1, 2) for i, t in enumerate(texts)] + [(5, "same id", "", 0, 0), (5, "same id", "", 0, 0), (None, "no id", "", 0, 0)]
    folder = str(tmp_path / "tokens")
    token_files.write_token_files(spark.createDataFrame(rows, COLUMNS), FILE, folder)
    want = sorted(((r[0], tuple(library.encode(r[1] or "", add_special_tokens=False).ids + [0])) for r in rows), key=lambda r: (r[0] is not None, r[0] or 0))
    index = sorted(token_files.token_index(spark, folder, checksums=True).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in index] == [i for i, _ in want]
    assert [r.start for r in index] == [0, *np.cumsum([r.n_tokens for r in index])[:-1]]
    assert sorted((r.n_tokens, r.ids_crc32) for r in index) == sorted((len(t), zlib.crc32(np.array(t, "<u4").tobytes())) for _, t in want)
    some = token_files.read_tokens(spark, folder, F.col("doc_id").isin(7, 14)).collect()
    assert sorted((r.doc_id, tuple(r.tokens)) for r in some) == [w for w in want if w[0] in (7, 14)]
    group = pq.ParquetFile(glob.glob(f"{folder}/*.parquet")[0]).metadata.row_group(0)
    columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
    assert all(c.has_column_index and c.has_offset_index for c in columns.values())
    assert "RLE_DICTIONARY" in columns["tokens.list.element"].encodings
    assert columns["doc_id"].encodings == ("DELTA_BINARY_PACKED",)
    plan = token_files.token_index(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "tokens:array" not in plan


def test_no_documents(spark, tmp_path):
    folder = str(tmp_path / "none")
    token_files.write_token_files(spark.createDataFrame([], COLUMNS), FILE, folder)
    assert token_files.token_index(spark, folder, checksums=True).count() == 0

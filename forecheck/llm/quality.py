"""Grade documents by an ordinal regression on rated examples.

Ratings are ordered grades, so one set of weights serves all of them: a text's
score is a sum of weights of hashed features, and ordered thresholds on the
score separate the grades (McCullagh, 1980). The model gives an expected grade
and the probability of at least a given grade, by which documents are chosen.

Features are the distinct words of the whole text, their beginnings (which
words of one family share) and, in steps, shares that
tell prose from other text: capitals, symbols, digits, repeated words and
repeated phrases. The model is fitted on a bounded sample of the rated
documents; every document is graded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecheck.llm.tokens import letters_and_digits, mixed

#: Hashed features.
BUCKETS = 1 << 18
#: Most rated documents to fit on; the rest of the ratings aren't used.
SAMPLE = 12_000
#: Grades: poor text, good text with toxic words, good text.
GRADES = 3
STEPS = 20
TELLING = 3.5
TOLD = 1000
#: Bytes of the words' beginnings.
PREFIXES = (4, 5, 6)


def _per_document(marks: np.ndarray, at: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return total[at[1:]] - total[at[:-1]]


def features(texts: pa.Array, splitter) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For consecutive documents: the bucket of each feature, and its document, numbered from 0 in the batch."""
    for words in splitter.words(texts):
        n = len(words.at) - 1
        docs = np.repeat(np.arange(n), np.diff(words.at))
        kinds = [words.hashes, *[words.prefixes(k) ^ np.uint64(k << 50) for k in PREFIXES]]
        keys = np.unique(np.concatenate([(docs << 18) | (h >> np.uint64(46)).astype(np.int64) for h in kinds]))
        raw = words.raw
        size, count = np.maximum(np.diff(words.offsets), 1), np.maximum(np.diff(words.at), 1)
        capitals = (raw >= 65) & (raw < 91)
        digits = (raw >= 48) & (raw < 58)
        symbols = (raw > 32) & (raw < 128) & ~capitals & ~digits & ~((raw >= 97) & (raw < 123)) & (raw != 44) & (raw != 46)
        phrases = np.unique(mixed(words.shingles(3) + docs.astype(np.uint64)), return_index=True)[1]
        first = np.zeros(len(docs), bool)
        first[phrases] = True
        same = np.zeros(len(docs), bool)
        same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (docs[1:] == docs[:-1])
        shares = [_per_document(m, words.offsets) / size for m in (capitals, digits, symbols)]
        shares += [_per_document(m, words.at) / count for m in (~first, same)]
        style = [np.arange(n) << 18 | (mixed(np.full(n, 1000 * (k + 1), np.uint64) + np.ceil(np.minimum(s, 1) * STEPS).astype(np.uint64)) >> np.uint64(46)).astype(np.int64) for k, s in enumerate(shares)]
        keys = np.concatenate([keys, *style])
        yield keys & (BUCKETS - 1), (keys >> 18) + words.first


def copy_keys(texts: pa.Array, splitter) -> np.ndarray:
    """A hash that copies share, near copies mostly: each text's least five-word phrase, or its first word."""
    keys = [np.zeros(0, np.uint64)]
    for words in splitter.words(texts):
        phrases, at = words.shingles(5), words.at
        keys.append(np.array([phrases[a : b - 4].min() if b - a > 4 else words.hashes[a] if b > a else 0 for a, b in zip(at[:-1], at[1:])], np.uint64))
    return np.concatenate(keys)


@dataclass(frozen=True)
class GradeModel:
    """Weights per bucket and the rising thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def chances(self, scores: np.ndarray) -> np.ndarray:
        """Probability of each grade or a higher one, from grade 1 on."""
        return 1 / (1 + np.exp(np.clip(self.thresholds[None, :] - scores[:, None], -30, 30)))

    def scores(self, texts: pa.Array, splitter) -> np.ndarray:
        total = np.zeros(len(texts))
        for buckets, docs in features(texts, splitter):
            total += np.bincount(docs, self.weights[buckets], minlength=len(texts))
        return total


def fit_grades(buckets: np.ndarray, docs: np.ndarray, grades: np.ndarray, rounds: int = 250, rate: float = 0.05, shrink: float = 1e-4) -> GradeModel:
    """Maximum likelihood with shrinkage, by Adam steps on all examples.

    Only features that tell grades apart get a weight: those found in at least
    four documents whose share of some grade or better is ``TELLING`` standard
    errors from that of all, and of those the ``TOLD`` that are furthest.
    """
    n = len(grades)
    parts = [slice(i, i + (1 << 20)) for i in range(0, len(docs), 1 << 20)]  # keeps temporary arrays small
    found = sum((np.bincount(buckets[p], minlength=BUCKETS) for p in parts), np.zeros(BUCKETS, np.int64))
    errors = np.zeros(BUCKETS)
    for grade in range(1, GRADES if n else 1):
        above = (grades >= grade).astype(np.float32)
        centred = above - above.mean()
        apart = sum((np.bincount(buckets[p], centred[docs[p]], minlength=BUCKETS) for p in parts), np.zeros(BUCKETS))
        errors = np.maximum(errors, np.abs(apart) / np.sqrt(np.maximum(found, 1)) / (above.std() + 1e-9))
    common = (found >= 4) & (errors >= max(TELLING, np.partition(errors, -TOLD)[-TOLD]))
    index = np.cumsum(common) - 1
    keep = common[buckets]
    cols, rows = index[buckets[keep]], docs[keep]
    k = GRADES - 1
    # the parameters: weights, the first threshold, logarithms of the gaps to the next
    x = np.zeros(int(common.sum()) + k)
    share = np.clip(np.cumsum(np.bincount(grades, minlength=GRADES))[:k] / max(n, 1), 0.01, 0.99)
    start = np.log(share / (1 - share))
    x[-k:] = np.concatenate([start[:1], np.log(np.maximum(np.diff(start), 0.1))])
    mean, square = np.zeros_like(x), np.zeros_like(x)
    for t in range(1, rounds + 1 if n else 1):
        limits = np.cumsum(np.concatenate([x[-k : len(x) - k + 1], np.exp(x[len(x) - k + 1 :])]))
        scores = np.bincount(rows, x[cols], minlength=n)
        up_to = 1 / (1 + np.exp(np.clip(scores[:, None] - np.concatenate([[-np.inf], limits, [np.inf]])[None, :], -30, 30)))
        up_to[:, 0], up_to[:, -1] = 0, 1
        at = np.arange(n)
        high, low = up_to[at, grades + 1], up_to[at, grades]
        chance = np.maximum(high - low, 1e-9)
        slope = np.zeros_like(x)
        slope[: len(x) - k] = np.bincount(cols, (high + low - 1)[rows], minlength=len(x) - k) / n - shrink * x[: len(x) - k]
        by_limit = np.array([np.sum(np.where(grades == j, 1, np.where(grades == j + 1, -1, 0)) * up_to[:, j + 1] * (1 - up_to[:, j + 1]) / chance) for j in range(k)]) / n
        tail = np.cumsum(by_limit[::-1])[::-1]
        slope[-k:] = tail * np.concatenate([[1.0], np.exp(x[len(x) - k + 1 :])])
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        x += rate * mean / (1 - 0.9**t) / (np.sqrt(square / (1 - 0.99**t)) + 1e-8)
    weights = np.zeros(BUCKETS, np.float32)
    weights[common] = x[: len(x) - k]
    return GradeModel(weights, np.cumsum(np.concatenate([x[-k : len(x) - k + 1], np.exp(x[len(x) - k + 1 :])])))


def train_grades(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> GradeModel:
    """Fit on at most about ``sample`` rated documents, chosen by the hash of their id.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic`` (0 or 1). Ratings with
    nulls or without a document are left out. Copies count once, or else
    chance words of a text that is often copied would seem to tell something.
    """
    graded = labels.select("doc_id", F.when(F.col("quality") < 1, 0).when(F.col("toxic") > 0, 1).otherwise(2).alias("grade")).filter("doc_id is not null")
    graded = graded.filter(F.expr("grade is not null")).groupBy("doc_id").agg(F.min("grade").alias("grade"))
    share = min(1.0, sample / max(graded.count(), 1))
    chosen = graded.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 20)) < int(share * (1 << 20)))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = letters_and_digits()
        for batch in batches:
            lists: list[list] = [[] for _ in range(batch.num_rows)]
            for buckets, docs in features(batch.column(1), splitter):
                order = np.argsort(docs, kind="stable")
                own, starts = np.unique(docs[order], return_index=True)
                for d, part in zip(own.tolist(), np.split(buckets[order], starts[1:])):
                    lists[d] = part.astype(np.int32)
            keys = pa.array(copy_keys(batch.column(1), splitter).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), keys, pa.array(lists, pa.list_(pa.int32()))], ["grade", "copy", "buckets"])

    # the sample's bound is also the bound of what is broadcast and collected
    rows = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("grade", "text").mapInArrow(describe, "grade int, copy long, buckets array<int>").toArrow()
    rows = rows.take(np.unique(np.asarray(rows["copy"]), return_index=True)[1])
    lists = rows["buckets"].combine_chunks()
    lengths = np.asarray(lists.value_lengths().fill_null(0), np.int64) if len(lists) else np.zeros(0, np.int64)
    flat = np.asarray(lists.flatten(), np.int32) if len(lists) else np.zeros(0, np.int32)
    return fit_grades(flat, np.repeat(np.arange(len(lengths), dtype=np.int32), lengths), np.asarray(rows["grade"], np.int64))


def grade_documents(documents: DataFrame, model: GradeModel, least: float = 0.7) -> DataFrame:
    """``doc_id``, ``expected_grade`` (0 to 2), ``chance_good`` (of the highest
    grade) and ``kept`` (whether that is at least ``least``) of every document.

    A null or empty text has no words to speak for or against it; the
    thresholds and its shares decide. Repeated rows keep a row each; other columns are ignored.
    """

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = letters_and_digits()
        for batch in batches:
            chances = model.chances(model.scores(batch.column(1), splitter))
            good = chances[:, -1]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(chances.sum(axis=1)), pa.array(good), pa.array(good >= least)], ["doc_id", "expected_grade", "chance_good", "kept"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(grade, "doc_id long, expected_grade double, chance_good double, kept boolean")


def drop_poor_documents(documents: DataFrame, model: GradeModel, least: float = 0.7) -> DataFrame:
    """The documents whose chance of the highest grade is at least ``least``, with all their columns."""
    place = documents.columns.index("text")

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = letters_and_digits()
        for batch in batches:
            yield batch.filter(pa.array(model.chances(model.scores(batch.column(place), splitter))[:, -1] >= least))

    return documents.mapInArrow(choose, documents.schema)

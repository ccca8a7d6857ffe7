"""Hard negatives for contrastive training, found exactly by the threshold algorithm.

For an anchor, its positives are the nearest rows of its own label. A hard
negative scores a little below a positive, but has another label. Scores are
inner products, so each component of a vector adds its own share, and Fagin's
threshold algorithm applies (Fagin, Lotem and Naor, 2003): candidates are listed in order of each
component; the lists are read side by side; whatever comes up is scored in full. No row not yet
seen can score more than the values last read give together, at the end of each list that the sign of the
anchor's component prefers.

Anchors and candidates are dealt to blocks, and each pair of blocks is searched
on its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecheck.llm.shared import materialize

ANCHOR_BLOCK = 512
CANDIDATE_BLOCK = 8192
#: Rows read from each end of a list before thresholds are compared for the first time.
FIRST_READ = 16


class SortedLists:
    """Candidates, ordered by each component of their vectors."""

    def __init__(self, vectors: np.ndarray, ids: np.ndarray):
        self.vectors, self.ids = vectors, ids
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.sorted = np.take_along_axis(vectors, self.order, 0)

    def best(self, anchors: np.ndarray, windows: list[np.ndarray], k: int, barred: list[np.ndarray]) -> list[list[tuple[np.ndarray, np.ndarray]]]:
        """For each anchor and each of its windows, rows of a least and a largest score times 100, the ids and
        scores of the ``k`` best candidates in it that aren't ``barred``; ties go to smaller ids.

        The anchors read the lists together, from both ends, until each has what it needs.
        """
        n = len(self.ids)
        above, below = np.maximum(anchors, 0), np.minimum(anchors, 0)
        scores = np.full((len(anchors), n), np.nan)
        seen = np.zeros(n, bool)
        active = np.arange(len(anchors))
        done, depth = 0, min(FIRST_READ, n)
        while len(active):
            read = np.zeros(n, bool)
            read[self.order[done:depth]] = True
            read[self.order[n - depth : n - done]] = True
            new = np.flatnonzero(read & ~seen)
            seen[new] = True
            scores[np.ix_(active, new)] = anchors[active] @ self.vectors[new].T
            if seen.all():
                break
            # no unseen row is beyond the last values read, at either end
            thresholds = above[active] @ self.sorted[n - depth] + below[active] @ self.sorted[depth - 1]
            active = active[[100 * t >= self._needed(scores[a], windows[a], k, seen & ~barred[a]) for a, t in zip(active, thresholds)]]
            done, depth = depth, min(4 * depth, n)
        return [self._inside(*x, k) for x in zip(scores, windows, barred)]

    @staticmethod
    def _needed(scores: np.ndarray, windows: np.ndarray, k: int, known: np.ndarray) -> float:
        """The score times 100 from which an unseen row would matter: a window's k-th best so far, or its lower end."""
        found = np.sort(scores[known])
        last = np.searchsorted(100 * found, windows[:, 1], "right")
        kth = np.array([100 * found[i - k] if i >= k else -np.inf for i in last])
        return float(np.maximum(kth, windows[:, 0]).min())

    def _inside(self, scores: np.ndarray, windows: np.ndarray, barred: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
        free = np.flatnonzero(~barred & (100 * scores >= windows[:, 0].min()))
        free = free[np.lexsort((self.ids[free], -scores[free]))]
        rising = -100 * scores[free]
        out = []
        for least, most in windows:
            top = free[np.searchsorted(rising, -most) :][:k]
            top = top[100 * scores[top] >= least]
            out.append((self.ids[top], scores[top].astype(np.int64)))
        return out


def _columns(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, labels and vectors."""
    lists = table["vector"].combine_chunks()
    return np.asarray(table["vec_id"]), np.asarray(table["label"]), np.asarray(lists.flatten(), float).reshape(len(table), -1)


def _search(anchors: DataFrame, rows: DataFrame, search, schema: str) -> DataFrame:
    """``search``, a function of a block of anchors and one of rows, over all pairs of blocks."""
    n_anchors, n_rows = (max(1, -(-df.count() // size)) for df, size in ((anchors, ANCHOR_BLOCK), (rows, CANDIDATE_BLOCK)))
    spark = rows.sparkSession
    # a given number of partitions, as pairs of blocks are small beside the work they take
    tasks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        copies = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        block = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
        return df.withColumns({own: block, other: copies}).repartition(tasks, "i", "j").groupBy("i", "j")

    def pair(anchors: pa.Table, rows: pa.Table) -> pa.Table:
        found = list(search(anchors, rows)) if len(anchors) and len(rows) else []
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * len(names))], names)

    names = [c.split()[0] for c in schema.split(", ")]
    return dealt(anchors, "i", n_anchors, "j", n_rows).cogroup(dealt(rows, "j", n_rows, "i", n_anchors)).applyInArrow(pair, schema)


def _by_rank(found: DataFrame, keys: list[str], k: int, candidate: str, score: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc(score), candidate)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _positives(k: int):
    """The ``k`` best rows of each anchor's own label."""

    def search(anchors: pa.Table, rows: pa.Table):
        ids, labels, vectors = _columns(rows)
        own, own_labels, own_vectors = _columns(anchors)
        for label in np.intersect1d(own_labels, labels):
            same, asking = labels == label, np.flatnonzero(own_labels == label)
            lists = SortedLists(vectors[same], ids[same])
            everything = [np.array([[-np.inf, np.inf]])] * len(asking)
            found = lists.best(own_vectors[asking], everything, k, [lists.ids == i for i in own[asking]])
            for anchor, [(near, scores)] in zip(own[asking], found):
                yield from zip([anchor] * len(near), near, scores)

    return search


def _negatives(k: int, least: int, most: int):
    """For each positive, the ``k`` best rows of other labels in its window."""

    def search(anchors: pa.Table, rows: pa.Table):
        # a window without room has no negatives
        pairs = [[p for p in x if least * p["positive_score"] <= most * p["positive_score"]] for x in anchors["positives"].to_pylist()]
        asking = [i for i, x in enumerate(pairs) if x]
        if not asking:
            return
        ids, labels, vectors = _columns(rows)
        own, own_labels, own_vectors = _columns(anchors)
        windows = [np.array([[least * p["positive_score"], most * p["positive_score"]] for p in pairs[i]], float) for i in asking]
        found = SortedLists(vectors, ids).best(own_vectors[asking], windows, k, [labels == own_labels[i] for i in asking])
        for i, per_window in zip(asking, found):
            for pair, (negatives, scores) in zip(pairs[i], per_window):
                for negative, score in zip(negatives, scores):
                    yield own[i], pair["positive_id"], negative, pair["positive_score"], score

    return search


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95) -> DataFrame:
    """For each anchor and each of its ``positives`` best rows of the same
    label, the ``negatives`` best rows of other labels that score from
    ``least`` to ``most`` percent of the positive.

    Both tables have ``vec_id`` (long), ``label`` (integer) and ``vector`` (array of whole
    numbers as doubles, inner products below 2**53 / 100). Returns ``anchor_id``,
    ``positive_id``, ``rank`` (from 1, of the negative), ``negative_id``,
    ``positive_score`` and ``negative_score``.

    An anchor isn't its own positive. Equal scores go to the smaller id. Rows
    without an id, a label or a vector, or with a null, infinite or NaN component,
    take no part. Rows that share an id count once, with the smallest label and
    vector. A shorter vector counts as ending in zeros. Other columns are ignored.
    """
    whole = "vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))"

    def one_each(df: DataFrame) -> DataFrame:
        first = F.min(F.struct(F.col("label").cast("long").alias("label"), "vector")).alias("_first")
        return materialize(df.filter(whole).groupBy("vec_id").agg(first).select("vec_id", "_first.label", "_first.vector"))

    ask, find = one_each(anchors), one_each(rows)
    width = ask.select(F.size("vector").alias("n")).unionAll(find.select(F.size("vector"))).agg(F.max("n")).first()[0] or 0
    padded = F.slice(F.concat("vector", F.array_repeat(F.lit(0.0), width)), 1, max(width, 1)) if width else F.array(F.lit(0.0))
    ask, find = ask.withColumn("vector", padded), find.withColumn("vector", padded)

    near = _search(ask, find, _positives(positives), "anchor_id long, positive_id long, positive_score long")
    near = _by_rank(near, ["anchor_id"], positives, "positive_id", "positive_score")
    pairs = near.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    ask = materialize(ask.join(pairs.withColumnRenamed("anchor_id", "vec_id"), "vec_id"))
    columns = "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    found = _by_rank(_search(ask, find, _negatives(negatives, least, most), columns), ["anchor_id", "positive_id"], negatives, "negative_id", "negative_score")
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")

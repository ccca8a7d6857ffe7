"""Exact search for the vectors with the largest inner products, by two cover trees.

Queries and candidates are dealt to blocks, and every pair of blocks is searched
on its own. There, both sides are indexed by a cover tree (Beygelzimer, Kakade
and Langford, 2006), and pairs of nodes are visited together. By the nodes'
covering radii, no product of a query in one node with a candidate in the
other exceeds a bound (Curtin and Ram, 2014). A pair of nodes is passed over
if that is less than the worst k-th score so far of the node's queries.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecheck.llm.shared import materialize

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 8192
#: Nodes of at most so many vectors aren't split.
LEAF = 48


@dataclass
class Node:
    """Vectors within ``radius`` of vector ``center``."""

    center: int
    radius: float
    members: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, members: np.ndarray) -> Node:
    """Children cover their parent's vectors within half its radius, and their
    centers are further apart than that. Where vectors lie so far apart that
    most would need a child of their own, the node stays a leaf."""
    apart = np.linalg.norm(vectors[members] - vectors[members[0]], axis=1)
    node = Node(int(members[0]), float(apart.max()), members)
    if len(members) <= LEAF or node.radius == 0:
        return node
    left, groups = members, []
    while len(left):
        near = np.linalg.norm(vectors[left] - vectors[left[0]], axis=1) <= node.radius / 2
        groups.append(left[near])
        left = left[~near]
        if len(groups) >= LEAF and len(members) - len(left) < 4 * len(groups):
            return node
    node.children = [cover_tree(vectors, g) for g in groups]
    return node


class Best:
    """The ``k`` best candidates of each query; equal scores go to the smaller id."""

    def __init__(self, queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray, k: int):
        self.queries, self.query_ids, self.candidates, self.ids, self.k = queries, query_ids, candidates, ids, k
        self.scores = [np.zeros(0, np.int64) for _ in queries]
        self.found = [np.zeros(0, np.int64) for _ in queries]
        self.worst = np.full(len(queries), -np.inf)
        largest = [float(np.linalg.norm(x, axis=1).max(initial=0)) for x in (queries, candidates)]
        self.exact = largest[0] * largest[1] < 2**52  # doubles hold all sums exactly

    def compare(self, of: np.ndarray, among: np.ndarray) -> None:
        if self.exact:
            scores = (self.queries[of] @ self.candidates[among].T).astype(np.int64)
        else:
            scores = self.queries[of].astype(np.int64) @ self.candidates[among].astype(np.int64).T
        for q, row in zip(of, scores):
            good = np.flatnonzero((row >= self.worst[q]) & (self.ids[among] != self.query_ids[q]))
            if len(good) > 4 * self.k:
                good = good[row[good] >= np.partition(row[good], -self.k)[-self.k]]
            if len(good):
                s, i = np.concatenate([self.scores[q], row[good]]), np.concatenate([self.found[q], self.ids[among[good]]])
                order = np.lexsort((i, -s))[: self.k]
                self.scores[q], self.found[q] = s[order], i[order]
                if len(order) == self.k:
                    self.worst[q] = s[order[-1]]


def search(best: Best) -> None:
    """Visit pairs of nodes, promising ones first."""
    q_norm, c_norm = np.linalg.norm(best.queries, axis=1), np.linalg.norm(best.candidates, axis=1)
    pairs = [(cover_tree(best.queries, np.arange(len(best.queries))), cover_tree(best.candidates, np.arange(len(best.candidates))))]

    def middle(q: Node, c: Node) -> float:
        return float(best.queries[q.center] @ best.candidates[c.center])

    while pairs:
        q, c = pairs.pop()
        bound = middle(q, c) + q.radius * c_norm[c.center] + c.radius * q_norm[q.center] + q.radius * c.radius
        if bound * (1 + 1e-9) + 1e-6 < best.worst[q.members].min():
            continue
        if not q.children and not c.children:
            best.compare(q.members, c.members)
        elif c.children and (not q.children or c.radius >= q.radius):
            pairs += sorted(((q, x) for x in c.children), key=lambda p: middle(*p))
        else:
            pairs += [(x, c) for x in q.children]


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Rows of equal length; shorter vectors end in zeros."""
    lists = vectors.combine_chunks()
    lengths = np.asarray(lists.value_lengths(), np.int64)
    out = np.zeros((len(lengths), int(lengths.max(initial=0))))
    out[np.arange(out.shape[1])[None, :] < lengths[:, None]] = np.asarray(lists.flatten(), float)
    return out


def largest_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product, or all if there are fewer.

    Both tables have ``vec_id`` (long) and ``vector`` (array of whole numbers
    as doubles). Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``. A query isn't matched with its own id; equal scores go to the
    smaller id. Rows without an id or vector, or with a null, infinite or NaN
    component, take no part. Rows that share an id count once, with the smallest
    of their vectors. A shorter vector counts as ending in zeros. Other columns
    are ignored.
    """
    whole = "vec_id is not null and vector is not null and not exists(vector, x -> x is null or isnan(x) or abs(x) = double('infinity'))"
    ask, find = (materialize(df.filter(whole).groupBy("vec_id").agg(F.min("vector").alias("vector"))) for df in (queries, vectors))
    n_ask, n_find = -(-ask.count() // QUERY_BLOCK) or 1, -(-find.count() // CANDIDATE_BLOCK) or 1

    def dealt(df: DataFrame, own: str, parts: int, other: str, others: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(parts))).withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))))

    def pair(ask: pa.Table, find: pa.Table) -> pa.Table:
        best = None
        if len(ask) and len(find):
            q, c = _matrix(ask["vector"]), _matrix(find["vector"])
            width = max(q.shape[1], c.shape[1])
            q, c = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (q, c))
            best = Best(q, np.asarray(ask["vec_id"]), c, np.asarray(find["vec_id"]), k)
            search(best)
        counts = [len(s) for s in best.scores] if best else []
        columns = [np.repeat(best.query_ids, counts), np.concatenate(best.found), np.concatenate(best.scores)] if best else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(x, pa.int64()) for x in columns], ["query_id", "vec_id", "score"])

    found = (
        dealt(ask, "i", n_ask, "j", n_find)
        .groupBy("i", "j")
        .cogroup(dealt(find, "j", n_find, "i", n_ask).groupBy("i", "j"))
        .applyInArrow(pair, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

"""Find near-duplicate documents by a chosen-path set similarity join.

A document is the set of its word shingles. Sets are kept short as signatures
of minwise tokens. Each of several independent trees branches the documents
again and again by one token of the signature, chosen at random in each node
(Christiani, Pagh and Sivertsen, 2018); similar documents tend to take the same
path. Nodes that have become small are compared exhaustively. A pair of
similarity s that needs d branchings escapes a tree with probability
1 - s ** d, and all ``TREES`` trees hardly ever: about 1 in 10 ** 8 for d = 1
and 1 in 400,000 for d = 2 at s = 0.85.

Trees give clusters whose members look similar by their signatures, with a
margin for the error of that estimate. Within clusters, links are confirmed on
the full sets. Only a spanning forest of the links is kept, never all pairs,
so a cluster of thousands of copies takes work in proportion to its size.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecheck.llm.components import connected_components
from forecheck.llm.shared import materialize, sent_whole
from forecheck.llm.tokens import mixed, space_separated

SHINGLE = 5
#: Minwise tokens in a signature.
TOKENS = 128
TREES = 10
#: Branchings after which a node that is still large counts as one cluster.
DEPTH = 5
#: Largest node that is compared exhaustively, and largest block of a cluster that is confirmed at once.
NODE = 256
#: Members that every block of a large cluster is compared with.
HUBS = 8


def shingle_sets(texts: pa.Array, splitter, n: int = SHINGLE) -> Iterator[np.ndarray]:
    """The sorted distinct hashes of each text's shingles; a text of fewer than ``n`` words is one shingle."""
    for words in splitter.words(texts):
        hashes = words.shingles(n)
        for a, b in zip(words.at[:-1].tolist(), words.at[1:].tolist()):
            if b - a >= n:
                yield np.unique(hashes[a : b - n + 1])
            elif b > a:
                whole = np.array([b - a], np.uint64)
                for h in words.hashes[a:b]:
                    whole = mixed(whole * np.uint64(3) + h)
                yield whole
            else:
                yield np.zeros(0, np.uint64)


class Signer:
    """Minwise tokens of a set under ``TOKENS`` hash functions."""

    def __init__(self) -> None:
        random = np.random.RandomState(11)
        self.factor = random.randint(0, 2**32, (TOKENS, 1), dtype=np.uint32) | np.uint32(1)
        self.shift = random.randint(0, 2**32, (TOKENS, 1), dtype=np.uint32)

    def sign(self, shingles: np.ndarray) -> np.ndarray:
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        least = np.full(TOKENS, 2**32 - 1, np.uint32)
        for i in range(0, len(short), 4096):
            np.minimum(least, (self.factor * short[i : i + 4096] + self.shift).min(axis=1), out=least)
        return least


def tree_paths(signatures: np.ndarray) -> np.ndarray:
    """For each signature the nodes it passes, tree after tree, ``DEPTH`` each.

    The token by which a node branches depends on the node alone, so all
    documents in it branch by the same one.
    """
    rows = np.arange(len(signatures))
    paths = np.zeros((len(signatures), TREES, DEPTH), np.uint64)
    for tree in range(TREES):
        node = np.full(len(signatures), mixed(np.array([tree + 1], np.uint64))[0])
        for level in range(DEPTH):
            chosen = (mixed(node + np.uint64(7)) % np.uint64(TOKENS)).astype(np.int64)
            node = mixed(node * np.uint64(31) + signatures[rows, chosen].astype(np.uint64) + np.uint64(1))
            paths[:, tree, level] = node
    return paths


def _signed(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id``, set size, a 128-bit fingerprint of the set, the signature (two bytes a token) and the tree paths."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, signer = space_separated(), Signer()
        for batch in batches:
            sizes, prints, signatures = [], [], []
            for shingles in shingle_sets(batch.column(1), splitter, shingle):
                sizes.append(len(shingles))
                prints.append(np.array([np.bitwise_xor.reduce(shingles), mixed(shingles).sum(dtype=np.uint64)]).tobytes() if len(shingles) else None)
                signatures.append(signer.sign(shingles))
            signatures = np.array(signatures, np.uint32).reshape(-1, TOKENS)
            paths = tree_paths(signatures).view(np.int64).reshape(-1)
            offsets = np.arange(len(sizes) + 1, dtype=np.int32) * (TREES * DEPTH)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(prints, pa.binary()),
                    pa.array([s.tobytes() for s in signatures.astype(np.uint16)], pa.binary()),
                    pa.ListArray.from_arrays(pa.array(offsets), pa.array(paths)),
                ],
                ["doc_id", "n_shingles", "print", "signature", "paths"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, n_shingles long, print binary, signature binary, paths array<long>")


def _links(members: list, similar: Callable[[int, list[int]], np.ndarray]) -> list[tuple[int, int]]:
    """A spanning forest of the graph in which ``similar(i, others)`` tells which others link to member ``i``."""
    left, links = list(range(len(members))), []
    while left:
        root = left.pop(0)
        queue = [root]
        while queue and left:
            i = queue.pop()
            hit = similar(i, left)
            for j in itertools.compress(left, hit):
                links.append((i, j))
                queue.append(j)
            left = list(itertools.compress(left, ~hit))
    return links


def _edges(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.int64())], ["a", "b"])


def _chosen_paths(signed: DataFrame, threshold: float) -> DataFrame:
    """Edges between documents that some tree brings together and whose signatures look similar enough."""
    trees = F.explode(F.transform(F.sequence(F.lit(0), F.lit(TREES - 1)), lambda t: F.slice("paths", t * DEPTH + 1, DEPTH))).alias("path")
    here = signed.select("doc_id", trees)
    nodes, edges = [], []
    for level in range(DEPTH):
        here = here.withColumn("node", F.col("path")[level])
        sizes = here.groupBy("node").agg(F.count("*").alias("size"), F.min("doc_id").alias("least")).filter("size > 1")
        here = materialize(here.join(sizes, "node"))
        nodes.append(here.filter(F.col("size") <= NODE).select("node", "doc_id"))
        here = here.filter(F.col("size") > NODE)
        if here.isEmpty():
            break
        here = here.drop("size", "least") if level < DEPTH - 1 else here
    else:
        edges.append(here.select(F.col("least").alias("a"), F.col("doc_id").alias("b")))
    small = nodes[0]
    for more in nodes[1:]:
        small = small.union(more)
    # the estimate's standard error is sqrt(s (1 - s) / TOKENS)
    least = TOKENS * (threshold - 4.75 * (threshold * (1 - threshold) / TOKENS) ** 0.5)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2).to_pylist()))
        found = []
        for _, group in itertools.groupby(rows, lambda r: r[0]):
            members = list(group)
            tokens = np.frombuffer(b"".join(m[2] for m in members), np.uint16).reshape(-1, TOKENS)
            pairs = _links(members, lambda i, others: (tokens[others] == tokens[i]).sum(axis=1) >= least)
            found += [(members[i][1], members[j][1]) for i, j in pairs]
            if len(found) > 10_000:
                yield _edges(found)
                found = []
        yield _edges(found)

    together = small.join(signed.select("doc_id", "signature"), "doc_id").select("node", "doc_id", "signature")
    edges.append(together.repartition("node").sortWithinPartitions("node").mapInArrow(compare, "a long, b long"))
    out = edges[0]
    for more in edges[1:]:
        out = out.union(more)
    return out.filter("a <> b").distinct()


def _confirmed(blocks: DataFrame, threshold: float, shingle: int) -> DataFrame:
    """Links between the documents of each block, by their full sets.

    ``blocks`` has ``block``, ``doc_id``, ``text`` and ``group``: documents of
    one group are linked already and not compared; null for no group.
    """
    percent = round(threshold * 10000)

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = space_separated()
        rows = (row for b in batches for row in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), b.column(2).to_pylist(), shingle_sets(b.column(3), splitter, shingle)))
        for _, group in itertools.groupby(rows, lambda r: r[0]):
            members = list(group)
            sets = [m[3] for m in members]
            sizes = np.array([len(s) for s in sets])
            groups = np.array([-1 if m[2] is None else m[2] for m in members])

            def similar(i: int, others: list[int]) -> np.ndarray:
                others = np.array(others)
                hit = (10000 * np.minimum(sizes[others], sizes[i]) >= percent * np.maximum(sizes[others], sizes[i])) & ((groups[others] != groups[i]) | (groups[i] < 0))
                for k in np.flatnonzero(hit):
                    both = len(np.intersect1d(sets[i], sets[others[k]], assume_unique=True))
                    hit[k] = 10000 * both >= percent * (sizes[i] + sizes[others[k]] - both)
                return hit

            yield _edges([(members[i][1], members[j][1]) for i, j in _links(members, similar)])

    return blocks.select("block", "doc_id", "group", "text").repartition("block").sortWithinPartitions("block").mapInArrow(confirm, "a long, b long")


def _dealt(clusters: DataFrame) -> DataFrame:
    """Deal each cluster's members to ``n_blocks`` blocks of about ``NODE`` by hash, and tell which are hubs."""
    hubs = F.array_distinct(F.array(*[F.min_by("doc_id", F.xxhash64("doc_id", F.lit(k))) for k in range(HUBS)]))
    sizes = clusters.groupBy("cluster").agg(F.ceil(F.count("*") / NODE).alias("n_blocks"), hubs.alias("hubs"))
    return clusters.join(sizes, "cluster").select(
        "cluster", "doc_id", "n_blocks", F.pmod(F.xxhash64("doc_id"), "n_blocks").alias("part"), F.array_contains("hubs", F.col("doc_id")).alias("hub")
    )


def _every(n: str) -> Column:
    return F.sequence(F.lit(0).cast("long"), F.col(n) - 1)


def _links_in_clusters(clusters: DataFrame, documents: DataFrame, threshold: float, shingle: int) -> DataFrame:
    """Confirmed links that connect what is connected in each cluster.

    A cluster that fits into a block is compared there. A larger one is cut
    into blocks, each with the same few hubs, which link most of the cluster
    to one group. Any link still missing has an end outside the largest group,
    so a second pass compares just those documents with all blocks.
    """
    dealt = materialize(_dealt(clusters))

    def confirmed(blocks: DataFrame) -> DataFrame:
        return _confirmed(documents.select("doc_id", "text").join(sent_whole(blocks), "doc_id"), threshold, shingle)

    parts = F.when(F.col("hub"), _every("n_blocks")).otherwise(F.array("part"))
    first = dealt.select("cluster", "doc_id", F.explode(parts).alias("part"))
    links = materialize(confirmed(first.select(F.xxhash64("cluster", "part").alias("block"), "doc_id", F.lit(None).cast("long").alias("group"))))
    large = dealt.filter("n_blocks > 1")
    if large.isEmpty():
        return links
    found = connected_components(links).select(F.col("node").alias("doc_id"), F.col("component").alias("group"))
    grouped = large.join(found, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    largest = grouped.groupBy("cluster", "group").count().groupBy("cluster").agg(F.max_by("group", "count").alias("main"))
    grouped = materialize(grouped.join(largest, "cluster"))
    rest = grouped.filter("group <> main")
    if rest.isEmpty():
        return links
    counts = rest.groupBy("cluster").agg(F.ceil(F.count("*") / NODE).alias("n_rest"))
    here = grouped.join(counts, "cluster").withColumn("rest_part", F.pmod(F.xxhash64("doc_id"), "n_rest"))
    placed = (
        here.select("*", F.explode(_every("n_rest")).alias("j"))
        .select("cluster", F.col("part").alias("i"), "j", "doc_id", "group")
        .union(here.filter("group <> main").select("*", F.explode(_every("n_blocks")).alias("i")).select("cluster", "i", F.col("rest_part").alias("j"), "doc_id", "group"))
        .distinct()
    )
    return links.union(confirmed(placed.select(F.xxhash64("cluster", "i", "j").alias("block"), "doc_id", "group")))


def near_duplicates(documents: DataFrame, threshold: float = 0.8, shingle: int = SHINGLE) -> DataFrame:
    """Classes of documents that are linked by near-equal texts, directly or through others.

    Words are runs of other characters than ASCII white space, A-Z in lower
    case. Two documents are linked if the Jaccard similarity of their shingle
    sets is at least ``threshold``. Returns ``doc_id``, ``n_shingles`` (size of
    the set), ``component_id`` (the smallest id of the class) and ``kept``
    (whether the row has that id), one row per document.

    Null texts and texts without words are linked with nothing. Rows that
    share an id count as one document. Rows without an id only take part as
    exact copies; without a copy that has one, they have no class and are
    kept. Other columns are ignored.
    """
    signed = materialize(_signed(documents, shingle))
    copies = sent_whole(signed.filter("print is not null").groupBy("print").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    signed = signed.join(copies, "print", "left").withColumn("least", F.coalesce("least", "doc_id"))
    pairs = _chosen_paths(signed.filter("print is not null and doc_id = least"), threshold)
    near = connected_components(pairs)
    clusters = near.select(F.col("component").alias("cluster"), F.col("node").alias("doc_id"))
    clusters = clusters.union(clusters.select("cluster", F.col("cluster").alias("doc_id")).distinct())
    links = _links_in_clusters(clusters, documents.select(F.col("doc_id").cast("long"), "text"), threshold, shingle)
    classes = connected_components(links)
    return signed.join(classes, F.col("least") == F.col("node"), "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("component", "least").alias("component_id"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "least"), F.coalesce("component", "least").isNull()).alias("kept"),
    )


def drop_near_duplicates(documents: DataFrame, threshold: float = 0.8, shingle: int = SHINGLE) -> DataFrame:
    """The documents of which :func:`near_duplicates` keeps one for each class; of rows that share an id one stays."""
    classes = materialize(near_duplicates(documents, threshold, shingle))
    kept = documents.join(sent_whole(classes.filter("not kept").select("doc_id").distinct(), 1_000_000), "doc_id", "left_anti").select(documents.columns)
    repeated = classes.filter("kept and doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, "doc_id", "left_anti").unionByName(kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"])).select(documents.columns)

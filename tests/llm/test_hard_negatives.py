"""Hard negatives against brute force. All vectors are made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from forecheck.llm import hard_negatives as hn

COLUMNS = "vec_id long, label int, vector array<double>, i int, positives string"


def brute(anchors, rows, positives, negatives, least, most):
    out = set()
    for a, label, x in anchors:
        score = {i: int(np.dot(x, y)) for i, _, y in rows}
        labels = {i: other for i, other, _ in rows}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if labels[i] == label and i != a][:positives]:
            fits = [i for i in order if labels[i] != label and least * score[p] <= 100 * score[i] <= most * score[p]]
            out |= {(a, p, k, i, score[p], score[i]) for k, i in enumerate(fits[:negatives], 1)}
    return out


@pytest.mark.parametrize("block", [13, 8192])
def test_equals_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "CANDIDATE_BLOCK", block)
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", block)
    monkeypatch.setattr(hn, "FIRST_READ", 2)
    r = np.random.default_rng(5)
    rows = [(i, int(r.integers(0, 3)), [float(v) for v in r.integers(-9, 10, 6)]) for i in range(90)]
    rows += [(i, i % 2, [5.0, 5.0, 5.0, 0.0, 0.0, 0.0]) for i in range(90, 120)]  # many ties
    rows += [(120, 1, [0.0] * 6), (121, 0, [-3.0] * 6)]
    odd = [(None, 1, [1.0] * 6), (200, None, [1.0] * 6), (201, 1, None), (202, 1, [1.0, None]), (203, 1, [float("nan")]), (204, 1, [float("inf")]), rows[3]]
    table = spark.createDataFrame([(*x, 1, "clash") for x in rows + odd], COLUMNS)
    got = hn.hard_negatives(table.filter("vec_id % 4 = 0"), table).collect()
    assert len(got) == len(set(got))
    assert set(map(tuple, got)) == brute([x for x in rows if x[0] % 4 == 0], rows, 5, 3, 50, 95)


def test_shorter_vectors_and_no_rows(spark):
    rows = [(1, 1, [4.0, 4.0]), (2, 1, [5.0]), (3, 0, [4.0]), (4, 0, [])]
    table = spark.createDataFrame([(*x, 0, "") for x in rows], COLUMNS)
    assert [tuple(x) for x in hn.hard_negatives(table.filter("vec_id = 1"), table).collect()] == [(1, 2, 1, 3, 20, 16)]
    assert hn.hard_negatives(table.limit(0), table).count() == 0
    assert hn.hard_negatives(table, table.limit(0)).count() == 0


def test_lists_are_left_when_the_threshold_falls():
    r = np.random.default_rng(1)
    vectors = r.integers(-5, 6, (5000, 4)).astype(float)
    vectors[:20] *= 50  # far better than the others
    scored = []

    class Counted(np.ndarray):
        def __getitem__(self, key):
            scored.append(len(key))
            return np.asarray(super().__getitem__(key))

    lists = hn.SortedLists(vectors, np.arange(5000))
    lists.vectors = vectors.view(Counted)
    anchors = np.array([[3.0, -2.0, 1.0, 4.0], [1.0, 0.0, -2.0, 1.0]])
    found = lists.best(anchors, [np.array([[-np.inf, np.inf]])] * 2, 3, [np.zeros(5000, bool)] * 2)
    for anchor, [(ids, _)] in zip(anchors, found):
        assert ids.tolist() == np.lexsort((np.arange(5000), -(vectors @ anchor)))[:3].tolist()
    assert sum(scored) < 1000

"""Repairs against a shortest-path search. All turns are made up for these tests."""

from __future__ import annotations

import heapq
import random

import pytest

from forecheck.llm.conversation_repair import repair_conversations

COLUMNS = "conv_id long, turn long, role string, text string, segment string, place int"
FOLLOWS = {"": "us", "s": "u", "a": "u", "u": "a"}


def brute(turns):
    """Faults, cost, edits and repaired turns of one conversation in order."""
    seen, faults = set(), []
    for role, text in turns:
        fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else "" if text.strip()[-1] in ".!?" else "truncated"
        seen.add((role, text))
        faults.append(fault)
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, edits, i, last, out = heapq.heappop(heap)
        if i == len(turns) and last in ("", "a"):
            return faults, cost, edits, list(out)
        if (i, last) in done:
            continue
        done.add((i, last))
        for role in ("user", "assistant"):
            if role[0] in FOLLOWS[last]:
                heapq.heappush(heap, (cost + 3, edits + "I", i, role[0], (*out, (role, ""))))
                if i < len(turns) and faults[i] in ("", "truncated"):
                    heapq.heappush(heap, (cost + (6 if faults[i] else 3), edits + "R", i + 1, role[0], (*out, (role, turns[i][1]))))
        if i < len(turns):
            heapq.heappush(heap, (cost + 4, edits + "D", i + 1, last, out))
            if faults[i] in ("", "truncated") and turns[i][0][:1] in tuple(FOLLOWS[last]):
                heapq.heappush(heap, (cost + (3 if faults[i] else 0), edits + "K", i + 1, turns[i][0][0], (*out, turns[i])))


@pytest.fixture(scope="module")
def conversations():
    r = random.Random(2)
    texts = ["Yes.", "No!", "Why", "", " \n", "Really?  ", "Go on", *[f"Point {i}." for i in range(400)]]
    weights = [3, 3, 3, 2, 1, 3, 3] + [1] * 400
    roles = ["user", "assistant", "user", "assistant", "system", "tool", ""]
    sizes = [r.randint(1, 9) for _ in range(60)] + [900]
    return {c: [(r.choice(roles), r.choices(texts, weights)[0]) for _ in range(n)] for c, n in enumerate(sizes)}


def test_equals_a_shortest_path_search(spark, conversations):
    rows = [(c, 2 * t, role, text, "clash", 1) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    repair = repair_conversations(spark.createDataFrame(rows, COLUMNS))
    report = {r.conv_id: r for r in repair.report.collect()}
    repaired = {}
    for t in sorted(repair.turns.collect(), key=lambda t: (t.conv_id, t.segment, t.number)):
        repaired.setdefault(t.conv_id, []).append((t.role, t.text))
    assert set(report) == set(conversations)
    for c, turns in conversations.items():
        faults, cost, edits, out = brute(turns)
        r = report[c]
        assert (r.blank, r.duplicate, r.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(turns, turns[1:]))
        assert r.gaps == len(turns) - 1
        assert (r.cost, r.audit, repaired.get(c, [])) == (cost, edits, out)


def test_nulls_repeats_and_no_rows(spark):
    rows = [(None, None, None, None), (None, 1, "user", "Hi."), (None, 1, "user", "Hi."), (7, 3, "assistant", "So."), (7, None, "user", "And?")]
    repair = repair_conversations(spark.createDataFrame([(*r, "", 0) for r in rows], COLUMNS))
    assert {r.conv_id: (r.gaps, r.blank, r.duplicate, r.audit) for r in repair.report.collect()} == {None: (0, 1, 1, "DKDI"), 7: (0, 0, 0, "KK")}
    assert repair_conversations(spark.createDataFrame([], COLUMNS)).report.count() == 0

"""Repair the structure of conversations with as few changes as possible.

A conversation is sound if, after at most one system turn, user and assistant
take turns and the assistant has the last word, and if no turn is blank,
repeated or cut off. The cheapest edits that make one sound are found by
depth-first branch and bound: an explicit stack of begun repairs, a lower bound
on what the rest of each will cost, the best complete repair so far, and for
every point a note of the best way there.

A long conversation is cut into segments of consecutive turns. Each segment is
searched on its own, for every role before it and at its end, and the same
search then chooses one way through all segments.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecheck.llm.shared import materialize

#: What edits cost. A truncated turn that stays costs TRUNCATED more.
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: A segment has at most 2 ** SEGMENT_BITS turns.
SEGMENT_BITS = 8

#: What was said last: nothing yet, or the initial of a role.
POINTS = "-sua"
NEXT = {"-": "u", "s": "u", "a": "u", "u": "a"}
ROLES = {"u": "user", "a": "assistant"}
SPACES = " \t\n\u000b\f\r"

#: An edit or several: segments or turns done after it, what was said last, cost, initials of the edits.
Edge = tuple[int, str, int, str]


def cheapest(n: int, edges: Callable[[int, str], list[Edge]], start: str, ends: str) -> tuple[int, str, list[str]] | None:
    """The cheapest way from ``start`` over ``n`` steps to one of ``ends``: cost,
    edits and what was said last after each edge. Equal costs go to the edits that sort first."""
    rest = [dict.fromkeys(POINTS, float("inf")) for _ in range(n + 1)]
    rest[n].update(dict.fromkeys(ends, 0))
    for i in range(n, -1, -1):
        for _ in range(3):  # at most two insertions in a row are of use
            for point in POINTS:
                rest[i][point] = min([rest[i][point], *(cost + rest[j][to] for j, to, cost, _ in edges(i, point))])
    best = None
    reached: dict[tuple[int, str], tuple[int, str]] = {}
    stack = [(0, start, 0, "", None)]
    while stack:
        i, point, cost, edits, way = stack.pop()
        least = cost + rest[i][point]
        if least == float("inf") or (best and (least, edits) > (best[0], best[1][: len(edits)])):
            continue
        if (i, point) in reached and reached[i, point] <= (cost, edits):
            continue
        reached[i, point] = cost, edits
        if i == n and point in ends and (best is None or (cost, edits) < best[:2]):
            best = cost, edits, way
        onward = [(j, to, cost + more, edits + letters, (way, to)) for j, to, more, letters in edges(i, point)]
        stack += sorted(onward, key=lambda e: (e[2] + rest[e[0]][e[1]], e[3]), reverse=True)
    if best is None:
        return None
    trail, way = [], best[2]
    while way:
        way, point = way
        trail.append(point)
    return best[0], best[1], trail[::-1]


def turn_edits(kinds: str) -> Callable[[int, str], list[Edge]]:
    """What can be done at each of some turns. A turn is given by its role's
    initial (``o`` for others), in capitals if it is truncated, or by ``x`` if it must go."""

    def edges(i: int, point: str) -> list[Edge]:
        to = NEXT[point]
        found = [(i, to, INSERT, "I")]
        if i < len(kinds):
            role, more = kinds[i].lower(), TRUNCATED if kinds[i].isupper() else 0
            found.append((i + 1, point, DELETE, "D"))
            if role == to or (role == "s" and point == "-"):
                found.append((i + 1, role, more, "K"))
            if role != "x":
                found.append((i + 1, to, REROLE + more, "R"))
        return found

    return edges


@lru_cache(maxsize=10_000)
def segment_ways(kinds: str) -> list[tuple[str, str, int, str]]:
    """The cheapest edits of a segment, for what was said last before it and at its end."""
    found = ((a, b, cheapest(len(kinds), turn_edits(kinds), a, b)) for a in POINTS for b in POINTS)
    return [(a, b, way[0], way[1]) for a, b, way in found if way]


def repaired_turns(kinds: str, point: str, edits: str) -> list[tuple[int | None, str | None]]:
    """The turns that ``edits`` leave, each with its place in the segment, null
    if it is inserted, and its new role, null if that stays."""
    out, i = [], 0
    for edit in edits:
        if edit in "IR":
            point = NEXT[point]
            out.append((None if edit == "I" else i, ROLES[point]))
        elif edit == "K":
            point = kinds[i].lower()
            out.append((i, None))
        i += edit != "I"
    return out


WAY = pa.struct([("start", pa.string()), ("end", pa.string()), ("cost", pa.int64()), ("edits", pa.string())])


def _with_ways(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ways = [[dict(zip(("start", "end", "cost", "edits"), w)) for w in segment_ways(k)] for k in batch.column("kinds").to_pylist()]
        yield batch.append_column("ways", pa.array(ways, pa.list_(WAY)))


def _chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds each conversation's cost, and the edits and start of every segment."""
    for batch in batches:
        costs, parts = [], []
        for segments in batch.column("segments").to_pylist():
            tables = [{(w["start"], w["end"]): w for w in s["ways"]} for s in segments]

            def edges(i: int, point: str) -> list[Edge]:
                return [(i + 1, b, w["cost"], w["edits"]) for (a, b), w in tables[i].items() if a == point] if i < len(tables) else []

            cost, _, trail = cheapest(len(tables), edges, "-", "-a")
            costs.append(cost)
            parts.append([{"segment": s["segment"], "start": a, "edits": t[a, b]["edits"]} for s, t, a, b in zip(segments, tables, ["-", *trail], trail)])
        part = pa.struct([("segment", pa.int64()), ("start", pa.string()), ("edits", pa.string())])
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv_id"), pa.array(costs, pa.int64()), pa.array(parts, pa.list_(part))], ["conv_id", "cost", "parts"]
        )


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The turns of repaired segments: ``place`` of the original turn and new role, in order."""
    for batch in batches:
        rows, turns = [], []
        for i, (kinds, start, edits, places) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("kinds", "start", "edits", "places")))):
            for n, (own, role) in enumerate(repaired_turns(kinds, start, edits)):
                rows.append(i)
                turns.append((n, None if own is None else places[own], role))
        number, place, role = zip(*turns) if turns else ((), (), ())
        kept = batch.select(["conv_id", "segment"]).take(pa.array(rows, pa.int64()))
        columns = [*kept.columns, pa.array(number, pa.int32()), pa.array(place, pa.int64()), pa.array(role, pa.string())]
        yield pa.RecordBatch.from_arrays(columns, ["conv_id", "segment", "number", "place", "new_role"])


class Repair(NamedTuple):
    """``report``: faults and edits of each conversation. ``turns``: the repaired
    conversations, ordered by ``segment`` and ``number``."""

    report: DataFrame
    turns: DataFrame


def _same(a: DataFrame, b: DataFrame) -> Column:
    return a["conv_id"].eqNullSafe(b["conv_id"])


def repair_conversations(conversations: DataFrame) -> Repair:
    """Find the faults of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) and repair them.

    Turns are taken by ``turn``, those without one first, and equal ones by role
    and text. A turn is blank if it has only white space; else duplicate
    if the conversation has had its role and text before; else truncated if it doesn't end in
    ``.``, ``!`` or ``?``. Blank and duplicate turns are deleted. A null role or text is as an empty one;
    rows without ``conv_id`` are one conversation. Other columns are ignored.

    ``report`` has a row for each conversation: ``conv_id``, ``gaps`` (numbers missing between the first and
    last turn), ``blank``, ``duplicate``, ``truncated``, ``illegal`` (neighbouring turns whose roles don't follow
    each other), ``cost`` and ``audit``, the initials of the edits in order: Keep, Rerole, Delete, Insert.
    ``turns`` has ``conv_id``, ``segment``, ``number``, ``role`` and ``text``; inserted turns have an empty text.

    A conversation's audit is a single value. Otherwise no task holds more than a segment of one.
    """
    spark = conversations.sparkSession
    said = [F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]
    rows = conversations.select("conv_id", "turn", *said).withColumns({"_text": F.sha2("text", 256), "_row": F.monotonically_increasing_id()})
    # a range of rows a task, so that a long conversation spreads over several; many equal rows, too
    order = ["conv_id", "turn", "role", "_text", "_row"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.repartitionByRange(parts, *order).sortWithinPartitions("conv_id", "turn", "role", "text", "_row")
    rows = materialize(rows.withColumn("place", F.monotonically_increasing_id()).drop("_row"))

    ending = F.right(F.expr(f"trim(TRAILING '{SPACES}' FROM text)"), F.lit(1))
    initial = F.substring("role", 1, 1)
    facts = rows.select("conv_id", "turn", "place", F.when(initial.isin("s", "u", "a"), initial).otherwise("o").alias("initial"), "role", "_text", ending.alias("ending"))
    first = facts.groupBy("conv_id", "role", "_text").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("first"))
    fault = F.when(F.col("ending") == "", "blank").when(F.col("first").isNull(), "duplicate").when(~F.col("ending").isin(".", "!", "?"), "truncated")
    facts = facts.join(first, "place", "left").select("conv_id", "turn", "place", "initial", fault.alias("fault"))

    kind = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper("initial")).otherwise(F.col("initial"))
    turns = F.sort_array(F.collect_list(F.struct("place", kind.alias("kind"), "initial")))
    segments = facts.groupBy("conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment")).agg(turns.alias("turns"))
    joined = [F.array_join(f"turns.{c}", "").alias(name) for c, name in (("kind", "kinds"), ("initial", "initials"))]
    segments = segments.select("conv_id", "segment", F.col("turns.place").alias("places"), *joined)
    conv = conversations.schema["conv_id"].dataType.simpleString()
    way = "array<struct<start: string, end: string, cost: bigint, edits: string>>"
    segments = materialize(segments.mapInArrow(_with_ways, f"conv_id {conv}, segment long, places array<long>, kinds string, initials string, ways {way}"))

    whole = segments.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("segment", "ways"))).alias("segments"))
    chosen = materialize(whole.mapInArrow(_chosen, f"conv_id {conv}, cost long, parts array<struct<segment: bigint, start: string, edits: string>>"))

    initials = segments.groupBy("conv_id").agg(F.array_join(F.sort_array(F.collect_list(F.struct("segment", "initials")))["initials"], "").alias("all"))
    illegal = F.length("all") - 1 - F.regexp_count("all", F.lit("s(?=u)|u(?=a)|a(?=u)"))
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0))
    counts = facts.groupBy("conv_id").agg(gaps.cast("long").alias("gaps"), *[F.count_if(F.col("fault") == f).alias(f) for f in ("blank", "duplicate", "truncated")])
    report = counts.join(initials, _same(counts, initials)).join(chosen, _same(counts, chosen)).select(
        counts["*"], illegal.cast("long").alias("illegal"), "cost", F.array_join("parts.edits", "").alias("audit")
    )

    parts = chosen.select("conv_id", F.explode("parts").alias("p")).select("conv_id", "p.*")
    edited = segments.join(parts, _same(segments, parts) & (segments["segment"] == parts["segment"]))
    edited = edited.select(segments["conv_id"], segments["segment"], "kinds", "start", "edits", "places")
    placed = edited.mapInArrow(_placed, f"conv_id {conv}, segment long, number int, place long, new_role string")
    repaired = placed.join(rows.select("place", "role", "text"), "place", "left")
    return Repair(report, repaired.select("conv_id", "segment", "number", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text")))

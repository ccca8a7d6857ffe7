"""Turn a dialogue of several parties into one training example per speaker.

For every participant the dialogue is rendered with that speaker as the
assistant and everybody else as a named user. The loss mask covers only what
the chosen speaker says, so a model learns each part in turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Speakers whose turns set the scene for everybody; nobody is trained to write them.
NARRATORS = ("system",)
#: Turn numbers per rendered part. Longer dialogues continue in further parts, so that no row grows without bound.
PART_TURNS = 256
#: Marks around the head and at the end of each turn.
OPEN, CLOSE = "<|", "|>"


def _escaped(text: Column) -> Column:
    """Marks inside a text are broken up, so that only real turns open with one."""
    return F.replace(text, F.lit(OPEN), F.lit("<​|"))


def speaker_views(turns: DataFrame, part_turns: int = PART_TURNS, narrators: tuple[str, ...] = NARRATORS) -> DataFrame:
    """One row per dialogue, part and speaker.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.
    Returns ``conv_id``, ``part`` (turn number divided by ``part_turns``),
    ``speaker``, ``messages`` (array of ``role``, ``name``, ``content`` and
    ``train``), ``rendered`` (the messages as one text) and ``mask`` (array of
    ``start`` and ``end`` in characters of ``rendered``, end exclusive: what
    the loss covers, which is the speaker's words and the end mark).

    Turns sort by number, then speaker, then text; null numbers come first,
    in part 0. Exactly repeated turns count once. A null speaker is named
    ``unknown``; a null text is empty. A part in which only narrators speak has
    no row. Null ids form one dialogue. Other columns are ignored.
    """
    clean = turns.select(
        "conv_id",
        F.coalesce(F.floor(F.col("turn") / part_turns), F.lit(0)).cast("long").alias("part"),
        F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("who"), F.coalesce("text", F.lit("")).alias("content")).alias("said"),
    )
    parts = clean.groupBy("conv_id", "part").agg(F.array_sort(F.collect_set("said")).alias("said"))
    speakers = F.array_except(F.array_distinct(F.col("said.who")), F.array(*[F.lit(n) for n in narrators]).cast("array<string>"))
    views = parts.select("conv_id", "part", "said", F.explode(speakers).alias("speaker"))

    def message(turn: Column) -> Column:
        own = turn["who"] == F.col("speaker")
        scene = turn["who"].isin(*narrators) if narrators else F.lit(False)
        return F.struct(
            F.when(own, "assistant").when(scene, "system").otherwise("user").alias("role"),
            F.when(~own & ~scene, turn["who"]).alias("name"),
            turn["content"].alias("content"),
            own.alias("train"),
        )

    def head(m: Column) -> Column:
        name = F.coalesce(F.concat(F.lit(" name="), _escaped(m["name"])), F.lit(""))
        return F.concat(F.lit(OPEN), m["role"], name, F.lit(CLOSE + "\n"))

    def body(m: Column) -> Column:
        return F.concat(_escaped(m["content"]), F.lit(f"{OPEN}end{CLOSE}"))

    pieces = F.transform("messages", lambda m: F.struct(head(m).alias("head"), body(m).alias("body"), m["train"].alias("train")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, piece: Column) -> Column:
        begin = state["at"] + F.length(piece["head"])
        end = begin + F.length(piece["body"])
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(piece["train"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return (
        views.withColumn("messages", F.transform("said", message))
        .withColumn("pieces", pieces)
        .select(
            "conv_id",
            "part",
            "speaker",
            "messages",
            F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "\n").alias("rendered"),
            F.aggregate("pieces", start, step, lambda s: s["spans"]).alias("mask"),
        )
    )

"""Find and mask personal data: e-mail and IP addresses, card and phone numbers.

Plain patterns with fixed checks find most of it. They miss a value that
touches another one (a phone number followed by a card number reads as one
long number) and addresses written around filters (``name [at] host``). For
these, tighter patterns propose candidates, and three weak labelers vote on
each: a regular expression checks its form, a gazetteer knows issuers, country
codes, address ranges and domain endings, and the context says whether it
stands free or follows a telling word. Expectation-maximisation estimates how
reliable each labeler is without any labelled data (Dawid and Skene, 1979).
Its soft labels train a logistic classifier of spans, which has the last word.

All work on texts is done by built-in column functions. The driver sees only
counts per combination of kind, votes and form, a few dozen rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecheck.llm.shared import materialize

KINDS = ("email", "ip", "card", "phone")

# A match may start where a run of its characters starts or where the last match ended (\G).
# Possessive quantifiers keep very long runs linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"(?:\G|(?<![0-9]))[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATES = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+ ?[\[(](?:at|AT)[\])] ?[A-Za-z0-9-]{1,63}(?:\.| ?[\[(](?:dot|DOT)[\])] ?)[A-Za-z]{2,12}",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?![0-9])(?!\.[0-9])",
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
    "phone": r"\+[0-9]{1,3}[\x20.-]?(?:\([0-9]{2,4}\)[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}|[0-9]{2,4}([\x20.-])[0-9]{2,4}\1[0-9]{2,4}|[0-9]{8,12})(?![0-9])",
}
# Numbers up to 255, with leading zeros.
OCTET = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
# Gazetteer: common domain endings, address ranges in public use, card issuers, country calling codes.
KNOWN = {
    "email": r"(?i)(?:com|org|net|edu|gov|io|info|de|fr|es|uk|eu|it|nl|ch|at|us)$",
    "ip": r"^(?!0|10\.|127\.|22[4-9]\.|2[3-5][0-9]\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|36|6011|65|35)",
    "phone": r"^\+(?:1|7|20|27|3[0-469]|4[0134-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
}
#: Words before a value that tell what it is.
CUES = r"(?i)(?:mail|contact|write to|phone|tel|call|mobile|fax|card|visa|credit|account|address|host|server|ip)\W{0,3}$"

SPAN = "struct<kind:string,start:int,end:int>"


def _matches(text: Column, pattern: str) -> Column:
    """Matches of ``pattern`` from left to right, with character positions and the text next to them."""
    pieces = F.split(text, pattern, -1)
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    rows = F.zip_with(
        F.zip_with(pieces, found, lambda p, m: F.struct(F.length(p).alias("skip"), F.right(p, F.lit(16)).alias("before"), m.alias("match"))),
        F.slice(pieces, 2, F.size(pieces)),
        lambda x, after: F.struct(x["skip"].alias("skip"), x["before"].alias("before"), x["match"].alias("match"), F.left(after, F.lit(1)).alias("after")),
    )
    rows = F.filter(rows, lambda x: x["match"].isNotNull())

    def step(at: Column, x: Column) -> tuple[Column, Column]:
        start = at + x["skip"]
        end = start + F.length(x["match"])
        return end, F.array(F.struct(start.alias("start"), end.alias("end"), x["match"].alias("match"), x["before"].alias("before"), x["after"].alias("after")))

    return _scanned(rows, "struct<start:int,end:int,match:string,before:string,after:string>", step)


#: Items of an array that are gone through together.
SLICE = 512


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _scanned(items: Column, kind: str, step: Callable[[Column, Column], tuple[Column, Column]]) -> Column:
    """What ``step`` gives for each item in order, joined to one array of ``kind``.

    ``step`` takes the position so far and the item, and returns the next
    position and an array. Adding to an array copies it, so items are gone
    through in slices, whose results are joined at the end of each slice.
    """
    empty = F.array().cast(f"array<{kind}>")

    def add(state: Column, x: Column) -> Column:
        at, out = step(state["at"], x)
        return F.struct(at.alias("at"), F.concat(state["out"], out).alias("out"))

    def add_slice(state: Column, part: Column) -> Column:
        done = F.aggregate(part, F.struct(state["at"].alias("at"), empty.alias("out")), add)
        return _named(done, lambda d: F.struct(d["at"].alias("at"), F.concat(state["out"], d["out"]).alias("out")))

    def slices(x: Column) -> Column:
        starts = F.when(F.size(x) > 0, F.sequence(F.lit(1), F.size(x), F.lit(SLICE))).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.slice(x, i, SLICE))

    return F.aggregate(_named(items, slices), F.struct(F.lit(0).alias("at"), empty.alias("out")), add_slice, lambda s: s["out"])


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _luhn(match: Column) -> Column:
    """The checksum of card numbers: from the right, every second digit is doubled and its digits are added."""
    digits = F.filter(F.split(F.reverse(_digits(match)), ""), lambda d: d != "")
    values = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda a, b: a + b) % 10 == 0


def _valid(kind: str, match: Column) -> Column:
    n = F.length(_digits(match))
    if kind == "ip":
        return match.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$")
    if kind == "card":
        return F.when(n.between(12, 19), _luhn(match)).otherwise(False)
    if kind == "phone":
        return n.between(9, 15)
    return F.lit(True)


def _worth_a_look(kind: str, text: Column, loose: bool) -> Column:
    """A cheap test that texts without such data fail."""
    if kind == "email":
        return text.rlike(r"(?i)[\[(]at[\])]") if loose else F.contains(text, F.lit("@"))
    if kind == "phone":
        return text.rlike(r"\+[0-9]")
    return text.rlike(r"[0-9]\.[0-9]" if kind == "ip" else r"[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9][\x20-]?[0-9]")


def base_spans(text: Column) -> Column:
    """Array of ``kind``, ``start``, ``end`` (characters, end exclusive): per kind, the matches of its pattern that pass its check."""
    found = []
    for kind in KINDS:
        hits = F.filter(_matches(text, PATTERNS[kind]), lambda x: _valid(kind, x["match"]))
        spans = F.transform(hits, lambda x: F.struct(F.lit(kind).alias("kind"), x["start"].alias("start"), x["end"].alias("end")))
        found.append(F.when(_worth_a_look(kind, text, False), spans).otherwise(F.array().cast(f"array<{SPAN}>")))
    return F.concat(*found)


def candidate_spans(text: Column) -> Column:
    """Array of candidates with the votes of the three labelers: ``form``, ``known`` and ``free``, and ``cue``, whether a telling word precedes."""
    kind_type = "array<struct<kind:string,start:int,end:int,form:int,known:int,free:int,cue:int>>"
    found = []
    for kind in KINDS:
        spans = F.transform(
            _matches(text, CANDIDATES[kind]),
            lambda x: F.struct(
                F.lit(kind).alias("kind"),
                x["start"].alias("start"),
                x["end"].alias("end"),
                _valid(kind, x["match"]).cast("int").alias("form"),
                x["match"].rlike(KNOWN[kind]).cast("int").alias("known"),
                (~x["before"].rlike(r"[\p{L}0-9]$") & ~x["after"].rlike(r"^[\p{L}0-9]")).cast("int").alias("free"),
                x["before"].rlike(CUES).cast("int").alias("cue"),
            ),
        )
        found.append(F.when(_worth_a_look(kind, text, True), spans).otherwise(F.array().cast(kind_type)))
    return F.concat(*found)


@dataclass(frozen=True)
class SpanClassifier:
    """Weights of the final classifier and the labelers' estimated reliabilities
    (share of true and of false candidates that each votes for)."""

    kinds: dict[str, float]
    votes: dict[str, float]
    reliability: dict[str, tuple[float, float]]
    threshold: float = 0.9

    def accepts(self, span: Column) -> Column:
        score = F.lit(0.0)
        for kind, w in self.kinds.items():
            score = score + F.when(span["kind"] == kind, w).otherwise(0.0)
        for vote, w in self.votes.items():
            score = score + span[vote] * w
        # what fails the check of its kind isn't such a value, whatever speaks for it
        return (span["form"] == 1) & (score > math.log(self.threshold / (1 - self.threshold)))


VOTES = ("form", "known", "free")
FEATURES = (*VOTES, "cue")


def fit_classifier(candidates: DataFrame, rounds: int = 50, threshold: float = 0.9) -> SpanClassifier:
    """Estimate the labelers' reliabilities and train the span classifier.

    ``candidates`` has a column ``maybe`` as :func:`candidate_spans` gives it.
    Both fits run on counts per kind and votes. Pseudo-counts stand for the
    belief that labelers are right nine times in ten; they decide when there
    are few or no candidates.
    """
    counted = candidates.select(F.explode("maybe").alias("c")).groupBy("c.kind", *[f"c.{f}" for f in FEATURES]).count()
    rows = sorted(tuple(r) for r in counted.collect())  # at most 4 kinds x 16 combinations
    rate = {v: [0.9, 0.1] for v in VOTES}
    prior = dict.fromkeys(KINDS, 0.5)
    soft = [0.5] * len(rows)
    for _ in range(rounds):
        for i, (kind, *votes, _n) in enumerate(rows):
            yes, no = prior[kind], 1 - prior[kind]
            for v, vote in zip(VOTES, votes):
                yes *= rate[v][0] if vote else 1 - rate[v][0]
                no *= rate[v][1] if vote else 1 - rate[v][1]
            soft[i] = yes / (yes + no)
        for kind in KINDS:
            own = [(p, r[-1]) for p, r in zip(soft, rows) if r[0] == kind]
            prior[kind] = (10 + sum(p * n for p, n in own)) / (20 + sum(n for _, n in own))
        for j, v in enumerate(VOTES, 1):
            for y in (0, 1):
                mass = [(r[-1] * (p if y == 0 else 1 - p), r[j]) for p, r in zip(soft, rows)]
                believed = 90 if y == 0 else 10
                rate[v][y] = (believed + sum(m for m, vote in mass if vote)) / (100 + sum(m for m, _ in mass))
    weights = dict.fromkeys((*KINDS, *FEATURES), 0.0)
    total = sum(r[-1] for r in rows) or 1
    for _ in range(2000):
        slope = {k: 0.001 * w for k, w in weights.items()}
        for p, (kind, *values, n) in zip(soft, rows):
            on = [kind, *[f for f, x in zip(FEATURES, values) if x]]
            miss = 1 / (1 + math.exp(-sum(weights[k] for k in on))) - p
            for k in on:
                slope[k] += miss * n / total
        weights = {k: w - 2.0 * slope[k] for k, w in weights.items()}
    return SpanClassifier({k: weights[k] for k in KINDS}, {f: weights[f] for f in FEATURES}, {v: tuple(r) for v, r in rate.items()}, threshold)


def _in_order(spans: Column) -> Column:
    """By start, then by kind as listed, then by end; each span once."""
    kinds = F.array(*[F.lit(k) for k in KINDS])
    keyed = F.transform(
        spans,
        lambda s: F.struct(s["start"].alias("start"), F.array_position(kinds, s["kind"]).alias("place"), s["end"].alias("end"), s["kind"].alias("kind")),
    )
    return _named(F.sort_array(keyed), lambda s: F.filter(s, lambda x, i: (i == 0) | (x != F.get(s, i - 1))))


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _all_spans(base: Column, maybe: Column, classifier: SpanClassifier) -> Column:
    more = F.transform(F.filter(maybe, classifier.accepts), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return _in_order(F.concat(base, more))


def find_personal_data(documents: DataFrame) -> DataFrame:
    """Personal data in the ``text`` of every document.

    Returns ``doc_id``, ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``
    (spans of the plain patterns), ``base_sha256`` (digest of those spans),
    ``spans`` (all spans as ``kind:start:end``, comma-joined, in order of
    start) and ``n_spans``. Null and empty texts have none. Repeated rows keep a
    row each; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    found = materialize(documents.select("doc_id", base_spans(text).alias("base"), candidate_spans(text).alias("maybe")))
    every = _all_spans(F.col("base"), F.col("maybe"), fit_classifier(found))
    counts = [F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select(
        "doc_id", *counts, F.sha2(_listed(_in_order(F.col("base"))), 256).alias("base_sha256"), _listed(every).alias("spans"), F.size(every).alias("n_spans")
    )


def mask_personal_data(documents: DataFrame) -> DataFrame:
    """The documents with every span of personal data replaced by its kind, as
    ``<email>``. Overlapping spans become one, named for the first. Rows, order
    of columns and null texts stay; ``n_chars``, if there, is counted anew."""
    text = F.coalesce("text", F.lit(""))
    classifier = fit_classifier(documents.select(candidate_spans(text).alias("maybe")))

    def step(at: Column, s: Column) -> tuple[Column, Column]:
        pieces = F.array(F.substring(text, at + 1, s["start"] - at), F.concat(F.lit("<"), s["kind"], F.lit(">")))
        return F.greatest(at, s["end"]), F.when(s["start"] >= at, pieces).otherwise(F.array().cast("array<string>"))

    spans = _all_spans(base_spans(text), candidate_spans(text), classifier)
    masked = _named(
        spans,
        lambda found: F.concat(F.array_join(_scanned(found, "string", step), ""), F.substring(text, F.coalesce(F.array_max(F.transform(found, lambda s: s["end"])), F.lit(0)) + 1, F.length(text))),
    )
    risky = F.contains(text, F.lit("@")) | text.rlike(r"[0-9]|(?i)[\[(]at[\])]")
    columns = {"text": F.when(risky, masked).otherwise(F.col("text"))}
    out = documents.withColumns(columns)
    return out.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)) if "n_chars" in documents.columns else out

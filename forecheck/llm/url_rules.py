"""Judge URLs by a list of rules for hosts and path prefixes.

A rule such as ``block example.com/en/`` fits the host, all its subdomains and
every path that starts with the rule's. Each URL is turned into the canonical
forms that a fitting rule could have: every suffix of its host with as many
labels as some rule's host, with every path prefix as long as some rule's path. A blocked Bloom filter over the rules
(Putze, Sanders and Singler, 2007) passes the forms that may be listed, and a
hash join with the rules themselves removes its false positives.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecheck.llm.shared import sent_whole

#: Each key sets up to so many bits of one 64-bit block of the filter.
BITS = 4
#: Rules per block of the filter, about: one in some 200 unlisted keys passes.
LOAD = 5
#: Blocks of the largest filter (8 MB). With more rules than suit it, more unlisted keys pass on to the join.
MOST_BLOCKS = 1 << 20


def url_host(url: Column) -> Column:
    """From the first ``://`` to the next ``/``, ``?``, ``#`` or the end, A-Z in lower case; empty without ``://`` or for null."""
    return _lower_ascii(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """From the end of the host to ``?``, ``#`` or the end; empty without ``://`` or for null."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(/[^?#]*)", 1), F.lit(""))


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _block(key: Column, blocks: int | Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _mask(key: Column) -> Column:
    """The key's bits within its block: four slices of a second hash."""
    other = F.xxhash64(key, F.lit("bits"))
    mask = F.lit(0).cast("long")
    for i in range(BITS):
        slice_ = F.shiftrightunsigned(other, 6 * i).bitwiseAND(F.lit(63)).cast("int")
        mask = mask.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), slice_))
    return mask


def bloom_filter(keys: DataFrame) -> Column:
    """The filter over ``keys.key`` as a constant array of longs, as many as suit the number of keys."""
    size = min(max(keys.count() // LOAD, 64), MOST_BLOCKS)
    blocks = dict(keys.select(_block(F.col("key"), size).alias("b"), _mask(F.col("key")).alias("m")).groupBy("b").agg(F.bit_or("m")).collect())
    return F.from_json(F.lit("[" + ",".join(str(blocks.get(b, 0)) for b in range(size)) + "]"), "array<bigint>")


def maybe_listed(key: Column, bloom: Column) -> Column:
    """False only for keys that are surely not in the filter."""
    return F.element_at(bloom, _block(key, F.size(bloom)) + 1).bitwiseAND(_mask(key)) == _mask(key)


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The longest fitting rule and the verdict for the ``url`` of every page.

    ``rules`` has ``host`` (lower case), ``path`` and ``verdict``. Returns
    ``page_id``, ``host``, ``path``, ``rule`` (host and path; null if none
    fits) and ``verdict`` (the rule's, else ``default``). Among equally long
    rules the longer host wins. A null URL or one without ``://`` has an
    empty host and path and no rule. Repeated pages and null ids keep a row
    each; other columns are ignored.
    """
    rules = sent_whole(
        rules.select(F.concat("host", F.lit("\n"), "path").alias("key"), F.col("host").alias("rule_host"), F.col("path").alias("rule_path"), F.col("verdict").alias("rule_verdict"))
        .filter("key is not null")
        .groupBy("key", "rule_host", "rule_path")
        .agg(F.max("rule_verdict").alias("rule_verdict"))
    )
    bloom = bloom_filter(rules)
    lengths = [r[0] for r in rules.select(F.length("rule_path")).distinct().orderBy(F.length("rule_path")).collect()]
    # a fitting suffix has as many labels as some rule's host; a host with fewer labels gives itself, once
    depths = [r[0] for r in rules.select(F.size(F.split("rule_host", r"\.")).alias("n")).distinct().orderBy("n").collect()]
    suffixes = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in depths]).cast("array<string>"))
    forms = F.flatten(
        F.transform(
            suffixes,
            lambda s: F.array(*[F.when(F.length("path") >= n, F.concat(s, F.lit("\n"), F.substring("path", 1, n))) for n in lengths])
            if lengths
            else F.array().cast("array<string>"),
        )
    )
    read = pages.select("page_id", url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path")).withColumn(
        "hits", F.filter(forms, lambda k: k.isNotNull() & maybe_listed(k, bloom))
    )
    numbered = read.withColumn("row", F.monotonically_increasing_id())
    found = (
        numbered.filter(F.size("hits") > 0)
        .withColumn("key", F.explode("hits"))
        .join(rules, "key", "left")
        .groupBy("row", "page_id", "host", "path")
        .agg(
            F.max(
                F.when(
                    F.col("rule_host").isNotNull(),
                    F.struct(F.length("rule_host") + F.length("rule_path"), F.length("rule_host"), F.concat("rule_host", "rule_path").alias("rule"), "rule_verdict"),
                )
            ).alias("best")
        )
        .select("page_id", "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict"))
    )
    free = read.filter(F.size("hits") <= 0).select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    return found.unionByName(free)

"""Mix sources of documents to target weights by weighted sampling without
replacement (Efraimidis and Spirakis, 2006).

Every document draws an exponential key: the negative logarithm of a
repeatable uniform number, divided by the document's quality weight. In key
order, a source's documents form a weighted random sample of any length. A
source whose target exceeds its size is taken whole as often as it fits
(complete epochs); the rest of the target is filled in key order.

The running total that decides where to stop never sorts a source in one
task. Word counts are summed by key range first; only the range in which the
target falls is summed key by key. The outcome is one cut-off key per source.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forecheck.llm.shared import count_words, materialize, sent_whole

#: Key ranges per source. A range holds about this share of a source, so its sums stay small.
KEY_RANGES = 1 << 16
#: Weights of the sources in code point order, repeating.
SOURCE_WEIGHTS = (3.0, 1.0, 2.0)
#: Words to take, as a share of all words.
TOTAL_SHARE = 1.5
#: A source is taken at most so many times.
MAX_EPOCHS = 2.0


def prose_weight(text: Column) -> Column:
    """Quality weight from 1 (symbols) to 4 (running prose), by the share of
    characters that are neither letters nor white space; 1 for empty text."""
    odd = F.regexp_count(text, F.lit(r"[^\p{L}\s]")) / F.greatest(F.length(text), F.lit(1))
    return F.when(F.length(text) > 0, F.greatest(F.lit(1.0), 4.0 - 10.0 * odd)).otherwise(F.lit(1.0))


def sampling_key(doc_id: Column, text: Column, weight: Column, seed: int = 17) -> Column:
    """Position of a document in its source's sampling order, in [0, 1).

    With u uniform and w the weight, ``1 - u ** (1 / w)`` sorts as the
    exponential key ``-ln(u) / w`` does and is spread evenly enough over
    [0, 1) to cut it into ranges. It depends on the row alone, so reruns agree.
    """
    bits = F.shiftrightunsigned(F.xxhash64(doc_id, text, F.lit(seed)), 11)
    u = (bits + F.lit(1)) / F.lit(float((1 << 53) + 1))
    return F.lit(1.0) - F.pow(u, F.lit(1.0) / weight)


def source_targets(
    sizes: DataFrame, weights: tuple[float, ...] = SOURCE_WEIGHTS, share: float = TOTAL_SHARE, epochs: float = MAX_EPOCHS
) -> DataFrame:
    """Add ``target`` to a table of ``source`` and ``source_size``, one row per source.

    Targets follow the weights, but stop at ``epochs`` times the source's
    size; what exceeds that goes to the other sources by weight. All targets
    are ``min(epochs * size, level * weight)`` for one level. Sorted by the
    level at which they fill up, sources are filled one by one; the largest
    level met on the way is the one that uses up the total.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_fill = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_fill.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_fill.rowsBetween(0, Window.unboundedFollowing)
    everywhere = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    place = (F.row_number().over(by_name) - 1) % len(weights)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*[F.lit(w) for w in weights]), (place + 1).cast("int")))
        .withColumn("most", F.col("source_size") * F.lit(epochs))
        .withColumn("full_at", F.col("most") / F.col("weight"))
        .withColumn(
            "level",
            (F.lit(share) * F.sum("source_size").over(everywhere) - F.coalesce(F.sum("most").over(before), F.lit(0.0)))
            / F.sum("weight").over(onward),
        )
        .withColumn("level", F.max("level").over(everywhere))
        .select("source", "source_size", F.least("most", F.col("level") * F.col("weight")).alias("target"))
    )


def cut_offs(keyed: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole ``epochs`` to take, and ``cut_key``: documents with
    a key up to it are taken once more.

    ``keyed`` has ``source``, ``size`` and ``key``. The cut falls where the
    running total comes closest to what the target leaves after the epochs.
    Documents with equal keys (repeated rows) stay together.
    """
    plan = targets.withColumn(
        "epochs", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)).cast("long")
    ).withColumn("rest", F.col("target") - F.col("epochs") * F.col("source_size"))
    in_order = Window.partitionBy("source").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    key_range = F.floor(F.col("key") * KEY_RANGES)
    ranges = (
        keyed.groupBy("source", key_range.alias("range"))
        .agg(F.sum("size").alias("words"))
        .withColumn("total", F.sum("words").over(in_order.orderBy("range")))
    )
    split = (
        ranges.join(plan.select(F.col("source").alias("s"), "rest"), F.col("source").eqNullSafe(F.col("s")))
        .filter(F.col("total") > F.col("rest"))
        .groupBy("source", "rest")
        .agg(F.min_by(F.struct("range", (F.col("total") - F.col("words")).alias("before")), "range").alias("at"))
        .select(F.col("source").alias("s"), "rest", "at.*")
    )
    fine = (
        keyed.withColumn("key_range", key_range)
        .join(split, F.col("source").eqNullSafe(F.col("s")) & (F.col("key_range") == F.col("range")))
        .groupBy("source", "range", "before", "rest", "key")
        .agg(F.sum("size").alias("words"))
        .withColumn("total", F.col("before") + F.sum("words").over(in_order.orderBy("key")))
        .groupBy("source", "range")
        .agg(F.max(F.when(F.col("total") - F.col("words") / 2 <= F.col("rest"), F.col("key"))).alias("last"))
        # no key of the range fits: the cut lies just before the range
        .select(F.col("source").alias("s"), F.coalesce("last", F.col("range") / F.lit(float(KEY_RANGES)) - 1e-12).alias("cut_key"))
    )
    return plan.join(fine, F.col("source").eqNullSafe(F.col("s")), "left").select(
        "source", "source_size", "target", "epochs", F.coalesce("cut_key", F.lit(2.0)).alias("cut_key")
    )


def keyed_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words and sampling ``key`` of each document."""
    text = F.coalesce("text", F.lit(""))
    return documents.select(
        "doc_id", "source", count_words(F.col("text")).alias("size"), sampling_key(F.col("doc_id"), text, prose_weight(text)).alias("key")
    )


def plan_mix(keyed: DataFrame, **targets) -> DataFrame:
    """The cut-offs of every source in ``keyed``; see :func:`source_targets` for the settings."""
    sizes = keyed.groupBy("source").agg(F.sum("size").alias("source_size"))
    return sent_whole(cut_offs(keyed, materialize(source_targets(sizes, **targets))))


def with_copies(keyed: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``copies``, how often the mix takes a document."""
    plan = plan.withColumnRenamed("source", "plan_source")
    return keyed.join(plan, F.col("source").eqNullSafe(F.col("plan_source"))).withColumn(
        "copies", F.col("epochs") + (F.col("key") <= F.col("cut_key")).cast("long")
    )


def mix_shares(documents: DataFrame, **targets) -> DataFrame:
    """How many words of each document the mix takes.

    Returns ``doc_id``, ``size`` (words), ``source_size``, ``target`` (words to
    take from the document's source), ``taken`` (words taken, repeats counted)
    and ``copies``. Null and empty texts have size 0 and add nothing. A null
    source is a source of its own. Repeated rows are taken or left together.
    An empty table gives an empty result. Other columns are ignored.
    """
    keyed = materialize(keyed_documents(documents))
    return with_copies(keyed, plan_mix(keyed, **targets)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies"
    )


def mix_documents(documents: DataFrame, **targets) -> DataFrame:
    """The mixed documents themselves: each row as often as the mix takes it,
    numbered from 1 by ``epoch`` (an input column of that name is replaced).
    Texts are not shuffled: the plan, one row per source, comes to them."""
    plan = plan_mix(materialize(keyed_documents(documents)), **targets)
    text = F.coalesce("text", F.lit(""))
    keyed = documents.select("source", sampling_key(F.col("doc_id"), text, prose_weight(text)).alias("key"), F.struct("*").alias("document"))
    kept = [F.col("document")[c].alias(c) for c in documents.columns if c.lower() != "epoch"]
    taken = with_copies(keyed, plan).filter(F.col("copies") > 0)
    return taken.select(*kept, F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("epoch"))

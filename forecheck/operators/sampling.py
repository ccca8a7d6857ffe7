"""Seeded stratified train/test split, cross-validation folds, class weights,
training-fitted quantile bins and standardization.

The split works on compressed rows: identical design rows are grouped with
their multiplicity (a partial aggregate), each distinct row gets a seeded hash
of its values, and running sums of multiplicities in hash order decide how
many copies of each distinct row fall in the test set. The windows therefore
hold the distinct rows of one station and class, never a pile of copies, and
the choice depends only on the seed and the rows' values, not on partitioning
or file order.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LABEL = "fcst_quality"


def assign_split(
    design: DataFrame,
    group_cols: list[str],
    label: str = LABEL,
    test_share: float = 0.2,
    seed: int = 1,
    folds: int = 5,
) -> DataFrame:
    """Every design row with ``is_test`` (0/1) and, for training rows, ``fold``
    in 0..folds-1. Within each group and class of n rows exactly
    round(test_share * n) (half up) rows are test rows; training rows are
    dealt to folds in turn, so fold sizes per class differ by at most one."""
    cols = design.columns
    comp = design.groupBy(*cols).agg(F.count(F.lit(1)).alias("_mult"))
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    cls = Window.partitionBy(*group_cols, label)
    order = cls.orderBy(h, *[F.col(c).asc_nulls_first() for c in cols]).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    n = F.sum("_mult").over(cls)
    n_test = F.floor(n * F.lit(Decimal(str(test_share))) + F.lit(Decimal("0.5"))).cast("bigint")
    comp = comp.withColumns({"_k": n_test, "_end": F.sum("_mult").over(order)})
    comp = comp.withColumn("_start", F.col("_end") - F.col("_mult"))
    comp = comp.withColumns(
        {
            "_here": F.greatest(F.lit(0), F.least(F.col("_mult"), F.col("_k") - F.col("_start"))),
            "_train_before": F.col("_start") - F.least(F.col("_start"), F.col("_k")),
        }
    )
    rows = comp.withColumn("_i", F.explode(F.sequence(F.lit(0), F.col("_mult") - 1)))
    is_test = (F.col("_i") < F.col("_here")).cast("int")
    pos = F.col("_train_before") + F.col("_i") - F.col("_here")
    return rows.select(
        *cols,
        is_test.alias("is_test"),
        F.when(is_test == 0, (pos % folds).cast("int")).alias("fold"),
    )


def class_weights(split: DataFrame, group_cols: list[str], label: str = LABEL) -> DataFrame:
    """Per group and class on training rows: n, n_total, the balanced weight
    n_total / (2 n) and the ratio weight (1 for good, good/bad count for bad)."""
    train = split.filter(F.col("is_test") == 0)
    c = train.groupBy(*group_cols, label).agg(F.count(F.lit(1)).alias("n"))
    g = Window.partitionBy(*group_cols)
    n_good = F.sum(F.when(F.col(label) == 0, F.col("n")).otherwise(0)).over(g)
    n_bad = F.sum(F.when(F.col(label) == 1, F.col("n")).otherwise(0)).over(g)
    c = c.withColumns({"n_total": F.sum("n").over(g), "_good": n_good, "_bad": n_bad})
    return c.select(
        *group_cols,
        F.col(label).cast("int").alias(label),
        F.col("n").cast("bigint").alias("n"),
        F.col("n_total").cast("bigint").alias("n_total"),
        (F.col("n_total") / (2.0 * F.col("n"))).alias("weight_balanced"),
        F.when(F.col(label) == 0, F.lit(1.0))
        .otherwise(F.try_divide(F.col("_good").cast("double"), F.col("_bad").cast("double")))
        .alias("weight_ratio"),
    )


def quantile_bins(split: DataFrame, terms: list[str], group_cols: list[str], bins: int = 5) -> DataFrame:
    """Bin number of every term: the count of distinct training-row quantile
    edges (at 1/bins, 2/bins, ...) that are <= the value. The exact percentile
    aggregate keeps one counter per distinct value, with partial aggregation."""
    probs = ", ".join(f"{i / bins!r}D" for i in range(1, bins))
    train = split.filter(F.col("is_test") == 0)
    edges = train.groupBy(*group_cols).agg(
        *[F.array_distinct(F.expr(f"percentile(`{t}`, array({probs}))")).alias(f"_e_{t}") for t in terms]
    )
    j = split.join(edges, group_cols, "left")
    def n_edges_below(t: str) -> Column:
        value = F.col(t)
        return F.size(F.filter(F.col(f"_e_{t}"), lambda e: e <= value)).cast("int")

    out = {f"bin_{t}": n_edges_below(t) for t in terms}
    return j.withColumns(out).drop(*[f"_e_{t}" for t in terms])


def standardize(split: DataFrame, terms: list[str], group_cols: list[str], prefix: str = "z_") -> DataFrame:
    """z = (x - m) / s with the training rows' mean and population deviation;
    x - m when s is 0."""
    train = split.filter(F.col("is_test") == 0)
    stats = train.groupBy(*group_cols).agg(
        *[F.avg(t).alias(f"_m_{t}") for t in terms], *[F.stddev_pop(t).alias(f"_s_{t}") for t in terms]
    )
    j = split.join(stats, group_cols, "left")

    def z(t: str) -> Column:
        d = F.col(t) - F.col(f"_m_{t}")
        return F.when(F.col(f"_s_{t}") > 0, d / F.col(f"_s_{t}")).otherwise(d)

    out = {f"{prefix}{t}": z(t) for t in terms}
    return j.withColumns(out).drop(*[f"_m_{t}" for t in terms], *[f"_s_{t}" for t in terms])

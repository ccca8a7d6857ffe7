"""Threshold metrics of a score for a binary label, per group.

Input: rows with the group columns, ``label`` (1 = bad, the positive class)
and ``score``. Threshold curves are computed on the score histogram
``(group, score) -> (positives, negatives)``, which partial aggregation builds
map-side; running sums over the distinct scores of a group then give the
counts at every threshold. A row counts as positive at threshold t when
``score >= t``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forecheck.functions.numeric import ratio


def confusion(scored: DataFrame, group_cols: list[str], predicted) -> DataFrame:
    """tn, fp, fn, tp per group for a predicted-bad boolean expression."""
    lab = F.col("label") == 1
    return scored.groupBy(*group_cols).agg(
        F.count_if(~lab & ~predicted).cast("bigint").alias("tn"),
        F.count_if(~lab & predicted).cast("bigint").alias("fp"),
        F.count_if(lab & ~predicted).cast("bigint").alias("fn"),
        F.count_if(lab & predicted).cast("bigint").alias("tp"),
    )


def rates(cm: DataFrame, group_cols: list[str]) -> DataFrame:
    """accuracy, tpr, tnr, fpr from zero-filled counts; NULL on a zero denominator."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    return cm.select(
        *group_cols,
        ratio(tp + tn, tn + fp + fn + tp).alias("accuracy"),
        ratio(tp, tp + fn).alias("tpr"),
        ratio(tn, tn + fp).alias("tnr"),
        ratio(fp, tn + fp).alias("fpr"),
    )


def report(cm: DataFrame, group_cols: list[str]) -> DataFrame:
    """Precision, recall, F1 and support per class, plus macro and weighted
    averages; a zero denominator gives 0."""
    tn, fp, fn, tp = (F.col(c).cast("double") for c in ("tn", "fp", "fn", "tp"))

    def safe(a, b):
        return F.coalesce(F.try_divide(a, b), F.lit(0.0))

    def f1(p, r):
        return safe(2 * p * r, p + r)

    p1, r1 = safe(tp, tp + fp), safe(tp, tp + fn)
    p0, r0 = safe(tn, tn + fn), safe(tn, tn + fp)
    s1, s0 = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    base = cm.select(
        *group_cols,
        p0.alias("p0"), r0.alias("r0"), f1(p0, r0).alias("f0"), s0.alias("s0"),
        p1.alias("p1"), r1.alias("r1"), f1(p1, r1).alias("f1"), s1.alias("s1"),
    )
    n = F.col("s0") + F.col("s1")

    def wavg(a, b):
        return safe(a * F.col("s0") + b * F.col("s1"), n)

    def row(name, p, r, f, sup):
        return F.struct(
            F.lit(name).alias("class"),
            p.cast("double").alias("precision"),
            r.cast("double").alias("recall"),
            f.cast("double").alias("f1"),
            sup.cast("bigint").alias("support"),
        )

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2, (F.col("f0") + F.col("f1")) / 2, n),
        row("weighted avg", wavg(F.col("p0"), F.col("p1")), wavg(F.col("r0"), F.col("r1")), wavg(F.col("f0"), F.col("f1")), n),
    )
    out = base.select(*group_cols, F.explode(rows).alias("_r"))
    return out.select(
        *group_cols,
        F.col("_r.class").alias("class"),
        F.col("_r.precision").alias("precision"),
        F.col("_r.recall").alias("recall"),
        F.col("_r.f1").alias("f1"),
        F.col("_r.support").cast("bigint").alias("support"),
    )


def threshold_counts(scored: DataFrame, group_cols: list[str], weight: str | None = None) -> DataFrame:
    """One row per group and distinct score: ``tp`` and ``fp`` counted at that
    threshold, the group totals ``P`` and ``N``, and the previous point's
    ``tp_prev`` / ``fp_prev`` (0 before the first point)."""
    w = F.col(weight) if weight else F.lit(1)
    hist = scored.groupBy(*group_cols, "score").agg(
        F.sum(F.when(F.col("label") == 1, w).otherwise(0)).alias("_pos"),
        F.sum(F.when(F.col("label") != 1, w).otherwise(0)).alias("_neg"),
    )
    down = Window.partitionBy(*group_cols).orderBy(F.col("score").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy(*group_cols)
    c = hist.withColumns(
        {
            "tp": F.sum("_pos").over(down),
            "fp": F.sum("_neg").over(down),
            "P": F.sum("_pos").over(whole),
            "N": F.sum("_neg").over(whole),
        }
    )
    return c.withColumns({"tp_prev": F.col("tp") - F.col("_pos"), "fp_prev": F.col("fp") - F.col("_neg")}).drop("_pos", "_neg")


def roc_curve(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """fpr and tpr at every distinct score, plus the origin (threshold NULL)."""
    pts = counts.select(
        *group_cols,
        F.col("score").alias("threshold"),
        ratio(F.col("fp"), F.col("N")).alias("fpr"),
        ratio(F.col("tp"), F.col("P")).alias("tpr"),
    )
    origin = counts.select(*group_cols).distinct().select(
        *group_cols, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr")
    )
    return pts.unionByName(origin)


def auroc(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Trapezoid area under the ROC points from the origin, for groups with both classes."""
    seg = (F.col("fp") - F.col("fp_prev")).cast("double") * (F.col("tp") + F.col("tp_prev")).cast("double") / 2.0
    g = counts.filter((F.col("P") > 0) & (F.col("N") > 0)).groupBy(*group_cols, "P", "N").agg(F.sum(seg).alias("_a"))
    return g.select(*group_cols, (F.col("_a") / (F.col("P").cast("double") * F.col("N").cast("double"))).alias("auroc"))


def pr_curve(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """precision and recall at every distinct score; NULL without positives."""
    has = F.col("P") > 0
    return counts.select(
        *group_cols,
        F.col("score").alias("threshold"),
        F.when(has, ratio(F.col("tp"), F.col("tp") + F.col("fp"))).alias("precision"),
        F.when(has, ratio(F.col("tp"), F.col("P"))).alias("recall"),
    )


def average_precision(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Sum over points (descending threshold) of recall step times precision,
    for groups with a positive row."""
    step = (F.col("tp") - F.col("tp_prev")) / F.col("P").cast("double")
    prec = F.col("tp") / (F.col("tp") + F.col("fp")).cast("double")
    return counts.filter(F.col("P") > 0).groupBy(*group_cols).agg(F.sum(step * prec).alias("ap"))


def best_threshold(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """The threshold with the largest tpr - fpr; ties compared exactly on
    ``tp * N - fp * P`` (decimal, so it cannot overflow), highest threshold first."""
    j = (F.col("tp").cast("decimal(38,0)") * F.col("N").cast("decimal(38,0)")) - (
        F.col("fp").cast("decimal(38,0)") * F.col("P").cast("decimal(38,0)")
    )
    w = Window.partitionBy(*group_cols).orderBy(j.desc(), F.col("score").desc())
    top = counts.filter((F.col("P") > 0) & (F.col("N") > 0)).withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    fpr = ratio(F.col("fp"), F.col("N"))
    return top.select(
        *group_cols,
        F.col("score").alias("best_thres"),
        ratio(F.col("tp"), F.col("P")).alias("tpr_best"),
        fpr.alias("fpr_best"),
        (F.lit(1.0) - fpr).alias("tnr_best"),
        F.col("tp"), F.col("fp"), F.col("P"),
    )


def pr_operating_point(best: DataFrame, group_cols: list[str]) -> DataFrame:
    """Precision and recall at the best ROC threshold."""
    return best.select(
        *group_cols,
        F.col("best_thres").alias("threshold"),
        ratio(F.col("tp"), F.col("tp") + F.col("fp")).alias("precision"),
        ratio(F.col("tp"), F.col("P")).alias("recall"),
    )


def reliability(scored: DataFrame, group_cols: list[str], bins: int = 10) -> DataFrame:
    """Observed positive share by equal-width bins of a probability score.

    Bin ``b`` holds scores in ``[b / bins, (b + 1) / bins)``; a score of
    exactly 1 falls in the last bin. A well calibrated score has a positive
    share close to the bin's mean score. Rows without a score are left out.
    One partial aggregate per (group, bin), so the output is at most ``bins``
    rows per group whatever the input size.
    """
    b = F.least(F.greatest(F.floor(F.col("score") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    g = (
        scored.filter(F.col("score").isNotNull())
        .groupBy(*group_cols, b.alias("bin"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("label") == 1).alias("n_bad"),
            F.avg("score").alias("mean_score"),
        )
    )
    return g.select(
        *group_cols,
        "bin",
        (F.col("bin") / F.lit(float(bins))).alias("bin_low"),
        ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_high"),
        F.col("n").cast("bigint").alias("n"),
        F.col("n_bad").cast("bigint").alias("n_bad"),
        "mean_score",
        ratio(F.col("n_bad"), F.col("n")).alias("bad_share"),
    )

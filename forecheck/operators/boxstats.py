"""Box-plot statistics of a value per group.

Quartiles interpolate linearly between order statistics (position p*(n-1)),
whiskers reach the furthest values inside 1.5 IQR but never inside the box,
and outliers are the values beyond those fences.

The rows are first compressed to a histogram ``(group, value, count)``, which
Spark builds with map-side partial aggregation; every later step (exact
weighted percentiles, fences, whiskers, outlier counts) runs on the histogram,
whose size is the number of distinct values per group rather than the number
of rows. Duplicate rows count through the histogram counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BOX_COLUMNS = ["n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"]


def value_histogram(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """``(group..., _v, _c)``: each distinct non-NULL value with its row count."""
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(*group_cols, F.col(value).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )


def quartile_fences(hist: DataFrame, group_cols: list[str], with_mean: bool = False) -> DataFrame:
    """Per group: n, q1, median, q3, iqr, fences (and the mean if asked)."""
    aggs = [
        F.sum("_c").alias("n"),
        F.expr("percentile(_v, array(0.25D, 0.5D, 0.75D), _c)").alias("_q"),
    ]
    if with_mean:
        aggs.append((F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("_mean"))
    q = hist.groupBy(*group_cols).agg(*aggs)
    q = q.select(
        *group_cols,
        "n",
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
        *(["_mean"] if with_mean else []),
    )
    iqr = F.col("q3") - F.col("q1")
    return q.withColumns({"lo_fence": F.col("q1") - 1.5 * iqr, "hi_fence": F.col("q3") + 1.5 * iqr})


def box_stats(df: DataFrame, group_cols: list[str], value: str, mean_name: str | None = None) -> DataFrame:
    """One row per group present: n, q1, median, q3, whisker_lo, whisker_hi,
    n_outliers (and ``mean_name`` = the mean of the value, if given).

    The histogram is built once; quartiles come from a window over each
    group's histogram rows, and the final aggregate reuses that window's
    partitioning, so the input is read and shuffled once."""
    hist = value_histogram(df, group_cols, value)
    w = Window.partitionBy(*group_cols)
    q = hist.withColumns(
        {
            "_q": F.expr("percentile(_v, array(0.25D, 0.5D, 0.75D), _c)").over(w),
        }
    )
    q1, q3 = F.col("_q")[0], F.col("_q")[2]
    lo = q1 - 1.5 * (q3 - q1)
    hi = q3 + 1.5 * (q3 - q1)
    outside = (F.col("_v") < lo) | (F.col("_v") > hi)
    aggs = [
        F.sum("_c").alias("n"),
        F.first(q1).alias("q1"),
        F.first(F.col("_q")[1]).alias("median"),
        F.first(q3).alias("q3"),
        F.min(F.when(F.col("_v") >= lo, F.col("_v"))).alias("_lo"),
        F.max(F.when(F.col("_v") <= hi, F.col("_v"))).alias("_hi"),
        F.sum(F.when(outside, F.col("_c")).otherwise(F.lit(0))).alias("n_outliers"),
    ]
    if mean_name:
        aggs.append((F.sum(F.col("_v") * F.col("_c")) / F.sum("_c")).alias("_mean"))
    out = q.groupBy(*group_cols).agg(*aggs)
    cols = [
        *group_cols,
        F.col("n").cast("bigint").alias("n"),
        "q1",
        "median",
        "q3",
        F.least(F.col("q1"), F.col("_lo")).alias("whisker_lo"),
        F.greatest(F.col("q3"), F.col("_hi")).alias("whisker_hi"),
        F.col("n_outliers").cast("bigint").alias("n_outliers"),
    ]
    if mean_name:
        cols.append(F.col("_mean").alias(mean_name))
    return out.select(*cols)


def outlying_rows(df: DataFrame, group_cols: list[str], value: str) -> DataFrame:
    """Rows of ``df`` whose value lies outside their group's fences, with the
    fences ``lo_fence`` and ``hi_fence``. The fence table has one row per
    group and joins back on the group key."""
    fences = quartile_fences(value_histogram(df, group_cols, value), group_cols).select(
        *group_cols, "lo_fence", "hi_fence"
    )
    j = df.join(fences, group_cols, "inner")
    return j.filter((F.col(value) < F.col("lo_fence")) | (F.col(value) > F.col("hi_fence")))

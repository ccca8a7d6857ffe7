"""How well bad forecasts would have been predicted month by month, by models
that know only what came before."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecheck.operators import curves
from forecheck.operators.features import onehot_columns
from forecheck.operators.small_models import compress, fit_predict
from forecheck.plans.features import onehot_design
from forecheck.plans.models import LOGISTIC
from forecheck.session import cut_lineage

MONTH = ["stationcode", "year", "month"]


def backtest(design: DataFrame, features: list[str]) -> DataFrame:
    """Per station and month, its first month aside: rows learned from
    (``n_train``), rows and bad rows scored, and AUROC and average precision of
    the scores, by a logistic model fitted on all earlier months of the station.
    Both are NULL if the earlier rows have one class only.

    Equal rows of a month are one row with a count. A station's rows go to one
    task once, in the order of their months, and each fit takes those before its month.
    """
    number = (F.year("ept") * 12 + F.month("ept") - 1).alias("_month")
    rows = compress(design.select("stationcode", number, "fcst_quality", *features))

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(["_month", "fcst_quality", *features], kind="mergesort", ignore_index=True)
        x, y, m = pdf[features].to_numpy(float), pdf["fcst_quality"].to_numpy(int), pdf["_mult"].to_numpy(float)
        out = pdf[["stationcode", "_month", "fcst_quality", "_mult"]].assign(n_train=0, score=np.nan)
        starts = np.flatnonzero(np.diff(pdf["_month"], prepend=-1))
        for start, end in zip(starts[1:], [*starts[2:], len(pdf)]):
            out.loc[start : end - 1, "n_train"] = pdf["_mult"].iloc[:start].sum()
            if len(np.unique(y[:start])) == 2:
                out.loc[start : end - 1, "score"] = fit_predict(x[:start], y[:start], m[:start], x[start:end], LOGISTIC, LOGISTIC.defaults)
        return out.iloc[starts[1] :] if len(starts) > 1 else out.iloc[:0]

    schema = "stationcode string, _month int, fcst_quality int, _mult long, n_train long, score double"
    scored = rows.groupBy("stationcode").applyInPandas(score, schema)
    year, month = F.expr("_month div 12").cast("int"), (F.col("_month") % 12 + 1).cast("int")
    scored = cut_lineage(scored.withColumns({"year": year, "month": month, "label": F.col("fcst_quality")}))
    sizes = scored.groupBy(*MONTH).agg(
        F.max("n_train").alias("n_train"), F.sum("_mult").alias("n"), F.sum(F.col("_mult") * F.col("label")).alias("n_bad")
    )
    counts = curves.threshold_counts(scored.filter(F.col("score").isNotNull()), MONTH, weight="_mult")
    metrics = curves.auroc(counts, MONTH).select(*MONTH, "auroc").join(curves.average_precision(counts, MONTH).select(*MONTH, "ap"), MONTH, "full")
    return sizes.join(metrics, MONTH, "left").select(*MONTH, "n_train", "n", "n_bad", "auroc", "ap")


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's day-ahead forecasts scored by a model of the station's earlier months."""
    return backtest(onehot_design(spark, data_dir), onehot_columns())

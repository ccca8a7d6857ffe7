"""Logistic models as tables: one row per station and term, from which further
rows are scored by column expressions, without a fit."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecheck.operators.small_models import _class_weights, _newton, compress

INTERCEPT = "intercept"
MODEL_SCHEMA = "stationcode string, term string, mean double, scale double, coefficient double, odds_ratio double"


def fit_odds(rows: DataFrame, terms: list[str], chosen: DataFrame | None = None) -> DataFrame:
    """Class-balanced logistic regression (C = 1) of ``fcst_quality`` on centred and scaled ``terms`` for each station.

    ``chosen`` limits a station's model to its ``features``; the others have
    no row. ``odds_ratio`` is what one ``scale`` more of a term does to the odds of
    a bad forecast. Stations without good or without bad rows have no model.
    """
    rows = compress(rows.select("stationcode", "fcst_quality", *terms))
    if chosen is not None:
        rows = rows.join(chosen.select("stationcode", F.array_join("features", ",").alias("_chosen")), "stationcode")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        used = pdf["_chosen"].iloc[0].split(",") if "_chosen" in pdf else terms
        pdf = pdf.sort_values(["fcst_quality", *terms], kind="stable")
        y, times = pdf["fcst_quality"].to_numpy(int), pdf["_mult"].to_numpy(float)
        if len(np.unique(y)) < 2:
            return pd.DataFrame(columns=[c.split()[0] for c in MODEL_SCHEMA.split(", ")])
        x = pdf[used].to_numpy(float)
        mean = np.average(x, axis=0, weights=times)
        scale = np.sqrt(np.average((x - mean) ** 2, axis=0, weights=times))
        constant = x.min(0) == x.max(0)
        mean, scale = np.where(constant, x[0], mean), np.where(constant, 1.0, scale)
        z = np.column_stack([(x - mean) / scale, np.ones(len(x))])
        beta = _newton(z, y.astype(float), _class_weights(y, times, "balanced"), 1.0, "logistic")
        table = {"term": [*used, INTERCEPT], "mean": [*mean, 0.0], "scale": [*scale, 1.0], "coefficient": beta, "odds_ratio": np.exp(beta)}
        return pd.DataFrame({"stationcode": pdf["stationcode"].iloc[0], **table})

    return rows.groupBy("stationcode").applyInPandas(fit, MODEL_SCHEMA)


def score_odds(model: DataFrame, rows: DataFrame, terms: list[str]) -> DataFrame:
    """``rows`` of stations that have a model, with ``score``, the probability of a bad forecast. Terms outside a
    station's model don't count; a NULL in one of its terms gives a NULL score."""
    entry = F.struct("term", F.struct("mean", "scale", "coefficient"))
    models = model.groupBy("stationcode").agg(F.map_from_entries(F.collect_list(entry)).alias("_model"))
    odds = F.col("_model")[INTERCEPT]["coefficient"]
    for t in terms:
        own = F.col("_model")[t]
        odds = odds + F.when(own.isNull(), 0.0).otherwise(own["coefficient"] * (F.col(t) - own["mean"]) / own["scale"])
    return rows.join(models, "stationcode").withColumn("score", 1 / (1 + F.exp(-odds))).drop("_model")

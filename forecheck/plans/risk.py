"""What makes day-ahead forecasts miss, and which open ones are likely to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecheck.operators import features as feat
from forecheck.operators import selection
from forecheck.operators.odds_models import fit_odds, score_odds
from forecheck.operators.sampling import assign_split
from forecheck.plans import inputs
from forecheck.plans.features import FOLDS, SEED, onehot_design
from forecheck.plans.models import LOGISTIC
from forecheck.session import cut_lineage
from forecheck.sources.sinks import run_path, write_table


def risk_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the logistic model of every station, one row a term, and return it."""
    return write_table(fit_odds(onehot_design(spark, data_dir), feat.onehot_columns()), run_path(spark, "risk_factors"))


def best_terms(rows: DataFrame, terms: list[str]) -> DataFrame:
    """Each station's best subset of ``terms`` by backward elimination down to
    seven fewer, scored over folds of all ``rows``: ``stationcode``, ``features``, ``mean_score``."""
    folds = assign_split(rows.select("stationcode", "fcst_quality", *terms), ["stationcode"], test_share=0.0, seed=SEED, folds=FOLDS)
    trace = selection.select(folds, LOGISTIC, terms, {"C": 1.0}, direction="backward", floating=False, keep_min=7, folds=FOLDS)
    order = Window.partitionBy("stationcode").orderBy(F.desc_nulls_last("mean_score"), "size")
    return trace.withColumn("_r", F.row_number().over(order)).filter("_r = 1").select("stationcode", "features", "mean_score")


def open_forecasts(design: DataFrame, terms: list[str]) -> tuple[DataFrame, DataFrame]:
    """Rows with an observed error, and one row for each hour that has none."""
    hours = F.struct("temp_fcst", *terms)
    hours = design.groupBy("stationcode", "ept").agg(F.count("abs_err").alias("_n"), F.max(hours).alias("_f"))
    return design.filter("abs_err is not null"), hours.filter("_n = 0").select("stationcode", "ept", "_f.*")


def flag_open_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-ahead forecasts without an observation, and how likely each is to miss by 5 °F or more.

    Every station's model is fitted on its verified hours, on the terms that
    serve it best, and written as a table; open hours are scored from that table.
    """
    changes = inputs.verified(spark, data_dir, changes=True).filter("daysahead = 1")
    rows = feat.model_rows(feat.feature_table(changes, scored_only=False))
    terms = feat.onehot_columns()
    verified, open_ = open_forecasts(cut_lineage(feat.onehot_design(rows, keep=("temp_fcst",))), terms)
    chosen = cut_lineage(best_terms(verified, terms))
    model = write_table(fit_odds(verified, terms, chosen), run_path(spark, "open_forecast_model"))
    scored = score_odds(model, open_, terms).join(chosen, "stationcode")
    return scored.select("stationcode", "ept", "temp_fcst", "score", (F.col("score") >= 0.5).cast("int").alias("prediction"), F.col("mean_score").alias("cv_auroc"))

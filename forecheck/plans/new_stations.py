"""How well bad forecasts are predicted at a station without a history."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from forecheck.operators import curves
from forecheck.operators.features import onehot_columns
from forecheck.plans.features import SEED, onehot_design
from forecheck.session import cut_lineage

GROUPS = 5


def score_unseen(rows: DataFrame, terms: list[str]) -> DataFrame:
    """``rows`` with ``n_train`` and ``score``, from a class-balanced logistic model (C = 1) of the
    stations in other groups; ``score`` is NULL where those lack a class.

    Stations are dealt to five groups by a seeded hash. A model learns from most
    rows of all stations, so it is fitted by the distributed library; only sums come to the driver.
    """
    stations = rows.select("stationcode").distinct()
    # one row a station
    turn = F.row_number().over(Window.orderBy(F.xxhash64(F.lit(SEED), "stationcode"), "stationcode"))
    rows = cut_lineage(rows.join(stations.withColumn("_group", turn % GROUPS), "stationcode"))
    parts = []
    for group in range(GROUPS):
        train, ask = rows.filter(F.col("_group") != group), rows.filter(F.col("_group") == group)
        stats = train.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("fcst_quality") == 1).alias("bad"), *[f(t).alias(f"{s}_{t}") for t in terms for s, f in (("m", F.avg), ("s", F.stddev_pop))]).first()
        n, bad = stats["n"], stats["bad"]
        ask = ask.withColumn("n_train", F.lit(n).cast("long"))
        if not 0 < bad < n:
            parts.append(ask.withColumn("score", F.lit(None).cast("double")))
            continue
        scaled = {t: (F.col(t) - stats[f"m_{t}"]) / (stats[f"s_{t}"] or 1.0) for t in terms}
        vectors = VectorAssembler(inputCols=terms, outputCol="_x")
        weight = F.when(F.col("fcst_quality") == 1, n / (2 * bad)).otherwise(n / (2 * (n - bad)))
        # the library divides the loss by the sum of weights, n
        model = LogisticRegression(featuresCol="_x", labelCol="fcst_quality", weightCol="_w", regParam=1 / n, standardization=False, tol=1e-9)
        fitted = model.fit(vectors.transform(train.withColumns({**scaled, "_w": weight})))
        scored = fitted.transform(vectors.transform(ask.withColumns(scaled)))
        parts.append(scored.withColumn("score", vector_to_array("probability")[1]))
    columns = ["stationcode", "fcst_quality", "n_train", "score"]
    out = parts[0].select(*columns)
    for part in parts[1:]:
        out = out.unionByName(part.select(*columns))
    return out


def new_station_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """AUROC and average precision, per station, of a model that has seen other stations only."""
    scored = cut_lineage(score_unseen(onehot_design(spark, data_dir), onehot_columns()).withColumn("label", F.col("fcst_quality")))
    sizes = scored.groupBy("stationcode").agg(F.max("n_train").alias("n_train"), F.count(F.lit(1)).alias("n"), F.count_if(F.col("label") == 1).alias("n_bad"))
    counts = curves.threshold_counts(scored.filter("score is not null"), ["stationcode"])
    found = sizes.join(curves.auroc(counts, ["stationcode"]), "stationcode", "left").join(curves.average_precision(counts, ["stationcode"]), "stationcode", "left")
    return found.select("stationcode", "n_train", "n", "n_bad", "auroc", "ap")

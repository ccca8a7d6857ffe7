"""Spark session defaults for the jobs, and the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app: str = "forecheck", conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution and skew-join splitting on."""
    b = SparkSession.builder.appName(app)
    if master:
        b = b.master(master)
    for k, v in {**DEFAULTS, **(conf or {})}.items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any."""
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    return d or None


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` now: a checkpoint in the shared checkpoint folder
    when one is configured (it survives the loss of executors), else a
    persisted copy (computed at once; Spark recomputes lost blocks from the
    lineage)."""
    d = checkpoint_dir(df.sparkSession)
    if d:
        sc = df.sparkSession.sparkContext
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(d)
        return df.checkpoint(eager=True)
    kept = df.persist()
    kept.count()
    return kept

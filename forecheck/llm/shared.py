"""Helpers that several operators share: tables, cut lineage, word counts."""

from __future__ import annotations

import tempfile

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word: a run of characters other than space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def shared_dir(spark: SparkSession) -> str:
    """The folder of ``spark.checkpoint.dir``, which driver and executors share.

    In local mode, where there is one machine, a new temporary folder serves
    when the setting is missing; on a cluster that is an error.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that driver and executors share")
        folder = tempfile.mkdtemp(prefix="checkpoints-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that
    neither later readers nor the loss of an executor compute it again."""
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def sent_whole(df: DataFrame, most: int = 100_000) -> DataFrame:
    """``df``, computed once, with a broadcast hint if it has at most ``most``
    rows; a larger one is left to a shuffled join."""
    df = materialize(df)
    return F.broadcast(df) if df.count() <= most else df


def count_words(text: Column) -> Column:
    """Number of words in ``text`` as a long; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")

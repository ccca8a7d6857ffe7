"""Make a training corpus of raw documents, stage by stage.

``python corpus_pipeline.py TABLES`` runs all stages over the tables in a
folder and prints where the corpus lies. Each stage takes what the one before
kept, and its result is written as Parquet before the next one starts, so a
failed run can go on from the last stage.
"""

from __future__ import annotations

import sys
import uuid

from pyspark.sql import DataFrame, SparkSession

from forecheck.llm.decontamination import drop_contaminated
from forecheck.llm.mixing import mix_documents
from forecheck.llm.near_duplicates import drop_near_duplicates
from forecheck.llm.personal_data import mask_personal_data
from forecheck.llm.quality import drop_poor_documents, train_grades
from forecheck.llm.shared import read_table, shared_dir

#: Jaccard similarity of five-word shingles from which documents count as copies.
NEAR = 0.8


def drop_poor(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the ordinal quality model, fitted on the rated ones, finds good."""
    return drop_poor_documents(docs, train_grades(docs, read_table(spark, data_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs, NEAR)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without passages of benchmark items."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def mask_personal(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, personal data replaced by its kind."""
    return mask_personal_data(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the proportions of the target mix, one row for each time a document is taken."""
    return mix_documents(docs)


STAGES = [
    ("quality", drop_poor),
    ("near_duplicates", drop_copies),
    ("decontamination", drop_benchmark_text),
    ("personal_data", mask_personal),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; their results lie in a new folder under ``spark.checkpoint.dir``."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs


if __name__ == "__main__":
    print(run(SparkSession.builder.getOrCreate(), sys.argv[1]).inputFiles()[0].rpartition("/")[0])

"""The operators applied to the tables of a folder, whole tables each.

Every job takes a session and the folder, and returns one DataFrame.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forecheck.llm import context_mixing, decontamination, mixing, near_duplicates, personal_data, perspectives, quality, token_files, top_products, url_rules, web_archives
from forecheck.llm.shared import read_table, shared_dir

#: Hosts and path prefixes with their verdicts.
URL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)
#: Similarity from which documents are linked.
NEAR = 0.85
#: Of the vectors, those whose id this divides are searched for.
EVERY = 50


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mixing.mix_shares(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document has e-mail and IP addresses, card and phone numbers."""
    return personal_data.find_personal_data(read_table(spark, data_dir, "documents"))


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document's text is, by a model of the other documents."""
    return context_mixing.score_documents(read_table(spark, data_dir, "documents"))


def speaker_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each conversation as a training example for every speaker."""
    return perspectives.speaker_views(read_table(spark, data_dir, "conversations"))


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's expected grade, and whether it is good enough to keep."""
    documents = read_table(spark, data_dir, "documents")
    return quality.grade_documents(documents, quality.train_grades(documents, read_table(spark, data_dir, "labels")))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """What web archives of all pages hold, read back from the archives."""
    return web_archives.archive_pages(read_table(spark, data_dir, "pages"))


def vector_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the largest inner products with every fiftieth vector, in steps of 1/256."""
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    finite = ~F.exists("embedding", lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, data_dir, "embeddings").filter(finite).select("vec_id", steps.alias("vector"))
    return top_products.largest_products(vectors.filter(F.col("vec_id") % EVERY == 0), vectors, k=5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), rules)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other, and which one of them to keep."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"), NEAR)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document come from benchmark items, and from which."""
    found = decontamination.find_contamination(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents written as token ids, and what their files hold: where each
    document starts, its length and checksum. The tokenizer's folder is that of ``TOKENIZER_DIR``."""
    folder = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    token_files.write_token_files(read_table(spark, data_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), folder)
    return token_files.token_index(spark, folder, checksums=True)

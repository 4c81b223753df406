"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the stage before kept and returns those it
keeps; the last returns the packed pieces.  :func:`run` writes every stage's
result as Parquet under the shared work folder before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.llm import contamination, packing, quality, secrets, similarity
from bagspark.llm.storage import stored
from bagspark.llm.tokens import tokenizer_path
from bagspark.sources.tables import read_table

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the strict rules keep."""
    ledger = quality.judge(quality.measure(docs.select(*COLUMNS)))
    return quality.apply_policy(ledger, quality.STRICT).select(*COLUMNS)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: the one with the smallest id."""
    groups = similarity.similar_groups(docs)
    return similarity.keep_one(docs.select(*COLUMNS), groups)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages they share with the benchmark."""
    found = contamination.find_contamination(docs.select(*COLUMNS), read_table(spark, sf_dir, "benchmark"))
    return (found.withColumn("text", F.col("clean_text"))
            .withColumn("n_chars", F.when(F.col("n_hit") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*COLUMNS))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their secrets replaced by placeholders."""
    docs = docs.select(*COLUMNS)
    found = secrets.find_secrets(docs, F.col("source"), F.col("doc_id"))
    return secrets.redact(docs, found)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces with their places in sequences of 2048."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", benchmark_passages),
    ("secret scan", secret_scan),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

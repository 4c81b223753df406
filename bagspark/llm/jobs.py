"""The text operators applied to the tables of a dataset folder, each with its production settings.

Every job is a function of ``(spark, folder)`` that reads whole tables and
returns one row per document, page or piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bagspark.llm import binary, contamination, conversations, language, merkle, packing, pages, quality, repeats, secrets, shared_strings, sharding, similarity
from bagspark.llm.storage import stored
from bagspark.llm.tokens import tokenizer_path
from bagspark.session import work_path
from bagspark.sources.tables import read_table


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards along a Hilbert curve through language, source and size.

    The law is ``rows``: shards differ by one document at most.
    """
    text = F.coalesce("text", F.lit(""))
    docs = stored(read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), "lang", "source"), "sharding")
    ranked = stored(sharding.text_ranks(docs, {"lang": "lang_rank", "source": "source_rank"}), "sharding")
    dimensions = {name: F.col(name) for name in ("lang_rank", "source_rank", "size")}
    placed = sharding.hilbert_shards(ranked, dimensions, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve")


def join_similar(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its group of near copies: five-word shingles, Jaccard similarity of 0.8 or more."""
    return similarity.similar_groups(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document; its source counts as their owner, the document as their repository."""
    docs = read_table(spark, folder, "documents")
    found = secrets.find_secrets(docs, F.col("source"), F.col("doc_id"))
    keyed = docs.select("doc_id", secrets.row_key().alias("key")).join(found, "key", "left")
    spans = F.coalesce("spans", F.array().cast(found.schema["spans"].dataType))
    base = F.filter(spans, lambda s: s["named"])
    counts = [secrets.count_kind(spans, name).alias(f"n_{name}") for name in secrets.NAMED]
    return keyed.select("doc_id", *counts, F.sha2(secrets.listed(base), 256).alias("base_sha256"), secrets.listed(spans).alias("spans"),
                        F.size(F.filter(spans, lambda s: ~s["example"])).cast("long").alias("n_live"))


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_pages(read_table(spark, folder, "pages"))


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    ledger = quality.judge(quality.measure(read_table(spark, folder, "documents").select("doc_id", "text")))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         quality.rejected(quality.BASE).alias("base_failed"), (~quality.rejected(quality.STRICT)).alias("kept"), "failed_rules")


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur elsewhere too."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).drop("kept_text")


def remove_shared_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 50 bytes or more that an earlier document holds too."""
    return shared_strings.remove_shared_strings(read_table(spark, folder, "documents")).drop("kept")


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """The words of every document that also stand in a benchmark item, ten or more in a row."""
    found = contamination.find_contamination(
        read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"), clean=False)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items_sha256", (F.col("n_hit") > 0).alias("contaminated"))


def pack_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens; ``tokenizers`` is the folder of tokenizer files."""
    return packing.pack_documents(read_table(spark, folder, "documents"), tokenizer_path(tokenizers))


def write_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as binary token files under the shared work folder, read back."""
    root, tokenizer = work_path(spark, "tokens"), tokenizer_path(tokenizers)
    parts = binary.write_tokens(read_table(spark, folder, "documents"), root, tokenizer)
    return binary.read_tokens(spark, root, parts, tokenizer)


def predict_language(spark: SparkSession, folder: str, per_language: int = 500) -> DataFrame:
    """The language of every document, by a model fitted on about ``per_language`` labelled documents per language.

    A third of the documents, by a checksum of their id, is held out from fitting.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))
    model = language.fit(*language.sample_labelled(docs.where(F.crc32(F.col("doc_id").cast("string")) % 3 != 1), per_language))
    return language.predict_languages(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def prove_documents(docs: DataFrame) -> DataFrame:
    """A Merkle manifest of documents by source, against which the texts in ``received_text`` are checked."""
    own, received = (merkle.digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)]) for text in ("text", "received_text"))
    proven = merkle.manifest(docs, "source", "doc_id", own, received)
    siblings = F.array_join(F.transform("proof", lambda s: F.concat(s["before"], s["after"])), "")
    return proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), "folded_root", "verified")


def repair_conversations(turns: DataFrame, known: DataFrame) -> DataFrame:
    """Faults, least repair and repaired text of each conversation in ``known`` (``conv_id``), also of those without a turn."""
    plan = stored(conversations.plan_repairs(turns), "conversations")
    repaired = conversations.fingerprints(conversations.apply_repairs(turns, plan))
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")
    found = known.select("conv_id").distinct().join(plan, "conv_id", "left").join(repaired, "conv_id", "left")
    return found.select("conv_id", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
                        F.coalesce("repaired_sha256", F.sha2(F.lit(b""), 256)).alias("repaired_sha256"))

"""The corpus operators applied to the tables of a folder; each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartflow.llm import contamination, credentials, divergence, embeddings, jaccard, language, lines, online_packing, packing, perplexity, quality
from chartflow.llm.common import fold, prepare, table


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of those whose language is known."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    found = language.identify_languages(docs, docs.where(fold("doc_id", 4) != 2))
    rows = found.select("row.doc_id", "language")
    return rows.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "language.lang_pred", "language.score")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, from which items, and whether that makes it contaminated."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = contamination.scan_documents(docs, table(spark, data_dir, "benchmark"))
    items = F.array_sort(F.transform("hit.item_ids", lambda i: i.cast("string")))
    return found.select(
        "row.doc_id",
        "hit.n_words",
        "hit.n_hit",
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        contamination.contaminated(F.col("hit")).alias("contaminated"),
        F.arrays_zip("hit.start", "hit.end").alias("passages"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality of every document, learned from two thirds of the labelled ones."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    scored = quality.score_quality(docs, docs.where(fold("doc_id", 3) != 1), table(spark, data_dir, "labels"))
    rows = scored.select("row.doc_id", "score")
    return rows.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in every document: counts of the known forms, and all spans."""
    prepare(spark)
    docs = table(spark, data_dir, "documents")
    found = docs.select("doc_id", credentials.find_secrets(F.col("text")).alias("spans"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    known = F.filter("spans", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(credentials.listed(known), 256).alias("base_sha256"),
        credentials.listed(F.col("spans")).alias("spans"),
    )


def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of at most 4096; the tokenizer is in ``TOKENIZER_DIR``."""
    return packing.pack(table(spark, data_dir, "documents"), tokenizer_file())


def packed_in_one_pass(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's tokens placed in sequences of 2048 as the documents are read; the tokenizer is in ``TOKENIZER_DIR``."""
    return online_packing.pack_online(table(spark, data_dir, "documents"), tokenizer_file())


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the wording of every source differs from the others of its language, and by which terms."""
    return divergence.source_divergence(table(spark, data_dir, "documents"))


def unrepeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the three-line passages that occur earlier in the corpus."""
    cleaned = lines.remove_repeated_lines(table(spark, data_dir, "documents"))
    return cleaned.select("row.doc_id", "text", "n_lines", "n_removed")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that every document belongs to."""
    return jaccard.near_duplicates(table(spark, data_dir, "documents"))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near-duplicates every embedding has, its group, and whether it stands for the group."""
    return embeddings.near_duplicate_vectors(table(spark, data_dir, "embeddings"))


def text_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log probability of every document, learned from nine tenths of them."""
    scored = perplexity.score_documents(table(spark, data_dir, "documents"), fold("doc_id", 10) != 0)
    return scored.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), *scored.columns[1:])

"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept. Its result is
written to the shared work folder and read again, so a lost executor costs no
more than the stage at hand.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartflow.llm import contamination, jaccard, language, lines, packing
from chartflow.llm.common import prepare, stored, table


def keep_identified(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents in no language: NULL, empty, or without a letter.

    Without any labelled document no language can be told from another, and all texts with a letter stay.
    """
    prepare(spark)
    model = language.fit(docs)
    if not model.families:
        return docs.where(language.has_letter(F.col("text")))
    return docs.where(language.predict(F.col("text"), model)["lang_pred"] != language.UNDETERMINED)


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Removes passages that occur in earlier documents, and documents of which only white space was left.

    NULL and blank texts stay as they are. Rows with the same id are one document and remove nothing from each other.
    """
    cleaned = lines.remove_repeated_lines(docs).where(F.expr(r"n_removed = 0 OR text RLIKE r'(?U)\S'"))
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(row.alias("row")).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates.

    NULL and blank texts are in no group and stay, as do rows without an id. Rows with the same id stay or go together.
    """
    groups = jaccard.near_duplicates(docs)
    others = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_other")).distinct()
    return docs.join(others, docs["doc_id"] == others["_other"], "left_anti")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops documents of which benchmark passages are a twentieth or more; NULL and blank texts stay."""
    scanned = contamination.scan_documents(docs, table(spark, data_dir, "benchmark"))
    return scanned.where(~contamination.contaminated(F.col("hit"))).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places the documents' tokens in sequences of at most 4096; of a NULL text that is the closing token, and each row is a document."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("language_id", keep_identified),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs

"""From raw documents to token ids, in five stages.

Each stage takes the documents that the one before it kept and returns them
with the columns they came with, so stages can be left out or run alone. Only
the last returns token ids instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import decontamination, language, line_dedup, near_duplicates, tokens
from dockflow.session import read_table, saved


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents written in a language; those without a letter, null texts included, go.

    The same holds when no document names its language, so that none can be learned.
    """
    model = language.fit(docs, "text", "lang")
    if not model.languages:
        return docs.where(language.has_letter("text"))
    found = language.with_language(docs.select(F.struct("*").alias("doc"), "text"), model)
    return found.where(F.col("lang_pred") != language.UNKNOWN).select("doc.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the lines that an earlier one holds; those that lose all their text go."""
    found = line_dedup.deduplicated(docs.select(F.struct("*").alias("doc"), "doc_id", "text"))
    changed = F.col("n_dropped") > 0
    doc = F.when(changed, F.col("doc").withField("text", F.col("kept_text"))).otherwise(F.col("doc"))
    if "n_chars" in docs.columns:
        length = F.length("kept_text").cast(docs.schema["n_chars"].dataType)
        doc = F.when(changed, F.col("doc").withField("text", F.col("kept_text")).withField("n_chars", length)).otherwise(
            F.col("doc"))
    return found.where(~changed | F.col("kept_text").rlike(r"\S")).select(doc.alias("doc")).select("doc.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates."""
    copies = near_duplicates.near_duplicates(docs).where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that share no passage with an item of the ``benchmark`` table in ``root``."""
    return decontamination.decontaminated(docs, read_table(spark, root, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``doc_id``, ``token_ids`` and ``n_tokens`` of each document."""
    ids = tokens.encoded(docs.select("doc_id", "text"), tokens.multilingual_ranks())
    return ids.select("doc_id", "token_ids", F.size("token_ids").alias("n_tokens"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("tokens", encode_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of the documents in ``root`` that pass every stage."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, root), name.replace(" ", "-"))
    return docs

"""The text operators applied to a folder of tables.

Every function takes the session and the folder and returns one row per
document (or page) of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockflow.llm import (
    decontamination,
    language,
    line_dedup,
    near_duplicates,
    page_text,
    quality_model,
    quality_rules,
    sharding,
    tokens,
    toxicity,
    url_rules,
)
from dockflow.session import read_table, saved

#: Hosts and path beginnings that decide whether a page is taken.
URL_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Words that each document shares with benchmark items in runs of ten, and those items."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = decontamination.benchmark_matches(docs, read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "matches",
    )


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Class and number of near-duplicates (similarity 0.8 or more on five-word runs) of each document."""
    return near_duplicates.near_duplicates(read_table(spark, root, "documents"))


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of each document's BPE ids, and the digest of what they decode to."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return tokens.round_tripped(docs, tokens.multilingual_ranks()).select(
        "doc_id",
        F.expr("length(packed_ids) div 4").alias("n_tokens"),
        F.sha2("packed_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard of each document among eight, its place there, and its shard if there were nine."""
    key = F.col("doc_id")
    placed = saved(
        read_table(spark, root, "documents").select(
            "doc_id",
            (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
            F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
            F.lit("key").alias("law"),
            sharding.shard_of(key, sharding.shard_tree(8)).alias("shard"),
            sharding.shard_of(key, sharding.shard_tree(9)).alias("grown_shard"),
        ),
        "document-shards",
    )
    return sharding.with_slots(placed, "shard", ["doc_id", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block each page by the longest rule for its host and path."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.judged(read_table(spark, root, "pages"), rules)


def page_main_texts(spark: SparkSession, root: str) -> DataFrame:
    """Main text of each page, without the template of its site."""
    pages = read_table(spark, root, "pages").select("page_id", "url", "html")
    return page_text.with_main_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def _held_out(folds: int, fold: int):
    """Whether a document belongs to the part of the table that no model learns from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each document is of good quality, learned from two thirds of the labels."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    counted = saved(quality_rules.with_counts(docs).drop("text"), "text-counts")
    labels = read_table(spark, root, "labels").where(~_held_out(3, 1)).select("doc_id", "quality")
    model = quality_model.fit(counted.join(labels, "doc_id"), "quality", "doc_id")
    return quality_model.scored(counted, model).select(
        "doc_id", _held_out(3, 1).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learned from the named languages of two thirds of the table."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    model = language.fit(docs.where(~_held_out(3, 1)), "text", "lang")
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", _held_out(3, 1).alias("held_out"), "lang_pred", "score")


def documents_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of each document that another one keeps, and the digest of the remaining text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return line_dedup.deduplicated(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of each document, learned from confirmed toxic documents and unlabelled text."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    known = read_table(spark, root, "labels").where(~_held_out(5, 0))
    prior = known.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    model = toxicity.fit(docs, known.where("toxic = 1"), prior)
    return toxicity.scored(docs, model).select(
        "doc_id", _held_out(5, 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_by_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each document, and whether it passes the fixed rules and those with proven cutoffs per language."""
    docs = read_table(spark, root, "documents").select("doc_id", "text", "lang")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    counted = saved(quality_rules.with_counts(docs).drop("text").withColumn("base_failed", failed), "rule-counts")
    labels = read_table(spark, root, "labels").select("doc_id", "quality")
    cutoffs = quality_rules.proven_cutoffs(
        counted.join(labels, "doc_id").withColumn("good", F.col("quality") == 1), "good", "lang")
    return quality_rules.passes(cutoffs, counted, "lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.col("passed")).alias("kept"))

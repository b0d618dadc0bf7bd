"""The stages from raw documents to token ids (all texts are made up)."""

from __future__ import annotations

import random

import corpus_pipeline

rng = random.Random(31)


def prose(words: int = 80) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(words))


def test_each_stage_drops_what_it_is_for_and_keeps_clean_documents(spark, tmp_path):
    passage, shared, text = prose(20), prose(12), prose()
    near = text.split(" ")
    near[40] = "changed"
    texts = [prose(), prose(), text, text, " ".join(near), prose() + "\n" + shared, prose() + "\n" + shared,
             prose(30) + " " + passage + " " + prose(30), None, "", "12 34 !!", "Hi"]
    docs = spark.createDataFrame([(i, t, "aa" if i % 2 else None, "src", len(t or "")) for i, t in enumerate(texts)],
                                 "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, passage)], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    seen = {}
    left = docs
    for name, stage in corpus_pipeline.STAGES:
        left = stage(spark, left, str(tmp_path)).cache()
        seen[name] = {r.doc_id for r in left.collect()}
        if name != "tokens":
            assert left.columns == docs.columns and left.dtypes == docs.dtypes
        if name == "line dedup":
            row = left.where("doc_id = 6").first()
            assert row.text == texts[6].split("\n")[0] and row.n_chars == len(row.text)
    assert list(seen.values()) == [{0, 1, 2, 3, 4, 5, 6, 7, 11}, {0, 1, 2, 4, 5, 6, 7, 11}, {0, 1, 2, 5, 6, 7, 11},
                                   {0, 1, 2, 5, 6, 11}, {0, 1, 2, 5, 6, 11}]
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == seen["tokens"]


def test_an_empty_table_passes_every_stage(spark, tmp_path):
    spark.createDataFrame([], "doc_id bigint, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


def test_documents_stay_when_none_names_its_language(spark, tmp_path):
    texts = [prose(), prose(), None, "", "12 34 !!", "щ", "中文"]
    docs = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id bigint, text string, lang string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([], "item_id bigint, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {0, 1, 5, 6}
    assert {r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()} == {0, 1, 5, 6}

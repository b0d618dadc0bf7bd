"""Learned scores and proven cutoffs on small tables (all texts and labels are made up)."""

from __future__ import annotations

import math
import random

import numpy as np
from pyspark.sql import functions as F

from dockflow.llm import quality_model, quality_rules, toxicity

rng = random.Random(12)
WORDS = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(300)]


def prose(n: int = 60) -> str:
    return " ".join(rng.choices(WORDS, k=n)) + "."


def test_quality_is_learned_from_how_a_text_is_written(spark):
    good = [(i, prose(rng.randint(5, 200)), 1) for i in range(300)]
    bad = [(300 + i, prose().replace(" ", " ### "), 0) for i in range(150)] + [(450 + i, prose().upper(), 0) for i in range(150)]
    docs = spark.createDataFrame(good + bad, "doc_id bigint, text string, quality int")
    counted = quality_rules.with_counts(docs).cache()
    learned = quality_model.fit(counted.where("doc_id % 3 <> 0"), "quality", "doc_id")
    rows = quality_model.scored(counted.where("doc_id % 3 = 0"), learned).collect()
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in rows]) > 0.97
    odd = spark.createDataFrame([(None, None), (1, ""), (2, "x" * 100_000), (3, prose(50_000))], "doc_id bigint, text string")
    scores = quality_model.scored(quality_rules.with_counts(odd), learned).collect()
    assert len(scores) == 4 and all(0 <= r.score <= 1 for r in scores)


def test_quality_without_labels_or_with_one_label_is_constant(spark):
    docs = spark.createDataFrame([(1, "a b", 1), (2, None, None)], "doc_id bigint, text string, quality int")
    counted = quality_rules.with_counts(docs)
    for rows, expected in ((counted, 1.0), (counted.limit(0), 0.5)):
        model = quality_model.fit(rows, "quality", "doc_id")
        assert {r.score for r in quality_model.scored(counted, model).collect()} == {expected}


def test_rising_pools_neighbours_that_fall():
    assert quality_model.rising(np.array([1.0, 3.0, 2.0, 2.0, 5.0]), np.array([1.0, 1, 1, 2, 1])).tolist() == [1, 2.25, 2.25, 2.25, 5]


def test_toxic_words_are_learned_from_positives_and_unlabelled_text(spark):
    insults = ["zonk", "blurg", "quaz", "vroop"]

    def toxic():
        words = prose().split(" ")
        for _ in range(4):
            words.insert(rng.randrange(len(words)), rng.choice(insults))
        return " ".join(words)

    rows = [(i, toxic() if i % 5 == 0 else prose(), i % 5 == 0) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score boolean")
    known = docs.where("doc_id % 10 = 0 and doc_id < 1000").select("doc_id")
    model = toxicity.fit(docs.where("doc_id < 1000"), known, 0.2)
    held = toxicity.scored(docs.where("doc_id >= 1000").withColumnRenamed("score", "toxic"), model).collect()
    assert np.mean([(r.score >= 0.5) == r.toxic for r in held]) > 0.97
    odd = spark.createDataFrame([(None, None), (1, ""), (2, "zonk " * 50_000)], "doc_id bigint, text string")
    assert all(0 <= r.score <= 1 for r in toxicity.scored(odd, model).collect())
    harmless = toxicity.fit(docs, known.limit(0), 0.2)
    assert all(r.score < 0.01 for r in toxicity.scored(odd, harmless).collect())


def test_a_large_toxic_vocabulary_is_learned_whole(spark):
    insults = ["".join(rng.choices("pqrstuvwxyz", k=6)) for _ in range(200)]
    rows = [(i, prose() + " " + " ".join(rng.sample(insults, 6)) if i % 5 == 0 else prose()) for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    model = toxicity.fit(docs, docs.where("doc_id % 5 = 0").select("doc_id"), 0.2)
    assert np.mean(model.score([w.encode() for w in insults]) > model.score([b""])) > 0.9


def test_thousands_of_toxic_texts_with_many_rare_words_are_learned(spark):
    insults = ["".join(rng.choices("pqrstuvwxyz", k=6)) for _ in range(40)]

    def rare():
        return " ".join("".join(rng.choices("fghijklm", k=7)) for _ in range(40))

    rows = [(i, f"{prose(20)} {rare()} {' '.join(rng.sample(insults, 4)) if i % 4 == 0 else ''}") for i in range(18_000)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(8)
    model = toxicity.fit(docs.where("doc_id < 16000"), docs.where("doc_id % 4 = 0 and doc_id < 16000"), 0.25)
    scores = model.score([text.encode() for _, text in rows[16_000:]])
    assert np.mean((scores >= 0.5) == (np.arange(16_000, 18_000) % 4 == 0)) > 0.95


def test_binomial_bound_is_exact():
    def tail(k, n, p):
        return sum(math.comb(n, i) * p**i * (1 - p) ** (n - i) for i in range(k + 1))

    for n, k, p, error in ((100, 0, 0.05, 0.01), (100, 1, 0.05, 0.05), (500, 10, 0.05, 0.01), (500, 12, 0.05, 0.001), (40, 0, 0.05, 0.05), (0, 0, 0.05, 0.05)):
        assert quality_rules.rejection_bound_holds(k, n, p, error) == (k < p * n and tail(k, n, p) <= error)


def test_cutoffs_reject_junk_and_spare_good_texts_and_small_strata(spark):
    rows = [(i, prose(), "aa", 1) for i in range(2000)] + [(5000 + i, prose().replace(" ", " ### "), "aa", 0) for i in range(50)]
    rows += [(9000 + i, prose().replace(" ", " ### "), None, 1) for i in range(5)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, quality int")
    counted = quality_rules.with_counts(docs).withColumn("good", F.col("quality") == 1).cache()
    cutoffs = quality_rules.proven_cutoffs(counted, "good", "lang")
    by_lang = {r.lang: r for r in cutoffs.collect()}
    assert by_lang["aa"].symbols is not None and by_lang[None].symbols is None
    passed = quality_rules.passes(cutoffs, counted, "lang").collect()
    assert len(passed) == len(rows)
    assert not any(r.passed for r in passed if r.quality == 0)
    assert np.mean([r.passed for r in passed if r.quality == 1]) > 0.95
    assert quality_rules.proven_cutoffs(counted.limit(0), "good", "lang").count() == 0

"""Periodic runs against brute force on short made-up texts of few different words."""

from __future__ import annotations

import random

from dockflow.llm.periodic_runs import with_runs


def brute_runs(words):
    n, runs = len(words), {}
    for period in range(1, n // 4 + 1):
        start = 0
        while start + period < n:
            end = start + period
            while end < n and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                runs.setdefault((start, end - start), period)
            start = max(end - period + 1, start + 1)
    return sorted((s, n, p) for (s, n), p in runs.items())


def brute_collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def texts():
    rng = random.Random(3)
    yield from [None, "", " \n\t", "a", "a a a a a", "a a a a a a", "a\x00b " * 7, "é é x " * 4, "a b " * 4 + "a"]
    for _ in range(400):
        words = []
        while len(words) < rng.randint(1, 70):
            part = rng.choices("abc"[: rng.randint(1, 3)], k=rng.randint(1, 9))
            words += part * rng.choice([1, 1, 2, 4, 5, 9])
        yield rng.choice([" ", "\n", "  "]).join(words)
    yield " ".join(str(k % 700) for k in range(30_000))
    yield "z " * 20_000


def test_runs_agree_with_brute_force(spark):
    rows = list(enumerate(texts()))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows] + [(0, None, "x")], "doc_id int, text string, runs string")
    found = with_runs(docs).collect()
    assert len(found) == len(rows) + 1
    for row in found:
        words = (row.text or "").encode().split()
        words = [w.decode() for w in words]
        runs = [(r.start, r.length, r.period) for r in row.runs]
        if len(words) < 1000:
            assert runs == brute_runs(words), row.text
        assert row.collapsed_text == brute_collapsed(words, runs)
    long = {r.doc_id: r for r in found if r.doc_id >= len(rows) - 2}
    assert [tuple(r) for r in long[len(rows) - 2].runs] == [(0, 30_000, 700)]
    assert [tuple(r) for r in long[len(rows) - 1].runs] == [(0, 20_000, 1)]


def test_an_empty_table_has_no_runs(spark):
    assert with_runs(spark.createDataFrame([], "doc_id int, text string")).collect() == []

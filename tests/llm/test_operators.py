"""Text operators against brute force on small tables with odd rows (all texts are made up)."""

from __future__ import annotations

import os
import random
import re
import string
from array import array

import pytest
import tiktoken
from pyspark.sql import functions as F

from dockflow.llm import decontamination, language, line_dedup, near_duplicates, sharding, tokens, url_rules
from dockflow.llm.components import connected_components

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id bigint, text string, score string, n_words string, node string"


def prose(seed: int, words: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(words)]


def table(spark, texts):
    """Documents numbered from 0, with columns whose names clash with those that operators add."""
    return spark.createDataFrame([(i, t, "s", "n", "x") for i, t in enumerate(texts)], SCHEMA)


def lowered(text):
    return WORD.findall((text or "").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))


# Benchmark decontamination -------------------------------------------------


def brute_matches(texts, items, width=10):
    windows = {}
    for item, text in items:
        words = lowered(text)
        size = min(width, len(words))
        for k in range(len(words) - size + 1 if words else 0):
            windows.setdefault(tuple(words[k : k + size]), set()).add("" if item is None else str(item))
    out = []
    for text in texts:
        words, hit, found = lowered(text), set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if tuple(words[k : k + size]) in windows:
                    hit |= set(range(k, k + size))
                    found |= windows[tuple(words[k : k + size])]
        out.append((len(words), len(hit), sorted(found)))
    return out


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_benchmark_matches_agree_with_brute_force(spark, block_bytes):
    a, b, c = prose(1, 40), prose(2, 25), prose(3, 12)
    items = [(1, " ".join(a)), (2, " ".join(b)), (10, "Two, WORDS"), (3, " ".join(a[5:20])), (None, " ".join(c)), (4, ""), (5, None), (2, "ha " * 30)]
    texts = [
        None, "", "...", " ".join(a), " ".join(a[:9]), " ".join(a[3:13]).upper().replace("É", "é"), "x " + "\n".join(b[4:20]) + " y " + " ".join(a[7:19]),
        "one two words more", "two", " ".join(a[:15] + b[:15]), "ha " * 500, " ".join(prose(9, 30_000) + c), " ".join(a), " ".join(a[:10]) + "x",
    ]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontamination.benchmark_matches(table(spark, texts), benchmark, block_bytes=block_bytes).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_hit, r["items"]) for r in rows] == brute_matches(texts, items)
    longest = {r.doc_id: max((m.n_words for m in r.matches), default=0) for r in rows}
    assert longest[3] == 40 and longest[5] == 10 and longest[6] == 16
    if block_bytes == 1 << 20:
        clean = decontamination.decontaminated(table(spark, texts), benchmark)
        assert clean.columns == ["doc_id", "text", "score", "n_words", "node"]
        assert {r.doc_id for r in clean.collect()} == {i for i, m in enumerate(brute_matches(texts, items)) if not m[1]}


def test_an_empty_benchmark_or_table_gives_no_matches(spark):
    none = spark.createDataFrame([], "item_id bigint, text string")
    assert decontamination.benchmark_matches(table(spark, ["a b"]), none).first().n_hit == 0
    assert decontamination.benchmark_matches(table(spark, []), none).count() == 0


# Near-duplicates -----------------------------------------------------------


def brute_classes(texts, threshold=0.8):
    sets = []
    for text in texts:
        words = lowered(text)
        size = min(5, len(words))
        sets.append({tuple(words[k : k + size]) for k in range(len(words) - size + 1)} if words else set())
    label, links = list(range(len(texts))), [0] * len(texts)
    pairs = [(i, j) for i in range(len(texts)) for j in range(i)
             if sets[i] == sets[j] or len(sets[i] & sets[j]) >= threshold * len(sets[i] | sets[j]) - 1e-9]
    for i, j in pairs:
        links[i] += 1
        links[j] += 1
    for _ in texts:
        for i, j in pairs:
            label[i] = label[j] = min(label[i], label[j])
    return [(i, label[i], links[i]) for i in range(len(texts))]


def near_copies(rng, words, count, edits):
    out = []
    for _ in range(count):
        copy = list(words)
        for _ in range(rng.randint(0, edits)):
            copy[rng.randrange(len(copy))] = "".join(rng.choices("xyz", k=5))
        out.append(" ".join(copy))
    return out


@pytest.mark.parametrize("block", [near_duplicates.BLOCK, 6_000])
def test_near_duplicates_agree_with_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rng = random.Random(4)
    texts = [None, "", "!!", "one", "One.", "one two", None]
    texts += [" ".join(prose(seed, rng.randint(6, 80))) for seed in range(20)]
    texts += near_copies(rng, prose(50, 300), 40, 8) + near_copies(rng, prose(51, 120), 5, 2) + [texts[10]] * 3
    texts += [" ".join(prose(60, 20_000)), " ".join(prose(60, 20_000)[:-200])]
    got = near_duplicates.near_duplicates(table(spark, texts)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == brute_classes(texts)


def test_near_duplicates_of_an_empty_table_and_of_rows_without_ids(spark):
    assert near_duplicates.near_duplicates(table(spark, [])).count() == 0
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (1, "a b c")], "doc_id bigint, text string")
    assert [tuple(r) for r in near_duplicates.near_duplicates(docs).collect()] == [(1, 1, 1), (1, 1, 1)]


def test_components_of_paths_stars_and_loops(spark):
    edges = [(k, k + 1) for k in range(40)] + [(100, k) for k in range(101, 130)] + [(7, 7), (200, 200), (300, 301), (301, 300)]
    random.Random(2).shuffle(edges)
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()))
    assert got == {k: 0 for k in range(41)} | {k: 100 for k in range(100, 130)} | {300: 300, 301: 300}


def test_prefixes_are_shortened_to_the_target_recall():
    depth = near_duplicates.shared_depth(0.8, 0.999)
    found = [1 - (1 - 0.8**k) ** near_duplicates.TREES for k in (depth, depth + 1)]
    assert found[0] >= 0.999 > found[1]


# Tokens ----------------------------------------------------------------------


def test_ids_equal_those_of_the_library_and_decode_to_the_same_bytes(spark):
    ranks = tokens.multilingual_ranks()
    library = tokens._encoding(open(ranks, "rb").read())
    assert isinstance(library, tiktoken.Encoding)
    texts = [None, "", " ", "Don't  stop\n\n now 123 <|endoftext|>", "é́ 中文 😀\x00", "a" * 100_000, " " * 70_000 + "b", "w, x\n " * 40_000, "ab  c " * 20_000]
    encoded = tokens.encoded(table(spark, texts), ranks)
    rows = tokens.decoded(encoded, ranks).orderBy("doc_id").collect()
    for row, text in zip(rows, texts):
        assert row.token_ids == library.encode_ordinary(text or "")
        assert bytes(row.decoded) == (text or "").encode()
    for row in tokens.round_tripped(table(spark, texts), ranks).collect():
        text = texts[row.doc_id] or ""
        assert array("I", bytes(row.packed_ids)).tolist() == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()
    assert encoded.columns == [*table(spark, []).columns, "token_ids"]
    assert tokens.encoded(table(spark, []), ranks).count() == 0


# Shards ----------------------------------------------------------------------


def test_a_new_shard_takes_documents_only_into_itself(spark):
    ids = spark.range(20_000).select(F.col("id"), *(
        sharding.shard_of(F.col("id"), sharding.shard_tree(n)).alias(f"s{n}") for n in (8, 9, 10)))
    rows = ids.collect()
    for n in (9, 10):
        assert all(r[f"s{n}"] in (r[f"s{n - 1}"], n - 1) for r in rows)
    for n in (8, 9, 10):
        sizes = [sum(r[f"s{n}"] == s for r in rows) for s in range(n)]
        assert min(sizes) > 0.9 * len(rows) / n and max(sizes) < 1.1 * len(rows) / n


def test_weights_move_documents_only_into_the_heavier_branch(spark):
    def tree(weight):
        racks = [sharding.Branch(f"r{k}", (sharding.Branch(f"r{k}a", shard=2 * k), sharding.Branch(f"r{k}b", shard=2 * k + 1, own_weight=weight if k else 1.0)))
                 for k in range(2)]
        return sharding.Branch("root", tuple(racks))

    key = F.col("id")
    rows = spark.range(10_000).select(sharding.shard_of(key, tree(1.0)).alias("a"), sharding.shard_of(key, tree(3.0)).alias("b")).collect()
    assert all(r.b in (2, 3) for r in rows if r.a != r.b)
    assert 0.6 < sum(r.b in (2, 3) for r in rows) / len(rows) < 0.73


def test_slots_are_gapless_with_nulls_and_repeated_rows(spark, monkeypatch):
    monkeypatch.setattr(sharding, "SLOT_BLOCK", 50)
    rows = [(k % 3, k if k % 10 else None) for k in range(1000)] + [(1, 5)] * 20
    got = sharding.with_slots(spark.createDataFrame(rows, "shard int, id bigint"), "shard", ["id"]).collect()
    for shard in range(3):
        own = sorted(r.slot for r in got if r.shard == shard)
        assert own == list(range(sum(r[0] == shard for r in rows)))
    assert sharding.with_slots(spark.createDataFrame([], "shard int, id bigint"), "shard", ["id"]).count() == 0


# Urls --------------------------------------------------------------------------


def test_the_longest_rule_decides(spark):
    rules = [("net", "/", "block"), ("Example.net", "/en/", "allow"), ("example.com", "", "block"), ("example.com", "/a", "allow"),
             ("org", "/x", "allow"), ("org", "/x", "block")]
    cases = {
        "http://www.EXAMPLE.net/en/1?a=/b": ("example.net/en/", "allow"), "http://example.net/de/": ("net/", "block"),
        "http://example.net": (None, "allow"), "http://badexample.net/en/": ("net/", "block"), "http://example.com": ("example.com", "block"),
        "http://a.b.example.com/about": ("example.com/a", "allow"), "http://example.com#/a": ("example.com", "block"),
        "http://example.com:80/a": (None, "allow"), "http://w.org/xy": ("org/x", "block"), "example.net/en/": (None, "allow"),
        "http://u/?q=http://example.net/en/": (None, "allow"), "": (None, "allow"), None: (None, "allow"),
        "http://" + "a." * 5000 + "example.net/en/" + "b/" * 5000: ("example.net/en/", "allow"),
    }
    pages = spark.createDataFrame([(i, u, "r", "v") for i, u in enumerate(cases)] + [(0, next(iter(cases)), "r", "v")],
                                  "page_id bigint, url string, rule string, verdict string")
    got = url_rules.judged(pages, spark.createDataFrame(rules, "host string, path string, verdict string")).collect()
    assert len(got) == len(cases) + 1
    assert {r.page_id: (r.rule, r.verdict) for r in got} == dict(enumerate(cases.values()))
    none = spark.createDataFrame([], "host string, path string, verdict string")
    assert {r.verdict for r in url_rules.judged(pages, none, default="block").collect()} == {"block"}
    assert url_rules.judged(pages.limit(0), none).count() == 0


def test_pages_without_an_id_are_judged_by_their_url(spark):
    pages = spark.createDataFrame([(None, "http://a.net/"), (None, "http://a.org/"), (None, "http://a.net/"), (1, "http://a.net/")],
                                  "page_id bigint, url string")
    rules = spark.createDataFrame([("net", "/", "block")], "host string, path string, verdict string")
    got = [(r.page_id, r.host, r.rule, r.verdict) for r in url_rules.judged(pages, rules).collect()]
    assert sorted(got, key=str) == sorted(
        [(None, "a.net", "net/", "block")] * 2 + [(None, "a.org", None, "allow"), (1, "a.net", "net/", "block")], key=str)


# Lines -------------------------------------------------------------------------


def brute_lines(texts):
    def key(line):
        return line.strip(" \t\n\r\x0b\f").translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase))

    holders = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            holders.setdefault(key(line), set()).add(i)
    out = []
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [line for line in lines if len(key(line)) < 10 or min(holders[key(line)]) == i]
        out.append((len(lines), len(lines) - len(kept), "\n".join(kept)))
    return out


LINES = ["A line that many share", "  a LINE that many share\t", "short", "É" * 9, "é" * 10, "own line of text 1", ""]


@pytest.mark.parametrize("filter_bytes", [line_dedup.FILTER_BYTES, 0])
def test_repeated_lines_agree_with_brute_force(spark, monkeypatch, filter_bytes):
    monkeypatch.setattr(line_dedup, "FILTER_BYTES", filter_bytes)
    rng = random.Random(8)
    texts = [None, "", "\n\n", LINES[0], LINES[0], "\n".join(LINES * 2)]
    texts += ["\n".join(rng.choices([*LINES, *(f"line number {k} here" for k in range(30))], k=rng.randint(1, 12))) for _ in range(40)]
    texts += ["\n".join(f"long document, line {k % 7000}" for k in range(20_000))] * 2
    got = line_dedup.deduplicated(table(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_lines, r.n_dropped, r.kept_text) for r in got] == brute_lines(texts)
    assert got[0].text is None and got[0].score == "s"


def test_a_deleted_document_gives_its_lines_back(spark):
    docs = table(spark, [LINES[0], LINES[0], LINES[0] + "\nother text here", "other text here"])
    references = line_dedup.line_references(docs).cache()
    before = line_dedup.repeated_lines(references)
    left = line_dedup.without_documents(references, spark.createDataFrame([(0,), (3,)], "doc_id bigint"))
    after = line_dedup.repeated_lines(left)
    filters = line_dedup.updated_filters(None, 2, before)
    filters = line_dedup.updated_filters(filters, 2, after.limit(0), before.join(after, line_dedup.KEY, "left_anti"))
    rest = docs.where("doc_id in (1, 2)")
    got = line_dedup.without_repeated_lines(rest, left, after, filters, 2).orderBy("doc_id").collect()
    assert [r.kept_text for r in got] == [LINES[0], "other text here"]
    assert line_dedup.deduplicated(table(spark, [])).count() == 0


def test_a_document_without_an_id_keeps_its_lines(spark):
    docs = spark.createDataFrame([(None, LINES[0]), (1, LINES[0]), (2, LINES[0])], "doc_id bigint, text string")
    assert {r.doc_id: r.n_dropped for r in line_dedup.deduplicated(docs).collect()} == {None: 0, 1: 0, 2: 1}


def test_cuckoo_filter_finds_what_it_holds_and_forgets_what_is_removed():
    import numpy as np

    keys = np.random.default_rng(3).integers(-(2**63), 2**63 - 1, 40_000)
    held = line_dedup.CuckooFilter()
    assert held.insert(keys)
    assert held.contains(keys).all()
    held = line_dedup.CuckooFilter(held.to_bytes())
    held.remove(keys[:20_000])
    assert held.contains(keys[20_000:]).all()
    assert held.contains(keys[:20_000]).mean() < 0.01
    assert not held.insert(np.arange(80_000))


# Languages ---------------------------------------------------------------------


def test_languages_are_told_apart_and_texts_without_letters_are_not(spark):
    kinds = {"aa": "abcde", "bb": "vwxyz", "cc": "щжыэю"}
    rng = random.Random(6)

    def text(letters):
        return " ".join("".join(rng.choices(letters, k=5)) for _ in range(20)) + " 123!"

    rows = [(i, text(kinds[lang]), lang, "x") for i, lang in enumerate([*kinds] * 30)] + [(900, None, "aa", "x"), (901, "abc", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score string")
    model = language.fit(docs, "text", "lang", "doc_id")
    odd = [(None, None), (1, ""), (2, "12 !?"), (3, text("abcde").upper()), (4, "щ"), (5, text("vwxyz") * 2000)]
    got = language.with_language(spark.createDataFrame(odd, "doc_id bigint, text string"), model).collect()
    assert {r.doc_id: r.lang_pred for r in got} == {None: "und", 1: "und", 2: "und", 3: "aa", 4: "cc", 5: "bb"}
    assert all(0 <= r.score <= 1 for r in got)
    # A text's score does not depend on the texts beside it.
    assert model.predict(["abc"])[1][0] == model.predict(["vwx", "abc", "щжы"])[1][1]
    empty = language.fit(docs.limit(0), "text", "lang", "doc_id")
    assert language.with_language(docs, empty).select("lang_pred").distinct().collect()[0][0] == "und"


def test_languages_with_one_document_are_learned_from_a_large_table(spark):
    rare = [f"r{k}" for k in range(10)]
    often = spark.range(100_000).select("id", F.lit("abc").alias("text"), F.lit("aa").alias("lang"))
    once = spark.createDataFrame([(-1 - k, chr(0x4E00 + k) * 3, lang) for k, lang in enumerate(rare)], often.schema)
    model = language.fit(often.union(once), "text", "lang", "id")
    assert model.languages == ["aa", *rare]
    assert model.predict([chr(0x4E00 + k) * 3 for k in range(10)])[0] == rare


def test_tokenizer_folder_comes_from_the_environment():
    assert tokens.multilingual_ranks().startswith(os.environ["TOKENIZER_DIR"])

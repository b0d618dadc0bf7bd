"""Word splitting, windows and text statistics against plain Python."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from dockflow.llm.statistics import text_counts
from dockflow.llm.words import FOLDED_WORDS, SPACED_WORDS, chunks, split_words

TEXTS = st.lists(st.one_of(st.none(), st.text(alphabet="aAbé1 \n\t.#\x00", max_size=60)), max_size=6)


def plain_words(text, pattern):
    return re.findall(pattern, text or "")


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_words_and_windows_match_plain_python(texts):
    data = [None if t is None else t.encode() for t in texts]
    for classes, pattern, folded in ((FOLDED_WORDS, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", True), (SPACED_WORDS, r"[^\x20\x09-\x0D]+", False)):
        expected = [plain_words(re.sub("[A-Z]", lambda m: m[0].lower(), t or "") if folded else t, pattern) for t in texts]
        words = split_words(data, classes)
        assert words.counts.tolist() == [len(w) for w in expected]
        flat = [w for own in expected for w in own]
        assert len(set(zip(flat, words.hashes.tolist()))) == len(set(flat)) == len(set(words.hashes.tolist()))
        runs = [tuple(own[i : i + 3]) for own in expected for i in range(max(len(own) - 2, min(len(own), 1)))]
        hashes, at = words.windows(3)
        assert len(hashes) == len(at) == len(runs)
        assert len(set(zip(runs, hashes.tolist()))) == len(set(runs)) == len(set(hashes.tolist()))


@settings(max_examples=200, deadline=None)
@given(TEXTS)
def test_text_counts_match_plain_python(texts):
    got = text_counts([None if t is None else t.encode() for t in texts])
    for i, text in enumerate(t or "" for t in texts):
        words = plain_words(text, r"[^\x20\x09-\x0D]+")
        runs = Counter(tuple(words[k : k + 5]) for k in range(len(words) - 4))
        repeated = {k + j for k in range(len(words) - 4) if runs[tuple(words[k : k + 5])] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if plain_words(line, r"[^\x20\x09-\x0D]+")]
        expected = {"n_chars": len(text), "n_words": len(words), "word_chars": sum(map(len, words)), "n_symbols": text.count("#"),
                    "n_lines": text.count("\n") + 1, "n_dup_lines": len(lines) - len(set(lines)),
                    "n_repeat_words": len(repeated), "n_distinct_words": len(set(words)), "n_digits": text.count("1"),
                    "n_capitals": text.count("A"), "n_marks": text.count(".")}
        assert {name: int(values[i]) for name, values in got.items()} == expected


def test_chunks_cover_every_text_once():
    texts = [b"x" * n for n in (0, 5, 50, 3, 3, 200, 0)] + [None]
    parts = [texts[part] for part in chunks(texts, 20)]
    assert [t for part in parts for t in part] == texts
    assert np.max([len(part) for part in parts]) < len(texts)
    assert list(chunks([])) == []

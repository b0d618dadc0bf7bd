"""Spelling variants against brute force on made-up words."""

from __future__ import annotations

import random
import re
from collections import Counter

from dockflow.llm.spelling import spelling_variants


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(texts):
    counts = Counter()
    for text in texts:
        counts.update(re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 7 and n >= 2}
    around = {w: [o for o in counts if near(w, o)] for w in counts}
    forms = {}
    for w, others in around.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[w] = best if best and counts[best] >= 10 * counts[w] else None
    out = set()
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        out.add((w, forms[w], root, n, len(around[w]), counts.get(forms[w])))
    return out


def made_up_texts():
    rng = random.Random(4)
    texts = [None, "", "short Words", "aaaaaaa aaaaaaa aaaaaaaa aaaaaaaa aaaaaaaaa aaaaaaaaa", "É×÷éàçè É×÷éàçè é×÷éàçè é×÷éàçè"]
    # A chain of forms: each word is ten times as frequent as the one before.
    texts += ["kitchens " * 2, "kitchent " * 20 + "KITCHEND " * 3, "kitchant " * 200]
    for _ in range(60):
        base = "".join(rng.choices("abé", k=rng.randint(6, 15)))
        words = [base] * rng.choice([2, 30])
        for _ in range(12):
            i = rng.randrange(len(base))
            words += [base[:i] + rng.choice(["", "a", "b", base[i] * 2]) + base[i + 1 :]] * rng.choice([1, 2, 3])
        rng.shuffle(words)
        texts.append(rng.choice([" ", ", ", "1", "\n"]).join(words))
    return texts


def test_variants_agree_with_brute_force(spark):
    texts = made_up_texts()
    found = spelling_variants(spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")).collect()
    assert len(found) == len({r.word for r in found})
    assert {tuple(r) for r in found} == brute(texts)
    assert {r.word: r.root for r in found}["kitchens"] == "kitchant"


def test_an_empty_table_has_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "text string")).collect() == []

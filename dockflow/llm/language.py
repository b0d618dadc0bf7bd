"""Language identification by naive Bayes over hashed character n-grams."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.llm.words import chunks

BUCKETS = 1 << 15
LONGEST = 3
SMOOTHING = 0.1
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def ngrams(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the n-grams of each text, and where each text's begin and end.

    Letters count in lower case and everything else as a space. A text
    without letters has no n-grams. Places where an n-gram would run past its
    text hold BUCKETS.
    """
    lowered = [(t or "").lower() for t in texts]
    codes = np.frombuffer("\n".join([*lowered, ""]).encode("utf-32-le", "replace"), np.uint32)
    bounds = np.cumsum([0, *(len(t) + 1 for t in lowered)])
    letter = _letters()[codes]
    # Runs of other characters shrink to the one that ends a word, and count as a space.
    kept = letter | np.append(False, letter[:-1])
    codes, letter = np.where(letter, codes, 32).astype(np.uint32)[kept], letter[kept]
    bounds = np.append(0, np.cumsum(kept))[bounds]
    left = np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(codes))
    codes = np.append(codes, np.zeros(LONGEST, np.uint32))
    value, grams = np.zeros(len(letter), np.uint32), []
    for n in range(LONGEST):
        value = (value ^ codes[n : n + len(letter)]) * np.uint32(0x9E3779B1)
        value ^= value >> np.uint32(15)
        grams.append(np.where(left > n, value % np.uint32(BUCKETS), BUCKETS))
    return np.stack(grams), bounds


@dataclass
class LanguageModel:
    languages: list[str]
    log_shares: np.ndarray  # BUCKETS + 1 rows, the last of zeros, and a column per language

    def predict(self, texts: Sequence[str | None]) -> tuple[list[str], np.ndarray]:
        """Language and its posterior probability for each text; ``und`` and 0 without letters."""
        grams, bounds = ngrams(texts)
        filled = np.flatnonzero(np.diff(bounds) > 0)
        languages, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        if len(filled) and self.languages:
            logs = np.stack([np.add.reduceat(column[grams].sum(0), bounds[filled]) for column in self.log_shares.T], 1)
            best = logs.argmax(1)
            scores[filled] = 1 / np.exp(logs - logs.max(1, keepdims=True)).sum(1)
            for text, language in zip(filled, best):
                languages[text] = self.languages[language]
        return languages, scores


def fit(docs: DataFrame, text: str, lang: str, row_id: str | None = None) -> LanguageModel:
    """Learn n-gram shares from all documents with a non-null language.

    Every document counts, so a rare language is learned from a table of any
    size. Memory grows with the number of languages: 256 kB for each.
    ``row_id`` has no effect; callers may still name it.
    """
    known = docs.where(F.col(lang).isNotNull())

    def count(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for part in parts:
            for language, rows in part.groupby("lang"):
                texts = rows["text"].tolist()
                for piece in chunks(texts):
                    grams, _ = ngrams(texts[piece])
                    found = np.bincount(grams.ravel(), minlength=BUCKETS + 1)[:BUCKETS]
                    counts[language] = counts.get(language, 0) + found
        for language, found in counts.items():
            buckets = np.flatnonzero(found)
            yield pd.DataFrame({"lang": language, "bucket": buckets, "n": found[buckets]})

    rows = known.select(F.col(lang).alias("lang"), F.col(text).alias("text")).mapInPandas(
        count, "lang string, bucket int, n bigint").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(rows["lang"].unique())
    counts = np.full((BUCKETS, len(languages)), SMOOTHING)
    counts[rows["bucket"], np.searchsorted(languages, rows["lang"])] += rows["n"]
    shares = np.log(counts / counts.sum(0)).astype(np.float32) if languages else counts
    return LanguageModel(languages, np.vstack([shares, np.zeros((1, len(languages)))]).astype(np.float32))


def has_letter(text: str) -> Column:
    """Whether a text holds a letter, as ``ngrams`` counts them; false for null texts."""

    @F.pandas_udf("boolean")
    def found(texts: pd.Series) -> pd.Series:
        return pd.Series([any(map(str.isalpha, t or "")) for t in texts], dtype=bool)

    return found(text)


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (its probability) to each document."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, languages, scores = batch.tolist(), [], []
            for part in chunks(texts):
                found = shared.value.predict(texts[part])
                languages += found[0]
                scores += found[1].tolist()
            yield pd.DataFrame({"lang": languages, "score": scores})

    return docs.withColumn("_language", identify.asNondeterministic()(text)).withColumns(
        {"lang_pred": F.col("_language.lang"), "score": F.col("_language.score")}).drop("_language")

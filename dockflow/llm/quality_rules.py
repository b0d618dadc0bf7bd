"""Quality rules whose cutoffs are chosen so that few good texts are rejected.

Each rule rejects texts whose ratio is above a cutoff. Labelled texts decide
the cutoff: the strictest one of a fixed ladder is taken for which an exact
binomial bound, corrected for all cutoffs, rules and strata that are tried,
keeps the share of rejected good texts below the limit. A stratum with too
few labels to prove this gets no cutoff and loses no text to the rule.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.statistics import COUNTS, text_counts
from dockflow.llm.words import chunks

#: Ratios, each a count over another count.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "marks": ("n_marks", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}
CUTOFFS = [round(0.02 * k, 2) for k in range(1, 50)]


def with_counts(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts of ``statistics.text_counts`` as columns."""
    @F.pandas_udf(", ".join(f"{name} bigint" for name in COUNTS))
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            parts = [pd.DataFrame(text_counts(texts[part])) for part in chunks(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else pd.DataFrame(text_counts([]))

    counted = docs.withColumn("_counts", count.asNondeterministic()(F.col(text).cast("binary")))
    return counted.withColumns({name: F.col(f"_counts.{name}") for name in COUNTS}).drop("_counts")


def ratio(rule: str):
    count, of = RULES[rule]
    return F.col(count) / F.greatest(F.col(of), F.lit(1))


def rejection_bound_holds(rejected: int, good: int, limit: float, error: float) -> bool:
    """Whether ``rejected`` of ``good`` texts prove a rejection rate below ``limit``, wrong with probability ``error``.

    This is the one-sided exact binomial (Clopper-Pearson) bound: a rate of
    ``limit`` would give so few rejections with probability ``error`` at most.
    """
    if rejected >= limit * good:
        return False
    # log P(X = k) downwards from k = rejected; terms shrink, as k is below the mean.
    k = np.arange(rejected, -1, -1.0)
    logs = good * np.log1p(-limit) + _log_choose(good, rejected) + rejected * np.log(limit / (1 - limit)) + np.append(
        0.0, np.cumsum(np.log(k[:-1]) - np.log(good - k[:-1] + 1) - np.log(limit / (1 - limit))))
    return bool(np.exp(logs).sum() <= error)


def _log_choose(n: int, k: int) -> float:
    from math import lgamma

    return lgamma(n + 1) - lgamma(k + 1) - lgamma(n - k + 1)


def proven_cutoffs(counted: DataFrame, good: str, stratum: str, limit: float = 0.05, error: float = 0.05) -> DataFrame:
    """Strictest proven cutoff of each rule in each stratum: ``stratum``, and one column per rule, null if none.

    ``good`` is a boolean column, true for texts that should be kept. All
    rules together reject at most ``limit`` of the good texts of a stratum,
    in every stratum, with probability 1 - ``error``. A null stratum is one.
    """
    above = [F.sum((ratio(rule) > c).cast("long")).alias(f"{rule}_{i}") for rule in RULES for i, c in enumerate(CUTOFFS)]
    rows = counted.where(good).groupBy(stratum).agg(F.count("*").alias("good"), *above).collect()
    tests = len(rows) * len(RULES) * len(CUTOFFS)
    cutoffs = [
        (row[stratum], *(next((c for i, c in enumerate(CUTOFFS) if rejection_bound_holds(
            row[f"{rule}_{i}"], row["good"], limit / len(RULES), error / tests)), None) for rule in RULES))
        for row in rows
    ]
    return counted.sparkSession.createDataFrame(cutoffs, f"{stratum} string, " + ", ".join(f"{rule} double" for rule in RULES))


def passes(cutoffs: DataFrame, counted: DataFrame, stratum: str) -> DataFrame:
    """Add ``passed``: whether a text stays below every proven cutoff of its stratum."""
    limits = cutoffs.select(F.col(stratum).alias("_stratum"), *(F.col(rule).alias(f"_{rule}") for rule in RULES))
    below = F.lit(True)
    for rule in RULES:
        below &= F.coalesce(ratio(rule) <= F.col(f"_{rule}"), F.lit(True))
    return counted.join(limits, F.col(stratum).eqNullSafe(F.col("_stratum")), "left").withColumn("passed", below).drop(
        "_stratum", *(f"_{rule}" for rule in RULES))

"""A quality score for texts, learned from labels.

Statistics of a text are mapped to random Fourier features, whose products
approximate a Gaussian kernel. Tasks sum the normal equations of a ridge
regression over their rows, and an isotonic curve turns its output into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.statistics import COUNTS
from dockflow.session import saved

FEATURES = 256
RIDGE = 1.0
#: Labelled rows that a fit uses at most, about; more are thinned out by a hash of their id.
TRAINING_ROWS = 200_000
#: Tasks, and so partial sums sent to the driver, of a fit.
PARTIAL_SUMS = 8


def _statistics(rows: pd.DataFrame) -> np.ndarray:
    """Scale-free numbers from the counts of each text."""
    c = {name: rows[name].to_numpy(np.float64) for name in COUNTS}
    chars, words, lines = (np.maximum(c[n], 1) for n in ("word_chars", "n_words", "n_lines"))
    return np.stack([
        np.log1p(c["n_words"]), chars / words, np.log1p(words / lines),
        c["n_symbols"] / chars, c["n_capitals"] / chars, c["n_digits"] / chars, c["n_marks"] / chars,
        c["n_dup_lines"] / lines, c["n_repeat_words"] / words, c["n_distinct_words"] / words,
    ], axis=1)


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray | None = None
    outputs: np.ndarray | None = None  # of the regression, rising
    shares: np.ndarray | None = None  # of good texts at these outputs

    def features(self, rows: pd.DataFrame) -> np.ndarray:
        x = np.clip((_statistics(rows) - self.mean) / self.scale, -5, 5)
        rng = np.random.default_rng(11)
        angles = x @ rng.normal(0, 0.5, (x.shape[1], FEATURES)) + rng.uniform(0, 2 * np.pi, FEATURES)
        return np.column_stack([np.cos(angles) * np.sqrt(2 / FEATURES), np.ones(len(x))])

    def regression(self, rows: pd.DataFrame) -> np.ndarray:
        return self.features(rows) @ self.weights

    def score(self, rows: pd.DataFrame) -> np.ndarray:
        return np.interp(self.regression(rows), self.outputs, self.shares)


def rising(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest non-decreasing values (isotonic regression by pooling neighbours that fall)."""
    pools: list[list[float]] = []
    for value, weight in zip(values, weights):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v, w, n = pools.pop()
            last = pools[-1]
            last[0] = (last[0] * last[1] + v * w) / (last[1] + w)
            last[1] += w
            last[2] += n
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def fit(labelled: DataFrame, label: str, row_id: str) -> QualityModel:
    """Learn to tell label 1 from label 0 by the counts of ``quality_rules.with_counts``.

    Rows with a null label are ignored. A fifth of the rows calibrates the
    score. With one label only, or none, every score is that label, or 0.5.
    """
    rows = labelled.where(F.col(label).isNotNull()).select(*COUNTS, F.col(label).cast("double").alias("label"),
                                                          F.pmod(F.xxhash64(row_id), F.lit(1 << 20)).alias("draw"))
    total = rows.agg(F.count("*"), F.avg("label")).first()
    if not total[0] or total[1] in (0.0, 1.0):
        constant = 0.5 if total[1] is None else total[1]
        width = len(_statistics(pd.DataFrame({name: [0] for name in COUNTS}))[0])
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(FEATURES + 1), np.zeros(1), np.full(1, constant))
    if total[0] > TRAINING_ROWS:
        rows = rows.where(F.col("draw") < (1 << 20) * TRAINING_ROWS // total[0])
    rows = saved(rows, "quality-training").coalesce(PARTIAL_SUMS)

    moments = _summed(rows, lambda part: np.concatenate([
        [len(part)], _statistics(part).sum(0), (_statistics(part) ** 2).sum(0)]))
    first, second = np.split(moments[1:] / moments[0], 2)
    model = QualityModel(first, np.sqrt(np.maximum(second - first**2, 1e-9)))

    def equations(part: pd.DataFrame) -> np.ndarray:
        part = part[part["draw"] % 5 > 0]
        z = model.features(part)
        return np.append((z.T @ z).ravel(), z.T @ part["label"].to_numpy())

    size = FEATURES + 1
    sums = _summed(rows, equations)
    products = sums[: size * size].reshape(size, size)
    model.weights = np.linalg.solve(products + RIDGE * np.eye(size), sums[size * size:])

    edges = np.linspace(-0.5, 1.5, 401)

    def histogram(part: pd.DataFrame) -> np.ndarray:
        part = part[part["draw"] % 5 == 0]
        at = np.clip(np.searchsorted(edges, model.regression(part)), 0, 400)
        return np.append(np.bincount(at, minlength=401), np.bincount(at, part["label"].to_numpy(), minlength=401))

    counts, good = np.split(_summed(rows, histogram), 2)
    used = counts > 0
    # One more text with the average share in each place keeps scores off 0 and 1.
    model.outputs = edges[used] if used.any() else np.zeros(1)
    model.shares = rising((good[used] + total[1]) / (counts[used] + 1), counts[used]) if used.any() else np.full(1, total[1])
    return model


def _summed(rows: DataFrame, of) -> np.ndarray:
    """Sum of ``of(part)`` over all rows, added up within each task first."""
    def add(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for part in parts:
            values = of(part)
            total = values if total is None else total + values
        if total is not None:
            yield pd.DataFrame({"values": [np.asarray(total, np.float64).tobytes()]})

    return np.sum([np.frombuffer(r.values, np.float64) for r in rows.mapInPandas(add, "values binary").toPandas().itertuples()], axis=0)


def scored(counted: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability of label 1, to rows with counts."""
    shared = counted.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(rows: pd.DataFrame) -> pd.Series:
        return pd.Series(shared.value.score(rows))

    return counted.withColumn("score", score(F.struct(*COUNTS)))

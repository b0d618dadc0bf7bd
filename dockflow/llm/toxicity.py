"""A toxicity score learned from confirmed toxic texts and unlabelled ones.

Training minimises the non-negative positive-unlabelled risk. Unlabelled
texts stand for harmless ones once the share of toxic texts among them, the
class prior, is taken off; a batch in which that leaves less than nothing is
unlearned instead, which keeps the classifier from memorising the texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.words import FOLDED_WORDS, chunks, mixed, split_words
from dockflow.session import saved

BUCKETS = 1 << 20
#: Beginnings of words, in bytes, that are features beside whole words.
STEMS = (4, 5)
#: Standard errors by which a feature must be more frequent in toxic texts. Few texts need a low threshold to find
#: anything, many need a high one against chance, so a fit takes the one with the least risk on texts kept apart.
LEADS = (1.5, 2.0, 2.5, 3.0, 4.0, 5.0, 7.0)
#: One of this many training texts is kept apart to compare thresholds.
FOLDS = 4
#: Texts of each kind that a fit uses at most, about; more are thinned out by a hash of their id.
TRAINING_ROWS = 8_000


def text_features(texts: Sequence[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct features of each text, text after text, and the text of each."""
    words = split_words(texts, FOLDED_WORDS)
    kinds = [(words.hashes, words.texts())]
    for length in STEMS:
        stems = split_words(texts, FOLDED_WORDS, length)
        kinds.append((stems.hashes + np.uint64(length), stems.texts()))
    feature = np.concatenate([mixed(h) % np.uint64(BUCKETS) for h, _ in kinds]).astype(np.int64)
    pairs = np.unique(np.concatenate([t for _, t in kinds]) * BUCKETS + feature)
    return pairs % BUCKETS, pairs // BUCKETS


@dataclass
class ToxicityModel:
    features: np.ndarray  # sorted buckets
    weights: np.ndarray
    bias: float

    def score(self, texts: Sequence[bytes | None]) -> np.ndarray:
        feature, text = text_features(texts)
        at, known = _among(self.features, feature)
        sums = np.bincount(text[known], self.weights[at[known]], minlength=len(texts))
        return 1 / (1 + np.exp(-np.clip(sums + self.bias, -30, 30)))


def _among(features: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(features):
        return np.zeros(len(feature), np.int64), np.zeros(len(feature), bool)
    at = np.minimum(np.searchsorted(features, feature), len(features) - 1)
    return at, features[at] == feature


def fit(docs: DataFrame, positives: DataFrame, prior: float, doc_id: str = "doc_id", text: str = "text") -> ToxicityModel:
    """Learn from the documents whose ``doc_id`` is in ``positives``, and from all as unlabelled text.

    ``prior`` is the share of toxic texts among all. Without positives every
    score is 0.
    """
    ids = positives.select("doc_id").distinct()
    count, total = ids.count(), docs.count()
    if not count or not total:
        return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -30.0)
    draw = F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(1 << 20))
    chosen = ids.where(draw < _share(count)).select("doc_id", F.lit(True).alias("toxic"))
    # The chosen ids number about TRAINING_ROWS, however many there are.
    # Unlabelled text is drawn from all documents, so its share of toxic ones is the prior.
    kinds = F.array_compact(F.array(F.when(F.col("toxic"), True), F.when(draw < _share(total), False)))
    apart = F.coalesce(F.pmod(F.xxhash64(F.lit("fold"), "doc_id"), F.lit(FOLDS)) == 0, F.lit(False))
    sample = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")).join(
        F.broadcast(chosen), "doc_id", "left").select("text", apart.alias("apart"), F.explode(kinds).alias("toxic"))
    sample = saved(sample, "toxicity-training")

    def count_features(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            toxic, texts = part["toxic"].to_numpy(), part["text"].tolist()
            for piece in chunks(texts, 16 << 20):
                feature, owner = text_features(texts[piece])
                held = np.unique(feature * 2 + toxic[piece][owner], return_counts=True)
                yield pd.DataFrame({"feature": held[0] // 2, "toxic": held[0] % 2 == 1, "n": held[1]})

    learned = sample.where("not apart").drop("apart")
    sizes = {r["toxic"]: r["count"] for r in learned.groupBy("toxic").count().collect()}

    def share(kind: bool):
        return F.sum(F.when(F.col("toxic") == kind, F.col("n")).otherwise(0)) / max(sizes.get(kind, 0), 1)

    # Features that toxic texts hold more often, by how many standard errors.
    p, u = F.col("p"), F.col("u")
    error = F.sqrt((p * (1 - p) + 1e-9) / max(sizes.get(True, 0), 1) + (u * (1 - u) + 1e-9) / max(sizes.get(False, 0), 1))
    best = learned.mapInPandas(count_features, "feature bigint, toxic boolean, n bigint").groupBy("feature").agg(
        share(True).alias("p"), share(False).alias("u")).withColumn("lead", (p - u) / error).where(
        F.col("lead") > LEADS[0])
    leading = best.select("feature", "lead").toPandas().sort_values("feature")
    features, lead = leading["feature"].to_numpy(), leading["lead"].to_numpy()

    def encode(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            texts = part["text"].tolist()
            for piece in chunks(texts, 16 << 20):
                feature, owner = text_features(texts[piece])
                at, known = _among(features, feature)
                ends = np.searchsorted(owner[known], np.arange(1, len(texts[piece])))
                held = np.split(at[known].astype(np.int32), ends)
                yield pd.DataFrame({"toxic": part["toxic"].to_numpy()[piece], "apart": part["apart"].to_numpy()[piece],
                                    "held": [h.tobytes() for h in held]})

    rows = sample.mapInPandas(encode, "toxic boolean, apart boolean, held binary").toPandas().sort_values(
        ["toxic", "apart", "held"])
    held = [np.frombuffer(h, np.int32) for h in rows["held"]]
    chosen_lead = _best_lead(held, rows["toxic"].to_numpy(), rows["apart"].to_numpy(), lead, prior)
    held = _narrowed(held, lead > chosen_lead)
    features = features[lead > chosen_lead]
    positive, unlabelled = ([h for h, toxic in zip(held, rows["toxic"]) if toxic == kind] for kind in (True, False))
    return ToxicityModel(features, *train(positive, unlabelled, len(features), prior))


def _narrowed(held: Sequence[np.ndarray], kept: np.ndarray) -> list[np.ndarray]:
    """Features of each text among the kept ones, numbered anew."""
    number = np.cumsum(kept) - 1
    return [number[h[kept[h]]] for h in held]


def _best_lead(held: Sequence[np.ndarray], toxic: np.ndarray, apart: np.ndarray, lead: np.ndarray, prior: float) -> float:
    """The threshold of LEADS whose classifier has the least risk on texts kept apart; the lowest if there are none."""
    groups = [np.flatnonzero((toxic == kind) & (apart == side)) for side in (False, True) for kind in (True, False)]
    if not all(map(len, groups)):
        return LEADS[0]
    risks = []
    for least in LEADS:
        narrow = _narrowed(held, lead > least)
        positive, unlabelled, *tested = ([narrow[i] for i in group] for group in groups)
        weights, bias = train(positive, unlabelled, int((lead > least).sum()), prior)
        # Mean scores of toxic and of unlabelled texts.
        p, u = (np.mean([1 / (1 + np.exp(-np.clip(weights[h].sum() + bias, -30, 30))) for h in texts]) for texts in tested)
        risks.append(prior * (1 - p) + max(u - prior * p, 0))
    return LEADS[int(np.argmin(risks))]


def _share(count: int) -> int:
    return min(1 << 20, (1 << 20) * TRAINING_ROWS // count + 1)


def train(positive: Sequence[np.ndarray], unlabelled: Sequence[np.ndarray], width: int, prior: float, steps: int = 600,
          batch: int = 512, rate: float = 0.05, decay: float = 1e-5) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier with the least non-negative positive-unlabelled risk.

    Both inputs hold, for each text, which of the ``width`` features it has. The loss is the
    sigmoid loss, and Adam takes the steps.
    """
    rng = np.random.default_rng(5)
    w = np.zeros(width + 1)
    w[-1] = -1.0
    first, second = np.zeros_like(w), np.zeros_like(w)
    if not len(unlabelled):
        return w[:-1], 30.0

    def harmless_loss(texts: Sequence[np.ndarray]) -> tuple[float, np.ndarray]:
        """Mean loss of texts taken as harmless, and its gradient; taken as toxic, both turn round."""
        picked = [texts[k] for k in rng.integers(0, len(texts), batch)]
        feature, text = np.concatenate(picked), np.repeat(np.arange(batch), [len(p) for p in picked])
        sums = np.bincount(text, w[feature], minlength=batch) + w[-1]
        loss = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
        pull = loss * (1 - loss) / batch
        return loss.mean(), np.append(np.bincount(feature, pull[text], minlength=width), pull.sum())

    for step in range(1, steps + 1):
        p_loss, p_slope = harmless_loss(positive)
        u_loss, u_slope = harmless_loss(unlabelled)
        gradient = u_slope - 2 * prior * p_slope if u_loss >= prior * p_loss else prior * p_slope - u_slope
        gradient[:-1] += decay * w[:-1]
        first = 0.9 * first + 0.1 * gradient
        second = 0.999 * second + 0.001 * gradient**2
        w -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return w[:-1], float(w[-1])


def scored(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score``, from 0 to 1, to each document; a text without words has the score of no evidence."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            texts = batch.tolist()
            parts = [shared.value.score(texts[part]) for part in chunks(texts)]
            yield pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    return docs.withColumn("score", score.asNondeterministic()(F.col(text).cast("binary")))

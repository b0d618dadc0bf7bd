"""Documents whose sets of word runs overlap, found with banded MinHash.

Each document gets TREES bands of MinHash values, hashed to one number per
band. Documents that agree in some band are candidates. A band holds as many
values as it can while a pair at the threshold still agrees in one with the
target probability. Candidates that hang together are then compared with each
other exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.components import connected_components
from dockflow.llm.words import FOLDED_WORDS, chunks, split_words
from dockflow.session import saved

#: Bands of each document, and the most MinHash values that a band holds.
TREES = 24
LABEL = 12
#: Weight of the documents that are compared in one block; a document weighs its words plus ROW.
BLOCK = 1_000_000
ROW = 500

_multipliers = np.random.default_rng(7).integers(0, 2**63, TREES * LABEL, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shared_depth(threshold: float, recall: float, trees: int = TREES, label: int = LABEL) -> int:
    """Most values per band at which a pair at the threshold agrees in some band with the target probability."""
    depth = label
    while depth > 1 and 1 - (1 - threshold**depth) ** trees < recall:
        depth -= 1
    return depth


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    width: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999,
) -> DataFrame:
    """Group documents whose sets of ``width``-word runs have a Jaccard similarity of ``threshold`` or more.

    Returns ``doc_id``, ``class_id`` (smallest id of the documents that links
    connect to this one) and ``n_links`` (other documents that reach the
    threshold with it). Words are as in ``decontamination``; a text of fewer
    than ``width`` words is one run. Documents without words, null texts
    included, equal each other. Ids are integers: rows without one are left
    out, and repeated rows count as copies and repeat in the result. Other
    columns are ignored.

    Documents with the same set are compared once, as one. The others are
    compared only within connected candidates, in blocks of bounded size, and
    only counts and one link per document and block leave a block.
    """
    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text")).where(
        "doc_id is not null")
    depth = shared_depth(threshold, recall)
    signed = saved(source.select("doc_id", _signer(width, depth)("text").alias("s")).select("doc_id", "s.*"), "signatures")
    sets = saved(
        signed.groupBy("set_a", "set_b", "n_words").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")),
        "distinct-sets",
    )
    nodes = signed.join(sets.withColumnRenamed("node", "doc_id"), ["doc_id", "set_a", "set_b", "n_words"])
    prefixes = nodes.where("n_words > 0").select("doc_id", F.posexplode("prefixes").alias("tree", "prefix"))
    shared = prefixes.groupBy("tree", "prefix").agg(F.min("doc_id").alias("b"), F.count("*").alias("n")).where("n > 1")
    candidates = connected_components(
        prefixes.join(shared, ["tree", "prefix"]).select(F.col("doc_id").alias("a"), "b"))
    blocks = _blocks(candidates, sets)
    texts = source.withColumnRenamed("doc_id", "node").join(blocks, "node")
    compared = saved(
        texts.groupBy("group", "row", "column").applyInPandas(
            _comparer(width, threshold), "node bigint, links bigint, nearest bigint"),
        "links",
    )
    links = compared.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(compared.select(F.col("node").alias("a"), F.col("nearest").alias("b")))
    described = (
        sets.join(links, "node", "left").join(classes, "node", "left")
        .select("set_a", "set_b", "n_words", F.coalesce("component", "node").alias("class_id"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    )
    return signed.select("doc_id", "set_a", "set_b", "n_words").join(described, ["set_a", "set_b", "n_words"]).select(
        "doc_id", "class_id", "n_links")


def _signer(width: int, depth: int):
    multipliers = _multipliers.reshape(TREES, LABEL)[:, :depth]

    @F.pandas_udf("n_words int, set_a bigint, set_b bigint, prefixes array<bigint>")
    def sign(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            yield pd.concat([_signatures(texts[part], width, multipliers) for part in chunks(texts)] or
                            [_signatures([], width, multipliers)], ignore_index=True)

    return sign.asNondeterministic()


def _run_sets(texts: list[bytes | None], width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct runs of each text, text after text: hashes, their texts, and the words of each text."""
    words = split_words(texts, FOLDED_WORDS)
    runs, at = words.windows(width)
    text = words.texts()[at]
    order = np.lexsort((runs, text))
    runs, text = runs[order], text[order]
    new = np.append(True, (np.diff(text) > 0) | (runs[1:] != runs[:-1]))[: len(runs)]
    return runs[new], text[new], words.counts


def _signatures(texts: list[bytes | None], width: int, multipliers: np.ndarray) -> pd.DataFrame:
    runs, text, counts = _run_sets(texts, width)
    filled, first = np.unique(text, return_index=True)
    sums = np.zeros((2, len(texts)), np.uint64)
    prefixes = np.zeros((len(texts), len(multipliers)), np.uint64)
    if len(runs):
        sums[0, filled] = np.add.reduceat(runs, first)
        sums[1, filled] = np.add.reduceat(runs * (runs >> np.uint64(32) | np.uint64(1)), first)
        for tree, row in enumerate(multipliers):
            label = np.zeros(len(filled), np.uint64)
            for m in row:
                least = np.minimum.reduceat(runs * m, first)
                label = (label ^ (least >> np.uint64(7))) * np.uint64(0x9E3779B97F4A7C15)
            prefixes[filled, tree] = label
    return pd.DataFrame({
        "n_words": counts.astype(np.int32), "set_a": sums[0].view(np.int64), "set_b": sums[1].view(np.int64),
        "prefixes": list(prefixes.view(np.int64)),
    })


def _blocks(candidates: DataFrame, sets: DataFrame) -> DataFrame:
    """Deal connected candidates to blocks that compare at most about twice BLOCK.

    A large component is cut into parts by hash, and each pair of parts is a
    block; small components share blocks.
    """
    weighed = candidates.join(sets.select("node", "n_words", "copies"), "node")
    sizes = weighed.groupBy("component").agg(F.sum(F.col("n_words") + ROW).alias("size")).withColumn(
        "parts", F.ceil(F.col("size") / BLOCK))
    small = sizes.where("parts = 1").agg(F.sum("size")).first()[0] or 0
    shares = -(-small * 2 // BLOCK) or 1
    part = F.pmod(F.xxhash64("node"), "parts")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return weighed.join(sizes, "component").select(
        "node", "copies", part.alias("part"), other.alias("other"),
        F.when(F.col("parts") > 1, F.col("component")).otherwise(
            -1 - F.pmod(F.xxhash64("component"), F.lit(shares))).alias("group"),
    ).select("node", "copies", "part", "group", F.least("part", "other").alias("row"),
             F.greatest("part", "other").alias("column"))


def _comparer(width: int, threshold: float):
    def compare(block: pd.DataFrame) -> pd.DataFrame:
        block = block.drop_duplicates("node").sort_values("node", ignore_index=True)
        runs, text, _ = _run_sets(block["text"].tolist(), width)
        similar = _similar(runs, text, len(block), threshold)
        if block["row"].iat[0] != block["column"].iat[0]:
            part = block["part"].to_numpy()
            similar &= part[:, None] != part
        linked = similar.any(axis=1)
        similar, block = similar[np.ix_(linked, linked)], block[linked]
        label = np.arange(len(block))
        while len(block):
            least = np.minimum(label, np.where(similar, label, len(label)).min(axis=1))
            if (least == label).all():
                break
            label = least
        nodes = block["node"].to_numpy()
        return pd.DataFrame({"node": nodes, "links": similar @ block["copies"].to_numpy(), "nearest": nodes[label]})

    return compare


def _similar(runs: np.ndarray, text: np.ndarray, n: int, threshold: float) -> np.ndarray:
    """Which of n texts reach the Jaccard threshold with which others."""
    order = np.argsort(runs, kind="stable")
    runs, owner = runs[order], text[order]
    column = np.cumsum(np.append(False, runs[1:] != runs[:-1])[: len(runs)])
    holders = np.bincount(column)
    common = np.zeros((n, n), np.float32)
    # Runs of many texts as matrix products, of few texts pair by pair.
    often = holders[column] > 32
    if often.any():
        _, dense = np.unique(column[often], return_inverse=True)
        for start in range(0, dense[-1] + 1, 4096):
            within = (dense >= start) & (dense < start + 4096)
            has = np.zeros((n, 4096), np.float32)
            has[owner[often][within], dense[within] - start] = 1
            common += has @ has.T
    column, owner = column[~often], owner[~often]
    for gap in range(1, 32):
        same = np.flatnonzero(column[gap:] == column[:-gap])
        if not len(same):
            break
        np.add.at(common, (owner[same], owner[same + gap]), 1)
        np.add.at(common, (owner[same + gap], owner[same]), 1)
    size = np.bincount(text, minlength=n)
    union = size[:, None] + size - common
    similar = common >= threshold * union - 1e-6 * union
    np.fill_diagonal(similar, False)
    return similar & (common > 0)

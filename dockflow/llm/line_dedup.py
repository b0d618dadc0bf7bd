"""Removal of lines that several documents share, kept reversible.

A table of references holds one row for each line key of each document.
Adding a document adds its rows and deleting it removes them, so what is
repeated is always counted exactly, and a line comes back when the document
that kept it goes. Cuckoo filters, one per shard of the key space, hold the
repeated keys in two bytes each. They spare documents without a repeated
line every join, and take insertions and deletions like the table.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockflow.session import saved


SHORTEST = 10
#: Buckets of a filter, of four fingerprints each; a power of two.
BUCKETS = 1 << 14
SLOTS = 4
KICKS = 500
#: Filters that may be sent to every task together; more are not used, which changes no result.
FILTER_BYTES = 64 << 20

KEY = ["key_high", "key_low"]


class CuckooFilter:
    """A set of 64-bit keys that may say yes to a few others, but never no to its own."""

    def __init__(self, data: bytes | None = None):
        self.slots = np.zeros((BUCKETS, SLOTS), np.uint16) if data is None else \
            np.frombuffer(data, np.uint16).reshape(-1, SLOTS).copy()

    def to_bytes(self) -> bytes:
        return self.slots.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = np.asarray(keys).astype(np.int64).view(np.uint64)
        prints = ((keys >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
        first = (keys % np.uint64(len(self.slots))).astype(np.int64)
        return prints, first, self._other(first, prints)

    def _other(self, bucket, prints):
        return bucket ^ ((np.asarray(prints).astype(np.int64) * 0x5BD1) & (len(self.slots) - 1))

    def contains(self, keys: np.ndarray) -> np.ndarray:
        prints, first, second = self._places(keys)
        return ((self.slots[first] == prints[:, None]) | (self.slots[second] == prints[:, None])).any(axis=1)

    def insert(self, keys: np.ndarray) -> bool:
        """Add keys; false if they no longer fit, after which the filter must be thrown away."""
        rng = np.random.default_rng(1)
        for mark, first, second in zip(*self._places(keys)):
            for bucket in (first, second):
                free = np.flatnonzero(self.slots[bucket] == 0)
                if len(free):
                    self.slots[bucket, free[0]] = mark
                    break
            else:
                bucket = second
                for _ in range(KICKS):
                    slot = rng.integers(SLOTS)
                    mark, self.slots[bucket, slot] = self.slots[bucket, slot], mark
                    bucket = self._other(bucket, mark)
                    free = np.flatnonzero(self.slots[bucket] == 0)
                    if len(free):
                        self.slots[bucket, free[0]] = mark
                        break
                else:
                    return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Take out keys that were inserted before."""
        for mark, first, second in zip(*self._places(keys)):
            for bucket in (first, second):
                held = np.flatnonzero(self.slots[bucket] == mark)
                if len(held):
                    self.slots[bucket, held[0]] = 0
                    break


def line_keys(text: bytes | None) -> tuple[list[bytes], list[bytes | None]]:
    """Lines of a text, and the 128-bit key of each: null if it has fewer than SHORTEST characters.

    White space at both ends and the case of A-Z don't count.
    """
    lines = (text or b"").split(b"\n")
    keys: list[bytes | None] = []
    for line in lines:
        line = line.strip().lower()
        short = len(line) < SHORTEST or len(line) < 4 * SHORTEST and len(line.decode("utf-8", "replace")) < SHORTEST
        keys.append(None if short else xxhash.xxh3_128_digest(line))
    return lines, keys


def _halves(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), ">i8").astype(np.int64).reshape(-1, 2)


def line_references(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document and distinct key of its lines: ``doc_id``, ``key_high``, ``key_low``.

    Ids are integers. A document without one has no rows: it keeps all of its
    lines and takes none from others.
    """
    def refer(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            keys = [list({k for k in line_keys(t)[1] if k}) for t in part["text"]]
            halves = _halves([k for own in keys for k in own])
            owners = np.repeat(part["doc_id"].to_numpy(), [len(own) for own in keys])
            yield pd.DataFrame({"doc_id": owners, "key_high": halves[:, 0], "key_low": halves[:, 1]})

    source = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).cast("binary").alias("text"))
    return source.where("doc_id is not null").mapInPandas(
        refer, "doc_id bigint, key_high bigint, key_low bigint").distinct()


def without_documents(references: DataFrame, removed: DataFrame) -> DataFrame:
    """References after the documents with the given ``doc_id`` are deleted."""
    return references.join(removed.select("doc_id"), "doc_id", "left_anti")


def repeated_lines(references: DataFrame) -> DataFrame:
    """Exact counts of the keys that two or more documents hold, and the smallest of these documents."""
    counts = references.groupBy(*KEY).agg(F.count("*").alias("documents"), F.min("doc_id").alias("keeper"))
    return counts.where("documents > 1")


def shard_of_key(shards: int) -> Column:
    return F.pmod(F.col("key_high"), F.lit(shards)).cast("int")


def updated_filters(filters: DataFrame | None, shards: int, repeated: DataFrame, no_longer: DataFrame | None = None) -> DataFrame:
    """Filters (``shard``, ``filter``) after keys became repeated, or are so no longer.

    A null filter stands for one that overflowed: it says yes to every key.
    A new index with more shards makes it useful again.
    """
    spark = repeated.sparkSession
    changes = repeated.select(shard_of_key(shards).alias("shard"), "key_low", F.lit(True).alias("added"))
    if no_longer is not None:
        changes = changes.union(no_longer.select(shard_of_key(shards), "key_low", F.lit(False)))
    if filters is None:
        filters = spark.range(shards).select(F.col("id").cast("int").alias("shard"), F.lit(CuckooFilter().to_bytes()).alias("filter"))

    def update(held: pd.DataFrame, changed: pd.DataFrame) -> pd.DataFrame:
        data = held["filter"].iat[0]
        if data is not None and len(changed):
            own = CuckooFilter(data)
            own.remove(changed["key_low"][~changed["added"]].to_numpy())
            data = own.to_bytes() if own.insert(changed["key_low"][changed["added"]].to_numpy()) else None
        return pd.DataFrame({"shard": [held["shard"].iat[0]], "filter": [data]})

    return filters.groupBy("shard").cogroup(changes.groupBy("shard")).applyInPandas(update, "shard int, filter binary")


def filter_shards(keys: int) -> int:
    """Shards that hold so many keys with room to spare."""
    return keys // (BUCKETS * SLOTS // 2) + 1


def without_repeated_lines(docs: DataFrame, references: DataFrame, repeated: DataFrame, filters: DataFrame, shards: int,
                           doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Drop lines that an earlier document holds; other lines stay in their order.

    A key of at least SHORTEST characters that two or more documents hold
    keeps its lines only in the smallest ``doc_id``. Adds ``n_lines`` (before),
    ``n_dropped`` and ``kept_text`` to ``docs``. A null or empty text is one
    empty line. Ids must be distinct: rows that share one count as one
    document, and keep their common lines.

    Documents in which the filters find no repeated key pass at once. The
    others are joined with their own keys among the repeated ones.
    """
    known = _shared_filters(filters, shards)
    lines = F.size(F.split(F.coalesce(text, F.lit("")), "\n", -1)).cast("long")
    may_repeat = _prober(known)(F.col(text).cast("binary"))
    clean = docs.where(~may_repeat).withColumns(
        {"n_lines": lines, "n_dropped": F.lit(0).cast("long"), "kept_text": F.coalesce(text, F.lit(""))})
    drops = references.join(repeated, KEY).where("doc_id <> keeper").groupBy("doc_id").agg(
        F.collect_list(F.struct(*KEY)).alias("_drops"))
    joined = docs.where(may_repeat).join(drops.withColumnRenamed("doc_id", "_id"), F.col(doc_id) == F.col("_id"), "left")
    cut = joined.withColumn("_cut", _cutter()(
        F.col(text).cast("binary"), F.col("_drops.key_high"), F.col("_drops.key_low"))).withColumns(
        {"n_lines": F.col("_cut.n_lines"), "n_dropped": F.col("_cut.n_dropped"), "kept_text": F.col("_cut.kept_text")})
    return clean.unionByName(cut.drop("_cut", "_id", "_drops"))


def _shared_filters(filters: DataFrame, shards: int):
    size = shards * BUCKETS * SLOTS * 2
    held = {r["shard"]: r["filter"] for r in filters.collect()} if size <= FILTER_BYTES else {}
    return shards, filters.sparkSession.sparkContext.broadcast(held)


def _prober(known):
    shards, held = known

    @F.pandas_udf("boolean")
    def may_repeat(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        filters = {shard: CuckooFilter(data) for shard, data in held.value.items() if data is not None}
        for batch in batches:
            keys = [[k for k in line_keys(t)[1] if k] for t in batch]
            halves = _halves([k for own in keys for k in own])
            owner = np.repeat(np.arange(len(keys)), [len(own) for own in keys])
            shard = halves[:, 0] % shards
            found = np.ones(len(owner), bool)
            for s in np.unique(shard):
                if s in filters:
                    found[shard == s] = filters[s].contains(halves[shard == s, 1])
            yield pd.Series(np.bincount(owner[found], minlength=len(keys)) > 0)

    return may_repeat


def _cutter():
    @F.pandas_udf("n_lines bigint, n_dropped bigint, kept_text string")
    def cut(texts: pd.Series, highs: pd.Series, lows: pd.Series) -> pd.DataFrame:
        rows = []
        for text, high, low in zip(texts, highs, lows):
            lines, keys = line_keys(text)
            pairs = np.stack([high, low], axis=1).astype(">i8") if high is not None else np.zeros((0, 2), ">i8")
            dropped = {pair.tobytes() for pair in pairs}
            kept = [line for line, key in zip(lines, keys) if key not in dropped]
            rows.append((len(lines), len(lines) - len(kept), b"\n".join(kept).decode("utf-8", "replace")))
        return pd.DataFrame(rows, columns=["n_lines", "n_dropped", "kept_text"])

    return cut.asNondeterministic()


def deduplicated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``without_repeated_lines`` over one set of documents, with an index made for it."""
    references = saved(line_references(docs, doc_id, text), "line-references")
    repeated = saved(repeated_lines(references), "repeated-lines")
    shards = filter_shards(repeated.count())
    return without_repeated_lines(
        docs, references, repeated, updated_filters(None, shards, repeated), shards, doc_id, text)

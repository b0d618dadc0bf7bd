"""Removal of benchmark passages from training text, with suffix arrays.

The training text is cut into shards. Each shard sorts the suffixes of its
documents (from each word on) into a suffix array, and every suffix of the
benchmark items is found in it by binary search. Matches are then joined to
the longest verbatim stretches, with their places.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.words import FOLDED_WORDS, Words, chunks, split_words
from dockflow.session import saved

#: Benchmark text that is held in memory at once; more is searched in several passes.
BLOCK_BYTES = 32 << 20
SHARD_BYTES = 8 << 20

FOUND = "n_words bigint, starts array<int>, lengths array<int>, items array<string>"


class BenchmarkSuffixes:
    """The distinct windows that begin the suffixes of benchmark items, ready for search."""

    def __init__(self, item_ids: list[str], texts: list[bytes | None], width: int):
        words = split_words(texts, FOLDED_WORDS)
        self.width = width
        self.vocabulary = np.unique(words.hashes)
        ids = self.word_ids(words.hashes)
        _, at = words.windows(width)
        item = words.texts()[at]
        length = np.minimum(words.counts[item], width)
        suffixes = _suffixes(np.append(ids, np.zeros(width, ids.dtype)), at, width)
        suffixes[np.arange(width) >= length[:, None]] = 0
        keys, first, window = np.unique(_keys(suffixes), return_index=True, return_inverse=True)
        self.lengths = length[first]
        self.shortest = int(length.min()) if len(length) else width
        upper = suffixes[first]
        upper[np.arange(width) >= self.lengths[:, None]] = 0xFFFFFFFF
        self.low, self.high = keys, _keys(upper)
        follows = (item[1:] == item[:-1]) if len(item) else np.zeros(0, bool)
        self.steps = np.unique(window[:-1][follows] * len(keys) + window[1:][follows])
        # Windows of the same items share one list of them.
        pairs = np.unique(np.stack([window, item]), axis=1)
        bounds = np.searchsorted(pairs[0], np.arange(len(keys) + 1))
        lists: dict[tuple[int, ...], int] = {}
        members = (tuple(pairs[1][a:b]) for a, b in zip(bounds, bounds[1:]))
        self.item_list = np.array([lists.setdefault(m, len(lists)) for m in members], np.int64)
        self.item_lists = [{item_ids[i] for i in m} for m in lists]

    def word_ids(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the benchmark's vocabulary, from 1; 0 for other words."""
        if not len(self.vocabulary):
            return np.zeros(len(hashes), np.uint32)
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0).astype(np.uint32)

    def search(self, words: Words) -> list[tuple[np.ndarray, np.ndarray, set[str]]]:
        """Longest matches (first word, words) and matching items of each text of a shard."""
        texts = len(words.counts)
        found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), set()) for _ in range(texts)]
        if not len(self.low) or not len(words.hashes):
            return found
        # A zero, which is no word, ends each text and keeps matches inside it.
        place = np.arange(len(words.hashes)) + words.texts()
        ids = np.zeros(place[-1] + 1 + self.width, np.uint32)
        ids[place] = self.word_ids(words.hashes)
        # No suffix matches whose first words are not all words of the benchmark.
        unknown = np.append(0, np.cumsum(ids == 0))
        starts = place[unknown[place + self.shortest] == unknown[place]]
        keys = _keys(_suffixes(ids, starts, self.width))
        order = np.argsort(keys)
        array, keys = starts[order], keys[order]
        lower = np.searchsorted(keys, self.low, "left")
        times = np.searchsorted(keys, self.high, "right") - lower
        window = np.repeat(np.arange(len(times)), times)
        if not len(window):
            return found
        offset = np.arange(len(window)) - np.repeat(np.cumsum(times) - times, times)
        at = array[lower[window] + offset]
        order = np.lexsort((at, self.lengths[window]))
        at, window = at[order], window[order]
        # Neighbouring matches that also follow each other in an item are one longer match.
        joined = (np.diff(at) == 1) & np.isin(window[:-1] * len(self.low) + window[1:], self.steps)
        heads = np.flatnonzero(np.append(True, ~joined))
        tails = np.append(heads[1:], len(at)) - 1
        lengths = at[tails] - at[heads] + self.lengths[window[tails]]
        ends = words.first[1:] + np.arange(1, texts + 1)
        text = np.searchsorted(ends, at[heads], "right")
        begins = at[heads] - words.first[text] - text
        order = np.lexsort((begins, text))
        text, begins, lengths = text[order], begins[order], lengths[order]
        bounds = np.searchsorted(text, np.arange(texts + 1))
        for t in np.unique(text):
            of = slice(bounds[t], bounds[t + 1])
            found[t] = (begins[of], lengths[of], set())
        lists = np.searchsorted(ends, at, "right") * len(self.item_lists) + self.item_list[window]
        for pair in np.unique(lists):
            t, members = divmod(pair, len(self.item_lists))
            found[t][2].update(self.item_lists[members])
        return found


def _suffixes(ids: np.ndarray, at: np.ndarray, width: int) -> np.ndarray:
    return np.lib.stride_tricks.sliding_window_view(ids, width)[at].copy()


def _keys(suffixes: np.ndarray) -> np.ndarray:
    """Byte strings that sort like the rows of word numbers."""
    return np.ascontiguousarray(suffixes, ">u4").view(f"S{4 * suffixes.shape[1]}").ravel()


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    width: int = 10,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add to each document what it shares verbatim with benchmark items.

    Words are runs of letters, digits and characters beyond ASCII; case is
    ignored for A-Z. ``width`` words of an item in a row make a match, or the
    whole item if it has fewer. Adds ``n_words``, ``n_hit`` (words inside any
    match), ``matches`` (array of ``start`` word and ``n_words``, the longest
    stretches; matches with several items may overlap) and ``items`` (sorted
    ids, as strings, of items with a match; a null id counts as an empty one).

    Null or empty texts have no words and no matches; repeated rows give
    repeated results. The benchmark is searched in blocks of about
    ``block_bytes``, so memory does not grow with it; a task holds the suffix
    array of one shard, which is 8 MB of text or one longer document.
    """
    spark = docs.sparkSession
    items = benchmark.select(
        F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.col(item_text).cast("binary").alias("text")
    )
    total = items.agg(F.sum(F.length("text") + 32)).first()[0] or 0
    blocks = -(-total // block_bytes) or 1
    empty = F.array().cast("array<struct<start:int,n_words:int>>")
    out = docs.withColumns({"n_words": F.lit(0).cast("long"), "matches": empty, "items": F.array().cast("array<string>")})
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        suffixes = BenchmarkSuffixes([r.id for r in rows], [r.text for r in rows], width)
        found = _finder(spark.sparkContext.broadcast(suffixes))(F.col(text).cast("binary"))
        out = out.withColumn("_found", found).withColumns({
            "n_words": F.col("_found.n_words"),
            "matches": F.concat("matches", F.transform(
                F.arrays_zip(F.col("_found.starts").alias("start"), F.col("_found.lengths").alias("n_words")),
                lambda m: F.struct(m["start"].alias("start"), m["n_words"].alias("n_words")))),
            "items": F.array_sort(F.array_union("items", "_found.items")),
        }).drop("_found")
        if block + 1 < blocks:
            out = saved(out, "decontamination")
    return out.withColumn("n_hit", _covered("matches"))


def _covered(matches: str):
    """Words inside any of the matches."""
    start = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))

    def add(seen, m):
        end = m["start"] + m["n_words"]
        new = F.greatest(end - F.greatest(m["start"], seen["end"]), F.lit(0))
        return F.struct((seen["words"] + new).alias("words"), F.greatest(end, seen["end"]).alias("end"))

    return F.aggregate(F.array_sort(matches), start, add, lambda seen: seen["words"])


def _finder(suffixes):
    @F.pandas_udf(FOUND)
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, rows = batch.tolist(), []
            for part in chunks(texts, SHARD_BYTES):
                words = split_words(texts[part], FOLDED_WORDS)
                matches = suffixes.value.search(words)
                rows += [(n, s, k, sorted(i)) for n, (s, k, i) in zip(words.counts, matches)]
            yield pd.DataFrame(rows, columns=["n_words", "starts", "lengths", "items"])

    return find.asNondeterministic()


def decontaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """The documents that share no passage with a benchmark item, with their own columns."""
    marked = benchmark_matches(docs.select(F.struct("*").alias("doc"), F.col(options.pop("text", "text")).alias("text")),
                               benchmark, **options)
    return marked.where(F.size("matches") == 0).select("doc.*")

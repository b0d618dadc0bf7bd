"""Stretches of words that repeat with a fixed period, found on a grammar of the text.

Re-Pair shortens the words to a grammar: frequent pairs of neighbours become
one symbol, level by level, until each text is one symbol. Every run lies
within some smallest symbol and crosses the seam between its two parts. So it
is enough to look once at the seam of each distinct symbol, and to carry what
is found there to all places of that symbol.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.words import SPACED_WORDS, Words, chunks, split_words

#: A run has at least this many words and this many periods.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Pairs are chosen by frequency while a level shortens the words by this share; then neighbours are paired off.
WORTHWHILE = 0.02

_BASE = np.uint64(0x9E3779B97F4A7C15)


class _Stretches:
    """Compares stretches of words by 64-bit sums of their hashes."""

    def __init__(self, hashes: np.ndarray):
        self.powers = np.cumprod(np.append(np.uint64(1), np.full(len(hashes), _BASE, np.uint64)))
        self.sums = np.append(np.uint64(0), np.cumsum(hashes * self.powers[:-1]))

    def equal(self, a: np.ndarray, b: np.ndarray, size: np.ndarray) -> np.ndarray:
        """Whether ``size`` words from ``a`` equal those from ``b``, which lies behind it."""
        return (self.sums[a + size] - self.sums[a]) * self.powers[b - a] == self.sums[b + size] - self.sums[b]

    def shared(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words, ``limit`` at most, agree from ``a`` and ``b`` on, or before them."""
        agreed = np.zeros(len(a), np.int64)
        step = 1 << int(limit.max(initial=0)).bit_length()
        while step:
            tried = np.minimum(agreed + step, limit)
            shift = tried if back else agreed
            sign = -1 if back else 1
            size = tried if back else tried - agreed
            agreed = np.where(self.equal(a + sign * shift, b + sign * shift, size), tried, agreed)
            step >>= 1
        return agreed


@dataclass
class _Level:
    """New symbols of one level: bounds and seam of one place of each, and the symbol and start of every place."""

    start: np.ndarray
    seam: np.ndarray
    end: np.ndarray
    symbol: np.ndarray
    place: np.ndarray


def _grammar(words: Words) -> Iterator[_Level]:
    symbols = np.unique(words.hashes, return_inverse=True)[1].astype(np.int64)
    begin, text = np.arange(len(symbols)), words.texts()
    by_frequency = True
    while True:
        inner = text[1:] == text[:-1]
        if not inner.any():
            return
        used = int(symbols.max()) + 1
        pairs = np.where(inner, symbols[:-1] * used + symbols[1:], -1)
        if by_frequency:
            _, kind, times = np.unique(pairs, return_inverse=True, return_counts=True)
            rank = np.where(inner & (times[kind] > 1), times[kind] * len(times) + kind, 0)
            chosen = _leading(rank)
            by_frequency = chosen.sum() >= WORTHWHILE * len(symbols)
        if not by_frequency:
            first = np.flatnonzero(np.append(True, ~inner))
            offset = np.arange(len(symbols)) - np.repeat(first, np.diff(np.append(first, len(symbols))))
            chosen = inner & (offset[:-1] % 2 == 0)
        at = np.flatnonzero(chosen)
        _, example, symbol = np.unique(pairs[at], return_index=True, return_inverse=True)
        ends = np.append(begin, len(words.hashes))
        yield _Level(begin[at[example]], begin[at[example] + 1], ends[at[example] + 2], symbol, begin[at])
        symbols[at] = used + symbol
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, begin, text = np.unique(symbols[kept], return_inverse=True)[1], begin[kept], text[kept]


def _leading(rank: np.ndarray) -> np.ndarray:
    """Pairs to replace together: those of higher rank than their neighbours; of equal neighbours every other one."""
    first = np.flatnonzero(np.diff(rank, prepend=-1))
    value = rank[first]
    peak = (value > 0) & (value > np.append(0, value[:-1])) & (value > np.append(value[1:], 0))
    size = np.diff(np.append(first, len(rank)))
    return np.repeat(peak, size) & ((np.arange(len(rank)) - np.repeat(first, size)) % 2 == 0)


def _across_seams(words: Words, same: _Stretches, level: _Level) -> tuple[np.ndarray, ...]:
    """Symbol, start, end and smallest period of each run across a seam, within the symbol."""
    longest = (level.end - level.start) // LEAST_PERIODS
    found = []
    for behind in (True, False):
        # Two periods of the run lie behind the seam or before it.
        room = np.minimum(longest, (level.end - level.seam if behind else level.seam - level.start) // 2)
        symbol = np.repeat(np.arange(len(room)), room)
        period = np.arange(len(symbol)) - np.repeat(np.cumsum(room) - room, room) + 1
        a = level.seam[symbol] - (0 if behind else period)
        close = words.hashes[a] == words.hashes[a + period]
        symbol, period, a = symbol[close], period[close], a[close]
        twice = a if behind else a - period
        close = same.equal(twice, twice + period, period)
        found.append((symbol[close], period[close], a[close]))
    symbol, period, a = (np.concatenate(parts) for parts in zip(*found))
    b = a + period
    end = b + same.shared(a, b, level.end[symbol] - b)
    start = a - same.shared(a, b, a - level.start[symbol], back=True)
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    symbol, start, end, period = symbol[long], start[long], end[long], period[long]
    # A multiple of the smallest period gives the same stretch again.
    order = np.lexsort((period, end, start, symbol))
    symbol, start, end, period = symbol[order], start[order], end[order], period[order]
    new = (np.diff(symbol, prepend=-1) != 0) | (np.diff(start, prepend=-1) != 0) | (np.diff(end, prepend=-1) != 0)
    return symbol[new], start[new], end[new], period[new]


def periodic_runs(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of every run, by start and period; words are numbered through all texts.

    A run is a stretch with smallest period ``period`` that no neighbouring
    word extends, of at least LEAST_WORDS words and LEAST_PERIODS periods.
    """
    same = _Stretches(words.hashes)
    found = [np.zeros((3, 0), np.int64)]
    for level in _grammar(words):
        symbol, start, end, period = _across_seams(words, same, level)
        if not len(symbol):
            continue
        order = np.argsort(level.symbol, kind="stable")
        places = np.bincount(level.symbol, minlength=len(level.start))
        times = places[symbol]
        run = np.repeat(np.arange(len(symbol)), times)
        nth = np.arange(len(run)) - np.repeat(np.cumsum(times) - times, times)
        place = level.place[order[(np.cumsum(places) - places)[symbol[run]] + nth]]
        begin = place + (start - level.start[symbol])[run]
        found.append(np.stack([begin, begin + (end - start)[run], period[run]]))
    start, end, period = np.concatenate(found, axis=1)
    # Parts of a run that a symbol cut off lie within the whole run, which its own symbol gave.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = np.maximum.accumulate(period * (len(words.hashes) + 1) + end)
    whole = np.diff(reach, prepend=-1) > 0
    start, end, period = start[whole], end[whole], period[whole]
    order = np.lexsort((period, start))
    return start[order], (end - start)[order], period[order]


def _described(texts: Sequence[bytes | None]) -> pd.DataFrame:
    words = split_words(texts, SPACED_WORDS)
    start, length, period = periodic_runs(words)
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, start + period, 1)
    np.add.at(edges, start + length, -1)
    repeated = np.cumsum(edges[:-1]) > 0
    bounds = np.searchsorted(start, words.first)
    runs, collapsed = [], []
    for i, text in enumerate(texts):
        first, here = words.first[i], slice(bounds[i], bounds[i + 1])
        runs.append([{"start": int(s - first), "length": int(n), "period": int(p)}
                     for s, n, p in zip(start[here], length[here], period[here])])
        kept = (text or b"").split()
        if runs[-1]:
            kept = [w for w, again in zip(kept, repeated[first : words.first[i + 1]]) if not again]
        collapsed.append(b" ".join(kept).decode("utf-8", "replace"))
    return pd.DataFrame({"runs": runs, "collapsed_text": collapsed})


def with_runs(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``runs`` (array of start, length and period, in words) and ``collapsed_text`` to each text.

    Words are what ASCII white space separates. ``collapsed_text`` keeps the
    first period of each run and all words outside runs, joined by one space.
    Runs may overlap; a word goes if any run repeats it. A null or empty text
    has no runs and an empty ``collapsed_text``. Texts are looked at whole,
    several short ones or one long one at a time. Columns of these two names are replaced.
    """

    @F.pandas_udf("runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed_text string")
    def describe(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts = batch.tolist()
            parts = [_described(texts[part]) for part in chunks(texts)]
            yield pd.concat(parts, ignore_index=True) if parts else _described([])

    found = docs.withColumn("_runs", describe.asNondeterministic()(F.col(text).cast("binary")))
    return found.withColumns({"runs": F.col("_runs.runs"), "collapsed_text": F.col("_runs.collapsed_text")}).drop("_runs")

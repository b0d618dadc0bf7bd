"""Words, word hashes and word windows of many texts at once, in numpy.

Texts arrive as UTF-8 bytes. A separator is one byte below 128, so a word is
a run of bytes in which characters beyond ASCII stay whole.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

CHUNK_BYTES = 1 << 20

_codes = np.arange(256, dtype=np.uint8)


def _word_bytes() -> np.ndarray:
    kept = np.where((_codes >= 65) & (_codes <= 90), _codes + 32, _codes)
    alnum = (_codes >= 128) | ((_codes >= 48) & (_codes <= 57)) | ((kept >= 97) & (kept <= 122))
    return np.where(alnum, kept, 0).astype(np.uint8)


#: Letters, digits and everything beyond ASCII, A-Z in lower case; 0 separates.
FOLDED_WORDS = _word_bytes()
#: Everything but ASCII white space, unchanged; 0 separates.
SPACED_WORDS = np.where((_codes == 32) | ((_codes >= 9) & (_codes <= 13)), 0, _codes).astype(np.uint8)
SPACED_WORDS[0] = 32  # NUL belongs to words; it takes the code of the space, which none holds

_rng = np.random.default_rng(20240917)
_BYTE_CODES = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


@dataclass
class Words:
    """Words of some texts, text after text."""

    hashes: np.ndarray  # of each word
    first: np.ndarray  # first[i] and first[i + 1] bound the words of text i

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def texts(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash and first word of every run of ``width`` words in one text.

        A text of fewer words, but not none, is one run.
        """
        counts = self.counts
        ends = np.repeat(self.first[1:], counts)
        starts = np.repeat(self.first[:-1], counts)
        at = np.arange(len(self.hashes))
        at = at[at <= np.maximum(ends - width, starts)]
        ends = ends[at]
        padded = np.append(self.hashes, np.zeros(width, np.uint64))
        total = np.zeros(len(at), np.uint64)
        for k in range(width):
            total = mixed(total + _STEP) + np.where(at + k < ends, padded[at + k], np.uint64(0))
        return mixed(total), at


def split_words(texts: Sequence[bytes | None], classes: np.ndarray, longest: int | None = None) -> Words:
    """Words of texts under a table of byte classes, cut to ``longest`` bytes; a null text has none."""
    filled = [t or b"" for t in texts]
    data = classes[np.frombuffer(b"\n".join([*filled, b""]), np.uint8)]
    bounds = np.cumsum([0, *(len(t) + 1 for t in filled)])
    inside = data > 0
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, lengths = edges[::2], edges[1::2] - edges[::2]
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64))
    if longest:
        lengths = np.minimum(lengths, longest)
    first = np.cumsum(lengths) - lengths
    place = np.arange(lengths.sum()) - np.repeat(first, lengths)
    powers = np.cumprod(np.full(lengths.max(), _STEP, np.uint64))
    codes = _BYTE_CODES[data[np.repeat(starts, lengths) + place]] * powers[place]
    return Words(mixed(np.add.reduceat(codes, first)), np.searchsorted(starts, bounds))


def chunks(texts: Sequence[bytes | None], size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Cut a batch into runs of texts of about ``size`` bytes; a longer text stands alone."""
    start = held = 0
    for i, text in enumerate(texts):
        if held and held + len(text or b"") > size:
            yield slice(start, i)
            start, held = i, 0
        held += len(text or b"") + 1
    if len(texts) > start:
        yield slice(start, len(texts))

"""Counts that describe how a text is written, for many texts at once."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from dockflow.llm.words import SPACED_WORDS, mixed, split_words

SYMBOLS = b"#*$%&|<>"
#: Words in a run that counts as repeated when the text holds it again.
RUN = 5

COUNTS = ("n_chars", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words",
          "n_distinct_words", "n_capitals", "n_digits", "n_marks")

_codes = np.arange(256)
_punctuation = [c for c in range(33, 127) if not chr(c).isalnum() and c not in SYMBOLS]
#: One row per class of bytes: continuation bytes, white space, symbols, capitals, digits, other punctuation.
_CLASSES = np.stack([
    (_codes & 0xC0) == 0x80,
    np.isin(_codes, [32, 9, 10, 11, 12, 13]),
    np.isin(_codes, list(SYMBOLS)),
    (_codes >= 65) & (_codes <= 90),
    (_codes >= 48) & (_codes <= 57),
    np.isin(_codes, _punctuation),
]).astype(np.int64)


def text_counts(texts: Sequence[bytes | None]) -> dict[str, np.ndarray]:
    """COUNTS of each text; a null text counts as an empty one.

    Words are what white space separates; ``word_chars`` are the characters in
    them. ``n_dup_lines`` are lines with a word that equal an earlier line,
    ``n_repeat_words`` the words inside five-word runs that the text holds
    twice or more. ``n_marks`` is punctuation other than symbols.
    """
    filled = [t or b"" for t in texts]
    classes = np.array([_CLASSES @ np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in filled],
                       np.int64).reshape(len(filled), len(_CLASSES)).T
    continued, spaces, symbols, capitals, digits, marks = classes
    chars = np.array([len(t) for t in filled], np.int64) - continued
    words = split_words(filled, SPACED_WORDS)
    owner = words.texts().astype(np.uint64)
    distinct = np.unique(mixed(words.hashes + mixed(owner + np.uint64(1))), return_index=True)[1]
    return {
        "n_chars": chars,
        "n_words": words.counts,
        "word_chars": chars - spaces,
        "n_symbols": symbols,
        "n_lines": np.array([t.count(b"\n") + 1 for t in filled], np.int64),
        "n_dup_lines": np.array([_repeated_lines(t) for t in filled], np.int64),
        "n_repeat_words": _repeated_run_words(words),
        "n_distinct_words": np.bincount(owner[distinct].astype(np.int64), minlength=len(filled)),
        "n_capitals": capitals,
        "n_digits": digits,
        "n_marks": marks,
    }


def _repeated_lines(text: bytes) -> int:
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0
    written = [line for line in lines if line.strip()]
    return len(written) - len(set(written))


def _repeated_run_words(words) -> np.ndarray:
    runs, at = words.windows(RUN)
    owner = words.texts()
    _, kind, times = np.unique(
        mixed(runs + mixed(owner[at].astype(np.uint64) + np.uint64(1))), return_inverse=True, return_counts=True)
    begins = at[times[kind] > 1]
    # A repeated run covers RUN words; count words that at least one of them covers.
    edges = np.zeros(len(owner) + RUN, np.int64)
    edges[begins] += 1
    edges[begins + RUN] -= 1
    covered = np.cumsum(edges)[: len(owner)] > 0
    return np.bincount(owner[covered], minlength=len(words.counts))

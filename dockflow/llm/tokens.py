"""Byte-level BPE encoding and decoding with a local rank file.

Ids are those of the tiktoken library for the same ranks and split pattern.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.words import chunks

#: Words with one leading space, numbers, symbols and white space, as the rank files expect.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Longer texts are encoded piece by piece.
PIECE = 1 << 16

# No match of the split pattern runs on from a visible character into white space.
_safe_boundary = re.compile(r"\S(?=[ \n])")


def multilingual_ranks(folder: str | None = None) -> str:
    """Path of the multilingual rank file in ``folder`` (by default, what TOKENIZER_DIR names)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line.strip())
    return tiktoken.Encoding(
        hashlib.sha256(ranks).hexdigest(), pat_str=SPLIT_PATTERN,
        mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={})


def pieces(text: str, size: int = PIECE) -> Iterator[str]:
    """Cut a text where the split pattern always splits, after ``size`` characters or later."""
    start = 0
    while len(text) - start > size:
        cut = _safe_boundary.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.end()]
        start = cut.end()
    yield text[start:]


def _ids(encoding: tiktoken.Encoding, text: str | None) -> np.ndarray:
    return np.array([i for piece in pieces(text or "") for i in encoding.encode_ordinary(piece)], "<u4")


def encoded(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """Add ``token_ids`` (array of int): the ids of the whole text; empty for a null or empty text.

    ``ranks`` is a rank file on the machine that builds the query; tasks get
    its contents, which are a fixed vocabulary. Strings of special tokens are
    ordinary text.
    """
    vocabulary = _shared(docs, ranks)

    @F.pandas_udf("array<int>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(vocabulary.value)
        for batch in batches:
            texts = batch.tolist()
            for part in chunks(texts):
                yield pd.Series([_ids(encoding, t).astype(np.int32) for t in texts[part]], dtype=object)

    return docs.withColumn("token_ids", encode.asNondeterministic()(text))


def decoded(docs: DataFrame, ranks: str, token_ids: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (binary): the bytes of the ids, which need not be whole characters; null ids give none."""
    vocabulary = _shared(docs, ranks)

    @F.pandas_udf("binary")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoding = _encoding(vocabulary.value)
        for batch in batches:
            yield pd.Series([b"" if ids is None else encoding.decode_bytes(ids.tolist()) for ids in batch], dtype=object)

    return docs.withColumn("decoded", decode.asNondeterministic()(token_ids))


def round_tripped(docs: DataFrame, ranks: str, text: str = "text") -> DataFrame:
    """Encode and decode each text in one pass: adds ``packed_ids`` and ``decoded`` (both binary).

    ``packed_ids`` holds the ids as little-endian unsigned 32-bit integers, as
    files of training tokens do. Texts and ids are as in :func:`encoded`.
    """
    vocabulary = _shared(docs, ranks)

    @F.pandas_udf("packed_ids binary, decoded binary")
    def convert(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        encoding = _encoding(vocabulary.value)
        for batch in batches:
            texts = batch.tolist()
            for part in chunks(texts):
                ids = [_ids(encoding, t) for t in texts[part]]
                yield pd.DataFrame({"packed_ids": [i.tobytes() for i in ids],
                                    "decoded": [encoding.decode_bytes(i.tolist()) for i in ids]})

    return docs.withColumn("_trip", convert.asNondeterministic()(text)).withColumns(
        {"packed_ids": F.col("_trip.packed_ids"), "decoded": F.col("_trip.decoded")}).drop("_trip")


def _shared(docs: DataFrame, ranks: str):
    with open(ranks, "rb") as file:
        return docs.sparkSession.sparkContext.broadcast(file.read())

"""City filters and tagging. Matching is exact: case and spaces count, null never matches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_contract_eq(df: DataFrame, contract: str = "bruxelles", col: str = "contract_name") -> DataFrame:
    return df.where(F.col(col) == F.lit(contract))


def may_mention(value: str, text: str) -> Column:
    """False only for messages in which no JSON string can read ``text``, told without parsing them.

    JSON spells a string out unless it has escapes, so a message with a
    backslash always passes. Bytes that are no UTF-8 read as U+FFFD; of a
    text with that character, only a part without it is looked for.
    """
    message = F.col(value).cast("string")
    spelled_out = max(text.split("\ufffd"), key=len)
    return message.contains(spelled_out) | message.contains("\\")


def filter_contract_in(
    df: DataFrame, contracts: Iterable[str] | None = ("bruxelles", "namur"), col: str = "contract_name"
) -> DataFrame:
    """Keep the listed cities; ``None`` keeps every non-null city."""
    if contracts is None:
        return df.where(F.col(col).isNotNull())
    return df.where(F.col(col).isin(list(contracts)))


def tag_city(df: DataFrame, city) -> DataFrame:
    """Put a ``city`` column in front: a constant, or a column expression."""
    c = F.lit(city) if isinstance(city, str) else city
    return df.select(c.alias("city"), *[x for x in df.columns if x != "city"])

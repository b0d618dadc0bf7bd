"""Dense surrogate ids without a global sort in one task.

An identity column numbers rows ``start .. start + n - 1``. On Spark a
``row_number`` over the whole table would move every row into one task.
Here the key is split into levels: rows are numbered inside small groups,
and each group's offset is a running total of group sizes. Only size tables
(one row per group) are ordered, and those are aggregated level by level, so
the largest ordered table is bounded by the size of one level, not the data.

Ids depend only on the key values, so a recomputed task (after an executor
is lost) gives every row the same id again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def _offsets(sizes: DataFrame, parent: Sequence[str], child: Sequence[str], size: str) -> DataFrame:
    """Exclusive running total of ``size`` per parent, ordered by the child columns."""
    order = [F.asc_nulls_first(c) for c in child]
    w = Window.partitionBy(*parent).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    if not parent:
        w = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.withColumn("_offset", F.coalesce(F.sum(size).over(w), F.lit(0)))


def dense_ids(
    df: DataFrame,
    levels: Sequence[Sequence[str]],
    order: Sequence[str],
    start: int = 1,
    out: str = "id",
) -> DataFrame:
    """Number rows ``start .. start + n - 1`` in the order of ``(*levels, *order)``.

    ``levels`` are nested key prefixes from coarse to fine, for example
    ``[["date", "contract_name"], ["date", "contract_name", "number"]]``;
    ``order`` sorts rows inside the finest group and must make rows unique
    there. Nulls sort first at every level.
    """
    levels = [list(lv) for lv in levels]
    finest = levels[-1]
    row_w = Window.partitionBy(*finest).orderBy(*[F.asc_nulls_first(c) for c in order])
    numbered = df.withColumn("_rn", F.row_number().over(row_w))

    # Size of every group at every level, aggregated bottom-up from the finest.
    sizes = {len(levels) - 1: df.groupBy(*finest).agg(F.count(F.lit(1)).cast("long").alias("_size"))}
    for i in range(len(levels) - 2, -1, -1):
        sizes[i] = sizes[i + 1].groupBy(*levels[i]).agg(F.sum("_size").alias("_size"))

    # Offset of each group: offset of its parent plus the sizes of earlier siblings.
    base = _offsets(sizes[0], [], levels[0], "_size").select(*levels[0], F.col("_offset").alias("_base"))
    for i in range(1, len(levels)):
        parent, child = levels[i - 1], levels[i]
        local = _offsets(sizes[i], parent, [c for c in child if c not in parent], "_size")
        joined = local.join(base, _null_safe_on(local, base, parent), "inner")
        base = joined.select(
            *[local[c] for c in child], (base["_base"] + local["_offset"]).alias("_base")
        )
    result = numbered.join(base, _null_safe_on(numbered, base, finest), "inner")
    cols = [numbered[c] for c in df.columns]
    return result.select((F.lit(int(start)) - 1 + base["_base"] + numbered["_rn"]).cast("long").alias(out), *cols)


def fact_ids(facts: DataFrame, start: int = 1, out: str = "id") -> DataFrame:
    """Dense ids for hourly facts keyed by (date, contract_name, number, hour)."""
    return dense_ids(
        facts,
        levels=[["date", "contract_name"], ["date", "contract_name", "number"]],
        order=["hour"],
        start=start,
        out=out,
    )

"""Placement of documents in shards by a weighted hash tree.

A document descends from the root through regions and racks to a shard. At
each level every branch draws a number from the document's id and the
branch's name, scaled by the branch's weight, and the smallest draw wins. A
changed weight therefore moves documents only to or from that branch, and
nothing inside the others.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows whose places in a shard are counted together.
SLOT_BLOCK = 10_000


@dataclass(frozen=True)
class Branch:
    """A region, rack or shard; ``shard`` is set on shards only, ``weight`` sums up otherwise."""

    name: str
    branches: tuple[Branch, ...] = ()
    shard: int | None = None
    own_weight: float = 1.0

    @property
    def weight(self) -> float:
        return sum(b.weight for b in self.branches) if self.branches else self.own_weight


def shard_tree(shards: int, per_region: int = 4, per_rack: int = 2, base: int = 8) -> Branch:
    """A tree of equal shards.

    The first ``base`` shards fill regions of ``per_region`` and racks of
    ``per_rack``. Each later shard opens a region of its own, so it takes
    documents from all others, and no document moves between the others.
    """
    regions: dict[int, dict[int, list[Branch]]] = {}
    for s in range(shards):
        region = s // per_region if s < base else base + s
        rack = s % per_region // per_rack if s < base else 0
        regions.setdefault(region, {}).setdefault(rack, []).append(Branch(f"shard-{s}", shard=s))
    return Branch("root", tuple(
        Branch(f"region-{r}", tuple(Branch(f"region-{r}/rack-{k}", tuple(leaves)) for k, leaves in racks.items()))
        for r, racks in regions.items()))


def shard_of(key: Column, tree: Branch) -> Column:
    """The shard that a key reaches in a tree; a null key is a key like any other."""
    if tree.shard is not None:
        return F.lit(tree.shard)
    if len(tree.branches) == 1:
        return shard_of(key, tree.branches[0])
    draws = [_draw(key, b) for b in tree.branches]
    least = F.least(*draws)
    chosen = shard_of(key, tree.branches[-1])
    for draw, branch in reversed(list(zip(draws[:-1], tree.branches[:-1]))):
        chosen = F.when(draw == least, shard_of(key, branch)).otherwise(chosen)
    return chosen


def _draw(key: Column, branch: Branch) -> Column:
    """An exponential draw with the branch's weight as its rate."""
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(branch.name), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.log(uniform) / F.lit(float(branch.weight))


def with_slots(placed: DataFrame, shard: str, order: list[str]) -> DataFrame:
    """Number the rows of each shard from 0 without a gap, as ``slot``.

    Rows are dealt to blocks by a hash of ``order``, so no task sorts a whole
    shard; a small table of block sizes gives each block its first number.
    ``placed`` is read three times and should be a stored table. Rows equal in
    ``order`` get any of their numbers.
    """
    blocks = -(-placed.count() // SLOT_BLOCK) or 1
    dealt = placed.withColumn("_block", F.pmod(F.xxhash64(*order), F.lit(blocks)))
    before = Window.partitionBy(shard).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    sizes = dealt.groupBy(shard, "_block").count().select(
        shard, "_block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_first"))
    within = F.row_number().over(Window.partitionBy(shard, "_block").orderBy(*order))
    return dealt.withColumn("_row", within).join(sizes, [shard, "_block"]).withColumn(
        "slot", F.col("_first") + F.col("_row") - 1).drop("_block", "_first", "_row")

"""Shards of near equal size from a k-d tree over document metadata.

The tree splits a node at a weighted median of the metadata dimension in which the node is
widest, until every leaf holds one shard's bytes. Documents with similar metadata share a
shard. Medians are found by counting: bytes are summed per range of the dimension, and only
the range that holds the median is looked at more closely. The driver sees one row per node.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillpoint.llm.storage import stored

_DIGIT_BITS = 16


@dataclass
class Node:
    """A node for `leaves` shards from `first` on; split nodes cut `dimension` after `cut`."""

    first: int
    leaves: int
    dimension: str | None = None
    cut: int | None = None
    low: "Node | None" = None
    high: "Node | None" = None

    def shard(self) -> Column:
        """The shard of a row as an expression over the dimension columns."""
        if self.low is None:
            return F.lit(self.first)
        return F.when(F.col(self.dimension) <= self.cut, self.low.shard()).otherwise(self.high.shard())


def position(value: Column, low: float, high: float, tie: Column) -> Column:
    """A number between `low` and `high` as a long, with ties ordered by a hash.

    The upper 31 bits hold the value's place, the lower 32 the hash, so that a value shared
    by many rows can still be cut. Nulls come first.
    """
    scaled = (value.cast("double") - F.lit(float(low))) / F.lit(max(float(high) - float(low), 1e-9))
    place = F.coalesce(F.greatest(F.lit(0.0), F.least(F.lit(1.0), scaled)), F.lit(0.0)) * float(2 ** 31 - 1)
    return F.shiftleft(place.cast("long"), 32) + F.pmod(tie, F.lit(1 << 32))


def build_tree(rows: DataFrame, dimensions: list[str], weight: str, shards: int) -> Node:
    """Builds the tree level by level over rows of long dimensions and a weight."""
    root = Node(0, shards)
    level = [root]
    while level := [n for n in level if n.leaves > 1]:
        placed = rows.withColumn("node", root.shard()).where(F.col("node").isin([n.first for n in level]))
        spans = {r["node"]: r for r in placed.groupBy("node").agg(
            F.sum(weight).alias("total"), *[(F.max(d) - F.min(d)).alias(d) for d in dimensions]).collect()}
        for node in level:
            span = spans.get(node.first)
            node.dimension = max(dimensions, key=lambda d: span[d]) if span else dimensions[0]
        wanted = {n.first: (spans[n.first]["total"] if n.first in spans else 0) * (n.leaves // 2) / n.leaves for n in level}
        for node in level:
            node.cut = 0
        _find_cuts(placed, level, weight, wanted)
        for node in level:
            half = node.leaves // 2
            node.low, node.high = Node(node.first, half), Node(node.first + half, node.leaves - half)
        level = [child for n in level for child in (n.low, n.high)]
    return root


def _find_cuts(placed: DataFrame, level: list[Node], weight: str, wanted: dict[int, float]) -> None:
    """Sets each node's cut, 16 bits at a time, to the value where its weight reaches `wanted`."""
    value = F.lit(None).cast("long")
    for n in level:
        value = F.when(F.col("node") == n.first, F.col(n.dimension)).otherwise(value)
    values = placed.select("node", value.alias("value"), F.col(weight).alias("weight"))
    found, before = {n.first: 0 for n in level}, {n.first: 0 for n in level}
    for shift in range(64 - _DIGIT_BITS, -1, -_DIGIT_BITS):
        prefix = F.lit(None).cast("long")
        goal = F.lit(None).cast("double")
        for n in level:
            here = F.col("node") == n.first
            prefix = F.when(here, F.lit(found[n.first])).otherwise(prefix)
            goal = F.when(here, F.lit(float(wanted[n.first] - before[n.first]))).otherwise(goal)
        digits = values if shift == 64 - _DIGIT_BITS else values.where(
            F.shiftright("value", shift + _DIGIT_BITS) == prefix)
        sums = digits.groupBy("node", F.shiftright("value", shift).alias("digit")).agg(F.sum("weight").alias("w"))
        running = Window.partitionBy("node").orderBy("digit").rowsBetween(Window.unboundedPreceding, 0)
        reached = sums.withColumn("sum", F.sum("w").over(running)).where(F.col("sum") >= goal)
        for r in reached.groupBy("node").agg(F.min(F.struct("digit", "sum", "w")).alias("m")).collect():
            node, (digit, upto, own) = r["node"], r["m"]
            left = wanted[node] - before[node]
            # The last document stays on whichever side leaves the halves closer to the goal.
            found[node] = digit - 1 if shift == 0 and upto - left > left - (upto - own) else digit
            before[node] += upto - own
    for n in level:
        n.cut = found[n.first]


def gapless_slots(rows: DataFrame, group: str, order: str) -> DataFrame:
    """Adds `slot`, counting from 0 within each group in the order of a hashed long.

    Each group is cut into 65536 ranges of that order; counts per range carry the numbering,
    so no task orders a whole group.
    """
    ranged = rows.withColumn("range", F.shiftright(order, 48))
    counts = ranged.groupBy(group, "range").count()
    earlier = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "range", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy(group, "range").orderBy(order))
    return (ranged.join(starts, [group, "range"])
            .withColumn("slot", (F.col("start") + inside - 1).cast("long")).drop("range", "start"))


def shard_documents(documents: DataFrame, shards: int, text: str = "text") -> DataFrame:
    """Per row: doc_id, size (text bytes plus 8), text_crc32, shard and gapless slot.

    Dimensions are the text's size, its place in the id range, its language and its source.
    Null metadata sorts first, a null text has size 8, and repeated rows are spread like
    others. With fewer documents than shards some shards stay empty.
    """
    body = F.encode(F.coalesce(F.col(text), F.lit("")), "UTF-8")
    rows = documents.select("doc_id", "lang", "source", (F.octet_length(body) + 8).cast("long").alias("size"),
                            F.crc32(body).alias("text_crc32"), F.xxhash64("doc_id", text).alias("tie"))
    rows = stored(rows, "shard-metadata")
    r = rows.agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b"), F.max(F.log("size")).alias("s")).first()
    if r["s"] is None:
        return rows.select("doc_id", "size", "text_crc32", F.lit(0).alias("shard"), F.lit(0).cast("long").alias("slot"))
    name = lambda c: F.when(F.col(c).isNotNull(), F.pmod(F.xxhash64(c), F.lit(1 << 20)))
    placed = stored(rows.select("doc_id", "size", "text_crc32", "tie",
                         position(F.log("size"), 2, r["s"], F.col("tie")).alias("d_size"),
                         position(F.col("doc_id"), r["a"] or 0, r["b"] or 0, F.col("tie")).alias("d_id"),
                         position(name("lang"), 0, 1 << 20, F.col("tie")).alias("d_lang"),
                         position(name("source"), 0, 1 << 20, F.col("tie")).alias("d_source")),
                    "shard-dimensions")
    tree = build_tree(placed, ["d_size", "d_id", "d_lang", "d_source"], "size", shards)
    sharded = placed.select("doc_id", "size", "text_crc32", "tie", tree.shard().alias("shard"))
    return gapless_slots(sharded, "shard", "tie").drop("tie")

"""Shards of nearly equal size that keep similar rows together, cut by a k-d tree.

The tree splits the rows at the weighted median of the dimension along which a
node is widest (relative to the whole table), until every leaf is one shard.
Medians come from histograms that Spark adds up: each pass narrows all open
cuts to one of ``BINS`` bins, so the driver sees a bounded number of sums and
never the rows.  Rows with equal coordinates are next to each other and only
part where a cut has to go through them; there a hash of the id decides.

Everything runs as DataFrame operations.

Defined results: a null text weighs as an empty one; a null coordinate counts
as 0; null ids and repeated rows are placed like others; an empty table gives
an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratolake.settings import staged
from stratolake.sources import tables

BINS = 1024
TIE_VALUES = 1 << 31
LARGEST = (1 << 32) - 1
ROWS_PER_NUMBERING_TASK = 50_000


@dataclass
class Node:
    """A subtree: its shards, and once cut, the dimension, the cut and both sides."""

    first: int
    shards: int
    dimension: str | None = None
    cut: int = 0
    sides: tuple[Node, Node] | None = None

    def leaf(self) -> Column:
        """The first shard of the leaf that a row falls into."""
        if self.sides is None:
            return F.lit(self.first)
        left, right = (side.leaf() for side in self.sides)
        return F.when(F.col(self.dimension) < self.cut, left).otherwise(right)


def _open_leaves(node: Node) -> list[Node]:
    if node.sides:
        return [leaf for side in node.sides for leaf in _open_leaves(side)]
    return [node] if node.shards > 1 else []


def _narrow(points: DataFrame, root: Node, ranges: dict[int, tuple[str, int, int]]) -> dict[int, list[tuple[int, int]]]:
    """Weight per bin and node, for the nodes' current ranges: {first shard: [(bin, weight), ...]}."""
    leaf, number = F.col("_leaf"), F.lit(None).cast("long")
    for first, (dimension, low, high) in ranges.items():
        width = -(-(high - low) // BINS)
        place = F.expr(f"(least(greatest(`{dimension}`, {low}L), {high - 1}L) - {low}L) div {width}L")
        outside = F.when(F.col(dimension) < low, F.lit(-1)).when(F.col(dimension) >= high, F.lit(BINS))
        number = F.when(leaf == first, F.coalesce(outside, place)).otherwise(number)
    sums = points.withColumn("_leaf", root.leaf()).withColumn("_bin", number).where(F.col("_bin").isNotNull())
    found: dict[int, list[tuple[int, int]]] = {first: [] for first in ranges}
    for row in sums.groupBy("_leaf", "_bin").agg(F.sum("weight").alias("weight")).collect():
        found[row["_leaf"]].append((row["_bin"], int(row["weight"])))
    return {first: sorted(bins) for first, bins in found.items()}


def grow_tree(points: DataFrame, dimensions: list[str], shards: int) -> Node:
    """Cut ``points`` (weight and ordered integer dimensions) into ``shards`` leaves of nearly equal weight."""
    root, spans = Node(0, shards), {}
    while leaves := _open_leaves(root):
        ends = [f(d).alias(f"{d}_{n}") for d in dimensions for n, f in (("low", F.min), ("high", F.max))]
        firsts = [leaf.first for leaf in leaves]
        bounds = {
            r["_leaf"]: r for r in points.withColumn("_leaf", root.leaf()).where(F.col("_leaf").isin(firsts)).groupBy("_leaf").agg(*ends).collect()
        }
        if not spans and bounds:
            spans = {d: max(1, bounds[0][f"{d}_high"] - bounds[0][f"{d}_low"]) for d in dimensions}
        ranges = {}
        for leaf in leaves:
            row = bounds.get(leaf.first)
            width = {d: (row[f"{d}_high"] - row[f"{d}_low"]) / spans[d] if row else 0 for d in dimensions}
            leaf.dimension = max(dimensions, key=width.get)
            low, high = (row[f"{leaf.dimension}_low"], row[f"{leaf.dimension}_high"] + 1) if row else (0, 1)
            ranges[leaf.first] = (leaf.dimension, low, high)
        cuts = {first: low for first, (_, low, high) in ranges.items() if high - low <= 1}
        while open_ranges := {f: r for f, r in ranges.items() if f not in cuts}:
            for first, bins in _narrow(points, root, open_ranges).items():
                dimension, low, high = ranges[first]
                leaf = next(x for x in leaves if x.first == first)
                total = sum(weight for _, weight in bins)
                target, width, before = total * (leaf.shards // 2) / leaf.shards, -(-(high - low) // BINS), 0
                for number, weight in bins:
                    if before + weight >= target:
                        break
                    before += weight
                start = low + max(number, 0) * width
                if width == 1 or weight <= total / leaf.shards / 2000:
                    cuts[first] = start if target - before <= weight / 2 else min(start + width, high)
                else:
                    ranges[first] = (dimension, start, min(start + width, high))
        for leaf in leaves:
            half = leaf.shards // 2
            leaf.cut = cuts[leaf.first]
            leaf.sides = (Node(leaf.first, half), Node(leaf.first + half, leaf.shards - half))
    return root


def numbered(rows: DataFrame, group: str, order: str, name: str) -> DataFrame:
    """Number the rows of each group from 0 without gaps, with large groups dealt over many tasks."""
    parts = max(1, -(-rows.count() // ROWS_PER_NUMBERING_TASK))
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(order), F.lit(parts)))
    counts = dealt.groupBy(group, "_part").count()
    offsets = counts.select(
        F.col(group).alias("_group"),
        F.col("_part").alias("_of"),
        (F.sum("count").over(Window.partitionBy(group).orderBy("_part")) - F.col("count")).alias("_offset"),
    )
    own = F.row_number().over(Window.partitionBy(group, "_part").orderBy(order)) - 1
    placed = dealt.withColumn("_own", own)
    joined = placed.join(offsets, (placed[group] == offsets["_group"]) & (placed["_part"] == offsets["_of"]))
    return joined.withColumn(name, (F.col("_offset") + F.col("_own")).cast("long")).select(*rows.columns, name)


def kd_shards(rows: DataFrame, dimensions: list[str], weight: str, key: str, shards: int) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's number in its shard, from 0).

    ``dimensions`` are integer columns; values are used between 0 and 2^32-1.
    """
    tie = F.pmod(F.xxhash64(key), F.lit(TIE_VALUES))
    places = [
        (F.least(F.greatest(F.coalesce(F.col(d), F.lit(0)), F.lit(0)), F.lit(LARGEST)).cast("long") * TIE_VALUES + tie).alias(f"_{i}")
        for i, d in enumerate(dimensions)
    ]
    names = [f"_{i}" for i in range(len(dimensions))]
    points = rows.select("*", F.col(weight).alias("weight") if weight != "weight" else F.col(weight).alias("_weight"), *places)
    tree = grow_tree(points, names, shards)
    sharded = points.withColumn("shard", tree.leaf().cast("int")).select(*rows.columns, "shard")
    return numbered(sharded, "shard", key, "slot")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put all documents into 24 shards of nearly equal bytes, equal texts side by side."""
    text = F.coalesce(F.col("text"), F.lit(""))
    sizes = tables.read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    sharded = kd_shards(staged(sizes, "sizes"), ["text_crc32", "size"], "size", "doc_id", 24)
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )

"""Connected components by star contraction: few rounds even for long chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratolake.settings import ensure_checkpoint_dir

MAX_ROUNDS = 200


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.select(F.explode(F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst"))))).select("col.*")


def _pull_to_smallest(edges: DataFrame, larger_side: bool) -> DataFrame:
    """Attach each vertex's larger (or smaller) neighbours to the smallest vertex around it."""
    around = _both_ways(edges) if larger_side else edges
    least = around.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("least"))
    moved = around.join(least, "src")
    if larger_side:
        moved = moved.where(F.col("dst") > F.col("src")).select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    else:
        # Smaller neighbours and the vertex itself all go to the smallest of them.
        moved = moved.select(F.explode(F.array("src", "dst")).alias("src"), F.col("least").alias("dst"))
    return moved.where(F.col("src") != F.col("dst")).distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """The smallest vertex of each vertex's component, for every vertex that has an edge.

    ``edges`` has ``src`` and ``dst`` of one orderable type; loops, repeats and
    edges with a null end are ignored.  Each round every vertex is attached to
    the smallest vertex it can see, which halves distances to it, so the
    number of rounds grows with the logarithm of the longest chain.  Lineage
    is cut by a reliable checkpoint each round.  Returns ``id`` and
    ``component``.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct()
        .checkpoint()
    )
    state = None
    for _ in range(MAX_ROUNDS):
        edges = _pull_to_smallest(_pull_to_smallest(edges, larger_side=True), larger_side=False).checkpoint()
        fingerprint = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if fingerprint == state:
            leaves = edges.select(F.col("src").alias("id"), F.col("dst").alias("component"))
            return leaves.unionByName(edges.select(F.col("dst").alias("id"), F.col("dst").alias("component")).distinct())
        state = fingerprint
    raise RuntimeError(f"components did not settle in {MAX_ROUNDS} rounds")


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex of ``vertices`` (``id``) with the smallest vertex of its component.

    A vertex without edges is its own component.
    """
    labels = component_labels(edges)
    return vertices.select("id").join(labels, "id", "left").select("id", F.coalesce("component", "id").alias("component"))

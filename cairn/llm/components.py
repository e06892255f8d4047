"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.llm.tables import discard, stored


def _toward_minimum(edges: DataFrame, large: bool) -> DataFrame:
    """Connect the neighbours of every node to the smallest node around it.

    ``edges`` (``high`` > ``low``).  The large step moves the neighbours
    above a node, the small step those below it and the node itself.
    """
    flipped = edges.select(F.col("high").alias("node"), F.col("low").alias("near"))
    if large:
        around = flipped.unionByName(
            edges.select(F.col("low").alias("node"), F.col("high").alias("near"))
        )
        smallest = around.groupBy("node").agg(F.min("near").alias("least"))
        moved = around.where(F.col("near") > F.col("node")).join(smallest, "node").select(
            F.col("near").alias("high"), F.least("node", "least").alias("low")
        )
    else:
        smallest = flipped.groupBy("node").agg(F.min("near").alias("least"))
        moved = flipped.join(smallest, "node").select(
            F.explode(F.array("node", "near")).alias("high"), F.col("least").alias("low")
        )
    return moved.where(F.col("high") != F.col("low")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest member) for every node with an edge.

    ``edges`` has two columns of one orderable type, in any order.  Each round
    is two shuffles and is written to the shared folder, so rounds do not pile
    up in the plan; the number of rounds grows with the logarithm of the
    longest chain.  Stops when every edge points from a node to the smallest
    member of its component.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("high"), F.least(a, b).alias("low")
    ).distinct()
    links = stored(links, "links")
    state = None
    while True:
        new = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if new == state:
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            )
        state, before = new, links
        links = stored(_toward_minimum(_toward_minimum(links, large=True), large=False), "links")
        discard(before)

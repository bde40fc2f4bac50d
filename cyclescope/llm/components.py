"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cyclescope.llm.stored import stored


def _closest(edges: DataFrame) -> DataFrame:
    """Every edge (node, other) with the smallest neighbour of its node."""
    return edges.join(edges.groupBy("node").agg(F.min("other").alias("least")), "node")


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node but the roots; a root is the smallest node of its component.

    ``edges`` has two bigint columns, ``node`` and ``other``, in any direction and
    with repeats; no edges give no rows. Each round hangs all larger neighbours
    of a node, then all smaller ones, on the smallest node in reach, so long
    chains shrink in a logarithmic number of rounds. Edges stay in Spark
    throughout; only their count and checksum reach the driver.
    """
    down = lambda rows: rows.where("node <> other").select(
        F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other")).distinct()
    edges, before = stored(down(edges), "edges"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("other").alias("root"))
        before = state
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _closest(both).where("other > node").select(
            F.col("other").alias("node"), F.least("node", "least").alias("other"))
        smaller = _closest(larger.distinct())
        edges = stored(down(smaller.select(
            F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))), "edges")

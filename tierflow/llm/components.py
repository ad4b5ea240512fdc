"""Connected components of links between documents, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierflow.llm.tables import stored


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) of every linked node but the smallest ones.

    ``links`` has two columns of ids. Each round ties all neighbours of a node to
    the smallest of them, first the larger neighbours, then the smaller ones,
    until only stars are left. The number of rounds grows with the logarithm of
    the size of a component.
    """
    a, b = links.columns
    edges = links.where(f"{a} <> {b}").select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct()
    edges = stored(edges, "links")
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least("node", F.min("to")).alias("least"))
        edges = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to")).distinct()
        least = edges.groupBy("node").agg(F.min("to").alias("least"))
        moved = edges.join(least, "node").where("to <> least").select(F.col("to").alias("node"), F.col("least").alias("to"))
        edges = stored(moved.unionByName(least.select("node", F.col("least").alias("to"))).distinct(), "links")
        before, state = state, _state(edges)
        if state == before:
            break
    return edges.select("node", F.col("to").alias("component"))

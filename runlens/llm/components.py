"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runlens.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link; root is the smallest node reachable.

    ``links`` has two long columns; direction, repeats and self-links do not
    matter. Each round links every node's larger neighbours to the smallest one
    near it, then its smaller neighbours likewise, until each component is a
    star. Smallest neighbours are partial aggregates stored before the join, so
    adaptive execution can split the rows of a node with very many links.
    """
    a, b = links.columns
    edges = stored(links.where(F.col(a) != F.col(b))
                   .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    state = _state(edges)
    while state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = stored(both.groupBy("u").agg(F.min("v").alias("v")).select("u", F.least("u", "v").alias("low")), "stars")
        large = stored(both.where("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
                       .distinct(), "links")
        low = stored(large.groupBy("u").agg(F.min("v").alias("low")), "stars")
        small = (large.join(low, "u").where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
                 .unionByName(low.select("u", F.col("low").alias("v"))).distinct())
        edges = stored(small, "links")
        state, before = _state(edges), state
        if state == before:
            break
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())


def _state(edges: DataFrame) -> tuple:
    """Equal for equal link sets."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

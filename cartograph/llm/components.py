"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartograph.functions.materialize import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component``, the smallest id that ``id`` reaches.

    ``links`` has two columns of ids.  Alternates two steps that replace the
    links of a node by links to its smallest neighbour (first for larger, then
    for smaller neighbours) until each component is a star around its smallest
    id, in a number of steps that grows with the logarithm of its size.  Only
    a count and a checksum of the links reach the driver.  Ids without links
    to others are not returned.
    """
    a, b = links.columns
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct()
    edges = materialize(edges)
    seen = None
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == seen:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        seen = state


def _to_smallest(sides: DataFrame) -> DataFrame:
    """Link each neighbour ``v`` of ``u`` (and ``u``) to the smallest of them."""
    smallest = sides.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return sides.join(smallest, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    return (_to_smallest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
            .where("u <> v").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    linked = _to_smallest(edges)  # all links go from the larger to the smaller id
    return (linked.select("v", "m").union(linked.select("u", "m")).toDF("u", "v")
            .where("u <> v").distinct())

"""Connected components of an edge list by alternating star steps.

A link goes from a node to a smaller one.  Two steps take turns until every component is a star around its smallest
node:

- the lower end of each link is replaced by that end's own smallest neighbour;
- a node's smaller neighbours, and the node itself, are linked to the smallest of them.

Both keep components together, and the number of rounds grows with the logarithm of their size.  A node with very
many links is only ever the lower end of them.  There it is looked up, never grouped by, so Spark can split it
among tasks, and grouping happens by the upper end.  Links are written as a table after each step, so the lineage
stays short and a lost executor repeats one step only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playlens.session import materialize


def _lowest(links: DataFrame) -> DataFrame:
    """Each node's smallest neighbour, if it has a smaller one: ``hi, low``."""
    return links.groupBy("hi").agg(F.min("lo").alias("low"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has ``id``; ``edges`` has ``src`` and ``dst`` (direction
    ignored).  Returns ``id, component``.
    """
    links = edges.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).where("hi != lo")
    links = materialize(links.distinct(), "component_links")
    while True:  # ends fall with every round that isn't the last
        # Lower ends that have a smaller neighbour themselves; where there are none, all links lead to centres.
        inner = links.select("lo").distinct().join(_lowest(links).withColumnRenamed("hi", "lo"), "lo")
        inner = materialize(inner, "component_ends")
        if inner.isEmpty() and links.groupBy("hi").count().where("count > 1").isEmpty():
            break
        links = links.join(inner, "lo", "left").select("hi", F.coalesce("low", "lo").alias("lo"))
        links = materialize(links.distinct(), "component_links")
        ends = F.explode(F.array(F.struct("hi", "low"), F.struct(F.col("lo").alias("hi"), "low"))).alias("e")
        links = links.join(_lowest(links), "hi").select(ends).select("e.hi", F.col("e.low").alias("lo")).where("hi != lo")
        links = materialize(links.distinct(), "component_links")
    found = nodes.select("id").distinct().join(links.withColumnRenamed("hi", "id"), "id", "left")
    return found.select("id", F.coalesce("lo", "id").alias("component"))

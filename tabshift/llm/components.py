"""Connected components of a table of links, by joins only.

Alternates two steps until nothing changes: every node links its larger neighbours to its smallest
one, then its smaller neighbours and itself (Kiveris et al., "Connected Components in MapReduce and
Beyond").  The smallest neighbour is a pre-aggregated minimum, so a node with very many links is no
group in any task.  Each step is written to the shared scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabshift.llm.tables import saved


def _to_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Links (u > v) after one step towards each node's smallest neighbour."""
    sides = links.union(links.select("v", "u")) if larger else links
    smallest = sides.groupBy("u").agg(F.min("v").alias("m"))
    moved = sides.join(smallest, "u")
    if larger:  # the smallest neighbour or the node itself becomes the centre of the larger ones
        moved = moved.where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.least("u", "m").alias("v"))
    else:
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v")).union(
            smallest.select("u", F.col("m").alias("v")))
    return moved.where(F.col("u") > F.col("v")).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots: root is the smallest node reachable.

    ``links`` has two columns of comparable ids; order, repeats and links to itself do not matter.
    """
    a, b = links.columns
    links = saved(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    state = None
    while True:
        links = saved(_to_smallest(_to_smallest(links, True), False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now

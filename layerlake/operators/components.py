"""Connected components of a link table, by alternating large-star and small-star steps.

Every step replaces links by links to the smallest neighbour, so the table never
holds more rows than the first one did. The steps end when the links no longer
change: each node is then linked to the smallest node of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint_dir


def _to_smallest(links: DataFrame, only_larger: bool) -> DataFrame:
    """Link every neighbour of a node to the smallest among them and the node itself."""
    smallest = links.groupBy("node").agg(F.min("other").alias("low"))
    smallest = smallest.withColumn("low", F.least("low", "node"))
    linked = links.join(smallest, "node")
    if only_larger:
        linked = linked.filter("other > node")
    moved = linked.select(F.col("other").alias("node"), F.col("low").alias("other"))
    if not only_larger:
        moved = moved.union(smallest.select("node", F.col("low").alias("other")))
    return moved.filter("node != other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of a link, from the first two columns of ``links``.

    ``component`` is the smallest node reachable. Links with a NULL end and
    links of a node to itself say nothing and are left out; repeated links count
    once. An empty table gives an empty result.
    """
    checkpoint_dir(links.sparkSession)
    a, b = links.columns[:2]
    links = (
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("node") != F.col("other")))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = links.union(links.select("other", "node"))
        links = _to_smallest(_to_smallest(both, only_larger=True), only_larger=False).checkpoint()
        state = links.agg(
            F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
        ).first()
        if state == before:
            return links.withColumnRenamed("other", "component")
        before = state

"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.sources.tables import shared_work_dir


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (smallest node of its component) of all nodes but the roots.

    ``links`` has two integer columns; direction, repeats and links of a node to itself
    do not matter.  Each step hangs the neighbours of every node on its smallest
    neighbour, first the larger ones and then the smaller ones, until every component
    is a star.  The number of steps grows with the logarithm of the longest path.
    Only minima are gathered for a node, so nodes may have any number of links.
    """
    shared_work_dir(links.sparkSession)
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns)
    stars = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
             .where("node > root").distinct().checkpoint())
    before, now = None, _state(stars)
    while now != before:
        both = stars.unionByName(stars.select(F.col("root").alias("node"),
                                              F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.min("root").alias("low"))
        larger = (both.join(lowest, "node").where("root > node")
                  .select(F.col("root").alias("node"), F.least("low", "node").alias("root"))
                  .distinct())
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = (larger.join(lowest, "node").where("root > low")
                   .select(F.col("root").alias("node"), F.col("low").alias("root")))
        stars = (smaller.unionByName(lowest.withColumnRenamed("low", "root"))
                 .distinct().checkpoint())
        before, now = now, _state(stars)
    return stars


def _state(stars: DataFrame):
    """A checksum of the links that does not depend on their order."""
    return stars.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))
                     ).first()

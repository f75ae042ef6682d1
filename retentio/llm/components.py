"""Connected components of a link table, found by alternating star contractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retentio.sources.storage import materialise


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node it can reach.

    ``links`` has two bigint columns, the ends of each link; direction, copies
    and loops do not matter, and rows with a null end are left out. Returns
    ``node, component`` for every node with a link to another one.

    Each round hangs the larger neighbours of every node on its smallest
    neighbour, then the smaller ones, until the links form one star per
    component. Rounds grow with the logarithm of a component's width. Only
    minima are aggregated, so a node with very many links is no bottleneck.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    edges = materialise(
        links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .where(a.isNotNull() & b.isNotNull() & (F.col("high") != F.col("low")))
        .distinct()
    )
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == seen:
            break
        seen = state
        edges = materialise(_small_star(materialise(_large_star(edges))))
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    # The smallest node around each node, itself included, becomes the new neighbour of the larger ones.
    centre = (
        edges.select(F.col("high").alias("centre"), "low")
        .union(edges.select("low", "low"))
        .groupBy("centre")
        .agg(F.min("low").alias("smallest"))
    )
    return (
        edges.withColumnRenamed("low", "centre")
        .join(centre, "centre")
        .select("high", F.col("smallest").alias("low"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    centre = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    moved = edges.join(centre, "high").where(F.col("low") != F.col("smallest")).select(F.col("low").alias("high"), F.col("smallest").alias("low"))
    return moved.union(centre).distinct()

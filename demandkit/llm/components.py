"""Connected components of a link table, computed by Spark joins over any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demandkit.llm.storage import salted_join, saved


def connected_components(links: DataFrame) -> DataFrame:
    """One row per linked node: ``node`` and ``component``, the smallest node it can reach.

    ``links`` has two long columns, ``a`` and ``b``; order, repeats and
    self-links don't matter, and links with a null end are ignored. An empty
    table gives an empty result. Each round re-links every node's larger
    neighbours, then its smaller ones, to the smallest node around it. Stars
    whose centre is their smallest node are what remains; their number of
    links never exceeds that of the input.
    """
    links = saved(_downward(links.where("a IS NOT NULL AND b IS NOT NULL")), "links")
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = saved(_downward(_to_smallest(both).where("b > a").select("b", F.col("least").alias("a"))), "links")
        links = saved(_downward(_to_smallest(links).select(
            F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))), "links")
        before, state = state, _state(links)
        if state == before:
            break
    centres = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(centres)


def _downward(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node first, without self-links."""
    return (links.where("a <> b")
            .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())


def _to_smallest(links: DataFrame) -> DataFrame:
    """Adds ``least``: the smallest of ``a`` and everything linked to it."""
    smallest = saved(links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least")), "smallest")
    return salted_join(links, smallest, "a", "b")


def _state(links: DataFrame) -> tuple:
    """Count and order-free checksum of the links, to see when a round changes nothing."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

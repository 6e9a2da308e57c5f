"""Connected groups of a table of links, without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visage.session import job_dir
from visage.sources.store import write_table


def connected_components(links: DataFrame, job: str = "components") -> DataFrame:
    """Label every node of the ``links`` (``a`` long, ``b`` long) with its component.

    Returns ``(node, component)``, the component being its smallest node. Alternates the
    large-star and small-star steps, which link each node to the smallest node around it,
    until the links no longer change; the number of steps grows with the logarithm of the
    longest chain. Each step is an aggregation and a join over the links, whose number
    never grows, so no component has to fit into one task.
    """
    spark = links.sparkSession
    links = write_table(_ordered(links), job_dir(spark, job))
    before = None
    while True:
        after = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            break
        before = after
        links = write_table(_small_star(_large_star(links)), job_dir(spark, job))
    labels = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels.union(links.select(F.col("b"), F.col("b")).distinct())


def _ordered(links: DataFrame) -> DataFrame:
    """Distinct links with the larger node in ``a``; loops go."""
    return links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return _ordered(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")))


def _small_star(links: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return _ordered(moved.union(least.select("a", F.col("m").alias("b"))))

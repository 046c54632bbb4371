"""Connected components of a graph whose links are a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.keys import materialize


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has columns ``a`` and ``b`` of one orderable type.  In each round every node hands its
    larger neighbours, and then its smaller ones, to the smallest node it knows; long chains halve each
    time.  Links stay a table throughout; nulls and links of a node with itself are left out.
    """
    links = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        # Every node keeps a link to the smallest it knows, as the ones above may have gone.
        larger = larger.union(least.where("m <> a").select("a", F.col("m").alias("b"))).distinct()
        down = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(down, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(
            down.select("a", F.col("m").alias("b"))).where("a <> b").distinct()
        links = materialize(smaller, "links")
        found = links.agg(F.count(F.lit(1)).alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if found == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = found

"""Connected components of a graph given as links, by stars that contract."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.session import ensure_checkpoint_dir


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in `links` (two columns of type long): `node`, `root`.

    `root` is the component's smallest node. In each round every node hands its larger
    neighbours, then its smaller ones, to its smallest neighbour, until nothing changes; the
    number of rounds grows with the logarithm of a component's size. Repeated links don't
    matter; links with a NULL or from a node to itself are ignored.
    """
    spark = links.sparkSession
    ensure_checkpoint_dir(spark)
    a, b = links.columns
    edges = links.where(F.col(a).isNotNull() & F.col(b).isNotNull()).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")
    ).distinct().checkpoint()
    before = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        larger = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = smaller.union(least.select("u", F.col("m").alias("v"))).distinct().checkpoint()
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(roots)

"""Connected components of a large graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatialep.llm.tables import written


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node with a link.

    Rounds of star contraction: each node's larger neighbours, then its smaller
    ones, are hung on the smallest neighbour, until only stars around the
    smallest nodes are left. The number of links never grows and the number of
    rounds grows with the logarithm of the longest path. Smallest neighbours
    are aggregated before the shuffle and written, so that adaptive joins can
    split a node with very many links. Links with a null end are ignored.
    """
    def hang(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        low = written(pairs.groupBy("u").agg(F.min("v").alias("low")), "components")
        return pairs.join(low, "u"), low

    stars = written(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "components")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        joined, _ = hang(both)
        large = joined.where("v > u").select(F.col("v").alias("u"), F.least("u", "low").alias("v"))
        joined, low = hang(written(large.distinct(), "components"))
        small = joined.where("v != low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        stars = written(small.unionByName(low.select("u", F.col("low").alias("v"))).distinct(), "components")
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        stars.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())

"""How much structural variants shift the distances of the pairs they touch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatialep.session import freeze

COHORT = ["cell_line", "species"]


def variant_impact(changes: DataFrame, affected: DataFrame) -> DataFrame:
    """Mean distance shift of touched pairs and of untouched pairs in the same regions, per cohort and variant.

    ``changes`` holds ref-against-mod comparisons of pairs, ``affected`` the
    genes and enhancers that variants overlap. A pair counts once for each
    variant that touches its gene or its enhancer.
    """
    token = F.split("dataset", "_")
    genes = affected.filter(F.col("kind") == "gene").select(
        F.get(token, F.lit(1)).alias("species"), F.col("feature_id").alias("gene_id"), "variant_name").distinct()
    enhancers = affected.filter(F.col("kind") == "enhancer").select(
        F.get(token, F.lit(1)).alias("cell_line"), F.get(token, F.lit(2)).alias("species"),
        F.col("feature_id").alias("enh_id"), "variant_name").distinct()
    pairs = freeze(changes.select(*COHORT, "region_id", "gene_id", "enh_id", "avg_diff").withColumn(
        "pair", F.monotonically_increasing_id()))
    columns = ["pair", *COHORT, "region_id", "gene_id", "avg_diff", "variant_name"]
    touched = pairs.join(genes, ["species", "gene_id"]).select(*columns).unionByName(
        pairs.join(enhancers, [*COHORT, "enh_id"]).select(*columns)).distinct()
    impact = touched.groupBy(*COHORT, "variant_name").agg(
        F.count("*").alias("n_pairs"), F.countDistinct("gene_id").alias("n_genes"), F.avg("avg_diff").alias("touched_shift"))
    others = pairs.join(touched.select("pair"), "pair", "left_anti").groupBy(*COHORT, "region_id").agg(
        F.sum("avg_diff").alias("total"), F.count("avg_diff").alias("n"))
    untouched = touched.select(*COHORT, "variant_name", "region_id").distinct().join(others, [*COHORT, "region_id"]).groupBy(
        *COHORT, "variant_name").agg(F.try_divide(F.sum("total"), F.sum("n")).alias("untouched_shift"))
    return impact.join(untouched, [*COHORT, "variant_name"], "left").select(
        *COHORT, "variant_name", "n_pairs", "n_genes", "touched_shift", "untouched_shift")

"""Gene-enhancer pairing inside each modelled region, with skew-aware salting.

Pairs grow as genes x enhancers per ensemble, so a gene-dense region produces
far more pairs than the rest, and AQE cannot see it coming (the join inputs
are small; only the output is large). Each ensemble therefore gets a salt
count proportional to its expected pair count: genes are spread over the
salts by hash and the enhancer side is replicated once per salt, so one hot
ensemble is paired by many tasks while every pair is still produced once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_PAIRS_PER_TASK = 250_000


def near_cells(genes: DataFrame, enhancers: DataFrame, gene_pos: str, enh_pos: str,
               limit: Column) -> tuple[DataFrame, DataFrame]:
    """Both sides with a cell ``near``, equal for every pair at most ``limit`` base pairs apart.

    Cells are as wide as the limit. A gene lies in one, an enhancer is repeated
    for the up to three that it can reach, so joining on the cell finds each
    pair once and builds few that are too far apart. Without a limit (null)
    all share one cell.
    """
    width = F.greatest(limit, F.lit(1))
    anywhere = F.lit(0).cast("long")
    reached = F.sequence(F.floor((F.col(enh_pos) - limit) / width), F.floor((F.col(enh_pos) + limit) / width))
    return (genes.withColumn("near", F.when(limit.isNull(), anywhere).otherwise(F.floor(F.col(gene_pos) / width))),
            enhancers.withColumn("near", F.explode(F.when(limit.isNull(), F.array(anywhere)).otherwise(reached))))


def salted_pairs(genes: DataFrame, enhancers: DataFrame, keys: list[str], gene_key: str,
                 pairs_per_task: int = DEFAULT_PAIRS_PER_TASK) -> DataFrame:
    """Equi-join of genes and enhancers on ``keys``, split by per-group salts."""
    g_n = genes.groupBy(*keys).agg(F.count(F.lit(1)).alias("_g"))
    e_n = enhancers.groupBy(*keys).agg(F.count(F.lit(1)).alias("_e"))
    salts = g_n.join(e_n, keys).select(
        *keys, F.least(F.col("_g"), F.greatest(F.lit(1), F.ceil(F.col("_g") * F.col("_e") / F.lit(pairs_per_task))))
        .cast("int").alias("_salts"))
    g = genes.join(salts, keys).withColumn(
        "_salt", F.pmod(F.xxhash64(F.col(gene_key)), F.col("_salts")).cast("int")).drop("_salts")
    e = enhancers.join(salts, keys).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_salts") - 1))).drop("_salts")
    return g.join(e, [*keys, "_salt"]).drop("_salt")

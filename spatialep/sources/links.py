"""Enhancer-gene link calls.

Each BED row names its enhancer by coordinates and carries
``<gene id>_<symbol>_<pval>_<qval>`` in the name column; the cell line is the
file name up to its first underscore.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatialep.functions.ids import gene_base, interval_id


def parse_link_calls(link_calls: DataFrame) -> DataFrame:
    """One row per (cell_line, enh_id, gene_id); repeated calls collapse.

    If a link is called more than once with different statistics (several
    releases of one cell line), the most significant call is kept.
    """
    parts = F.split(F.col("name"), "_")
    parsed = link_calls.select(
        F.substring_index(F.col("file_name"), "_", 1).alias("cell_line"),
        interval_id("chrom", "start", "end").alias("enh_id"),
        F.get(parts, 0).alias("gene_id"),
        F.get(parts, 1).alias("symbol"),
        F.get(parts, 2).try_cast("double").alias("pval"),
        F.get(parts, 3).try_cast("double").alias("qval"),
    )
    best = F.min(F.struct(
        F.coalesce(F.col("pval"), F.lit(float("inf"))).alias("_p"),
        F.coalesce(F.col("qval"), F.lit(float("inf"))).alias("_q"),
        "symbol", "pval", "qval"))
    return (parsed.groupBy("cell_line", "enh_id", "gene_id").agg(best.alias("_b"))
            .select("cell_line", "enh_id", "gene_id",
                    gene_base("gene_id").alias("gene_base"),
                    "_b.symbol", "_b.pval", "_b.qval"))


def link_keys(links: DataFrame) -> DataFrame:
    """Distinct (cell_line, gene_base, enh_id) of parsed links."""
    return links.select("cell_line", "gene_base", "enh_id").distinct()

"""Pairs and genes against active chromatin.

Interval tests use bucketed joins (see ``operators.intervals``): features
are reduced to distinct intervals first, tested once against the segments of
their cell line, and the flags are joined back to the pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatialep.functions.ids import gene_base, split_interval_id
from spatialep.operators.intervals import overlapping, points_in


def protein_coding_genes(gtf_genes: DataFrame) -> DataFrame:
    """GTF protein-coding genes keyed by unversioned id: the smallest (chr, start, end) per id."""
    g = gtf_genes.filter(F.col("gene_type") == "protein_coding").select(
        gene_base("gene_id").alias("gene_id"), "gene_chr", "gene_start", "gene_end")
    best = g.groupBy("gene_id").agg(F.min(F.struct("gene_chr", "gene_start", "gene_end")).alias("_g"))
    return best.select("gene_id", "_g.*")


def attach_coordinates(prepared: DataFrame, gtf_genes: DataFrame) -> DataFrame:
    """Gene coordinates (protein-coding GTF records) and parsed enhancer coordinates per pair."""
    enh = split_interval_id("enh_id")
    return prepared.join(protein_coding_genes(gtf_genes), "gene_id", "left").select(
        "project_id", "ensemble_id", "region_id", "cell_line", "gene_id", "enh_id", "gene_chr", "gene_start",
        "gene_end", enh["chr"].alias("enh_chr"), enh["start"].alias("enh_start"), enh["end"].alias("enh_end"))


def _active_intervals(intervals: DataFrame, segments: DataFrame) -> DataFrame:
    """Distinct (cell_line, chrom, start, end) intervals overlapping an active segment."""
    segs = segments.select("cell_line", "chrom", F.col("start").alias("s_start"), F.col("end").alias("s_end"))
    hits = overlapping(intervals, segs, ["cell_line", "chrom"], "start", "end", "s_start", "s_end")
    return hits.select("cell_line", "chrom", "start", "end").distinct().withColumn("_hit", F.lit(True))


def active_pairs(coords: DataFrame, segments: DataFrame) -> DataFrame:
    """Per pair: gene overlaps an active segment, enhancer overlaps one, and both."""
    genes = coords.select("cell_line", F.col("gene_chr").alias("chrom"), F.col("gene_start").alias("start"),
                          F.col("gene_end").alias("end")).dropna().distinct()
    enhs = coords.select("cell_line", F.col("enh_chr").alias("chrom"), F.col("enh_start").alias("start"),
                         F.col("enh_end").alias("end")).dropna().distinct()
    g_hit = _active_intervals(genes, segments).select(
        "cell_line", F.col("chrom").alias("gene_chr"), F.col("start").alias("gene_start"),
        F.col("end").alias("gene_end"), F.col("_hit").alias("_g"))
    e_hit = _active_intervals(enhs, segments).select(
        "cell_line", F.col("chrom").alias("enh_chr"), F.col("start").alias("enh_start"),
        F.col("end").alias("enh_end"), F.col("_hit").alias("_e"))
    j = (coords.join(g_hit, ["cell_line", "gene_chr", "gene_start", "gene_end"], "left")
         .join(e_hit, ["cell_line", "enh_chr", "enh_start", "enh_end"], "left"))
    ga = F.coalesce("_g", F.lit(False))
    ea = F.coalesce("_e", F.lit(False))
    return j.select("project_id", "ensemble_id", "region_id", "gene_id", "enh_id", ga.alias("gene_active"),
                    ea.alias("enh_active"), (ga & ea).alias("active"))


def active_genes(gtf_genes: DataFrame, segments: DataFrame) -> DataFrame:
    """(cell_line, gene_id) where the gene's start or end lies in an active segment (inclusive)."""
    g = gtf_genes.filter(F.col("gene_type") == "protein_coding").select(
        gene_base("gene_id").alias("gene_id"), F.col("gene_chr").alias("chrom"),
        F.explode(F.array("gene_start", "gene_end")).alias("pos")).dropna().distinct()
    segs = segments.select("cell_line", "chrom", F.col("start").alias("s_start"), F.col("end").alias("s_end"))
    return points_in(g, segs, ["chrom"], "pos", "s_start", "s_end").select("cell_line", "gene_id").distinct()


def active_in_both(active: DataFrame, a: str = "HX11", b: str = "WT05") -> DataFrame:
    """Gene ids active in both cell lines."""
    return (active.filter(F.col("cell_line") == a).select("gene_id")
            .intersect(active.filter(F.col("cell_line") == b).select("gene_id")))

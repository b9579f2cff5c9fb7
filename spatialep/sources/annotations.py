"""Enhancer and gene annotation sets.

Three physical forms exist: a plain BED-like enhancer set, lift-over tables
that carry both reference-genome and modified-genome coordinates, and raw GTF
text. Each requested (dataset, type) is read the way its type prescribes and
reduced to one canonical schema, so the pairing job sees one enhancer table
and one gene table tagged by dataset.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatialep.functions.attributes import attribute
from spatialep.functions.ids import gene_base, interval_id

ENHANCER_TYPES = ("bed", "tsv_liftovered_ref", "tsv_liftovered_mod")
GENE_TYPES = ("gtf", "tsv_liftovered_ref", "tsv_liftovered_mod")


def gtf_records(gtf_lines: DataFrame) -> DataFrame:
    """Split raw GTF lines into fields, flagging malformed records.

    Comment lines (``#``) are dropped. A record has exactly nine tab-separated
    fields and integer start and end; anything else is malformed.
    """
    body = gtf_lines.filter(~F.col("line").startswith("#"))
    fields = F.split(F.col("line"), "\t")
    int_pat = r"^[+-]?[0-9]+$"
    return body.select(
        "dataset", "line_no", fields.alias("f"),
    ).withColumn(
        "valid",
        (F.size("f") == 9)
        & F.get("f", 3).rlike(int_pat) & F.get("f", 4).rlike(int_pat)
        & F.get("f", 3).try_cast("bigint").isNotNull()
        & F.get("f", 4).try_cast("bigint").isNotNull())


def read_gtf_genes(gtf_lines: DataFrame, zero_based: bool = True) -> DataFrame:
    """Gene features of GTF text; starts are made 0-based unless ``zero_based`` is False."""
    rec = gtf_records(gtf_lines).filter(F.col("valid") & (F.get("f", 2) == "gene"))
    attrs = F.get("f", 8)
    return rec.select(
        "dataset", "line_no",
        attribute(attrs, "gene_id").alias("gene_id"),
        attribute(attrs, "gene_type").alias("gene_type"),
        attribute(attrs, "gene_name").alias("gene_name"),
        F.get("f", 0).alias("gene_chr"),
        (F.get("f", 3).cast("bigint") - (1 if zero_based else 0)).alias("gene_start"),
        F.get("f", 4).cast("bigint").alias("gene_end"),
        F.get("f", 6).alias("gene_strand"),
    )


def gtf_malformed_counts(gtf_lines: DataFrame) -> DataFrame:
    """Number of malformed record lines per GTF dataset."""
    return (gtf_records(gtf_lines).groupBy("dataset")
            .agg(F.count_if(~F.col("valid")).alias("n_malformed")))


def load_enhancer_sets(atlas: DataFrame, requested: DataFrame) -> DataFrame:
    """Canonical enhancers of every requested (dataset, dataset_type).

    ``requested`` holds (dataset, dataset_type). The modified-genome form takes
    coordinates from the ``_mod`` columns but keeps the reference-coordinate
    id, so enhancers of the two genomes join on ``enh_id``.
    """
    # One row per requested (dataset, type): bounded by the annotation sets in use.
    tagged = atlas.join(F.broadcast(requested), "dataset")
    is_mod = F.col("dataset_type") == "tsv_liftovered_mod"
    ref_id = interval_id("chr", "start", "end")
    rows = tagged.select(
        "dataset", "dataset_type",
        ref_id.alias("enh_id"),
        F.when(is_mod, F.col("chr_mod")).otherwise(F.col("chr")).alias("enh_chr"),
        F.when(is_mod, F.col("start_mod")).otherwise(F.col("start")).cast("bigint").alias("enh_start"),
        F.when(is_mod, F.col("end_mod")).otherwise(F.col("end")).cast("bigint").alias("enh_end"),
        F.col("score").cast("double").alias("enh_score"),
    ).filter(F.col("dataset_type").isin(*ENHANCER_TYPES)).dropna(
        subset=["enh_id", "enh_chr", "enh_start", "enh_end", "enh_score"])
    key = ["dataset", "dataset_type", "enh_id", "enh_start", "enh_end"]
    best = F.max(F.struct("enh_score", "enh_chr")).alias("_b")
    return (rows.groupBy(*key).agg(best)
            .select("dataset", "enh_id", F.col("_b.enh_chr").alias("enh_chr"), "enh_start", "enh_end",
                    F.col("_b.enh_score").alias("enh_score"), "dataset_type"))


def load_gene_sets(annotation: DataFrame, gtf_lines: DataFrame, requested: DataFrame) -> DataFrame:
    """Canonical genes of every requested (dataset, dataset_type).

    Lift-over tables give gene id and type from their ``gene_info`` attributes;
    GTF datasets are parsed from text. Strands are kept as written; the pairing
    job reports and excludes strands other than ``+``/``-``.
    """
    req = F.broadcast(requested)  # one row per requested (dataset, type)
    lift = annotation.join(req, "dataset").filter(
        F.col("dataset_type").isin("tsv_liftovered_ref", "tsv_liftovered_mod"))
    is_mod = F.col("dataset_type") == "tsv_liftovered_mod"
    lift_rows = lift.select(
        "dataset", "dataset_type",
        attribute("gene_info", "gene_id").alias("gene_id"),
        attribute("gene_info", "gene_type").alias("gene_type"),
        F.when(is_mod, F.col("gene_chr_mod")).otherwise(F.col("gene_chr_ref")).alias("gene_chr"),
        F.when(is_mod, F.col("gene_start_mod")).otherwise(F.col("gene_start_ref")).cast("bigint").alias("gene_start"),
        F.when(is_mod, F.col("gene_end_mod")).otherwise(F.col("gene_end_ref")).cast("bigint").alias("gene_end"),
        "gene_strand", "gene_info",
    ).dropna(subset=["gene_info", "gene_strand", "gene_chr", "gene_start", "gene_end"]).drop("gene_info")
    gtf_req = requested.filter(F.col("dataset_type") == "gtf")
    gtf_rows = read_gtf_genes(gtf_lines).join(F.broadcast(gtf_req), "dataset").select(
        "dataset", "dataset_type", "gene_id", "gene_type", "gene_chr", "gene_start", "gene_end",
        "gene_strand")
    rows = lift_rows.unionByName(gtf_rows)
    key = ["dataset", "dataset_type", "gene_id", "gene_start", "gene_end"]
    best = F.min(F.struct("gene_type", "gene_strand", "gene_chr")).alias("_b")
    return (rows.groupBy(*key).agg(best)
            .select("dataset", "gene_id", F.col("_b.gene_type").alias("gene_type"),
                    F.col("_b.gene_chr").alias("gene_chr"), "gene_start", "gene_end",
                    F.col("_b.gene_strand").alias("gene_strand"), "dataset_type"))


def map_gene_symbols(annotation: DataFrame, gtf_lines: DataFrame) -> DataFrame:
    """Gene id to symbol from annotation attributes; the smallest name wins."""
    lift = annotation.select(attribute("gene_info", "gene_id").alias("gene_id"),
                             attribute("gene_info", "gene_name").alias("gene_name"))
    gtf = read_gtf_genes(gtf_lines).select("gene_id", "gene_name")
    pairs = lift.unionByName(gtf).dropna()
    return (pairs.groupBy("gene_id").agg(F.min("gene_name").alias("symbol"))
            .select("gene_id", gene_base("gene_id").alias("gene_base"), "symbol"))


def read_sv_affected_features(annotation: DataFrame, atlas: DataFrame) -> DataFrame:
    """Genes and enhancers overlapped by a structural variant, with both coordinate sets."""
    genes = annotation.filter(F.col("gene_affected_by_svs").isNotNull()).select(
        "dataset", F.lit("gene").alias("kind"),
        attribute("gene_info", "gene_id").alias("feature_id"),
        F.col("gene_affected_by_svs").alias("variant_name"),
        F.col("gene_start_ref").cast("bigint").alias("start_ref"),
        F.col("gene_end_ref").cast("bigint").alias("end_ref"),
        F.col("gene_start_mod").cast("bigint").alias("start_mod"),
        F.col("gene_end_mod").cast("bigint").alias("end_mod"))
    enh = atlas.filter(F.col("affected_by").isNotNull()).select(
        "dataset", F.lit("enhancer").alias("kind"),
        interval_id("chr", "start", "end").alias("feature_id"),
        F.col("affected_by").alias("variant_name"),
        F.col("start").cast("bigint").alias("start_ref"),
        F.col("end").cast("bigint").alias("end_ref"),
        F.col("start_mod").cast("bigint").alias("start_mod"),
        F.col("end_mod").cast("bigint").alias("end_mod"))
    return genes.unionByName(enh).dropna(subset=["start_ref", "end_ref"]).distinct()

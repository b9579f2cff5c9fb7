"""Project calculation requests.

A project may be submitted several times; the submission with the latest
``submitted_at`` (ties to the larger ``request_id``) is current. Arrival
order is irrelevant, which is what makes replays and streams safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_ENHANCER_TYPE = "bed"
DEFAULT_GENE_TYPE = "gtf"
DEFAULT_CHUNK_SIZE = 10000


def current_requests(requests: DataFrame) -> DataFrame:
    """The current submission of each project id (one row per project)."""
    latest = F.max(F.struct("submitted_at", "request_id")).alias("_latest")
    winners = requests.groupBy(F.col("project.id").alias("_pid")).agg(latest)
    return (requests.join(
        winners.select(F.col("_latest.request_id").alias("request_id")), "request_id", "left_semi"))


def flatten_datasets(requests: DataFrame) -> DataFrame:
    """One row per request and dataset position, types and configuration defaulted."""
    latest = (requests.groupBy(F.col("project.id").alias("_pid"))
              .agg(F.max(F.struct("submitted_at", "request_id"))["request_id"].alias("_cur")))
    flat = requests.select(
        "request_id", "submitted_at", "project", "configuration",
        F.posexplode("datasets").alias("pos", "ds"))
    return (flat.join(latest, F.col("project.id") == F.col("_pid"), "left")
            .select(
                "request_id",
                F.col("pos").cast("int").alias("pos"),
                F.col("project.id").alias("project_id"),
                F.col("ds.ensemble_id").alias("ensemble_id"),
                F.col("ds.ensemble_region.chromosome").alias("chromosome"),
                F.col("ds.ensemble_region.start").alias("start"),
                F.col("ds.ensemble_region.end").alias("end"),
                F.col("ds.enhancer_atlas_dataset_name").alias("enhancer_dataset"),
                F.coalesce(F.col("ds.enhancer_atlas_dataset_type"),
                           F.lit(DEFAULT_ENHANCER_TYPE)).alias("enhancer_type"),
                F.col("ds.gencode_annotation_dataset_name").alias("gene_dataset"),
                F.coalesce(F.col("ds.gencode_annotation_dataset_type"),
                           F.lit(DEFAULT_GENE_TYPE)).alias("gene_type"),
                F.col("configuration.base_pair_linear_distance_threshold").alias("threshold"),
                F.coalesce(F.col("configuration.enhancer_promoter_pairs_chunk_size"),
                           F.lit(DEFAULT_CHUNK_SIZE)).cast("int").alias("chunk_size"),
                (F.col("request_id") == F.col("_cur")).alias("is_current"),
            ))


def project_registry(requests: DataFrame) -> DataFrame:
    """One row per project id: its current request with defaults applied."""
    cur = current_requests(requests)
    typed = F.transform(F.col("datasets"), lambda d: d.withField(
        "enhancer_atlas_dataset_type",
        F.coalesce(d["enhancer_atlas_dataset_type"], F.lit(DEFAULT_ENHANCER_TYPE))).withField(
        "gencode_annotation_dataset_type",
        F.coalesce(d["gencode_annotation_dataset_type"], F.lit(DEFAULT_GENE_TYPE))))
    return cur.select(
        F.col("project.id").alias("project_id"),
        "request_id", "submitted_at",
        F.col("project.authors").alias("authors"),
        F.col("project.species").alias("species"),
        F.col("project.cell_lines").alias("cell_lines"),
        F.size("datasets").cast("int").alias("n_datasets"),
        F.col("configuration.base_pair_linear_distance_threshold").alias(
            "base_pair_linear_distance_threshold"),
        F.coalesce(F.col("configuration.enhancer_promoter_pairs_chunk_size"),
                   F.lit(DEFAULT_CHUNK_SIZE)).cast("int").alias("enhancer_promoter_pairs_chunk_size"),
        typed.alias("datasets"),
    )


def requested_annotation_sets(requests: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (dataset, dataset_type) of enhancer sets and of gene sets named in any request."""
    flat = flatten_datasets(requests)
    enh = flat.select(F.col("enhancer_dataset").alias("dataset"),
                      F.col("enhancer_type").alias("dataset_type")).distinct()
    genes = flat.select(F.col("gene_dataset").alias("dataset"),
                        F.col("gene_type").alias("dataset_type")).distinct()
    return enh, genes

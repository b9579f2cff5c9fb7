"""Read counts per gene and sample."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_cell_line(sample):
    """Cell line of a sample name: the text before its last underscore."""
    return F.regexp_extract(sample, r"^(.*)_[^_]*$", 1)


def read_count_matrix(counts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Validated long-form counts and the genes dropped with their reason.

    A gene with a null or negative count in any sample is dropped entirely,
    since a fit needs the gene in every sample.
    """
    rows = counts.select("gene_id", "sample", F.col("n_reads").cast("bigint").alias("n_reads")).distinct()
    per_gene = rows.groupBy("gene_id").agg(
        F.count_if(F.col("n_reads").isNull()).alias("n_null"),
        F.count_if(F.col("n_reads") < 0).alias("n_negative"))
    bad = per_gene.filter((F.col("n_null") > 0) | (F.col("n_negative") > 0)).select(
        "gene_id",
        F.when(F.col("n_null") > 0, F.lit("null_count")).otherwise(F.lit("negative_count")).alias("reason"))
    kept = (rows.join(bad.select("gene_id"), "gene_id", "left_anti")
            .withColumn("cell_line", sample_cell_line(F.col("sample")))
            .select("gene_id", "sample", "cell_line", "n_reads"))
    return kept, bad

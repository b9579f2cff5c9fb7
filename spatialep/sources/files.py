"""Readers for the delimited files the tables come from.

Annotation sets, link calls, chromatin states and read counts usually arrive
as BED, TSV or GTF files. Each reader declares its schema (no inference),
reads with Spark's CSV source and returns the same columns as the
corresponding table, so every job runs unchanged on files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatialep.operators.ranking import ranked_rows

BED4_SCHEMA = "chr string, start long, end long, score double"
LIFTOVER_ENHANCER_COLUMNS = ("chr", "start", "end", "score", "chr_mod", "start_mod", "end_mod", "affected_by")
LIFTOVER_GENE_COLUMNS = ("gene_info", "gene_strand", "gene_chr_ref", "gene_start_ref", "gene_end_ref",
                         "gene_chr_mod", "gene_start_mod", "gene_end_mod", "gene_affected_by_svs")
LINK_BED_SCHEMA = "chrom string, start long, end long, name string"
SEGMENT_BED_SCHEMA = "chrom string, start long, end long, name string"
_LONGS = {"start", "end", "start_mod", "end_mod", "gene_start_ref", "gene_end_ref", "gene_start_mod",
          "gene_end_mod"}


def _tsv(spark: SparkSession, path: str, schema: str | None = None, header: bool = False) -> DataFrame:
    reader = spark.read.option("sep", "\t").option("header", header).option("mode", "PERMISSIVE")
    if schema:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", False)
    return reader.csv(path)


def _dataset_name():
    """Dataset name: the file name without its extension."""
    return F.regexp_extract(F.col("_metadata.file_name"), r"^(.*?)(\.[^.]*)?$", 1)


def _typed(df: DataFrame, columns) -> DataFrame:
    """Select named string columns, casting coordinates through double (``12.0`` is accepted)."""
    out = []
    for c in columns:
        col = F.col(c) if c in df.columns else F.lit(None).cast("string")
        if c in _LONGS:
            col = col.try_cast("double").cast("bigint")
        elif c == "score":
            col = col.try_cast("double")
        out.append(col.alias(c))
    return df.select(_dataset_name().alias("dataset"), *out)


def read_enhancer_bed(spark: SparkSession, path: str) -> DataFrame:
    """Headerless 4-column enhancer BED files as ``enhancer_atlas`` rows (mod columns null)."""
    df = _tsv(spark, path, BED4_SCHEMA)
    return df.select(_dataset_name().alias("dataset"), "chr", "start", "end", "score",
                     F.lit(None).cast("string").alias("chr_mod"), F.lit(None).cast("bigint").alias("start_mod"),
                     F.lit(None).cast("bigint").alias("end_mod"), F.lit(None).cast("string").alias("affected_by"))


def read_enhancer_liftover(spark: SparkSession, path: str) -> DataFrame:
    """Headered lift-over enhancer TSVs as ``enhancer_atlas`` rows; columns are picked by name."""
    return _typed(_tsv(spark, path, header=True), LIFTOVER_ENHANCER_COLUMNS)


def read_gene_liftover(spark: SparkSession, path: str) -> DataFrame:
    """Headered lift-over gene TSVs as ``gene_annotation`` rows; columns are picked by name."""
    return _typed(_tsv(spark, path, header=True), LIFTOVER_GENE_COLUMNS)


def read_gtf_text(spark: SparkSession, path: str) -> DataFrame:
    """GTF files as ``gtf_lines`` rows: one row per non-empty line with its 1-based line number.

    Files are read line by line in parallel splits. A line's position is its
    split's byte offset and its order inside the split; a distributed row
    number over that position per file gives the line number, so no task
    holds a whole annotation file.
    """
    lines = spark.read.text(path).select(
        _dataset_name().alias("dataset"), F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_block"), F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"))
    numbered = ranked_rows(lines, ["_file"], [F.col("_block").asc(), F.col("_seq").asc()], "line_no")
    return numbered.filter(F.col("line") != "").select(
        "dataset", F.col("line_no").cast("bigint").alias("line_no"), "line")


def read_link_bed(spark: SparkSession, path: str) -> DataFrame:
    """Link-call BED files as ``link_calls`` rows; the file name carries the cell line."""
    df = _tsv(spark, path, LINK_BED_SCHEMA)
    return df.select(F.col("_metadata.file_name").alias("file_name"), "chrom", "start", "end", "name")


def read_segment_bed(spark: SparkSession, path: str, cell_line: str) -> DataFrame:
    """Chromatin-state BED of one cell line as ``chromatin_segments`` rows (``itemRgb`` is column 9)."""
    raw = _tsv(spark, path)
    rgb = F.col("_c8") if "_c8" in raw.columns else F.lit(None).cast("string")
    df = raw.select(
        F.col("_c0").alias("chrom"), F.col("_c1").cast("bigint").alias("start"),
        F.col("_c2").cast("bigint").alias("end"), F.col("_c3").alias("name"), rgb.alias("item_rgb"))
    return df.select(F.lit(cell_line).alias("cell_line"), "chrom", "start", "end", "name", "item_rgb")


def read_count_table(spark: SparkSession, path: str, samples: list[str] | None = None) -> DataFrame:
    """Gene-by-sample count TSV (a ``#`` banner line, a header, gene id first) in long form.

    Returns ``rna_counts`` rows (gene_id, sample, n_reads); ``samples`` keeps only those columns.
    """
    wide = spark.read.option("sep", "\t").option("header", True).option("comment", "#").csv(path)
    gene_col = wide.columns[0]
    keep = [c for c in wide.columns[1:] if samples is None or c in samples]
    long = wide.unpivot([gene_col], keep, "sample", "n_reads")
    return long.select(F.col(gene_col).alias("gene_id"), "sample",
                       F.col("n_reads").try_cast("double").cast("bigint").alias("n_reads"))


REQUEST_SCHEMA = (
    "project struct<id:string,authors:array<string>,species:array<string>,cell_lines:array<string>>, "
    "datasets array<struct<ensemble_id:string,ensemble_region:struct<chromosome:string,start:long,end:long>,"
    "enhancer_atlas_dataset_name:string,enhancer_atlas_dataset_type:string,"
    "gencode_annotation_dataset_name:string,gencode_annotation_dataset_type:string>>, "
    "configuration struct<base_pair_linear_distance_threshold:long,enhancer_promoter_pairs_chunk_size:int>")


def read_request_files(spark: SparkSession, path: str, submitted_at=None) -> DataFrame:
    """Request JSON documents (one per file) as ``project_requests`` rows.

    ``request_id`` is a stable hash of the file path; ``submitted_at`` is the
    file's modification time unless given.
    """
    docs = spark.read.schema(REQUEST_SCHEMA).option("multiLine", "true").json(path)
    stamp = (F.lit(submitted_at).cast("timestamp_ntz") if submitted_at is not None
             else F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
    return docs.select(F.abs(F.xxhash64(F.col("_metadata.file_path"))).alias("request_id"),
                       stamp.alias("submitted_at"), "project", "datasets", "configuration")

"""Access to the input tables of a data folder.

A data folder holds one Parquet dataset per table (``<name>.parquet``).
Readers never infer schemas from data they do not control: the tables below
are self-describing Parquet, and every later step selects columns by name so
Catalyst prunes the scan to what a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "enhancer_atlas", "gene_annotation", "gtf_lines", "ensemble_heads", "ensemble_beads",
    "model_files", "project_requests", "distance_store", "link_calls",
    "chromatin_segments", "rna_counts", "term_members",
)


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))

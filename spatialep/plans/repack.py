"""Repacking raw simulator output into the bead store.

Raw input is several small text files per model; queries want one columnar
row per bead. This job parses every model in parallel, validates whole
ensembles (a bad first line, a missing sidecar or unequal bead counts reject
the ensemble), and writes beads partitioned by ensemble plus one head row per
accepted ensemble, at the target given by the caller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatialep.sources import archive


def repack(files: DataFrame, root: str | None = None, packed_at: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Beads, heads and rejected ensembles of the raw files (lazy)."""
    ens = archive.discover_ensembles(files, root)
    models = archive.parse_model_beads(files)
    grids = archive.read_bin_grids(files)
    per_model = models.join(grids.select("path", F.col("n_beads").alias("grid_n"), "first_bin", "last_bin",
                                         "resolution"), "path", "left")
    checks = per_model.groupBy("directory").agg(
        F.bool_and(F.col("valid_header") & F.col("model_id").isNotNull()).alias("_headers_ok"),
        F.min("n_beads").alias("_min_n"), F.max("n_beads").alias("_max_n"),
        F.count(F.lit(1)).cast("int").alias("model_count"),
        F.min(F.struct("model_id", "first_bin", "last_bin", "resolution")).alias("_first"))
    judged = ens.join(checks, "directory", "left")
    reason = (F.when(~F.col("has_all_sidecars"), F.lit("missing_sidecar"))
              .when(F.col("_headers_ok").isNull() | ~F.col("_headers_ok"), F.lit("bad_first_line"))
              .when(F.col("_min_n") != F.col("_max_n"), F.lit("unequal_bead_counts"))
              .when(F.col("_first.first_bin").isNull(), F.lit("bad_grid")))
    judged = judged.withColumn("reason", reason)
    rejected = judged.filter(F.col("reason").isNotNull()).select("directory", "ensemble_id", "reason")
    accepted = judged.filter(F.col("reason").isNull())
    stamp = F.lit(packed_at).cast("timestamp") if packed_at else F.current_timestamp()
    heads = accepted.select(
        "ensemble_id", F.regexp_extract("directory", r"([^/]*)$", 1).alias("name"),
        F.lit("3dgnome").alias("format"), F.lit(None).cast("string").alias("author"),
        F.col("_first.first_bin").alias("first_bin"), F.col("_first.last_bin").alias("last_bin"),
        F.col("_first.resolution").alias("resolution"), "model_count", stamp.alias("packed_at"))
    kept = models.join(accepted.select("directory"), "directory", "left_semi")
    beads = archive.explode_beads(kept).join(accepted.select("directory", "ensemble_id"), "directory").select(
        "ensemble_id", "model_id", "bead_idx", "x", "y", "z")
    return {"beads": beads, "heads": heads, "rejected": rejected}


def write_packed(result: dict[str, DataFrame], target: str) -> dict[str, str]:
    """Write beads partitioned by ensemble, heads and the quarantine list under ``target``."""
    paths = {k: f"{target.rstrip('/')}/{k}" for k in ("beads", "heads", "rejected")}
    (result["beads"].repartition("ensemble_id").sortWithinPartitions("model_id", "bead_idx")
     .write.mode("errorifexists").partitionBy("ensemble_id").parquet(paths["beads"]))
    result["heads"].coalesce(1).write.mode("errorifexists").parquet(paths["heads"])
    result["rejected"].coalesce(1).write.mode("errorifexists").parquet(paths["rejected"])
    return paths

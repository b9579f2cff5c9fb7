"""Packed chromatin-structure ensembles.

The bead store holds one row per (ensemble, model, bead). Distance jobs read
it as **bead tracks**: one row per (ensemble, bead) whose array lists the
bead's coordinates in every model, ordered by numeric model id. A track is
small (12 bytes per model), so pairs can carry whole tracks through joins and
compute all per-model distances in one array expression.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def model_lists(beads: DataFrame) -> DataFrame:
    """Per ensemble, its model ids in ascending numeric order."""
    return (beads.select("ensemble_id", "model_id").distinct().groupBy("ensemble_id")
            .agg(F.sort_array(F.collect_list(F.col("model_id").cast("int"))).alias("models")))


def bead_tracks(beads: DataFrame) -> DataFrame:
    """(ensemble_id, bead_idx, track) with a null entry for a model lacking the bead."""
    point = F.struct(F.col("x").cast("float").alias("x"), F.col("y").cast("float").alias("y"),
                     F.col("z").cast("float").alias("z"))
    per_bead = beads.groupBy("ensemble_id", "bead_idx").agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("model_id").cast("int"), point))).alias("_m"))
    models = model_lists(beads)
    return per_bead.join(models, "ensemble_id").select(
        "ensemble_id", F.col("bead_idx").cast("int").alias("bead_idx"),
        F.transform("models", lambda m: F.element_at("_m", m)).alias("track"))


def validate_ensembles(beads: DataFrame, heads: DataFrame) -> DataFrame:
    """Per ensemble: bead counts per model against the head's grid; ``reason`` null when valid."""
    per_model = beads.groupBy("ensemble_id", "model_id").agg(F.countDistinct("bead_idx").alias("n"))
    per_ens = per_model.groupBy("ensemble_id").agg(
        F.min("n").alias("min_beads"), F.max("n").alias("max_beads"),
        F.count(F.lit(1)).alias("n_models"))
    grid_n = ((F.col("last_bin") - F.col("first_bin")) / F.col("resolution") + 1)
    checked = per_ens.join(heads.select("ensemble_id", "first_bin", "last_bin", "resolution"),
                           "ensemble_id", "left")
    reason = (F.when(F.col("min_beads") != F.col("max_beads"), F.lit("unequal_bead_counts"))
              .when(F.col("first_bin").isNull(), F.lit("missing_head"))
              .when(F.col("min_beads") != grid_n, F.lit("grid_mismatch")))
    return checked.select("ensemble_id", "n_models", "min_beads", "max_beads",
                          grid_n.cast("bigint").alias("grid_beads"), reason.alias("reason"))


def assemble_ensemble_tracks(beads: DataFrame, heads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Tracks of valid ensembles, and the report of ensembles left out."""
    report = validate_ensembles(beads, heads)
    bad = report.filter(F.col("reason").isNotNull())
    good_beads = beads.join(bad.select("ensemble_id"), "ensemble_id", "left_anti")
    tracks = bead_tracks(good_beads).select(
        "ensemble_id", "bead_idx", F.size("track").cast("int").alias("n_models"), "track")
    return tracks, bad


def select_model(beads: DataFrame, i: int) -> tuple[DataFrame, DataFrame]:
    """Beads of the model at 0-based position ``i`` of each ensemble, and bounds failures."""
    models = model_lists(beads)
    chosen = models.select("ensemble_id", F.get("models", i).alias("model_id"),
                           F.size("models").alias("n_models"))
    failed = chosen.filter(F.col("model_id").isNull()).select("ensemble_id", "n_models")
    picked = chosen.filter(F.col("model_id").isNotNull()).select("ensemble_id", "model_id")
    rows = beads.join(picked, ["ensemble_id", "model_id"]).select(
        "ensemble_id", F.col("model_id").cast("int").alias("model_id"),
        F.col("bead_idx").cast("int").alias("bead_idx"),
        F.col("x").cast("float").alias("x"), F.col("y").cast("float").alias("y"),
        F.col("z").cast("float").alias("z"))
    return rows, failed


def models_per_ensemble(beads: DataFrame) -> DataFrame:
    """Number of distinct models per packed ensemble."""
    return beads.groupBy("ensemble_id").agg(F.countDistinct("model_id").cast("int").alias("n_packed"))



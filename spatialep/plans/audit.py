"""Re-measuring stored facts against the packed bead store."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatialep.functions.arrays import array_mean, euclidean
from spatialep.plans.calculation import with_track
from spatialep.sources.packed import bead_tracks, models_per_ensemble


def audit_stored_distances(facts: DataFrame, beads: DataFrame, tolerance: float = 1e-5) -> DataFrame:
    """Stored facts of packed ensembles with their recomputed distances and a match flag."""
    packed = models_per_ensemble(beads)
    tracks = bead_tracks(beads)
    f = facts.select("project_id", "ensemble_id", "region_id", "gene_id", "enh_id", "avg_dist", "dist",
                     "number_bins", "gene_model_position", "enh_model_position").join(packed, "ensemble_id")
    # beads are looked up per distinct pair of positions, so facts and their arrays move only once
    spots = ["ensemble_id", "gene_model_position", "enh_model_position"]
    placed = with_track(with_track(facts.select(*spots).distinct(), tracks, "gene_model_position", "_g"),
                        tracks, "enh_model_position", "_e")
    rec = F.when(F.col("_g").isNotNull() & F.col("_e").isNotNull(), F.zip_with("_g", "_e", euclidean))
    j = f.join(placed.select(*spots, rec.alias("_rec")), spots, "left")
    complete = F.col("_rec").isNotNull() & ~F.exists("_rec", lambda v: v.isNull())
    close = F.forall(F.zip_with("dist", "_rec", lambda d, r: F.coalesce(
        F.abs(d - r) <= F.lit(tolerance) * F.greatest(F.lit(1.0), r), F.lit(False))), lambda ok: ok)
    matches = complete & (F.col("number_bins") == F.col("n_packed")) & (F.size("dist") == F.size("_rec")) & close
    return j.select("project_id", "ensemble_id", "region_id", "gene_id", "enh_id",
                    F.col("avg_dist").alias("stored_avg"),
                    F.when(complete, array_mean(F.col("_rec"))).alias("recomputed_avg"),
                    "n_packed", F.coalesce(matches, F.lit(False)).alias("matches"))


def disagreement_counts(audit: DataFrame) -> DataFrame:
    """Facts and disagreeing facts per ensemble."""
    return audit.groupBy("ensemble_id").agg(F.count_if(~F.col("matches")).alias("n_disagreeing"),
                                            F.count(F.lit(1)).alias("n_facts"))

"""Reference against structural-variant genome for the same cohort region.

For a request holding a reference ensemble and its ``_mod`` counterpart, the
features unaffected by variants are placed on both grids (reference
coordinates on the reference grid, modified coordinates on the modified
grid), paired once, and measured in both ensembles; the two per-model
distance distributions are then compared with a Mann-Whitney test.
Beads are read at ``bin - 1`` here (the first bead is bin 1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatialep.functions.arrays import array_mean, euclidean
from spatialep.functions.bins import bin_of, centre, tss
from spatialep.functions.ids import interval_id
from spatialep.functions.attributes import attribute
from spatialep.operators.intervals import contained_in
from spatialep.operators.pairing import near_cells, salted_pairs
from spatialep.operators.stats import mann_whitney_arrays, mann_whitney_p
from spatialep.plans.calculation import with_track
from spatialep.session import freeze
from spatialep.sources.packed import bead_tracks
from spatialep.sources.requests import current_requests, flatten_datasets

MAX_BP = 1_000_000


def ensemble_couples(requests: DataFrame, heads: DataFrame) -> DataFrame:
    """(project, ref ensemble, mod ensemble) of current requests, both packed, with both grids."""
    flat = flatten_datasets(current_requests(requests))
    t = F.split(F.col("ensemble_id"), "_")
    mod_id = F.concat_ws("_", F.slice(t, 1, 3), F.array(F.lit("mod")), F.slice(t, 4, 1000))
    ref = flat.filter(F.get(t, 3) != "mod").select(
        "project_id", F.col("ensemble_id").alias("ref_id"), mod_id.alias("mod_id"),
        F.col("chromosome").alias("ref_chr"))
    mod = flat.select("project_id", F.col("ensemble_id").alias("mod_id"), F.col("chromosome").alias("mod_chr"),
                      "enhancer_dataset", "gene_dataset", "pos")
    first = mod.groupBy("project_id", "mod_id").agg(F.min("pos").alias("pos"))
    mod = mod.join(first, ["project_id", "mod_id", "pos"]).drop("pos")
    grid = heads.select("ensemble_id", "first_bin", "last_bin", "resolution")
    rg = grid.select(F.col("ensemble_id").alias("ref_id"), F.col("first_bin").alias("ref_first"),
                     F.col("last_bin").alias("ref_last"), F.col("resolution").alias("ref_res"))
    mg = grid.select(F.col("ensemble_id").alias("mod_id"), F.col("first_bin").alias("mod_first"),
                     F.col("last_bin").alias("mod_last"), F.col("resolution").alias("mod_res"))
    return ref.join(mod, ["project_id", "mod_id"]).join(rg, "ref_id").join(mg, "mod_id").dropDuplicates(
        ["project_id", "ref_id"])


def _place(features: DataFrame, couples: DataFrame, dataset_col: str, chr_ref: str, s_ref: str, e_ref: str,
           chr_mod: str, s_mod: str, e_mod: str) -> DataFrame:
    """Features contained in the ref grid by ref coordinates and in the mod grid by mod coordinates."""
    regions = couples.select("project_id", "ref_id", "mod_id", F.col(dataset_col).alias("dataset"),
                             F.col("ref_chr").alias(chr_ref), "ref_first", "ref_last", "ref_res",
                             "mod_chr", "mod_first", "mod_last", "mod_res")
    in_ref = contained_in(features, regions, ["dataset", chr_ref], s_ref, e_ref, "ref_first", "ref_last")
    return in_ref.filter((F.col(chr_mod) == F.col("mod_chr")) & (F.col("mod_first") <= F.col(s_mod))
                         & (F.col(e_mod) <= F.col("mod_last")))


def _first_per(df: DataFrame, key: list[str]) -> DataFrame:
    """One row per key: the smallest by the remaining columns (deterministic de-duplication)."""
    rest = [c for c in df.columns if c not in key]
    return df.groupBy(*key).agg(F.min(F.struct(*rest)).alias("_r")).select(*key, "_r.*")


def dual_genome_pairs(requests: DataFrame, heads: DataFrame, beads: DataFrame, atlas: DataFrame,
                      annotation: DataFrame) -> DataFrame:
    """Per unaffected pair of a ref/mod ensemble couple: mean distances in both genomes and a rank test."""
    # one row per (project, ref ensemble): checkpointed once, read by both feature branches
    couples = freeze(ensemble_couples(requests, heads))
    genes = annotation.filter(F.col("gene_affected_by_svs").isNull() & F.col("gene_strand").isin("+", "-")).select(
        "dataset", attribute("gene_info", "gene_id").alias("gene_id"), "gene_strand",
        F.col("gene_chr_ref").alias("g_chr"), F.col("gene_start_ref").alias("g_s"), F.col("gene_end_ref").alias("g_e"),
        F.col("gene_chr_mod").alias("g_chr_m"), F.col("gene_start_mod").alias("g_s_m"),
        F.col("gene_end_mod").alias("g_e_m")).dropna()
    enh = atlas.filter(F.col("affected_by").isNull()).select(
        "dataset", interval_id("chr", "start", "end").alias("enh_id"),
        F.concat_ws("_", "chr", F.col("start").cast("string"), F.col("end").cast("string")).alias("enh_loci"),
        F.col("chr").alias("e_chr"), F.col("start").alias("e_s"), F.col("end").alias("e_e"),
        F.col("chr_mod").alias("e_chr_m"), F.col("start_mod").alias("e_s_m"),
        F.col("end_mod").alias("e_e_m")).dropna()
    g = _place(genes, couples, "gene_dataset", "g_chr", "g_s", "g_e", "g_chr_m", "g_s_m", "g_e_m")
    e = _place(enh, couples, "enhancer_dataset", "e_chr", "e_s", "e_e", "e_chr_m", "e_s_m", "e_e_m")
    # a feature listed twice counts once, by a row that lies in both grids
    couple, grids = ["project_id", "ref_id", "mod_id"], ["ref_first", "ref_res", "mod_first", "mod_res"]
    g = _first_per(g.select(*couple, "gene_id", "gene_strand", "g_chr", "g_s", "g_e", "g_chr_m", "g_s_m", "g_e_m", *grids),
                   [*couple, "gene_id"])
    e = _first_per(e.select(*couple, "enh_id", "enh_loci", "e_chr", "e_s", "e_e", "e_chr_m", "e_s_m", "e_e_m", *grids),
                   [*couple, "enh_id"])
    tss_ref = tss(F.col("g_s"), F.col("g_e"), F.col("gene_strand"))
    tss_mod = tss(F.col("g_s_m"), F.col("g_e_m"), F.col("gene_strand"))
    g = g.select("project_id", "ref_id", "mod_id", "gene_id", tss_ref.alias("tss_ref"),
                 bin_of(tss_ref, F.col("ref_first"), F.col("ref_res")).alias("g_bin_ref"),
                 bin_of(tss_mod, F.col("mod_first"), F.col("mod_res")).alias("g_bin_mod"))
    centre_ref = centre(F.col("e_s"), F.col("e_e"))
    centre_mod = centre(F.col("e_s_m"), F.col("e_e_m"))
    e = e.select("project_id", "ref_id", "mod_id", "enh_id", "enh_loci", centre_ref.alias("centre_ref"),
                 bin_of(centre_ref, F.col("ref_first"), F.col("ref_res")).alias("e_bin_ref"),
                 bin_of(centre_mod, F.col("mod_first"), F.col("mod_res")).alias("e_bin_mod"))
    asked = couples.select(F.explode(F.array("ref_id", "mod_id")).alias("ensemble_id")).distinct()
    tracks = bead_tracks(beads.join(asked, "ensemble_id", "left_semi"))

    def attach(df, ens, pos, name):
        keyed = df.withColumn("ensemble_id", F.col(ens))
        return with_track(keyed, tracks, pos, name, bead_offset=-1).drop("ensemble_id")

    g = attach(attach(g, "ref_id", "g_bin_ref", "g_ref"), "mod_id", "g_bin_mod", "g_mod")
    e = attach(attach(e, "ref_id", "e_bin_ref", "e_ref"), "mod_id", "e_bin_mod", "e_mod")
    g, e = near_cells(g, e, "tss_ref", "centre_ref", F.lit(MAX_BP))
    pairs = salted_pairs(g, e, ["project_id", "ref_id", "mod_id", "near"], "gene_id").filter(
        (F.col("g_bin_ref") != F.col("e_bin_ref")) & (F.col("g_bin_mod") != F.col("e_bin_mod"))
        & (F.abs(F.col("tss_ref") - F.col("centre_ref")) <= MAX_BP))
    pairs = pairs.withColumns({
        "dist_ref": F.zip_with("g_ref", "e_ref", euclidean),
        "dist_mod": F.zip_with("g_mod", "e_mod", euclidean)})
    out = pairs.select("project_id", F.col("ref_id").alias("ensemble_id"), "gene_id", "enh_id", "enh_loci",
                       array_mean(F.col("dist_ref")).alias("avg_ref"), array_mean(F.col("dist_mod")).alias("avg_mod"),
                       mann_whitney_arrays(F.col("dist_ref"), F.col("dist_mod")).alias("_t")).select("*", "_t.*")
    ok = (F.col("n1") > 0) & (F.col("n2") > 0)
    return out.select("project_id", "ensemble_id", "gene_id", "enh_id", "enh_loci", "avg_ref", "avg_mod",
                      F.abs(F.col("avg_ref") - F.col("avg_mod")).alias("abs_diff"),
                      F.when(ok, F.col("u")).alias("u"),
                      mann_whitney_p(F.when(ok, F.col("u")), F.col("n1"), F.col("n2"), F.col("tie_term")).alias("p"))

"""The distance calculation: requests to enhancer-promoter distance facts.

One lazy plan covers every current project request and every ensemble:

1. current requests are flattened to datasets; datasets naming a missing
   ensemble or an empty region are set aside with a reason;
2. the requested enhancer and gene sets are read per dataset type;
3. features are kept when contained in the ensemble's bead grid on the
   region's chromosome (bucketed interval join) and binned on that grid;
4. each feature picks up the bead track at its model position, and each gene
   the request's columns, so nothing is shuffled again once pairs exist;
5. genes and enhancers of the same dataset are paired (salted join on cells as
   wide as the linear-distance limit), filtered to different beads and the
   limit, and every per-model distance is one array expression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatialep.functions.arrays import array_moments, euclidean
from spatialep.functions.bins import bin_of, centre, tss
from spatialep.functions.ids import interval_id
from spatialep.operators.intervals import contained_in
from spatialep.operators.pairing import near_cells, salted_pairs
from spatialep.sources.annotations import load_enhancer_sets, load_gene_sets
from spatialep.session import freeze
from spatialep.sources.packed import bead_tracks, model_lists
from spatialep.sources.requests import current_requests, flatten_datasets

# One dataset of a project's request; ``pos`` is its place in the list.
DATASET_KEY = ["project_id", "ensemble_id", "pos"]

PAIR_COLUMNS = [
    "project_id", "project_authors", "project_species", "project_cell_lines", "project_executed_at",
    "ensemble_id", "region_id", "region_chr", "region_start", "region_end",
    "gene_id", "gene_chr", "gene_strand", "gene_type", "gene_start", "gene_end", "gene_TSS_pos",
    "gene_model_position", "gene_model_coloring_start", "gene_model_coloring_end",
    "enh_id", "enh_chr", "enh_loci", "enh_start", "enh_end", "enh_center_position", "enh_center_pos",
    "enh_tSS_distance", "enh_score", "enh_model_position", "enh_model_coloring_start",
    "enh_model_coloring_end",
]
DISTANCE_COLUMNS = ["avg_dist", "var_dist", "dist", "number_bins"]


def default_run_ts(requests: DataFrame) -> dt.datetime:
    """A deterministic run stamp: the latest submission time among the requests (one-row aggregate)."""
    return requests.agg(F.max("submitted_at").cast("timestamp_ntz").alias("run_ts")).first()["run_ts"]


def requested_datasets(requests: DataFrame, heads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Datasets of current requests joined to their ensemble grid, and the rejected ones.

    A dataset is rejected when its region is not a proper interval or its
    ensemble has no head. A project may list an ensemble several times with
    other annotation sets or regions; only exact repeats are dropped.
    """
    cur = current_requests(requests)
    flat = flatten_datasets(cur).join(
        cur.select("request_id", F.col("project.authors").alias("project_authors"),
                   F.col("project.species").alias("project_species"),
                   F.col("project.cell_lines").alias("project_cell_lines")), "request_id")
    grid = heads.select("ensemble_id", "first_bin", "last_bin", "resolution")
    tagged = flat.join(grid, "ensemble_id", "left")
    bad_region = (F.col("start").isNull() | F.col("end").isNull() | (F.col("start") >= F.col("end")))
    reason = (F.when(F.col("first_bin").isNull(), F.lit("unknown_ensemble"))
              .when(bad_region, F.lit("bad_region")))
    tagged = tagged.withColumn("reason", reason)
    rejected = tagged.filter(F.col("reason").isNotNull()).select(
        "request_id", "pos", "project_id", "ensemble_id", "chromosome", "start", "end", "reason")
    ok = tagged.filter(F.col("reason").isNull())
    first = ok.groupBy("project_id", "ensemble_id", "chromosome", "start", "end", "enhancer_dataset", "enhancer_type",
                       "gene_dataset", "gene_type").agg(F.min("pos").alias("pos"))
    ok = ok.join(first.select("project_id", "pos"), ["project_id", "pos"], "left_semi").dropDuplicates(
        ["project_id", "pos"])
    return ok.select(
        "project_id", "pos", "project_authors", "project_species", "project_cell_lines", "ensemble_id",
        F.concat(F.col("chromosome"), F.lit(":"), F.col("start").cast("string"), F.lit("-"),
                 F.col("end").cast("string")).alias("region_id"),
        F.col("chromosome").alias("region_chr"), F.col("start").alias("region_start"),
        F.col("end").alias("region_end"), "enhancer_dataset", "enhancer_type", "gene_dataset", "gene_type",
        "threshold", "chunk_size", "first_bin", "last_bin", "resolution"), rejected


def _grid_bin(pos: Column) -> Column:
    return bin_of(pos, F.col("first_bin"), F.col("resolution"))


def _with_earlier(features: DataFrame, feature_id: str, bin_col: str, bp_col: str, name: str) -> DataFrame:
    """Add where the same feature lies by the project's earlier datasets of the ensemble.

    A window holds one feature's rows, one for each dataset of its ensemble.
    """
    before = (Window.partitionBy("project_id", "ensemble_id", feature_id).orderBy("pos")
              .rowsBetween(Window.unboundedPreceding, -1))
    place = F.struct("pos", F.col(bin_col).alias("bin"), F.col(bp_col).alias("bp"))
    return features.withColumn(name, F.collect_list(place).over(before))


def genes_in_ensembles(datasets: DataFrame, genes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Genes contained in each dataset's grid, binned; and genes excluded for their strand."""
    regions = datasets.select(
        *DATASET_KEY, F.col("gene_dataset").alias("dataset"),
        F.col("gene_type").alias("dataset_type"), F.col("region_chr").alias("gene_chr"),
        "first_bin", "last_bin", "resolution")
    inside = contained_in(genes, regions, ["dataset", "dataset_type", "gene_chr"],
                          "gene_start", "gene_end", "first_bin", "last_bin")
    stranded = F.col("gene_strand").isin("+", "-")
    excluded = inside.filter(~stranded).select("project_id", "ensemble_id", "gene_id", "gene_strand").distinct()
    kept = inside.filter(stranded)
    # One row per gene id and dataset: the first by coordinates.
    best = kept.groupBy(*DATASET_KEY, "gene_id").agg(
        F.min(F.struct("gene_start", "gene_end", "gene_chr", "gene_strand", "gene_type",
                       "first_bin", "resolution")).alias("_g"))
    g = best.select(*DATASET_KEY, "gene_id", "_g.*")
    tss_pos = tss(F.col("gene_start"), F.col("gene_end"), F.col("gene_strand"))
    return g.select(
        *DATASET_KEY, "gene_id", "gene_chr", "gene_strand", "gene_type", "gene_start",
        "gene_end", tss_pos.cast("bigint").alias("gene_TSS_pos"),
        _grid_bin(tss_pos).alias("gene_model_position"),
        _grid_bin(F.col("gene_start")).alias("gene_model_coloring_start"),
        _grid_bin(F.col("gene_end")).alias("gene_model_coloring_end")), excluded


def enhancers_in_ensembles(datasets: DataFrame, enhancers: DataFrame) -> DataFrame:
    """Enhancers contained in each dataset's grid, binned at their centre."""
    regions = datasets.select(
        *DATASET_KEY, F.col("enhancer_dataset").alias("dataset"),
        F.col("enhancer_type").alias("dataset_type"), F.col("region_chr").alias("enh_chr"),
        "first_bin", "last_bin", "resolution")
    inside = contained_in(enhancers, regions, ["dataset", "dataset_type", "enh_chr"],
                          "enh_start", "enh_end", "first_bin", "last_bin")
    best = inside.groupBy(*DATASET_KEY, "enh_id").agg(
        F.min(F.struct("enh_start", "enh_end", "enh_chr", "enh_score", "first_bin", "resolution")).alias("_e"))
    e = best.select(*DATASET_KEY, "enh_id", "_e.*")
    mid = centre(F.col("enh_start"), F.col("enh_end"))
    return e.select(
        *DATASET_KEY, "enh_id", "enh_chr",
        interval_id("enh_chr", "enh_start", "enh_end").alias("enh_loci"),
        "enh_start", "enh_end", mid.alias("enh_center_position"), mid.alias("enh_center_pos"),
        "enh_score", _grid_bin(mid).alias("enh_model_position"),
        _grid_bin(F.col("enh_start")).alias("enh_model_coloring_start"),
        _grid_bin(F.col("enh_end")).alias("enh_model_coloring_end"))


def with_track(features: DataFrame, tracks: DataFrame, position: str, name: str,
               bead_offset: int = 0) -> DataFrame:
    """Attach the bead track at ``position + bead_offset`` as column ``name`` (null if absent).

    The tracks side is joined unrenamed, so several lookups into the same
    tracks share one shuffle of the track table (exchange reuse).
    """
    f = features.withColumn("bead_idx", (F.col(position) + F.lit(bead_offset)).cast("int"))
    joined = f.join(tracks.select("ensemble_id", "bead_idx", "track"), ["ensemble_id", "bead_idx"], "left")
    return joined.drop("bead_idx").withColumnRenamed("track", name)


def per_model_distances(a: Column, b: Column, n_models: Column, strict: bool = False) -> Column:
    """Distances between two tracks, model by model; all null when a bead is absent.

    With ``strict`` a missing bead fails the job instead.
    """
    missing = a.isNull() | b.isNull()
    if strict:
        return F.when(F.assert_true(~missing, F.lit("a pair's bead is missing from its ensemble")).isNull(),
                      F.zip_with(a, b, euclidean))
    return F.when(missing, F.array_repeat(F.lit(None).cast("double"), n_models)).otherwise(
        F.zip_with(a, b, euclidean))


def candidate_pairs(datasets: DataFrame, genes: DataFrame, enhancers: DataFrame,
                    tracks: DataFrame | None = None) -> DataFrame:
    """Gene-enhancer pairs of every dataset in different beads within the limit.

    A pair found by several datasets of one (project, ensemble) is kept for the
    first of them. All columns of ``datasets`` that do not name its features'
    source or grid are carried. With ``tracks``, each side carries its bead
    track (``g_track``, ``e_track``).
    """
    request = datasets.drop("enhancer_dataset", "enhancer_type", "gene_dataset", "gene_type", "first_bin", "last_bin",
                            "resolution")
    genes = _with_earlier(genes, "gene_id", "gene_model_position", "gene_TSS_pos", "_g_earlier")
    enhancers = _with_earlier(enhancers, "enh_id", "enh_model_position", "enh_center_position", "_e_earlier")
    if tracks is not None:
        genes = with_track(genes, tracks, "gene_model_position", "g_track")
        enhancers = with_track(enhancers, tracks, "enh_model_position", "e_track")
    genes, enhancers = near_cells(
        genes.join(request, DATASET_KEY), enhancers.join(request.select(*DATASET_KEY, "threshold"), DATASET_KEY),
        "gene_TSS_pos", "enh_center_position", F.col("threshold"))
    pairs = salted_pairs(genes, enhancers.drop("threshold"), [*DATASET_KEY, "near"], "gene_id")

    def counts(gene_bin, gene_bp, enh_bin, enh_bp):
        return (gene_bin != enh_bin) & (F.col("threshold").isNull() | (F.abs(gene_bp - enh_bp) <= F.col("threshold")))

    found_before = F.exists("_g_earlier", lambda g: F.exists("_e_earlier", lambda e: (
        g["pos"] == e["pos"]) & counts(g["bin"], g["bp"], e["bin"], e["bp"])))
    here = counts(F.col("gene_model_position"), F.col("gene_TSS_pos"), F.col("enh_model_position"),
                  F.col("enh_center_position"))
    linear = F.abs(F.col("gene_TSS_pos") - F.col("enh_center_position"))
    return pairs.filter(here & ~found_before).withColumn("enh_tSS_distance", linear.cast("bigint")).drop(
        "_g_earlier", "_e_earlier", "near")


def calculate_distances(requests: DataFrame, heads: DataFrame, beads: DataFrame, atlas: DataFrame,
                        annotation: DataFrame, gtf_lines: DataFrame,
                        run_ts: dt.datetime | None = None, strict: bool = False,
                        tracks: DataFrame | None = None) -> dict[str, DataFrame]:
    """Facts for every current request, plus the rejected datasets and excluded genes.

    The requested datasets (a row for each dataset of a project) feed five
    branches of the plan, so they are checkpointed once instead of being
    re-derived from the nested requests in each branch. Only beads of requested
    ensembles are read on. ``tracks``, if given, are stored bead tracks
    (``spatialep.sinks.bucketed``), which then need not be built from ``beads``.
    """
    datasets, rejected = requested_datasets(requests, heads)
    datasets = freeze(datasets)
    enh_req = datasets.select(F.col("enhancer_dataset").alias("dataset"),
                              F.col("enhancer_type").alias("dataset_type")).distinct()
    gene_req = datasets.select(F.col("gene_dataset").alias("dataset"),
                               F.col("gene_type").alias("dataset_type")).distinct()
    enh = load_enhancer_sets(atlas, enh_req)
    genes = load_gene_sets(annotation, gtf_lines, gene_req)
    g, excluded = genes_in_ensembles(datasets, genes)
    e = enhancers_in_ensembles(datasets, enh)
    asked = datasets.select("ensemble_id").distinct()
    if tracks is None:
        beads = beads.join(asked, "ensemble_id", "left_semi")
        tracks = bead_tracks(beads)
        n_models = model_lists(beads).select("ensemble_id", F.size("models").cast("int").alias("number_bins"))
    else:
        n_models = tracks.join(asked, "ensemble_id", "left_semi").groupBy("ensemble_id").agg(
            F.max(F.size("track")).cast("int").alias("number_bins"))
    pairs = candidate_pairs(datasets.join(n_models, "ensemble_id", "left"), g, e, tracks)
    stamp = F.lit(run_ts if run_ts is not None else default_run_ts(requests)).cast("timestamp_ntz")
    n = F.coalesce(F.col("number_bins"), F.lit(0))
    measured = pairs.withColumn("project_executed_at", stamp).withColumn(
        "dist", per_model_distances(F.col("g_track"), F.col("e_track"), n, strict)).withColumn(
        "_moments", array_moments(F.col("dist")))
    facts = measured.select(*PAIR_COLUMNS, F.col("_moments.mean").alias("avg_dist"),
                            F.col("_moments.var").alias("var_dist"), "dist", n.alias("number_bins"))
    return {"facts": facts, "rejected_datasets": rejected, "excluded_genes": excluded}

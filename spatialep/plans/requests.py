"""Checks and measures of requested regions against ensemble grids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatialep.functions.regions import difference, hull, region_text, with_chr_prefix
from spatialep.sources.requests import flatten_datasets


def _grid(heads: DataFrame) -> DataFrame:
    """Head grids with the chromosome named in the ensemble id (token 4 or 5)."""
    tokens = F.split(F.col("ensemble_id"), "_")
    chrom = F.when(F.get(tokens, 3) == "mod", F.get(tokens, 4)).otherwise(F.get(tokens, 3))
    return heads.select("ensemble_id", chrom.alias("grid_chr"), "first_bin", "last_bin")


def validate_request_regions(requests: DataFrame, heads: DataFrame) -> DataFrame:
    """Reject reason per (request, dataset): bad_region, unknown_ensemble or outside_grid."""
    flat = flatten_datasets(requests)
    j = flat.join(_grid(heads), "ensemble_id", "left")
    bad = (F.col("start").isNull() | F.col("end").isNull() | (F.col("start") < 0) | (F.col("end") < 0)
           | (F.col("start") >= F.col("end")))
    outside = (F.col("end") < F.col("first_bin")) | (F.col("start") > F.col("last_bin"))
    reason = (F.when(bad, F.lit("bad_region")).when(F.col("first_bin").isNull(), F.lit("unknown_ensemble"))
              .when(outside, F.lit("outside_grid")))
    chrom = with_chr_prefix(F.col("chromosome"))
    return j.select("request_id", "pos", "ensemble_id",
                    region_text(chrom, F.col("start"), F.col("end")).alias("region_text"),
                    reason.alias("reason"))


def region_measures(requests: DataFrame, heads: DataFrame) -> DataFrame:
    """Text form, length and grid containment (chromosome included) of each requested region."""
    flat = flatten_datasets(requests)
    j = flat.join(_grid(heads), "ensemble_id", "left")
    in_grid = F.when(F.col("first_bin").isNotNull(),
                     (F.col("grid_chr") == F.col("chromosome")) & (F.col("first_bin") <= F.col("start"))
                     & (F.col("end") <= F.col("last_bin")))
    return j.select("request_id", "pos",
                    region_text(F.col("chromosome"), F.col("start"), F.col("end")).alias("region_text"),
                    (F.col("end") - F.col("start")).alias("length"), in_grid.alias("in_grid"))


def region_algebra(requests: DataFrame, heads: DataFrame) -> DataFrame:
    """Hull and difference of each requested region with its ensemble's grid on the same chromosome."""
    flat = flatten_datasets(requests).filter(F.col("start") < F.col("end"))
    # region arithmetic is defined on one chromosome: pairs on different chromosomes are skipped
    j = flat.join(_grid(heads), "ensemble_id").filter(F.col("grid_chr") == F.col("chromosome"))
    a_s, a_e, b_s, b_e = F.col("start"), F.col("end"), F.col("first_bin"), F.col("last_bin")
    h_s, h_e = hull(a_s, a_e, b_s, b_e)
    d_s, d_e = difference(a_s, a_e, b_s, b_e)
    return j.select("request_id", "pos", h_s.alias("hull_start"), h_e.alias("hull_end"),
                    d_s.alias("diff_start"), d_e.alias("diff_end"))


def parse_ensemble_names(heads: DataFrame) -> DataFrame:
    """Cell line, species, variant and region from 12- or 13-token archive names."""
    t = F.split(F.col("name"), "_")
    n = F.size(t)
    ok = n.isin(12, 13)
    variant_token = F.get(t, 6)
    variant = F.when(n == 13, F.when(variant_token == "ref2", F.lit("ref")).otherwise(variant_token)) \
        .when(n == 12, F.lit("ref"))
    start = F.get(t, n - 2).try_cast("bigint")
    end = F.get(t, n - 1).try_cast("bigint")
    valid = ok & start.isNotNull() & end.isNotNull()
    return heads.select(
        "ensemble_id", "name",
        F.when(valid, F.get(t, 1)).alias("cell_line"), F.when(valid, F.get(t, 2)).alias("species"),
        F.when(valid, variant).alias("variant"), F.when(valid, F.get(t, n - 3)).alias("chromosome"),
        F.when(valid, start).alias("start"), F.when(valid, end).alias("end"), valid.alias("valid"))


def _newest(datasets: DataFrame, key_tokens: dict[str, int]) -> DataFrame:
    """Newest release (last ``_`` token, string order) of each dataset family."""
    t = F.split(F.col("dataset"), "_")
    fam = datasets.select("dataset", *[F.get(t, i).alias(k) for k, i in key_tokens.items()],
                          F.element_at(t, -1).alias("release"))
    best = fam.groupBy(*key_tokens).agg(F.max(F.struct("release", "dataset")).alias("_b"))
    return best.select(*key_tokens, F.col("_b.dataset").alias("dataset"))


def ensembles_with_sets(heads: DataFrame, atlas: DataFrame, annotation: DataFrame, enhancer_family: str = "enh",
                        gene_family: str = "genes") -> DataFrame:
    """Every validly named packed ensemble with its newest ``enh_set`` and ``gene_set``, null where there is none.

    Enhancer sets are named ``<enhancer_family>_<cell>_<species>_<release>`` and
    gene sets ``<gene_family>_<species>_<release>``.
    """
    names = parse_ensemble_names(heads).filter(F.col("valid")).join(
        heads.select("ensemble_id", "packed_at"), "ensemble_id")
    enh = _newest(atlas.select("dataset").distinct().filter(F.col("dataset").startswith(enhancer_family + "_")),
                  {"cell_line": 1, "species": 2})
    genes = _newest(annotation.select("dataset").distinct().filter(F.col("dataset").startswith(gene_family + "_")),
                    {"species": 1})
    return (names.join(enh.withColumnRenamed("dataset", "enh_set"), ["cell_line", "species"], "left")
            .join(genes.withColumnRenamed("dataset", "gene_set"), "species", "left"))


def build_project_requests(ensembles: DataFrame, project_prefix: str = "packed_models_project") -> DataFrame:
    """One calculation request per cell line covering every validly named packed ensemble.

    ``ensembles`` comes from ``ensembles_with_sets``; those lacking a set are
    left out. The dataset types follow the ensemble's genome variant. Requests
    have the schema of ``project_requests``.
    """
    kind = F.when(F.col("variant") == "mod", F.lit("tsv_liftovered_mod")).otherwise(F.lit("tsv_liftovered_ref"))
    rows = ensembles.filter(F.col("enh_set").isNotNull() & F.col("gene_set").isNotNull())
    ds = F.struct(
        F.col("ensemble_id"),
        F.struct(F.col("chromosome"), F.col("start"), F.col("end")).alias("ensemble_region"),
        F.col("enh_set").alias("enhancer_atlas_dataset_name"), kind.alias("enhancer_atlas_dataset_type"),
        F.col("gene_set").alias("gencode_annotation_dataset_name"), kind.alias("gencode_annotation_dataset_type"))
    per_line = rows.groupBy("cell_line").agg(
        F.array_sort(F.collect_list(ds)).alias("datasets"),
        F.array_sort(F.collect_set("species")).alias("species"),
        F.max("packed_at").alias("submitted_at"))
    project_id = F.concat(F.lit(project_prefix + "_"), F.col("cell_line"))
    return per_line.select(
        F.abs(F.xxhash64(project_id)).alias("request_id"), "submitted_at",
        F.struct(project_id.alias("id"), F.array().cast("array<string>").alias("authors"),
                 F.col("species"), F.array("cell_line").alias("cell_lines")).alias("project"),
        "datasets",
        F.struct(F.lit(None).cast("bigint").alias("base_pair_linear_distance_threshold"),
                 F.lit(10000).alias("enhancer_promoter_pairs_chunk_size")).alias("configuration"))


def outstanding_calculations(datasets: DataFrame, requests: DataFrame, heads: DataFrame, facts: DataFrame) -> DataFrame:
    """State of each ensemble that a current request names: unusable, missing, stale or done.

    ``datasets`` are flattened requests. A result is stale when it was computed
    before the request was submitted or the ensemble was packed.
    """
    wanted = datasets.filter("is_current AND project_id IS NOT NULL AND ensemble_id IS NOT NULL").join(
        requests.select("request_id", "submitted_at"), "request_id").groupBy("project_id", "ensemble_id").agg(
        F.max("submitted_at").alias("submitted_at"),
        F.max(F.coalesce(F.col("start") < F.col("end"), F.lit(False))).alias("has_region"))
    runs = facts.groupBy("project_id", "ensemble_id").agg(
        F.count("*").alias("n_facts"), F.max("project_executed_at").alias("last_run"))
    packed = heads.select("ensemble_id", "packed_at", F.lit(True).alias("packed"))
    state = (F.when(F.col("packed").isNull() | ~F.col("has_region"), "unusable")
             .when(F.col("n_facts") == 0, "missing")
             .when((F.col("last_run") < F.col("submitted_at")) | (F.col("last_run") < F.col("packed_at")), "stale")
             .otherwise("done"))
    return wanted.join(packed, "ensemble_id", "left").join(runs, ["project_id", "ensemble_id"], "left").withColumn(
        "n_facts", F.coalesce("n_facts", F.lit(0).cast("long"))).select(
        "project_id", "ensemble_id", "submitted_at", "packed_at", "n_facts", "last_run", state.alias("state"))

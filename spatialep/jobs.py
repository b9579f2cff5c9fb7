"""Entry points: each job reads the tables of a data folder and returns its result.

Every function here takes ``(spark, data_dir)`` and returns a lazy DataFrame
(jobs with a required side output write it first, from a checkpointed
result, and return that result). Side outputs go under the session's shared
checkpoint folder unless ``out_dir`` is given.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spatialep.operators.ranking import union_cohorts
from spatialep.plans import audit, calculation, chromatin, dual_genome, enrichment, expression, repack, structures
from spatialep.plans import facts as fact_plans
from spatialep.plans import links as link_plans
from spatialep.plans import requests as req_plans
from spatialep.plans.variant_impact import variant_impact as measure_variant_impact
from spatialep.session import freeze, run_folder, written
from spatialep.sinks import store as store_sink
from spatialep.sinks.chunks import write_chunks
from spatialep.sinks.exports import export_report, write_parquet
from spatialep.sources import annotations, archive, packed
from spatialep.sources import chromatin as chromatin_sources
from spatialep.sources import counts as count_sources
from spatialep.sources import links as link_sources
from spatialep.sources import requests as request_sources
from spatialep.streaming.requests import run_request_stream
from spatialep.tables import read_table, table_path


def _facts(spark, data_dir):
    return read_table(spark, data_dir, "distance_store")


def _links(spark, data_dir):
    return read_table(spark, data_dir, "link_calls")


# --- stored facts -----------------------------------------------------------

def rank_gene_shift(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top 100 protein-coding genes by mean-distance shift between HX11 and KM27 (Nean, ref); exported as TSV."""
    ranked = freeze(fact_plans.rank_gene_shift(_facts(spark, data_dir)))
    export_report(ranked.orderBy("rank"), out_dir or run_folder(spark, "rank_gene_shift"))
    return ranked


def gene_mean_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean of stored mean distances per (cell line, species, genome variant, gene)."""
    return fact_plans.gene_mean_distance(_facts(spark, data_dir))


def filter_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts of the pilot project's KM27 Neanderthal ensembles or of any HX11 Denisovan variant ensemble."""
    rules = [("prj_pilot_consortium", "results_KM27_Nean_"), (None, "results_HX11_Deni_mod_")]
    return fact_plans.filter_cohort(_facts(spark, data_dir), rules)


def facts_for_link_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored facts whose (unversioned gene, enhancer) is a link call of any cell line."""
    return fact_plans.facts_for_link_keys(_facts(spark, data_dir), _links(spark, data_dir))


def compare_ref_mod(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ref against mod distances per stored pair; unequal-length pairs are written aside."""
    result, rejected = fact_plans.compare_ref_mod(_facts(spark, data_dir))
    write_parquet(rejected, out_dir or run_folder(spark, "compare_ref_mod_rejected"))
    return result


def variant_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort and structural variant, how far it shifts the pairs it touches, against untouched ones nearby."""
    changes, _ = fact_plans.compare_ref_mod(_facts(spark, data_dir))
    return measure_variant_impact(changes, read_sv_affected_features(spark, data_dir))


def ref_mod_distribution_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored pair, a two-sided Mann-Whitney test of its reference against its variant-genome distances."""
    return fact_plans.ref_mod_distribution_test(_facts(spark, data_dir))


def gene_bonferroni_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene, the mean Bonferroni-adjusted p-value of its pairs' reference-versus-variant tests."""
    return fact_plans.gene_bonferroni_mean(freeze(ref_mod_distribution_test(spark, data_dir)))


def region_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs modelled under different regions in the two species, per cell line, with their count."""
    return fact_plans.region_mismatches(_facts(spark, data_dir))


def top_variant_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 genes by the difference between HX11 and KM27 in their reference-versus-variant distance shift."""
    compared, _ = fact_plans.compare_ref_mod(_facts(spark, data_dir))
    return fact_plans.top_variant_shift(compared)


def enhancer_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cohort, Pearson correlation of enhancer score with mean and variance of distance, and a fitted line."""
    return fact_plans.enhancer_score_correlation(_facts(spark, data_dir))


def score_shift_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per compared pair, the shift between both genomes that its enhancer's score predicts within its region."""
    return fact_plans.score_shift_fit(_facts(spark, data_dir))


def cell_line_distance_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stored pairs lie at different distances in different cell lines, corrected for the number of pairs."""
    return fact_plans.cell_line_distance_test(_facts(spark, data_dir))


# --- links --------------------------------------------------------------------

def parse_link_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link calls as (cell line, enhancer id, gene id, symbol, p, q), repeated calls collapsed."""
    return link_sources.parse_link_calls(_links(spark, data_dir))


def flag_linked_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Facts flagged against link calls; written as Parquet and returned from the written copy."""
    path = write_parquet(link_plans.flag_linked_pairs(_facts(spark, data_dir), _links(spark, data_dir)),
                         out_dir or run_folder(spark, "flag_linked_pairs"))
    return spark.read.parquet(path)


def _prepared(spark, data_dir):
    return link_plans.prepared_link_pairs(_facts(spark, data_dir), _links(spark, data_dir))


def _summary(spark, data_dir):
    return link_plans.gene_link_summary(_prepared(spark, data_dir))


def prepared_link_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference-genome Neanderthal protein-coding pairs within 1 Mb and above the cohort cutoff, flagged
    against links."""
    return _prepared(spark, data_dir)


def species_link_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepared pairs of both species' experiments, each row labelled with its species."""
    facts, links = _facts(spark, data_dir), _links(spark, data_dir)
    both = union_cohorts({s: link_plans.prepared_link_pairs(facts, links, species=s) for s in ("Nean", "Deni")}, "species")
    return both.select("species", *[c for c in both.columns if c != "species"])


def gene_link_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell line and gene: mean, closest and farthest enhancer distance, pair count and link status."""
    return _summary(spark, data_dir)


def distance_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each gene's small / mid / large class by the 0.33 and 0.66 quantiles of closest distance in its cell line."""
    return link_plans.distance_class(_summary(spark, data_dir))


def closest_enhancer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell line and gene, the enhancer at the smallest mean distance (ties to the smallest id)."""
    return link_plans.closest_enhancer(_prepared(spark, data_dir))


def flag_linked_marginal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per prepared pair, whether its gene and its enhancer each occur in some link of the cell line."""
    return link_plans.flag_linked_marginal(_prepared(spark, data_dir), _links(spark, data_dir))


def discordant_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs modelled in both HX11 and WT05 but a known link in only one of them."""
    return link_plans.discordant_pairs(_prepared(spark, data_dir))


def discordant_gene_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance summary per cell line and gene over the discordant pairs."""
    return link_plans.discordant_gene_summary(link_plans.discordant_pairs(_prepared(spark, data_dir)))


def link_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked pairs common to HX11 and WT05 or exclusive to one, with their mean distance in each."""
    return link_plans.link_overlap(_prepared(spark, data_dir))


def exclusive_link_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distance in WT05 of the links found only in HX11."""
    return link_plans.exclusive_link_distances(link_plans.link_overlap(_prepared(spark, data_dir)))


def class_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of distance-class moves from the linked to the unlinked line for genes linked in one line only."""
    return link_plans.class_transitions(_summary(spark, data_dir))


def cell_specific_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes close and linked in KM27 but far and unlinked in HX11 or WT05."""
    return link_plans.cell_specific_genes(_summary(spark, data_dir))


def linked_vs_unlinked_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell line, a Mann-Whitney test of closest distance for linked against unlinked genes."""
    return link_plans.linked_vs_unlinked_test(_summary(spark, data_dir))


def order_links_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linked pairs of each cell line ranked by ascending mean distance."""
    return link_plans.order_links_by_distance(_prepared(spark, data_dir))


def distance_distribution_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, extremes and a 10-bin histogram of closest distance per cell line and link status."""
    return link_plans.distance_distribution_summary(_summary(spark, data_dir))


def distance_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Density curves of closest distance per cell line and link status, as drawn in violin plots."""
    return link_plans.distance_density_curves(_summary(spark, data_dir))


def link_closeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether linked pairs are closer in 3D than unlinked pairs as far apart along the chromosome."""
    return link_plans.link_closeness(_facts(spark, data_dir), _links(spark, data_dir))


def gene_contrast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene, closest distance in HX11 against WT05: differences, log ratio, normalised values and class move."""
    return link_plans.gene_contrast(_summary(spark, data_dir))


# --- calculation ---------------------------------------------------------------

def _calc_inputs(spark, data_dir):
    names = ["project_requests", "ensemble_heads", "ensemble_beads", "enhancer_atlas", "gene_annotation",
             "gtf_lines"]
    return [read_table(spark, data_dir, n) for n in names]


def calculate_project_distances(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                                run_ts=None) -> DataFrame:
    """Distance facts of every current request, upserted into a store snapshot.

    Under ``out_dir``: the fact store (``store``) and project registry
    (``registry``), which persist across runs given the same folder, and per
    run the rejected datasets and excluded genes (``runs/<id>``).
    """
    requests, heads, beads, atlas, annotation, gtf = _calc_inputs(spark, data_dir)
    root = out_dir or run_folder(spark, "calculate_project_distances")
    out = calculation.calculate_distances(requests, heads, beads, atlas, annotation, gtf, run_ts)
    facts = written(out["facts"], "calculated_facts")
    reports = f"{root}/runs/{uuid.uuid4().hex}"
    write_parquet(out["rejected_datasets"], f"{reports}/rejected_datasets")
    write_parquet(out["excluded_genes"], f"{reports}/excluded_genes")
    store_sink.register_projects(request_sources.project_registry(requests), f"{root}/registry")
    store_sink.upsert_snapshot(f"{root}/store", facts, base=table_path(data_dir, "distance_store"))
    return facts


def refresh_distance_store(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                           run_ts=None) -> DataFrame:
    """The store after upserting freshly calculated facts, read from its new snapshot."""
    requests, heads, beads, atlas, annotation, gtf = _calc_inputs(spark, data_dir)
    root = out_dir or run_folder(spark, "refresh_distance_store")
    facts = calculation.calculate_distances(requests, heads, beads, atlas, annotation, gtf, run_ts)["facts"]
    return store_sink.upsert_snapshot(f"{root}/store", written(facts, "calculated_facts"),
                                      base=table_path(data_dir, "distance_store"))


def stage_pair_chunks(spark: SparkSession, data_dir: str, out_dir: str | None = None, run_ts=None) -> DataFrame:
    """Candidate pairs written per project and ensemble in files of at most the project's chunk size."""
    requests, heads, beads, atlas, annotation, gtf = _calc_inputs(spark, data_dir)
    datasets = freeze(calculation.requested_datasets(requests, heads)[0])
    enh_req = datasets.select(F.col("enhancer_dataset").alias("dataset"),
                              F.col("enhancer_type").alias("dataset_type")).distinct()
    gene_req = datasets.select(F.col("gene_dataset").alias("dataset"),
                               F.col("gene_type").alias("dataset_type")).distinct()
    g, _ = calculation.genes_in_ensembles(datasets, annotations.load_gene_sets(annotation, gtf, gene_req))
    e = calculation.enhancers_in_ensembles(datasets, annotations.load_enhancer_sets(atlas, enh_req))
    stamp = run_ts if run_ts is not None else calculation.default_run_ts(requests)
    pairs = calculation.candidate_pairs(datasets, g, e).withColumn(
        "project_executed_at", F.lit(stamp).cast("timestamp_ntz"))
    root = out_dir or run_folder(spark, "stage_pair_chunks")
    write_chunks(pairs.select(*calculation.PAIR_COLUMNS, "chunk_size"), root, datasets)
    return spark.read.schema(pairs.schema).parquet(root).select(*calculation.PAIR_COLUMNS)


def audit_stored_distances(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored facts re-measured from packed beads; per-ensemble disagreement counts written aside."""
    result = freeze(audit.audit_stored_distances(_facts(spark, data_dir),
                                                 read_table(spark, data_dir, "ensemble_beads")))
    write_parquet(audit.disagreement_counts(result), out_dir or run_folder(spark, "audit_disagreements"))
    return result


def dual_genome_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Ref against mod distance distributions of unaffected pairs; exported as TSV."""
    result = freeze(dual_genome.dual_genome_pairs(
        read_table(spark, data_dir, "project_requests"), read_table(spark, data_dir, "ensemble_heads"),
        read_table(spark, data_dir, "ensemble_beads"), read_table(spark, data_dir, "enhancer_atlas"),
        read_table(spark, data_dir, "gene_annotation")))
    export_report(result, out_dir or run_folder(spark, "dual_genome_pairs"), single_file=False)
    return result


# --- requests ------------------------------------------------------------------

def register_projects(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Current request per project, upserted into a registry with JSON documents per project."""
    registry = freeze(request_sources.project_registry(read_table(spark, data_dir, "project_requests")))
    store_sink.register_projects(registry, out_dir or run_folder(spark, "registry"))
    return registry.drop("datasets")


def flatten_project_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per request and dataset with region, dataset names and types, configuration and currency."""
    return request_sources.flatten_datasets(read_table(spark, data_dir, "project_requests")).select(
        "request_id", "pos", "project_id", "ensemble_id", "chromosome", "start", "end", "enhancer_dataset",
        "enhancer_type", "gene_dataset", "gene_type", "threshold", "chunk_size", "is_current")


def outstanding_calculations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which requested ensembles were never calculated, are out of date, done, or cannot be calculated."""
    return req_plans.outstanding_calculations(
        flatten_project_datasets(spark, data_dir), read_table(spark, data_dir, "project_requests"),
        read_table(spark, data_dir, "ensemble_heads"), _facts(spark, data_dir))


def validate_request_regions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Reject reasons per requested dataset; rejected ones are quarantined to Parquet."""
    result = freeze(req_plans.validate_request_regions(read_table(spark, data_dir, "project_requests"),
                                                       read_table(spark, data_dir, "ensemble_heads")))
    write_parquet(result.filter(F.col("reason").isNotNull()), out_dir or run_folder(spark, "quarantine"))
    return result


def region_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text form, length and grid containment of every requested region."""
    return req_plans.region_measures(read_table(spark, data_dir, "project_requests"),
                                     read_table(spark, data_dir, "ensemble_heads"))


def region_algebra(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hull and difference of every requested region with its ensemble's bead grid."""
    return req_plans.region_algebra(read_table(spark, data_dir, "project_requests"),
                                    read_table(spark, data_dir, "ensemble_heads"))


def parse_ensemble_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell line, species, genome variant and region decoded from packed ensemble names."""
    return req_plans.parse_ensemble_names(read_table(spark, data_dir, "ensemble_heads"))


# --- annotations -----------------------------------------------------------------

def read_gtf_genes(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gene records of the raw GTF text; malformed-line counts per dataset are written aside."""
    lines = read_table(spark, data_dir, "gtf_lines")
    write_parquet(annotations.gtf_malformed_counts(lines), out_dir or run_folder(spark, "gtf_malformed"))
    return annotations.read_gtf_genes(lines)


def _requested(spark, data_dir):

    return request_sources.requested_annotation_sets(read_table(spark, data_dir, "project_requests"))


def load_enhancer_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical enhancer rows of every requested enhancer set, read by its dataset type."""
    enh_req, _ = _requested(spark, data_dir)
    return annotations.load_enhancer_sets(read_table(spark, data_dir, "enhancer_atlas"), enh_req)


def load_gene_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical gene rows of every requested gene set (lift-over reference, lift-over variant or GTF)."""
    _, gene_req = _requested(spark, data_dir)
    return annotations.load_gene_sets(read_table(spark, data_dir, "gene_annotation"),
                                      read_table(spark, data_dir, "gtf_lines"), gene_req)


def _symbols(spark, data_dir):

    return annotations.map_gene_symbols(read_table(spark, data_dir, "gene_annotation"),
                                        read_table(spark, data_dir, "gtf_lines"))


def map_gene_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene id to symbol from the annotation attributes (smallest name when several)."""
    return _symbols(spark, data_dir)


def gene_bead_annotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct gene coordinates, bead colouring range and symbol per stored ensemble."""
    return fact_plans.gene_bead_annotation(_facts(spark, data_dir), _symbols(spark, data_dir))


def read_sv_affected_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes and enhancers overlapped by structural variants, with both coordinate sets."""
    return annotations.read_sv_affected_features(read_table(spark, data_dir, "gene_annotation"),
                                                 read_table(spark, data_dir, "enhancer_atlas"))


# --- packed ensembles --------------------------------------------------------------

def assemble_ensemble_tracks(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Bead tracks of valid ensembles; ensembles left out are reported to Parquet."""
    tracks, bad = packed.assemble_ensemble_tracks(read_table(spark, data_dir, "ensemble_beads"),
                                                  read_table(spark, data_dir, "ensemble_heads"))
    write_parquet(bad, out_dir or run_folder(spark, "invalid_ensembles"))
    return tracks


def _tracks(spark, data_dir):
    return packed.assemble_ensemble_tracks(read_table(spark, data_dir, "ensemble_beads"),
                                           read_table(spark, data_dir, "ensemble_heads"))[0]


def ensemble_distance_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean 3D distance of any two beads of each valid ensemble, against others as far apart along the chromosome."""
    return structures.ensemble_distance_maps(_tracks(spark, data_dir), read_table(spark, data_dir, "ensemble_heads"))


def representative_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Models of each valid ensemble from the most typical to the most unlike the others."""
    return structures.representative_models(read_table(spark, data_dir, "ensemble_beads"), _tracks(spark, data_dir))


def select_model(spark: SparkSession, data_dir: str, i: int = 2, out_dir: str | None = None) -> DataFrame:
    """Beads of the i-th model (0-based, numeric order) per ensemble; bounds failures reported."""
    rows, failed = packed.select_model(read_table(spark, data_dir, "ensemble_beads"), i)
    write_parquet(failed, out_dir or run_folder(spark, "select_model_out_of_bounds"))
    return rows


# --- raw model archive ----------------------------------------------------------

def discover_ensembles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ensemble directories of the model archive with model counts and sidecar completeness."""
    return archive.discover_ensembles(read_table(spark, data_dir, "model_files"))


def read_model_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key-value header metadata of every valid raw model file."""
    return archive.read_model_metadata(read_table(spark, data_dir, "model_files"))


def read_bin_grids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bead grid (count, first bin, resolution, last bin) of every raw model from its sidecar."""
    return archive.read_bin_grids(read_table(spark, data_dir, "model_files"))


def repack_model_archive(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pack raw model files into the bead store at ``out_dir``; returns the written beads."""
    target = out_dir or run_folder(spark, "packed_store")
    paths = repack.write_packed(repack.repack(read_table(spark, data_dir, "model_files")), target)
    schema = "model_id int, bead_idx int, x float, y float, z float, ensemble_id string"
    return spark.read.schema(schema).parquet(paths["beads"]).select(
        "ensemble_id", "model_id", "bead_idx", "x", "y", "z")


# --- chromatin ------------------------------------------------------------------

def _gtf_genes(spark, data_dir):

    return annotations.read_gtf_genes(read_table(spark, data_dir, "gtf_lines"))


def _active_segments(spark, data_dir):

    return chromatin_sources.read_active_segments(read_table(spark, data_dir, "chromatin_segments"))


def read_active_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active chromatin segments per cell line, repeats collapsed."""
    return _active_segments(spark, data_dir)


def attach_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gene coordinates from protein-coding GTF records and enhancer coordinates from its id, per prepared pair."""
    return chromatin.attach_coordinates(_prepared(spark, data_dir), _gtf_genes(spark, data_dir))


def active_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the gene and the enhancer of each prepared pair overlap active chromatin of its cell line."""
    coords = chromatin.attach_coordinates(_prepared(spark, data_dir), _gtf_genes(spark, data_dir))
    return chromatin.active_pairs(coords, _active_segments(spark, data_dir))


def active_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Protein-coding genes whose start or end lies in an active segment, per cell line."""
    return chromatin.active_genes(_gtf_genes(spark, data_dir), _active_segments(spark, data_dir))


def active_in_both(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes active in both HX11 and WT05."""
    return chromatin.active_in_both(chromatin.active_genes(_gtf_genes(spark, data_dir),
                                                           _active_segments(spark, data_dir)))


# --- expression -------------------------------------------------------------------

def read_count_matrix(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validated counts; dropped genes and their reasons are written aside."""
    kept, dropped = count_sources.read_count_matrix(read_table(spark, data_dir, "rna_counts"))
    write_parquet(dropped, out_dir or run_folder(spark, "dropped_genes"))
    return kept


def _counts(spark, data_dir):

    return count_sources.read_count_matrix(read_table(spark, data_dir, "rna_counts"))[0]


def size_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median-of-ratios size factor of each HX11 and WT05 sample."""
    return expression.size_factors(_counts(spark, data_dir))


def _de(spark, data_dir):

    return freeze(expression.differential_expression(_counts(spark, data_dir)))


def differential_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative-binomial differential expression of WT05 against HX11 per gene."""
    return _de(spark, data_dir)


def significant_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes with adjusted p below 0.05 and absolute log2 fold change above 1 or 2."""
    return expression.significant_genes(_de(spark, data_dir))


def volcano_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per gene, -log10 adjusted p (floored at 1e-300) and an up / down / not-significant class."""
    return expression.volcano_table(_de(spark, data_dir))


def expression_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of genes above, below and within each fold-change threshold, and significant up and down."""
    return expression.expression_counts(_de(spark, data_dir))


def jumper_genes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Genes more expressed in the cell line where their distance class is smaller."""
    return expression.jumper_genes(gene_contrast(spark, data_dir), _de(spark, data_dir))


def distance_expression_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman and Pearson correlation of closest-distance change with fold change over significant
    class-changing genes."""
    return expression.distance_expression_correlation(freeze(gene_contrast(spark, data_dir)), _de(spark, data_dir))


# --- gene sets ----------------------------------------------------------------------

def _enrichment(spark, data_dir):

    specific = link_plans.cell_specific_genes(_summary(spark, data_dir))
    symbols = _symbols(spark, data_dir).join(specific.select(F.col("gene_id").alias("gene_base")), "gene_base")
    return enrichment.gene_set_enrichment(symbols, read_table(spark, data_dir, "term_members"))


def gene_set_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hypergeometric over-representation of gene-set terms among the cell-specific genes."""
    return _enrichment(spark, data_dir)[0]


def top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best enrichment terms per library by adjusted p and by combined score."""
    enriched, n = _enrichment(spark, data_dir)
    return enrichment.top_terms(enriched, n)


# --- streaming --------------------------------------------------------------------

def stream_project_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                            source: str | None = None, files_per_batch: int = 1) -> DataFrame:
    """Consume the request table (or the request files in folder ``source``) as a stream; final facts."""
    # as a pattern, since a stream can follow a pattern that matches one file, but not a plain path to a file
    src = source or f"{table_path(data_dir, 'project_requests')[:-1]}[t]"
    schema = read_table(spark, data_dir, "project_requests").schema
    root = out_dir or run_folder(spark, "request_stream")
    return run_request_stream(spark, src, schema, root, read_table(spark, data_dir, "ensemble_heads"),
                              read_table(spark, data_dir, "ensemble_beads"),
                              read_table(spark, data_dir, "enhancer_atlas"),
                              read_table(spark, data_dir, "gene_annotation"),
                              read_table(spark, data_dir, "gtf_lines"), files_per_batch=files_per_batch)


def build_project_requests(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One request per cell line over all packed ensembles, each written as a JSON document; ensembles without
    annotation sets are reported to Parquet."""
    ensembles = freeze(req_plans.ensembles_with_sets(read_table(spark, data_dir, "ensemble_heads"),
                                                     read_table(spark, data_dir, "enhancer_atlas"),
                                                     read_table(spark, data_dir, "gene_annotation")))
    write_parquet(ensembles.filter("enh_set IS NULL OR gene_set IS NULL"), run_folder(spark, "ensembles_without_sets"))
    built = freeze(req_plans.build_project_requests(ensembles))
    built.write.mode("errorifexists").json(out_dir or run_folder(spark, "built_requests"))
    return built

"""Small hand-built input tables with the production schemas (all values made up for tests)."""

from __future__ import annotations

import datetime as dt

REQUEST_SCHEMA = (
    "request_id long, submitted_at timestamp, "
    "project struct<id:string,authors:array<string>,species:array<string>,cell_lines:array<string>>, "
    "datasets array<struct<ensemble_id:string,ensemble_region:struct<chromosome:string,start:long,end:long>,"
    "enhancer_atlas_dataset_name:string,enhancer_atlas_dataset_type:string,"
    "gencode_annotation_dataset_name:string,gencode_annotation_dataset_type:string>>, "
    "configuration struct<base_pair_linear_distance_threshold:long,enhancer_promoter_pairs_chunk_size:int>")
HEAD_SCHEMA = ("ensemble_id string, name string, format string, author string, first_bin long, last_bin long, "
               "resolution long, model_count int, packed_at timestamp")
BEAD_SCHEMA = "ensemble_id string, model_id int, bead_idx int, x float, y float, z float"
ATLAS_SCHEMA = ("dataset string, chr string, start long, end long, score double, chr_mod string, start_mod long, "
                "end_mod long, affected_by string")
ANNOTATION_SCHEMA = ("dataset string, gene_info string, gene_strand string, gene_chr_ref string, "
                     "gene_start_ref long, gene_end_ref long, gene_chr_mod string, gene_start_mod long, "
                     "gene_end_mod long, gene_affected_by_svs string")
GTF_SCHEMA = "dataset string, line_no long, line string"

TINY_ENSEMBLE = "results_CLA_Nean_chr1_1000_4000"
TINY_MODELS = {
    1: [(0, 0, 0), (3, 4, 0), (6, 8, 0), (3, 4, 12)],
    2: [(0, 0, 0), (0, 0, 1), (0, 0, 4), (0, 0, 7)],
}


def request(spark, datasets, project="prj_t", request_id=1, threshold=None, chunk=None,
            submitted=dt.datetime(2026, 1, 5), cell_lines=("CLA",)):
    row = (request_id, submitted, (project, ["tester"], ["Nean"], list(cell_lines)),
           [(e, (c, s, en), ed, et, gd, gt) for e, c, s, en, ed, et, gd, gt in datasets], (threshold, chunk))
    return spark.createDataFrame([row], REQUEST_SCHEMA)


def tiny_inputs(spark, genes, enhancers, threshold=None):
    """One 4-bead, 2-model ensemble on chr1 (grid 1000..4000, resolution 1000) and the given features.

    ``genes`` are (gene_id, strand, start, end); ``enhancers`` are (start, end, score).
    """
    ds = [(TINY_ENSEMBLE, "chr1", 1000, 4000, "enh_t", "tsv_liftovered_ref", "genes_t", "tsv_liftovered_ref")]
    requests = request(spark, ds, threshold=threshold)
    heads = spark.createDataFrame(
        [(TINY_ENSEMBLE, "tiny", "3dgnome", None, 1000, 4000, 1000, 2, dt.datetime(2026, 1, 1))], HEAD_SCHEMA)
    beads = spark.createDataFrame(
        [(TINY_ENSEMBLE, m, i, float(x), float(y), float(z)) for m, pts in TINY_MODELS.items()
         for i, (x, y, z) in enumerate(pts)], BEAD_SCHEMA)
    atlas = spark.createDataFrame(
        [("enh_t", "chr1", s, e, sc, "chr1", s, e, None) for s, e, sc in enhancers], ATLAS_SCHEMA)
    annotation = spark.createDataFrame(
        [("genes_t", f'gene_id "{g}"; gene_type "protein_coding"; gene_name "N{g}"; level 2;', st, "chr1", s, e,
          "chr1", s, e, None) for g, st, s, e in genes], ANNOTATION_SCHEMA)
    gtf = spark.createDataFrame([], GTF_SCHEMA)
    return requests, heads, beads, atlas, annotation, gtf

"""Hand-computed cases for pairing, distances, bins, intervals, classes and moments."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from spatialep.functions.arrays import array_mean, array_var_pop
from spatialep.plans import calculation, chromatin, links
from spatialep.plans.facts import gene_bonferroni_mean
from spatialep.operators.intervals import overlapping, points_in
from tests.builders import TINY_ENSEMBLE, tiny_inputs

RUN = dt.datetime(2026, 2, 1)


def facts_of(spark, genes, enhancers, threshold=None):
    inputs = tiny_inputs(spark, genes, enhancers, threshold)
    out = calculation.calculate_distances(*inputs, run_ts=RUN)
    return {r["gene_id"]: r for r in out["facts"].collect()}, out


def test_distances_read_bead_at_bin(spark):
    facts, _ = facts_of(spark, [("G1", "+", 1200, 1800)], [(3100, 3301, 1.0)])
    row = facts["G1"]
    assert row["gene_model_position"] == 1 and row["enh_model_position"] == 3
    assert row["dist"] == [12.0, 6.0]
    assert row["avg_dist"] == pytest.approx(9.0) and row["var_dist"] == pytest.approx(9.0)
    assert row["number_bins"] == 2 and row["enh_tSS_distance"] == 2000
    assert row["enh_center_position"] == 3200 and row["enh_loci"] == "chr1:3100-3301"
    assert row["project_executed_at"] == RUN and row["region_id"] == "chr1:1000-4000"


def test_missing_bead_gives_null_distances(spark):
    facts, _ = facts_of(spark, [("G2", "-", 3500, 4000)], [(3100, 3301, 1.0)])
    row = facts["G2"]
    assert row["gene_model_position"] == 4
    assert row["dist"] == [None, None] and row["avg_dist"] is None


def test_dual_genome_offset_reads_previous_bead(spark):
    from spatialep.plans.calculation import per_model_distances
    from spatialep.sources.packed import bead_tracks

    _, heads, beads, *_ = tiny_inputs(spark, [], [])
    tracks = bead_tracks(beads)
    g = tracks.filter(F.col("bead_idx") == 0).select(F.col("track").alias("a"))
    e = tracks.filter(F.col("bead_idx") == 2).select(F.col("track").alias("b"))
    d = g.join(e).select(per_model_distances(F.col("a"), F.col("b"), F.lit(2)).alias("d")).first()["d"]
    assert d == [10.0, 4.0]


def test_containment_drops_features_crossing_the_grid(spark):
    facts, _ = facts_of(spark, [("G1", "+", 1200, 1800), ("G3", "+", 999, 1500), ("G4", "-", 3500, 4001)],
                        [(3100, 3301, 1.0)])
    assert set(facts) == {"G1"}


@pytest.mark.parametrize("limit,kept", [(2000, True), (1999, False)])
def test_linear_limit_is_inclusive(spark, limit, kept):
    facts, _ = facts_of(spark, [("G1", "+", 1200, 1800)], [(3100, 3301, 1.0)], threshold=limit)
    assert ("G1" in facts) == kept


def test_same_bin_pairs_are_dropped(spark):
    facts, _ = facts_of(spark, [("G5", "+", 3000, 3900)], [(3100, 3301, 1.0)])
    assert facts == {}


def test_bad_strand_is_reported(spark):
    facts, out = facts_of(spark, [("G6", ".", 1200, 1800)], [(3100, 3301, 1.0)])
    assert facts == {}
    assert [r["gene_id"] for r in out["excluded_genes"].collect()] == ["G6"]


def test_unknown_ensemble_and_bad_region_are_rejected(spark):
    from tests.builders import request

    req = request(spark, [
        (TINY_ENSEMBLE, "chr1", 1000, 4000, "e", "bed", "g", "gtf"),
        ("results_CLA_Nean_chr1_1_2", "chr1", 1, 2, "e", "bed", "g", "gtf"),
        (TINY_ENSEMBLE, "chr1", 5000, 4000, "e", "bed", "g", "gtf")])
    _, heads, *_ = tiny_inputs(spark, [], [])
    ok, rejected = calculation.requested_datasets(req, heads)
    assert ok.count() == 1
    assert sorted(r["reason"] for r in rejected.collect()) == ["bad_region", "unknown_ensemble"]


def test_interval_overlap_is_half_open_and_points_inclusive(spark):
    genes = spark.createDataFrame([("c", "chr1", 100, 900, "g1"), ("c", "chr1", 100, 400, "g2")],
                                  "cell_line string, chrom string, start long, end long, id string")
    seg = spark.createDataFrame([("c", "chr1", 400, 500)], "cell_line string, chrom string, s long, e long")
    over = {r["id"] for r in overlapping(genes, seg, ["cell_line", "chrom"], "start", "end", "s", "e").collect()}
    assert over == {"g1"}
    pts = genes.select("cell_line", "chrom", "id", F.explode(F.array("start", "end")).alias("pos"))
    inside = {r["id"] for r in points_in(pts, seg, ["cell_line", "chrom"], "pos", "s", "e").collect()}
    assert inside == {"g2"}


def test_exact_and_marginal_link_flags(spark):
    prepared = spark.createDataFrame(
        [("p", "e", "CLA", "r", "g1", "e2", 1.0, False)],
        "project_id string, ensemble_id string, cell_line string, region_id string, gene_id string, "
        "enh_id string, avg_dist double, has_link boolean")
    calls = spark.createDataFrame(
        [("CLA_links_b1.bed", "chr1", 1, 2, "g1.1_S1_0.01_0.02"), ("CLA_links_b1.bed", "chr1", 3, 4, "g2.1_S2_0.01_0.02")],
        "file_name string, chrom string, start long, end long, name string").withColumn("chrom", F.lit("chr1"))
    prepared = prepared.withColumn("enh_id", F.lit("chr1:3-4"))
    row = links.flag_linked_marginal(prepared, calls).first()
    assert row["has_link"] is False and row["marginal_link"] is True


def test_distance_class_cuts(spark):
    summary = spark.createDataFrame([("CLA", f"g{i}", float(v), False) for i, v in enumerate([1, 2, 4, 8])],
                                    "cell_line string, gene_id string, min_dist double, has_link boolean")
    rows = {r["gene_id"]: r for r in links.distance_class(summary).collect()}
    assert rows["g0"]["q1"] == pytest.approx(1.99) and rows["g0"]["q2"] == pytest.approx(3.96)
    assert [rows[f"g{i}"]["distance_class"] for i in range(4)] == ["small", "mid", "large", "large"]


def test_array_moments(spark):
    row = spark.range(1).select(array_mean(F.array(*[F.lit(float(v)) for v in (1, 2, 4, 8)])).alias("m"),
                                array_var_pop(F.array(*[F.lit(float(v)) for v in (1, 2, 4, 8)])).alias("v")).first()
    assert row["m"] == pytest.approx(3.75) and row["v"] == pytest.approx(7.1875)


def test_bonferroni_mean(spark):
    tests = spark.createDataFrame([("p", "c", "s", "g", p) for p in (0.01, 0.2, 0.5)],
                                  "project_id string, cell_line string, species string, gene_id string, p double")
    row = gene_bonferroni_mean(tests).first()
    assert row["n_pairs"] == 3 and row["value"] == pytest.approx(0.543333, abs=1e-6)


def test_active_genes_use_gene_ends_only(spark):
    gtf = spark.createDataFrame(
        [("d", 1, "g1.1", "protein_coding", "A", "chr1", 100, 900, "+"),
         ("d", 2, "g2.1", "protein_coding", "B", "chr1", 100, 400, "+")],
        "dataset string, line_no long, gene_id string, gene_type string, gene_name string, gene_chr string, "
        "gene_start long, gene_end long, gene_strand string")
    seg = spark.createDataFrame([("c", "chr1", 400, 500, "TssA")],
                                "cell_line string, chrom string, start long, end long, name string")
    assert [r["gene_id"] for r in chromatin.active_genes(gtf, seg).collect()] == ["g2"]


def test_built_requests_feed_the_calculation(spark, sf001):
    from spatialep import jobs
    from spatialep.tables import read_table

    built = jobs.build_project_requests(spark, sf001)
    heads = read_table(spark, sf001, "ensemble_heads")
    names = {r.ensemble_id for r in heads.collect()}
    got = {d.ensemble_id for r in built.collect() for d in r.datasets}
    assert got == names
    for r in built.collect():
        for d in r.datasets:
            assert d.enhancer_atlas_dataset_type == (
                "tsv_liftovered_mod" if "_mod_" in d.ensemble_id else "tsv_liftovered_ref")
    inputs = [read_table(spark, sf001, n) for n in
              ("ensemble_heads", "ensemble_beads", "enhancer_atlas", "gene_annotation", "gtf_lines")]
    facts = calculation.calculate_distances(built, *inputs, run_ts=RUN)["facts"]
    assert facts.count() > 0


def test_lookup_modes(spark):
    from spatialep.plans.facts import lookup_by_keys

    facts = spark.createDataFrame([("g1", "e1", 1.0), ("g2", "e2", 2.0), ("g1", "e2", 3.0)],
                                  "gene_id string, enh_id string, avg_dist double")
    keys = spark.createDataFrame([("g1", "e1"), ("g2", "e2"), ("g2", "e2")], "gene_id string, enh_id string")
    assert sorted(r.avg_dist for r in lookup_by_keys(facts, keys).collect()) == [1.0, 2.0]
    assert [r.avg_dist for r in lookup_by_keys(facts, keys, mode="nor").collect()] == [3.0]
    assert lookup_by_keys(facts, keys, mode="and").count() == 0
    one = keys.limit(1)
    assert [r.avg_dist for r in lookup_by_keys(facts, one.select("gene_id"), ["avg_dist"], "and").collect()] == [1.0, 3.0]


def test_audit_accepts_recomputed_facts_and_flags_altered_ones(spark):
    from spatialep.plans.audit import audit_stored_distances

    inputs = tiny_inputs(spark, [("G1", "+", 1200, 1800), ("G7", "+", 1100, 1300)], [(3100, 3301, 1.0)])
    facts = calculation.calculate_distances(*inputs, run_ts=RUN)["facts"]
    beads = inputs[2]
    ok = {r["gene_id"]: r for r in audit_stored_distances(facts, beads).collect()}
    assert all(r["matches"] for r in ok.values()) and ok["G1"]["recomputed_avg"] == pytest.approx(9.0)
    altered = facts.withColumn("dist", F.transform("dist", lambda v: v + 0.01))
    assert not any(r["matches"] for r in audit_stored_distances(altered, beads).collect())


def test_staged_chunks_respect_each_projects_size(spark, scratch):
    import glob

    from spatialep.sinks.chunks import write_chunks

    rows = [("p1", "e1", i, 3) for i in range(10)] + [("p2", "e1", i, 4) for i in range(9)]
    df = spark.createDataFrame(rows, "project_id string, ensemble_id string, v int, chunk_size int")
    write_chunks(df, f"{scratch}/chunks")
    limits = {"p1": 3, "p2": 4}
    total = 0
    for path in glob.glob(f"{scratch}/chunks/project_id=*/ensemble_id=*/*.parquet"):
        project = path.split("project_id=")[1].split("/")[0]
        n = spark.read.parquet(path).count()
        assert n <= limits[project]
        total += n
    assert total == 19
    back = spark.read.parquet(f"{scratch}/chunks")
    assert sorted((r.project_id, r.v) for r in back.collect()) == sorted((p, v) for p, _, v, _ in rows)


def test_rerun_into_same_store_adds_no_duplicates(spark, sf001, scratch):
    from spatialep import jobs
    from spatialep.sinks.store import read_store

    key = ["project_id", "ensemble_id", "region_id", "gene_id", "enh_id"]
    facts = jobs.calculate_project_distances(spark, sf001, out_dir=f"{scratch}/calc")
    once = read_store(spark, f"{scratch}/calc/store").count()
    jobs.calculate_project_distances(spark, sf001, out_dir=f"{scratch}/calc")
    store = read_store(spark, f"{scratch}/calc/store")
    assert store.count() == once
    assert store.groupBy(*key).count().filter("count > 1").count() == 0
    base = spark.read.parquet(f"{sf001}/distance_store.parquet")
    both = base.join(facts.select(*key), key, "left_semi").count()
    assert once == base.count() + facts.count() - both


def test_strict_mode_fails_on_missing_bead(spark):
    inputs = tiny_inputs(spark, [("G2", "-", 3500, 4000)], [(3100, 3301, 1.0)])
    facts = calculation.calculate_distances(*inputs, run_ts=RUN, strict=True)["facts"]
    with pytest.raises(Exception, match="bead is missing"):
        facts.collect()


def test_full_link_join_keeps_unmatched_links(spark, sf001):
    from spatialep.tables import read_table

    facts = read_table(spark, sf001, "distance_store")
    links_df = read_table(spark, sf001, "link_calls")
    left = links.flag_linked_pairs(facts, links_df)
    full = links.flag_linked_pairs(facts, links_df, how="full")
    assert full.count() >= left.count() == facts.count()
    extra = full.filter(F.col("project_id").isNull())
    assert extra.filter(~F.col("has_link") | F.col("enh_id").isNull()).count() == 0


def test_every_dataset_of_an_ensemble_is_calculated_and_shared_pairs_count_once(spark):
    from tests.builders import request

    _, heads, beads, atlas, annotation, gtf = tiny_inputs(spark, [("G1", "+", 1200, 1800)], [(3100, 3301, 1.0)])
    more = atlas.withColumn("dataset", F.lit("enh_u"))
    moved = more.withColumns({"start": F.lit(2100).cast("long"), "end": F.lit(2301).cast("long")})
    ds = (TINY_ENSEMBLE, "chr1", 1000, 4000)
    genes = ("genes_t", "tsv_liftovered_ref")
    requests = request(spark, [(*ds, "enh_t", "tsv_liftovered_ref", *genes), (*ds, "enh_u", "tsv_liftovered_ref", *genes)])
    facts = calculation.calculate_distances(requests, heads, beads, atlas.union(more).union(moved), annotation, gtf,
                                            run_ts=RUN)["facts"].collect()
    assert sorted((r["gene_id"], r["enh_id"]) for r in facts) == [("G1", "chr1:2100-2301"), ("G1", "chr1:3100-3301")]


@pytest.mark.parametrize("limit", [None, 0, 1, 700, 5000])
def test_cells_find_every_pair_within_the_limit_once(spark, limit):
    from spatialep.operators.pairing import near_cells

    genes = spark.range(0, 9000, 350).withColumnRenamed("id", "g")
    enhancers = spark.range(0, 9000, 175).withColumnRenamed("id", "e")
    a, b = near_cells(genes, enhancers, "g", "e", F.lit(limit).cast("long"))
    close = F.lit(True) if limit is None else F.abs(F.col("g") - F.col("e")) <= limit
    found = sorted(map(tuple, a.join(b, "near").filter(close).select("g", "e").collect()))
    assert found == [(g, e) for g in range(0, 9000, 350) for e in range(0, 9000, 175) if limit is None or abs(g - e) <= limit]

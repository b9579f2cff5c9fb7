"""Reading saved results, request bookkeeping and variant effects on small hand-made rows."""

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from spatialep import jobs
from spatialep.plans.expression import volcano_table
from spatialep.plans.requests import outstanding_calculations
from spatialep.plans.variant_impact import variant_impact
from spatialep.sinks.exports import export_report
from spatialep.sources.store import conform_documents, scan_results
from spatialep.tables import read_table


def test_compound_keys_are_flattened(spark, sf0001, scratch):
    facts = read_table(spark, sf0001, "distance_store")
    keys = ["project_id", "ensemble_id", "region_id", "gene_id", "enh_id"]
    facts.select(F.struct(*keys).alias("_id"), *[c for c in facts.columns if c not in keys]).write.parquet(scratch + "/saved")
    read = scan_results(spark, scratch + "/saved")
    assert read.dtypes == facts.dtypes
    assert read.exceptAll(facts).isEmpty() and facts.exceptAll(read).isEmpty()


def test_results_saved_as_csv_keep_their_types(spark, sf0001, scratch):
    facts = read_table(spark, sf0001, "distance_store")
    lists = {c: F.to_json(c) for c, kind in facts.dtypes if kind.startswith("array")}
    facts.withColumns(lists).write.option("header", True).option("escape", '"').option(
        "timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(f"{scratch}/json")
    read = scan_results(spark, f"{scratch}/json", "csv")
    assert read.dtypes == facts.dtypes
    assert read.exceptAll(facts).isEmpty() and facts.exceptAll(read).isEmpty()
    export_report(facts.select("gene_id", "dist", "avg_dist"), f"{scratch}/report")
    joined = scan_results(spark, f"{scratch}/report", "csv", {"sep": "\t"})
    assert joined.exceptAll(facts.select(*joined.columns)).isEmpty() and joined.count() == facts.count()


def test_numbers_stored_as_text_convert(spark):
    schema = StructType([StructField("a", IntegerType()), StructField("b", StructType([StructField("c", ArrayType(LongType()))]))])
    docs = spark.createDataFrame([('{"a": "7", "b": {"c": [1, "2", "x"]}}',), ('{"a": null}',), ("no document",)], "doc string")
    rows = conform_documents(docs, "doc", schema).collect()
    assert (rows[0].a, rows[0].b.c) == (7, [1, 2, None])
    assert all(r.a is None for r in rows[1:])


def test_untested_genes_have_no_volcano_height(spark):
    rows = spark.createDataFrame([("g1", 2.0, None), ("g2", 2.0, 0.0), ("g3", -2.0, 0.01)],
                                 "gene_id string, log2_fold_change double, padj double")
    got = {r.gene_id: (r.neg_log10_padj, r.regulation) for r in volcano_table(rows).collect()}
    assert got["g1"] == (None, "not_significant") and got["g2"] == (300.0, "up") and got["g3"][1] == "down"


def test_states_of_requested_ensembles(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    datasets = spark.createDataFrame(
        [(1, "p", e, 0, end, True) for e, end in (("new", 9), ("old", 9), ("fresh", 9), ("lost", 9), ("empty", 0))]
        + [(1, "p", None, 0, 9, True), (2, "q", "new", 0, 9, False)],
        "request_id long, project_id string, ensemble_id string, start long, end long, is_current boolean")
    requests = spark.createDataFrame([(1, day(5)), (2, day(1))], "request_id long, submitted_at timestamp_ntz")
    heads = spark.createDataFrame([(e, day(1)) for e in ("new", "old", "fresh", "empty")], "ensemble_id string, packed_at timestamp_ntz")
    facts = spark.createDataFrame([("p", "old", day(2)), ("p", "fresh", day(2)), ("p", "fresh", day(6))],
                                  "project_id string, ensemble_id string, project_executed_at timestamp_ntz")
    rows = outstanding_calculations(datasets, requests, heads, facts).collect()
    assert {r.ensemble_id: (r.state, r.n_facts) for r in rows} == {
        "new": ("missing", 0), "old": ("stale", 1), "fresh": ("done", 2), "lost": ("unusable", 0), "empty": ("unusable", 0)}


def test_touched_pairs_against_their_neighbours(spark):
    changes = spark.createDataFrame(
        [("HX11", "Nean", "r1", "g1", "e1", 4.0), ("HX11", "Nean", "r1", "g2", "e2", 2.0), ("HX11", "Nean", "r1", "g3", "e3", 1.0),
         ("HX11", "Nean", "r2", "g3", "e4", 9.0), ("HX11", "Deni", "r1", "g1", "e1", 7.0)],
        "cell_line string, species string, region_id string, gene_id string, enh_id string, avg_diff double")
    affected = spark.createDataFrame(
        [("genes_Nean_b1", "gene", "g1", "DEL"), ("genes_Nean_b2", "gene", "g1", "DEL"), ("enh_HX11_Nean_b1", "enhancer", "e1", "DEL"),
         ("enh_HX11_Nean_b1", "enhancer", "e2", "DEL"), ("enh_KM27_Nean_b1", "enhancer", "e3", "DEL")],
        "dataset string, kind string, feature_id string, variant_name string")
    assert [tuple(r) for r in variant_impact(changes, affected).collect()] == [("HX11", "Nean", "DEL", 2, 2, 3.0, 1.0)]


def test_both_species_are_prepared_alike(spark, sf001):
    both = jobs.species_link_pairs(spark, sf001)
    nean, alone = both.where("species = 'Nean'").drop("species"), jobs.prepared_link_pairs(spark, sf001)
    assert nean.exceptAll(alone).isEmpty() and alone.exceptAll(nean).isEmpty()
    assert not both.where("species = 'Deni'").isEmpty()


def test_request_table_may_be_a_folder(spark, sf0001, scratch):
    requests = read_table(spark, sf0001, "project_requests")
    for name in ("ensemble_heads", "ensemble_beads", "enhancer_atlas", "gene_annotation", "gtf_lines"):
        read_table(spark, sf0001, name).write.parquet(f"{scratch}/{name}.parquet")
    requests.repartition(2).write.parquet(f"{scratch}/project_requests.parquet")
    streamed = jobs.stream_project_requests(spark, scratch, files_per_batch=10)
    assert streamed.count() == jobs.stream_project_requests(spark, sf0001).count()

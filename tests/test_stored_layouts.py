"""Bucketed tables, the key index and block-wise array reading give the same rows with less reading or moving."""

import re
import uuid

import numpy as np
from pyspark.sql import functions as F

from spatialep.plans import calculation, facts
from spatialep.sinks.bucketed import open_bucketed, store_facts_by_pair, store_tracks
from spatialep.sources.array_source import PackedArrays
from spatialep.sources.key_index import fetch_by_keys, files_with_keys, index_files
from spatialep.tables import read_table
from tests.builders import BEAD_SCHEMA, TINY_ENSEMBLE, tiny_inputs


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def without_broadcast(spark, run):
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.requireAllClusterKeysForCoPartition": "false"}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        return run()
    finally:
        for key in settings:
            spark.conf.unset(key)


def test_compared_facts_stay_in_their_buckets(spark, sf0001, scratch):
    plain, name = read_table(spark, sf0001, "distance_store"), f"facts_{uuid.uuid4().hex}"
    stored = store_facts_by_pair(plain, name, f"{scratch}/facts", buckets=4)
    compared = without_broadcast(spark, lambda: facts._ref_mod_join(stored))
    text = without_broadcast(spark, lambda: plan(compared))
    assert "SortMergeJoin" in text and "Exchange" not in text
    want, got = (facts.compare_ref_mod(f)[0] for f in (plain, stored))
    assert want.count() > 0 and want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()
    spark.sql(f"DROP TABLE {name}")
    again = open_bucketed(spark, name, f"{scratch}/facts")
    assert "Exchange" not in without_broadcast(spark, lambda: plan(facts._ref_mod_join(again)))


def test_stored_tracks_are_not_moved(spark, scratch):
    requests, heads, beads, atlas, annotation, gtf = tiny_inputs(
        spark, [("G1", "+", 1100, 1900), ("G2", "-", 2100, 2900)], [(2100, 2300, 1.0), (3100, 3500, 2.0)])
    tracks = store_tracks(beads, f"tracks_{uuid.uuid4().hex}", f"{scratch}/tracks", buckets=3)
    want = calculation.calculate_distances(requests, heads, beads, atlas, annotation, gtf)["facts"]
    got = calculation.calculate_distances(requests, heads, beads, atlas, annotation, gtf, tracks=tracks)["facts"]
    assert want.count() > 0 and want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()
    features = spark.createDataFrame([(TINY_ENSEMBLE, 1)], "ensemble_id string, at int")
    text = without_broadcast(spark, lambda: plan(calculation.with_track(features, tracks, "at", "t")))
    assert len(re.findall(r"(?<!Broadcast)Exchange", text)) == 1  # the features, not the tracks


def test_beads_of_other_ensembles_are_left_out_before_grouping(spark):
    requests, heads, beads, atlas, annotation, gtf = tiny_inputs(spark, [("G1", "+", 1100, 1900)], [(2100, 2300, 1.0)])
    others = spark.createDataFrame([("elsewhere", 1, k, 0.0, 0.0, 0.0) for k in range(5)], BEAD_SCHEMA)
    beads = beads.unionByName(others)
    joined = calculation.calculate_distances(requests, heads, beads, atlas, annotation, gtf)["facts"]
    assert joined.count() == 1
    optimized = joined._jdf.queryExecution().optimizedPlan().toString()
    grouped = [line for line in optimized.splitlines() if "collect_list" in line and "map_from_entries" in line]
    assert grouped and "LeftSemi" in optimized[optimized.index(grouped[0]):]


def test_the_key_index_opens_only_files_that_may_hold_a_key(spark, sf0001, scratch):
    stored = read_table(spark, sf0001, "distance_store").select("project_id", "ensemble_id", "gene_id", "enh_id", "avg_dist")
    stored.repartitionByRange(12, "gene_id").write.parquet(f"{scratch}/facts")
    by = ["gene_id", "enh_id"]
    index = index_files(spark, [f"{scratch}/facts"], f"{scratch}/index", by)
    everything = index.select("file").distinct().count()
    keys = stored.select(*by).distinct().orderBy(F.xxhash64(*by)).limit(3)
    keys = spark.createDataFrame([*keys.collect(), ("nowhere", "x"), (None, "x")], "gene_id string, enh_id string")
    files = files_with_keys(index, keys)
    assert 1 <= len(files) <= 3 < everything
    got, want = fetch_by_keys(spark, f"{scratch}/index", keys), stored.join(keys, by, "left_semi")
    assert sorted(got.select(stored.columns).collect()) == sorted(want.select(stored.columns).collect()) != []
    assert fetch_by_keys(spark, f"{scratch}/index", keys.where("gene_id = 'nowhere'")) is None
    assert index_files(spark, [f"{scratch}/facts"], f"{scratch}/index", by).count() == index.count()


def test_one_array_is_read_by_several_tasks(spark, scratch):
    points = np.random.default_rng(1).standard_normal((7, 5, 3)).astype("f4")
    points[2, 4] = np.nan  # a bead that its model lacks
    np.save(f"{scratch}/one.coordinates.npy", points)
    np.save(f"{scratch}/flat.coordinates.npy", np.zeros(4))
    spark.dataSource.register(PackedArrays)
    beads = spark.read.format("packed_arrays").option("beadsPerTask", 10).load(scratch)
    assert beads.rdd.getNumPartitions() == 4
    got = {(r.ensemble_id, r.model_id, r.bead_idx): (r.x, r.y, r.z) for r in beads.collect()}
    want = {("one", m + 1, b): tuple(points[m, b].tolist()) for m in range(7) for b in range(5) if (m, b) != (2, 4)}
    assert got == want

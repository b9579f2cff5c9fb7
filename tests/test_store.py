"""Snapshot upserts: insert-or-replace on the fact key, idempotent, never deleting."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from spatialep.sinks import store
from spatialep.sinks.store import (compact_store, current_snapshot, merge_facts, read_store, register_projects,
                                   upsert_snapshot)

KEY = "project_id string, ensemble_id string, region_id string, gene_id string, enh_id string, avg_dist double"


def frame(spark, rows):
    return spark.createDataFrame(rows, KEY)


def test_upsert_law_and_idempotence(spark, scratch):
    old = frame(spark, [("p", "e", "r", "g1", "x", 1.0), ("p", "e", "r", "g2", "x", 2.0)])
    new = frame(spark, [("p", "e", "r", "g2", "x", 5.0), ("p", "e", "r", "g3", "x", 3.0)])
    root = f"{scratch}/store"
    old.write.parquet(f"{scratch}/base")
    first = upsert_snapshot(root, new, base=f"{scratch}/base")
    rows = {r.gene_id: r.avg_dist for r in first.collect()}
    assert rows == {"g1": 1.0, "g2": 5.0, "g3": 3.0}
    assert first.count() == old.count() + new.count() - 1
    second = upsert_snapshot(root, new)
    assert sorted(second.collect()) == sorted(first.collect())
    assert current_snapshot(spark, root) is not None


def test_failed_write_leaves_previous_snapshot(spark, scratch):
    root = f"{scratch}/store"
    upsert_snapshot(root, frame(spark, [("p", "e", "r", "g1", "x", 1.0)]))
    before = current_snapshot(spark, root)
    bad = frame(spark, [("p", "e", "r", "g2", "x", 2.0)]).withColumn(
        "avg_dist", F.raise_error(F.lit("simulated failure")).cast("double"))
    try:
        upsert_snapshot(root, bad)
    except Exception:
        pass
    assert current_snapshot(spark, root) == before
    assert [r.gene_id for r in read_store(spark, root).collect()] == ["g1"]


def test_merge_keeps_stale_rows(spark):
    old = frame(spark, [("p", "e", "r", "gone", "x", 1.0)])
    new = frame(spark, [("p", "e", "r", "g", "x", 2.0)])
    assert merge_facts(old, new).count() == 2


def test_only_touched_projects_are_rewritten(spark, scratch):
    from spatialep.sinks.store import current_partitions

    root = f"{scratch}/store"
    frame(spark, [("p1", "e", "r", "g1", "x", 1.0), ("p2", "e", "r", "g1", "x", 2.0)]).write.parquet(
        f"{scratch}/base")
    upsert_snapshot(root, frame(spark, [("p1", "e", "r", "g2", "x", 3.0)]), base=f"{scratch}/base")
    first = current_partitions(spark, root)
    upsert_snapshot(root, frame(spark, [("p1", "e", "r", "g1", "x", 9.0)]))
    second = current_partitions(spark, root)
    assert "p2" not in second and second["p1"] != first["p1"]  # p2 is still read from the base, never copied
    rows = {(r.project_id, r.gene_id): r.avg_dist for r in read_store(spark, root).collect()}
    assert rows == {("p1", "g1"): 9.0, ("p1", "g2"): 3.0, ("p2", "g1"): 2.0}


def test_awkward_project_ids_survive(spark, scratch):
    root = f"{scratch}/store"
    ids = ["prj a", "prj/b", "007", "x=y"]
    upsert_snapshot(root, frame(spark, [(p, "e", "r", "g", "x", float(i)) for i, p in enumerate(ids)]))
    upsert_snapshot(root, frame(spark, [("007", "e", "r", "g2", "x", 9.0)]))
    rows = {(r.project_id, r.gene_id) for r in read_store(spark, root).collect()}
    assert rows == {(p, "g") for p in ids} | {("007", "g2")}


def files_under(folder):
    return {str(p) for p in Path(folder).rglob("*.parquet")}


def test_an_upsert_writes_only_what_changed(spark, scratch):
    root = f"{scratch}/store"
    frame(spark, [("p", f"e{k % 3}", "r", f"g{k}", "x", float(k)) for k in range(30)]).write.parquet(f"{scratch}/base")
    upsert_snapshot(root, frame(spark, [("p", "e9", "r", "g1", "x", 1.0), ("p", "e0", "r", "g0", "x", 0.0)]), base=f"{scratch}/base")
    written = files_under(root)
    assert [r.ensemble_id for r in spark.read.parquet(*written).collect()] == ["e9"]  # e0 holds the same fact already
    upsert_snapshot(root, frame(spark, [("p", "e9", "r", "g1", "x", 1.0)]))
    assert files_under(root) == written
    upsert_snapshot(root, frame(spark, [("p", "e9", "r", "g1", "x", 2.0), ("p", "e1", "r", "g1", "x", 7.0)]))
    rows = {(r.ensemble_id, r.gene_id): r.avg_dist for r in read_store(spark, root).collect()}
    assert len(rows) == read_store(spark, root).count() == 31 and rows["e9", "g1"] == 2 and rows["e1", "g1"] == 7


def test_compaction_keeps_the_rows(spark, scratch):
    root = f"{scratch}/store"
    frame(spark, [(p, "e", "r", f"g{k}", "x", float(k)) for p in "pq" for k in range(5)]).write.parquet(f"{scratch}/base")
    for k in range(3):
        upsert_snapshot(root, frame(spark, [("p", "e", "r", f"g{k}", "x", 10.0 + k), ("p", "f", "r", "g", "x", float(k))]),
                        base=f"{scratch}/base")
    before = sorted(read_store(spark, root).collect())
    assert compact_store(spark, root, least_deltas=4) == [] and compact_store(spark, root) == ["p"]
    assert sorted(read_store(spark, root).collect()) == before and compact_store(spark, root) == []
    upsert_snapshot(root, frame(spark, [("p", "f", "r", "g", "x", 99.0)]))
    assert {r.avg_dist for r in read_store(spark, root).filter("ensemble_id = 'f'").collect()} == {99.0}


def test_an_interrupted_compaction_changes_nothing(spark, scratch, monkeypatch):
    root = f"{scratch}/store"
    for k in range(2):
        upsert_snapshot(root, frame(spark, [("p", "e", "r", "g", "x", float(k))]))

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(store, "_commit", stop)
        with pytest.raises(RuntimeError):
            compact_store(spark, root)
    assert [r.avg_dist for r in read_store(spark, root).collect()] == [1.0]
    assert compact_store(spark, root) == ["p"] and [r.avg_dist for r in read_store(spark, root).collect()] == [1.0]


def test_replaced_projects_hold_exactly_the_new_rows(spark, scratch):
    root = f"{scratch}/store"
    upsert_snapshot(root, frame(spark, [("p", "e", "r", "g1", "x", 1.0), ("q", "e", "r", "g1", "x", 1.0)]))
    upsert_snapshot(root, frame(spark, [("p", "e", "r", "g2", "x", 2.0)]))
    upsert_snapshot(root, frame(spark, [("p", "e", "r", "g2", "x", 2.0)]), replace=["p", "q"])
    assert [(r.project_id, r.gene_id) for r in read_store(spark, root).collect()] == [("p", "g2")]


def test_requests_without_a_project_are_reported(spark, scratch):
    rows = [("a", 1, 5), (None, 2, 5), (None, 3, 5), ("b", 4, 5)]
    register_projects(spark.createDataFrame(rows, "project_id string, request_id long, submitted_at long"), scratch)
    assert sorted(r.project_id for r in read_store(spark, f"{scratch}/table", key=["project_id"]).collect()) == ["a", "b"]
    assert sorted(r.request_id for r in spark.read.parquet(f"{scratch}/without_project").collect()) == [2, 3]

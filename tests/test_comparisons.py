"""Tests between cell lines, density curves, region texts and nested documents on made-up rows."""

import math
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from spatialep.functions.regions import parse_region
from spatialep.operators.distributions import density_curve
from spatialep.operators.intervals import contained_in
from spatialep.operators import intervals
from spatialep.operators.kernels import chi_square_sf
from spatialep.plans import structures
from spatialep.plans.facts import cell_line_distance_test, facts_in_regions
from spatialep.sources.store import conform_documents


def test_chi_square_tail_by_integration():
    for freedom in range(1, 8):
        for x in (0.3, 2.0, 7.5):
            at = np.linspace(x, x + 120, 1_200_001)
            density = at ** (freedom / 2 - 1) * np.exp(-at / 2) / (2 ** (freedom / 2) * math.gamma(freedom / 2))
            assert chi_square_sf(np.array([x]), np.array([freedom]))[0] == pytest.approx(np.trapezoid(density, at), rel=1e-5)


def kruskal(groups):
    pool = sorted(v for g in groups for v in g)
    rank = {v: pool.index(v) + (pool.count(v) + 1) / 2 for v in pool}
    n = len(pool)
    ties = sum(pool.count(v) ** 3 - pool.count(v) for v in set(pool))
    if ties == n ** 3 - n:
        return 0.0
    h = 12 / (n * (n + 1)) * sum(sum(rank[v] for v in g) ** 2 / len(g) for g in groups) - 3 * (n + 1)
    return h / (1 - ties / (n ** 3 - n))


def test_cell_lines_are_compared_over_all_models(spark):
    rng = np.random.default_rng(2)
    values = {(line, pair): rng.integers(0, 6 + pair, rng.integers(1, 9)).astype(float).tolist()
              for pair in range(12) for line in ("A", "B", "C")[:1 + pair % 3]}
    values["A", 1] = values["B", 1] = [2.0, 2.0]
    rows = [([line], f"results_{line}_Nean_chr1_0_9", "r", "g", f"e{pair}", [*v, None]) for (line, pair), v in values.items()]
    rows += [(["A"], "results_A_Nean_chr1_0_9", "r", "g", "e2", [3.0]), ([], "results_A_Nean_chr1_0_9", "r", "g", "e2", [9.0]),
             (["B"], "results_B_Nean_chr1_0_9", "r", "g", "e0", [])]
    values["A", 2] = values["A", 2] + [3.0]
    facts = spark.createDataFrame(rows, "project_cell_lines array<string>, ensemble_id string, region_id string, gene_id string, enh_id string, dist array<double>")
    got = {int(r.enh_id[1:]): r for r in cell_line_distance_test(facts).collect()}
    assert set(got) == {p for p in range(12) if p % 3}
    for pair, r in got.items():
        groups = {line: v for (line, p), v in values.items() if p == pair}
        assert (r.n_lines, r.n_values) == (len(groups), sum(map(len, groups.values())))
        assert r.h == pytest.approx(kruskal(list(groups.values())), abs=1e-9)
        assert r.p == pytest.approx(math.erfc(math.sqrt(r.h / 2)) if r.n_lines == 2 else math.exp(-r.h / 2))
        assert r.closest_line == min(groups, key=lambda line: (np.mean(sorted(groups[line])), line)) and r.padj >= r.p
    assert got[1].h == 0 and got[1].p == 1 and got[1].closest_line == "A"


def test_density_curves_hold_all_of_the_mass(spark):
    values = np.random.default_rng(1).gamma(2, 1, 400)
    rows = [("a", float(v)) for v in values] + [("few", 1.0), ("few", 2.0), ("same", 1.0), ("same", 1.0), ("same", 1.0), ("a", None)]
    curve = density_curve(spark.createDataFrame(rows, "k string, v double"), ["k"], "v").orderBy("point").collect()
    x, density = np.array([r.x for r in curve]), np.array([r.density for r in curve])
    h = values.std(ddof=1) * 400 ** -0.2
    direct = [np.exp(-((at - values) / h) ** 2 / 2).mean() / (h * math.sqrt(2 * math.pi)) for at in x]
    assert {r.k for r in curve} == {"a"} and density == pytest.approx(direct)
    assert np.trapezoid(density, x) == pytest.approx(1, abs=0.01)


def test_region_texts(spark):
    texts = {"7:10-20": None, "chr7:10-20": None, "7:10": "malformed", "7:1:10-20": "malformed", "7:1.5-20": "not_integer",
             "7: 1-20": "not_integer", "7:20-10": "start_not_before_end", "7:5--9": "negative", "": "malformed"}
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert {r.t: r.reason for r in df.select("t", parse_region(F.col("t"))["reason"].alias("reason")).collect()} == texts


def test_facts_of_typed_regions(spark):
    columns = ("project_id string, ensemble_id string, region_id string, gene_id string, enh_id string, avg_dist double, gene_chr string, "
               "enh_chr string, gene_start long, gene_end long, enh_start long, enh_end long")
    facts = spark.createDataFrame([("p", "e", "r", g, "x", 1.0, c, c, a, a + 5, b, b + 5) for g, c, a, b in (
        ("in", "chr7", 10, 15), ("edge", "chr7", 16, 10), ("over", "chr7", 17, 10), ("other", "chr8", 10, 15))], columns)
    texts = spark.createDataFrame([("7:10-21",), ("7:10-21",), ("chr7:10-20",), ("7:nine-20",)], "region_text string")
    found, rejected = facts_in_regions(facts, texts)
    assert sorted((r.region_text, r.gene_id) for r in found.collect()) == [("7:10-21", "edge"), ("7:10-21", "in"), ("chr7:10-20", "in")]
    assert [tuple(r) for r in rejected.collect()] == [("7:nine-20", "not_integer")]


def test_crowded_regions_are_divided(spark, monkeypatch):
    monkeypatch.setattr(intervals, "CROWD", 3)
    regions = spark.createDataFrame([("c", k, 0, 1000 + k) for k in range(20)], "chrom string, rid int, rs long, re long")
    features = spark.createDataFrame([("c", k, 300 * k, 300 * k + 50) for k in range(5)], "chrom string, fid int, fs long, fe long")
    rows = contained_in(features, regions, ["chrom"], "fs", "fe", "rs", "re").collect()
    assert sorted((r.fid, r.rid) for r in rows) == [(f, r) for f in range(5) for r in range(20) if 300 * f + 50 <= 1000 + r]


def test_what_does_not_fit_a_type_is_listed(spark):
    schema = ("a tinyint, b decimal(3,2), c struct<d:array<boolean>,e:date>, f map<string,int>, g string, h array<array<int>>, "
              "i timestamp_ntz, j double")
    docs = [('{"a": 128, "b": 1.005, "c": {"d": [true, "no idea", null], "e": "2026-02-30"}, "f": {"x": 1, "y": "z"}, "g": "t", "h": [[1, 2.5], 3], '
             '"i": "2026-01-05 10:00:00", "j": "1e3"}'),
            '{"a": -128, "b": 9.995, "c": [], "f": null}', "[1]", "{broken", None]
    rows = conform_documents(spark.createDataFrame([(d,) for d in docs], "doc string"), "doc", schema, misfits="misfits").collect()
    one, two, *others = rows
    assert one.misfits == ["a", "c.d.1", "c.e", "f.y", "h.0.1", "h.1"]
    assert (one.a, one.b, one.c.d, one.f, one.g, one.h, one.j) == (None, Decimal("1.01"), [True, None, None], {"x": 1, "y": None}, "t", [[1, None], None], 1000)
    assert (two.a, two.b, two.c, two.f, two.misfits) == (-128, None, None, None, ["b", "c"])
    assert [r.misfits for r in others] == [[""], [""], []] and all(r.a is None for r in others)


def test_repeated_region_texts_are_parsed_once(spark):
    read = spark.sparkContext.accumulator(0)

    def count(frames):
        for frame in frames:
            read.add(len(frame))
            yield frame

    texts = spark.createDataFrame([("7:10-20",), ("7:x",)] * 50, "region_text string").mapInPandas(count, "region_text string")
    facts = spark.createDataFrame([("p", "e", "r", "g", "x", 1.0, "chr7", "chr7", 10, 12, 14, 16)], (
        "project_id string, ensemble_id string, region_id string, gene_id string, enh_id string, avg_dist double, gene_chr string, "
        "enh_chr string, gene_start long, gene_end long, enh_start long, enh_end long"))
    found, rejected = facts_in_regions(facts, texts)
    assert (found.count(), rejected.count(), read.value) == (1, 1, 100)


def test_distance_maps_of_blocks_equal_a_direct_computation(spark, monkeypatch):
    monkeypatch.setattr(structures, "BLOCK", 4)
    monkeypatch.setattr(structures, "BLOCK_PAIRS", 1, raising=False)
    points = np.random.default_rng(4).normal(size=(11, 3, 3)).astype("f4").tolist()
    points[2][1] = None
    points[5][0][2] = None
    points[7] = [None] * 3
    tracks = spark.createDataFrame([("e", k, p) for k, p in enumerate(points)],
                                   "ensemble_id string, bead_idx int, track array<struct<x:float,y:float,z:float>>")
    heads = spark.createDataFrame([("e", 1000, 10)], "ensemble_id string, first_bin long, resolution long")
    maps = structures.ensemble_distance_maps(tracks, heads)
    got = {(r.bead_a, r.bead_b): r for r in maps.collect()}
    assert len(got) == 55 and len([f for f in maps.inputFiles() if "distance_maps" in f]) > 1  # several tasks share the work
    for (a, b), r in got.items():
        d = [math.dist(p, q) for p, q in zip(points[a], points[b]) if p and q and None not in p + q]
        assert (r.start_a, r.start_b) == (1000 + 10 * a, 1000 + 10 * b) and a < b
        assert (r.mean_dist, r.var_dist) == (pytest.approx((np.mean(d), np.var(d))) if d else (None, None))

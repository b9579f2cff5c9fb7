"""Laws: interval joins equal naive ones, distances are rigid-motion invariant, U1 + U2 = n1 n2,
ranks are partitioning-independent, and BH matches a direct computation."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from spatialep.functions.arrays import euclidean
from spatialep.operators.intervals import contained_in, overlapping
from spatialep.operators.ranking import ranked_rows
from spatialep.operators.stats import benjamini_hochberg, mann_whitney_arrays, mann_whitney_groups


def test_bucketed_joins_equal_naive(spark):
    rnd = random.Random(7)
    feats, regs = [], []
    for i in range(300):
        s = rnd.randrange(0, 5_000_000)
        feats.append((f"chr{rnd.randint(1, 2)}", s, s + rnd.randrange(1, 400_000), i))
    for j in range(40):
        s = rnd.randrange(0, 5_000_000)
        regs.append((f"chr{rnd.randint(1, 2)}", s, s + rnd.randrange(1, 2_000_000), j))
    f = spark.createDataFrame(feats, "chrom string, fs long, fe long, fid int")
    r = spark.createDataFrame(regs, "chrom string, rs long, re long, rid int")
    got = {(x.fid, x.rid) for x in contained_in(f, r, ["chrom"], "fs", "fe", "rs", "re", width=250_000).collect()}
    want = {(a[3], b[3]) for a in feats for b in regs if a[0] == b[0] and b[1] <= a[1] and a[2] <= b[2]}
    assert got == want
    got = {(x.fid, x.rid) for x in overlapping(f, r, ["chrom"], "fs", "fe", "rs", "re", width=250_000).collect()}
    want = {(a[3], b[3]) for a in feats for b in regs if a[0] == b[0] and a[1] < b[2] and b[1] < a[2]}
    assert got == want


def test_distances_survive_rotation_and_translation(spark):
    rnd = np.random.default_rng(3)
    p, q = rnd.normal(size=3), rnd.normal(size=3)
    theta = 0.7
    rot = np.array([[math.cos(theta), -math.sin(theta), 0], [math.sin(theta), math.cos(theta), 0], [0, 0, 1]])
    shift = np.array([5.0, -2.0, 3.0])
    p2, q2 = rot @ p + shift, rot @ q + shift

    def pt(v):
        return F.struct(*[F.lit(float(c)).alias(n) for c, n in zip(v, "xyz")])

    row = spark.range(1).select(euclidean(pt(p), pt(q)).alias("a"), euclidean(pt(p2), pt(q2)).alias("b")).first()
    assert row["a"] == pytest.approx(row["b"]) and row["a"] == pytest.approx(float(np.linalg.norm(p - q)))


def test_u_statistics_sum_to_n1_n2(spark):
    rnd = random.Random(11)
    rows = [([rnd.choice([1.0, 2.0, 2.5, 3.0]) for _ in range(rnd.randint(1, 9))],
             [rnd.choice([1.0, 2.0, 2.5, 3.0, 4.0]) for _ in range(rnd.randint(1, 9))]) for _ in range(30)]
    df = spark.createDataFrame(rows, "x array<double>, y array<double>")
    a = mann_whitney_arrays(F.col("x"), F.col("y"))
    b = mann_whitney_arrays(F.col("y"), F.col("x"))
    for r in df.select(a["u"].alias("u1"), b["u"].alias("u2"), a["n1"].alias("n1"), a["n2"].alias("n2")).collect():
        assert r["u1"] + r["u2"] == pytest.approx(r["n1"] * r["n2"])


def test_grouped_test_matches_array_test(spark):
    x = [1.0, 2.0, 2.0, 5.0, 7.5]
    y = [2.0, 3.0, 9.0, 9.0]
    arrays = spark.createDataFrame([(x, y)], "x array<double>, y array<double>")
    mw = mann_whitney_arrays(F.col("x"), F.col("y"))
    a = arrays.select(mw["u"].alias("u")).first()["u"]
    long = spark.createDataFrame([("k", True, v) for v in x] + [("k", False, v) for v in y],
                                 "k string, flag boolean, v double")
    g = mann_whitney_groups(long, ["k"], "flag", "v").first()
    assert g["u"] == pytest.approx(a) and g["n1"] == 5 and g["n2"] == 4


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_ranked_rows_equal_window_row_number(spark, parts):
    rnd = random.Random(parts)
    rows = [(rnd.choice("abc"), rnd.randint(0, 20), i) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, v int, id int")
    order = [F.col("v").asc(), F.col("id").asc()]
    got = {(r["g"], r["id"]): r["rank"] for r in ranked_rows(df, ["g"], order, partitions=parts).collect()}
    w = Window.partitionBy("g").orderBy(*order)
    want = {(r["g"], r["id"]): r["rank"] for r in df.withColumn("rank", F.row_number().over(w)).collect()}
    assert got == want


def test_benjamini_hochberg_worked_case(spark):
    df = spark.createDataFrame([("a", 1, 0.01), ("a", 2, 0.04), ("a", 3, 0.03), ("a", 4, None)],
                               "k string, i int, p double")
    got = {r["i"]: r["padj"] for r in benjamini_hochberg(df, ["k"], "p").collect()}
    assert got[1] == pytest.approx(0.03) and got[2] == pytest.approx(0.04) and got[3] == pytest.approx(0.04)
    assert got[4] is None


def test_linear_fit_and_union(spark):
    from spatialep.operators.ranking import union_cohorts
    from spatialep.operators.stats import linear_fit

    a = spark.createDataFrame([(1.0, 3.0), (2.0, 5.0), (3.0, 7.0)], "x double, y double")
    b = spark.createDataFrame([(0.0, 1.0), (1.0, 1.0)], "x double, y double")
    both = union_cohorts({"a": a, "b": b})
    fit = {(r.cohort, r.x): r for r in linear_fit(both, ["cohort"], "x", "y").collect()}
    assert fit[("a", 2.0)].slope == pytest.approx(2.0) and fit[("a", 2.0)].fitted == pytest.approx(5.0)
    assert fit[("b", 0.0)].slope == pytest.approx(0.0) and fit[("b", 1.0)].intercept == pytest.approx(1.0)


def test_blocked_benjamini_hochberg_equals_direct(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice("ab"), i, rnd.choice([rnd.random(), rnd.random() ** 4, 0.5])) for i in range(700)]
    df = spark.createDataFrame(rows, "k string, i int, p double")
    got = {r["i"]: r["padj"] for r in benjamini_hochberg(df, ["k"], "p", block=37).collect()}
    for key in "ab":
        ps = sorted((p, i) for k, i, p in rows if k == key)
        m = len(ps)
        running = 1.0
        for rank in range(m, 0, -1):
            p, i = ps[rank - 1]
            running = min(running, p * m / rank)
            assert got[i] == pytest.approx(min(1.0, running), rel=1e-12)


def test_value_midranks_across_blocks(spark):
    from spatialep.operators.stats import value_midranks
    from tests.test_stat_jobs import midranks

    rnd = random.Random(12)
    rows = [(rnd.choice("xy"), float(rnd.randint(0, 40))) for _ in range(600)]
    df = spark.createDataFrame(rows, "k string, v double")
    counts = df.groupBy("k", "v").agg(F.count(F.lit(1)).alias("_c"))
    got = {(r.k, r.v): r._midrank for r in value_midranks(counts, ["k"], "v", block=7).collect()}
    for key in "xy":
        vals = [v for k, v in rows if k == key]
        for v, rank in zip(vals, midranks(vals)):
            assert got[(key, v)] == pytest.approx(rank)


def test_salted_pairing_splits_a_hot_group_and_keeps_every_pair_once(spark):
    from spatialep.operators.pairing import salted_pairs

    genes = spark.createDataFrame([("hot", f"g{i}") for i in range(200)] + [("cold", "g0")], "ens string, gene_id string")
    enhs = spark.createDataFrame([("hot", f"e{j}") for j in range(300)] + [("cold", "e0")], "ens string, enh_id string")
    pairs = salted_pairs(genes, enhs, ["ens"], "gene_id", pairs_per_task=1000)
    tagged = pairs.withColumn("_task", F.spark_partition_id())
    # observe the shuffle join itself: no broadcast, no coalescing of the tiny test partitions
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rows = tagged.collect()
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    hot = [r for r in rows if r.ens == "hot"]
    assert len(hot) == 200 * 300 and len({(r.gene_id, r.enh_id) for r in hot}) == 200 * 300
    assert len({r._task for r in hot}) > 1
    assert [(r.gene_id, r.enh_id) for r in rows if r.ens == "cold"] == [("g0", "e0")]

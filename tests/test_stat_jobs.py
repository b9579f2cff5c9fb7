"""Per-pair and per-group Mann-Whitney results against a direct Python computation."""

import math
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from spatialep import jobs
from spatialep.plans import facts as fact_plans
from spatialep.tables import read_table


def midranks(values):
    order = sorted(range(len(values)), key=lambda i: values[i])
    ranks = [0.0] * len(values)
    i = 0
    while i < len(order):
        j = i
        while j + 1 < len(order) and values[order[j + 1]] == values[order[i]]:
            j += 1
        for k in range(i, j + 1):
            ranks[order[k]] = (i + j) / 2 + 1
        i = j + 1
    return ranks


def mann_whitney(x, y):
    n1, n2 = len(x), len(y)
    ranks = midranks(list(x) + list(y))
    u = sum(ranks[:n1]) - n1 * (n1 + 1) / 2
    pooled = list(x) + list(y)
    ties = sum(pooled.count(v) ** 3 - pooled.count(v) for v in set(pooled))
    if min(n1, n2) <= 8 and ties == 0:
        lo = min(u, n1 * n2 - u)
        n = n1 + n2
        count = sum(1 for c in combinations(range(1, n + 1), n1) if sum(c) - n1 * (n1 + 1) / 2 <= lo)
        return u, min(1.0, 2 * count / math.comb(n, n1))
    n = n1 + n2
    sigma = math.sqrt(n1 * n2 / 12 * ((n + 1) - ties / (n * (n - 1))))
    z = (max(u, n1 * n2 - u) - n1 * n2 / 2 - 0.5) / sigma
    return u, min(1.0, math.erfc(z / math.sqrt(2)))


def test_pair_tests_match_direct_computation(spark, sf001):
    facts = read_table(spark, sf001, "distance_store")
    joined = fact_plans._ref_mod_join(facts).orderBy("gene_id", "enh_id", "project_id", "species").limit(150)
    tested = fact_plans.ref_mod_distribution_test(facts)
    rows = joined.join(tested, fact_plans._PAIR).collect()
    assert len(rows) == 150
    for r in rows:
        u, p = mann_whitney([v for v in r["dist_ref"] if v is not None], [v for v in r["dist_mod"] if v is not None])
        assert r["u"] == pytest.approx(u) and r["p"] == pytest.approx(p, rel=1e-9, abs=1e-12)


def test_small_samples_use_exact_distribution(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], [4.0, 5.0, 6.0]), ([1.0, 5.0], [2.0, 3.0, 4.0])],
                               "x array<double>, y array<double>")
    from spatialep.operators.stats import mann_whitney_arrays, mann_whitney_p

    mw = mann_whitney_arrays(F.col("x"), F.col("y"))
    rows = df.select(mw["u"].alias("u"), mann_whitney_p(mw["u"], mw["n1"], mw["n2"], mw["tie_term"]).alias("p"),
                     "x", "y").collect()
    for r in rows:
        assert (r["u"], r["p"]) == pytest.approx(mann_whitney(r["x"], r["y"]))


def test_linked_vs_unlinked_matches_direct_computation(spark, sf001):
    summary = jobs.gene_link_summary(spark, sf001).collect()
    result = {r["cell_line"]: r for r in jobs.linked_vs_unlinked_test(spark, sf001).collect()}
    for line in {r["cell_line"] for r in summary}:
        x = [r["min_dist"] for r in summary if r["cell_line"] == line and r["has_link"]]
        y = [r["min_dist"] for r in summary if r["cell_line"] == line and not r["has_link"]]
        got = result[line]
        if x and y:
            u, p = mann_whitney(x, y)
            assert got["u"] == pytest.approx(u) and got["p"] == pytest.approx(p, rel=1e-9)
        else:
            assert got["p"] is None and got["label"] is None


def test_enhancer_score_correlation_matches_numpy(spark, sf001):
    import numpy as np

    facts = read_table(spark, sf001, "distance_store").collect()
    result = jobs.enhancer_score_correlation(spark, sf001).collect()
    for r in result[:3]:
        xs, ys = [], []
        for f in facts:
            tok = f["ensemble_id"].split("_")
            variant = "mod" if tok[3] == "mod" else "ref"
            if (f["project_cell_lines"][0], tok[2], variant) == (r["cell_line"], r["species"], r["variant"]):
                xs.append(f["enh_score"])
                ys.append(f["avg_dist"])
        assert r["n"] == len(xs)
        assert r["r_avg"] == pytest.approx(np.corrcoef(xs, ys)[0, 1], rel=1e-9)
        slope, intercept = np.polyfit(xs, ys, 1)
        assert r["slope"] == pytest.approx(slope, rel=1e-6) and r["intercept"] == pytest.approx(intercept, rel=1e-6)


def test_gene_set_enrichment_matches_direct_computation(spark, sf001):
    specific = {r.gene_id for r in jobs.cell_specific_genes(spark, sf001).collect()}
    symbols = {r.symbol for r in jobs.map_gene_symbols(spark, sf001).collect() if r.gene_base in specific}
    n, big_n = len(symbols), 20000
    members = {}
    for r in read_table(spark, sf001, "term_members").collect():
        members.setdefault((r.library, r.term), set()).add(r.symbol)
    expected = {}
    for key, syms in members.items():
        k = len(syms & symbols)
        if k == 0:
            continue
        big_k = len(syms)
        p = sum(math.comb(big_k, i) * math.comb(big_n - big_k, n - i) for i in range(k, min(big_k, n) + 1))
        p /= math.comb(big_n, n)
        den = (big_k - k) * (n - k)
        odds = (k * (big_n - big_k - n + k)) / den if den else None
        expected[key] = (k, big_k, p, odds, sorted(syms & symbols))
    got = {(r.library, r.term): r for r in jobs.gene_set_enrichment(spark, sf001).collect()}
    assert set(got) == set(expected)
    for key, (k, big_k, p, odds, hits) in expected.items():
        r = got[key]
        assert (r.k, r.term_size, r.hits) == (k, big_k, hits)
        assert r.p == pytest.approx(p, rel=1e-9)
        assert (r.odds is None and odds is None) or r.odds == pytest.approx(odds)
    for lib in {k[0] for k in expected}:
        ps = sorted((got[k].p, k) for k in expected if k[0] == lib)
        m = len(ps)
        running = 1.0
        for rank in range(m, 0, -1):
            p, key = ps[rank - 1]
            running = min(running, p * m / rank)
            assert got[key].padj == pytest.approx(min(1.0, running), rel=1e-9)


def test_gene_bonferroni_mean_matches_direct_computation(spark, sf001):
    tests = jobs.ref_mod_distribution_test(spark, sf001).collect()
    groups = {}
    for r in tests:
        if r.p is not None:
            groups.setdefault((r.project_id, r.cell_line, r.species, r.gene_id), []).append(r.p)
    got = {(r.project_id, r.cell_line, r.species, r.gene_id): r for r in jobs.gene_bonferroni_mean(spark, sf001).collect()}
    assert set(got) == set(groups)
    for key, ps in groups.items():
        n = len(ps)
        assert got[key].n_pairs == n
        assert got[key].value == pytest.approx(sum(min(1.0, p * n) for p in ps) / n, rel=1e-9)

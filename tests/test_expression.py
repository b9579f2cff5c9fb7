"""Differential expression recovers planted effects in simulated negative-binomial counts."""

import numpy as np
import pytest

from spatialep.operators.kernels import nb_regression
from spatialep.plans.expression import differential_expression, size_factors


def simulate(spark, n_genes=300, reps=3, planted=20, fold=6.0, seed=1):
    # made-up counts: gene means log-normal, dispersion 0.05, library sizes differ by sample
    rnd = np.random.default_rng(seed)
    means = np.exp(rnd.normal(5.0, 1.0, size=n_genes))
    libs = {"HX11": [0.8, 1.0, 1.3], "WT05": [1.1, 0.7, 1.5]}
    up = set(range(planted))
    rows = []
    for line, factors in libs.items():
        for r, s in enumerate(factors[:reps], start=1):
            for g in range(n_genes):
                mu = means[g] * s * (fold if (line == "WT05" and g in up) else 1.0)
                disp = 0.05
                p = 1.0 / (1.0 + mu * disp)
                rows.append((f"G{g}.1", f"{line}_rep{r}", line, int(rnd.negative_binomial(1 / disp, p))))
    df = spark.createDataFrame(rows, "gene_id string, sample string, cell_line string, n_reads long")
    return df, up, libs


def test_planted_effects_are_recovered(spark):
    counts, up, libs = simulate(spark)
    de = {r.gene_id: r for r in differential_expression(counts).collect()}
    called = {g for g, r in de.items() if r.padj is not None and r.padj < 0.05 and abs(r.log2_fold_change) > 1}
    truth = {f"G{g}.1" for g in up}
    assert len(called & truth) >= 0.9 * len(truth)
    assert len(called - truth) <= 3
    assert all(de[g].log2_fold_change > 1.5 for g in truth)


def test_size_factors_follow_library_sizes(spark):
    counts, _, libs = simulate(spark, planted=0)
    sf = {r.sample: r.size_factor for r in size_factors(counts).collect()}
    expected = {f"{line}_rep{i + 1}": f for line, fs in libs.items() for i, f in enumerate(fs)}
    geo = np.exp(np.mean(np.log(list(expected.values()))))
    for sample, f in expected.items():
        assert sf[sample] == pytest.approx(f / geo, rel=0.08)


def test_scaling_one_sample_scales_its_factor(spark):
    counts, _, _ = simulate(spark, planted=0)
    from pyspark.sql import functions as F

    before = {r.sample: r.size_factor for r in size_factors(counts).collect()}
    scaled = counts.withColumn("n_reads", F.when(F.col("sample") == "HX11_rep1", F.col("n_reads") * 4)
                               .otherwise(F.col("n_reads")))
    after = {r.sample: r.size_factor for r in size_factors(scaled).collect()}
    ratio = (after["HX11_rep1"] / after["WT05_rep1"]) / (before["HX11_rep1"] / before["WT05_rep1"])
    assert ratio == pytest.approx(4.0, rel=0.05)


def log_likelihood(beta, y, size, group, alpha):
    mu = size * np.exp(beta[0] + beta[1] * group)
    return (y * np.log(alpha * mu / (1 + alpha * mu)) - np.log1p(alpha * mu) / alpha).sum()


def test_regression_equals_a_direct_search():
    rnd = np.random.default_rng(3)
    size, group = np.array([0.4, 1.0, 2.5, 0.7, 1.6, 3.0, 0.9]), np.array([0, 0, 0, 1, 1, 1, 1.0])
    alpha = rnd.uniform(0.01, 0.8, 12)
    y = rnd.negative_binomial(1 / alpha[:, None], 1 / (1 + alpha[:, None] * size * np.exp(rnd.uniform(3, 7, (12, 1)) + group))).astype("f8")
    y = np.maximum(y, 1)
    design = np.broadcast_to(np.stack([np.ones(7), group], 1), (12, 7, 2))
    beta, covariance = nb_regression(y, np.broadcast_to(size, y.shape), design, alpha)
    for k in range(12):
        best, step = np.array([np.log(y[k].mean()), 0.0]), 1.0
        while step > 1e-8:  # walk to the best neighbour, then look closer
            around = [best + step * np.array(d) for d in ((0, 0), (1, 0), (-1, 0), (0, 1), (0, -1), (1, -1), (-1, 1))]
            top = max(around, key=lambda b: log_likelihood(b, y[k], size, group, alpha[k]))
            best, step = (top, step) if top is not around[0] else (best, step / 2)
        assert beta[k] == pytest.approx(best, abs=1e-5)
        bend = 1e-3
        curve = [log_likelihood(beta[k] + [0, d], y[k], size, group, alpha[k]) for d in (-bend, 0, bend)]
        assert np.linalg.inv(covariance[k])[1, 1] == pytest.approx(-(curve[0] - 2 * curve[1] + curve[2]) / bend ** 2, rel=0.6)


def test_regression_of_silent_and_missing_samples():
    y = np.array([[0, 0, 0, 50, 60, 55.0], [9, np.nan, 11, 10, 9, np.nan], [0, 0, 0, 0, 0, 0]])
    design = np.broadcast_to(np.stack([np.ones(6), np.repeat([0, 1.0], 3)], 1), (3, 6, 2))
    beta, covariance = nb_regression(y, np.ones_like(y), design, np.full(3, 0.05))
    assert np.isfinite(beta).all() and np.isfinite(covariance).all()
    assert beta[0, 1] > 4 and abs(beta[1, 1]) < 0.2 and abs(beta[2, 1]) < 1e-6

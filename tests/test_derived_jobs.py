"""Jobs derived from differential expression and enrichment, against brute force over their inputs."""

import math

import numpy as np
import pytest

from spatialep import jobs
from spatialep.plans import enrichment, expression
from tests.test_stat_jobs import midranks


@pytest.fixture(scope="module")
def de_rows(spark, sf001):
    de = jobs.differential_expression(spark, sf001)
    return de, de.collect()


def test_expression_tables_follow_de_rows(spark, de_rows):
    de, rows = de_rows
    counts = {r.lfc_threshold: r for r in expression.expression_counts(de).collect()}
    for t in (1.0, 2.0):
        lfc = [(r.log2_fold_change, r.padj) for r in rows if r.log2_fold_change is not None]
        sig = [(x, p is not None and p < 0.05) for x, p in lfc]
        c = counts[t]
        assert c.n_above == sum(x > t for x, _ in lfc) and c.n_below == sum(x < -t for x, _ in lfc)
        assert c.n_within == sum(abs(x) <= t for x, _ in lfc)
        assert c.n_significant_up == sum(s and x > t for x, s in sig)
        assert c.n_significant_down == sum(s and x < -t for x, s in sig)
    significant = {(r.lfc_threshold, r.gene_id) for r in expression.significant_genes(de).collect()}
    assert significant == {(t, r.gene_id) for t in (1.0, 2.0) for r in rows
                           if r.padj is not None and r.padj < 0.05 and abs(r.log2_fold_change) > t}
    volcano = {r.gene_id: r for r in expression.volcano_table(de).collect()}
    for r in rows:
        v = volcano[r.gene_id]
        if r.padj is not None:
            assert v.neg_log10_padj == pytest.approx(-math.log10(max(r.padj, 1e-300)))
        sig = r.padj is not None and r.padj < 0.05
        want = ("up" if sig and r.log2_fold_change > 1 else "down" if sig and r.log2_fold_change < -1
                else "not_significant")
        assert v.regulation == want


def test_jumpers_and_correlation_follow_contrast_and_de(spark, sf001, de_rows):
    de, rows = de_rows
    summary = jobs.gene_link_summary(spark, sf001)
    from spatialep.plans import links

    contrast = links.gene_contrast(summary).collect()
    by_gene = {r.gene_id.split(".")[0]: r for r in rows}
    want = set()
    for c in contrast:
        d = by_gene.get(c.gene_id)
        if d is None or d.padj is None or not d.padj < 0.05:
            continue
        if c.class_move.startswith("Increased") and d.log2_fold_change < -1:
            want.add((c.gene_id, "HX11"))
        if c.class_move.startswith("Decreased") and d.log2_fold_change > 1:
            want.add((c.gene_id, "WT05"))
    got = {(r.gene_id, r.more_expressed_in) for r in jobs.jumper_genes(spark, sf001).collect()}
    assert got == want
    xs, ys = [], []
    for c in contrast:
        d = by_gene.get(c.gene_id)
        if (c.class_move != "No change" and d is not None and d.padj is not None and d.padj < 0.05
                and abs(d.log2_fold_change) > 1):
            xs.append(c.diff)
            ys.append(d.log2_fold_change)
    row = jobs.distance_expression_correlation(spark, sf001).first()
    assert row.n == len(xs)
    if len(xs) >= 3:
        assert row.pearson_r == pytest.approx(np.corrcoef(xs, ys)[0, 1])
        assert row.spearman_rho == pytest.approx(np.corrcoef(midranks(xs), midranks(ys))[0, 1])


def test_top_terms_follow_enrichment(spark, sf001):
    enriched = jobs.gene_set_enrichment(spark, sf001)
    rows = enriched.collect()
    list_size = jobs._enrichment(spark, sf001)[1]
    got = {(r.library, r.by, r.position): r.term for r in enrichment.top_terms(enriched, list_size).collect()}
    for lib in {r.library for r in rows}:
        terms = [r for r in rows if r.library == lib]
        by_p = sorted(terms, key=lambda r: (r.padj, r.term))[:10]
        by_c = sorted(terms, key=lambda r: (r.combined is None, -(r.combined or 0.0), r.term))[:10]
        assert [got[(lib, "padj", i + 1)] for i in range(len(by_p))] == [r.term for r in by_p]
        assert [got[(lib, "combined", i + 1)] for i in range(len(by_c))] == [r.term for r in by_c]

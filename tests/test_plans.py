"""Plan shape: no cartesian products or row-at-a-time Python on the core paths, pushdown and pruning
reach the scan, and results do not depend on the number of shuffle partitions."""

import contextlib
import io

from spatialep import jobs
from spatialep.plans import calculation
from spatialep.plans import facts as fact_plans
from spatialep.tables import read_table
from tests.compare import diff_rows


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


def test_calculation_plan_has_no_cartesian_or_row_python(spark, sf001):
    inputs = [read_table(spark, sf001, n) for n in ("project_requests", "ensemble_heads", "ensemble_beads",
                                                      "enhancer_atlas", "gene_annotation", "gtf_lines")]
    facts = calculation.calculate_distances(*inputs)["facts"]
    text = plan_text(facts, "extended")
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in text
    physical = text[text.index("== Physical Plan =="):]
    pairing = physical.index("_salt")
    assert "Join" in physical[:pairing] and "Exchange" not in physical[:pairing], "pairs are shuffled again"


def test_ranking_scan_is_pruned_and_filtered(spark, sf001):
    df = fact_plans.rank_gene_shift(read_table(spark, sf001, "distance_store"))
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(ensemble_id), IsNotNull(gene_type), EqualTo(gene_type,protein_coding)]" in text
    assert "ReadSchema: struct<project_cell_lines:array<string>,ensemble_id:string,gene_id:string," \
           "gene_type:string,avg_dist:double>" in text
    assert "TakeOrderedAndProject" in text


def test_only_arrow_batched_python_in_tests(spark, sf001):
    df = fact_plans.ref_mod_distribution_test(read_table(spark, sf001, "distance_store"))
    text = plan_text(df)
    assert "ArrowEvalPython" in text and "BatchEvalPython" not in text


def test_results_do_not_depend_on_partitioning(spark, sf001):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = {n: getattr(jobs, n)(spark, sf001).collect() for n in ("gene_link_summary", "order_links_by_distance")}
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = {n: getattr(jobs, n)(spark, sf001).collect() for n in one}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for name in one:
        assert not diff_rows(one[name], many[name]), name

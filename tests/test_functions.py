"""Column functions: region parsing and algebra, labels, documents, distributions."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spatialep.functions.labels import class_move, significance_label
from spatialep.functions.regions import difference, hull, parse_region
from spatialep.operators.distributions import exact_quantiles, histogram
from spatialep.sources.store import conform_documents


def test_parse_region(spark):
    df = spark.createDataFrame([("chr1:100-200",), ("2:5-9",), ("chr1:a-9",), ("chr1:-5-9",), ("chr1:9-9",), ("x",)],
                               "t string")
    p = parse_region(F.col("t"))
    rows = df.select(*[v.alias(k) for k, v in p.items()]).collect()
    assert [tuple(r) for r in rows] == [
        ("chr1", 100, 200, None), ("chr2", 5, 9, None), (None, None, None, "not_integer"),
        (None, None, None, "malformed"), (None, None, None, "start_not_before_end"), (None, None, None, "malformed")]


@pytest.mark.parametrize("a,b,h,d", [
    ((10, 20), (0, 30), (0, 30), (None, None)),      # covered
    ((10, 20), (30, 40), (10, 40), (10, 20)),        # disjoint: unchanged
    ((10, 40), (20, 30), (10, 40), (10, 40)),        # b strictly inside: unchanged
    ((10, 30), (0, 20), (0, 30), (20, 30)),          # left overlap trimmed
    ((10, 30), (20, 40), (10, 40), (10, 20)),        # right overlap trimmed
])
def test_region_algebra(spark, a, b, h, d):
    row = spark.range(1).select(
        *[c.alias(n) for c, n in zip(hull(F.lit(a[0]), F.lit(a[1]), F.lit(b[0]), F.lit(b[1])), ("hs", "he"))],
        *[c.alias(n) for c, n in zip(difference(F.lit(a[0]), F.lit(a[1]), F.lit(b[0]), F.lit(b[1])), ("ds", "de"))]
    ).first()
    assert (row.hs, row.he) == h and (row.ds, row.de) == d


def test_labels(spark):
    df = spark.createDataFrame([(0.0005,), (0.005,), (0.02,), (0.2,), (None,)], "p double")
    assert [r[0] for r in df.select(significance_label(F.col("p"))).collect()] == ["***", "**", "*", "ns", None]
    moves = spark.createDataFrame([("small", "large"), ("mid", "small"), ("mid", "mid")], "a string, b string")
    assert [r[0] for r in moves.select(class_move(F.col("a"), F.col("b"))).collect()] == [
        "Increased (small to large)", "Decreased (mid to small)", "No change"]


def test_conform_documents_tolerates_missing_fields(spark):
    # made-up documents
    docs = spark.createDataFrame([('{"a": 1, "b": {"c": "x", "d": [1.5, 2]}}',), ('{"a": 2}',), ("not json",)],
                                 "doc string")
    out = conform_documents(docs, "doc", "a long, b struct<c:string, d:array<double>>").collect()
    assert out[0].a == 1 and out[0].b.d == [1.5, 2.0]
    assert out[1].a == 2 and out[1].b is None
    assert out[2].a is None


def test_quantiles_and_histogram_match_numpy(spark):
    rnd = np.random.default_rng(5)
    vals = np.round(rnd.gamma(2.0, 1.0, size=200), 3)
    vals[:5] = vals.max()
    df = spark.createDataFrame([("g", float(v)) for v in vals], "k string, v double")
    q = exact_quantiles(df, ["k"], "v", {"q25": 0.25, "med": 0.5, "q33": 0.33})
    row = q.first()
    assert row.q25 == pytest.approx(np.percentile(vals, 25)) and row.med == pytest.approx(np.median(vals))
    assert row.q33 == pytest.approx(np.percentile(vals, 33))
    hist = histogram(df, ["k"], "v", q, 10).first().hist
    assert hist == list(np.histogram(vals, bins=10, range=(vals.min(), vals.max()))[0])
    same = spark.createDataFrame([("g", 1.0)] * 4, "k string, v double")
    assert histogram(same, ["k"], "v", exact_quantiles(same, ["k"], "v", {"m": 0.5}), 10).first().hist == [4] + [0] * 9

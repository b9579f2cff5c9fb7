"""Per-row array statistics on distance arrays, as higher-order SQL functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_abs_diff(a: Column, b: Column) -> Column:
    """Element-wise ``|a[k] - b[k]|``; callers check that lengths match."""
    return F.zip_with(a, b, lambda x, y: F.abs(x - y))


def array_moments(a: Column) -> Column:
    """struct(n, mean, var) of the non-null elements: count, mean and population variance.

    Two passes with plain double sums, the second around the mean. Select the
    struct as a column before reading several of its fields, so that it is
    computed once. Mean and variance of an empty array are null.
    """
    def around_mean(v):
        n = F.size(v)
        mean = F.aggregate(v, F.lit(0.0), lambda s, x: s + x, lambda s: F.try_divide(s, n))
        return F.get(F.transform(F.array(mean), lambda m: F.struct(
            n.alias("n"), m.alias("mean"),
            F.aggregate(v, F.lit(0.0), lambda s, x: s + (x - m) * (x - m), lambda s: F.try_divide(s, n)).alias("var"))), 0)

    # an array of one element binds a value that the function uses several times
    return F.get(F.transform(F.array(F.array_compact(a)), around_mean), 0)


def array_mean(a: Column) -> Column:
    """Mean of the non-null elements; null for an empty array."""
    return array_moments(a)["mean"]


def array_var_pop(a: Column) -> Column:
    """Population variance of the non-null elements; null for an empty array."""
    return array_moments(a)["var"]


def euclidean(p: Column, q: Column) -> Column:
    """Distance between two ``struct<x, y, z>`` points, computed in double."""
    dx = p["x"].cast("double") - q["x"].cast("double")
    dy = p["y"].cast("double") - q["y"].cast("double")
    dz = p["z"].cast("double") - q["z"].cast("double")
    return F.sqrt(dx * dx + dy * dy + dz * dz)

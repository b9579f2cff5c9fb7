"""Interval joins with a position-bucket key.

Catalyst plans a range predicate only as a residual filter on an equi-join,
so joining features to regions (or segments) on chromosome alone compares
every feature with every region of that chromosome. The joins below add a genomic bin to the
equi-join key: each region (or segment) is repeated once per bin it touches, and
each feature is matched only against the regions sharing its bin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BUCKET = 1_000_000
DEFAULT_BIN = 131_072
LEVELS = 4
# Thousands of ensembles may cover one region; so many of them are joined in one task.
CROWD = 1000


def _buckets(start: Column, end: Column, width: int) -> Column:
    return F.sequence(F.floor(start / width).cast("bigint"), F.floor(end / width).cast("bigint"))


def _nested_bin(start: Column, end: Column, width: int) -> Column:
    """The smallest bin that holds both positions: its level and number in one value."""
    found = F.lit(LEVELS).cast("bigint")
    for level in reversed(range(LEVELS)):
        number = F.floor(start / (width * 8 ** level)).cast("bigint")
        found = F.when(number == F.floor(end / (width * 8 ** level)), number * (LEVELS + 1) + level).otherwise(found)
    return found


def _touched_bins(start: Column, end: Column, width: int) -> Column:
    """The bins of every level that an interval touches."""
    def numbered(level: int) -> Column:
        return F.transform(_buckets(start, end, width * 8 ** level), lambda n: n * (LEVELS + 1) + level)

    return F.concat(*map(numbered, range(LEVELS)), F.array(F.lit(LEVELS).cast("bigint")))


def contained_in(features: DataFrame, regions: DataFrame, keys: list[str],
                 f_start: str, f_end: str, r_start: str, r_end: str,
                 width: int = DEFAULT_BIN) -> DataFrame:
    """Features lying wholly inside a region (``r_start <= f_start`` and ``f_end <= r_end``).

    ``keys`` are equi-join columns present in both inputs (e.g. dataset and
    chromosome). Bins are nested, each level eight times as wide as the one
    below. A feature is kept once, in the smallest bin that holds it; a region is
    repeated for all bins that it touches, so each match is found exactly once.
    Where more than ``CROWD`` regions share a bin, they are divided over several
    tasks and only the features of that bin are repeated.
    """
    r = regions.withColumn("_bin", F.explode(_touched_bins(F.col(r_start), F.col(r_end), width)))
    crowded = r.groupBy(*keys, "_bin").agg(F.ceil(F.count(F.lit(1)) / CROWD).cast("int").alias("_slices")).filter("_slices > 1")
    r = r.join(crowded, [*keys, "_bin"], "left").withColumn(
        "_slice", F.coalesce(F.pmod(F.xxhash64(*regions.columns), "_slices").cast("int"), F.lit(0))).drop("_slices")
    f = features.withColumn("_bin", _nested_bin(F.col(f_start), F.col(f_end), width)).join(
        crowded, [*keys, "_bin"], "left").withColumn(
        "_slice", F.explode(F.sequence(F.lit(0), F.coalesce("_slices", F.lit(1)) - 1))).drop("_slices")
    cond = (F.col(r_start) <= F.col(f_start)) & (F.col(f_end) <= F.col(r_end))
    return f.join(r, [*keys, "_bin", "_slice"]).filter(cond).drop("_bin", "_slice")


def overlapping(features: DataFrame, segments: DataFrame, keys: list[str],
                f_start: str, f_end: str, s_start: str, s_end: str,
                width: int = DEFAULT_BUCKET) -> DataFrame:
    """(feature, segment) pairs overlapping as half-open intervals: ``f_s < s_e`` and ``s_s < f_e``.

    Both sides are replicated over the buckets they touch; a pair is kept only
    in the first bucket the two share, so each overlap appears once.
    """
    f = features.withColumn("_bucket", F.explode(_buckets(F.col(f_start), F.col(f_end) - 1, width)))
    s = segments.withColumn("_bucket", F.explode(_buckets(F.col(s_start), F.col(s_end) - 1, width)))
    first_shared = F.floor(F.greatest(F.col(f_start), F.col(s_start)) / width) == F.col("_bucket")
    cond = (F.col(f_start) < F.col(s_end)) & (F.col(s_start) < F.col(f_end)) & first_shared
    return f.join(s, [*keys, "_bucket"]).filter(cond).drop("_bucket")


def points_in(points: DataFrame, segments: DataFrame, keys: list[str], pos: str,
              s_start: str, s_end: str, width: int = DEFAULT_BUCKET) -> DataFrame:
    """(point, segment) pairs with ``s_start <= pos <= s_end`` (both bounds inclusive)."""
    p = points.withColumn("_bucket", F.floor(F.col(pos) / width).cast("bigint"))
    s = segments.withColumn("_bucket", F.explode(_buckets(F.col(s_start), F.col(s_end), width)))
    cond = (F.col(s_start) <= F.col(pos)) & (F.col(pos) <= F.col(s_end))
    return p.join(s, [*keys, "_bucket"]).filter(cond).drop("_bucket")

"""Distribution summaries: exact quantiles, fixed-width histograms and density curves per group."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Linearly interpolated quantiles (position (n-1)q) per group.

    Values are pre-aggregated to (value, frequency) so the aggregation buffer
    of a group holds distinct values only.
    """
    freq = df.filter(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_f"))
    names = list(probs)
    q = F.percentile(F.col(value), [probs[n] for n in names], F.col("_f"))
    agg = freq.groupBy(*keys).agg(q.alias("_q"), F.sum("_f").alias("n"),
                                  F.min(value).alias("min_value"), F.max(value).alias("max_value"))
    return agg.select(*keys, "n", "min_value", "max_value",
                      *[F.get("_q", i).alias(nm) for i, nm in enumerate(names)])


def histogram(df: DataFrame, keys: list[str], value: str, bounds: DataFrame, bins: int = 10) -> DataFrame:
    """Counts in ``bins`` equal-width bins from min_value to max_value (last bin closed).

    ``bounds`` holds one row per group with ``min_value`` and ``max_value``.
    When they are equal every value falls in the first bin.
    """
    width = (F.col("max_value") - F.col("min_value")) / F.lit(float(bins))
    raw = F.floor((F.col(value) - F.col("min_value")) / width) + 1
    bucket = F.when(F.col("max_value") == F.col("min_value"), F.lit(1)).otherwise(
        F.least(F.lit(bins), F.greatest(F.lit(1), raw))).cast("int")
    per_bin = (df.filter(F.col(value).isNotNull())
               .join(bounds.select(*keys, "min_value", "max_value"), keys)
               .groupBy(*keys, bucket.alias("_b")).agg(F.count(F.lit(1)).alias("_n")))
    as_map = F.map_from_entries(F.collect_list(F.struct("_b", "_n")))
    return per_bin.groupBy(*keys).agg(as_map.alias("_m")).select(
        *keys, F.transform(F.sequence(F.lit(1), F.lit(bins)),
                           lambda i: F.coalesce(F.element_at("_m", i), F.lit(0).cast("bigint"))).alias("hist"))


def density_curve(df: DataFrame, keys: list[str], value: str, least: int = 3, points: int = 100) -> DataFrame:
    """Gaussian kernel density of ``value`` per group at ``points`` equally spaced places.

    The bandwidth is the sample standard deviation times n^(-1/5), and the curve
    reaches two bandwidths beyond the extremes. Groups with fewer than ``least``
    values or with equal values only have no curve. Each row meets every place,
    but the sums are formed before anything is shuffled.
    """
    known = df.filter(F.col(value).isNotNull())
    groups = known.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp(value).alias("_s"), F.min(value).alias("_low"), F.max(value).alias("_high"))
    width = F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    groups = groups.filter((F.col("_n") >= least) & (F.col("_low") < F.col("_high"))).withColumn("_h", width)
    low, high = F.col("_low") - 2 * F.col("_h"), F.col("_high") + 2 * F.col("_h")
    placed = groups.withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1)))).withColumn(
        "x", low + (high - low) * F.col("point") / (points - 1)).select(*keys, "point", "x", "_n", "_h")
    away = (F.col("x") - F.col(value)) / F.col("_h")
    near = F.exp(-away * away / 2) / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))
    # one row per group and place: broadcast when its measured size allows
    return known.select(*keys, value).join(placed, keys).groupBy(*keys, "point").agg(
        F.first("x").alias("x"), F.sum(near).alias("density"))

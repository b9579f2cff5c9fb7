"""Ordering operators: top-k and a distributed row number.

A global ``Window.orderBy`` or a window partitioned by a low-cardinality key
sends every row of a group to one task. ``ranked_rows`` instead range-
partitions the rows by (group, order), numbers them inside each range, and
adds the row counts of the earlier ranges, so no task holds more than one
range whatever the group sizes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatialep.session import freeze

_POS_BITS = 33  # monotonically_increasing_id keeps the partition index above bit 33


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first k rows by ``order`` with a 1-based rank (per-partition top-k, then merge)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def ranked_rows(df: DataFrame, group: list[str], order: list[Column], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add a 1-based row number per ``group`` by ``order``, without a per-group task.

    ``order`` must make the order total (end with unique columns).
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(g) for g in group] + list(order)
    staged = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
              .withColumn("_mid", F.monotonically_increasing_id()))
    staged = freeze(staged)
    located = staged.withColumns({
        "_part": F.shiftright(F.col("_mid"), _POS_BITS),
        "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
    })
    spans = located.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # One row per (group, range); Spark broadcasts it when its measured size allows.
    joined = located.join(offsets.select(*group, "_part", "_offset", "_first"), [*group, "_part"])
    rank = (F.col("_offset") + F.col("_pos") - F.col("_first") + 1).cast("int")
    return joined.withColumn(rank_col, rank).drop("_mid", "_part", "_pos", "_offset", "_first")


def union_cohorts(frames: dict[str, DataFrame], label: str = "cohort") -> DataFrame:
    """Bag union of same-shaped frames, each tagged with its label."""
    tagged = [df.withColumn(label, F.lit(name)) for name, df in frames.items()]
    out = tagged[0]
    for df in tagged[1:]:
        out = out.unionByName(df)
    return out

"""Statistical tests and correlations as Spark plans.

Test statistics (rank sums, tie terms, moments) are computed with built-in
aggregates and array functions on the JVM. Only the final tail probability of
each test, which needs ``erfc``, an exact rank-sum distribution, or an
incomplete beta function, is evaluated in an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from spatialep.operators import kernels


def _nullable(values: np.ndarray) -> pd.Series:
    """NaN results (undefined tests) become SQL nulls."""
    return pd.Series(values, dtype="Float64").mask(np.isnan(values))


def _floats(s: pd.Series) -> np.ndarray:
    return pd.to_numeric(s, errors="coerce").to_numpy(dtype=float, na_value=np.nan)


@pandas_udf(DoubleType())
def _mw_p(u: pd.Series, n1: pd.Series, n2: pd.Series, ties: pd.Series) -> pd.Series:
    return _nullable(kernels.mann_whitney_p(_floats(u), _floats(n1), _floats(n2), _floats(ties)))


@pandas_udf(DoubleType())
def _corr_p(r: pd.Series, n: pd.Series) -> pd.Series:
    return _nullable(kernels.correlation_p(_floats(r), _floats(n)))


@pandas_udf(DoubleType())
def _erfc_udf(x: pd.Series) -> pd.Series:
    return _nullable(kernels.erfc(_floats(x)))


# Marked nondeterministic so the optimizer never moves a predicate on their
# result below the Arrow evaluation that produces it.
_mw_p = _mw_p.asNondeterministic()
_corr_p = _corr_p.asNondeterministic()
_erfc_udf = _erfc_udf.asNondeterministic()


@pandas_udf(StructType([StructField("h", DoubleType()), StructField("p", DoubleType()), StructField("closest", IntegerType())]))
def _kruskal(values: pd.Series, groups: pd.Series) -> pd.DataFrame:
    size = values.map(len).to_numpy()
    if not len(size):
        return pd.DataFrame({"h": [], "p": [], "closest": []})
    h, p, closest = kernels.kruskal_wallis(np.concatenate(values.to_numpy()), np.concatenate(groups.to_numpy()),
                                           np.repeat(np.arange(len(size)), size), len(size))
    return pd.DataFrame({"h": h, "p": p, "closest": closest})


def kruskal_wallis(values: Column, groups: Column) -> Column:
    """struct(h, p, closest) of a Kruskal-Wallis test between the groups (numbered from 0) of an array's values.

    ``closest`` is the group with the smallest mean. No value may be null.
    """
    return _kruskal(values, groups)


def mann_whitney_p(u: Column, n1: Column, n2: Column, tie_term: Column) -> Column:
    """Two-sided Mann-Whitney p-value from U, sample sizes and sum(t^3 - t)."""
    return _mw_p(u.cast("double"), n1.cast("double"), n2.cast("double"), tie_term.cast("double"))


def correlation_p(r: Column, n: Column) -> Column:
    """Two-sided p-value of a correlation coefficient from n pairs."""
    return _corr_p(r.cast("double"), n.cast("double"))


def erfc(x: Column) -> Column:
    """Complementary error function of a column (Arrow-batched)."""
    return _erfc_udf(x.cast("double"))


def mann_whitney_arrays(x: Column, y: Column) -> Column:
    """struct(n1, n2, u, tie_term) of a Mann-Whitney test between two arrays (null elements ignored).

    The pooled values are sorted once, tagged by sample; one pass over the
    sorted array closes each run of equal values, adding the run's mid-rank
    for every x member to R_x and t^3 - t to the tie term. ``u`` is
    R_x - n1(n1+1)/2. Select the struct as a column before reading its fields,
    so that arrays are sorted once.
    """
    xs = F.filter(x, lambda v: v.isNotNull())
    ys = F.filter(y, lambda v: v.isNotNull())
    tagged = F.array_sort(F.concat(
        F.transform(xs, lambda v: F.struct(v.cast("double").alias("v"), F.lit(1).alias("is_x"))),
        F.transform(ys, lambda v: F.struct(v.cast("double").alias("v"), F.lit(0).alias("is_x")))))
    zero = F.struct(F.lit(0).alias("i"), F.lit(None).cast("double").alias("prev"), F.lit(0).alias("run"),
                    F.lit(0).alias("run_x"), F.lit(0.0).alias("rx"), F.lit(0.0).alias("ties"))

    def close(acc):
        """R_x and tie-term contributions of the run ending at position acc.i."""
        first = acc["i"] - acc["run"] + 1
        mid = (first + acc["i"]) / F.lit(2.0)
        run = acc["run"].cast("double")
        return acc["rx"] + acc["run_x"] * mid, acc["ties"] + run * run * run - run

    def step(acc, e):
        same = acc["prev"].isNotNull() & (e["v"] == acc["prev"])
        rx_closed, ties_closed = close(acc)
        return F.struct(
            (acc["i"] + 1).alias("i"), e["v"].alias("prev"),
            F.when(same, acc["run"] + 1).otherwise(F.lit(1)).alias("run"),
            F.when(same, acc["run_x"] + e["is_x"]).otherwise(e["is_x"]).alias("run_x"),
            F.when(same, acc["rx"]).otherwise(rx_closed).alias("rx"),
            F.when(same, acc["ties"]).otherwise(ties_closed).alias("ties"))

    def finish(acc):
        rx, ties = close(acc)
        n1 = F.size(xs)
        return F.struct(n1.alias("n1"), F.size(ys).alias("n2"), (rx - n1 * (n1 + 1) / F.lit(2.0)).alias("u"),
                        ties.alias("tie_term"))

    return F.aggregate(tagged, zero, step, finish)


def value_midranks(counts: DataFrame, keys: list[str], value: str, count: str = "_c",
                   block: int = 100_000) -> DataFrame:
    """Mid-rank of each distinct ``value`` per group from a table of (keys, value, count).

    Values are numbered with the distributed row number; the count of smaller
    values is a running sum inside blocks of ``block`` values plus the total
    of all earlier blocks, so no window holds more than one block.
    Adds ``_before`` (rows with smaller values) and ``_midrank``.
    """
    from spatialep.operators.ranking import ranked_rows

    ordered = ranked_rows(counts, keys, [F.col(value).asc()], "_ord").withColumn(
        "_blk", F.floor((F.col("_ord") - 1) / F.lit(block)).cast("long"))
    sums = ordered.groupBy(*keys, "_blk").agg(F.sum(count).alias("_bs"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    # one row per (group, block): small
    offsets = sums.withColumn("_boff", F.coalesce(F.sum("_bs").over(earlier), F.lit(0))).select(
        *keys, "_blk", "_boff")
    inside = Window.partitionBy(*keys, "_blk").orderBy("_ord").rowsBetween(Window.unboundedPreceding, -1)
    return (ordered.withColumn("_in", F.coalesce(F.sum(count).over(inside), F.lit(0)))
            .join(offsets, [*keys, "_blk"])
            .withColumn("_before", F.col("_boff") + F.col("_in"))
            .withColumn("_midrank", F.col("_before") + (F.col(count) + F.lit(1)) / F.lit(2.0))
            .drop("_ord", "_blk", "_in", "_boff"))


def mann_whitney_groups(df: DataFrame, keys: list[str], flag: str, value: str) -> DataFrame:
    """Mann-Whitney test per key group: ``value`` where ``flag`` against where not.

    Values are first reduced to counts per distinct value, then given
    mid-ranks by ``value_midranks``.
    """
    counts = (df.filter(F.col(value).isNotNull() & F.col(flag).isNotNull())
              .groupBy(*keys, value)
              .agg(F.count_if(F.col(flag)).alias("c1"), F.count_if(~F.col(flag)).alias("c0"))
              .withColumn("_c", F.col("c1") + F.col("c0")))
    ranked = value_midranks(counts, keys, value)
    midrank = F.col("_midrank")
    per = ranked.groupBy(*keys).agg(
        F.sum("c1").alias("n1"), F.sum("c0").alias("n2"),
        F.sum(F.col("c1") * midrank).alias("r1"),
        F.sum(F.pow(F.col("_c").cast("double"), 3) - F.col("_c")).alias("tie_term"))
    u = F.col("r1") - F.col("n1") * (F.col("n1") + 1) / F.lit(2.0)
    both = (F.col("n1") > 0) & (F.col("n2") > 0)
    return per.select(
        *keys, "n1", "n2",
        F.when(both, u).alias("u"),
        mann_whitney_p(F.when(both, u), F.col("n1"), F.col("n2"), F.col("tie_term")).alias("p"))


def pearson(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Pearson r, its p-value and n per group; null r and p when n < 3 or a column is constant."""
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull())
    agg = pairs.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)).alias("r"))
    r = F.when(F.col("n") >= 3, F.col("r"))
    return agg.select(*keys, "n", r.alias("r"), correlation_p(r, F.col("n")).alias("p"))


def spearman(df: DataFrame, keys: list[str], x: str, y: str) -> DataFrame:
    """Spearman rho (Pearson on mid-ranks) with its p-value per group."""
    pairs = df.filter(F.col(x).isNotNull() & F.col(y).isNotNull()).select(*keys, x, y)

    def ranks(col: str, name: str) -> DataFrame:
        counts = pairs.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_c"))
        return value_midranks(counts, keys, col).select(*keys, col, F.col("_midrank").alias(name))

    ranked = pairs.join(ranks(x, "_rx"), [*keys, x]).join(ranks(y, "_ry"), [*keys, y])
    return pearson(ranked, keys, "_rx", "_ry")


def benjamini_hochberg(df: DataFrame, keys: list[str], p: str, out: str = "padj",
                       block: int = 100_000) -> DataFrame:
    """Benjamini-Hochberg adjusted p-values within each key group.

    Running minimum of p * m / rank from the largest p down, capped at 1.
    Rows with a null p keep a null adjusted value and do not count in m.
    Ranks come from the distributed row number; the running minimum is taken
    inside blocks of ``block`` consecutive ranks and combined with the minimum
    of all later blocks, so no window holds more than one block.
    """
    from spatialep.operators.ranking import ranked_rows

    has_p = df.filter(F.col(p).isNotNull())
    no_p = df.filter(F.col(p).isNull()).withColumn(out, F.lit(None).cast("double"))
    ranked = ranked_rows(has_p, keys, [F.col(p).asc()], "_rank")
    m = ranked.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    scaled = (ranked.join(m, keys)
              .withColumn("_v", F.col(p) * F.col("_m") / F.col("_rank"))
              .withColumn("_blk", F.floor((F.col("_rank") - 1) / F.lit(block)).cast("long")))
    blocks = scaled.groupBy(*keys, "_blk").agg(F.min("_v").alias("_bmin"))
    later = Window.partitionBy(*keys).orderBy(F.col("_blk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # one row per (group, block): small
    tails = blocks.withColumn("_after", F.min("_bmin").over(later)).select(*keys, "_blk", "_after")
    within = Window.partitionBy(*keys, "_blk").orderBy(F.col("_rank").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    adjusted = (scaled.withColumn("_run", F.min("_v").over(within)).join(tails, [*keys, "_blk"])
                .withColumn(out, F.least(F.lit(1.0), F.least(F.col("_run"), F.coalesce("_after", F.col("_run"))))))
    return adjusted.drop("_rank", "_m", "_v", "_blk", "_run", "_after").unionByName(no_p)


def linear_fit(df: DataFrame, keys: list[str], x: str, y: str, fitted: str = "fitted") -> DataFrame:
    """Least-squares line ``y = intercept + slope * x`` per group, with each row's fitted value."""
    coef = df.groupBy(*keys).agg(F.regr_slope(y, x).alias("slope"), F.regr_intercept(y, x).alias("intercept"))
    return df.join(coef, keys).withColumn(fitted, F.col("intercept") + F.col("slope") * F.col(x))

"""Gene-set over-representation of a gene list (hypergeometric test per term)."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType

from spatialep.operators import kernels
from spatialep.operators.stats import benjamini_hochberg
from spatialep.session import written

BACKGROUND = 20000


@pandas_udf(DoubleType())
def _hyper_sf(k: pd.Series, big_n: pd.Series, big_k: pd.Series, n: pd.Series) -> pd.Series:
    return pd.Series(kernels.hypergeom_sf(k.to_numpy(), big_n.to_numpy(), big_k.to_numpy(), n.to_numpy()))


_hyper_sf = _hyper_sf.asNondeterministic()


def gene_set_enrichment(symbols: DataFrame, members: DataFrame, background: int = BACKGROUND) -> DataFrame:
    """Per (library, term) with at least one hit: k, K, p, BH padj, odds ratio, combined score, hits."""
    # The gene list and the tested terms are small and used several times.
    genes = written(symbols.select("symbol").dropna().distinct(), "enriched_genes")
    n = genes.count()
    terms = members.select("library", "term", "symbol").distinct()
    sizes = terms.groupBy("library", "term").agg(F.count(F.lit(1)).alias("term_size"))
    hits = terms.join(genes, "symbol").groupBy("library", "term").agg(
        F.count(F.lit(1)).alias("k"), F.sort_array(F.collect_list("symbol")).alias("hits"))
    j = hits.join(sizes, ["library", "term"])
    big_n, kk, big_k = F.lit(background), F.col("k"), F.col("term_size")
    j = j.withColumn("p", _hyper_sf(kk.cast("long"), big_n.cast("long"), big_k.cast("long"), F.lit(n).cast("long")))
    odds = F.try_divide((kk * (big_n - big_k - F.lit(n) + kk)).cast("double"),
                        ((big_k - kk) * (F.lit(n) - kk)).cast("double"))
    odds = F.when(((big_k - kk) * (F.lit(n) - kk)) != 0, odds)
    j = j.withColumn("odds", odds).withColumn("combined", -F.log(F.col("p")) * F.col("odds"))
    adjusted = benjamini_hochberg(written(j, "tested_terms"), ["library"], "p", "padj")
    return written(adjusted.select("library", "term", "k", "term_size", "p", "padj", "odds", "combined", "hits"), "enriched_terms"), n


def top_terms(enriched: DataFrame, list_size: int, k: int = 10) -> DataFrame:
    """The first k terms per library by padj ascending and by combined score descending."""
    by_p = Window.partitionBy("library").orderBy(F.col("padj").asc_nulls_last(), F.col("term").asc())
    by_c = Window.partitionBy("library").orderBy(F.col("combined").desc_nulls_last(), F.col("term").asc())
    a = enriched.withColumn("position", F.row_number().over(by_p)).filter(F.col("position") <= k).withColumn(
        "by", F.lit("padj"))
    b = enriched.withColumn("position", F.row_number().over(by_c)).filter(F.col("position") <= k).withColumn(
        "by", F.lit("combined"))
    return a.unionByName(b).select(
        "library", "by", F.col("position").cast("int").alias("position"), "term", "padj", "combined",
        F.size("hits").cast("int").alias("n_hits"),
        (F.size("hits") / F.lit(float(list_size)) if list_size else F.lit(None).cast("double")).alias("hit_share"))



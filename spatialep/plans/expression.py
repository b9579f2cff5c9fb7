"""Differential expression between two cell lines, expressed as Spark aggregates.

The model follows the negative-binomial approach of DESeq (Anders & Huber
2010) and DESeq2 (Love, Huber & Anders 2014) in a form that distributes:

* size factors by the median-of-ratios method;
* gene-wise dispersions by Cox-Reid adjusted maximum likelihood over a
  grid, a trend ``a0 + a1 / mean`` fitted across genes (only its two
  coefficients and the prior width reach the driver), and maximum a
  posteriori dispersions under a log-normal prior around the trend;
* a negative-binomial regression on the condition with the size factors as
  offsets, solved for a batch of genes at once, and a Wald test of its log2 fold
  change;
* Benjamini-Hochberg adjustment.

Every step is a groupBy, join or Arrow batch over genes; no gene matrix is collected.
Numbers will differ from the DESeq2 package (no outlier refit or
independent filtering). Fold changes are always target over baseline.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StructField, StructType

from spatialep.functions.ids import gene_base
from spatialep.operators import kernels
from spatialep.operators.stats import benjamini_hochberg, erfc, pearson, spearman
from spatialep.session import freeze

BASELINE, TARGET = "HX11", "WT05"
ALPHA = 0.05


def size_factors(counts: DataFrame, lines: tuple[str, ...] = (BASELINE, TARGET)) -> DataFrame:
    """Median over genes (positive in every sample) of count / geometric mean of the gene."""
    c = counts.filter(F.col("cell_line").isin(*lines))
    n_samples = c.select("sample").distinct().count()
    per_gene = c.groupBy("gene_id").agg(
        F.count_if(F.col("n_reads") > 0).alias("_pos"), F.avg(F.log(F.col("n_reads").cast("double"))).alias("_lg"))
    usable = per_gene.filter(F.col("_pos") == n_samples).select("gene_id", "_lg")
    ratios = c.join(usable, "gene_id").select(
        "sample", "cell_line", (F.col("n_reads") / F.exp("_lg")).alias("_r"))
    return ratios.groupBy("sample", "cell_line").agg(F.percentile("_r", 0.5).alias("size_factor"))


LOG_ALPHA_GRID = np.linspace(math.log(1e-8), math.log(10.0), 121)  # dispersion search grid (natural log)
_PROFILE_SCHEMA = ("gene_id string, mean_base double, mean_target double, base_mean double, "
                   "_y array<double>, _sf array<double>, _g array<int>, _disp_gene double, _ll array<double>")


def _dispersion_profiles(batches):
    """Per gene: the dispersion likelihood over the grid and its maximiser (Arrow batches of genes)."""
    for pdf in batches:
        if pdf.empty:
            continue
        width = int(pdf["_y"].map(len).max())
        y = np.full((len(pdf), width), np.nan)
        mu = np.full((len(pdf), width), np.nan)
        grp = np.full((len(pdf), width), np.nan)
        for i, (ys, ss, gs, mb, mt) in enumerate(zip(pdf["_y"], pdf["_sf"], pdf["_g"], pdf["mean_base"],
                                                     pdf["mean_target"])):
            k = len(ys)
            y[i, :k] = ys
            grp[i, :k] = gs
            mu[i, :k] = np.asarray(ss) * np.where(np.asarray(gs) == 1, mt, mb)
        ll = kernels.nb_dispersion_profile(y, mu, grp, LOG_ALPHA_GRID)
        best = np.exp(LOG_ALPHA_GRID[ll.argmax(axis=1)])
        out = pdf[["gene_id", "mean_base", "mean_target", "base_mean", "_y", "_sf", "_g"]].copy()
        out["_disp_gene"] = best
        out["_ll"] = list(ll)
        yield out


@pandas_udf(StructType([StructField("lfc", DoubleType()), StructField("se", DoubleType())]))
def _fold_change(y: pd.Series, size: pd.Series, group: pd.Series, dispersion: pd.Series) -> pd.DataFrame:
    """Log2 fold change of the condition and its standard error, from one regression per gene."""
    counts, sizes, groups = (pd.DataFrame(c.tolist()).to_numpy("f8") for c in (y, size, group))
    design = np.stack([np.ones_like(groups), np.nan_to_num(groups)], axis=2)
    beta, covariance = kernels.nb_regression(counts, sizes, design, dispersion.to_numpy("f8"))
    return pd.DataFrame({"lfc": beta[:, 1], "se": np.sqrt(covariance[:, 1, 1])}) / math.log(2.0)


def differential_expression(counts: DataFrame, baseline: str = BASELINE, target: str = TARGET) -> DataFrame:
    """Negative-binomial Wald test of target against baseline per gene, with BH-adjusted p-values.

    Gene-wise dispersions maximise the Cox-Reid adjusted likelihood over a
    grid; a trend
    ``a0 + a1 / mean`` is fitted across genes, and each gene's final
    dispersion maximises its likelihood plus a log-normal prior centred on
    the trend, whose width comes from the spread of gene-wise values. The fold
    change is the condition's coefficient in a regression with that dispersion.
    Likelihoods and regressions run in Python, on Arrow batches of genes.
    """
    c = counts.filter(F.col("cell_line").isin(baseline, target))
    sf = size_factors(c, (baseline, target))
    q = c.join(sf.select("sample", "size_factor"), "sample").withColumn(
        "_q", F.col("n_reads") / F.col("size_factor"))
    n_samples = sf.count()
    is_target = (F.col("cell_line") == target).cast("int")
    per_gene = q.groupBy("gene_id").agg(
        F.avg(F.when(F.col("cell_line") == baseline, F.col("_q"))).alias("mean_base"),
        F.avg(F.when(F.col("cell_line") == target, F.col("_q"))).alias("mean_target"),
        F.collect_list(F.col("n_reads").cast("double")).alias("_y"),
        F.collect_list(F.col("size_factor")).alias("_sf"),
        F.collect_list(is_target).alias("_g"))
    per_gene = per_gene.withColumn("base_mean", (F.col("mean_base") + F.col("mean_target")) / 2.0)
    expressed = F.coalesce(F.col("base_mean") > 0, F.lit(False))  # unknown if a cell line has no reads of the gene
    tested_genes = per_gene.filter(expressed)
    profiles = freeze(tested_genes.mapInPandas(_dispersion_profiles, _PROFILE_SCHEMA))

    fit_rows = profiles.filter((F.col("base_mean") > 1) & (F.col("_disp_gene") > 1e-7))
    coef = fit_rows.agg(F.regr_intercept("_disp_gene", 1.0 / F.col("base_mean")).alias("a0"),
                        F.regr_slope("_disp_gene", 1.0 / F.col("base_mean")).alias("a1")).first()
    a0 = coef["a0"] if coef["a0"] is not None else 0.1
    a1 = coef["a1"] if coef["a1"] is not None else 0.0
    trend = F.greatest(F.lit(1e-8), F.lit(a0) + F.lit(a1) / F.col("base_mean"))
    resid = F.log(F.col("_disp_gene")) - F.log(trend)
    spread = fit_rows.agg(F.var_samp(resid)).first()[0]
    expected = kernels.trigamma(max(n_samples - 2, 1) / 2.0)
    prior_var = max((spread or 0.0) - expected, 0.25)
    grid = F.array(*[F.lit(float(v)) for v in LOG_ALPHA_GRID])
    penalised = F.zip_with("_ll", grid, lambda ll, la: F.struct(
        (ll - (la - F.log(trend)) * (la - F.log(trend)) / F.lit(2.0 * prior_var)).alias("score"),
        la.alias("log_alpha")))
    with_disp = profiles.withColumn("dispersion", F.exp(F.array_max(penalised)["log_alpha"]))

    tested = with_disp.withColumn("_fit", _fold_change("_y", "_sf", "_g", "dispersion")).withColumn(
        "log2_fold_change", F.col("_fit.lfc")).withColumn("lfc_se", F.col("_fit.se")).withColumn(
        "stat", F.col("log2_fold_change") / F.col("lfc_se"))
    tested = tested.withColumn("pvalue", erfc(F.abs(F.col("stat")) / math.sqrt(2.0)))
    untested = per_gene.filter(~expressed).select(
        "gene_id", "base_mean", "mean_base", "mean_target", *[F.lit(None).cast("double").alias(n) for n in (
            "dispersion", "log2_fold_change", "lfc_se", "stat", "pvalue")])
    cols = ["gene_id", "base_mean", "mean_base", "mean_target", "dispersion", "log2_fold_change", "lfc_se", "stat",
            "pvalue"]
    both = tested.select(*cols).unionByName(untested.select(*cols)).withColumn(
        "_contrast", F.lit(f"{target}_vs_{baseline}"))
    adjusted = benjamini_hochberg(both, ["_contrast"], "pvalue", "padj")
    return adjusted.select(*cols, "padj")


def significant_genes(de: DataFrame, thresholds=(1.0, 2.0), alpha: float = ALPHA) -> DataFrame:
    """Genes with padj < alpha and |log2 fold change| > t, for each threshold t."""
    t = F.explode(F.array(*[F.lit(float(x)) for x in thresholds])).alias("lfc_threshold")
    return de.select("*", t).filter((F.col("padj") < alpha) & (F.abs("log2_fold_change") > F.col("lfc_threshold"))) \
        .select("lfc_threshold", "gene_id", "log2_fold_change", "padj")


def volcano_table(de: DataFrame, lfc: float = 1.0, alpha: float = ALPHA) -> DataFrame:
    """Per gene: -log10 adjusted p (floored at 1e-300, null if untested) and up / down / not-significant class."""
    sig = F.col("padj") < alpha
    cls = (F.when(sig & (F.col("log2_fold_change") > lfc), "up")
           .when(sig & (F.col("log2_fold_change") < -lfc), "down").otherwise("not_significant"))
    return de.select("gene_id", "log2_fold_change", "padj",
                     F.when(F.col("padj").isNotNull(), -F.log10(F.greatest(F.col("padj"), F.lit(1e-300)))).alias("neg_log10_padj"),
                     cls.alias("regulation"))


def expression_counts(de: DataFrame, thresholds=(1.0, 2.0), alpha: float = ALPHA) -> DataFrame:
    """Per fold-change threshold: genes above, below and within it, and significant up and down."""
    t = F.explode(F.array(*[F.lit(float(x)) for x in thresholds])).alias("lfc_threshold")
    x = de.filter(F.col("log2_fold_change").isNotNull()).select("*", t)
    lfc, thr = F.col("log2_fold_change"), F.col("lfc_threshold")
    sig = F.coalesce(F.col("padj") < alpha, F.lit(False))
    return x.groupBy("lfc_threshold").agg(
        F.count_if(lfc > thr).alias("n_above"), F.count_if(lfc < -thr).alias("n_below"),
        F.count_if(F.abs(lfc) <= thr).alias("n_within"),
        F.count_if(sig & (lfc > thr)).alias("n_significant_up"),
        F.count_if(sig & (lfc < -thr)).alias("n_significant_down"),
        F.count_if(~(sig & (F.abs(lfc) > thr))).alias("n_other"))


def jumper_genes(contrast: DataFrame, de: DataFrame, lfc: float = 1.0, alpha: float = ALPHA,
                 baseline: str = BASELINE, target: str = TARGET,
                 moves: list[str] | None = None) -> DataFrame:
    """Genes more expressed in the line where their distance class is smaller.

    ``Increased`` moves (target class larger) pair with higher expression in
    the baseline (fold change below -lfc); ``Decreased`` moves with higher
    expression in the target (above lfc). ``moves`` restricts the class moves
    considered (e.g. ``["Increased (small to large)"]``); all by default.
    """
    d = de.select(gene_base("gene_id").alias("gene_id"), "log2_fold_change", "padj")
    c = contrast.select("gene_id", "class_move", "diff")
    if moves is not None:
        c = c.filter(F.col("class_move").isin(*moves))
    j = c.join(d, "gene_id")
    sig = F.col("padj") < alpha
    up_base = F.col("class_move").startswith("Increased") & (F.col("log2_fold_change") < -lfc)
    up_target = F.col("class_move").startswith("Decreased") & (F.col("log2_fold_change") > lfc)
    return j.filter(sig & (up_base | up_target)).select(
        "gene_id", "class_move", "diff", "log2_fold_change", "padj",
        F.when(up_base, F.lit(baseline)).otherwise(F.lit(target)).alias("more_expressed_in"))


def distance_expression_correlation(contrast: DataFrame, de: DataFrame, lfc: float = 1.0,
                                    alpha: float = ALPHA) -> DataFrame:
    """Spearman and Pearson correlation of closest-distance change with fold change.

    Over significant genes whose distance class changes between the lines.
    """
    d = de.filter((F.col("padj") < alpha) & (F.abs("log2_fold_change") > lfc)).select(
        gene_base("gene_id").alias("gene_id"), "log2_fold_change")
    j = (contrast.filter(F.col("class_move") != "No change").select("gene_id", "diff").join(d, "gene_id")
         .withColumn("_all", F.lit("significant_class_changes")))
    p = pearson(j, ["_all"], "diff", "log2_fold_change").select(
        "_all", "n", F.col("r").alias("pearson_r"), F.col("p").alias("pearson_p"))
    s = spearman(j, ["_all"], "diff", "log2_fold_change").select(
        "_all", F.col("r").alias("spearman_rho"), F.col("p").alias("spearman_p"))
    return p.join(s, "_all", "full").select(F.col("_all").alias("gene_set"), "n", "pearson_r", "pearson_p",
                                            "spearman_rho", "spearman_p")

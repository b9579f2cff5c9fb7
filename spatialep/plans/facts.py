"""Analyses of stored distance facts: cohort means, rankings, filters and checks.

Every job here reads the distance store with column pruning; only the
reference-versus-modified comparisons touch the per-model ``dist`` arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatialep.functions.arrays import array_abs_diff, array_moments
from spatialep.functions.cohort import with_cohort
from spatialep.functions.ids import gene_base
from spatialep.functions.regions import parse_region
from spatialep.operators.intervals import contained_in
from spatialep.operators.ranking import top_k
from spatialep.operators.stats import (benjamini_hochberg, correlation_p, kruskal_wallis, linear_fit,
                                       mann_whitney_arrays, mann_whitney_p)
from spatialep.session import written
from spatialep.sources.links import parse_link_calls


def gene_mean_distance(facts: DataFrame) -> DataFrame:
    """Unweighted mean of avg_dist per (cell line, species, variant, gene)."""
    return (with_cohort(facts.select("project_cell_lines", "ensemble_id", "gene_id", "avg_dist"))
            .groupBy("cell_line", "species", "variant", "gene_id")
            .agg(F.avg("avg_dist").alias("mean_dist"), F.count(F.lit(1)).alias("n_rows")))


def rank_gene_shift(facts: DataFrame, a: str = "HX11", b: str = "KM27", species: str = "Nean",
                    variant: str = "ref", gene_type: str | None = "protein_coding",
                    k: int | None = 100) -> DataFrame:
    """Genes whose mean enhancer distance differs most between two cell lines.

    One conditional aggregation computes both cell lines' means in a single
    shuffle (partial aggregation happens map-side); the top k is a
    per-partition top-k merged on one task.
    """
    f = with_cohort(facts.select("project_cell_lines", "ensemble_id", "gene_id", "gene_type", "avg_dist"))
    cond = F.col("cell_line").isin(a, b) & (F.col("species") == species) & (F.col("variant") == variant)
    if gene_type is not None:
        cond = cond & (F.col("gene_type") == gene_type)
    means = f.filter(cond).groupBy("gene_id").agg(
        F.avg(F.when(F.col("cell_line") == a, F.col("avg_dist"))).alias("mean_a"),
        F.avg(F.when(F.col("cell_line") == b, F.col("avg_dist"))).alias("mean_b"))
    shifted = means.filter(F.col("mean_a").isNotNull() & F.col("mean_b").isNotNull()).withColumn(
        "abs_diff", F.abs(F.col("mean_a") - F.col("mean_b")))
    order = [F.col("abs_diff").desc(), F.col("gene_id").asc()]
    if k is None:
        from spatialep.operators.ranking import ranked_rows
        ranked = ranked_rows(shifted.withColumn("_g", F.lit(0)), ["_g"], order).drop("_g")
    else:
        ranked = top_k(shifted, order, k)
    return ranked.select("rank", "gene_id", "mean_a", "mean_b", "abs_diff")


def filter_cohort(facts: DataFrame, rules: list[tuple[str | None, str]]) -> DataFrame:
    """Facts matching any (project id or None, literal ensemble-id prefix) rule."""
    cond = F.lit(False)
    for project, prefix in rules:
        rule = F.col("ensemble_id").startswith(F.lit(prefix))
        if project is not None:
            rule = rule & (F.col("project_id") == project)
        cond = cond | rule
    return facts.filter(cond).select("project_id", "ensemble_id", "region_id", "gene_id", "enh_id",
                                     "avg_dist")


def lookup_by_keys(facts: DataFrame, keys: DataFrame, columns: list[str] | None = None,
                   mode: str = "or") -> DataFrame:
    """Facts selected by a key table whose rows are each an AND of equalities on their columns.

    ``or`` keeps facts matching some key row (a semi-join), ``nor`` facts
    matching none (an anti-join), ``and`` facts matching every key row, which
    is possible only when the key table has a single distinct row.
    ``columns`` projects the result.
    """
    on = keys.columns
    distinct = keys.distinct()
    if mode == "or":
        out = facts.join(distinct, on, "left_semi")
    elif mode == "nor":
        out = facts.join(distinct, on, "left_anti")
    elif mode == "and":
        single = distinct.count() == 1
        out = facts.join(distinct, on, "left_semi") if single else facts.limit(0)
    else:
        raise ValueError(f"unknown lookup mode {mode!r}")
    return out.select(*columns) if columns else out


def facts_for_link_keys(facts: DataFrame, links: DataFrame) -> DataFrame:
    """Facts whose (unversioned gene, enhancer) is a link of any cell line."""
    keys = parse_link_calls(links).select("gene_base", "enh_id")
    f = facts.select("project_id", "ensemble_id", "region_id", "gene_id", "enh_id", "avg_dist").withColumn(
        "gene_base", gene_base("gene_id"))
    return lookup_by_keys(f, keys, ["project_id", "ensemble_id", "region_id", "gene_id", "enh_id", "avg_dist"])


_PAIR = ["project_id", "cell_line", "species", "region_id", "gene_id", "enh_id"]


def _ref_mod_join(facts: DataFrame, value: str = "dist", name: str = "dist", also: tuple[str, ...] = ()) -> DataFrame:
    """SQL expression ``value`` of each pair in the reference and in the variant genome, as ``<name>_ref`` and ``<name>_mod``.

    ``also`` names further columns that are taken from the reference fact.
    """
    f = with_cohort(facts.select("project_id", "project_cell_lines", "ensemble_id", "region_id",
                                 "gene_id", "enh_id", F.expr(value).alias("_value"), *also))
    ref = f.filter(F.col("variant") == "ref").select(*_PAIR, F.col("_value").alias(f"{name}_ref"), *also)
    mod = f.filter(F.col("variant") == "mod").select(*_PAIR, F.col("_value").alias(f"{name}_mod"))
    return ref.join(mod, _PAIR)


def compare_ref_mod(facts: DataFrame, also: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Per pair, ref against mod distance arrays; and the pairs rejected for unequal lengths.

    ``also`` names columns of the reference fact that the result carries.

    The rejected pairs are found from the lengths alone, so their arrays are not shuffled again.
    """
    rejected = _ref_mod_join(facts, "size(dist)", "n").filter(F.col("n_ref") != F.col("n_mod"))
    joined = _ref_mod_join(facts, also=also)
    d = array_abs_diff(F.col("dist_ref"), F.col("dist_mod"))
    moments = joined.filter(F.size("dist_ref") == F.size("dist_mod")).select(
        *_PAIR, *also, array_moments(F.col("dist_ref")).alias("_ref"), array_moments(F.col("dist_mod")).alias("_mod"),
        array_moments(d).alias("_diff"))
    result = moments.select(*_PAIR, *also, *[F.col(f"_{side}.{of}").alias(f"{name}_{side}") for side in ("ref", "mod", "diff")
                                      for of, name in (("mean", "avg"), ("var", "var"))])
    return result, rejected


def ref_mod_distribution_test(facts: DataFrame) -> DataFrame:
    """Two-sided Mann-Whitney test per pair between its ref and mod distance arrays."""
    joined = _ref_mod_join(facts)
    stats = joined.select(*_PAIR, mann_whitney_arrays(F.col("dist_ref"), F.col("dist_mod")).alias("_t")).select(
        *_PAIR, "_t.*")
    ok = (F.col("n1") > 0) & (F.col("n2") > 0)
    return stats.select(
        *_PAIR, F.when(ok, F.col("u")).alias("u"),
        mann_whitney_p(F.when(ok, F.col("u")), F.col("n1"), F.col("n2"), F.col("tie_term")).alias("p"))


def gene_bonferroni_mean(tests: DataFrame) -> DataFrame:
    """Mean of min(1, p * n) over each gene's n pair tests.

    Counted first (partial aggregation), joined back, then averaged, so a gene
    with very many pairs is spread over tasks instead of sitting in one window.
    """
    key = ["project_id", "cell_line", "species", "gene_id"]
    t = tests.filter(F.col("p").isNotNull()).select(*key, "p")
    counts = t.groupBy(*key).agg(F.count(F.lit(1)).alias("_n"))
    return (t.join(counts, key).groupBy(*key).agg(
        F.count(F.lit(1)).cast("int").alias("n_pairs"),
        F.avg(F.least(F.lit(1.0), F.col("p") * F.col("_n"))).alias("value")))


def facts_in_regions(facts: DataFrame, regions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Facts whose gene and enhancer both lie inside a region given as text (column ``region_text``); and rejected texts.

    A text such as ``7:1200000-3400000`` names a chromosome, with or without ``chr``,
    and whole numbers, the first smaller. Repeated texts count once.
    """
    # written, since Spark would otherwise parse every repeat of a text before it drops the repeats
    parsed = written(regions.select("region_text").distinct(), "region_texts").select("region_text", *[c.alias(k) for k, c in parse_region(F.col("region_text")).items()])
    f = facts.filter(F.col("gene_chr") == F.col("enh_chr")).select(
        "project_id", "ensemble_id", "region_id", "gene_id", "enh_id", "avg_dist", F.col("gene_chr").alias("chromosome"),
        F.least("gene_start", "enh_start").alias("_from"), F.greatest("gene_end", "enh_end").alias("_to"))
    found = contained_in(f, parsed.filter("reason IS NULL").drop("reason"), ["chromosome"], "_from", "_to", "start", "end")
    return (found.select("region_text", "project_id", "ensemble_id", "region_id", "gene_id", "enh_id", "avg_dist"),
            parsed.filter("reason IS NOT NULL").select("region_text", "reason"))


def region_mismatches(facts: DataFrame) -> DataFrame:
    """Pairs modelled under different regions in the two species, per cell line."""
    f = (with_cohort(facts.select("project_cell_lines", "ensemble_id", "region_id", "gene_id", "enh_id"))
         .filter(F.col("variant") == "ref"))

    def side(sp, name):
        return (f.filter(F.col("species") == sp)
                .select("cell_line", "gene_id", "enh_id", F.col("region_id").alias(name)).distinct())

    pairs = (side("Nean", "region_nean").join(side("Deni", "region_deni"), ["cell_line", "gene_id", "enh_id"])
             .filter(F.col("region_nean") != F.col("region_deni")))
    counts = pairs.groupBy("cell_line").agg(F.count(F.lit(1)).alias("n_cell_line"))
    # one row per cell line: broadcast, so the few cell-line keys do not funnel rows into few tasks
    return pairs.join(F.broadcast(counts), "cell_line").select(
        "cell_line", "gene_id", "enh_id", "region_nean", "region_deni", "n_cell_line")


def top_variant_shift(compared: DataFrame, a: str = "HX11", b: str = "KM27", species: str = "Nean",
                      k: int = 100) -> DataFrame:
    """Top k genes by the difference between two cell lines in mean ref-versus-mod shift."""
    c = compared.filter((F.col("species") == species) & F.col("cell_line").isin(a, b))
    shifts = c.groupBy("gene_id").agg(
        F.avg(F.when(F.col("cell_line") == a, F.col("avg_diff"))).alias("shift_a"),
        F.avg(F.when(F.col("cell_line") == b, F.col("avg_diff"))).alias("shift_b"))
    both = shifts.filter(F.col("shift_a").isNotNull() & F.col("shift_b").isNotNull()).withColumn(
        "abs_diff", F.abs(F.col("shift_a") - F.col("shift_b")))
    ranked = top_k(both, [F.col("abs_diff").desc(), F.col("gene_id").asc()], k)
    return ranked.select("rank", "gene_id", "shift_a", "shift_b", "abs_diff")


def score_shift_fit(facts: DataFrame) -> DataFrame:
    """The shift between both genomes that an enhancer's score predicts, by one line for each project, cohort and region.

    Without different scores in a region there is no line, and the fitted values are null.
    """
    group = ["project_id", "cell_line", "species", "region_id"]
    compared = written(compare_ref_mod(facts, also=("enh_score",))[0].select(*_PAIR, "enh_score", "avg_diff", "var_diff"), "score_shift")
    fitted = linear_fit(compared, group, "enh_score", "avg_diff", "fitted_avg_diff").drop("slope", "intercept")
    fitted = linear_fit(fitted, group, "enh_score", "var_diff", "fitted_var_diff")
    return fitted.select(*_PAIR, "enh_score", "avg_diff", "fitted_avg_diff", "var_diff", "fitted_var_diff")


def cell_line_distance_test(facts: DataFrame) -> DataFrame:
    """Kruskal-Wallis test of each pair's distances between cell lines, over all models of all its facts.

    Pairs measured in one cell line only are left out. ``padj`` corrects for all
    pairs of a species and genome. A pair's values meet in one row; they are as
    many as it has models.
    """
    pair = ["species", "variant", "region_id", "gene_id", "enh_id"]
    f = with_cohort(facts.select("project_cell_lines", "ensemble_id", "region_id", "gene_id", "enh_id",
                                 F.array_compact("dist").alias("values")))
    met = f.filter((F.size("values") > 0) & F.col("cell_line").isNotNull()).groupBy(*pair).agg(
        F.array_sort(F.collect_set("cell_line")).alias("lines"), F.collect_list(F.struct("cell_line", "values")).alias("_facts"))
    of_line = F.flatten(F.transform("_facts", lambda f: F.array_repeat(
        F.array_position(F.col("lines"), f["cell_line"]).cast("int") - 1, F.size(f["values"]))))
    tested = met.filter(F.size("lines") > 1).select(
        *pair, "lines", F.flatten("_facts.values").alias("values"), of_line.alias("of_line")).select(
        *pair, "lines", F.size("values").cast("bigint").alias("n_values"), kruskal_wallis(F.col("values"), F.col("of_line")).alias("_t"))
    adjusted = benjamini_hochberg(tested.select(
        *pair, F.size("lines").alias("n_lines"), "n_values", "_t.h", "_t.p",
        F.get("lines", F.col("_t.closest")).alias("closest_line")), ["species", "variant"], "p")
    return adjusted.select(*pair, "n_lines", "n_values", "h", "p", "padj", "closest_line")


def enhancer_score_correlation(facts: DataFrame) -> DataFrame:
    """Per cohort: Pearson r of enhancer score with mean and variance of distance, and a fitted line."""
    key = ["cell_line", "species", "variant"]
    f = with_cohort(facts.select("project_cell_lines", "ensemble_id", "enh_score", "avg_dist", "var_dist"))
    f = f.filter(F.col("enh_score").isNotNull() & F.col("avg_dist").isNotNull() & F.col("var_dist").isNotNull())

    def r(y):
        return F.try_divide(F.covar_pop("enh_score", y), F.stddev_pop("enh_score") * F.stddev_pop(y))

    agg = f.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n"), r("avg_dist").alias("_ra"), r("var_dist").alias("_rv"),
        F.regr_slope("avg_dist", "enh_score").alias("slope"),
        F.regr_intercept("avg_dist", "enh_score").alias("intercept"),
        F.var_pop("enh_score").alias("_vx"))
    ra = F.when(F.col("n") >= 3, F.col("_ra"))
    rv = F.when(F.col("n") >= 3, F.col("_rv"))
    x_var = F.col("_vx") > 0
    return agg.select(
        *key, "n", ra.alias("r_avg"),
        correlation_p(ra, F.col("n")).alias("p_avg"),
        rv.alias("r_var"),
        correlation_p(rv, F.col("n")).alias("p_var"),
        F.when(x_var, F.col("slope")).alias("slope"),
        F.when(x_var, F.col("intercept")).alias("intercept"))


def gene_bead_annotation(facts: DataFrame, symbols: DataFrame) -> DataFrame:
    """Distinct gene coordinates and bead positions per ensemble, with the gene symbol."""
    cols = ["ensemble_id", "gene_id", "gene_start", "gene_end", "gene_TSS_pos", "gene_model_position",
            "gene_model_coloring_start", "gene_model_coloring_end"]
    genes = facts.select(*cols).distinct()
    return genes.join(symbols.select("gene_id", "symbol"), "gene_id", "left").select(*cols, "symbol")

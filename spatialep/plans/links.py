"""Distances against known enhancer-gene links.

The chain mirrors how the analysis is read: stored reference-genome facts of
one species are filtered to protein-coding genes, a linear-distance limit and
a per-cohort distance cutoff, flagged against the link calls of the same cell
line, summarised per gene, classed by closest-enhancer distance, and compared
between cell lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spatialep.functions.cohort import with_cohort
from spatialep.functions.ids import gene_base
from spatialep.functions.labels import class_move, link_status, significance_label
from spatialep.operators.distributions import density_curve, exact_quantiles, histogram
from spatialep.operators.ranking import ranked_rows
from spatialep.operators.stats import mann_whitney_groups
from spatialep.sources.links import link_keys, parse_link_calls

# Minimum mean distance kept per (cell line, species); pairs at or below it are
# treated as unresolved by the structure models.
DEFAULT_CUTOFFS = (
    ("HX11", "Nean", 1.12), ("HX11", "Deni", 1.27),
    ("KM27", "Nean", 0.74), ("KM27", "Deni", 0.81),
    ("WT05", "Nean", 1.58), ("WT05", "Deni", 1.49),
)
CLASSES = ("small", "mid", "large")


def cutoff_table(spark, cutoffs=DEFAULT_CUTOFFS) -> DataFrame:
    """The per-(cell line, species) distance cutoffs as a DataFrame."""
    return spark.createDataFrame(list(cutoffs), "cell_line string, species string, cutoff double")


def flag_linked_pairs(facts: DataFrame, links: DataFrame, how: str = "left") -> DataFrame:
    """Every fact with ``has_link``: the exact pair is a link call of the same cell line.

    ``how="full"`` also returns links matching no fact, with their keys and
    null fact columns.
    """
    keys = link_keys(parse_link_calls(links)).withColumn("has_link", F.lit(True))
    f = facts.select("project_id", "ensemble_id", "region_id", "enh_id", "avg_dist",
                     F.get("project_cell_lines", 0).alias("cell_line"),
                     gene_base("gene_id").alias("gene_base"))
    if how not in ("left", "full"):
        raise ValueError(f"unsupported join {how!r}")
    return f.join(keys, ["cell_line", "gene_base", "enh_id"], how).select(
        "project_id", "ensemble_id", "cell_line", "region_id",
        F.col("gene_base").alias("gene_id"), "enh_id",
        F.col("avg_dist").alias("dist_avg_dist"),
        F.coalesce("has_link", F.lit(False)).alias("has_link"))


def prepared_link_pairs(facts: DataFrame, links: DataFrame, species: str = "Nean",
                        gene_type: str = "protein_coding", max_bp: int = 1_000_000,
                        cutoffs: DataFrame | None = None) -> DataFrame:
    """Reference-genome facts of one species, filtered and flagged against links."""
    cut = cutoffs if cutoffs is not None else cutoff_table(facts.sparkSession)
    f = (with_cohort(facts.select("project_id", "ensemble_id", "region_id", "gene_id", "enh_id",
                                  "avg_dist", "gene_type", "enh_tSS_distance", "project_cell_lines"))
         .filter((F.col("variant") == "ref") & (F.col("species") == species)
                 & (F.col("gene_type") == gene_type) & (F.col("enh_tSS_distance") < max_bp)))
    # One row per (cell line, species): a bounded parameter table.
    f = f.join(F.broadcast(cut), ["cell_line", "species"]).filter(F.col("avg_dist") > F.col("cutoff"))
    keys = link_keys(parse_link_calls(links)).withColumn("has_link", F.lit(True))
    f = f.withColumn("gene_base", gene_base("gene_id"))
    return f.join(keys, ["cell_line", "gene_base", "enh_id"], "left").select(
        "project_id", "ensemble_id", "cell_line", "region_id",
        F.col("gene_base").alias("gene_id"), "enh_id", "avg_dist",
        F.coalesce("has_link", F.lit(False)).alias("has_link"))


def gene_link_summary(prepared: DataFrame) -> DataFrame:
    """Per (cell line, gene): mean, min and max of avg_dist, pair count, and whether any pair is linked."""
    return prepared.groupBy("cell_line", "gene_id").agg(
        F.avg("avg_dist").alias("avg_dist"), F.min("avg_dist").alias("min_dist"),
        F.max("avg_dist").alias("max_dist"), F.count(F.lit(1)).alias("n_pairs"),
        F.bool_or("has_link").alias("has_link"))


def _classed_genes(summary: DataFrame) -> DataFrame:
    """The summary with each gene's class and its cell line's cuts and extremes of min_dist."""
    cuts = exact_quantiles(summary, ["cell_line"], "min_dist", {"q1": 0.33, "q2": 0.66})
    cls = (F.when(F.col("min_dist") <= F.col("q1"), "small")
           .when(F.col("min_dist") <= F.col("q2"), "mid").otherwise("large"))
    # One row per cell line.
    return summary.join(F.broadcast(cuts.drop("n")), "cell_line").withColumn("distance_class", cls)


def distance_class(summary: DataFrame) -> DataFrame:
    """small / mid / large by the 0.33 and 0.66 quantiles of min_dist within each cell line."""
    return _classed_genes(summary).select("cell_line", "gene_id", "min_dist", "q1", "q2", "distance_class")


def _genes_in_both(genes: DataFrame, a: str, b: str, columns: list[str]) -> DataFrame:
    """Genes of both cell lines with their columns as structs ``a`` and ``b``, from one aggregation.

    ``genes`` has one row per cell line and gene.
    """
    def of(line):
        return F.max(F.when(F.col("cell_line") == line, F.struct(*columns)))

    return (genes.filter(F.col("cell_line").isin(a, b) & F.col("gene_id").isNotNull())
            .groupBy("gene_id").agg(of(a).alias("a"), of(b).alias("b"))
            .filter(F.col("a").isNotNull() & F.col("b").isNotNull()))


def closest_enhancer(prepared: DataFrame) -> DataFrame:
    """Per (cell line, gene): the smallest mean distance and its enhancer (ties to the smallest id)."""
    best = F.min(F.struct("avg_dist", "enh_id")).alias("_b")
    return prepared.groupBy("cell_line", "gene_id").agg(best).select(
        "cell_line", "gene_id", F.col("_b.enh_id").alias("enh_id"), F.col("_b.avg_dist").alias("min_dist"))


def flag_linked_marginal(prepared: DataFrame, links: DataFrame) -> DataFrame:
    """Per pair: its gene in some link, its enhancer in some link, and both (not necessarily one link)."""
    parsed = parse_link_calls(links)
    genes = parsed.select("cell_line", F.col("gene_base").alias("gene_id")).distinct().withColumn(
        "gene_in_link", F.lit(True))
    enhs = parsed.select("cell_line", "enh_id").distinct().withColumn("enh_in_link", F.lit(True))
    out = (prepared.join(genes, ["cell_line", "gene_id"], "left")
           .join(enhs, ["cell_line", "enh_id"], "left")
           .withColumn("gene_in_link", F.coalesce("gene_in_link", F.lit(False)))
           .withColumn("enh_in_link", F.coalesce("enh_in_link", F.lit(False))))
    return out.select("project_id", "ensemble_id", "region_id", "gene_id", "enh_id", "has_link",
                      "gene_in_link", "enh_in_link",
                      (F.col("gene_in_link") & F.col("enh_in_link")).alias("marginal_link"))


def _side(prepared: DataFrame, line: str, tag: str) -> DataFrame:
    return prepared.filter(F.col("cell_line") == line).select(
        "region_id", "gene_id", "enh_id",
        F.col("ensemble_id").alias(f"ensemble_{tag}"), F.col("avg_dist").alias(f"avg_{tag}"),
        F.col("has_link").alias(f"link_{tag}"))


def discordant_pairs(prepared: DataFrame, a: str = "HX11", b: str = "WT05") -> DataFrame:
    """Pairs modelled in both cell lines but a link call in exactly one."""
    joined = _side(prepared, a, "a").join(_side(prepared, b, "b"), ["region_id", "gene_id", "enh_id"])
    return joined.filter(F.col("link_a") != F.col("link_b")).select(
        "region_id", "gene_id", "enh_id", "ensemble_a", "ensemble_b", "avg_a", "avg_b",
        F.when(F.col("link_a"), F.lit(a)).otherwise(F.lit(b)).alias("linked_in"))


def discordant_gene_summary(discordant: DataFrame, a: str = "HX11", b: str = "WT05") -> DataFrame:
    """Mean, min, max and count of discordant-pair distances per upper-cased cell line and gene."""
    long = discordant.select("gene_id", F.inline(F.array(
        F.struct(F.lit(a.upper()).alias("cell_line"), F.col("avg_a").alias("v")),
        F.struct(F.lit(b.upper()).alias("cell_line"), F.col("avg_b").alias("v")))))
    return long.groupBy("cell_line", "gene_id").agg(
        F.avg("v").alias("mean_dist"), F.min("v").alias("min_dist"), F.max("v").alias("max_dist"),
        F.count("v").alias("n"))


def link_overlap(prepared: DataFrame, a: str = "HX11", b: str = "WT05") -> DataFrame:
    """Linked keys common to both cell lines or exclusive to one, with mean distances."""
    key = ["region_id", "gene_id", "enh_id"]
    in_a, in_b = F.col("cell_line") == a, F.col("cell_line") == b
    pairs = prepared.filter(in_a | in_b).groupBy(*key).agg(
        F.bool_or(in_a & F.col("has_link")).alias("_a"), F.bool_or(in_b & F.col("has_link")).alias("_b"),
        F.avg(F.when(in_a, F.col("avg_dist"))).alias("avg_a"), F.avg(F.when(in_b, F.col("avg_dist"))).alias("avg_b"))
    membership = F.when(F.col("_a") & F.col("_b"), "both").when(F.col("_a"), "only_a").otherwise("only_b")
    return pairs.filter(F.col("_a") | F.col("_b")).select(*key, membership.alias("membership"), "avg_a", "avg_b")


def exclusive_link_distances(overlap: DataFrame) -> DataFrame:
    """Links only in line a whose distance in line b is known."""
    return overlap.filter((F.col("membership") == "only_a") & F.col("avg_b").isNotNull()).select(
        "region_id", "gene_id", "enh_id", "avg_a", "avg_b")


def _class_grid(spark) -> DataFrame:
    labels = F.array(*[F.lit(c) for c in CLASSES])
    return (spark.range(1).select(F.explode(labels).alias("from_class"))
            .select("from_class", F.explode(labels).alias("to_class")))


def class_transitions(summary: DataFrame, a: str = "HX11", b: str = "WT05") -> DataFrame:
    """3 x 3 counts of class moves (linked line to unlinked line), zero-filled."""
    both = _genes_in_both(_classed_genes(summary), a, b, ["distance_class", "has_link"]).filter(
        F.col("a.has_link") != F.col("b.has_link"))
    class_a, class_b = F.col("a.distance_class"), F.col("b.distance_class")
    moves = both.select(F.when(F.col("a.has_link"), class_a).otherwise(class_b).alias("from_class"),
                        F.when(F.col("a.has_link"), class_b).otherwise(class_a).alias("to_class"))
    counts = moves.groupBy("from_class", "to_class").agg(F.count(F.lit(1)).alias("n"))
    return (_class_grid(summary.sparkSession).join(counts, ["from_class", "to_class"], "left")
            .select("from_class", "to_class", F.coalesce("n", F.lit(0).cast("bigint")).alias("n")))


def cell_specific_genes(summary: DataFrame, primary: str = "KM27",
                        others: tuple[str, ...] = ("HX11", "WT05")) -> DataFrame:
    """Genes small and linked in the primary line, large and unlinked in at least one other (listed)."""
    near = (F.col("cell_line") == primary) & (F.col("distance_class") == "small") & F.col("has_link")
    far = F.col("cell_line").isin(*others) & (F.col("distance_class") == "large") & ~F.col("has_link")
    genes = _classed_genes(summary).filter((near | far) & F.col("gene_id").isNotNull()).groupBy("gene_id").agg(
        F.bool_or(near).alias("_near"), F.sort_array(F.collect_set(F.when(far, F.col("cell_line")))).alias("other_lines"))
    return genes.filter(F.col("_near") & (F.size("other_lines") > 0)).select("gene_id", "other_lines")


def linked_vs_unlinked_test(summary: DataFrame) -> DataFrame:
    """Per cell line, Mann-Whitney test of min_dist of linked against unlinked genes, with a label."""
    tested = mann_whitney_groups(summary, ["cell_line"], "has_link", "min_dist")
    return tested.select(
        "cell_line", F.col("n1").cast("bigint").alias("n_linked"),
        F.col("n2").cast("bigint").alias("n_unlinked"), "u", "p",
        significance_label(F.col("p")).alias("label"))


def order_links_by_distance(prepared: DataFrame) -> DataFrame:
    """Linked pairs ranked per cell line by mean distance (ties by gene, enhancer, ensemble)."""
    linked = prepared.filter(F.col("has_link"))
    order = [F.col(c).asc() for c in ("avg_dist", "gene_id", "enh_id", "ensemble_id", "project_id",
                                      "region_id")]
    ranked = ranked_rows(linked, ["cell_line"], order)
    return ranked.select("cell_line", "rank", "ensemble_id", "gene_id", "enh_id", "avg_dist")


def distance_distribution_summary(summary: DataFrame, min_group: int = 3, bins: int = 10) -> DataFrame:
    """Per (cell line, link status) with enough genes: quartiles, extremes and histogram of min_dist."""
    keys = ["cell_line", "has_link"]
    stats = exact_quantiles(summary, keys, "min_dist", {"q25": 0.25, "median": 0.5, "q75": 0.75}).filter(
        F.col("n") >= min_group)
    hist = histogram(summary, keys, "min_dist", stats, bins)
    return stats.join(hist, keys).select(*keys, "n", "min_value", "q25", "median", "q75",
                                         "max_value", "hist")


def distance_density_curves(summary: DataFrame) -> DataFrame:
    """Density of closest-enhancer distance over the linked and the unlinked genes of each cell line."""
    curves = density_curve(summary, ["cell_line", "has_link"], "min_dist")
    return curves.select("cell_line", "has_link", "point", "x", "density")


def link_closeness(facts: DataFrame, links: DataFrame, gene_type: str = "protein_coding",
                   max_bp: int = 1_000_000) -> DataFrame:
    """Each linked fact against the unlinked ones of its ensemble and region that are as many beads apart.

    ``ratio`` below 1 means closer in 3D than that separation suggests; without
    unlinked pairs to compare with, ``expected_dist`` and ``ratio`` are null.
    """
    group = ["project_id", "ensemble_id", "region_id", "separation"]
    keys = link_keys(parse_link_calls(links)).withColumn("has_link", F.lit(True))
    f = facts.filter((F.col("gene_type") == gene_type) & (F.col("enh_tSS_distance") < max_bp)).select(
        *group[:3], "gene_id", "enh_id", F.get("project_cell_lines", 0).alias("cell_line"), "avg_dist",
        F.abs(F.col("gene_model_position") - F.col("enh_model_position")).alias("separation"), gene_base("gene_id").alias("gene_base"))
    flagged = f.join(keys, ["cell_line", "gene_base", "enh_id"], "left")
    controls = flagged.filter(F.col("has_link").isNull()).groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_controls"), F.avg("avg_dist").alias("expected_dist"))
    return flagged.filter("has_link").join(controls, group, "left").select(
        *group[:3], "gene_id", "enh_id", "cell_line", "separation", "avg_dist",
        F.coalesce("n_controls", F.lit(0)).cast("bigint").alias("n_controls"), "expected_dist",
        F.try_divide("avg_dist", "expected_dist").alias("ratio"))


def gene_contrast(summary: DataFrame, base: str = "HX11", target: str = "WT05") -> DataFrame:
    """Closest-enhancer distance of each gene in a baseline against a target cell line."""
    lo, hi = F.col("min_value"), F.col("max_value")
    genes = _classed_genes(summary).withColumn("norm", F.when(hi != lo, (F.col("min_dist") - lo) / (hi - lo)))
    both = _genes_in_both(genes, base, target, ["min_dist", "norm", "distance_class", "has_link"])
    min_a, min_b = F.col("a.min_dist"), F.col("b.min_dist")
    return both.select(
        "gene_id", min_a.alias("min_base"), min_b.alias("min_target"), (min_b - min_a).alias("diff"),
        F.col("a.norm").alias("norm_base"), F.col("b.norm").alias("norm_target"),
        (F.col("b.norm") - F.col("a.norm")).alias("norm_diff"),
        F.when((min_a > 0) & (min_b > 0), F.log2(min_b / min_a)).alias("log2_ratio"),
        link_status(F.col("a.has_link"), F.col("b.has_link"), base, target).alias("link_status"),
        class_move(F.col("a.distance_class"), F.col("b.distance_class")).alias("class_move"))

"""Near-duplicate vectors by descent in a neighbour graph.

Vectors that lie so close together that all of them must be linked are first
gathered into balls, so a group of copies is one node however large it is. Each
node then starts from the neighbours that random hyperplanes put next to it, and
meets the neighbours of its neighbours until no link is added. An audit compares
a sample with all nodes; as long as it misses links, more hyperplanes are tried.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from spatialep.llm.components import connected_components
from spatialep.llm.tables import written

# Angles are exact to about 1e-8; what lies closer to a bound is decided from the vectors themselves.
MARGIN = 1e-6
PAIR = "a long, b long, gap double, linked boolean, partial boolean"


def _units(vectors: pd.Series) -> np.ndarray:
    found = np.concatenate(vectors.to_numpy()).astype("f8").reshape(len(vectors), -1)
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _blocks(nodes: DataFrame, trial: int, size: int) -> DataFrame:
    """Nodes in the order of the sides of random hyperplanes on which they lie, so that near ones are often next to each other."""
    def coded(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                for _, part in frame.groupby(frame["centre"].map(len)):
                    units = _units(part["centre"])
                    planes = np.random.default_rng(trial).standard_normal((units.shape[1], 40))
                    yield part.assign(code=(units @ planes > 0) @ (1 << np.arange(40)[::-1]))

    n = max(1, -(-nodes.count() // (4 * size)))
    return nodes.mapInPandas(coded, StructType([*nodes.schema, StructField("code", LongType())])).repartitionByRange(
        n, "kin", "code", "node").sortWithinPartitions("kin", "code", "node")


def _pieces(frames: Iterator[pd.DataFrame], size: int) -> Iterator[pd.DataFrame]:
    """Stretches of at most ``size`` rows with vectors of one length."""
    for frame in frames:
        if len(frame):
            for _, part in frame.groupby(frame["centre"].map(len)):
                for k in np.array_split(np.arange(len(part)), -(-len(part) // size)):
                    yield part.iloc[k].reset_index(drop=True)


def _gather(frame: pd.DataFrame, limit: float) -> pd.DataFrame:
    """Balls of radius ``limit`` at most around the middle of nodes that lie close together."""
    units, kin = _units(frame["centre"]), frame["kin"].to_numpy()
    radius, size = frame["radius"].to_numpy().copy(), frame["size"].to_numpy().copy()
    node, centre = frame["node"].to_numpy(), frame["centre"].copy()
    near = (units @ units.T >= np.cos(limit)) & (kin[:, None] == kin)
    free, ball = np.ones(len(frame), bool), node.copy()
    for k in np.flatnonzero(near.sum(1) > 1):
        some = np.flatnonzero(near[k] & free)
        if not free[k] or len(some) < 2:
            continue
        middle = (size[some] @ units[some]).astype(centre[k].dtype)
        far = np.arccos(np.clip(units[some] @ (middle / np.linalg.norm(middle.astype("f8"))), -1, 1)) + radius[some]
        some, far = some[far <= limit - MARGIN], far[far <= limit - MARGIN]
        if len(some) < 2:
            continue
        first = some[0]
        free[some], ball[some] = False, node[first]
        centre[first], radius[first], size[first] = middle, far.max(), size[some].sum()
    frame = frame.assign(centre=centre, radius=radius, size=size, ball=ball)
    frame.loc[ball != node, "centre"] = None
    return frame[["node", "kin", "centre", "radius", "size", "ball"]]


def _pairs(one: pd.DataFrame, other: pd.DataFrame, a: np.ndarray, b: np.ndarray, cosine: np.ndarray, threshold: float,
           reach: float) -> pd.DataFrame:
    """The pairs (row ``a`` of ``one``, row ``b`` of ``other``) whose balls come within ``reach``.

    ``gap`` is the smallest angle that two of their members can have. All members are
    linked, or (``partial``) only some may be.
    """
    limit, angle = np.arccos(threshold), np.arccos(np.clip(cosine, -1, 1))
    radii = one["radius"].to_numpy()[a] + other["radius"].to_numpy()[b]
    alone = (one["size"].to_numpy()[a] == 1) & (other["size"].to_numpy()[b] == 1)
    linked = np.where(alone, cosine >= threshold, angle + radii <= limit - MARGIN)
    partial = ~alone & ~linked & (angle - radii <= limit + MARGIN)
    a, b = one["node"].to_numpy()[a], other["node"].to_numpy()[b]
    found = pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b), "gap": np.maximum(angle - radii, 0), "linked": linked,
                          "partial": partial})
    return found[linked | partial | (found["gap"] <= reach)]


def _near_pairs(frame: pd.DataFrame, threshold: float, reach: float, most: int) -> pd.DataFrame:
    """Pairs in one block: all that may be linked, and of the others the ``most`` nearest of each node."""
    units, kin = _units(frame["centre"]), frame["kin"].to_numpy()
    cosine = units @ units.T
    widest = min(np.pi, reach + 2 * frame["radius"].max() + MARGIN)
    a, b = np.nonzero(np.triu((cosine >= np.cos(widest)) & (kin[:, None] == kin), 1))
    found = _pairs(frame, frame, a, b, cosine[a, b], threshold, reach)
    both = pd.concat([found[["a", "gap"]].set_axis(["n", "gap"], axis=1), found[["b", "gap"]].set_axis(["n", "gap"], axis=1)])
    rank = both.groupby("n")["gap"].rank(method="first").to_numpy().reshape(2, -1).min(0)
    return found[found["linked"] | found["partial"] | (rank <= most)]


def _both_ways(pairs: DataFrame) -> DataFrame:
    return pairs.select(F.col("a").alias("u"), F.col("b").alias("v"), "gap").unionByName(
        pairs.select(F.col("b").alias("u"), F.col("a").alias("v"), "gap"))


def _descend(nodes: DataFrame, pairs: DataFrame, threshold: float, reach: float, most: int) -> DataFrame:
    """Adds pairs among neighbours of neighbours until that gives no further link.

    A node sends the ``most`` nearest of its list on to all neighbours. Lists hold
    every link, so one that is full of links has grown beyond ``most``.
    """
    def measured(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for _, part in frame.groupby(frame["centre"].map(len)) if len(frame) else ():
                other = part[["v", "centre_v", "radius_v", "size_v"]].set_axis(["node", "centre", "radius", "size"], axis=1)
                one, row = part[["u", "centre", "radius", "size"]].rename(columns={"u": "node"}), np.arange(len(part))
                cosine = np.einsum("ij,ij->i", _units(one["centre"]), _units(other["centre"]))
                yield _pairs(one, other, row, row, cosine, threshold, reach)

    fresh = pairs
    while True:
        lists = written(_both_ways(pairs).withColumn("rank", F.row_number().over(Window.partitionBy("u").orderBy("gap", "v"))),
                        "near-vectors")
        ends = fresh.select(F.explode(F.array("a", "b")).alias("u")).distinct()
        near = lists.where(F.col("rank") <= most).join(ends, "u", "left_semi").select(F.col("u").alias("m"), F.col("v").alias("x"))
        met = near.join(lists.select(F.col("u").alias("m"), F.col("v").alias("y")), "m").where("x != y").select(
            F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        met = written(met.join(pairs, ["a", "b"], "left_anti"), "near-vectors")
        side = nodes.select("node", "centre", "radius", "size")
        other = side.toDF("v", "centre_v", "radius_v", "size_v")
        fresh = written(met.select(F.col("a").alias("u"), F.col("b").alias("v")).join(
            side.withColumnRenamed("node", "u"), "u").join(other, "v").mapInPandas(measured, PAIR), "near-vectors")
        if fresh.isEmpty():
            return pairs
        pairs = written(pairs.unionByName(fresh), "near-vectors")
        if fresh.where("linked OR partial").isEmpty():
            return pairs


def _audited(nodes: DataFrame, pairs: DataFrame, threshold: float, sample: int, trial: int) -> tuple[DataFrame, int]:
    """The possible links of a sample of nodes, each compared with all nodes, that ``pairs`` lacks; and how many there are."""
    known = pairs.where("linked OR partial")
    linked = known.select(F.col("a").alias("node")).distinct().orderBy(F.xxhash64("node", F.lit(trial))).limit(sample)
    chosen = nodes.join(linked, "node", "left_semi").unionByName(
        nodes.orderBy(F.xxhash64("node", F.lit(trial))).limit(sample)).dropDuplicates(["node"]).toPandas()
    asked = nodes.sparkSession.sparkContext.broadcast(chosen)

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _pieces(frames, 4096):
            sought = asked.value[asked.value["centre"].map(len) == len(part["centre"][0])].reset_index(drop=True)
            if len(sought):
                cosine = _units(sought["centre"]) @ _units(part["centre"]).T
                same = (sought["kin"].to_numpy()[:, None] == part["kin"].to_numpy()) & (
                    sought["node"].to_numpy()[:, None] != part["node"].to_numpy())
                a, b = np.nonzero(same & (cosine >= np.cos(min(np.pi, 2 * np.arccos(threshold) + MARGIN))))
                found = _pairs(sought, part, a, b, cosine[a, b], threshold, 0)
                yield found[found["linked"] | found["partial"]]

    true = written(nodes.mapInPandas(compared, PAIR).dropDuplicates(["a", "b"]), "near-vectors")
    return true.join(known, ["a", "b"], "left_anti"), true.count()


def _partial_links(members: DataFrame, pairs: DataFrame, threshold: float, size: int = 512) -> DataFrame:
    """Per row, its links in balls of which only some members may be linked to it, with the two balls."""
    balls = pairs.select(F.explode(F.array("a", "b")).alias("ball")).distinct()
    parts = written(members.join(balls, "ball", "left_semi").withColumn(
        "part", F.pmod(F.xxhash64("row"), F.ceil(F.col("size") / size))).groupBy("ball", "part").agg(
        F.collect_list(F.struct("row", "centre")).alias("rows")), "near-vectors").drop("part")

    def compared(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for a, b, one, other in frame[["a", "b", "one", "other"]].itertuples(index=False):
                links = _units(pd.Series([r["centre"] for r in one])) @ _units(pd.Series([r["centre"] for r in other])).T >= threshold
                rows, n = [r["row"] for r in [*one, *other]], np.concatenate([links.sum(1), links.sum(0)])
                yield pd.DataFrame({"row": rows, "n": n, "a": a, "b": b})[n > 0]

    return written(pairs.select("a", "b").join(parts.toDF("a", "one"), "a").join(parts.toDF("b", "other"), "b").mapInPandas(
        compared, "row long, n long, a long, b long"), "near-vectors")


def find_near_vectors(rows: DataFrame, threshold: float = 0.93, id_col: str = "vec_id", vector_col: str = "embedding",
                      group_col: str = "label", neighbours: int = 8, block: int = 2048, sample: int = 512,
                      recall: float = 0.9999) -> DataFrame:
    """Links between vectors of equal ``group_col`` with a cosine of ``threshold`` or more, and the groups they form.

    Returns one row per input row: ``id_col``, ``n_links`` (other rows linked
    directly), ``component_id`` (the smallest id that its links reach, its own
    included) and ``audited_recall``: of the links of ``sample`` nodes that have some and
    ``sample`` others, the share that was found before the last audit added the rest.

    Cosines are double precision. Every link that is counted was measured or
    follows from the triangle inequality; hyperplanes are added until the audit
    reaches ``recall``. Repeated rows are vectors of their own, linked to each other.
    Rows with a null group, and vectors that are null, empty, zero or have null
    or non-finite entries have no links; neither have vectors of different length.
    Other columns are not read.
    """
    limit = float(np.arccos(threshold))
    every = written(rows.select(F.col(id_col).alias("id"), F.col(group_col).cast("string").alias("kin"),
                                F.col(vector_col).alias("centre")).withColumn("row", F.monotonically_increasing_id()), "near-vectors")
    usable = F.forall("centre", lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False))) & F.exists("centre", lambda c: c != 0)
    points = every.where(F.col("kin").isNotNull() & F.coalesce(usable, F.lit(False)))
    nodes = points.select(F.col("row").alias("node"), "kin", "centre", F.lit(0.0).alias("radius"), F.lit(1).cast("long").alias("size"))
    shape = StructType([*nodes.schema, StructField("ball", LongType())])
    members, trial = points.select("row", F.col("row").alias("ball")), 0

    def gathered(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_gather(part, limit / 2) for part in _pieces(frames, block))

    def paired(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return (_near_pairs(part, threshold, 2 * limit, neighbours) for part in _pieces(frames, block))

    while True:
        trial += 1
        merged = written(_blocks(nodes, trial, block).mapInPandas(gathered, shape), "near-vectors")
        gone = merged.where("ball != node").select(F.col("node").alias("ball"), F.col("ball").alias("into"))
        members = written(members.join(gone, "ball", "left").select("row", F.coalesce("into", "ball").alias("ball")), "near-vectors")
        before, nodes = merged.count(), merged.where("ball = node").drop("ball")
        if gone.count() <= before // 50:
            break

    pairs, share = None, 0.0
    while share < recall:
        for _ in range(4 if pairs is None else 2):
            trial += 1
            more = _blocks(nodes, trial, block).mapInPandas(paired, PAIR)
            pairs = written(more if pairs is None else pairs.unionByName(more).dropDuplicates(["a", "b"]), "near-vectors")
        pairs = _descend(nodes, pairs, threshold, 2 * limit, neighbours)
        missed, n = _audited(nodes, pairs, threshold, sample, trial)
        missed = written(missed, "near-vectors")
        share = 1 - missed.count() / max(n, 1)
        pairs = written(pairs.unionByName(missed).dropDuplicates(["a", "b"]), "near-vectors")

    sizes = nodes.select(F.col("node").alias("ball"), "size")
    some = _partial_links(members.join(sizes, "ball").join(points.select("row", "centre"), "row"), pairs.where("partial"), threshold)
    whole = pairs.where("linked").select("a", "b")
    groups = connected_components(whole.unionByName(some.select("a", "b").distinct()), "a", "b")
    linked = _both_ways(whole.withColumn("gap", F.lit(0.0))).join(sizes.toDF("v", "size"), "v").groupBy(F.col("u").alias("ball")).agg(
        F.sum("size").alias("others"))
    balls = written(sizes.join(linked, "ball", "left").join(groups.toDF("ball", "component"), "ball", "left").select(
        "ball", (F.col("size") - 1 + F.coalesce("others", F.lit(0))).alias("n"), F.coalesce("component", "ball").alias("component")),
        "near-vectors")
    placed = written(members.join(balls, "ball").join(some.groupBy("row").agg(F.sum("n").alias("more")), "row", "left").join(
        every.select("row", "id"), "row").select("row", "id", "component", (F.col("n") + F.coalesce("more", F.lit(0))).alias("n")),
        "near-vectors")
    smallest = placed.groupBy("component").agg(F.min("id").alias("component_id"))
    found = placed.join(smallest, "component").select("row", "n", "component_id")
    return every.select("row", "id").join(found, "row", "left").select(
        F.col("id").alias(id_col), F.coalesce("n", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"), F.lit(float(share)).alias("audited_recall"))

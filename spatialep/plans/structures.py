"""Shapes of packed ensembles: distance maps and how typical each model is."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spatialep.session import written

# Beads of an ensemble are paired block by block, so that a long region is many tasks' work.
BLOCK = 128
BLOCK_PAIRS = 16  # compared in one task


def _points(track: str) -> Column:
    """The coordinates of a track's points in one array."""
    return F.flatten(F.transform(track, lambda p: F.array(p["x"], p["y"], p["z"])))


def _bead_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean and population variance over the models of the distance between the beads of two blocks.

    Models in which a coordinate is null are left out of a pair. Distances are
    computed again for the variance, so that memory does not grow with the models.
    """
    for batch in batches:
        for k in range(batch.num_rows):
            ensemble, *sides = (batch.column(c)[k] for c in ("ensemble_id", "beads_a", "one", "beads_b", "other"))
            beads = [s.values.to_numpy() for s in sides[::2]]
            blocks = [s.values.to_numpy(zero_copy_only=False).astype("f8").reshape(len(i), -1, 3) for s, i in zip(sides[1::2], beads)]
            known = [s.values.is_valid().to_numpy(zero_copy_only=False).reshape(b.shape).all(axis=2) for s, b in zip(sides[1::2], blocks)]
            first, second = np.nonzero(beads[0][:, None] < beads[1])

            def over_models(term):
                total = np.zeros((len(beads[0]), len(beads[1])))
                for m in range(blocks[0].shape[1]):
                    x, y, z = (blocks[0][:, m, c, None] - blocks[1][None, :, m, c] for c in range(3))
                    both = known[0][:, m, None] & known[1][None, :, m]
                    total += np.where(both, term(np.sqrt(x * x + y * y + z * z)), 0.0)
                return total

            with np.errstate(invalid="ignore", divide="ignore", over="ignore"):
                n = known[0].astype("i8") @ known[1].astype("i8").T
                mean = over_models(lambda d: d) / n
                var = over_models(lambda d: (d - mean) * (d - mean)) / n
            none = (n == 0)[first, second]
            yield pa.RecordBatch.from_arrays(
                [pa.repeat(ensemble, len(first)), pa.array(beads[0][first]), pa.array(beads[1][second]),
                 pa.array(mean[first, second], mask=none), pa.array(var[first, second], mask=none)],
                names=["ensemble_id", "bead_a", "bead_b", "mean_dist", "var_dist"])


def ensemble_distance_maps(tracks: DataFrame, heads: DataFrame) -> DataFrame:
    """Mean and variance over all models of the distance between any two beads of an ensemble.

    ``expected_dist`` is the mean over all bead pairs of the ensemble that are as far
    apart along the chromosome; ``ratio`` is null where it is 0.
    """
    blocks = written(tracks.groupBy("ensemble_id", F.floor(F.col("bead_idx") / BLOCK).alias("block")).agg(
        F.collect_list(F.struct("bead_idx", _points("track").alias("points"))).alias("_beads")).select(
        "ensemble_id", "block", F.col("_beads.bead_idx").alias("beads"), F.flatten("_beads.points").alias("points")), "bead_blocks")
    # the blocks are small, but not the pairs made of them, so the number of tasks follows the latter
    n_pairs = blocks.groupBy("ensemble_id").count().agg(F.sum(F.expr("count * (count + 1) / 2"))).first()[0] or 0
    pairs = blocks.toDF("ensemble_id", "a", "beads_a", "one").join(
        blocks.toDF("ensemble_id", "b", "beads_b", "other"), "ensemble_id").filter("a <= b").repartition(
        int(n_pairs) // BLOCK_PAIRS + 1, "ensemble_id", "a", "b").mapInArrow(
        _bead_pairs, "ensemble_id string, bead_a int, bead_b int, mean_dist double, var_dist double")
    pairs = written(pairs.withColumn("_apart", F.col("bead_b") - F.col("bead_a")), "distance_maps")
    usual = pairs.groupBy("ensemble_id", "_apart").agg(F.avg("mean_dist").alias("expected_dist"))
    start = {c: (F.col("first_bin") + F.col(f"bead_{c}") * F.col("resolution")).cast("bigint").alias(f"start_{c}") for c in "ab"}
    return pairs.join(usual, ["ensemble_id", "_apart"]).join(
        heads.select("ensemble_id", "first_bin", "resolution"), "ensemble_id").select(
        "ensemble_id", "bead_a", "bead_b", start["a"], start["b"], "mean_dist", "var_dist", "expected_dist",
        F.try_divide("mean_dist", "expected_dist").alias("ratio"))


def _distances(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Distances between the beads of two blocks in each model; blocks are (beads x models x 3) arrays."""
    return np.sqrt(((one[:, None] - other[None]) ** 2).sum(axis=3))


def _differences(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Squared differences between models, summed over the bead pairs of two blocks."""
    for frame in frames:
        for r in frame.itertuples(index=False):
            n = len(r.models)
            one, other = (np.array(block, "f8").reshape(-1, n, 3) for block in (r.one, r.other))
            d = _distances(one, other)
            d = d[np.triu_indices(len(one), 1)] if r.a == r.b else d.reshape(-1, n)
            for k in range(n - 1):
                yield pd.DataFrame({"ensemble_id": r.ensemble_id, "m": r.models[k], "n": r.models[k + 1:],
                                    "total": ((d[:, k + 1:] - d[:, k:k + 1]) ** 2).sum(axis=0), "pairs": len(d)})


def representative_models(beads: DataFrame, tracks: DataFrame) -> DataFrame:
    """How much each model's bead distances differ from those of the other models, and its rank in the ensemble.

    Two models differ by the root mean square difference of their distance
    matrices, which does not change when a model is turned, moved or mirrored.
    Without another model, or with one bead only, the mean difference is null.
    """
    models = beads.join(tracks.select("ensemble_id").distinct(), "ensemble_id", "left_semi").select(
        "ensemble_id", F.col("model_id").cast("int").alias("model_id")).distinct()
    blocks = written(tracks.groupBy("ensemble_id", F.floor(F.col("bead_idx") / BLOCK).alias("block")).agg(
        F.flatten(F.collect_list(_points("track"))).alias("points")), "model_blocks")
    listed = models.groupBy("ensemble_id").agg(F.array_sort(F.collect_list("model_id")).alias("models"))
    sums = blocks.toDF("ensemble_id", "a", "one").join(blocks.toDF("ensemble_id", "b", "other"), "ensemble_id").filter(
        "a <= b").join(listed, "ensemble_id").mapInPandas(
        _differences, "ensemble_id string, m int, n int, total double, pairs long").groupBy("ensemble_id", "m", "n").agg(
        F.sqrt(F.try_divide(F.sum("total"), F.sum("pairs"))).alias("difference"))
    each = sums.select("ensemble_id", F.explode(F.array("m", "n")).alias("model_id"), "difference").groupBy(
        "ensemble_id", "model_id").agg(F.avg("difference").alias("mean_difference"))
    # an ensemble has at most some hundred models
    order = Window.partitionBy("ensemble_id").orderBy(F.col("mean_difference").asc_nulls_last(), "model_id")
    return models.join(each, ["ensemble_id", "model_id"], "left").select(
        "ensemble_id", "model_id", "mean_difference", F.row_number().over(order).alias("rank"))

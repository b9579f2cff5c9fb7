"""Bulk import of ensembles packed as a JSON head and a NumPy coordinate array.

Each ensemble ``<name>`` is two files: ``<name>.metadata.json`` (name,
format, author, grid, model count, per-model metadata) and
``<name>.coordinates.npy`` holding float32 ``[models, beads, 3]``. Heads are
read by Spark's JSON reader; arrays are listed with the binary-file source
and decoded file by file in Arrow batches on the executors, producing the
same (ensemble, model, bead) rows as the repacking job. Arrays that cannot be
decoded or disagree with their head are reported by ``check_packed``.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

HEAD_SCHEMA = ("name string, format string, author string, first_bin long, last_bin long, "
               "resolution long, count int, metadata_stack array<map<string,string>>")
BEAD_SCHEMA = "ensemble_id string, model_id int, bead_idx int, x float, y float, z float"
HEAD_SUFFIX = ".metadata.json"
ARRAY_SUFFIX = ".coordinates.npy"
ROWS_PER_BATCH = 200_000


def _stem(path_col, suffix: str):
    return F.regexp_extract(path_col, r"([^/]*)" + suffix.replace(".", r"\.") + "$", 1)


def _coordinates(content: bytes | None) -> np.ndarray | None:
    """The ``[models, beads, 3]`` array of one file, or None if it holds no such array."""
    try:
        array = np.load(io.BytesIO(content or b""), allow_pickle=False)
    except (ValueError, EOFError, OSError):
        return None
    fits = isinstance(array, np.ndarray) and array.ndim == 3 and array.shape[2] == 3 and array.dtype.kind in "fiu"
    return array if fits else None


def _decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for ensemble_id, content in zip(batch["ensemble_id"], batch["content"], strict=True):
            array = _coordinates(content)
            if array is None or not array.size:
                continue
            models, beads, _ = array.shape
            step = max(1, ROWS_PER_BATCH // beads)
            for first in range(0, models, step):
                part = array[first:first + step].astype(np.float32)
                flat = part.reshape(-1, 3)
                rows = pd.DataFrame({
                    "ensemble_id": ensemble_id,
                    "model_id": np.repeat(np.arange(first + 1, first + len(part) + 1, dtype=np.int32), beads),
                    "bead_idx": np.tile(np.arange(beads, dtype=np.int32), len(part)),
                    "x": flat[:, 0], "y": flat[:, 1], "z": flat[:, 2],
                })
                yield rows[~np.isnan(flat).all(axis=1)]


def _shapes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        arrays = map(_coordinates, batch["content"])
        sizes = [(-1, -1) if array is None else array.shape[:2] for array in arrays]
        yield pd.DataFrame(sizes, columns=["n_models", "n_beads"]).assign(ensemble_id=batch["ensemble_id"].to_numpy())


def unpack_arrays(arrays: DataFrame) -> DataFrame:
    """Bead rows of array files given as (``path``, ``content``); model ids follow stored order from 1.

    A bead whose three coordinates are all NaN is missing from its model and
    gets no row. Files without a coordinate array give no rows either;
    ``check_packed`` names them.
    """
    return _named(arrays).mapInPandas(_decode, BEAD_SCHEMA)


def _named(arrays: DataFrame) -> DataFrame:
    return arrays.select(_stem(F.col("path"), ARRAY_SUFFIX).alias("ensemble_id"), "content")


def read_packed_files(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(heads, array files) of every packed ensemble under ``root``."""
    heads = (spark.read.schema(HEAD_SCHEMA).option("multiLine", "true")
             .option("pathGlobFilter", "*" + HEAD_SUFFIX).json(root)
             .withColumn("ensemble_id", _stem(F.col("_metadata.file_path"), HEAD_SUFFIX)))
    arrays = (spark.read.format("binaryFile").option("pathGlobFilter", "*" + ARRAY_SUFFIX).load(root)
              .select("path", "content"))
    return heads.select("ensemble_id", "name", "format", "author", "first_bin", "last_bin", "resolution",
                        F.col("count").alias("model_count"), "metadata_stack"), arrays


def check_packed(heads: DataFrame, arrays: DataFrame) -> DataFrame:
    """Ensembles whose array is missing, unreadable or disagrees with its head, each with the reason."""
    shapes = _named(arrays).mapInPandas(_shapes, "n_models long, n_beads long, ensemble_id string")
    grid = (F.col("last_bin") - F.col("first_bin")) / F.col("resolution") + 1
    j = heads.withColumn("_head", F.lit(True)).join(shapes, "ensemble_id", "full")
    reason = (F.when(F.col("n_models").isNull(), F.lit("missing_array"))
              .when(F.col("n_models") < 0, F.lit("unreadable_array"))
              .when(F.col("_head").isNull(), F.lit("missing_head"))
              .when(~F.col("n_models").eqNullSafe(F.col("model_count")), F.lit("model_count_mismatch"))
              .when(~F.col("n_beads").eqNullSafe(grid), F.lit("grid_mismatch")))
    return j.select("ensemble_id", reason.alias("reason")).filter(F.col("reason").isNotNull())

"""Packed coordinate arrays as a Spark data source that reads blocks of models.

``spark.dataSource.register(PackedArrays)`` and then
``spark.read.format("packed_arrays").load(folder)`` give the beads of every
``*.coordinates.npy`` file in a folder that the driver and all executors have
mounted. Each task seeks to its own models, so one large array is read by many
tasks and none holds more than a block. For folders that only Spark's own readers
reach, use ``spatialep.sources.packed_files``.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.types import StructType

from spatialep.sources.packed_files import ARRAY_SUFFIX, BEAD_SCHEMA


@dataclass
class ModelBlock(InputPartition):
    """Models ``first`` to ``first + count`` (from 0) of the array file ``path``."""

    path: str
    first: int
    count: int


def read_header(path: str) -> tuple[tuple[int, ...], np.dtype, int] | None:
    """Shape, type and start of the numbers of an array file; None if it holds no coordinates in row order."""
    with open(path, "rb") as file:
        try:
            version = np.lib.format.read_magic(file)
            read = np.lib.format.read_array_header_1_0 if version == (1, 0) else np.lib.format.read_array_header_2_0
            shape, by_column, kind = read(file)
        except ValueError:
            return None
        fits = len(shape) == 3 and shape[2] == 3 and not by_column and kind.kind in "fiu"
        return (shape, kind, file.tell()) if fits else None


class PackedArrays(DataSource):
    """Bead rows of packed arrays; option ``beadsPerTask`` bounds what one task reads (default 2,000,000)."""

    @classmethod
    def name(cls) -> str:
        return "packed_arrays"

    def schema(self) -> str:
        return BEAD_SCHEMA

    def reader(self, schema: StructType) -> PackedArrayReader:
        return PackedArrayReader(self.options["path"], int(self.options.get("beadsPerTask", 2_000_000)))


class PackedArrayReader(DataSourceReader):
    def __init__(self, folder: str, beads_per_task: int):
        self.folder, self.beads_per_task = folder.removeprefix("file:"), beads_per_task

    def partitions(self) -> list[ModelBlock]:
        blocks = []
        for path in sorted(Path(self.folder).rglob(f"*{ARRAY_SUFFIX}")):
            header = read_header(str(path))
            if header:
                models, beads, _ = header[0]
                step = max(1, self.beads_per_task // max(beads, 1))
                blocks += [ModelBlock(str(path), k, min(step, models - k)) for k in range(0, models, step)]
        return blocks or [ModelBlock("", 0, 0)]

    def read(self, block: ModelBlock) -> Iterator[pa.RecordBatch]:
        """One batch for each model; beads without any coordinate are missing and give no row."""
        if not block.count:
            return
        (_, beads, _), kind, start = read_header(block.path)
        ensemble = Path(block.path).name.removesuffix(ARRAY_SUFFIX)
        with open(block.path, "rb") as file:
            file.seek(start + block.first * beads * 3 * kind.itemsize)
            for model in range(block.first + 1, block.first + block.count + 1):
                points = np.fromfile(file, kind, beads * 3).astype("f4").reshape(beads, 3)
                here = np.flatnonzero(~np.isnan(points).all(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ensemble] * len(here), "string"), pa.array(np.full(len(here), model, "i4")),
                     pa.array(here.astype("i4")), *(pa.array(points[here, k]) for k in range(3))],
                    ["ensemble_id", "model_id", "bead_idx", "x", "y", "z"])

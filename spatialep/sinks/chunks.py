"""Bounded chunk files of staged pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_chunks(pairs: DataFrame, root: str, sizes: DataFrame | None = None, size_col: str = "chunk_size",
                 partition_by: tuple[str, ...] = ("project_id", "ensemble_id")) -> str:
    """Write rows under ``partition_by`` folders, no file holding more than its row's chunk size.

    Projects may ask for different chunk sizes. ``sizes`` lists them in ``size_col``: a
    handful of configuration values, known from the requests without pairing
    anything; by default they are taken from the pairs. Each is one pass over the pairs of its own projects, written with its
    own ``maxRecordsPerFile`` into the same partitioned folder. Adaptive execution spreads a large ensemble over several tasks.
    """
    for i, size in enumerate(sorted(r[0] for r in (pairs if sizes is None else sizes).select(size_col).distinct().collect())):
        part = pairs.filter(F.col(size_col) == size).drop(size_col)
        # the first pass refuses an existing folder, so a reused target never doubles its rows
        (part.hint("rebalance", *partition_by).write.mode("errorifexists" if i == 0 else "append")
         .option("maxRecordsPerFile", int(size)).partitionBy(*partition_by).parquet(root))
    return root

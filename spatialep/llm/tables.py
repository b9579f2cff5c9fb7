"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from spatialep.session import run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


# Shuffle files of a finished query are dropped at once instead of when the driver next collects garbage.
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` stored as Parquet in the shared work folder and read back.

    This evaluates the plan once, keeps the rows where every executor can read
    them, and gives adaptive joins a plain exchange to split when a key is hot.
    The shuffles behind the table are not needed again, so their files go.
    """
    spark = df.sparkSession
    path, before = run_folder(spark, purpose), spark.conf.get(DROP_SHUFFLES, None)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(DROP_SHUFFLES)
        else:
            spark.conf.set(DROP_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def whole_groups(frames: Iterable[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Re-cut the batches of a partition sorted by ``keys`` so that no group is divided between two."""
    rest = None
    for frame in frames:
        frame = frame if rest is None else pd.concat([rest, frame], ignore_index=True)
        if not len(frame):
            continue
        last = (frame[keys] == frame[keys].iloc[-1]).all(axis=1).to_numpy()
        rest = frame[last].reset_index(drop=True)
        if not last.all():
            yield frame[~last].reset_index(drop=True)
    if rest is not None:
        yield rest

"""Report exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def export_report(df: DataFrame, path: str, sep: str = "\t", single_file: bool = True) -> str:
    """Write a headered delimited report; arrays are written as comma-joined text.

    Reports are small, ranked outputs, so they are written as one file by default.
    """
    cols = []
    for name, dtype in df.dtypes:
        if dtype.startswith("array"):
            cols.append(F.concat_ws(",", F.col(name).cast("array<string>")).alias(name))
        else:
            cols.append(F.col(name))
    out = df.select(*cols)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("errorifexists").option("header", True).option("sep", sep).csv(path)
    return path


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write Parquet, optionally partitioned; never overwrites an existing folder."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path

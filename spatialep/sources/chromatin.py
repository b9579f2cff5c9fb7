"""Chromatin-state segments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Chromatin states counted as active (promoter, transcription and enhancer states).
ACTIVE_STATES = ("TssA", "TssAFlnk", "TxFlnk", "Tx", "TxWk", "EnhG", "EnhG1", "EnhG2",
                 "Enh", "EnhA1", "EnhA2")


def read_active_segments(segments: DataFrame, active=ACTIVE_STATES) -> DataFrame:
    """Active half-open segments ``[start, end)`` per cell line, repeats collapsed."""
    return (segments.filter(F.col("name").isin(*active))
            .select("cell_line", "chrom", F.col("start").cast("bigint").alias("start"),
                    F.col("end").cast("bigint").alias("end"), "name")
            .distinct())

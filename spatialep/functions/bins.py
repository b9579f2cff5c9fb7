"""Bead-grid arithmetic.

A bead covers ``first_bin + i * resolution``; a genomic position p falls in
the 1-based bin ``floor((p - first_bin) / resolution) + 1``. The stored model
positions are these 1-based bin numbers; the distance calculation reads bead
``bead_idx = bin`` (offset 0) and the dual-genome comparison reads
``bead_idx = bin - 1`` (offset -1).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def bin_of(pos: Column, first_bin: Column, resolution: Column) -> Column:
    """1-based bin of a genomic position on a grid."""
    return (F.floor((pos - first_bin) / resolution) + F.lit(1)).cast("int")


def tss(start: Column, end: Column, strand: Column) -> Column:
    """Transcription start: the start on ``+``, the end on ``-``, else null."""
    return F.when(strand == "+", start).when(strand == "-", end)


def centre(start: Column, end: Column) -> Column:
    """Integer centre ``(start + end) div 2`` (floor division)."""
    return F.floor((start + end) / F.lit(2)).cast("bigint")

"""Genomic regions ``[start, end]`` on one chromosome, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_chr_prefix(chrom: Column) -> Column:
    """Add a missing ``chr`` prefix to a chromosome name."""
    return F.when(chrom.startswith("chr"), chrom).otherwise(F.concat(F.lit("chr"), chrom))


def region_text(chrom: Column, start: Column, end: Column) -> Column:
    """``chr:start-end`` text of a region."""
    return F.concat(chrom, F.lit(":"), start.cast("string"), F.lit("-"), end.cast("string"))


def region_length(start: Column, end: Column) -> Column:
    """Length ``end - start``."""
    return end - start


def contains(a_start: Column, a_end: Column, b_start: Column, b_end: Column) -> Column:
    """True when ``b`` lies inside ``a``, bounds inclusive."""
    return (a_start <= b_start) & (b_end <= a_end)


def hull(a_start: Column, a_end: Column, b_start: Column, b_end: Column) -> tuple[Column, Column]:
    """Smallest region covering both, gaps included."""
    return F.least(a_start, b_start), F.greatest(a_end, b_end)


def difference(a_start: Column, a_end: Column, b_start: Column, b_end: Column) -> tuple[Column, Column]:
    """``a - b``: null if ``b`` covers ``a``; ``a`` if disjoint or ``b`` strictly inside; else trimmed."""
    covered = (b_start <= a_start) & (a_end <= b_end)
    disjoint = (b_end < a_start) | (a_end < b_start)
    inside = (a_start < b_start) & (b_end < a_end)
    # b overlaps the left part of a: keep what lies right of b.
    left_cut = (b_start <= a_start) & (b_end < a_end)
    start = (F.when(covered, F.lit(None)).when(disjoint | inside, a_start)
             .when(left_cut, b_end).otherwise(a_start))
    end = (F.when(covered, F.lit(None)).when(disjoint | inside, a_end)
           .when(left_cut, a_end).otherwise(b_start))
    return start.cast("bigint"), end.cast("bigint")


def parse_region(text: Column) -> dict[str, Column]:
    """Parse ``chr:start-end`` text: chromosome (``chr`` added when missing), start, end, reject reason.

    The reason is null for a valid region, else ``malformed``, ``not_integer``,
    ``negative`` or ``start_not_before_end``.
    """
    m = F.regexp_extract(text, r"^([^:]+):([^-:]+)-([^:]+)$", 0) != ""
    chrom = F.regexp_extract(text, r"^([^:]+):", 1)
    raw_start = F.regexp_extract(text, r"^[^:]+:([^-]+)-", 1)
    raw_end = F.regexp_extract(text, r"^[^:]+:[^-]+-(.+)$", 1)
    start, end = (F.when(raw.rlike("^-?[0-9]+$"), raw.try_cast("bigint")) for raw in (raw_start, raw_end))
    reason = (F.when(text.isNull() | ~m, F.lit("malformed"))
              .when(start.isNull() | end.isNull(), F.lit("not_integer"))
              .when((start < 0) | (end < 0), F.lit("negative"))
              .when(start >= end, F.lit("start_not_before_end")))
    ok = reason.isNull()
    return {"chromosome": F.when(ok, with_chr_prefix(chrom)), "start": F.when(ok, start),
            "end": F.when(ok, end), "reason": reason}

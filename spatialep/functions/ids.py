"""Identifier forms: versioned gene ids and ``chr:start-end`` enhancer ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gene_base(gene_id: Column | str) -> Column:
    """Gene id without its version: the text before the first dot."""
    col = F.col(gene_id) if isinstance(gene_id, str) else gene_id
    return F.substring_index(col, ".", 1)


def interval_id(chrom: Column | str, start: Column | str, end: Column | str,
                sep_start: str = ":", sep_end: str = "-") -> Column:
    """``chr:start-end`` with plain integers; null if any part is null."""
    c = F.col(chrom) if isinstance(chrom, str) else chrom
    s = F.col(start) if isinstance(start, str) else start
    e = F.col(end) if isinstance(end, str) else end
    return F.concat(c, F.lit(sep_start), s.cast("bigint").cast("string"),
                    F.lit(sep_end), e.cast("bigint").cast("string"))


def split_interval_id(enh_id: Column | str) -> dict[str, Column]:
    """Chromosome, start and end parsed from ``chr:start-end``."""
    col = F.col(enh_id) if isinstance(enh_id, str) else enh_id
    pattern = r"^(.*):(-?\d+)-(-?\d+)$"
    return {
        "chr": F.nullif(F.regexp_extract(col, pattern, 1), F.lit("")),
        "start": F.nullif(F.regexp_extract(col, pattern, 2), F.lit("")).cast("bigint"),
        "end": F.nullif(F.regexp_extract(col, pattern, 3), F.lit("")).cast("bigint"),
    }

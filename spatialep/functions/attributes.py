"""GTF-style attribute values (``key "value";``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def attribute(text: Column | str, key: str) -> Column:
    """Value between the quotes after ``key``; null when the attribute is absent."""
    col = F.col(text) if isinstance(text, str) else text
    pattern = rf'(?:^|[;\s]){key}\s+"([^"]*)"'
    matched = F.regexp_extract(col, pattern, 1)
    return F.when(col.rlike(pattern), matched)

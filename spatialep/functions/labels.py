"""Display labels derived from statistics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def significance_label(p: Column) -> Column:
    """``***`` below 0.001, ``**`` below 0.01, ``*`` below 0.05, else ``ns``."""
    return (F.when(p.isNull(), F.lit(None).cast("string"))
            .when(p < 0.001, "***").when(p < 0.01, "**").when(p < 0.05, "*")
            .otherwise("ns"))


def p_text(p: Column) -> Column:
    """``p = 0.0123`` text of a p-value."""
    return F.format_string("p = %.4f", p)


CLASS_ORDER = ("small", "mid", "large")


def class_rank(cls: Column) -> Column:
    """Position of a distance class in small, mid, large."""
    return F.array_position(F.array(*[F.lit(c) for c in CLASS_ORDER]), cls)


def class_move(base: Column, target: Column) -> Column:
    """``No change``, or ``Increased (x to y)`` / ``Decreased (x to y)`` from baseline x."""
    return (F.when(base == target, F.lit("No change"))
            .when(class_rank(target) > class_rank(base),
                  F.format_string("Increased (%s to %s)", base, target))
            .otherwise(F.format_string("Decreased (%s to %s)", base, target)))


def link_status(base_linked: Column, target_linked: Column, base: str, target: str) -> Column:
    """``Both``, ``Only <line>`` or ``Neither`` from two link flags."""
    return (F.when(base_linked & target_linked, F.lit("Both"))
            .when(base_linked, F.lit(f"Only {base}"))
            .when(target_linked, F.lit(f"Only {target}"))
            .otherwise(F.lit("Neither")))

"""Cohort of a stored distance fact: cell line, species and genome variant.

A fact's cell line is the first cell line of its project. Species and
variant are encoded in the ensemble id ``results_<cell>_<species>[_mod]_<chr>_<start>_<end>``:
token 3 is the species and token 4 is ``mod`` for the structural-variant genome.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def cell_line(project_cell_lines: str = "project_cell_lines") -> Column:
    """First cell line of the fact's project."""
    return F.get(F.col(project_cell_lines), 0)


def species(ensemble_id: str = "ensemble_id") -> Column:
    """Token 3 of the ensemble id."""
    return F.get(F.split(F.col(ensemble_id), "_"), 2)


def variant(ensemble_id: str = "ensemble_id") -> Column:
    """``mod`` when token 4 of the ensemble id is ``mod``, else ``ref``."""
    token = F.get(F.split(F.col(ensemble_id), "_"), 3)
    return F.when(token == F.lit("mod"), F.lit("mod")).otherwise(F.lit("ref"))


def with_cohort(facts: DataFrame) -> DataFrame:
    """Add ``cell_line``, ``species`` and ``variant`` columns to facts."""
    return facts.withColumns({
        "cell_line": cell_line(),
        "species": species(),
        "variant": variant(),
    })

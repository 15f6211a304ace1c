"""Normalisation of fighter profile fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stances a profile may hold, in the form they are written; anything else is unknown.
STANCES = ["Orthodox", "Southpaw", "Switch", "Open Stance"]


def normalise_name(c: Column) -> Column:
    """Trim and collapse runs of white space to one space; letters unchanged."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def normalise_stance(c: Column) -> Column:
    """Match a known stance without regard to case or padding, else null."""
    key = F.lower(F.trim(c))
    expr = None
    for s in STANCES:
        expr = (F.when(key == s.lower(), F.lit(s)) if expr is None
                else expr.when(key == s.lower(), F.lit(s)))
    return expr

"""Parsing of scraped text into typed values; bad values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_text(c: Column) -> Column:
    """Trim spaces; empty text becomes null."""
    t = F.trim(c)
    return F.when(t != "", t)


def iso_date(c: Column) -> Column:
    """A real calendar date written exactly YYYY-MM-DD, else null."""
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(c, "yyyy-MM-dd"))


def whole_int(c: Column) -> Column:
    """The numeric value of text as an int when it is whole ('3.0' is 3).

    Only digits with an optional decimal part are a number: a cast alone would
    also take suffixes such as '3d'.
    """
    d = F.when(c.rlike(r"^-?[0-9]+(\.[0-9]+)?$"), c.try_cast("double"))
    ok = (d == F.floor(d)) & (F.abs(d) < 2147483648)
    return F.when(ok, d.try_cast("int"))


def clock_seconds(c: Column) -> Column:
    """Seconds of an M:SS or MM:SS clock with seconds below 60, else null."""
    pattern = r"^([0-9]{1,2}):([0-5][0-9])$"
    minutes = F.regexp_extract(c, pattern, 1).try_cast("int")
    seconds = F.regexp_extract(c, pattern, 2).try_cast("int")
    return F.when(c.rlike(pattern), minutes * 60 + seconds)


def nan_to_null(c: Column) -> Column:
    """NaN becomes null; other values pass unchanged."""
    return F.when(~F.isnan(c), c)


def ratio(num: Column, den: Column) -> Column:
    """num / den, null when the denominator is zero or null."""
    return F.when(den != 0, num / den)

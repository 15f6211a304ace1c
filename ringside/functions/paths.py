"""Storage key handling: keys are always '/'-separated and root-relative."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalise_key(c: Column) -> Column:
    """Backslashes become '/', and one leading './' is removed."""
    slashed = F.regexp_replace(c, r"\\", "/")
    return F.when(slashed.startswith("./"), F.substring(slashed, 3, 1 << 30)).otherwise(slashed)


def trim_slashes(text: str) -> str:
    """Drop leading and trailing slashes and empty parts of a folder path."""
    return "/".join(p for p in text.replace("\\", "/").split("/") if p)


def last_part(c: Column) -> Column:
    """Text after the last '/', the whole key when there is none."""
    return F.substring_index(c, "/", -1)


def is_unsafe_key(c: Column) -> Column:
    """True when a path part is '..' or the key is absolute."""
    return F.exists(F.split(c, "/"), lambda p: p == "..") | c.startswith("/")

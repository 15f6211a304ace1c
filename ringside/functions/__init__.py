"""Column expressions shared by the operators. All are built-in Spark
functions, so they stay inside whole-stage code generation."""

from ringside.functions.parse import (
    clean_text, clock_seconds, iso_date, nan_to_null, ratio, whole_int,
)
from ringside.functions.paths import (
    is_unsafe_key, last_part, normalise_key, trim_slashes,
)
from ringside.functions.profiles import normalise_name, normalise_stance

__all__ = [
    "clean_text", "clock_seconds", "iso_date", "nan_to_null", "ratio",
    "whole_int", "is_unsafe_key", "last_part", "normalise_key", "trim_slashes",
    "normalise_name", "normalise_stance",
]

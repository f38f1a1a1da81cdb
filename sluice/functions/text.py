"""Text helpers: white-space trimming and strict number recognition."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign, fraction and exponent; no NaN, no
# infinity, no type suffix, no surrounding white space.
DECIMAL_NUMBER = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
# An integer with optional sign.
INTEGER_NUMBER = r"^[+-]?[0-9]+$"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (Unicode aware), keep everything else."""
    return F.regexp_replace(c, r"(?U)^\s+|\s+$", "")


def is_blank(c: Column) -> Column:
    return c.rlike(r"(?U)^\s*$")


def as_decimal_number(c: Column) -> Column:
    """Double value of text that is a plain decimal number, else null."""
    return F.when(c.rlike(DECIMAL_NUMBER), c.try_cast("double"))


def as_integer(c: Column) -> Column:
    """Bigint value of integer text within 64 bits, else null."""
    return F.when(c.rlike(INTEGER_NUMBER), c.try_cast("bigint"))



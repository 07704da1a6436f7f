"""Strict text-to-number conversion and indicator rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits, optional fraction. No blanks, no
# thousands separators, no exponent, no words such as n/a.
PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A volume: digits only.
PLAIN_DIGITS = r"^[0-9]+\z"

INDICATOR_SCALE = 4


def strict_double(text: Column) -> Column:
    """The text as a double when it is a plain decimal number, else null."""
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("double"))


def strict_long(text: Column, pattern: str = PLAIN_DIGITS) -> Column:
    """The text as a 64-bit integer when it matches ``pattern`` and fits, else null."""
    return F.when(text.rlike(pattern), text.try_cast("bigint"))


def round_indicator(value: Column, scale: int = INDICATOR_SCALE) -> Column:
    """Round half-up (not banker's rounding) to ``scale`` decimals."""
    return F.round(value, scale)


def is_finite(value: Column) -> Column:
    """True for an ordinary number, false for NaN or an infinity, null for null."""
    return ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))

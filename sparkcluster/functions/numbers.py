"""Text-to-number rules shared by every reader of exported counters."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: optional sign, digits with an optional fraction or a
# fraction alone, then an optional exponent. No nan, inf, hex, underscores,
# quotes or type suffixes.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Characters trimmed around every field: spaces and tabs only.
FIELD_PAD = " \t"


def trim_field(c: Column) -> Column:
    """Remove surrounding spaces and tabs, and nothing else (a character trim, no regex)."""
    return F.trim(c, F.lit(FIELD_PAD))


def is_plain_decimal(c: Column) -> Column:
    """True when an already trimmed field is a plain decimal number."""
    return c.rlike(PLAIN_DECIMAL)


def to_double(c: Column) -> Column:
    """Parse a trimmed plain decimal; overflow gives an infinite value."""
    return c.try_cast("double")


def is_finite(c: Column) -> Column:
    """True for a non-null double that is neither NaN nor infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))

"""Parsing of typed-in text fields with built-in expressions.

Requests arrive as strings.  A field is first matched against a strict pattern, so that
Spark's lenient casts (which accept '1_0' in some engines, or whitespace) never decide
validity; only matching text reaches ``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a bare fraction), optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# Optional sign followed by digits.
INTEGER_PATTERN = r"^[+-]?[0-9]+$"


def is_decimal_text(c: Column) -> Column:
    return F.coalesce(c.rlike(DECIMAL_PATTERN), F.lit(False))


def is_integer_text(c: Column) -> Column:
    return F.coalesce(c.rlike(INTEGER_PATTERN), F.lit(False))


def parse_decimal(c: Column) -> Column:
    """Exact decimal value of well-formed text, NULL otherwise or when beyond 38 digits."""
    return F.when(is_decimal_text(c), c.try_cast("decimal(38,10)"))


def parse_integer(c: Column) -> Column:
    """Integer value of sign-and-digits text as decimal(38,0), NULL when malformed."""
    return F.when(is_integer_text(c), c.try_cast("decimal(38,0)"))


def text_sign(c: Column) -> Column:
    """-1, 0 or 1 for well-formed numeric text, also when the value overflows any type."""
    # Tiny numbers such as 1e-400 would be zero as a double, so the digits before any exponent decide.
    digits = F.regexp_extract(c, r"^[^eE]*", 0)
    return F.when(~digits.rlike("[1-9]"), 0).when(c.startswith("-"), -1).when(c.isNotNull(), 1)

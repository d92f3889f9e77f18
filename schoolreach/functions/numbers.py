"""Parsing of numbers submitted as text.

Every numeric field of the register arrives as text. One parser is shared by
all rules so that they agree on what counts as a number: the decimal a text
spells once surrounding whitespace is trimmed (an optional sign, digits with
an optional fraction and an optional exponent). Anything else, including
``NaN`` and infinities that Spark's own cast would accept, is missing (NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal: sign, digits with optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A text made only of Unicode decimal digits (any script), untrimmed.
ALL_DIGITS_PATTERN = r"(?U)^\p{Nd}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed(c: Column | str) -> Column:
    """Text with leading and trailing whitespace (tabs, line breaks) removed."""
    return F.regexp_replace(_col(c).cast("string"), r"^\s+|\s+$", "")


def parse_number(c: Column | str) -> Column:
    """The double a text spells, or NULL when it spells no finite decimal."""
    text = trimmed(c)
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)


def parse_count(c: Column | str, fill: float = 0.0) -> Column:
    """A count as double; missing or unparsable text becomes ``fill``."""
    return F.coalesce(parse_number(c), F.lit(float(fill)))


def parse_int(c: Column | str) -> Column:
    """An integer parsed by way of double, truncating any fraction."""
    return parse_number(c).try_cast("int")


def is_all_digits(c: Column | str) -> Column:
    """True when the text is one or more decimal digits of any script.

    NULL text gives False, so a missing name never fails a digit rule.
    """
    return F.coalesce(_col(c).rlike(ALL_DIGITS_PATTERN), F.lit(False))

"""Reading numbers out of text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed integer, or a number whose fraction is all zeros.
INTEGER_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
PLAIN_INTEGER_TEXT = r"^[+-]?[0-9]+$"
# Optional sign, digits with at most one point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def digits_to_long(text: Column) -> Column:
    """Keep only the ASCII digits, in order, and read them as an integer.

    ``'Rp 1.234'`` gives 1234, ``'-12,5'`` gives 125; no digit gives NULL.
    """
    digits = F.regexp_replace(text, "[^0-9]", "")
    return F.when(F.length(digits) > 0, digits.try_cast("long"))


def text_to_long(text: Column) -> Column:
    """Read trimmed text as a BIGINT when it is an integer, or a number whose
    fraction is all zeros (``'1987.0'``); anything else gives NULL."""
    t = F.trim(text)
    whole = F.regexp_extract(t, r"^([+-]?[0-9]+)", 1)
    return F.when(t.rlike(INTEGER_TEXT), whole.try_cast("long"))

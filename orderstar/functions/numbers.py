"""Number parsing and currency conversion on Spark columns.

Feed amounts arrive as text.  A value is accepted only when it is plain number
text: an optional sign, digits and an optional fraction, with surrounding white
space allowed, and no thousands separators, currency symbols or exponent.  It is
then rounded half away from zero to the target scale (Spark's decimal cast rounds
HALF_UP), and rejected if it does not fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Plain number text, with the number itself in group 1.
NUMBER_TEXT = r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$"


def is_number_text(c: Column) -> Column:
    return c.rlike(NUMBER_TEXT)


def number_core(c: Column) -> Column:
    """The number inside plain number text, or NULL when the text is not one (one regex evaluation)."""
    core = F.regexp_extract(c, NUMBER_TEXT, 1)
    return F.when(core != F.lit(""), core)


def parse_decimal(c: Column, precision: int = 10, scale: int = 2) -> Column:
    """Number text rounded half away from zero to decimal(precision, scale); NULL if invalid or too large."""
    return number_core(c).try_cast(T.DecimalType(precision, scale))


def parse_whole(c: Column) -> Column:
    """Number text rounded half away from zero to a bigint; NULL if invalid or out of range."""
    return number_core(c).try_cast(T.DecimalType(38, 0)).try_cast(T.LongType())


def to_usd(amount: Column, rate: Column) -> Column:
    """Local amount divided by the local-units-per-dollar rate, rounded half away from zero to 8 places.

    decimal(10,2) / decimal(15,7) gives an exact decimal(33,18) quotient; the cast
    to decimal(23,8) rounds it.  A NULL operand gives NULL.
    """
    return (amount.cast(T.DecimalType(10, 2)) / rate.cast(T.DecimalType(15, 7))).cast(T.DecimalType(23, 8))

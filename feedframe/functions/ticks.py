"""Column expressions that read comma-separated quote lines.

A quote line is ``pair,exchange,epoch_ms,ask,bid`` with no quoting. Two
readings exist:

* the *total* reading of the original job: at least four fields and field 3 a
  number (``NaN`` and ``Infinity`` included), truncated toward zero to a
  32-bit integer that saturates at the integer range;
* the *usable quote* reading of the market-data reports: additionally field 2
  is an integer epoch time in milliseconds and the ask is a finite number.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INT_MIN = -2147483648
INT_MAX = 2147483647

# Optionally signed decimal number with optional fraction and exponent, or NaN,
# or Infinity: the spellings a JVM double parser accepts for a price.
NUMBER_OR_SPECIAL = r"\A[+-]?(?:NaN|Infinity|(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\z"
# The same without NaN and Infinity.
DECIMAL_NUMBER = r"\A[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"
INTEGER = r"\A[+-]?[0-9]+\z"
# Epoch milliseconds of the years 1 to 9999, the times that a timestamp can show.
FIRST_MS, LAST_MS = -62135596800000, 253402300799999


def fields(value: Column) -> Column:
    """All comma-separated fields of a line; trailing empty fields are kept."""
    return F.split(value, ",", -1)


def field(parts: Column, index: int) -> Column:
    """Zero-based field ``index``, or null when the line is too short."""
    return F.try_element_at(parts, F.lit(index + 1))


# Every character up to U+0020: control characters and the space.
CONTROLS_AND_SPACE = "".join(chr(c) for c in range(0x21))


def strip_controls(text: Column) -> Column:
    """Remove characters up to U+0020 (spaces, tabs, CR) at both ends."""
    return F.btrim(text, F.lit(CONTROLS_AND_SPACE))


def price_text_is_number(text: Column) -> Column:
    return F.coalesce(text.rlike(NUMBER_OR_SPECIAL), F.lit(False))


def truncated_price(number: Column) -> Column:
    """Double to a 32-bit integer the way a JVM narrowing conversion does it.

    NaN gives 0, out-of-range values saturate, everything else is truncated
    toward zero.
    """
    clamped = F.greatest(F.least(number, F.lit(float(INT_MAX))), F.lit(float(INT_MIN)))
    return F.when(F.isnan(number), F.lit(0)).otherwise(clamped.cast("int"))


def finite_number(text: Column) -> Column:
    """A trimmed decimal text as a finite double, else null."""
    # The cast ignores the same characters at both ends as strip_controls, so the costly trimming is done only once.
    number = text.try_cast("double")
    ok = F.coalesce(strip_controls(text).rlike(DECIMAL_NUMBER), F.lit(False)) & (F.abs(number) != F.lit(float("inf")))
    return F.when(ok, number)


def epoch_ms(text: Column, first: int | None = None, last: int | None = None) -> Column:
    """An integer field as epoch milliseconds, else null; also null outside ``first`` to ``last`` if these are given."""
    ms = text.try_cast("bigint")
    ok = F.coalesce(text.rlike(INTEGER), F.lit(False))
    return F.when(ok if first is None else ok & ms.between(first, last), ms)


def quote_ms(text: Column) -> Column:
    """An integer field as the epoch milliseconds of a timestamp, else null."""
    return epoch_ms(text, FIRST_MS, LAST_MS)

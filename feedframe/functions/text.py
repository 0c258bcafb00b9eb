"""Column expressions for text lines and words.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation on the executors and never calls back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a maximal run of Unicode letters (general category L). Java's regex
# engine matches code points, so letters outside the Basic Multilingual Plane
# count as one character and combining marks (category M) separate words.
WORD_PATTERN = r"\p{L}+"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(value: Column | str) -> Column:
    """Array of the words of a line, in order of appearance."""
    return F.regexp_extract_all(col_of(value), F.lit(WORD_PATTERN), 0)


def utf16_length(value: Column | str) -> Column:
    """Length in UTF-16 code units: a character outside the BMP counts 2."""
    return (F.octet_length(F.encode(col_of(value), "UTF-16BE")) / 2).cast("bigint")


def is_blank(value: Column | str) -> Column:
    """True when nothing is left after removing U+0020 at both ends.

    Spark's ``trim`` removes only the space character, so a line holding a tab
    is not blank.
    """
    return F.trim(col_of(value)) == F.lit("")


def whole_match(value: Column | str, pattern: str) -> Column:
    """True when the entire value matches ``pattern``.

    ``\\A`` and ``\\z`` anchor at the very start and end, so a trailing line
    break or carriage return must be matched too; the group makes an
    alternation apply to the whole value.
    """
    return col_of(value).rlike(rf"\A(?:{pattern})\z")


def quote_literal(delimiter: str) -> str:
    """A regex that matches ``delimiter`` literally."""
    if "\\E" in delimiter:
        # \Q...\E cannot hold \E; escape character by character instead.
        return "".join("\\" + ch if not ch.isalnum() else ch for ch in delimiter)
    return rf"\Q{delimiter}\E"


def literal_split(value: Column | str, delimiter: str) -> Column:
    """Every piece between literal occurrences of ``delimiter``, empties kept."""
    if delimiter == "":
        raise ValueError("delimiter must not be empty")
    return F.split(col_of(value), quote_literal(delimiter), -1)


def shortest_decimal(number: Column | str) -> Column:
    """A double as the shortest decimal that reads back to it, such as ``2.0E23`` and ``0.1``.

    The cast to text sometimes has more digits than needed, but never when it has at
    most 15. Longer texts are tried with 15, 16 and 17 digits.
    """
    number = col_of(number)
    text = number.cast("string")
    tries = []
    for digits in (15, 16, 17):
        rounded = F.format_string(f"%.{digits - 1}e", number)
        mantissa = F.regexp_replace(F.substring_index(rounded, "e", 1), r"(\.\d+?)0*$", "$1")
        exponent = F.substring_index(rounded, "e", -1).cast("int")
        plain = F.regexp_replace(rounded.try_cast("decimal(38,20)").cast("string"), r"(\.\d+?)0*$", "$1")
        spelled = F.when(exponent.between(-3, 6), plain).otherwise(F.concat(mantissa, F.lit("E"), exponent.cast("string")))
        tries.append(F.when(rounded.try_cast("double") == number, spelled))
    return F.when(F.length(text) > 16, F.coalesce(*tries, text)).otherwise(text)

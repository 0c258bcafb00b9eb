"""Row generators and filters over text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.functions.text import literal_split, whole_match, words


def tokenize_words(df: DataFrame, column: str = "value", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per word occurrence: ``keep`` columns, 1-based ``position``, ``word``.

    A word is a maximal run of Unicode letters; case and form are kept.
    Lines without letters give no rows.
    """
    exploded = df.select(*keep, F.posexplode(words(column)).alias("pos", "word"))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("position"), "word")


def split_literal(df: DataFrame, column: str, delimiter: str, keep: tuple[str, ...] = (), name: str = "piece") -> DataFrame:
    """One row per piece between literal delimiters, empty pieces included."""
    exploded = df.select(*keep, F.posexplode(literal_split(column, delimiter)).alias("pos", name))
    return exploded.select(*keep, (F.col("pos") + 1).cast("int").alias("position"), name)


def filter_non_empty(df: DataFrame, column: str) -> DataFrame:
    """Drop zero-length strings; whitespace-only strings stay."""
    return df.filter(F.col(column) != F.lit(""))


def filter_key_regex(df: DataFrame, key: str, pattern: str) -> DataFrame:
    """Keep rows whose whole ``key`` matches ``pattern`` (case-sensitive)."""
    return df.filter(whole_match(key, pattern))

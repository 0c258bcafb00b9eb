"""Line and match metrics as one-row (or per-group) aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedframe.functions.text import is_blank, utf16_length, whole_match


def line_metrics(df: DataFrame, column: str = "value", by: tuple[str, ...] = ()) -> DataFrame:
    """Line count, blank lines and the distribution of line lengths.

    Length counts UTF-16 code units of the line as stored; a line is blank
    when nothing is left after removing spaces at both ends.
    """
    length = utf16_length(column)
    aggs = [
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_blank(column)).alias("empty_lines"),
        F.sum(length).cast("bigint").alias("len_sum"),
        F.min(length).cast("bigint").alias("len_min"),
        F.max(length).cast("bigint").alias("len_max"),
    ]
    grouped = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return grouped.withColumn("len_mean", F.col("len_sum") / F.col("lines"))


def match_metrics(df: DataFrame, key: str, pattern: str) -> DataFrame:
    """Numbers of rows whose whole ``key`` does and does not match ``pattern``."""
    m = whole_match(key, pattern)
    return df.agg(
        F.count_if(m).alias("matched_words"),
        F.count_if(~m).alias("unmatched_words"),
    )

"""Plain text files: one row per line in, one line per row out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedframe.session import few_listing_tasks


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of a file, folder or glob, blank lines included.

    Lines end at LF, CRLF or CR; a leading UTF-8 byte-order mark is dropped.
    """
    with few_listing_tasks(spark):
        return spark.read.text(path)


def write_lines(df: DataFrame, path: str, column: str = "value") -> None:
    """Write a string column as unordered text shards with no header."""
    df.select(column).write.mode("overwrite").text(path)

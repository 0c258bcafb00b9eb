"""Reading corpus tables and carrying their columns along."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.session import stored
from feedframe.sources.tables import table_path

__all__ = ["corpus_table", "has_table", "packed", "stored"]


def corpus_table(spark: SparkSession, tables_dir: str, name: str, *columns: str) -> DataFrame:
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*columns) if columns else df


def has_table(spark: SparkSession, tables_dir: str, name: str) -> bool:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def packed(docs: DataFrame, *added: str) -> Column:
    """All columns of ``docs`` as one struct ``doc``, whatever their names.

    An operator that adds columns names them here: an input column of the same
    name gives way to the added one.
    """
    taken = {name.lower() for name in added}
    keep = [c for c in docs.columns if c.lower() not in taken]
    return F.struct(*[F.col(f"`{c}`") for c in keep]).alias("doc")

"""Reading the raw feed tables.

Each feed table is a Parquet dataset ``<tables_dir>/<name>.parquet`` holding
lines exactly as a text reader hands them over.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEXT_LINES = "text_lines"
TICK_LINES = "tick_lines"
LANDED_FILES = "landed_files"
CANDLE_DOCS = "candle_docs"
MIXED_TEXTS = "mixed_texts"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


#: Session setting: partitions over which the rows of a feed table are dealt after the scan.
SCAN_PARTITIONS = "spark.feedframe.scan.partitions"


def spread(df: DataFrame) -> DataFrame:
    """Deal the rows of a scan over as many partitions as ``SCAN_PARTITIONS`` says, if it is set.

    A table stored as one row group is read by one task, which then does all
    per-row work (regexes, JSON). The setting is for such tables; it costs a
    shuffle of the rows, so it is off by default.
    """
    partitions = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def read_table(spark: SparkSession, tables_dir: str, name: str, *columns: str, parallel: bool = True) -> DataFrame:
    """Read a feed table, keeping only ``columns`` so the scan prunes the rest."""
    df = spark.read.parquet(table_path(tables_dir, name))
    if columns:
        df = df.select(*columns)
    return spread(df) if parallel else df

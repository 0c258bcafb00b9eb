"""Where jobs keep intermediate and output folders.

Jobs that must cut lineage or write side outputs use the shared folder named
by the session's ``spark.checkpoint.dir``. Only a local session without that
setting gets a private temporary folder, so a cluster never writes to a
machine-local path.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    root = tempfile.mkdtemp(prefix="feedframe-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder path under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/feedframe/{name}/{uuid.uuid4().hex}"


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """List folders with one task for each core instead of one for each folder or file.

    Starting a task takes far longer than listing a small folder.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    with _setting(spark, key, str(min(int(spark.conf.get(key)), max(1, spark.sparkContext.defaultParallelism)))):
        yield


def dealt(df: DataFrame, *columns: Column | str) -> DataFrame:
    """``df`` dealt by ``columns`` over all shuffle partitions, for writes whose cost is the number of files, not their size.

    Adaptive execution merges small partitions, so that one task would write thousands of small files.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *columns)


#: About how many rows a task groups at most, so that its memory doesn't grow with the table.
ROWS_PER_TASK = 500_000


def tasks_for(spark: SparkSession, rows: int) -> int:
    """The session's shuffle partitions, or more if ``rows`` are too many for them."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-rows // ROWS_PER_TASK))


@contextmanager
def enough_tasks(spark: SparkSession, rows: int) -> Iterator[None]:
    """Shuffle with as many tasks as ``rows`` need; see :func:`tasks_for`."""
    with _setting(spark, "spark.sql.shuffle.partitions", str(tasks_for(spark, rows))):
        yield


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` came to its end."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(mark)


def stored(df: DataFrame, name: str, flag: str | None = None) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts lineage: what follows neither recomputes ``df`` nor loses it
    with an executor, and joins see its true size. Rows for which the boolean column
    ``flag`` is true lie apart from the others, so that a filter on it reads only its own rows.
    """
    path = scratch_path(df.sparkSession, name)
    if flag is None:
        df.write.parquet(path)
    else:
        # With a writer for each value, the rows needn't be sorted by it first.
        with _setting(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", "3"):
            df.write.partitionBy(flag).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

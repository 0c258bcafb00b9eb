"""A persistent table kept by UTC day that several jobs may update at once.

An update writes new files for the days it touches and then commits a list of the
folder that holds each day. The list takes the next number by a rename that fails
if the number is taken, so of two updates at once one comes first, and the other
starts from its result. Files that were written are never changed, so a reader keeps the
version it began with, and a job that dies before its commit leaves the table as it was.
"""

from __future__ import annotations

import json
import uuid
from collections import Counter
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedframe.session import tasks_for


class DayTable:
    """Rows of ``schema`` in the folder ``path``, each in the day that its column ``day`` names.

    ``key`` names columns by which the rows of a day are spread evenly over tasks and files.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self.spark, self.path, self.key = spark, path.rstrip("/"), list(key)
        self.schema = StructType.fromDDL(schema)
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs

    def _commits(self) -> list[int]:
        folder = self._hadoop.Path(f"{self.path}/commits")
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [x.getPath().getName() for x in fs.listStatus(folder)] if fs.exists(folder) else []
        return sorted(int(name[:-5]) for name in names if name.endswith(".json") and name[:-5].isdigit())

    def snapshot(self, version: int | None = None) -> tuple[int, dict[str, str]]:
        """A version's number, by default the latest, and the folder of each of its days. An empty table is version 0."""
        version = max(self._commits(), default=0) if version is None else version
        if not version:
            return 0, {}
        path = f"{self.path}/commits/{version:08d}.json"
        return version, json.loads("".join(r.value for r in self.spark.read.text(path, wholetext=True).collect()))

    def _commit(self, version: int, days: dict[str, str]) -> bool:
        """Make ``days`` the given version, unless that number is taken."""
        folder = f"{self.path}/commits"
        written, final = self._hadoop.Path(f"{folder}/_{uuid.uuid4().hex}"), self._hadoop.Path(f"{folder}/{version:08d}.json")
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        out = written.getFileSystem(conf).create(written)
        try:
            out.write(bytearray(json.dumps(days, sort_keys=True).encode()))
        finally:
            out.close()
        gateway = self.spark.sparkContext._gateway
        options = gateway.new_array(gateway.jvm.org.apache.hadoop.fs.Options.Rename, 0)
        files = self._hadoop.FileContext.getFileContext(written.getFileSystem(conf).makeQualified(written).toUri(), conf)
        try:
            files.rename(written, final, options)
        except Py4JJavaError as error:
            if "FileAlreadyExistsException" in error.java_exception.getClass().getName():
                return False
            raise
        return True

    def read(self, version: int | None = None, days: set[str] | None = None) -> DataFrame:
        """The rows of a version, by default the latest, or only those of some of its days."""
        folders = [folder for day, folder in self.snapshot(version)[1].items() if days is None or day in days]
        return self._read(folders)

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def _divided(self, rows: DataFrame, sizes: dict[str, int]) -> DataFrame:
        """``rows`` divided by day and ``_part``. A day has as many parts as its share, by ``sizes``, of the tasks that the rows need."""
        tasks = tasks_for(self.spark, sum(sizes.values()))
        parts = {day: -(-tasks * n // sum(sizes.values())) for day, n in sizes.items()}
        large = [F.lit(x) for day, n in parts.items() if n > 1 for x in (day, n)]  # no more days than there are tasks
        of_day = F.coalesce(F.create_map(*large)[F.col("day").cast("string")], F.lit(1)) if large else F.lit(1)
        parted = rows.select("*", F.pmod(F.xxhash64(*self.key), of_day).alias("_part"))
        more = tasks > int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        # Dealt by hash, several of many parts would meet in one task.
        return parted.repartitionByRange(tasks, "day", "_part") if more else parted.repartition("day", "_part")

    def update(self, rows: DataFrame, merge: Callable[[DataFrame, list[str]], DataFrame]) -> int:
        """Add ``rows`` and return the number of the version that has them.

        ``merge`` gets what a day held together with its new rows and returns what
        the day is to hold. Rows come to it divided by the columns it is given in
        its second argument; a grouping that has these among its keys needs no
        further shuffle. ``rows`` are read more than once, so they should be stored.
        """
        added = _rows_by_day(rows)
        touched = set(added)
        version, days = self.snapshot()
        while True:
            held = {day: days.get(day) for day in touched}
            folders = [folder for folder in held.values() if folder]
            before = self._read(folders)
            sizes = added + _rows_by_day(before) if folders else added
            both = before.unionByName(rows.select(*self.schema.names))
            merged = merge(self._divided(both, sizes), ["day", "_part"])
            data = f"data/{uuid.uuid4().hex}"
            if touched:
                # The day is also kept as a column, so that a day's files are whole without their folder's name.
                (merged.select(*self.schema.names, F.col("day").alias("_day")).write.partitionBy("_day").parquet(f"{self.path}/{data}"))
            new = {day: f"{data}/_day={day}" for day in touched}
            while {day: days.get(day) for day in touched} == held:
                if self._commit(version + 1, {**days, **new}):
                    return version + 1
                version, days = self.snapshot()


def _rows_by_day(rows: DataFrame) -> Counter[str]:
    return Counter({str(r.day): r["count"] for r in rows.groupBy("day").count().collect()})


def day_of_ms(milliseconds: str) -> Column:
    """The UTC date of an epoch time in milliseconds, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col(milliseconds) / 86400000).cast("int"))

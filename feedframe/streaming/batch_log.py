"""A table to which every micro-batch of a stream adds, and that stays quick to read.

Each batch writes a segment of its own. Whenever ``width`` segments of one level are
full, they are folded into a single segment of the next level, so a reader opens
fewer than ``width`` segments for each level: 1,000 batches in tens are one segment,
and 999 are 27. A row is rewritten once for each level, not with every fold.

Files that were written are never changed or removed, so a reader keeps what it
began with. A batch that is replayed writes a second copy of its segment, of which
readers take one; a segment whose writer died is not complete and is passed over.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedframe.session import is_complete

WIDTH = 10


class BatchLog:
    """The rows of all batches in the folder ``path``.

    ``fold`` combines the rows of several batches into rows of the same columns. It must
    give the same result whether it gets all rows at once or rows that it has folded before.
    A folder belongs to one stream checkpoint, whose batch numbers it relies on.
    """

    def __init__(self, spark: SparkSession, path: str, fold: Callable[[DataFrame], DataFrame], width: int = WIDTH):
        if width < 2:
            raise ValueError("a fold needs at least two segments")
        self.spark, self.path, self.fold, self.width = spark, path.rstrip("/"), fold, width
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs

    def _complete(self, name: str) -> bool:
        return is_complete(self.spark, f"{self.path}/{name}")

    def _segments(self) -> dict[tuple[int, int], list[str]]:
        """Folder names by level and number; a segment has several if its batch was replayed."""
        folder = self._hadoop.Path(self.path)
        fs = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        found: dict[tuple[int, int], list[str]] = {}
        for entry in fs.listStatus(folder) if fs.exists(folder) else []:
            name = entry.getPath().getName()
            if parts := re.fullmatch(r"level(\d+)-(\d+)-[0-9a-f]{32}", name):
                found.setdefault((int(parts[1]), int(parts[2])), []).append(name)
        return found

    def _covering(self, segments: dict[tuple[int, int], list[str]]) -> list[str]:
        """The fewest complete segments that together hold every batch of ``segments``."""
        chosen: dict[tuple[int, int], str] = {}
        top = max((level for level, _ in segments), default=0)
        for level, number in sorted(segments, reverse=True):
            above = ((up, number // self.width ** (up - level)) for up in range(level + 1, top + 1))
            if not any(segment in chosen for segment in above):
                whole = next((name for name in sorted(segments[level, number]) if self._complete(name)), None)
                if whole:
                    chosen[level, number] = whole
        return list(chosen.values())

    def _read(self, names: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/{name}" for name in names])

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Add the rows of a batch, and fold the segments that it completes."""
        level, number = 0, batch_id
        rows.write.parquet(f"{self.path}/level{level}-{number}-{uuid.uuid4().hex}")
        while (number + 1) % self.width == 0:
            level, number = level + 1, number // self.width
            below = {at: names for at, names in self._segments().items()
                     if at[0] < level and at[1] // self.width ** (level - at[0]) == number}
            self.fold(self._read(self._covering(below))).write.parquet(f"{self.path}/level{level}-{number}-{uuid.uuid4().hex}")

    def segments(self) -> list[str]:
        """The folders that a reader opens now."""
        return [f"{self.path}/{name}" for name in self._covering(self._segments())]

    def read(self) -> DataFrame:
        """The rows of all batches so far, folded."""
        names = self._covering(self._segments())
        if not names:
            raise FileNotFoundError(f"no batch has been written to {self.path}")
        return self.fold(self._read(names))

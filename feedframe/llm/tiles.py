"""Comparing all members of a group without gathering the group in one task.

A group larger than a block is cut into blocks by a hash of the member, and
every two blocks meet in a tile. Each tile is a bounded piece of work.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def tiled(rows: DataFrame, group: str, member: str, block: int) -> DataFrame:
    """The rows of groups of two or more, with the ``tile`` they meet others in.

    A group of up to ``block`` rows is one tile. Rows of larger groups are in
    as many tiles as their group has blocks.
    """
    sizes = rows.groupBy(group).agg(F.count("*").alias("_size")).where("_size > 1")
    blocks = F.ceil(F.col("_size") / block).cast("int")
    own = F.pmod(F.hash(member), blocks)
    placed = rows.join(sizes, group).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    tile = F.xxhash64(group, F.least(own, F.col("_other")), F.greatest(own, F.col("_other")))
    return placed.withColumn("tile", tile).drop("_size", "_other")


def by_tile(rows: DataFrame) -> DataFrame:
    """Bring each tile together, in order, in one partition."""
    return rows.repartition("tile").sortWithinPartitions("tile")


def whole_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of one tile at a time from the sorted batches of a partition."""
    rest: list[pa.Table] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        tile = table["tile"].to_numpy()
        cuts = np.flatnonzero(np.diff(tile)) + 1
        edges = [0, *cuts.tolist(), len(tile)]
        if rest and rest[0]["tile"][0].as_py() != int(tile[0]):
            yield pa.concat_tables(rest)
            rest = []
        for lo, hi in zip(edges[:-2], edges[1:-1]):
            yield pa.concat_tables([*rest, table.slice(lo, hi - lo)])
            rest = []
        rest.append(table.slice(edges[-2]))
    if rest:
        yield pa.concat_tables(rest)


def forest(linked: np.ndarray) -> Iterator[tuple[int, int]]:
    """Edges from the first member of each component of a symmetric matrix of links to its others."""
    left = np.ones(len(linked), dtype=bool)
    while left.any():
        root = int(np.argmax(left))
        left[root] = False
        border = [root]
        while border:
            found = np.flatnonzero(linked[border.pop()] & left).tolist()
            left[found] = False
            border += found
            for other in found:
                yield root, other

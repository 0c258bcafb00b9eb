"""Joining each row with what was latest at its time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def join_latest(left: DataFrame, right: DataFrame, key: str, at: str, since: str, name: str, block: int = 60_000_000) -> DataFrame:
    """Add ``name``: the row of ``right`` with the same ``key`` and the largest ``since`` up to ``at``, however old.

    ``at`` and ``since`` are whole numbers of one unit, and ``right`` has one row
    for each key and ``since``. Rows without a match get null. Time is cut into blocks of ``block``.
    The right rows of a block, with the one that still held when it began, meet the left rows
    by an ordinary join on key and block. So no key's rows are ordered in one task; the only
    ordered work is over one row for each key and block. ``left`` is read twice: store it if it is costly.
    """
    row = F.struct(F.col(since), *[c for c in right.columns if c not in (key, since)])
    own = right.groupBy(key, F.floor(F.col(since) / block).alias("_block")).agg(F.array_sort(F.collect_list(row)).alias("_rows"))
    asked = left.select(key, F.floor(F.col(at) / block).alias("_block")).distinct()
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    held = F.last(F.element_at("_rows", -1), ignorenulls=True).over(earlier)
    blocks = own.join(asked, [key, "_block"], "full").withColumn("_held", held)
    known = blocks.select(key, "_block", F.filter(
        F.concat(F.array("_held"), F.coalesce("_rows", F.slice(F.array("_held"), 1, 0))), lambda r: r.isNotNull()).alias("_known"))
    joined = left.withColumn("_block", F.floor(F.col(at) / block)).join(known, [key, "_block"], "left")
    found = F.try_element_at(F.filter("_known", lambda r: r[since] <= F.col(at)), F.lit(-1))
    return joined.select(*left.columns, found.alias(name))

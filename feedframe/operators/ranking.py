"""Top-k, ranks and global positions.

Global positions (1, 2, 3, ... over a total order) are computed without
moving all rows into one task: rows are cut into key ranges by sampled
boundaries, each range computes local running sums in parallel, and only one
total per range (a bounded number of rows) is combined into offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans as a take-ordered: every task keeps its own
    best ``k`` and only those reach the final merge, so the ranking window
    runs over at most ``k`` rows.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: list[str], k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group by ``order``, with a 1-based ``rank``.

    Filtering ``row_number() <= k`` lets Spark insert a partial window group
    limit before the shuffle, so a large group sends at most ``k`` rows per
    task across the network.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= k)


def _range_bounds(df: DataFrame, order_col: str, ranges: int, seed: int = 17) -> list:
    """Up to ``ranges - 1`` sorted boundary keys from a bounded sample."""
    distinct = df.count()
    if distinct == 0:
        return []
    target = ranges * 32
    fraction = min(1.0, target / distinct)
    sample = sorted(r[0] for r in df.select(order_col).sample(fraction=fraction, seed=seed).collect())
    if len(sample) < 2:
        return []
    step = max(1, len(sample) // ranges)
    return sorted(set(sample[step::step]))


def exclusive_running_sum(
    df: DataFrame, order_col: str, weight: str, name: str = "start", ranges: int = 64
) -> DataFrame:
    """Add ``name`` = sum of ``weight`` over all rows ordered before this one.

    ``order_col`` must be unique (for example the key of an aggregate).
    """
    bounds = _range_bounds(df, order_col, ranges)
    key = F.col(order_col)
    bucket = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b <= key)) if bounds else F.lit(0)
    tagged = df.withColumn("_range", bucket)
    within = Window.partitionBy("_range").orderBy(order_col)
    local = tagged.withColumn(
        "_local", F.coalesce(F.sum(weight).over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).withColumn("_range_total", F.sum(weight).over(Window.partitionBy("_range")))
    totals = local.groupBy("_range").agg(F.first("_range_total").alias("_t"))
    # One row per range: a bounded table, safe to order in one task and broadcast.
    offsets = totals.select(
        "_range",
        F.coalesce(
            F.sum("_t").over(Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    joined = local.join(F.broadcast(offsets), "_range")
    return joined.withColumn(name, (F.col("_offset") + F.col("_local")).cast("bigint")).drop(
        "_range", "_local", "_range_total", "_offset"
    )


def expand_runs(df: DataFrame, start: str, count: str, name: str = "pos", chunk: int = 1 << 20) -> DataFrame:
    """One row per position ``start + 1 .. start + count`` of each run.

    Runs are first cut into chunks of at most ``chunk`` positions and the
    chunks spread across tasks, so one huge run does not land in one task.
    """
    chunks = df.withColumn(
        "_chunk", F.explode(F.sequence(F.lit(0), ((F.col(count) - 1) / chunk).cast("bigint")))
    ).repartition("_chunk", start)
    lo = F.col(start) + F.col("_chunk") * chunk + 1
    hi = F.col(start) + F.least(F.col(count), (F.col("_chunk") + 1) * chunk)
    return chunks.withColumn(name, F.explode(F.sequence(lo, hi))).drop("_chunk")

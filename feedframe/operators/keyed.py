"""Keyed aggregations, routing and bag union.

All aggregates here are algebraic, so Spark combines them map-side before
the shuffle: a key that holds a large share of all rows costs one partial row
per task, not one row per input line.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedframe.session import stored


def count_per_element(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Occurrences of each distinct value of ``column``."""
    return df.groupBy(column).agg(F.count(F.lit(1)).alias(name))


def wrap_int32(total: Column) -> Column:
    """A 64-bit total wrapped to a signed 32-bit integer, as integer overflow would."""
    two31 = F.lit(2147483648)
    return (F.pmod(total + two31, F.lit(4294967296)) - two31).cast("int")


def sum_per_key(df: DataFrame, key: str, value: str, name: str = "total", wrap32: bool = False) -> DataFrame:
    """Integer sum of ``value`` per ``key`` as a 64-bit total, duplicates included."""
    total = F.sum(F.col(value).cast("bigint"))
    out = df.groupBy(key).agg(total.alias(name))
    if wrap32:
        out = out.withColumn(name, wrap_int32(F.col(name)))
    return out


def combine_per_key(
    df: DataFrame,
    key: str,
    value: str,
    combiner: Callable[[Column], Column] = F.sum,
    name: str = "total",
) -> DataFrame:
    """Reduce each key's values with an aggregate function (a sum by default)."""
    out = df.groupBy(key).agg(combiner(F.col(value)).alias(name))
    if combiner is F.sum:
        out = out.withColumn(name, F.col(name).cast("bigint"))
    return out


def value_histogram(df: DataFrame, key: str, value: str) -> DataFrame:
    """Run-length form of each key's values: one row per (key, value, n)."""
    return df.groupBy(key, value).agg(F.count(F.lit(1)).alias("n"))


def group_values(df: DataFrame, key: str, value: str, name: str = "values") -> DataFrame:
    """Each key's values as one ascending list, duplicates kept.

    The values are first counted per (key, value) with a distributed
    aggregate, so only distinct values travel to the key's row; the list is
    then expanded from those runs. The output row is as long as the key's
    group, which is what the list form asks for.
    """
    runs = value_histogram(df, key, value)
    collected = runs.groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col(value).alias("v"), F.col("n")))).alias("_runs")
    )
    expanded = F.flatten(F.transform("_runs", lambda r: F.array_repeat(r["v"], r["n"].cast("int"))))
    return collected.select(key, expanded.alias(name))


def group_values_in_pieces(df: DataFrame, key: str, value: str, size: int, name: str = "values") -> DataFrame:
    """Each key's values in ascending order, duplicates kept, as lists of at most ``size``.

    Pieces are numbered from 0 and all but a key's last are full, so one after the other
    they are the key's whole list. A key of any size is shared out among tasks: its
    distinct values are cut into ranges, and only the ranges' totals are added up by key.
    Null values are left out.
    """
    if size < 1:
        raise ValueError("a piece holds at least one value")
    runs = value_histogram(df.select(F.col(key).alias("k"), F.col(value).alias("v")).where("v IS NOT NULL"), "k", "v")
    placed = stored(runs.repartitionByRange("k", "v").withColumn("range", F.spark_partition_id()), "value_runs")
    earlier = Window.partitionBy("k").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = placed.groupBy("k", "range").agg(F.sum("n").alias("held")).select(
        F.col("k").alias("k2"), F.col("range").alias("range2"), F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("shift"))
    within = Window.partitionBy("k", "range").orderBy("v").rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("local", F.coalesce(F.sum("n").over(within), F.lit(0)))
    start = F.col("shift") + F.col("local")
    runs = local.join(shifts, (F.col("range") == F.col("range2")) & F.col("k").eqNullSafe(F.col("k2"))).select(
        "k", "v", start.alias("start"), (start + F.col("n")).alias("end"))
    cut = runs.withColumn("piece", F.explode(F.sequence(F.expr(f"start div {size}"), F.expr(f"(end - 1) div {size}"))))
    times = F.least("end", (F.col("piece") + 1) * size) - F.greatest("start", F.col("piece") * size)
    pieces = cut.groupBy("k", "piece").agg(F.sort_array(F.collect_list(F.struct("v", times.cast("int").alias("times")))).alias("runs"))
    values = F.flatten(F.transform("runs", lambda r: F.array_repeat(r["v"], r["times"])))
    return pieces.select(F.col("k").alias(key), "piece", values.alias(name))


def sum_grouped_values(df: DataFrame, key: str, values: str, name: str = "total") -> DataFrame:
    """Add up each collected list from zero as a 64-bit integer."""
    total = F.aggregate(values, F.lit(0).cast("bigint"), lambda acc, x: acc + x.cast("bigint"))
    return df.select(key, total.alias(name))


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Bag union by column name; duplicates are kept."""
    if not frames:
        raise ValueError("union_all needs at least one frame")
    return reduce(DataFrame.unionByName, frames)


def constant_route(n: int) -> Column:
    """The original routing rule: it ignores the row and returns n / 100."""
    return F.lit(n // 100)


def route(df: DataFrame, n: int = 10, bucket: Column | None = None, name: str = "bucket") -> DataFrame:
    """Tag each row with the output in ``[0, n)`` it goes to.

    A null or out-of-range bucket fails the job rather than losing the row.
    """
    b = constant_route(n) if bucket is None else bucket
    checked = F.when(
        b.isNotNull() & (b >= 0) & (b < n), b.cast("int")
    ).otherwise(F.raise_error(F.concat(F.lit(f"bucket outside [0, {n}): "), b.cast("string"))))
    return df.withColumn(name, checked)


def partition_split(df: DataFrame, n: int = 10, bucket: Column | None = None) -> list[DataFrame]:
    """Route each row to exactly one of ``n`` outputs.

    Routing is logical (a filter per output), not a physical repartition;
    persist the input first when the bucket is data-dependent, since each
    output rescans it.
    """
    tagged = route(df, n, bucket, "_bucket")
    return [tagged.filter(F.col("_bucket") == i).drop("_bucket") for i in range(n)]

"""Trading rules tried on the candle book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.plans.candles import SERIES, complete_book, series_window


def breakout_trades(rows: DataFrame, entry: int = 20, exit: int = 10) -> DataFrame:
    """The trades of a breakout rule on each series of complete candles.

    Buy at the close that is above every high of the ``entry`` candles before it; then sell
    at the first later close below every low of the ``exit`` candles before it.

    Whether a position is held needs no loop over the candles. A candle that
    only signals a purchase leaves a holding, one that only signals a sale leaves none, and one that signals
    both turns the position round. So the state follows from the last candle with one signal and the number of
    those with both since then, which running windows over the series give in one sort.
    """
    w = series_window()
    highs, lows = w.rowsBetween(-entry, -1), w.rowsBetween(-exit, -1)
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    up = (F.count(F.lit(1)).over(highs) == entry) & (F.col("c") > F.max("h").over(highs))
    down = (F.count(F.lit(1)).over(lows) == exit) & (F.col("c") < F.min("l").over(lows))
    signals = rows.select(*SERIES, "candle_time", "c", F.row_number().over(w).alias("place"), up.alias("up"), down.alias("down"))
    both = signals.filter(F.col("up") | F.col("down")).withColumn(
        "turns", F.sum((F.col("up") & F.col("down")).cast("long")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    one = F.when(F.col("up") != F.col("down"), F.struct(F.col("up").alias("holding"), "turns"))
    last = F.last(one, ignorenulls=True).over(earlier)
    turned = F.coalesce(F.lag("turns").over(w), F.lit(0)) - F.coalesce(last["turns"], F.lit(0))
    state = both.withColumn("holding", F.coalesce(last["holding"], F.lit(False)) != (turned % 2 == 1))
    deals = state.filter(F.when(F.col("holding"), F.col("down")).otherwise(F.col("up")))
    sale = F.lead(F.struct("candle_time", "c", "place")).over(w)
    bought = deals.withColumn("sale", sale).filter(~F.col("holding"))
    return bought.select(
        *SERIES, F.col("candle_time").alias("entry_time"), F.col("c").alias("entry_price"),
        F.col("sale.candle_time").alias("exit_time"), F.col("sale.c").alias("exit_price"),
        (F.col("sale.place") - F.col("place")).cast("long").alias("held"),
        F.when(F.col("c") != 0, F.col("sale.c") / F.col("c") - 1).alias("ret"))


def candle_breakout_trades(spark: SparkSession, tables_dir: str) -> DataFrame:
    return breakout_trades(complete_book(spark, tables_dir))

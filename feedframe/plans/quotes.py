"""Market reports over every quote once, across exchanges and against candles."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.functions.candles import PRICE_KEYS, STEP_SECONDS, step_seconds
from feedframe.functions.text import shortest_decimal
from feedframe.operators.asof import join_latest
from feedframe.plans.candles import complete_book, explode_candles, price_sides
from feedframe.plans.ticks import clean_quotes, distinct_quotes, tick_lines
from feedframe.session import scratch_path, stored
from feedframe.sources.text import read_lines, write_lines

MINUTE_MS = 60_000


def quotes_once(lines: DataFrame) -> DataFrame:
    """Each quote of ``lines`` (``line_id``, ``value``) once, with its smallest ``line_id``."""
    return distinct_quotes(clean_quotes(lines).filter(F.col("reason").isNull()), F.col("line_id"), "line_id")


def instrument_of(pair: str) -> Column:
    """The name under which candles list a pair."""
    return F.replace(F.col(pair), F.lit("/"), F.lit("_"))


# ---------------------------------------------------------------- best quotes


def _best_within(block: pd.DataFrame) -> pd.DataFrame:
    """The changes of the best prices within a block; rows without a time stood before it."""
    before = block["quote_ms"].isna().any()
    wide = block.assign(quote_ms=block["quote_ms"].fillna(-np.inf)).pivot(index="quote_ms", columns="exchange", values=["ask", "bid"])
    wide = wide.sort_index(axis=0).ffill()
    names = np.array(sorted(block["exchange"].unique()), dtype=object)
    ask, bid = (wide[side][list(names)].to_numpy() for side in ("ask", "bid"))
    low, high = np.where(np.isnan(ask), np.inf, ask), np.where(np.isnan(bid), -np.inf, bid)
    best = pd.DataFrame({
        "from_ms": wide.index, "ask": low.min(axis=1), "ask_exchange": names[low.argmin(axis=1)],
        "bid": high.max(axis=1), "bid_exchange": names[high.argmax(axis=1)]})
    values = best.drop(columns="from_ms")
    changed = (values != values.shift()).any(axis=1)
    if before:
        changed.iloc[0] = False
    best = best[changed].assign(pair=block["pair"].iloc[0], block=block["block"].iloc[0])
    return best.astype({"from_ms": "int64"})


def best_quotes_over_time(quotes: DataFrame, rows_at_once: int = 20_000) -> DataFrame:
    """The lowest standing ask and highest standing bid of each pair, for every period in which they stay the same.

    An exchange's quote stands until its next one for the pair. Each pair's
    time is cut at whole minutes into blocks of about ``rows_at_once`` quotes, and every
    block starts with the quotes that stand when it begins. So a task holds one block and one quote
    for each exchange, however busy the pair is. Repeated quotes change nothing.
    """
    sound = quotes.filter((F.col("ask") > 0) & (F.col("bid") <= F.col("ask")))
    minute = F.floor(F.col("quote_ms") / MINUTE_MS)
    prices = F.struct("ask", "bid")
    at_once = stored(
        sound.groupBy("pair", "exchange", "quote_ms").agg(F.min_by(prices, F.struct("ask", -F.col("bid"))).alias("q"))
        .select("pair", "exchange", "quote_ms", "q.*", minute.alias("minute")), "standing_quotes")
    so_far = Window.partitionBy("pair").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    minutes = at_once.groupBy("pair", "minute").agg(F.count(F.lit(1)).alias("n"))
    blocks = minutes.select("pair", "minute", F.floor((F.sum("n").over(so_far) - F.col("n")) / rows_at_once).alias("filled"))
    # Numbered without holes, since a busy minute may fill several blocks.
    blocks = blocks.withColumn("block", F.dense_rank().over(Window.partitionBy("pair").orderBy("filled")).cast("long")).drop("filled")
    rows = at_once.join(blocks, ["pair", "minute"]).drop("minute")
    last = rows.groupBy("pair", "exchange", "block").agg(F.max_by(prices, "quote_ms").alias("q"))
    following = F.coalesce(
        F.lead("block").over(Window.partitionBy("pair", "exchange").orderBy("block")), F.max("block").over(Window.partitionBy("pair")))
    carried = last.withColumn("until", following).filter(F.col("until") > F.col("block")).select(
        "pair", "exchange", F.lit(None).cast("long").alias("quote_ms"), "q.*",
        F.explode(F.sequence(F.col("block") + 1, F.col("until"))).alias("block"))
    changes = stored(rows.unionByName(carried).groupBy("pair", "block").applyInPandas(
        _best_within, "pair string, block long, from_ms long, ask double, ask_exchange string, bid double, bid_exchange string"), "best_quotes")
    # The last period of a block ends where the next block with a change begins.
    starts = changes.groupBy("pair", "block").agg(F.min("from_ms").alias("first")).select(
        "pair", "block", F.lead("first").over(Window.partitionBy("pair").orderBy("block")).alias("next_first"))
    next_ms = F.lead("from_ms").over(Window.partitionBy("pair", "block").orderBy("from_ms"))
    return changes.withColumn("next_ms", next_ms).join(starts, ["pair", "block"]).select(
        "pair", "from_ms", F.coalesce("next_ms", "next_first").alias("to_ms"), "ask", "ask_exchange", "bid", "bid_exchange")


# ---------------------------------------------------------------- quotes and candles


def check_against_candles(quotes: DataFrame, book: DataFrame) -> DataFrame:
    """Each quote with the last candle of its instrument that had closed by then, and its deviation from that close.

    Of candles that close together the shortest counts, then ask before bid before
    mid. Quotes older than every candle keep their row, without a candle.
    """
    step = step_seconds(F.col("granularity"))
    closing = book.filter(F.col("granularity").isin(list(STEP_SECONDS))).select(
        "instrument", (F.unix_micros("candle_time") + step.cast("long") * 1_000_000).alias("closed"), "granularity", "type", "c", step.alias("step"))
    candles = closing.groupBy("instrument", "closed").agg(
        F.min_by(F.struct("granularity", "type", "c"), F.struct("step", "type")).alias("candle"))
    asked = quotes.select(
        "line_id", "pair", "exchange", "quote_ms", "ask", instrument_of("pair").alias("instrument"), (F.col("quote_ms") * 1000).alias("at"))
    found = join_latest(asked, candles, "instrument", "at", "closed", "found")
    close = F.col("found.candle.c")
    return found.select(
        "line_id", "pair", "exchange", "quote_ms", "ask", F.timestamp_micros("found.closed").alias("closed_at"),
        "found.candle.granularity", "found.candle.type", close.alias("c"), F.when(close != 0, F.col("ask") / close - 1).alias("deviation"))


def minute_candles(quotes: DataFrame) -> DataFrame:
    """One-minute candles with an ask and a bid side, from the quotes of all exchanges together."""
    place = F.struct("quote_ms", "line_id")
    sides = [
        F.struct(F.min_by(s, place).alias("o"), F.max(s).alias("h"), F.min(s).alias("l"), F.max_by(s, place).alias("c")).alias(s)
        for s in ("ask", "bid")]
    return quotes.filter((F.col("ask") > 0) & (F.col("bid") > 0)).groupBy(
        instrument_of("pair").alias("instrument"), F.floor(F.col("quote_ms") / MINUTE_MS).alias("minute"),
    ).agg(F.count(F.lit(1)).cast("int").alias("volume"), *sides)


def candle_documents(candles: DataFrame) -> DataFrame:
    """Lines of JSON, each with an instrument's one-minute candles of an hour; the newest minute of all is incomplete."""
    newest = candles.agg(F.max("minute")).scalar()
    day, of_day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.col("minute") / 1440).cast("int")), F.pmod("minute", F.lit(1440))
    time = F.format_string("%sT%02d:%02d:00.000000000Z", day.cast("string"), F.floor(of_day / 60), of_day % 60)
    candle = F.struct(
        (F.col("minute") < newest).alias("complete"), "volume", time.alias("time"),
        *[F.struct(*[shortest_decimal(F.col(s)[k]).alias(k) for k in PRICE_KEYS]).alias(s) for s in ("bid", "ask")])
    hours = candles.select("instrument", F.floor(F.col("minute") / 60).alias("hour"), "minute", candle.alias("candle")).groupBy(
        "instrument", "hour").agg(F.array_sort(F.collect_list(F.struct("minute", "candle")))["candle"].alias("candles"))
    return hours.select(F.to_json(F.struct("instrument", F.lit("M1").alias("granularity"), "candles")).alias("value"))


def write_quote_candles(quotes: DataFrame, path: str) -> None:
    """Write the one-minute candles of ``quotes`` as text files of candle documents, which every candle job can read."""
    write_lines(candle_documents(stored(minute_candles(quotes), "minute_candles")), path)


# ---------------------------------------------------------------- queries


def best_quote_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_quotes_over_time(clean_quotes(tick_lines(spark, tables_dir, "value")).filter(F.col("reason").isNull()))


def quote_candle_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = stored(quotes_once(tick_lines(spark, tables_dir, "line_id", "value")).filter(F.col("ask") > 0), "quotes")
    return check_against_candles(quotes, complete_book(spark, tables_dir))


def quote_candle_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the quotes as candle files and read every candle and side back."""
    path = scratch_path(spark, "quote_candles")
    write_quote_candles(quotes_once(tick_lines(spark, tables_dir, "line_id", "value")), path)
    return price_sides(explode_candles(read_lines(spark, path), keep=())).select(
        "instrument", "granularity", "time", "side", "volume", "complete", *PRICE_KEYS)

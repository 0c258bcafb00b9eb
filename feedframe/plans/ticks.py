"""Quote-line jobs over the ``tick_lines`` feed table.

Two readings of a line are used (see :mod:`feedframe.functions.ticks`): the
*total* reading of the original per-exchange sum, and the *usable quote*
reading of the market reports, which also needs an integer quote time and a
finite ask.

Per-exchange results aggregate map-side before the shuffle, so the exchange
that carries a large share of all lines costs one partial row per task.
Ordered per-key work (sessions, lateness) is cut into bounded pieces first:
per-minute summaries for sessions, fixed-size line blocks for lateness.
"""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.functions.ticks import (
    CONTROLS_AND_SPACE,
    epoch_ms,
    field,
    fields,
    finite_number,
    price_text_is_number,
    quote_ms,
    strip_controls,
    truncated_price,
)
from feedframe.operators.keyed import (
    combine_per_key,
    group_values,
    group_values_in_pieces,
    route,
    sum_per_key,
    union_all,
    value_histogram,
)
from feedframe.operators.once import with_columns_once
from feedframe.session import scratch_path, stored, tasks_for
from feedframe.sources.day_table import DayTable, day_of_ms
from feedframe.sources.tables import TICK_LINES, read_table
from feedframe.sources.text import write_lines

SESSION_GAP_SECONDS = 300


def tick_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, TICK_LINES, *(columns or ("line_id", "file_name", "line_no", "value")))


# ---------------------------------------------------------------- operators


def with_tick_reading(lines: DataFrame) -> DataFrame:
    """Add ``exchange``, ``price`` and ``reason`` (null when the line is valid).

    Valid: at least four comma-separated fields and field 3, trimmed of
    control characters and spaces, a number (NaN and Infinity included).
    """
    parts = fields(F.col("value"))
    split = with_columns_once(
        lines, {"_n": F.size(parts), "exchange": field(parts, 1), "_price_text": strip_controls(field(parts, 3))}
    )
    price_text = F.col("_price_text")
    reason = (
        F.when(F.col("_n") < 4, F.lit("too_few_fields"))
        .when(~price_text_is_number(price_text), F.lit("bad_price"))
    )
    read = with_columns_once(split, {"reason": reason})
    price = F.when(F.col("reason").isNull(), truncated_price(price_text.try_cast("double")))
    return read.withColumn("price", price).drop("_n", "_price_text")


def parse_ticks(lines: DataFrame) -> DataFrame:
    """``exchange, price``, after ``line_id`` if lines have one, for every valid line; invalid lines dropped."""
    known = [c for c in ("line_id",) if c in lines.columns]
    return with_tick_reading(lines).filter(F.col("reason").isNull()).select(*known, "exchange", "price")


def invalid_ticks(lines: DataFrame) -> DataFrame:
    """``line_id, file_name, line_no, reason`` for every line that cannot be parsed."""
    return with_tick_reading(lines).filter(F.col("reason").isNotNull()).select(
        "line_id", "file_name", "line_no", "reason"
    )


def usable_quotes(lines: DataFrame) -> DataFrame:
    """``line_id, pair, exchange, quote_ms, quote_time, ask, bid`` of usable quotes.

    Usable: at least four fields, field 2 an integer epoch time in
    milliseconds that a timestamp can hold and field 3 a finite number. ``bid`` is field 4 when it is a
    finite number, else null.
    """
    parts = fields(F.col("value"))
    split = with_columns_once(lines.select("line_id", "value"), {
        "pair": field(parts, 0), "exchange": field(parts, 1), "_f2": field(parts, 2),
        "_f3": strip_controls(field(parts, 3)), "_f4": strip_controls(field(parts, 4)), "_fields": F.size(parts),
    })
    out = with_columns_once(split, {
        "quote_ms": quote_ms(F.col("_f2")),
        "ask": finite_number(F.col("_f3")),
        "bid": finite_number(F.col("_f4")),
    }).select("line_id", "pair", "exchange", "quote_ms", "ask", "bid", "_fields")
    out = out.filter((F.col("_fields") >= 4) & F.col("quote_ms").isNotNull() & F.col("ask").isNotNull())
    return out.drop("_fields").withColumn("quote_time", F.timestamp_millis("quote_ms"))


def clean_quotes(lines: DataFrame) -> DataFrame:
    """Every line with its typed fields, and the ``reason`` if it is no quote.

    Spaces, control characters and byte-order marks around a field are removed and
    exchange names lower-cased, so that one quote has one spelling.
    """
    parts = F.transform(fields(F.col("value")), lambda x: F.btrim(x, F.lit(CONTROLS_AND_SPACE + "\ufeff")))
    split = with_columns_once(lines, {"_parts": parts})
    read = with_columns_once(split, {
        "pair": field(F.col("_parts"), 0),
        "exchange": F.translate(field(F.col("_parts"), 1), string.ascii_uppercase, string.ascii_lowercase),
        "quote_ms": quote_ms(field(F.col("_parts"), 2)),
        "ask": finite_number(field(F.col("_parts"), 3)),
        "bid": finite_number(field(F.col("_parts"), 4)),
        "_n": F.size("_parts"),
    })
    reason = (
        F.when(F.col("_n") < 4, F.lit("too_few_fields"))
        .when(F.col("quote_ms").isNull(), F.lit("bad_time"))
        .when(F.col("ask").isNull(), F.lit("bad_price"))
    )
    return read.withColumn("reason", reason).drop("_parts", "_n")


#: What makes two lines the same quote.
QUOTE = ["pair", "exchange", "quote_ms", "ask", "bid"]


def read_once(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The quotes and the unusable lines of ``lines`` from a single reading.

    Quotes have the five values of :data:`QUOTE`, unusable lines their text and
    ``reason``; both keep the other columns of ``lines``. Each is stored in files of its own.
    """
    keep = [c for c in lines.columns if c != "value"]
    usable = F.col("reason").isNull()
    outcome = stored(clean_quotes(lines).select(
        *keep, "reason", F.when(~usable, F.col("value")).alias("value"), *[F.when(usable, F.col(c)).alias(c) for c in QUOTE],
        usable.alias("_usable")), "quote_lines", flag="_usable")
    return outcome.filter("_usable").select(*keep, *QUOTE), outcome.filter("NOT _usable").select(*lines.columns, "reason")


def distinct_quotes(rows: DataFrame, place: Column, name: str = "first") -> DataFrame:
    """Each quote once, with the least ``place`` of its lines and its number of ``copies``."""
    return rows.groupBy(*QUOTE).agg(F.min(place).alias(name), F.count(F.lit(1)).alias("copies"))


class QuoteTable:
    """A persistent table of quotes by UTC day, to which later runs add.

    The table keeps the values of every line, known by its ``line_id``, so that
    lines that several runs bring count once and a quote whose lines come in
    different runs is still one quote. However the lines are divided among runs, and
    however often a run is repeated, the table ends up the same. Runs may overlap in time.
    """

    LINES = "line_id bigint, pair string, exchange string, quote_ms bigint, ask double, bid double, day date"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.rejected_path = spark, f"{path.rstrip('/')}/rejected"
        self.lines = DayTable(spark, f"{path.rstrip('/')}/lines", self.LINES, ["line_id"])

    def append(self, lines: DataFrame) -> int:
        """Add quote lines (``line_id``, ``value`` and further columns); returns the new version.

        Unusable lines are kept apart with their reason.
        """
        quotes, rejected = read_once(lines)
        rejected.write.mode("append").parquet(self.rejected_path)

        def each_line_once(rows: DataFrame, within: list[str]) -> DataFrame:
            return rows.groupBy(*within, "line_id").agg(F.min(F.struct(*QUOTE)).alias("q")).select(*within, "line_id", "q.*")

        return self.lines.update(quotes.select("line_id", *QUOTE, day_of_ms("quote_ms").alias("day")), each_line_once)

    def read(self) -> DataFrame:
        """Each quote once: its smallest ``line_id``, its ``day`` and values, and its number of lines."""
        lines = self.lines.read()
        tasks = tasks_for(self.spark, lines.count())
        if tasks > int(self.spark.conf.get("spark.sql.shuffle.partitions")):
            lines = lines.repartition(tasks, *QUOTE)
        found = distinct_quotes(lines, F.col("line_id"), "line_id")
        return found.select("line_id", day_of_ms("quote_ms").alias("day"), *QUOTE, "copies")

    def rejected(self) -> DataFrame:
        """Every unusable line of all runs once, with its reason."""
        return self.spark.read.parquet(self.rejected_path).dropDuplicates(["line_id"])


def arbitrage_of(quotes: DataFrame) -> DataFrame:
    """Minutes in which one exchange's last ask of a pair is below another's last bid.

    Each exchange is reduced to its latest quote of the minute before exchanges meet.
    """
    sound = quotes.filter((F.col("ask") > 0) & (F.col("bid") <= F.col("ask")))
    minute = F.timestamp_seconds(F.floor(F.col("quote_ms") / 60000) * 60).alias("minute")
    last = sound.groupBy("pair", "exchange", minute).agg(
        F.max_by(F.struct("ask", "bid"), F.struct(F.col("quote_ms"), -F.col("ask"), F.col("bid"))).alias("q"))
    best = last.groupBy("pair", "minute").agg(
        F.min(F.struct(F.col("q.ask").alias("price"), F.col("exchange"))).alias("buy"),
        F.min(F.struct((-F.col("q.bid")).alias("price"), F.col("exchange"))).alias("sell"))
    ask, bid = F.col("buy.price"), -F.col("sell.price")
    return best.filter(bid > ask).select(
        "pair", "minute", F.col("buy.exchange").alias("buy_exchange"), ask.alias("ask"),
        F.col("sell.exchange").alias("sell_exchange"), bid.alias("bid"), ((bid - ask) / ask).alias("margin"))


def exchange_totals_of(lines: DataFrame, wrap32: bool = False) -> DataFrame:
    return sum_per_key(parse_ticks(lines), "exchange", "price", "total", wrap32=wrap32)


def total_lines(totals: DataFrame) -> DataFrame:
    """Render totals as lines of the exchange immediately followed by its total."""
    return totals.select(F.concat(F.col("exchange"), F.col("total").cast("string")).alias("value"))


def totals_once(lines: DataFrame, window_seconds: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Quotes and price totals per exchange, and the invalid lines with their reason, from a single reading.

    Valid lines are summed by exchange, and an invalid line is a group of its own in the
    same aggregate. With ``window_seconds``, totals are also divided by window of quote
    time, given as the second at which it starts; valid lines without a quote time then count nowhere.
    """
    invalid = F.col("reason").isNotNull()
    window = F.lit(0)
    if window_seconds:
        ms = quote_ms(field(fields(F.col("value")), 2))
        window = F.when(~invalid, F.floor(ms / (window_seconds * 1000)) * window_seconds)
    groups = stored(with_tick_reading(lines).groupBy(
        F.when(~invalid, F.col("exchange")).alias("exchange"), window.cast("bigint").alias("window"), "reason",
        F.when(invalid, F.struct(*lines.columns)).alias("line"),
    ).agg(F.count(F.lit(1)).alias("quotes"), F.sum(F.col("price").cast("bigint")).alias("total")), "exchange_totals")
    again = F.explode(F.sequence(F.lit(1), F.col("quotes")))
    totals = groups.filter(~invalid & F.col("window").isNotNull()).select(
        "exchange", *["window"] * bool(window_seconds), "quotes", "total")
    return totals, groups.filter(invalid).select("line.*", "reason", again).drop("col")


def run_exchange_totals(lines: DataFrame, output: str, quarantine: str) -> DataFrame:
    """Per-exchange totals written as text lines; invalid lines set aside.

    Invalid lines go to ``quarantine`` (Parquet, as they came and with their
    reason) instead of stopping the job.
    """
    found, invalid = totals_once(lines)
    invalid.write.mode("overwrite").parquet(quarantine)
    totals = found.select("exchange", "total")
    write_lines(total_lines(totals), output)
    return totals


def activity_by_minute(quotes: DataFrame, key: str = "exchange") -> DataFrame:
    """First and last quote time and number of quotes of each (key, minute)."""
    return quotes.groupBy(key, F.floor(F.col("quote_ms") / 60000).alias("_minute")).agg(
        F.min("quote_ms").alias("_first"), F.max("quote_ms").alias("_last"), F.count(F.lit(1)).alias("_n")
    )


def sessions_of(quotes: DataFrame, key: str = "exchange", gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Activity sessions per ``key``: a new one starts after a gap of ``gap_seconds`` or more.

    Quotes are first summarised per (key, minute). No gap of five minutes fits
    inside one minute, so session breaks can only fall between consecutive
    busy minutes; the ordered window then runs over at most one row per
    minute per key, however many quotes there are.
    """
    return sessions_of_minutes(activity_by_minute(quotes, key), key, gap_seconds)


def sessions_of_minutes(per_minute: DataFrame, key: str = "exchange", gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """The sessions of quotes that :func:`activity_by_minute` has summarised."""
    if gap_seconds < 60:
        raise ValueError("gap_seconds must be at least one minute")
    w = Window.partitionBy(key).orderBy("_minute")
    flagged = per_minute.withColumn(
        "_new",
        F.when(
            F.lag("_last").over(w).isNull() | ((F.col("_first") - F.lag("_last").over(w)) >= gap_seconds * 1000), 1
        ).otherwise(0),
    ).withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = flagged.groupBy(key, "_session").agg(
        F.min("_first").alias("_start"), F.max("_last").alias("_end"), F.sum("_n").alias("quotes")
    )
    return sessions.select(
        key,
        F.timestamp_millis("_start").alias("session_start"),
        F.timestamp_millis("_end").alias("session_end"),
        F.col("quotes").cast("bigint"),
    )


def late_lines_of(lines: DataFrame, block: int = 65536) -> DataFrame:
    """Lines whose quote time is below the largest time of earlier lines of the file.

    Lines are cut into blocks of ``block`` line numbers. The running maximum
    before each block comes from a window over block maxima (one row per
    block); only the inside of one block is ordered row by row, so a huge
    file spreads over many tasks.
    """
    parts = fields(F.col("value"))
    timed = lines.select(
        "line_id", "file_name", "line_no", epoch_ms(field(parts, 2)).alias("quote_ms")
    ).filter(F.col("quote_ms").isNotNull()).withColumn("_block", F.floor(F.col("line_no") / block))
    block_max = timed.groupBy("file_name", "_block").agg(F.max("quote_ms").alias("_bmax"))
    before_block = block_max.withColumn(
        "_carry",
        F.max("_bmax").over(
            Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
        ),
    ).drop("_bmax")
    inside = Window.partitionBy("file_name", "_block").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    running = timed.withColumn("_prev", F.max("quote_ms").over(inside)).join(
        before_block, ["file_name", "_block"]
    )
    prior = F.greatest(F.col("_prev"), F.col("_carry"))
    return running.filter(prior > F.col("quote_ms")).select(
        "line_id", "file_name", "line_no", "quote_ms", (prior - F.col("quote_ms")).alias("lateness_ms")
    )


def quote_windows(
    quotes: DataFrame, value: str, size: str, slide: str | None = None, key: str = "exchange"
) -> DataFrame:
    """``key, window_start, window_end, quotes, sum and mean of value`` per time window."""
    w = F.window("quote_time", size, slide) if slide else F.window("quote_time", size)
    grouped = quotes.groupBy(key, w.alias("w")).agg(
        F.count(F.lit(1)).alias("quotes"), F.sum(value).alias("_sum"), F.avg(value).alias("_mean")
    )
    return grouped.select(
        key, F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "quotes", "_sum", "_mean"
    )


# ---------------------------------------------------------------- queries


def tick_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_ticks(tick_lines(spark, tables_dir, "line_id", "value"))


def tick_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invalid_ticks(tick_lines(spark, tables_dir))


def exchange_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_exchange_totals(
        tick_lines(spark, tables_dir),
        scratch_path(spark, "exchange_totals"),
        scratch_path(spark, "exchange_totals_quarantine"),
    )


def exchange_totals_wrap32(spark: SparkSession, tables_dir: str) -> DataFrame:
    return exchange_totals_of(tick_lines(spark, tables_dir, "line_id", "value"), wrap32=True)


def exchange_total_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return total_lines(exchange_totals_of(tick_lines(spark, tables_dir, "line_id", "value")))


def tick_bucket_split(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    routed = route(parse_ticks(tick_lines(spark, tables_dir, "line_id", "value")), n)
    return routed.select("bucket", "line_id", "exchange", "price")


def tick_union_self(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_ticks(tick_lines(spark, tables_dir, "line_id", "value"))
    return union_all([parsed, parsed])


def exchange_totals_combined(
    spark: SparkSession, tables_dir: str, combiner: Callable[[Column], Column] = F.sum
) -> DataFrame:
    summed = exchange_totals_of(tick_lines(spark, tables_dir, "line_id", "value"))
    return combine_per_key(summed, "exchange", "total", combiner, "total")


def exchange_price_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    parsed = parse_ticks(tick_lines(spark, tables_dir, "line_id", "value"))
    return group_values(parsed, "exchange", "price", "prices")


def exchange_price_list_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exchange's sorted price list in numbered pieces of 10,000 prices, for lists of any length."""
    parsed = parse_ticks(tick_lines(spark, tables_dir, "line_id", "value"))
    return group_values_in_pieces(parsed, "exchange", "price", 10_000, "prices")


def exchange_price_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each exchange quoted each price: its price list as rows, for lists too long for one row."""
    return value_histogram(parse_ticks(tick_lines(spark, tables_dir, "line_id", "value")), "exchange", "price")


def exchange_list_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each exchange's price list summed from zero.

    Summed over the run-length form of the list (value times repeats), which
    adds the same numbers without materialising the list.
    """
    parsed = parse_ticks(tick_lines(spark, tables_dir, "line_id", "value"))
    runs = value_histogram(parsed, "exchange", "price")
    return runs.groupBy("exchange").agg(
        (F.lit(0).cast("bigint") + F.sum(F.col("price").cast("bigint") * F.col("n"))).alias("total")
    )


def exchange_price_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = usable_quotes(tick_lines(spark, tables_dir, "line_id", "value"))
    return quotes.groupBy("exchange").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.min("ask").alias("min_ask"),
        F.max("ask").alias("max_ask"),
        F.avg("ask").alias("mean_ask"),
    )


def tick_pair_exchange_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = usable_quotes(tick_lines(spark, tables_dir, "line_id", "value"))
    return quotes.groupBy("pair", "exchange").agg(F.count(F.lit(1)).alias("quotes"))


def tick_minute_ohlc(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = usable_quotes(tick_lines(spark, tables_dir, "line_id", "value")).filter(F.col("ask") > 0)
    minute = F.timestamp_seconds(F.floor(F.col("quote_ms") / 60000) * 60).alias("minute")
    first_key = F.struct(F.col("quote_ms"), F.col("line_id"))
    last_key = F.struct(F.col("quote_ms"), F.col("line_id"))
    return quotes.groupBy("pair", "exchange", minute).agg(
        F.min_by("ask", first_key).alias("open"),
        F.max("ask").alias("high"),
        F.min("ask").alias("low"),
        F.max_by("ask", last_key).alias("close"),
        F.count(F.lit(1)).alias("quotes"),
    )


def quote_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all quote lines into a table by day and read it back."""
    table = QuoteTable(spark, scratch_path(spark, "quote_table"))
    table.append(tick_lines(spark, tables_dir))
    return table.read()


def quote_table_append(spark: SparkSession, tables_dir: str, runs: int = 3) -> DataFrame:
    """Load the quote lines in several runs that share all days, and read the table after the last."""
    table = QuoteTable(spark, scratch_path(spark, "quote_table"))
    for run in range(runs):
        table.append(tick_lines(spark, tables_dir).filter(F.pmod(F.xxhash64("line_id"), F.lit(runs)) == run))
    return table.read()


def cross_exchange_arbitrage(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = clean_quotes(tick_lines(spark, tables_dir, "value"))
    return arbitrage_of(quotes.filter(F.col("reason").isNull()))


def tick_spread_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = usable_quotes(tick_lines(spark, tables_dir, "line_id", "value")).filter(F.col("bid").isNotNull())
    return quotes.groupBy("exchange").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.avg(F.col("ask") - F.col("bid")).alias("mean_spread"),
        F.count_if(F.col("bid") > F.col("ask")).alias("crossed"),
    )


def tick_crossed_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = usable_quotes(tick_lines(spark, tables_dir, "line_id", "value"))
    return quotes.filter(F.col("bid") > F.col("ask")).select("line_id", "exchange", "ask", "bid")


def tick_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = tick_lines(spark, tables_dir, "line_id", "value")
    grouped = lines.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_id").alias("first_line_id")
    )
    return grouped.filter(F.col("copies") >= 2)


def tick_late_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_lines_of(tick_lines(spark, tables_dir))


def tick_latest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = usable_quotes(tick_lines(spark, tables_dir, "line_id", "value"))
    latest = quotes.groupBy("pair", "exchange").agg(
        F.max_by(
            F.struct("quote_ms", "ask", "bid", "line_id"), F.struct("quote_ms", "line_id")
        ).alias("q")
    )
    return latest.select("pair", "exchange", "q.quote_ms", "q.ask", "q.bid", "q.line_id")


def tick_price_median_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    """Median ask per exchange from a mergeable quantile sketch (rank error ~1/accuracy)."""
    quotes = usable_quotes(tick_lines(spark, tables_dir, "line_id", "value"))
    return quotes.groupBy("exchange").agg(
        F.count(F.lit(1)).alias("quotes"), F.percentile_approx("ask", 0.5, accuracy).alias("median_ask")
    )


def tick_sliding_avg(spark: SparkSession, tables_dir: str) -> DataFrame:
    quotes = usable_quotes(tick_lines(spark, tables_dir, "line_id", "value"))
    out = quote_windows(quotes, "ask", "5 minutes", "1 minute")
    return out.select("exchange", "window_start", "window_end", "quotes", F.col("_mean").alias("mean_ask"))


def tick_activity_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sessions_of(usable_quotes(tick_lines(spark, tables_dir, "line_id", "value")))


def tick_event_windows_of(lines: DataFrame, size: str = "30 seconds") -> DataFrame:
    """Valid lines (total reading) with an integer quote time, per exchange and window."""
    parsed = with_tick_reading(lines).filter(F.col("reason").isNull())
    timed = parsed.withColumn("quote_ms", epoch_ms(field(fields(F.col("value")), 2))).filter(
        F.col("quote_ms").isNotNull()
    ).withColumn("quote_time", F.timestamp_millis("quote_ms"))
    out = quote_windows(timed, "price", size)
    return out.select(
        "exchange", "window_start", "window_end", "quotes", F.col("_sum").cast("bigint").alias("total")
    )


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the queries above return, over the feed tables
# registered as views; tests compare each query with its statement.

_FIELDS = "string_split(value, ',')"
_PRICE_TEXT = rf"regexp_replace({_FIELDS}[4], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"
_NUMBER = r"'[+-]?(NaN|Infinity|([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)'"
_DECIMAL = r"'[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?'"

TICK_READING_SQL = f"""
(SELECT line_id, file_name, line_no, value, {_FIELDS}[2] AS exchange,
        CASE WHEN len({_FIELDS}) < 4 THEN 'too_few_fields'
             WHEN NOT coalesce(regexp_full_match({_PRICE_TEXT}, {_NUMBER}), false) THEN 'bad_price' END AS reason,
        TRY_CAST({_PRICE_TEXT} AS DOUBLE) AS d
 FROM tick_lines)
"""

_TRUNCATED = """
CASE WHEN isnan(d) THEN 0 WHEN d >= 2147483647 THEN 2147483647 WHEN d <= -2147483648 THEN -2147483648
     ELSE trunc(d)::INTEGER END
"""

TICK_PARSE_SQL = f"SELECT line_id, exchange, ({_TRUNCATED})::INTEGER AS price FROM {TICK_READING_SQL} WHERE reason IS NULL"

TICK_LINE_VALIDATION_SQL = f"SELECT line_id, file_name, line_no, reason FROM {TICK_READING_SQL} WHERE reason IS NOT NULL"

EXCHANGE_TOTALS_SQL = f"SELECT exchange, sum(price)::BIGINT AS total FROM ({TICK_PARSE_SQL}) GROUP BY exchange"

EXCHANGE_TOTALS_WRAP32_SQL = f"""
SELECT exchange, (((total + 2147483648) % 4294967296 + 4294967296) % 4294967296 - 2147483648)::INTEGER AS total
FROM ({EXCHANGE_TOTALS_SQL})
"""

EXCHANGE_TOTAL_LINES_SQL = f"SELECT exchange || total::VARCHAR AS value FROM ({EXCHANGE_TOTALS_SQL})"

TICK_BUCKET_SPLIT_SQL = f"SELECT 0 AS bucket, line_id, exchange, price FROM ({TICK_PARSE_SQL})"

TICK_UNION_SELF_SQL = f"SELECT * FROM ({TICK_PARSE_SQL}) UNION ALL SELECT * FROM ({TICK_PARSE_SQL})"

EXCHANGE_PRICE_LISTS_SQL = f"SELECT exchange, list_sort(list(price)) AS prices FROM ({TICK_PARSE_SQL}) GROUP BY exchange"

EXCHANGE_PRICE_LIST_PIECES_SQL = f"""
SELECT exchange, (place - 1) // 10000 AS piece, list(price ORDER BY price) AS prices
FROM (SELECT exchange, price, row_number() OVER (PARTITION BY exchange ORDER BY price) AS place FROM ({TICK_PARSE_SQL}))
GROUP BY ALL
"""

_USABLE = f"""
(SELECT line_id, {_FIELDS}[1] AS pair, {_FIELDS}[2] AS exchange,
        TRY_CAST({_FIELDS}[3] AS BIGINT) AS quote_ms,
        CASE WHEN regexp_full_match({_PRICE_TEXT}, {_DECIMAL}) THEN TRY_CAST({_PRICE_TEXT} AS DOUBLE) END AS ask,
        CASE WHEN regexp_full_match(regexp_replace({_FIELDS}[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g'), {_DECIMAL})
             THEN TRY_CAST(regexp_replace({_FIELDS}[5], '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS DOUBLE) END AS bid
 FROM tick_lines
 WHERE len({_FIELDS}) >= 4 AND regexp_full_match({_FIELDS}[3], '[+-]?[0-9]+'))
"""

USABLE_QUOTES_SQL = f"""
(SELECT * REPLACE (CASE WHEN isfinite(bid) THEN bid END AS bid) FROM {_USABLE}
 WHERE quote_ms IS NOT NULL AND ask IS NOT NULL AND isfinite(ask))
"""

EXCHANGE_PRICE_STATS_SQL = f"""
SELECT exchange, count(*)::BIGINT AS quotes, min(ask) AS min_ask, max(ask) AS max_ask, avg(ask) AS mean_ask
FROM {USABLE_QUOTES_SQL} GROUP BY exchange
"""

TICK_PAIR_EXCHANGE_COUNTS_SQL = f"SELECT pair, exchange, count(*)::BIGINT AS quotes FROM {USABLE_QUOTES_SQL} GROUP BY pair, exchange"

TICK_SPREAD_STATS_SQL = f"""
SELECT exchange, count(*)::BIGINT AS quotes, avg(ask - bid) AS mean_spread,
       count(*) FILTER (WHERE bid > ask)::BIGINT AS crossed
FROM {USABLE_QUOTES_SQL} WHERE bid IS NOT NULL GROUP BY exchange
"""

TICK_CROSSED_QUOTES_SQL = f"SELECT line_id, exchange, ask, bid FROM {USABLE_QUOTES_SQL} WHERE bid > ask"

TICK_DUPLICATE_LINES_SQL = """
SELECT value, count(*)::BIGINT AS copies, min(line_id) AS first_line_id FROM tick_lines GROUP BY value HAVING count(*) >= 2
"""

TICK_LATEST_QUOTES_SQL = f"""
SELECT pair, exchange, quote_ms, ask, bid, line_id FROM {USABLE_QUOTES_SQL}
QUALIFY row_number() OVER (PARTITION BY pair, exchange ORDER BY quote_ms DESC, line_id DESC) = 1
"""

TICK_MINUTE_OHLC_SQL = f"""
SELECT pair, exchange, minute,
       arg_min(ask, [quote_ms, line_id]) AS open, max(ask) AS high, min(ask) AS low,
       arg_max(ask, [quote_ms, line_id]) AS close, count(*)::BIGINT AS quotes
FROM (SELECT *, make_timestamp((quote_ms // 60000) * 60000000) AS minute FROM {USABLE_QUOTES_SQL} WHERE ask > 0)
GROUP BY pair, exchange, minute
"""

TICK_LATE_LINES_SQL = f"""
SELECT line_id, file_name, line_no, quote_ms, prior - quote_ms AS lateness_ms
FROM (SELECT line_id, file_name, line_no, quote_ms,
             max(quote_ms) OVER (PARTITION BY file_name ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior
      FROM (SELECT line_id, file_name, line_no, TRY_CAST({_FIELDS}[3] AS BIGINT) AS quote_ms FROM tick_lines
            WHERE len({_FIELDS}) >= 3 AND regexp_full_match({_FIELDS}[3], '[+-]?[0-9]+')))
WHERE prior > quote_ms
"""

TICK_ACTIVITY_SESSIONS_SQL = f"""
SELECT exchange, make_timestamp(min(quote_ms) * 1000) AS session_start,
       make_timestamp(max(quote_ms) * 1000) AS session_end, count(*)::BIGINT AS quotes
FROM (SELECT exchange, quote_ms,
             sum(CASE WHEN prev IS NULL OR quote_ms - prev >= 300000 THEN 1 ELSE 0 END)
               OVER (PARTITION BY exchange ORDER BY quote_ms ROWS UNBOUNDED PRECEDING) AS session
      FROM (SELECT exchange, quote_ms, lag(quote_ms) OVER (PARTITION BY exchange ORDER BY quote_ms) AS prev
            FROM {USABLE_QUOTES_SQL}))
GROUP BY exchange, session
"""

TICK_SLIDING_AVG_SQL = f"""
SELECT exchange, make_timestamp(ws * 60000000) AS window_start, make_timestamp((ws + 5) * 60000000) AS window_end,
       count(*)::BIGINT AS quotes, avg(ask) AS mean_ask
FROM (SELECT exchange, ask, quote_ms // 60000 - k AS ws FROM {USABLE_QUOTES_SQL}, range(0, 5) t(k))
GROUP BY exchange, ws
"""

TICK_EVENT_WINDOW_TOTALS_SQL = f"""
SELECT exchange, make_timestamp(w * 30000000) AS window_start, make_timestamp((w + 1) * 30000000) AS window_end,
       count(*)::BIGINT AS quotes, sum(price)::BIGINT AS total
FROM (SELECT exchange, ({_TRUNCATED})::INTEGER AS price, TRY_CAST(string_split(value, ',')[3] AS BIGINT) // 30000 AS w
      FROM {TICK_READING_SQL}
      WHERE reason IS NULL AND regexp_full_match(string_split(value, ',')[3], '[+-]?[0-9]+'))
GROUP BY exchange, w
"""

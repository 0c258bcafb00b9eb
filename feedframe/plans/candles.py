"""Candle jobs over the ``candle_docs`` and ``landed_files`` feed tables.

Each line of ``candle_docs`` is one JSON candle document; ``landed_files``
says when its file arrived. Lines are parsed once into a VARIANT, validated,
and exploded into one row per candle with no shuffle.

The *candle book* merges all flat candles into one row per (instrument,
granularity, candle time, price side): the latest-arriving complete version
wins, else the latest-arriving one. Series reports (returns, averages, gaps)
run ordered windows per (instrument, granularity, side) over the book, where a
series holds at most one row per step of its granularity, so its size is
bounded by the time it covers rather than by how often candles were resent.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.functions.candles import (
    PRICE_KEYS,
    STEP_SECONDS,
    chosen_side,
    chosen_side_name,
    iso_instant,
    price_is_number,
    side_present,
    step_seconds,
    with_candle_error,
    with_defaults,
)
from feedframe.functions.text import shortest_decimal
from feedframe.operators.ranking import top_k_per_group
from feedframe.session import scratch_path, stored
from feedframe.sources.day_table import DayTable
from feedframe.sources.tables import CANDLE_DOCS, LANDED_FILES, read_table
from feedframe.sources.text import read_lines, write_lines

FLAT_COLUMNS = ["instrument", "time", "granularity", "type", "volume", "complete", "o", "h", "l", "c"]
BOOK_KEY = ["instrument", "granularity", "candle_time", "type"]
SERIES = ["instrument", "granularity", "type"]
WINDOW_SIZE = "30 seconds"


def candle_docs(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, CANDLE_DOCS, *(columns or ("doc_id", "file_id", "line_no", "value")))


def landed_files(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(
        spark, tables_dir, LANDED_FILES,
        *(columns or ("file_id", "file_name", "modified_at", "size_bytes", "line_count")), parallel=False,
    )


# ---------------------------------------------------------------- operators


def validate(docs: DataFrame) -> DataFrame:
    """Add ``_doc`` (the parsed VARIANT) and ``error`` (null when valid)."""
    return with_candle_error(docs)


def explode_candles(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), strict: bool = False) -> DataFrame:
    """One row per candle of every valid line, with its document's fields.

    Columns: ``keep``, ``candle_index`` (0-based), instrument, granularity,
    time, volume, complete, and the bid, ask and mid sides as structs of four
    texts. Invalid lines are dropped, or fail the job when ``strict``.
    """
    checked = validate(docs)
    if strict:
        ok = F.when(F.col("error").isNull(), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("invalid candle line: "), F.col("error")))
        )
    else:
        ok = F.col("error").isNull()
    return _exploded(checked.filter(ok).select(*keep, with_defaults(F.col("_raw")).alias("d")), keep)


def _exploded(typed: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    # One generator over the typed document keeps the parse to a single pass.
    exploded = typed.select(
        *keep, "d.instrument", "d.granularity", F.posexplode("d.candles").alias("candle_index", "c")
    )
    return exploded.select(
        *keep,
        F.col("candle_index").cast("int"),
        "instrument", "granularity",
        "c.time", "c.volume", "c.complete", "c.bid", "c.ask", "c.mid",
    )


def pick_price_side(candles: DataFrame) -> DataFrame:
    """Add ``type`` (first present of ask, bid, mid, or '') and prices ``o, h, l, c``.

    A side is present when not null and at least one price is non-empty.
    With no present side the prices are 0.0.
    """
    side = chosen_side(F.col("ask"), F.col("bid"), F.col("mid"))
    prices = [F.coalesce(side[k].try_cast("double"), F.lit(0.0)).alias(k) for k in PRICE_KEYS]
    return candles.select("*", chosen_side_name(F.col("ask"), F.col("bid"), F.col("mid")).alias("type"), *prices)


def price_sides(candles: DataFrame) -> DataFrame:
    """One row per candle and present side: ``side`` and its four prices as numbers replace the three sides."""
    sides = F.array(*[F.struct(F.lit(s).alias("side"), F.col(s).alias("p")) for s in ("ask", "bid", "mid")])
    long = candles.select("*", F.explode(sides).alias("s"))
    p = F.col("s.p")
    usable = side_present(p) & F.least(*[price_is_number(p[k]) for k in PRICE_KEYS])
    return long.filter(usable).select(
        *[c for c in candles.columns if c not in ("ask", "bid", "mid")], F.col("s.side").alias("side"),
        *[p[k].try_cast("double").alias(k) for k in PRICE_KEYS])


def flatten(docs: DataFrame, keep: tuple[str, ...] = (), strict: bool = False) -> DataFrame:
    """Flat candles: ``keep`` columns, then instrument, time, granularity, type,
    volume, complete, o, h, l, c."""
    sided = pick_price_side(explode_candles(docs, keep=keep, strict=strict))
    return sided.select(*keep, *FLAT_COLUMNS)


def parse_once(docs: DataFrame, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """The flat candles and the rejected lines of ``docs`` from a single parse.

    Every line's outcome is written to the shared folder and both are read from
    there: its typed document if it is valid, else its text and error. ``keep``
    names columns of ``docs`` that both have.
    """
    checked = validate(docs)
    ok = F.col("error").isNull()
    outcome = stored(checked.select(
        *keep, "error", F.when(~ok, F.col("value")).alias("value"), F.when(ok, with_defaults(F.col("_raw"))).alias("d"),
    ), "parsed_candles")
    flat = pick_price_side(_exploded(outcome.filter(ok), keep))
    return flat, outcome.filter(~ok).select(*keep, "value", "error")


def run_flatten(docs: DataFrame, quarantine: str | None = None, strict: bool = False) -> DataFrame:
    """Flatten candle lines, setting invalid lines aside with their error.

    ``quarantine`` receives the text and error of every rejected line as
    Parquet, with its ``doc_id`` if the lines have one; ``strict`` fails the
    job at the first invalid line instead.
    """
    if quarantine is None or strict:
        return flatten(docs, strict=strict)
    flat, rejected = parse_once(docs, tuple(c for c in ("doc_id",) if c in docs.columns))
    rejected.write.mode("overwrite").parquet(quarantine)
    return flat.select(*FLAT_COLUMNS)


def run_candle_files(spark: SparkSession, path: str, output: str, quarantine: str) -> None:
    """Plain files of candle lines under ``path`` to text files of comma-separated flat candles.

    Rejected lines go to ``quarantine`` with their error.
    """
    write_lines(csv_line(run_flatten(read_lines(spark, path), quarantine)), output)


def csv_line(df: DataFrame, *keep: str) -> DataFrame:
    """Render flat candles as ``instrument,time,granularity,type,volume,complete,o,h,l,c``.

    No quoting; empty strings print as nothing; doubles print as the shortest decimal that
    reads back to them (``107.492``, ``100.0``, ``1.0E7``, ``1.0E-4``). Columns named in ``keep`` stay.
    """
    texts = {c: shortest_decimal(c) if c in PRICE_KEYS else F.col(c).cast("string") for c in FLAT_COLUMNS}
    parts = [F.coalesce(text, F.lit("")) for text in texts.values()]
    return df.select(*keep, F.concat_ws(",", *parts).alias("value"))


def with_arrival(docs: DataFrame, files: DataFrame) -> DataFrame:
    """Attach each line's file arrival time (``modified_at``).

    The file table has one row per file; Spark broadcasts it only while its
    measured size is under the broadcast threshold and shuffles otherwise.
    """
    return docs.join(files.select("file_id", "modified_at"), "file_id")


ARRIVAL = ("doc_id", "file_id", "line_no", "modified_at")


def book_rows(flat: DataFrame) -> DataFrame:
    """The flat candles with a side and a readable time, keyed and ordered by arrival."""
    rows = flat.filter(F.col("type") != "").withColumn("candle_time", iso_instant(F.col("time")))
    rows = rows.filter(F.col("candle_time").isNotNull())
    return rows.select(
        *BOOK_KEY, "volume", "complete", "o", "h", "l", "c", "doc_id",
        F.struct(
            F.col("complete"), F.col("modified_at"), F.col("file_id"), F.col("line_no"), F.col("candle_index")
        ).alias("_arrival"),
    )


def merge_book(rows: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """One row per key: the latest-arriving complete row, else the latest-arriving row.

    ``max_by`` is an ordinary aggregate, so each task reduces its own copies
    of a key before the shuffle. The ``_arrival`` order is kept, which makes
    merging the same rows again a no-op. ``within`` names columns that follow from
    the key and by which the rows are already divided.
    """
    value = F.struct("volume", "complete", "o", "h", "l", "c", "doc_id", "_arrival")
    merged = rows.groupBy(*within, *BOOK_KEY).agg(F.max_by(value, F.col("_arrival")).alias("r"))
    return merged.select(*within, *BOOK_KEY, "r.volume", "r.complete", "r.o", "r.h", "r.l", "r.c", "r.doc_id", "r._arrival")


BOOK_COLUMNS = [*BOOK_KEY, "volume", "complete", "o", "h", "l", "c", "doc_id"]


def candle_book_of(docs: DataFrame, files: DataFrame) -> DataFrame:
    flat = pick_price_side(explode_candles(with_arrival(docs, files), keep=ARRIVAL))
    return merge_book(book_rows(flat)).select(*BOOK_COLUMNS)


def candle_versions(flat: DataFrame) -> DataFrame:
    """What each arrival time brought for each candle: the row that the book would take from it.

    ``flat`` has ``arrival_time, file_name, line_no, candle_index`` besides the flat candles.
    """
    rows = flat.filter(F.col("type") != "").withColumn("candle_time", iso_instant(F.col("time")))
    place = F.struct("complete", "arrival_time", "file_name", "line_no", "candle_index")
    return rows.filter(F.col("candle_time").isNotNull()).groupBy(*BOOK_KEY, "arrival_time").agg(
        F.max(F.struct(place.alias("place"), F.struct("volume", "complete", *PRICE_KEYS).alias("row"))).alias("version"))


def best_versions(versions: DataFrame) -> DataFrame:
    """The best of several versions that arrived at the same time."""
    return versions.groupBy(*BOOK_KEY, "arrival_time").agg(F.max("version").alias("version"))


def book_history(versions: DataFrame) -> DataFrame:
    """Every state of each candle in the book with the period ``valid_from`` to ``valid_to`` in which it held.

    The state at a time is the best version that had arrived by then, so a
    version read late takes its place in the past. Arrivals that change nothing
    start no period; the current state has no ``valid_to``.
    """
    by_arrival = best_versions(versions)
    w = Window.partitionBy(*BOOK_KEY).orderBy("arrival_time")
    held = by_arrival.select(*BOOK_KEY, "arrival_time", F.max("version").over(w)["row"].alias("row"))
    changed = held.withColumn("before", F.lag("row").over(w)).filter(~F.col("row").eqNullSafe(F.col("before")))
    return changed.select(
        *BOOK_KEY, F.col("arrival_time").alias("valid_from"), F.lead("arrival_time").over(w).alias("valid_to"), "row.*")


BOOK_TYPE = (
    "instrument string, granularity string, candle_time timestamp, type string, volume int, complete boolean, "
    "o double, h double, l double, c double, doc_id bigint, "
    "_arrival struct<complete:boolean,modified_at:timestamp,file_id:bigint,line_no:int,candle_index:int>, day date"
)


class CandleBook:
    """A persistent candle book in a folder, updated by merging new lines.

    The book is kept by UTC day. A merge reads and writes only the days that its
    candles fall on. Merges may run at the same time: none overwrites another. A
    crash mid-merge leaves the book as it was, and merging lines that were
    already applied leaves the content unchanged.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self.table = DayTable(spark, path, BOOK_TYPE, BOOK_KEY)

    def days(self) -> dict[str, str]:
        """The folder that holds each day's current candles."""
        return self.table.snapshot()[1]

    def read(self, version: int | None = None) -> DataFrame:
        """The book as it is, or as it was at an earlier version."""
        if not self.table.snapshot()[0]:
            raise FileNotFoundError(f"no candle book at {self.path}")
        return self.table.read(version).select(*BOOK_COLUMNS)

    def merge(self, docs: DataFrame, files: DataFrame, quarantine: str | None = None) -> int:
        """Merge new candle lines; returns the new version number.

        Rejected lines go to ``quarantine`` in a partition for each file, so
        merging a file again replaces its lines there.
        """
        flat, rejected = parse_once(with_arrival(docs, files), ARRIVAL)
        if quarantine is not None:
            (rejected.select("doc_id", "file_id", "value", "error").repartition("file_id")
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("file_id").parquet(quarantine))
        new = stored(merge_book(book_rows(flat)).withColumn("day", utc_day("candle_time")), "book_rows")
        return self.table.update(new, merge_book)


def utc_day(time: str) -> Column:
    """The UTC date of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_seconds(time) / 86400).cast("int"))


def utc_floor(time: str, seconds: int) -> Column:
    """A timestamp floored to a whole number of ``seconds`` since the epoch."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(time) / seconds) * seconds)


def series_window(order: str = "candle_time") -> Window:
    return Window.partitionBy(*SERIES).orderBy(order)


def complete_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candle_book(spark, tables_dir).filter(F.col("complete"))


def candle_volumes(book: DataFrame) -> DataFrame:
    """One volume per (instrument, granularity, candle_time): the largest over complete sides."""
    return book.filter(F.col("complete")).groupBy("instrument", "granularity", "candle_time").agg(
        F.max("volume").alias("volume")
    )


def close_returns(rows: DataFrame) -> DataFrame:
    """Close-to-close return of each candle against the one before it in its series, and that one's time."""
    w = series_window()
    prev = F.lag("c").over(w)
    return rows.select(
        *SERIES, "candle_time", "c", F.when(prev.isNotNull() & (prev != 0), F.col("c") / prev - 1).alias("ret"),
        F.lag("candle_time").over(w).alias("previous_time"),
    )


def return_correlations(returns: DataFrame, at_least: int = 3) -> DataFrame:
    """Pearson correlation of the returns that two instruments have over the same periods.

    Instruments meet by granularity, side and period, where each has one
    return; the sums of every two are combined before they are shuffled.
    """
    period = ["granularity", "type", "previous_time", "candle_time"]
    usable = returns.filter(F.abs("ret") < float("inf")).select(*period, "instrument", "ret")
    a = usable.withColumnsRenamed({"instrument": "instrument_a", "ret": "x"})
    b = usable.withColumnsRenamed({"instrument": "instrument_b", "ret": "y"})
    sums = a.join(b, period).filter(F.col("instrument_a") < F.col("instrument_b")).groupBy(
        "granularity", "type", "instrument_a", "instrument_b").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("x", "y").alias("xy"), F.stddev_pop("x").alias("sx"), F.stddev_pop("y").alias("sy"),
        ((F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))).alias("varied"))
    corr = F.try_divide(F.try_divide(F.col("xy"), F.col("sx")), F.col("sy"))
    return sums.filter(F.col("n") >= at_least).select(
        "granularity", "type", "instrument_a", "instrument_b", "n",
        F.when(F.col("varied") & corr.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), corr))).alias("corr"))


#: Candle steps in one piece of a series.
STEPS_AT_ONCE = 4096


def ewma_by_series(rows: DataFrame, alpha: float, steps: int = STEPS_AT_ONCE) -> DataFrame:
    """Exponentially weighted average of ``c`` along each series.

    ``ewma_1 = c_1`` and ``ewma_k = alpha * c_k + (1 - alpha) * ewma_(k-1)``.
    A long series is cut into pieces of ``steps`` candle steps. Each piece is
    averaged by itself from 0; then the value that a piece starts from is carried
    from piece to piece and fades by ``1 - alpha`` with every candle.
    """
    fade = F.lit(1 - alpha)
    piece = [*SERIES, "piece"]

    def within_piece(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("candle_time").reset_index(drop=True)
        from_zero = pd.concat([pd.Series([0.0]), pdf["c"]]).ewm(alpha=alpha, adjust=False).mean()
        return pdf.assign(place=pdf.index + 1, own=from_zero.to_numpy()[1:])

    def carry(done: Column, x: Column) -> Column:
        start = F.struct(x["piece"].alias("piece"), done["next"].alias("start"))
        return F.struct(
            (x["last"] + F.pow(fade, x["n"]) * done["next"]).alias("next"), F.concat(done["starts"], F.array(start)).alias("starts"))

    length = F.coalesce(step_seconds(F.col("granularity")), F.lit(86400)) * F.lit(steps).cast("long")
    own = stored(
        rows.select(*SERIES, F.floor(F.unix_seconds("candle_time") / length).alias("piece"), "candle_time", "c").groupBy(*piece)
        .applyInPandas(within_piece, "instrument string, granularity string, type string, piece long, "
                       "candle_time timestamp, c double, place long, own double"), "piece_averages")
    pieces = own.groupBy(*piece).agg(
        F.min_by("c", "place").alias("first"), F.max_by("own", "place").alias("last"), F.max("place").alias("n"))
    in_order = pieces.groupBy(*SERIES).agg(F.array_sort(F.collect_list(F.struct("piece", "first", "last", "n"))).alias("pieces"))
    none = F.array().cast("array<struct<piece:bigint,start:double>>")
    starts = in_order.select(*SERIES, F.inline(F.aggregate(
        "pieces", F.struct(F.get("pieces", F.lit(0))["first"].alias("next"), none.alias("starts")), carry, lambda done: done["starts"])))
    faded = F.pow(fade, F.col("place")) * F.col("start")
    return own.join(starts, piece).select(*SERIES, "candle_time", (F.col("own") + faded).alias("ewma"))


# ---------------------------------------------------------------- queries


def validate_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validate(candle_docs(spark, tables_dir, "doc_id", "value")).select("doc_id", "error")


def candle_error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = candle_docs(spark, tables_dir, "file_id", "value")
    errors = validate(docs).filter(F.col("error").isNotNull())
    return errors.groupBy("file_id", "error").agg(F.count(F.lit(1)).alias("lines"))


def candle_docs_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    checked = validate(candle_docs(spark, tables_dir, "doc_id", "value")).filter(F.col("error").isNull())
    d = with_defaults(F.col("_raw"))
    return checked.select(
        "doc_id", d["instrument"].alias("instrument"), d["granularity"].alias("granularity"),
        F.size(d["candles"]).cast("int").alias("candle_count"),
    )


def candle_explode(spark: SparkSession, tables_dir: str) -> DataFrame:
    return explode_candles(candle_docs(spark, tables_dir, "doc_id", "value"))


def candle_price_side(spark: SparkSession, tables_dir: str) -> DataFrame:
    sided = pick_price_side(explode_candles(candle_docs(spark, tables_dir, "doc_id", "value")))
    return sided.select("doc_id", "candle_index", "type", *PRICE_KEYS)


def candle_sides_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    sides = price_sides(explode_candles(candle_docs(spark, tables_dir, "doc_id", "value")))
    return sides.select("doc_id", "candle_index", "instrument", "granularity", "time", "side", *PRICE_KEYS)


def flatten_candles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_flatten(
        candle_docs(spark, tables_dir, "doc_id", "value"), quarantine=scratch_path(spark, "candle_quarantine")
    )


def candle_csv_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_line(flatten(candle_docs(spark, tables_dir, "doc_id", "value")))


def candle_ohlc_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    sided = pick_price_side(explode_candles(candle_docs(spark, tables_dir, "doc_id", "value")))
    o, h, l, c = (F.col(k) for k in PRICE_KEYS)
    bad = (l > F.least(o, c)) | (h < F.greatest(o, c)) | (l > h)
    return sided.filter((F.col("type") != "") & bad).select("doc_id", "candle_index", "type", *PRICE_KEYS)


def candle_duplicate_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    flat = flatten(candle_docs(spark, tables_dir, "doc_id", "value"))
    rows = flat.filter((F.col("type") != "") & F.col("complete")).withColumn("candle_time", iso_instant(F.col("time")))
    rows = rows.filter(F.col("candle_time").isNotNull())
    versions = rows.groupBy(*BOOK_KEY, "volume", *PRICE_KEYS).agg(F.count(F.lit(1)).alias("n"))
    per_key = versions.groupBy(*BOOK_KEY).agg(
        F.sum("n").cast("bigint").alias("copies"), F.count(F.lit(1)).alias("versions")
    )
    return per_key.filter(F.col("versions") > 1).select(
        "instrument", "granularity", "candle_time", "type", "copies", "versions"
    )


def candle_book(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candle_book_of(candle_docs(spark, tables_dir), landed_files(spark, tables_dir))


def candle_table_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge every landed file's candles into a persistent book and read it back."""
    book = CandleBook(spark, scratch_path(spark, "candle_book"))
    book.merge(
        candle_docs(spark, tables_dir), landed_files(spark, tables_dir),
        quarantine=scratch_path(spark, "candle_quarantine"),
    )
    return book.read()


def candle_daily_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    book = candle_book(spark, tables_dir)
    return book.groupBy(*SERIES, utc_day("candle_time").alias("day")).agg(
        F.count(F.lit(1)).alias("candles"),
        F.count_if(~F.col("complete")).alias("incomplete"),
        F.min_by("o", "candle_time").alias("open"),
        F.max("h").alias("high"),
        F.min("l").alias("low"),
        F.max_by("c", "candle_time").alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
    )


def candle_resample_minute(spark: SparkSession, tables_dir: str) -> DataFrame:
    sub_minute = ["S5", "S10", "S15", "S30"]
    rows = complete_book(spark, tables_dir).filter(F.col("granularity").isin(sub_minute))
    out = rows.groupBy(*SERIES, utc_floor("candle_time", 60).alias("minute")).agg(
        F.min_by("o", "candle_time").alias("open"),
        F.max("h").alias("high"),
        F.min("l").alias("low"),
        F.max_by("c", "candle_time").alias("close"),
        F.sum("volume").cast("bigint").alias("volume"),
        F.count(F.lit(1)).cast("int").alias("parts"),
    )
    return out.withColumn("full", F.col("parts") == (F.lit(60) / step_seconds(F.col("granularity"))).cast("int"))


def series_gaps(book: DataFrame) -> DataFrame:
    """Missing candles between consecutive times of each fixed-step series."""
    rows = book.filter(F.col("granularity").isin(list(STEP_SECONDS)))
    w = series_window()
    step = step_seconds(F.col("granularity")).cast("bigint") * 1_000_000
    t1 = F.unix_micros("candle_time")
    t2 = F.unix_micros(F.lead("candle_time").over(w))
    paired = rows.select(*SERIES, t1.alias("_t1"), t2.alias("_t2"), step.alias("_step"))
    gaps = paired.filter(F.col("_t2") - F.col("_t1") > F.col("_step"))
    return gaps.select(
        *SERIES,
        F.timestamp_micros(F.col("_t1") + F.col("_step")).alias("gap_start"),
        (F.floor((F.col("_t2") - F.col("_t1")) / F.col("_step")) - 1).cast("bigint").alias("missing"),
    )


def candle_time_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return series_gaps(candle_book(spark, tables_dir))


def candle_close_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return close_returns(complete_book(spark, tables_dir)).drop("previous_time")


def instrument_return_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return return_correlations(stored(close_returns(complete_book(spark, tables_dir)), "close_returns"))


def candle_moving_average(spark: SparkSession, tables_dir: str, length: int = 20) -> DataFrame:
    rows = complete_book(spark, tables_dir)
    frame = series_window().rowsBetween(-(length - 1), 0)
    return rows.select(
        *SERIES, "candle_time",
        F.count(F.lit(1)).over(frame).cast("int").alias("n"),
        F.avg("c").over(frame).alias("sma"),
    )


def candle_close_ewma(spark: SparkSession, tables_dir: str, alpha: float = 0.1) -> DataFrame:
    return ewma_by_series(complete_book(spark, tables_dir), alpha)


def candle_latest_complete(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = complete_book(spark, tables_dir)
    latest = rows.groupBy(*SERIES).agg(
        F.max_by(F.struct("candle_time", "volume", *PRICE_KEYS), "candle_time").alias("r")
    )
    return latest.select(*SERIES, "r.candle_time", "r.volume", *[f"r.{k}" for k in PRICE_KEYS])


def instrument_top_volume(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    volumes = candle_volumes(candle_book(spark, tables_dir))
    totals = volumes.groupBy("granularity", "instrument").agg(F.sum("volume").cast("bigint").alias("volume"))
    ranked = top_k_per_group(totals, ["granularity"], k, [F.col("volume").desc(), F.col("instrument").asc()])
    return ranked.select("granularity", "rank", "instrument", "volume")


def candle_volume_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    volumes = candle_volumes(candle_book(spark, tables_dir))
    return volumes.groupBy("instrument", "granularity", utc_floor("candle_time", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("candles"), F.sum("volume").cast("bigint").alias("volume")
    )


def candle_volume_quantiles_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10000) -> DataFrame:
    flat = flatten(candle_docs(spark, tables_dir, "doc_id", "value"))
    q = F.percentile_approx("volume", [0.5, 0.9, 0.99], accuracy)
    out = flat.groupBy("instrument", "granularity").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select(
        "instrument", "granularity", "n",
        F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def landed_files_stale(spark: SparkSession, tables_dir: str, max_age_days: int = 7) -> DataFrame:
    files = landed_files(spark, tables_dir, "file_id", "file_name", "modified_at")
    newest = files.agg(F.max("modified_at")).scalar()
    behind = F.unix_micros(newest) - F.unix_micros(F.col("modified_at"))
    stale = files.filter(F.col("modified_at") < newest - F.expr(f"INTERVAL {max_age_days} DAYS"))
    return stale.select(
        "file_id", "file_name", "modified_at", F.floor(behind / 1_000_000).cast("bigint").alias("behind_seconds")
    )


def landed_files_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    files = landed_files(spark, tables_dir, "file_id", "modified_at", "size_bytes")
    lines = candle_docs(spark, tables_dir, "file_id").groupBy("file_id").agg(F.count(F.lit(1)).alias("_lines"))
    joined = files.join(lines, "file_id", "left")
    out = joined.groupBy(F.window("modified_at", WINDOW_SIZE).alias("w")).agg(
        F.count(F.lit(1)).alias("files"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.sum("size_bytes").cast("bigint").alias("bytes"),
    )
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "files", "lines", "bytes")


def candle_window_assign(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = with_arrival(candle_docs(spark, tables_dir, "doc_id", "file_id"), landed_files(spark, tables_dir))
    w = F.window("modified_at", WINDOW_SIZE)
    return docs.select("doc_id", w.start.alias("window_start"), w.end.alias("window_end"))


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of the arrival reports, over the feed tables registered as
# views (times in UTC); tests compare each query with its statement.

_MODIFIED_US = "epoch_us(modified_at)"

LANDED_FILES_STALE_SQL = f"""
SELECT file_id, file_name, make_timestamp({_MODIFIED_US}) AS modified_at,
       ((newest - {_MODIFIED_US}) // 1000000)::BIGINT AS behind_seconds
FROM landed_files, (SELECT max({_MODIFIED_US}) AS newest FROM landed_files)
WHERE {_MODIFIED_US} < newest - 604800000000
"""

LANDED_FILES_PER_WINDOW_SQL = f"""
SELECT make_timestamp(w * 30000000) AS window_start, make_timestamp((w + 1) * 30000000) AS window_end,
       count(*)::BIGINT AS files, coalesce(sum(n), 0)::BIGINT AS lines, sum(size_bytes)::BIGINT AS bytes
FROM (SELECT f.file_id, f.size_bytes, {_MODIFIED_US} // 30000000 AS w, d.n
      FROM landed_files f LEFT JOIN (SELECT file_id, count(*) AS n FROM candle_docs GROUP BY file_id) d
      ON f.file_id = d.file_id)
GROUP BY w
"""

CANDLE_WINDOW_ASSIGN_SQL = f"""
SELECT d.doc_id, make_timestamp(({_MODIFIED_US} // 30000000) * 30000000) AS window_start,
       make_timestamp(({_MODIFIED_US} // 30000000 + 1) * 30000000) AS window_end
FROM candle_docs d JOIN landed_files f ON d.file_id = f.file_id
"""

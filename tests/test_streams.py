"""Streams: results equal the batch answer, survive a restart, one file per window."""

import glob
import os
import threading
import time

from pyspark.sql import functions as F
from feedframe.plans import ticks
from feedframe.plans.candles import book_history
from feedframe.streaming.batch_log import BatchLog


def land_parts(spark, frame, folder, parts):
    """Write ``frame`` as ``parts`` Parquet files, one by one, into ``folder``."""
    for i, part in enumerate(frame.randomSplit([1.0] * parts, seed=7)):
        part.coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def test_a_reader_opens_few_files_after_many_batches(spark, scratch):
    def sums(rows):
        return rows.groupBy("k").agg(F.sum("n").alias("n"))

    log = BatchLog(spark, f"{scratch}/log", sums, width=3)
    opened = []
    for batch in range(29):
        rows = spark.range(2).select(F.col("id").alias("k"), F.lit(batch).cast("long").alias("n")).coalesce(1)
        log.write(rows, batch)
        if batch in (8, 20):  # the job died before it noted the batch as done, and runs it again
            log.write(rows, batch)
        opened.append(len(log.segments()))
    assert max(opened) == 6 and opened[26] == 1
    assert {r.k: r.n for r in log.read().collect()} == {0: sum(range(29)), 1: sum(range(29))}


def test_a_segment_that_was_never_finished_is_passed_over(spark, scratch):
    log = BatchLog(spark, f"{scratch}/log", lambda rows: rows.distinct(), width=2)
    for batch in (0, 1, 2, 4, 5):  # batch 3 wrote nothing
        log.write(spark.range(batch, batch + 1).coalesce(1), batch)
    folded = next(name for name in log.segments() if "level1-0-" in name)
    os.rename(f"{folded}/_SUCCESS", f"{folded}/_unfinished")
    assert sorted(r.id for r in log.read().collect()) == [0, 1, 2, 4, 5]


def test_stream_totals_match_batch(spark, sf001):
    from feedframe.plans import streams, ticks

    got = {r.exchange: r.total for r in streams.exchange_totals_stream(spark, sf001).collect()}
    want = {r.exchange: r.total for r in ticks.exchange_totals_of(ticks.tick_lines(spark, sf001)).collect()}
    assert got == want
    windows = streams.tick_event_window_totals(spark, sf001).agg(F.sum("quotes")).first()[0]
    timed = ticks.tick_event_windows_of(ticks.tick_lines(spark, sf001)).agg(F.sum("quotes")).first()[0]
    assert windows == timed


def test_history_takes_late_files_in_their_place(spark):
    def version(minute, complete, close):
        at = f"timestamp'2026-03-02 00:{minute:02d}:00'"
        return spark.sql(f"""
            SELECT 'I' AS instrument, 'M1' AS granularity, timestamp'2026-03-01 00:00:00' AS candle_time, 'bid' AS type, {at} AS arrival_time,
                   struct(struct({complete} AS complete, {at} AS arrival_time) AS place, struct(1 AS volume, {complete} AS complete, {close}D AS c) AS row)
                   AS version""")

    # Read in this order: complete at 20, repeated at 30, then the older 10 and 5, and an incomplete one at 40.
    seen = version(20, True, 2.0)
    for later in (version(30, True, 2.0), version(10, False, 1.0), version(5, False, 3.0), version(40, False, 9.0), version(50, True, 3.0)):
        seen = seen.unionAll(later)
    got = [(r.valid_from.minute, r.valid_to and r.valid_to.minute, r.c) for r in book_history(seen).orderBy("valid_from").collect()]
    assert got == [(5, 10, 3.0), (10, 20, 1.0), (20, 50, 2.0), (50, None, 3.0)]

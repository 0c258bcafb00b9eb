"""Stream jobs over the feed tables, run until the table is drained.

Each query treats a feed table's Parquet files as a landing folder, runs its
streaming job with an ``availableNow`` trigger and a fresh checkpoint under
the session's checkpoint folder, and returns what the job published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from feedframe.session import scratch_path
from feedframe.sources.tables import TEXT_LINES, TICK_LINES, table_path
from feedframe.streaming.files import glob_of
from feedframe.streaming.jobs import (
    TEXT_LINES_SCHEMA,
    TICK_LINES_SCHEMA,
    read_exchange_totals,
    read_tick_sessions,
    read_window_totals,
    start_exchange_totals,
    start_tick_sessions,
    start_tick_window_totals,
    start_word_count,
    table_stream,
)
from feedframe.streaming.runner import run_to_end
from feedframe.streaming.sinks import read_published


def word_count_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "word_count_stream")
    lines = table_stream(spark, glob_of(table_path(tables_dir, TEXT_LINES)), TEXT_LINES_SCHEMA)
    run_to_end(start_word_count(lines, f"{root}/counts", f"{root}/checkpoint", available_now=True))
    return read_published(spark, f"{root}/counts", ["word"])


def exchange_totals_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "exchange_totals_stream")
    lines = table_stream(spark, glob_of(table_path(tables_dir, TICK_LINES)), TICK_LINES_SCHEMA)
    run_to_end(
        start_exchange_totals(
            lines, f"{root}/partials", f"{root}/quarantine", f"{root}/checkpoint", available_now=True
        )
    )
    return read_exchange_totals(spark, f"{root}/partials")


def tick_session_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "tick_session_stream")
    lines = table_stream(spark, glob_of(table_path(tables_dir, TICK_LINES)), TICK_LINES_SCHEMA)
    run_to_end(start_tick_sessions(lines, f"{root}/minutes", f"{root}/checkpoint", available_now=True))
    return read_tick_sessions(spark, f"{root}/minutes")


def tick_event_window_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "tick_event_window_totals")
    lines = table_stream(spark, glob_of(table_path(tables_dir, TICK_LINES)), TICK_LINES_SCHEMA)
    run_to_end(
        start_tick_window_totals(
            lines, f"{root}/partials", f"{root}/quarantine", f"{root}/checkpoint", available_now=True
        )
    )
    return read_window_totals(spark, f"{root}/partials")

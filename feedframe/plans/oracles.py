"""Reference SQL by query name, for comparing queries with DuckDB."""

from __future__ import annotations

from feedframe.plans import candles, ticks, words

ORACLE_SQL: dict[str, str] = {
    "word_count": words.WORD_COUNT_SQL,
    "word_count_stream": words.WORD_COUNT_SQL,
    "word_tokens": words.WORD_TOKENS_SQL,
    "word_count_lines": words.WORD_COUNT_LINES_SQL,
    "filtered_word_count": words.FILTERED_WORD_COUNT_SQL,
    "word_match_metrics": words.WORD_MATCH_METRICS_SQL,
    "text_line_metrics": words.TEXT_LINE_METRICS_SQL,
    "text_line_metrics_by_file": words.TEXT_LINE_METRICS_BY_FILE_SQL,
    "literal_split_pieces": words.LITERAL_SPLIT_PIECES_SQL,
    "non_empty_lines": words.NON_EMPTY_LINES_SQL,
    "line_regex_filter": words.LINE_REGEX_FILTER_SQL,
    "minimal_word_count": words.MINIMAL_WORD_COUNT_SQL,
    "word_count_by_file": words.WORD_COUNT_BY_FILE_SQL,
    "word_file_frequency": words.WORD_FILE_FREQUENCY_SQL,
    "word_collocations": words.WORD_COLLOCATIONS_SQL,
    "top_words": words.TOP_WORDS_SQL,
    "top_words_per_file": words.TOP_WORDS_PER_FILE_SQL,
    "word_length_distribution": words.WORD_LENGTH_DISTRIBUTION_SQL,
    "repeated_lines": words.REPEATED_LINES_SQL,
    "tick_parse": ticks.TICK_PARSE_SQL,
    "tick_line_validation": ticks.TICK_LINE_VALIDATION_SQL,
    "exchange_totals": ticks.EXCHANGE_TOTALS_SQL,
    "exchange_totals_stream": ticks.EXCHANGE_TOTALS_SQL,
    "exchange_totals_combined": ticks.EXCHANGE_TOTALS_SQL,
    "exchange_list_sums": ticks.EXCHANGE_TOTALS_SQL,
    "exchange_totals_wrap32": ticks.EXCHANGE_TOTALS_WRAP32_SQL,
    "exchange_total_lines": ticks.EXCHANGE_TOTAL_LINES_SQL,
    "tick_bucket_split": ticks.TICK_BUCKET_SPLIT_SQL,
    "tick_union_self": ticks.TICK_UNION_SELF_SQL,
    "exchange_price_lists": ticks.EXCHANGE_PRICE_LISTS_SQL,
    "exchange_price_list_pieces": ticks.EXCHANGE_PRICE_LIST_PIECES_SQL,
    "exchange_price_stats": ticks.EXCHANGE_PRICE_STATS_SQL,
    "tick_pair_exchange_counts": ticks.TICK_PAIR_EXCHANGE_COUNTS_SQL,
    "tick_spread_stats": ticks.TICK_SPREAD_STATS_SQL,
    "tick_crossed_quotes": ticks.TICK_CROSSED_QUOTES_SQL,
    "tick_duplicate_lines": ticks.TICK_DUPLICATE_LINES_SQL,
    "tick_latest_quotes": ticks.TICK_LATEST_QUOTES_SQL,
    "tick_minute_ohlc": ticks.TICK_MINUTE_OHLC_SQL,
    "tick_late_lines": ticks.TICK_LATE_LINES_SQL,
    "tick_activity_sessions": ticks.TICK_ACTIVITY_SESSIONS_SQL,
    "tick_sliding_avg": ticks.TICK_SLIDING_AVG_SQL,
    "tick_event_window_totals": ticks.TICK_EVENT_WINDOW_TOTALS_SQL,
    "landed_files_stale": candles.LANDED_FILES_STALE_SQL,
    "landed_files_per_window": candles.LANDED_FILES_PER_WINDOW_SQL,
    "candle_window_assign": candles.CANDLE_WINDOW_ASSIGN_SQL,
}

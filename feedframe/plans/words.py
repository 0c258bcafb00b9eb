"""Word and line jobs over the ``text_lines`` feed table.

A word is a maximal run of Unicode letters; case and form are kept and every
row counts, repeated lines included. Counting aggregates map-side first, so
very common words cost one partial row per task before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.functions.text import is_blank, literal_split, utf16_length, whole_match, words
from feedframe.operators.keyed import count_per_element
from feedframe.operators.metrics import line_metrics, match_metrics
from feedframe.operators.ranking import exclusive_running_sum, expand_runs, top_k, top_k_per_group
from feedframe.operators.text import filter_key_regex, filter_non_empty, split_literal, tokenize_words
from feedframe.session import scratch_path, stored
from feedframe.sources.tables import TEXT_LINES, read_table
from feedframe.sources.text import read_lines, write_lines

# The original minimal job passed this pattern as a plain string, so it is a
# literal nine-character delimiter that ordinary lines never contain.
MINIMAL_DELIMITER = r"[^\p{L}]+"
DEFAULT_FILTER_PATTERN = "blood"


def text_lines(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    return read_table(spark, tables_dir, TEXT_LINES, *(columns or ("line_id", "file_name", "line_no", "value")))


# ---------------------------------------------------------------- operators


def count_words(lines: DataFrame, column: str = "value") -> DataFrame:
    """``word, count`` over all lines."""
    return count_per_element(tokenize_words(lines, column), "word")


def count_words_by_file(lines: DataFrame) -> DataFrame:
    tokens = tokenize_words(lines, "value", keep=("file_name",))
    return tokens.groupBy("file_name", "word").agg(F.count(F.lit(1)).alias("count"))


def format_key_value(df: DataFrame, key: str, value: str, sep: str) -> DataFrame:
    """Render rows as text lines ``key + sep + value``."""
    return df.select(F.concat(F.col(key), F.lit(sep), F.col(value).cast("string")).alias("value"))


@dataclass
class WordCountRun:
    """What a run returned and where it left its text output and its metrics."""

    counts: DataFrame
    output: str
    metrics: str


def counts_and_metrics(lines: DataFrame, delimiter: str | None = None) -> tuple[DataFrame, DataFrame]:
    """``word, count`` and the metrics of :func:`line_metrics`, both from one scan and one aggregate.

    With ``delimiter`` the lines are cut at that literal text instead of into
    words, and empty pieces are dropped. Each line gives its pieces and, with no
    word, one row of its own, so that lines are counted by length beside the words.
    """
    pieces = words("value") if delimiter is None else literal_split("value", delimiter)
    ended = F.array_append(F.coalesce(pieces, F.array().cast("array<string>")), F.lit(None).cast("string"))
    rows = lines.select(utf16_length("value").alias("length"), is_blank("value").alias("blank"), F.explode(ended).alias("word"))
    is_line = F.col("word").isNull()
    groups = stored(
        rows.filter(is_line | (F.col("word") != "")).groupBy(
            "word", F.when(is_line, F.col("length")).alias("length"), F.when(is_line, F.col("blank")).alias("blank"),
        ).agg(F.count(F.lit(1)).alias("count")), "word_counts")
    metrics = groups.filter(is_line).agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("lines"),
        F.coalesce(F.sum(F.when(F.col("blank"), F.col("count"))), F.lit(0)).alias("empty_lines"),
        F.sum(F.col("length") * F.col("count")).alias("len_sum"), F.min("length").alias("len_min"), F.max("length").alias("len_max"))
    return groups.filter(~is_line).select("word", "count"), metrics.withColumn("len_mean", F.try_divide("len_sum", "lines"))


def run_word_count(lines: DataFrame, output: str, metrics: str, delimiter: str | None = None) -> WordCountRun:
    """Count words, write ``word : count`` lines to ``output`` and the line metrics, one row, to ``metrics``.

    ``delimiter`` is that of :func:`counts_and_metrics` and gives the minimal variant.
    """
    counts, measured = counts_and_metrics(lines, delimiter)
    write_lines(format_key_value(counts, "word", "count", " : "), output)
    measured.write.mode("overwrite").parquet(metrics)
    return WordCountRun(counts, output, metrics)


def run_filtered_word_count(
    lines: DataFrame, output: str, metrics: str, pattern: str = DEFAULT_FILTER_PATTERN
) -> WordCountRun:
    """Counts of words whose whole text matches ``pattern``, written like those of :func:`run_word_count`.

    ``metrics`` also has the numbers of distinct words that match and that don't.
    """
    counts, measured = counts_and_metrics(lines)
    kept = counts.filter(whole_match("word", pattern))
    write_lines(format_key_value(kept, "word", "count", " : "), output)
    matches = match_metrics(counts, "word", pattern).first()
    both = measured.withColumns({name: F.lit(n).cast("bigint") for name, n in matches.asDict().items()})
    both.write.mode("overwrite").parquet(metrics)
    return WordCountRun(kept, output, metrics)


def collocations(lines: DataFrame) -> DataFrame:
    """How often each two words stand next to each other in a line, and by what factor (``lift``) that is above chance.

    Pairs are counted before anything is joined, so a common word costs one
    row for each word beside it, not one for each place where it stands.
    """
    found = words("value")
    beside = F.arrays_zip(F.slice(found, 1, F.size(found) - 1), F.slice(found, 2, F.size(found)))
    pairs = stored(lines.filter(F.size(found) > 1).select(F.inline(beside)).toDF("first_word", "second_word").groupBy(
        "first_word", "second_word").agg(F.count(F.lit(1)).alias("count")), "neighbour_pairs")
    first = pairs.groupBy("first_word").agg(F.sum("count").alias("first_count"))
    second = pairs.groupBy("second_word").agg(F.sum("count").alias("second_count"))
    total = F.lit(pairs.agg(F.sum("count")).first()[0]).cast("double")
    return pairs.join(first, "first_word").join(second, "second_word").select(
        "first_word", "second_word", "count", "first_count", "second_count",
        (F.col("count") * total / (F.col("first_count").cast("double") * F.col("second_count"))).alias("lift"))


def prefix_sort_upper(tokens: DataFrame, prefix: str = "b", column: str = "word") -> DataFrame:
    """Occurrences starting with ``prefix``, ordered by original text, upper-cased.

    Equal words are adjacent in the order, so each distinct word is one run of
    positions: words are counted, the runs get global start offsets from a
    range-parallel running sum, and the runs are expanded back into rows.
    """
    kept = tokens.filter(F.col(column).startswith(prefix))
    runs = kept.groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    placed = exclusive_running_sum(runs, column, "_n", name="_start")
    rows = expand_runs(placed, "_start", "_n", name="pos")
    return rows.select(F.col("pos").cast("bigint"), F.upper(F.col(column)).alias("value"))


# ---------------------------------------------------------------- queries


def word_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tokenize_words(text_lines(spark, tables_dir, "line_id", "value"), "value", keep=("line_id",))


def _run_word_count(spark: SparkSession, tables_dir: str, name: str, delimiter: str | None = None) -> WordCountRun:
    lines = text_lines(spark, tables_dir, "value")
    return run_word_count(lines, scratch_path(spark, name), scratch_path(spark, f"{name}_metrics"), delimiter)


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_word_count(spark, tables_dir, "word_count").counts


def word_count_output_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The text output that a run of :func:`word_count` wrote, read back."""
    return read_lines(spark, _run_word_count(spark, tables_dir, "word_count").output)


def minimal_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _run_word_count(spark, tables_dir, "minimal_word_count", MINIMAL_DELIMITER).counts


def word_count_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return format_key_value(count_words(text_lines(spark, tables_dir, "value")), "word", "count", " : ")


def _run_filtered(spark: SparkSession, tables_dir: str, pattern: str) -> WordCountRun:
    name = "filtered_word_count"
    lines = text_lines(spark, tables_dir, "value")
    return run_filtered_word_count(lines, scratch_path(spark, name), scratch_path(spark, f"{name}_metrics"), pattern)


def filtered_word_count(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_FILTER_PATTERN) -> DataFrame:
    return _run_filtered(spark, tables_dir, pattern).counts


def word_job_metrics(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_FILTER_PATTERN) -> DataFrame:
    """The metrics that a run of :func:`filtered_word_count` stored, read after it has ended."""
    return spark.read.parquet(_run_filtered(spark, tables_dir, pattern).metrics)


def word_match_metrics(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_FILTER_PATTERN) -> DataFrame:
    return match_metrics(count_words(text_lines(spark, tables_dir, "value")), "word", pattern)


def text_line_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_metrics(text_lines(spark, tables_dir, "value"))


def text_line_metrics_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_metrics(text_lines(spark, tables_dir, "file_name", "value"), by=("file_name",))


def literal_split_pieces(spark: SparkSession, tables_dir: str, delimiter: str = " ") -> DataFrame:
    return split_literal(text_lines(spark, tables_dir, "line_id", "value"), "value", delimiter, keep=("line_id",))


def non_empty_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return filter_non_empty(text_lines(spark, tables_dir, "line_id", "value"), "value")


# A sentence line: starts with an upper-case letter and ends with . ! or ?,
# nothing after it (so a line with a trailing carriage return is not kept).
SENTENCE_LINE = r"\p{Lu}.*[.!?]"


def line_regex_filter(spark: SparkSession, tables_dir: str, pattern: str = SENTENCE_LINE) -> DataFrame:
    return filter_key_regex(text_lines(spark, tables_dir, "line_id", "value"), "value", pattern)


def word_prefix_sort_upper(spark: SparkSession, tables_dir: str, prefix: str = "b") -> DataFrame:
    return prefix_sort_upper(tokenize_words(text_lines(spark, tables_dir, "value"), "value"), prefix)


def word_count_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    return count_words_by_file(text_lines(spark, tables_dir, "file_name", "value"))


def word_file_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How characteristic each word is of each file: its share of the file times the log of its rarity among files."""
    counts = stored(count_words_by_file(text_lines(spark, tables_dir, "file_name", "value")), "words_by_file")
    sizes = stored(counts.groupBy("file_name").agg(F.sum("count").alias("size")), "file_sizes")
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    tf, idf = F.col("count") / F.col("size"), F.log(F.lit(sizes.count()) / F.col("files"))
    return counts.join(sizes, "file_name").join(spread, "word").select(
        "file_name", "word", tf.alias("tf"), idf.alias("idf"), (tf * idf).alias("tfidf"))


def word_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collocations(text_lines(spark, tables_dir, "value"))


def word_file_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    per_file = count_words_by_file(text_lines(spark, tables_dir, "file_name", "value"))
    return per_file.groupBy("word").agg(
        F.count(F.lit(1)).alias("files"), F.sum("count").cast("bigint").alias("count")
    )


def top_words(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    counts = count_words(text_lines(spark, tables_dir, "value"))
    ranked = top_k(counts, k, [F.col("count").desc(), F.col("word").asc()])
    return ranked.select("rank", "word", "count")


def top_words_per_file(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    per_file = count_words_by_file(text_lines(spark, tables_dir, "file_name", "value"))
    ranked = top_k_per_group(per_file, ["file_name"], k, [F.col("count").desc(), F.col("word").asc()])
    return ranked.select("file_name", "rank", "word", "count")


def word_length_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    counts = count_words(text_lines(spark, tables_dir, "value"))
    return counts.groupBy(F.length("word").cast("int").alias("length")).agg(
        F.sum("count").cast("bigint").alias("tokens"), F.count(F.lit(1)).alias("distinct_words")
    )


def word_distinct_approx(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of the vocabulary size (relative std. error ``rsd``)."""
    tokens = tokenize_words(text_lines(spark, tables_dir, "value"), "value")
    return tokens.agg(F.approx_count_distinct("word", rsd).cast("double").alias("distinct_words_est"))


def word_heavy_hitters_approx(spark: SparkSession, tables_dir: str, support: float = 0.001) -> DataFrame:
    """Words holding at least ``support`` of all word occurrences.

    The distributed count is exact and combines map-side, so it already is
    the cheap pass; the threshold is applied against the total as a scalar
    subquery over the (much smaller) counts.
    """
    counts = count_words(text_lines(spark, tables_dir, "value"))
    total = counts.agg(F.sum("count")).scalar()
    return counts.filter(F.col("count") >= total * F.lit(support)).select(
        "word", F.col("count").alias("count_est")
    )


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = text_lines(spark, tables_dir, "file_name", "value")
    per_file = lines.groupBy("value", "file_name").agg(F.count(F.lit(1)).alias("n"))
    per_value = per_file.groupBy("value").agg(
        F.sum("n").cast("bigint").alias("occurrences"), F.count(F.lit(1)).alias("files")
    )
    return per_value.filter(F.col("occurrences") >= 2)


def text_lines_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lines as unordered text shards and read the folder back.

    Only LF ends a line on both sides, so carriage returns inside a value
    survive the trip.
    """
    path = scratch_path(spark, "text_lines_roundtrip")
    lines = text_lines(spark, tables_dir, "value")
    lines.write.option("lineSep", "\n").text(path)
    return spark.read.option("lineSep", "\n").text(path)


# ---------------------------------------------------------------- reference SQL
# DuckDB statements of what the queries above return, over the feed tables
# registered as views; tests compare each query with its statement.

_WORDS = r"(SELECT unnest(regexp_extract_all(value, '\p{L}+')) AS word FROM text_lines)"
_FILE_WORDS = r"(SELECT file_name, unnest(regexp_extract_all(value, '\p{L}+')) AS word FROM text_lines)"
_UTF16_LENGTH = r"(length(value) + length(regexp_replace(value, '[^\x{10000}-\x{10FFFF}]', '', 'g')))"

WORD_COUNT_SQL = f"SELECT word, count(*)::BIGINT AS count FROM {_WORDS} GROUP BY word"

WORD_TOKENS_SQL = r"""
SELECT line_id, unnest(generate_series(1, len(ws)))::INT AS position, unnest(ws) AS word
FROM (SELECT line_id, regexp_extract_all(value, '\p{L}+') AS ws FROM text_lines)
WHERE len(ws) > 0
"""

WORD_COUNT_LINES_SQL = f"SELECT word || ' : ' || count(*)::BIGINT AS value FROM {_WORDS} GROUP BY word"

FILTERED_WORD_COUNT_SQL = (
    f"SELECT word, count(*)::BIGINT AS count FROM {_WORDS} "
    "WHERE regexp_full_match(word, 'blood') GROUP BY word"
)

WORD_MATCH_METRICS_SQL = f"""
SELECT count(*) FILTER (WHERE regexp_full_match(word, 'blood'))::BIGINT AS matched_words,
       count(*) FILTER (WHERE NOT regexp_full_match(word, 'blood'))::BIGINT AS unmatched_words
FROM (SELECT DISTINCT word FROM {_WORDS})
"""

_LINE_METRICS = f"""
count(*)::BIGINT AS lines,
count(*) FILTER (WHERE trim(value, ' ') = '')::BIGINT AS empty_lines,
sum({_UTF16_LENGTH})::BIGINT AS len_sum,
min({_UTF16_LENGTH})::BIGINT AS len_min,
max({_UTF16_LENGTH})::BIGINT AS len_max,
sum({_UTF16_LENGTH})::DOUBLE / count(*) AS len_mean
"""

TEXT_LINE_METRICS_SQL = f"SELECT {_LINE_METRICS} FROM text_lines"

TEXT_LINE_METRICS_BY_FILE_SQL = f"SELECT file_name, {_LINE_METRICS} FROM text_lines GROUP BY file_name"

LITERAL_SPLIT_PIECES_SQL = """
SELECT line_id, unnest(generate_series(1, len(ps)))::INT AS position, unnest(ps) AS piece
FROM (SELECT line_id, string_split(value, ' ') AS ps FROM text_lines)
"""

NON_EMPTY_LINES_SQL = "SELECT line_id, value FROM text_lines WHERE value <> ''"

LINE_REGEX_FILTER_SQL = r"SELECT line_id, value FROM text_lines WHERE regexp_full_match(value, '\p{Lu}.*[.!?]')"

MINIMAL_WORD_COUNT_SQL = r"""
SELECT word, count(*)::BIGINT AS count
FROM (SELECT unnest(string_split(value, '[^\p{L}]+')) AS word FROM text_lines)
WHERE word <> '' GROUP BY word
"""

WORD_COUNT_BY_FILE_SQL = f"SELECT file_name, word, count(*)::BIGINT AS count FROM {_FILE_WORDS} GROUP BY file_name, word"

WORD_COLLOCATIONS_SQL = r"""
WITH pairs AS (
  SELECT first_word, second_word, count(*)::BIGINT AS count
  FROM (SELECT unnest(ws[:-2]) AS first_word, unnest(ws[2:]) AS second_word
        FROM (SELECT regexp_extract_all(value, '\p{L}+') AS ws FROM text_lines) WHERE len(ws) > 1)
  GROUP BY ALL)
SELECT first_word, second_word, count, first_count, second_count,
       count * (SELECT sum(count) FROM pairs)::DOUBLE / (first_count::DOUBLE * second_count) AS lift
FROM (SELECT *, (sum(count) OVER (PARTITION BY first_word))::BIGINT AS first_count,
             (sum(count) OVER (PARTITION BY second_word))::BIGINT AS second_count FROM pairs)
"""

WORD_FILE_FREQUENCY_SQL = (
    f"SELECT word, count(DISTINCT file_name)::BIGINT AS files, count(*)::BIGINT AS count "
    f"FROM {_FILE_WORDS} GROUP BY word"
)

TOP_WORDS_SQL = f"""
SELECT (row_number() OVER (ORDER BY count DESC, word))::INT AS rank, word, count
FROM (SELECT word, count(*)::BIGINT AS count FROM {_WORDS} GROUP BY word)
QUALIFY rank <= 100
"""

TOP_WORDS_PER_FILE_SQL = f"""
SELECT file_name, (row_number() OVER (PARTITION BY file_name ORDER BY count DESC, word))::INT AS rank, word, count
FROM (SELECT file_name, word, count(*)::BIGINT AS count FROM {_FILE_WORDS} GROUP BY file_name, word)
QUALIFY rank <= 10
"""

WORD_LENGTH_DISTRIBUTION_SQL = f"""
SELECT length(word)::INT AS length, count(*)::BIGINT AS tokens, count(DISTINCT word)::BIGINT AS distinct_words
FROM {_WORDS} GROUP BY length(word)
"""

REPEATED_LINES_SQL = """
SELECT value, count(*)::BIGINT AS occurrences, count(DISTINCT file_name)::BIGINT AS files
FROM text_lines GROUP BY value HAVING count(*) >= 2
"""

"""The language of each stretch of a text, told from words and letters of example files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedframe.operators.text import tokenize_words
from feedframe.plans.words import text_lines
from feedframe.session import stored
from feedframe.sources.tables import MIXED_TEXTS, read_table


def folder_language(file_name: str) -> Column:
    """The name of the folder that directly holds a file."""
    return F.regexp_extract(file_name, "([^/]+)/[^/]*$", 1)


def letters_of(word: str) -> Column:
    return F.array_distinct(F.regexp_extract_all(F.col(word), F.lit(r"(?s)."), 0))


def word_clues(vocabulary: DataFrame, examples: DataFrame) -> DataFrame:
    """What the examples (``lang``, ``word``) say about each ``word`` of a vocabulary.

    ``known`` is the word's language if only one language has it, ``hint`` that of its
    small-letter form, and ``possible`` lists the languages that have all its letters.
    """
    known = examples.groupBy("word").agg(F.min("lang").alias("known"), F.max("lang").alias("other"))
    known = stored(known.filter(F.col("known") == F.col("other")).drop("other"), "known_words")
    alphabets = examples.select("lang", F.explode(letters_of("word")).alias("letter")).distinct()
    found = stored(vocabulary.join(known, "word", "left"), "vocabulary")
    unknown = found.filter(F.col("known").isNull())
    spelled = unknown.select("word", F.size(letters_of("word")).alias("n"), F.explode(letters_of("word")).alias("letter"))
    possible = spelled.join(alphabets, "letter").groupBy("word", "lang", "n").agg(F.count(F.lit(1)).alias("had")).filter(
        F.col("had") == F.col("n")).groupBy("word").agg(F.array_sort(F.collect_set("lang")).alias("possible"))
    hints = known.withColumnsRenamed({"word": "small", "known": "hint"})
    return found.withColumn("small", F.lower("word")).join(hints, "small", "left").join(possible, "word", "left").drop("small")


def language_spans(texts: DataFrame, examples: DataFrame) -> DataFrame:
    """The longest runs of words in one language: ``text_id, first_word, last_word, lang``.

    A word that only one language has is in that language. Another one is in the
    language of the nearest such words on both sides, if they agree and that language has its letters. What
    this leaves open goes by the word in small letters, then by a neighbour or a language that has its letters.
    ``texts`` has ``text_id`` and ``value``; ``examples`` has ``lang`` and ``word``, each pair once.
    """
    tokens = tokenize_words(texts, "value", keep=("text_id",))
    clues = word_clues(tokens.select("word").distinct(), examples)
    usual = examples.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).agg(F.max_by("lang", F.struct("n", "lang"))).scalar()
    text = Window.partitionBy("text_id")
    forward, backward = text.orderBy("position"), text.orderBy(F.col("position").desc())
    near = tokens.join(clues, "word").withColumn("before", F.last("known", ignorenulls=True).over(forward)).withColumn(
        "after", F.last("known", ignorenulls=True).over(backward))
    has = lambda lang: F.coalesce(F.array_contains("possible", F.col(lang)), F.lit(False))
    lang = F.coalesce(
        "known", F.when((F.col("before") == F.col("after")) & has("before"), F.col("before")), "hint",
        F.when(has("before"), F.col("before")), F.when(has("after"), F.col("after")), F.try_element_at("possible", F.lit(1)),
        "before", "after", usual)
    named = near.select("text_id", "position", lang.alias("lang"))
    starts = (~F.col("lang").eqNullSafe(F.lag("lang").over(forward))).cast("int")
    runs = named.withColumn("starts", starts).withColumn("run", F.sum("starts").over(forward))
    return runs.groupBy("text_id", "run").agg(
        F.min("position").alias("first_word"), F.max("position").alias("last_word"), F.first("lang").alias("lang")).drop("run")


def document_language_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each stretch of ``mixed_texts``; the files of ``text_lines`` are examples, named by their folders."""
    lines = text_lines(spark, tables_dir, "file_name", "value").withColumn("lang", folder_language("file_name"))
    examples = stored(tokenize_words(lines.filter(F.col("lang") != ""), "value", keep=("lang",)).select("lang", "word").distinct(), "example_words")
    return language_spans(read_table(spark, tables_dir, MIXED_TEXTS, "text_id", "value"), examples)

"""Removing lines that several documents share.

Lines are exploded, normalised and hashed; a line whose hash is found in two
or more documents stays only in the document with the smallest id. Only hashes
and positions are shuffled until the surviving lines are put together again.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.storage import corpus_table, packed, stored

SPACES = " \t\n\x0b\f\r"
MIN_CHARS = 10


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """The line without outer ASCII white space, A-Z lower-cased."""
    line = F.btrim(line, F.lit(SPACES))
    ascii_only = F.octet_length(line) == F.char_length(line)
    return F.when(ascii_only, F.lower(line)).otherwise(
        F.translate(line, string.ascii_uppercase, string.ascii_lowercase))


def dropped_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """``doc_id``, ``row_hash`` and ``dropped``, the positions of the lines a document loses.

    Documents that lose nothing are absent. A key of 128 bits stands for each
    line. A line held by a large share of all documents is combined before the
    first shuffle; the join after it reads stored tables, so Spark can split
    the partition that such a line makes.
    """
    lines = docs.where(F.col("doc_id").isNotNull()).select(
        "doc_id", F.xxhash64("text").alias("row_hash"), F.posexplode(_lines(F.col("text"))).alias("pos", "line"))
    keys = lines.select("doc_id", "row_hash", "pos", line_key(F.col("line")).alias("key"))
    keys = stored(keys.where(F.char_length("key") >= min_chars).select(
        "doc_id", "row_hash", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2")), "line_keys")
    shared = stored(
        keys.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id").drop("last_id"), "shared_lines")
    return (
        keys.join(shared, ["h1", "h2"]).where("doc_id > first_id")
        .groupBy("doc_id", "row_hash").agg(F.sort_array(F.collect_set("pos")).alias("dropped"))
    )


def with_kept_text(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Add ``n_lines``, ``n_dropped`` and ``kept_text``, the remaining lines in order.

    A null or empty text is one empty line. Rows without a ``doc_id`` keep all
    their lines and count for no other; rows that share a ``doc_id`` are one
    document. Needs the columns ``doc_id`` and ``text``.
    """
    drops = dropped_lines(docs.select("doc_id", "text"), min_chars)
    rows = docs.select("doc_id", F.xxhash64("text").alias("row_hash"), packed(docs, "n_lines", "n_dropped", "kept_text"))
    joined = rows.join(drops, ["doc_id", "row_hash"], "left")
    lines = _lines(F.col("doc.text"))
    kept = F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("dropped")), lambda i: F.get(lines, i))
    return joined.select(
        "doc.*", F.size(lines).cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(F.col("dropped").isNull(), F.coalesce("doc.text", F.lit(""))).otherwise(
            F.array_join(kept, "\n")).alias("kept_text"))


def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents with only their kept lines in ``text``; ``n_chars`` follows.

    A document that lost lines and has no words left is removed.
    """
    kept = with_kept_text(docs.select(packed(docs), "doc_id", "text"), min_chars)
    lost = F.col("n_dropped") > 0
    kept = kept.where(~lost | F.col("kept_text").rlike(r"[^\x20\x09-\x0D]"))
    new = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return kept.select(*[
        (F.when(lost, new[c]).otherwise(F.col(f"doc.`{c}`")) if c in new else F.col(f"doc.`{c}`")).alias(c)
        for c in docs.columns])


def line_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before and after, and a digest of the remaining text, for every document of the corpus."""
    kept = with_kept_text(corpus_table(spark, tables_dir, "documents", "doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("kept_text", "UTF-8"), 256).alias("kept_sha256"))

"""Finding and removing benchmark passages in training texts.

The n-grams of the test items, normalised to lower-case letters and digits,
are a set that every task holds. Each text is scanned once: the ids of all its
word windows are looked up in the set, and a hit counts only if its words are
the item's own.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedframe.llm.storage import corpus_table, packed, stored
from feedframe.llm.words import ALPHANUMERIC, TextBlock, find_words, span_ids, text_blocks, whole_windows, window_ids

NGRAM = 10
#: N-grams that one task holds at once; a larger set is scanned in as many parts.
GRAMS_AT_ONCE = 500_000
_FILTER_BITS = 22

SCAN_TYPE = (
    "struct<n_words:bigint,items:array<string>,"
    "spans:array<struct<first_word:int,end_word:int,first_char:int,end_char:int>>>")
SPAN = pa.struct([(name, pa.int32()) for name in ("first_word", "end_word", "first_char", "end_char")])


@dataclass
class GramSet:
    """N-grams sorted by window id, with a bit table that turns most windows away."""

    ids: np.ndarray
    items: list[list[str]]
    strings: list[bytes]
    sizes: np.ndarray

    @classmethod
    def of(cls, strings: list[str], items: list[list[str]]) -> GramSet:
        texts = [s.encode() for s in strings]
        sizes = np.array([t.count(b" ") + 1 for t in texts], dtype=np.int64)
        ids = np.array([_gram_id(t) for t in texts], dtype=np.uint64)
        order = np.argsort(ids, kind="stable")
        return cls(ids[order], [items[i] for i in order], [texts[i] for i in order], sizes[order])

    def bits(self) -> np.ndarray:
        table = np.zeros(1 << _FILTER_BITS, dtype=bool)
        table[self.ids >> np.uint64(64 - _FILTER_BITS)] = True
        return table


def _gram_id(gram: bytes) -> int:
    data = np.frombuffer(gram, dtype=np.uint8)
    words = find_words(TextBlock(data, np.array([0, len(data)])), ALPHANUMERIC)
    return int(window_ids(words.ids, len(words.ids))[0])


def _item_grams(size: int):
    """The word windows of an item; an item with fewer words is one window."""

    @arrow_udf("array<string>")
    def grams(texts: pa.Array) -> pa.Array:
        out = []
        for block in text_blocks(texts):
            words = find_words(block, ALPHANUMERIC)
            for first, n in zip(words.bounds, words.counts):
                out.append([words.string(first + i, min(size, n)).decode() for i in range(max(1, n - size + 1))] if n else [])
        return pa.array(out, pa.list_(pa.string()))

    return grams


def test_grams(items: DataFrame, size: int = NGRAM) -> DataFrame:
    """``gram`` and ``item_ids`` for every distinct n-gram of the items.

    Items without words have none. An item without an id marks texts but is not listed.
    """
    grams = items.select(F.col("item_id").cast("string").alias("item_id"), F.explode(_item_grams(size)("text")).alias("gram"))
    return stored(grams.groupBy("gram").agg(F.collect_set("item_id").alias("item_ids")), "test_grams")


def _scanner(held) -> Callable[..., Column]:
    """A function from texts to their words and the spans that n-grams of ``held`` cover."""

    def scan_block(block: TextBlock, grams: GramSet, bits: np.ndarray) -> list[dict]:
        words = find_words(block, ALPHANUMERIC)
        covered = np.zeros(len(words.ids) + 1, dtype=np.int64)
        found: dict[int, set[str]] = {}
        for size in np.unique(grams.sizes):
            windows = window_ids(words.ids, size)
            maybe = np.flatnonzero(bits[windows >> np.uint64(64 - _FILTER_BITS)])
            maybe = np.intersect1d(maybe, whole_windows(words, size), assume_unique=True) if len(maybe) else maybe
            place = np.searchsorted(grams.ids, windows[maybe])
            for first, at in zip(maybe, place):
                while at < len(grams.ids) and grams.ids[at] == windows[first]:
                    if grams.sizes[at] == size and grams.strings[at] == words.string(first, size):
                        covered[first] += 1
                        covered[first + size] -= 1
                        text = int(np.searchsorted(words.bounds, first, side="right")) - 1
                        found.setdefault(text, set()).update(grams.items[at])
                    at += 1
        rows = [{"n_words": int(n), "items": [], "spans": []} for n in words.counts]
        if found:
            hit = np.cumsum(covered[:-1]) > 0
            chars = np.concatenate(([0], np.cumsum((block.data & 0xC0) != 0x80)))
            for text, items in found.items():
                first, end = words.bounds[text], words.bounds[text + 1]
                edges = np.flatnonzero(np.diff(np.concatenate(([0], hit[first:end].astype(np.int8), [0]))))
                base = chars[block.offsets[text]]
                rows[text]["items"] = sorted(items)
                rows[text]["spans"] = [
                    {"first_word": int(a), "end_word": int(b), "first_char": int(chars[words.start[first + a]] - base),
                     "end_char": int(chars[words.end[first + b - 1]] - base)}
                    for a, b in zip(edges[::2], edges[1::2])]
        return rows

    @arrow_udf(SCAN_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        grams = held.value
        bits = grams.bits()
        rows = [row for block in text_blocks(texts) for row in scan_block(block, grams, bits)]
        return pa.array(rows, pa.struct([("n_words", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(SPAN))]))

    return scan.asNondeterministic()


def scan_texts(docs: DataFrame, grams: DataFrame, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``items`` (ids of the items found) and ``spans`` to every document.

    Spans are sorted and apart; they count words and characters from 0, ends
    exclusive. A null text has no words. A gram set beyond ``GRAMS_AT_ONCE``
    is held in parts, each of which scans the texts.
    """
    spark = docs.sparkSession
    size = grams.agg(F.sum(F.size("item_ids") + 1)).first()[0] or 0
    parts = max(1, -(-size // GRAMS_AT_ONCE))
    scans = []
    rows = docs.select(packed(docs, "n_words", "items", "spans"), F.col(text).alias("text"))
    for part in range(parts):
        own = grams.where(F.pmod(F.xxhash64("gram"), F.lit(parts)) == part).select("gram", "item_ids").toArrow()
        held = spark.sparkContext.broadcast(GramSet.of(own["gram"].to_pylist(), own["item_ids"].to_pylist()))
        scans.append(f"scan_{part}")
        rows = rows.withColumn(scans[-1], _scanner(held)("text"))
    return rows.select(
        "doc.*", F.col("scan_0.n_words").alias("n_words"),
        F.array_sort(F.array_distinct(F.concat(*[F.col(f"{s}.items") for s in scans]))).alias("items"),
        (F.col("scan_0.spans") if parts == 1 else _merged(F.array_sort(F.concat(*[F.col(f"{s}.spans") for s in scans])))).alias("spans"))


def _merged(spans: Column) -> Column:
    """Sorted spans with overlapping and touching ones made one."""

    def add(done: Column, x: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(
            last["first_word"].alias("first_word"), F.greatest(last["end_word"], x["end_word"]).alias("end_word"),
            last["first_char"].alias("first_char"), F.greatest(last["end_char"], x["end_char"]).alias("end_char"))
        apart = (F.size(done) == 0) | (last["end_word"] < x["first_word"])
        return F.when(apart, F.concat(done, F.array(x))).otherwise(
            F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer)))

    return F.aggregate(spans, F.slice(spans, 1, 0), add)


def remove_spans(text: Column, spans: Column) -> Column:
    """The text without the characters of ``spans``."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    cut = F.aggregate(
        spans, start,
        lambda done, x: F.struct(
            x["end_char"].alias("at"),
            F.concat(done["out"], F.substring(text, done["at"] + 1, x["first_char"] - done["at"])).alias("out")),
        lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, cut).otherwise(text)


def decontaminate(docs: DataFrame, items: DataFrame, size: int = NGRAM) -> DataFrame:
    """The documents with every benchmark passage cut from ``text``; ``n_chars`` follows.

    A document of which nothing but white space is left is removed.
    """
    rows = docs.select(packed(docs), "text")
    found = scan_texts(rows, test_grams(items, size))
    clean = found.withColumn("clean", remove_spans(F.col("text"), F.col("spans")))
    clean = clean.where((F.size("spans") == 0) | F.col("clean").rlike(r"[^\x20\x09-\x0D]"))
    kept = {"text": F.col("clean"), "n_chars": F.when(F.size("spans") > 0, F.char_length("clean").cast("long")).otherwise(F.col("doc.n_chars"))}
    return clean.select(*[kept.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns])


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words inside benchmark n-grams, and the items they come from, for every document of the corpus."""
    grams = test_grams(corpus_table(spark, tables_dir, "benchmark", "item_id", "text"))
    found = scan_texts(corpus_table(spark, tables_dir, "documents", "doc_id", "text"), grams)
    hits = F.aggregate("spans", F.lit(0), lambda n, x: n + x["end_word"] - x["first_word"]).cast("long")
    return found.select(
        "doc_id", "n_words", hits.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("spans") > 0).alias("contaminated"), "spans")

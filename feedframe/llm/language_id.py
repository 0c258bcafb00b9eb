"""The language of each document, from a conditional random field over its words.

Every word is labelled from its letters (its ends, the three-byte pieces inside it and the word
itself) and from its neighbours' labels through learned transitions, so a text
may switch language anywhere. The document's language is the one with the
largest share of the labels' probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedframe.llm.features import SIZE, AdaGrad, Features, bucket
from feedframe.llm.storage import corpus_table, packed
from feedframe.llm.words import LETTERS, Words, find_words, prefix_sums, span_ids, text_blocks

#: Consecutive words of a text that are labelled together.
CHAIN = 64
#: Training texts taken for each language, and the size up to which a text serves whole; of a longer one a stretch does.
TEXTS_PER_LANGUAGE = 250
TEXT_BYTES = 20_000
STEPS = 25
UNKNOWN = "und"


def word_features(words: Words) -> Features:
    n = len(words.start)
    size, sums = words.end - words.start, prefix_sums(words.low)
    every = np.arange(n)
    rows, found = [every], [bucket(words.ids, 1)]
    for length in (1, 2, 3):
        cut = np.minimum(size, length)
        rows += [every, every]
        found += [bucket(span_ids(words.low, words.start, words.start + cut, sums), 2 * length),
                  bucket(span_ids(words.low, words.end - cut, words.end, sums), 2 * length + 1)]
    inner = np.maximum(size - 2, 0)
    row = np.repeat(every, inner)
    at = np.arange(len(row)) - np.repeat(np.cumsum(inner) - inner, inner) + words.start[row]
    rows.append(row)
    found.append(bucket(span_ids(words.low, at, at + 3, sums), 8))
    return Features(np.concatenate(rows), np.concatenate(found), n)


def chains(counts: np.ndarray, order: np.ndarray | None = None) -> np.ndarray:
    """Word numbers as (place in the chain, chain), -1 after a chain's end; no chain spans two texts."""
    begin = np.cumsum(counts) - counts
    n = -(-counts // CHAIN)
    text = np.repeat(np.arange(len(counts)), n)
    first = begin[text] + CHAIN * (np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n))
    at = first + np.arange(CHAIN)[:, None]
    inside = at < (begin + counts)[text]
    at = np.where(inside, at, 0)
    return np.where(inside, at if order is None else order[at], -1)


def forward_backward(scores: np.ndarray, at: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The probability of each label of each word, and the expected number of each transition."""
    labels = scores.shape[1]
    inside = (at >= 0)[:, :, None]
    local = np.where(inside, np.exp(scores - scores.max(axis=1, keepdims=True, initial=-np.inf))[at], 1.0)
    move = np.exp(transitions)
    ahead, back = np.empty_like(local), np.ones_like(local)
    ahead[0] = local[0] / local[0].sum(axis=1, keepdims=True)
    for t in range(1, len(at)):
        now = (ahead[t - 1] @ move) * local[t]
        ahead[t] = now / now.sum(axis=1, keepdims=True)
    expected = np.zeros((labels, labels))
    for t in range(len(at) - 2, -1, -1):
        later = local[t + 1] * back[t + 1]
        now = later @ move.T
        used = inside[t + 1]
        total = (ahead[t] * now).sum(axis=1, keepdims=True)
        expected += move * ((ahead[t] * used / total).T @ later)
        back[t] = np.where(used, now / now.sum(axis=1, keepdims=True), 1.0)
    both = ahead * back
    out = np.zeros_like(scores)
    out[at[at >= 0]] = (both / both.sum(axis=2, keepdims=True))[at >= 0]
    return out, expected


@dataclass
class LanguageModel:
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray

    def label(self, words: Words) -> np.ndarray:
        """The probability of each language for each word."""
        if not len(words.start):
            return np.zeros((0, len(self.languages)))
        scores = word_features(words).scores(self.weights)
        return forward_backward(scores, chains(words.counts), self.transitions)[0]


def fit(texts: list[str], languages: list[str], seed: int = 0) -> LanguageModel:
    """Learn from whole texts of one language each.

    Spans of 4 to 32 words are shuffled across texts first, so the chains
    learned from switch language as mixed texts do.
    """
    names = sorted(set(languages))
    if not names:
        return LanguageModel([], np.zeros((0, SIZE)), np.zeros((0, 0)))
    words = [find_words(block, LETTERS) for block in text_blocks(pa.array(texts, pa.string()), 1 << 40)][0]
    truth = np.repeat([names.index(x) for x in languages], words.counts)
    random = np.random.default_rng(seed)
    cuts = np.unique(np.concatenate((words.bounds, np.cumsum(random.integers(4, 33, len(truth) // 4 + 1)))))
    cuts = cuts[cuts <= len(truth)]
    spans = np.split(np.arange(len(truth)), cuts[1:-1])
    order = np.concatenate([spans[i] for i in random.permutation(len(spans))]) if len(truth) else np.arange(0)
    model = LanguageModel(names, np.zeros((len(names), SIZE)), np.zeros((len(names), len(names))))
    if not len(truth):
        return model
    at, (used, features) = chains(np.array([len(truth)]), order), word_features(words).numbered()
    weights = np.zeros((len(names), features.size))
    wanted = np.eye(len(names))[truth]
    pairs = (at[1:] >= 0)
    seen = np.zeros((len(names), len(names)))
    np.add.at(seen, (truth[at[:-1][pairs]], truth[at[1:][pairs]]), 1)
    for_words, for_moves = AdaGrad(weights.shape, 0.3), AdaGrad(model.transitions.shape, 0.3)
    for _ in range(STEPS):
        found, expected = forward_backward(features.scores(weights), at, model.transitions)
        for_words.step(weights, features.gradient(wanted - found) / len(truth))
        for_moves.step(model.transitions, (seen - expected) / len(truth))
    model.weights[:, used] = weights
    return model


def training_texts(docs: DataFrame, per_language: int = TEXTS_PER_LANGUAGE) -> DataFrame:
    """About ``per_language`` texts of each language (fewer if it has fewer), spread evenly over the documents.

    Of a text over ``TEXT_BYTES`` a stretch of no more bytes is taken, from a place that its content fixes.
    """
    length = TEXT_BYTES // 4
    start = F.pmod(F.xxhash64("text"), F.char_length("text")).cast("int") + 1
    stretch = F.substring("text", F.least(start, F.greatest(F.char_length("text") - length + 1, F.lit(1))), F.lit(length))
    known = docs.where(F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    sizes = known.groupBy("lang").agg(F.count("*").alias("n")).collect()
    if not sizes:
        return known.select("text", "lang").limit(0)
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], min(1.0, per_language / r["n"]))])
    place = F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) / 1_000_000
    return known.where(place < F.element_at(share, F.col("lang"))).select(
        F.when(F.octet_length("text") > TEXT_BYTES, stretch).otherwise(F.col("text")).alias("text"), "lang")


def _predictor(held):
    def predict(texts: pa.Array) -> pa.Array:
        model = held.value
        label, score, switches = [], [], []
        for block in text_blocks(texts):
            words = find_words(block, LETTERS)
            found = model.label(words)
            sums = np.stack([np.bincount(words.text, found[:, k], minlength=len(block)) for k in range(found.shape[1])], axis=1)
            label.append(sums.argmax(axis=1))
            score.append(sums.max(axis=1) / np.maximum(words.counts, 1))
            best, text = found.argmax(axis=1), words.text
            changes = np.flatnonzero((best[1:] != best[:-1]) & (text[1:] == text[:-1]))
            switches.append(np.bincount(text[changes], minlength=len(block)))
        label, score, switches = (np.concatenate(x) if x else np.zeros(0, int) for x in (label, score, switches))
        names = pa.array(model.languages, pa.string()).take(pa.array(label, pa.int64()))
        return pa.StructArray.from_arrays(
            [names, pa.array(np.clip(score, 0.0, 1.0), pa.float64()), pa.array(switches, pa.int64())],
            ["lang_pred", "score", "n_switches"])

    return arrow_udf(predict, "struct<lang_pred:string,score:double,n_switches:bigint>").asNondeterministic()


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, ``score`` (its share of the text's words) and ``n_switches`` to every document.

    A null text or one without a letter is ``und`` with score 0, and so is
    every text if the model has seen no language.
    """
    added = ("lang_pred", "score", "n_switches")
    rows = docs.select(packed(docs, *added), "text")
    some = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if not model.languages:
        return rows.select("doc.*", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(0).cast("long").alias("n_switches"))
    held = docs.sparkSession.sparkContext.broadcast(model)
    found = rows.withColumn("found", _predictor(held)("text"))
    return found.select(
        "doc.*", F.when(some, F.col("found.lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
        F.when(some, F.col("found.score")).otherwise(0.0).alias("score"), F.col("found.n_switches").alias("n_switches"))


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones."""
    docs = corpus_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    sample = training_texts(docs.where(~held_out)).toArrow()
    model = fit(sample["text"].to_pylist(), sample["lang"].to_pylist())
    return identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), model).drop("text")

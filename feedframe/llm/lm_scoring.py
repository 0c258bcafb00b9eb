"""Scoring texts with a language model by deleted interpolation.

The probability of a token is a mixture of its relative frequency after the
token before it, its relative frequency overall and a uniform share. The weights of
the mixture depend on how frequent the token before is, and are learned by
expectation-maximisation on the counted texts, each seen as if it had not been
counted. Held-out texts take no part in the model that scores them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.packs import answers, asked, pack_block, packed_texts, range_bits, rows_of, unpack, with_answers
from feedframe.llm.storage import corpus_table
from feedframe.llm.words import NOT_SPACE, TextBlock, find_words, mix

END = np.uint64(0x5DEECE66D1234567)
#: Classes of context frequency: the bit length of its count.
BUCKETS = 48
#: Ratios of probabilities are told apart in steps of half an octave, up to this many.
STEPS = 128
ROUNDS = 40

SCORES = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double")
_SCORES = pa.schema([
    ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()), ("n_known", pa.int64()),
    ("train_tokens", pa.int64()), ("base_score", pa.float64()), ("score", pa.float64())])


def tokens(block: TextBlock) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all tokens, each text's words and one end, and the number of tokens of each text."""
    words = find_words(block, NOT_SPACE)
    out = np.full(len(words.ids) + len(block), END, dtype=np.uint64)
    out[np.arange(len(words.ids)) + words.text] = words.ids
    return out, words.counts + 1


def gram_ids(token: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Odd ids of single tokens and even ids of each token with the one before; an end stands before a text."""
    before = np.concatenate(([END], token[:-1]))
    return mix(token) | np.uint64(1), mix(before * np.uint64(0x9E3779B97F4A7C15) + token) & ~np.uint64(1)


def _ask(bits: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            ids, counts = np.unique(np.concatenate(gram_ids(tokens(pack_block(row))[0])), return_counts=True)
            yield asked(row["pack"], ids, counts * (not row["apart"]), bits)

    return ask


def token_counts(row: dict, without_own: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Training counts of each token, of it after the one before, and of the one before; tokens per text.

    With ``without_own``, what a text itself added to the counts is taken off for its
    tokens. Last come the different tokens that each text then takes off the vocabulary.
    """
    token, sizes = tokens(pack_block(row))
    single, pair = gram_ids(token)
    ids, which = np.unique(np.concatenate((single, pair)), return_inverse=True)
    totals = unpack(row["answers"]).astype(np.float64)[which]
    gone = np.zeros(len(sizes), dtype=np.int64)
    if without_own:
        text = np.tile(np.repeat(np.arange(len(sizes)), sizes), 2)
        _, first, of, count = np.unique(text * len(ids) + which, return_index=True, return_inverse=True, return_counts=True)
        totals -= count[of]
        only = first[(first < len(token)) & (totals[first] == 0)]
        gone = np.bincount(text[only], minlength=len(sizes))
    own, after = totals[: len(token)], totals[len(token) :]
    end = own[np.cumsum(sizes) - 1][:1]
    return own, after, np.concatenate((end, own[:-1])), sizes, gone


def ratios(own: np.ndarray, after: np.ndarray, before: np.ndarray, n: int | np.ndarray, v: int | np.ndarray) -> np.ndarray:
    """Pair and single probabilities as multiples of the uniform one."""
    return np.stack((after / np.maximum(before, 1), own / np.maximum(n, 1))) * (v + 1)


def bucket_of(before: np.ndarray) -> np.ndarray:
    return np.minimum(np.ceil(np.log2(before + 1)), BUCKETS - 1).astype(np.int64)


def _step_of(ratio: np.ndarray) -> np.ndarray:
    place = np.round(2 * np.log2(np.where(ratio > 0, ratio, 1))) + STEPS // 4
    return np.where(ratio > 0, np.clip(place, 1, STEPS - 1), 0).astype(np.int64)


def _observe(n: int, v: int):
    """Training tokens counted by bucket and by both ratios, each text under the counts of all others."""

    def observe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            own, after, before, sizes, gone = token_counts(row, without_own=True)
            pair, single = _step_of(ratios(own, after, before, np.repeat(n - sizes, sizes), np.repeat(v - gone, sizes)))
            cell, count = np.unique((bucket_of(before) * STEPS + pair) * STEPS + single, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(cell, pa.int64()), pa.array(count, pa.int64())], ["cell", "n"])

    return observe


def learn_weights(cell: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The mixture weights (pair, single, uniform) of each bucket by expectation-maximisation.

    A bucket without tokens has the weights of all buckets together.
    """
    bucket, pair, single = cell // STEPS**2, cell // STEPS % STEPS, cell % STEPS

    def ratio(step: np.ndarray) -> np.ndarray:
        return np.where(step > 0, 2.0 ** ((step - STEPS // 4) / 2), 0)

    shares = np.stack((ratio(pair), ratio(single), np.ones(len(cell))), axis=1)

    def run(group: np.ndarray, groups: int) -> np.ndarray:
        weights = np.tile([0.5, 0.4, 0.1], (groups, 1))
        for _ in range(ROUNDS):
            part = weights[group] * shares
            part *= (count / part.sum(axis=1))[:, None]
            sums = np.stack([np.bincount(group, p, minlength=groups) for p in part.T], axis=1) + [1e-3, 1e-3, 1e-3]
            weights = sums / sums.sum(axis=1, keepdims=True)
        return weights

    weights = run(bucket, BUCKETS)
    empty = np.bincount(bucket, count, minlength=BUCKETS) == 0
    weights[empty] = run(np.zeros(len(cell), dtype=np.int64), 1)[0] if len(cell) else [0.5, 0.4, 0.1]
    return weights


def _score(n: int, v: int, weights: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            own, after, before, sizes, _ = token_counts(row)
            text = np.repeat(np.arange(len(sizes)), sizes)
            pair, single = ratios(own, after, before, n, v)
            mixed = weights[bucket_of(before)]
            chance = (mixed[:, 0] * pair + mixed[:, 1] * single + mixed[:, 2]) / (v + 1)
            base = np.log10((own + 0.5) / (n + 0.5 * (v + 1)))
            yield pa.RecordBatch.from_arrays([
                pa.array(row["doc_ids"], pa.int64()), pa.array([row["apart"]] * len(sizes)), pa.array(sizes, pa.int64()),
                pa.array(np.bincount(text, own > 0, len(sizes)).astype(np.int64)), pa.array([n] * len(sizes), pa.int64()),
                pa.array(np.bincount(text, base, len(sizes))), pa.array(np.bincount(text, np.log10(chance), len(sizes)))],
                schema=_SCORES)

    return score


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """Scores of every whole text under a model counted on those that are not ``held_out``.

    ``base_score`` is that of single tokens with half a count added, ``score``
    that of the mixture, both as log10 of the text's probability. Neither counts
    nor weights depend on held-out texts. A null or empty text is one token, its end.
    """
    packs = packed_texts(docs, held_out)
    found = answers(packs, _ask(range_bits(packs)))
    size = found.agg(F.sum("n_ids"), F.sum("sum_ids")).first()
    v, n = size[0] or 0, size[1] or 0
    cells = with_answers(packs.where(~F.col("apart")), found).mapInArrow(_observe(n, v), "cell bigint, n bigint")
    seen = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    weights = learn_weights(seen["cell"].to_numpy(), seen["n"].to_numpy())
    return with_answers(packs, found).mapInArrow(_score(n, v, weights), SCORES)


def lm_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model scores of every document, counted on four fifths of the corpus."""
    docs = corpus_table(spark, tables_dir, "documents", "doc_id", "text")
    return score_texts(docs, F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1)

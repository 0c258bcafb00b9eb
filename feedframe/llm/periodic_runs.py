"""Finding and collapsing stretches of text that repeat themselves word for word.

A run is a stretch of words in which every word equals the word one period
before it, such as a menu printed six times. Periods are sought scale by scale.
At each scale the text is cut into blocks of about half the least period. The sum
of squared differences between a block and every place in the window that follows
it is a convolution, taken by a number-theoretic transform in whole numbers; where
the sum is zero the block occurs again, and the distance is a possible period. Each
such seed is then extended word by word to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedframe.llm.words import NOT_SPACE, find_words, mix, span_ids, text_blocks, window_ids

#: A run has at least this many words, and at least two periods.
MIN_WORDS = 12
#: The transform works modulo this prime; 3 generates all its residues, so lengths up to 65,536 are possible.
PRIME, GENERATOR = 65537, 3
#: Longest block that is compared as a whole; longer periods use several windows.
MAX_BLOCK = 8192
#: Numbers that one step of array work holds.
BATCH = 1 << 20
BASE = 0x9E3779B97F4A7C15

RUNS_TYPE = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"


def _residue(x: np.ndarray) -> np.ndarray:
    """The residue nearest to zero. Whole numbers below 2**53 are exact as doubles."""
    return x - PRIME * np.rint(x * (1 / PRIME))


@lru_cache(maxsize=64)
def _powers(order: int, rows: int, columns: int, inverse: bool) -> np.ndarray:
    """``w ** (i * j)`` for a root of unity ``w`` of the given order."""
    root = pow(GENERATOR, (PRIME - 1) // order, PRIME)
    of_root = np.array([pow(root, -k if inverse else k, PRIME) for k in range(order)], dtype=np.float64)
    return _residue(of_root)[np.outer(np.arange(rows), np.arange(columns)) % order]


def transform(x: np.ndarray, inverse: bool = False) -> np.ndarray:
    """The number-theoretic transform of each row, as a table of two indices.

    A row of ``a * b`` numbers is transformed by columns and then by rows, each
    a product of matrices. The order of the result is that table's; the inverse
    takes the same order and returns the row times its length.
    """
    m, n = x.shape
    a = 1 << (n.bit_length() // 2)
    b = n // a
    columns, rows, between = _powers(a, a, a, inverse), _powers(b, b, b, inverse), _powers(n, a, b, inverse)
    x = x.reshape(m, a, b)
    if inverse:
        x = _residue(_residue((x.reshape(-1, b) @ rows).reshape(m, a, b)) * between)
        return _residue(np.matmul(columns, x)).reshape(m, n)
    x = _residue(_residue(np.matmul(columns, x)) * between)
    return _residue(x.reshape(-1, b) @ rows).reshape(m, n)


def recurrences(values: np.ndarray, at: np.ndarray, size: int, nearest: int, beyond: int) -> tuple[np.ndarray, np.ndarray]:
    """Where blocks of ``size`` values occur again, from ``nearest`` to before ``beyond`` places later.

    Returns the block's place and the distance of each place whose sum of squared
    differences from the block is zero modulo the prime.
    """
    shifts = beyond - nearest
    n = 1 << (shifts + 2 * size - 3).bit_length()
    padded = np.concatenate((values, np.zeros(beyond + size)))
    places, distances = [], []
    step = max(1, BATCH // n)
    for lo in range(0, len(at), step):
        own = at[lo : lo + step, None]
        block, window = np.zeros((len(own), n)), np.zeros((len(own), n))
        block[:, :size] = padded[own + np.arange(size - 1, -1, -1)]
        window[:, : shifts + size - 1] = padded[own + nearest + np.arange(shifts + size - 1)]
        product = transform(_residue(transform(block) * transform(window)), inverse=True)[:, size - 1 : size - 1 + shifts]
        product = _residue(product * pow(n, -1, PRIME))
        squares = np.zeros((len(own), shifts + size))
        np.cumsum(window[:, : shifts + size - 1] ** 2, axis=1, out=squares[:, 1:])
        difference = (block**2).sum(axis=1)[:, None] + squares[:, size:] - squares[:, :shifts] - 2 * product
        row, shift = np.nonzero(_residue(difference) == 0)
        places.append(own[row, 0])
        distances.append(shift + nearest)
    return np.concatenate(places), np.concatenate(distances)


def equal_words(ids: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many words before, and how many from, each ``a`` on equal those at ``b``, where ``a < b``.

    Stretches are compared by a polynomial of their ids, with lengths that halve
    from one comparison to the next, so a long stretch costs no more than a short one.
    """
    powers = np.full(len(ids) + 1, BASE, dtype=np.uint64)
    powers[0] = 1
    np.cumprod(powers, out=powers)
    sums = np.concatenate(([np.uint64(0)], np.cumsum(ids * powers[:-1], dtype=np.uint64)))
    shift = powers[b - a]

    def same(lo: np.ndarray, hi: np.ndarray) -> np.ndarray:
        inside = (lo >= 0) & (hi + b - a <= len(ids))
        lo, hi = np.where(inside, lo, 0), np.where(inside, hi, 0)
        return inside & ((sums[hi] - sums[lo]) * shift == sums[hi + b - a] - sums[lo + b - a])

    before, after = np.zeros(len(a), dtype=np.int64), np.zeros(len(a), dtype=np.int64)
    for bit in reversed(range(len(ids).bit_length())):
        before += same(a - before - (1 << bit), a - before).astype(np.int64) << bit
        after += same(a + after, a + after + (1 << bit)).astype(np.int64) << bit
    return before, after


def _scales(longest: int) -> Iterator[tuple[int, int, int, int]]:
    """Block size, distance between blocks, and range of periods, up to half the longest text."""
    yield 3, 3, 1, 8
    least = 8
    while 2 * least <= longest:
        size = min(least // 2, MAX_BLOCK)
        for nearest in range(least, 2 * least, 2 * size):
            yield size, least // 2, nearest, nearest + 2 * size
        least *= 2


def find_runs(ids: np.ndarray, longest: int) -> np.ndarray:
    """``start``, ``length`` and smallest ``period`` of every run in ``ids``, in order.

    The first and last id, and those between two texts, must each be unique, so
    that no run passes them. ``longest`` is the length of the longest text.

    A run has an overlap with itself, one period on, of at least its period and at
    least six words, so some block lies within that overlap whatever the run's
    place. Blocks are left out only where they can't add a run: those with a word
    triple that doesn't occur again soon enough, and those whose whole window lies
    in a run that is known, which then has the block's only periods.
    """
    values = _residue((ids % np.uint64(PRIME)).astype(np.float64))
    triples = window_ids(ids, 3)
    order = np.argsort(triples, kind="stable")
    again = np.full(len(triples), len(ids), dtype=np.int64)
    equal = np.flatnonzero(triples[order[1:]] == triples[order[:-1]])
    again[order[equal]] = order[equal + 1] - order[equal]

    runs = np.zeros((0, 3), dtype=np.int64)
    for size, stride, nearest, beyond in _scales(longest):
        at = np.arange(0, len(ids) - nearest - size + 1, stride)
        unmatched = np.concatenate(([0], np.cumsum(again >= beyond)))
        at = at[unmatched[at + size - 2] == unmatched[at]]
        known = runs[runs[:, 2] <= size]
        reach = np.zeros(len(ids), dtype=np.int64)
        np.maximum.at(reach, known[:, 0], known[:, 0] + known[:, 1])
        at = at[np.maximum.accumulate(reach)[at] < at + beyond + size]
        if not len(at):
            continue
        place, period = recurrences(values, at, size, nearest, beyond)
        before, after = equal_words(ids, place, place + period)
        found = np.stack([place - before, before + after + period, period], axis=1)
        found = found[(after >= size) & (found[:, 1] >= np.maximum(MIN_WORDS, 2 * period))]
        runs = np.concatenate((runs, found))
        runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
        runs = runs[np.concatenate(([True], (np.diff(runs[:, :2], axis=0) != 0).any(axis=1)))[: len(runs)]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def describe(texts: pa.Array) -> pa.Array:
    """The runs of each text and what is left once every run is cut down to its first period."""
    sizes, runs, collapsed = [], [], []
    for block in text_blocks(texts):
        words = find_words(block, NOT_SPACE)
        edges = words.bounds + np.arange(len(words.bounds))
        ids = np.empty(len(words.start) + len(edges), dtype=np.uint64)
        is_word = np.ones(len(ids), dtype=bool)
        is_word[edges] = False
        ids[is_word] = span_ids(block.data, words.start, words.end)
        ids[edges] = mix(np.arange(len(edges), dtype=np.uint64) + np.uint64(1 << 40))

        found = find_runs(ids, int(words.counts.max(initial=0)))
        change = np.zeros(len(ids) + 1, dtype=np.int64)
        np.add.at(change, found[:, 0] + found[:, 2], 1)
        np.add.at(change, found[:, 0] + found[:, 1], -1)
        kept = np.cumsum(change[:-1])[is_word] == 0

        text = np.searchsorted(edges, found[:, 0], side="right") - 1
        found[:, 0] -= edges[text] + 1
        sizes.append(np.bincount(text, minlength=len(block)))
        runs.append(found)

        length = np.where(kept, words.end - words.start + 1, 0)
        ends = np.concatenate(([0], np.cumsum(length)))
        data = np.concatenate((block.data, [np.uint8(32)]))
        out = data[np.repeat(words.start - ends[:-1], length) + np.arange(ends[-1])]
        out[ends[1:][kept] - 1] = 32
        cuts = ends[words.bounds]
        collapsed += [out[a : max(a, b - 1)].tobytes() for a, b in zip(cuts, cuts[1:])]
    rows = np.concatenate(runs) if runs else np.zeros((0, 3), dtype=np.int64)
    offsets = np.concatenate(([0], np.cumsum(np.concatenate(sizes)))) if sizes else np.zeros(1)
    structs = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in rows.T], ["start", "length", "period"])
    return pa.StructArray.from_arrays(
        [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), structs), pa.array(collapsed, pa.binary()).cast(pa.string())],
        ["runs", "collapsed"])


def with_runs(docs: DataFrame) -> DataFrame:
    """Add ``runs`` and ``collapsed_text`` to every document; needs the column ``text``.

    ``runs`` lists each run's first word (from 0), its length and its smallest
    period in words, by start and then period. ``collapsed_text`` has the words
    outside of runs and the first period of each run, with one space between
    words. A text that is null or has no words has no runs and an empty
    collapsed text. Words are compared exactly, capitals included. Every row is
    judged by itself, so repeated rows and ids do no harm; columns of the input
    with the names of the added ones give way to them.
    """
    keep = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("runs", "collapsed_text", "_found")]
    found = docs.select(*keep, arrow_udf(describe, RUNS_TYPE).asNondeterministic()("text").alias("_found"))
    return found.select(*keep, F.col("_found.runs").alias("runs"), F.col("_found.collapsed").alias("collapsed_text"))


def run_digest(docs: DataFrame) -> DataFrame:
    """``doc_id``, the number of runs, the longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the one with the smallest start, then period, counts as
    the longest. Its columns are null where a text has no run.
    """
    longest = F.element_at(F.sort_array(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period")))), 1)
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, F.lit("\n")).otherwise(F.lit("")))
    found = with_runs(docs).select("doc_id", "runs", "collapsed_text", F.when(F.size("runs") > 0, longest).alias("top"))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"),
        F.col("top.start").alias("start"), (-F.col("top.shorter")).alias("length"), F.col("top.period").alias("period"),
        F.expr("(1000 * -top.shorter) div top.period").alias("exponent_milli"),
        F.sha2(F.encode(listed, "UTF-8"), 256).alias("runs_sha256"),
        F.sha2(F.encode("collapsed_text", "UTF-8"), 256).alias("collapsed_sha256"))

"""Mining hard negatives: rows of another label that score almost as high as a positive.

Every anchor is scored against all rows, block by block. Each vector is kept with
the mean and deviation of its segments. The products of means, plus and minus the
products of deviations, bound the score of two vectors, so most of the rows that
can't matter to any anchor at hand are ruled out on a few long segments, more on
shorter ones, and only the rest is scored exactly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedframe.llm.storage import stored

#: A component x counts as the whole number floor(SCALE * x).
SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative scores from 30 to 90 hundredths of the positive.
LEAST, MOST = 30, 90

#: Segments into which a vector is cut, from coarse to fine.
SEGMENTS = (4, 16)
#: Bytes of vectors that one task holds, and rows and anchors that are scored at once.
BLOCK_BYTES = 64 << 20
ROWS, ANCHORS = 8192, 256

FOUND = "anchor_id bigint, positive_rank int, found_id bigint, score bigint"
_FOUND = pa.schema([("anchor_id", pa.int64()), ("positive_rank", pa.int32()), ("found_id", pa.int64()), ("score", pa.int64())])


def whole_numbers(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """The vectors as a matrix of whole numbers; short ones are filled up with zeros."""
    sizes = np.diff(vectors.offsets.to_numpy())
    width = int(sizes.max(initial=0)) if width is None else width
    out = np.zeros((len(vectors), width))
    column = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    fits = column < width
    out[np.repeat(np.arange(len(vectors)), sizes)[fits], column[fits]] = vectors.flatten().to_numpy(zero_copy_only=False)[fits]
    return np.floor(SCALE * out)


class Summaries:
    """Vectors with the means and deviations of their segments at every level."""

    def __init__(self, vectors: np.ndarray):
        self.vectors, self.levels = vectors, []
        for segments in SEGMENTS:
            width = -(-vectors.shape[1] // segments)
            cut = np.pad(vectors, ((0, 0), (0, width * segments - vectors.shape[1]))).reshape(len(vectors), segments, width)
            mean = cut.sum(axis=2) / max(width, 1)
            deviation = np.sqrt(np.square(cut - mean[:, :, None]).sum(axis=2))
            self.levels.append((mean * np.sqrt(width), deviation))

    def __getitem__(self, rows) -> Summaries:
        own = Summaries.__new__(Summaries)
        own.vectors, own.levels = self.vectors[rows], [(mean[rows], deviation[rows]) for mean, deviation in self.levels]
        return own

    def exact(self, others: Summaries) -> np.ndarray:
        """Inner products, exact as long as they fit in 64 bits."""
        a, b = self.vectors, others.vectors
        if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2.0**53:
            return a @ b.T
        return a.astype(np.int64) @ b.astype(np.int64).T


def scores_between(anchors: Summaries, rows: Summaries, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rows that may score from ``low`` to ``high`` with some anchor, and all anchors' exact scores with them."""
    live = np.arange(len(rows.vectors))
    for (mean, deviation), (row_mean, row_deviation) in zip(anchors.levels, rows.levels):
        middle, spread = mean @ row_mean[live].T, deviation @ row_deviation[live].T
        slack = 1 + 1e-9 * (np.abs(middle) + spread)
        may = (middle + spread + slack >= low[:, None]) & (middle - spread - slack <= high[:, None])
        live = live[may.any(axis=0)]
    return live, anchors.exact(rows[live])


def best(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row number, id and score of each row's ``k`` highest allowed scores; ``ids`` ascend, and the smaller wins a tie."""
    masked = np.where(allowed, scores, -np.inf)
    if scores.shape[1] > k:
        allowed = allowed & (masked >= np.partition(masked, -k, axis=1)[:, -k, None])
    row, column = np.nonzero(allowed)
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    first = np.searchsorted(row, row)
    top = np.arange(len(row)) - first < k
    return row[top], ids[column[top]], scores[row[top], column[top]]


def _with_rows(search: Callable[..., Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hold the rows of a partition, which come first, and pass the anchors by them in small batches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        rows = None
        for batch in batches:
            is_anchor = batch["is_anchor"].to_numpy(zero_copy_only=False)
            cut = int(np.searchsorted(is_anchor, True))
            if cut:
                held.append(batch.slice(0, cut))
            if cut < batch.num_rows and held:
                if rows is None:
                    table = pa.Table.from_batches(held).combine_chunks()
                    _, first = np.unique(table["vec_id"].to_numpy(), return_index=True)  # one row for each id
                    table = table.take(pa.array(first)).combine_chunks()
                    vectors = Summaries(whole_numbers(table["embedding"].chunk(0)))
                    rows = table["vec_id"].to_numpy(), table["label"].to_numpy(), vectors
                for lo in range(cut, batch.num_rows, ANCHORS):
                    anchors = batch.slice(lo, ANCHORS)
                    yield from search(anchors, Summaries(whole_numbers(anchors["embedding"], rows[2].vectors.shape[1])), *rows)

    return run


def _found(anchors: pa.RecordBatch, rank: int, row: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [anchors["vec_id"].take(pa.array(row)), pa.array(np.full(len(row), rank, np.int32)), pa.array(ids),
         pa.array(scores.astype(np.int64))], schema=_FOUND)


@_with_rows
def _positives(anchors: pa.RecordBatch, queries: Summaries, ids: np.ndarray, labels: np.ndarray, vectors: Summaries) -> Iterator[pa.RecordBatch]:
    """The best rows of each anchor's own label in this block."""
    own_id, own_label = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    for label in np.unique(own_label):
        mine, same = np.flatnonzero(own_label == label), np.flatnonzero(labels == label)
        floor = np.full(len(mine), -np.inf)
        for lo in range(0, len(same), ROWS):
            part = same[lo : lo + ROWS]
            live, scores = scores_between(queries[mine], vectors[part], floor, np.full(len(mine), np.inf))
            allowed = (ids[part[live]] != own_id[mine, None]) & (scores >= floor[:, None])
            row, found, score = best(scores, allowed, ids[part[live]], POSITIVES)
            yield _found(anchors, 0, mine[row], found, score)
            full = np.flatnonzero(np.bincount(row, minlength=len(mine)) == POSITIVES)
            lowest = np.full(len(mine), np.inf)
            np.minimum.at(lowest, row, score)
            floor[full] = np.maximum(floor[full], lowest[full])


@_with_rows
def _negatives(anchors: pa.RecordBatch, queries: Summaries, ids: np.ndarray, labels: np.ndarray, vectors: Summaries) -> Iterator[pa.RecordBatch]:
    """For each positive of each anchor, the best rows of other labels in this block within the positive's limits."""
    own_label = anchors["label"].to_numpy()
    positive = np.full((len(own_label), POSITIVES), -1, dtype=np.int64)  # no row is within the limits of -1
    for i, scores in enumerate(anchors["positive_scores"].to_pylist()):
        positive[i, : len(scores)] = scores
    low, high = -(-(LEAST * positive) // 100), MOST * positive // 100
    least = np.where(low <= high, low, np.iinfo(np.int64).max).min(axis=1).astype(np.float64)
    most = np.where(low <= high, high, np.iinfo(np.int64).min).max(axis=1).astype(np.float64)
    for lo in range(0, len(ids), ROWS):
        part = slice(lo, lo + ROWS)
        live, scores = scores_between(queries, vectors[part], least, most)
        other = labels[part][live] != own_label[:, None]
        for k in range(POSITIVES):
            allowed = other & (scores >= low[:, k, None]) & (scores <= high[:, k, None])
            yield _found(anchors, k + 1, *best(scores, allowed, ids[part][live], NEGATIVES))


def usable(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``embedding`` of the rows that have all three, in finite numbers of a sane size.

    The squared length of the scaled vector must fit in 64 bits, and then every score does.
    """
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * SCALE).cast("double"), F.lit(2)))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.select("vec_id", F.col("label").cast("long").alias("label"), "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False))).where(length < 2.0**62)


def hard_negatives(rows: DataFrame, is_anchor: Column) -> DataFrame:
    """The hard negatives of each anchor and positive.

    ``rows`` has ``vec_id``, ``label`` and ``embedding``; ``is_anchor`` says which
    rows are anchors. An anchor's positives are the ``POSITIVES`` rows of its label
    with the highest inner products. For each of them the result has, by
    ``rank``, up to ``NEGATIVES`` rows of other labels whose score is from ``LEAST`` to
    ``MOST`` hundredths of the positive's. Smaller ids win ties.

    Rows without an id, a label or a vector of finite numbers take no part. Of
    rows that share an id, the one with the least label counts. Vectors of
    different lengths are compared over the shorter one. Further columns are ignored.

    All rows are dealt into blocks by id. The anchors, a set far smaller than the rows,
    pass by every block, and each block answers with its best few, so nothing
    is gathered but a few rows for each anchor and block.
    """
    spark = rows.sparkSession
    known = usable(rows)
    size = 4 * (known.agg(F.sum(F.size("embedding"))).first()[0] or 0)
    blocks = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // BLOCK_BYTES))
    first = Window.partitionBy("vec_id").orderBy("label", F.xxhash64("embedding"))
    anchors = stored(known.where(is_anchor).withColumn("n", F.row_number().over(first)).where("n = 1").drop("n"), "anchors")
    dealt = known.select(
        F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("is_anchor"), "vec_id", "label", "embedding")

    def against_all(queries: DataFrame, search, *extra: str) -> DataFrame:
        everywhere = queries.select(
            F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_anchor"), "vec_id", "label", "embedding", *extra)
        both = dealt.unionByName(everywhere, allowMissingColumns=True).repartitionById(blocks, F.col("block"))
        return both.sortWithinPartitions("is_anchor", "vec_id", "label", F.xxhash64("embedding")).drop("block").mapInArrow(search, FOUND)

    def ranked(found: DataFrame, most: int) -> DataFrame:
        order = Window.partitionBy("anchor_id", "positive_rank").orderBy(F.desc("score"), "found_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    positives = stored(ranked(against_all(anchors, _positives), POSITIVES).select(
        "anchor_id", F.col("rank").alias("positive_rank"), F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    scores = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list("positive_score"), asc=False).alias("positive_scores"))
    negatives = ranked(against_all(anchors.join(scores, "vec_id"), _negatives, "positive_scores"), NEGATIVES)
    return negatives.join(positives, ["anchor_id", "positive_rank"]).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

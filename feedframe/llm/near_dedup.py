"""Linking near-duplicate documents through a multi-index join of MinHash signatures.

Two documents are linked if their sets of five-word shingles have a Jaccard
similarity of at least 0.75. Equal sets are merged first. The others get a
signature of MinHash values, cut into chunks of three. By the pigeonhole
principle, signatures that differ in few enough values agree on two values of
some chunk, so each chunk enters the index once for every value that may be
wrong: 44 errors over 23 chunks leave a chunk with one at most. Documents that meet in the index and whose signatures are close enough
form cells; inside a cell every link is decided on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from feedframe.llm.components import components
from feedframe.llm.storage import corpus_table, packed, stored
from feedframe.llm.tiles import by_tile, forest, tiled, whole_tiles
from feedframe.llm.words import NOT_SPACE, Words, find_words, mix, text_blocks, window_ids

SHINGLE = 5
#: Linked when 100 * intersection >= SIMILAR * union.
SIMILAR = 75
#: Signature values of eight bits each. The first INDEXED ones, at full width, are the index. It has more
#: than half as many chunks as signatures may have errors, so every two signatures within the distance meet.
VALUES = 96
INDEXED = 69
CHUNK = 3
#: Signatures of linked documents differ in up to 46 % of their values: in a quarter on average, and
#: in more than this for three pairs of a million at the least similarity that links.
MAX_DISTANCE = 44
#: Members of a group that are compared at once.
BLOCK = 1024

_SEEDS = mix(np.arange(1000, 1000 + 2 * VALUES, dtype=np.uint64)) | np.uint64(1)
SKETCH_TYPE = "struct<n_shingles:bigint,set_a:bigint,set_b:bigint,keys:array<bigint>,signature:binary>"


def shingles(words: Words, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """The shingle ids of all texts in order, and where each text's begin.

    A text of fewer words than a shingle has is one shingle; one without words has none.
    """
    counts = words.counts
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    begin = np.concatenate(([0], np.cumsum(n)))
    first = np.repeat(words.bounds[:-1] - begin[:-1], n) + np.arange(begin[-1])
    full = window_ids(words.ids, size)
    ids = full[np.minimum(first, len(full) - 1)] if len(full) else np.zeros(len(first), np.uint64)
    for text in np.flatnonzero((counts > 0) & (counts < size)):
        a, b = words.bounds[text], words.bounds[text + 1]
        ids[begin[text]] = window_ids(words.ids[a:b], b - a)[0]
    return ids, begin


def _signed(x) -> pa.Array:
    return pa.array(np.asarray(x, dtype=np.uint64).view(np.int64))


def index_keys(mins: np.ndarray) -> np.ndarray:
    """The index entries of each signature: every chunk with one of its values left out."""
    keys = []
    for chunk in range(0, INDEXED, CHUNK):
        for i, kept in enumerate(combinations(range(chunk, chunk + CHUNK), CHUNK - 1)):
            key = np.full(len(mins), chunk * CHUNK + i + 1, dtype=np.uint64)
            for k in kept:
                key = mix(key ^ mins[:, k])
            keys.append(key)
    return np.stack(keys, axis=1)


def sketch(texts: pa.Array) -> pa.Array:
    """Size, digest, index entries and signature of each text's shingle set."""
    sizes, a, b, keys, signatures = [], [], [], [], []
    for block in text_blocks(texts):
        ids, begin = shingles(find_words(block, NOT_SPACE))
        some = np.flatnonzero(np.diff(begin))
        mins = np.zeros((len(block), VALUES), dtype=np.uint64)
        for k in range(VALUES if len(some) else 0):
            mins[some, k] = np.minimum.reduceat((ids ^ _SEEDS[k]) * _SEEDS[VALUES + k], begin[:-1][some])
        keys.append(index_keys(mins))
        signatures.append(mins.astype(np.uint8))
        for lo, hi in zip(begin[:-1], begin[1:]):
            own = np.unique(ids[lo:hi])
            sizes.append(len(own))
            a.append(own.sum(dtype=np.uint64))
            b.append(np.bitwise_xor.reduce(mix(own + np.uint64(1))) if len(own) else 0)
    n = len(sizes)
    flat = np.concatenate(keys).ravel() if n else []
    width = INDEXED // CHUNK * CHUNK
    lists = pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * width, _signed(flat))
    binary = pa.array([row.tobytes() for s in signatures for row in s], pa.binary())
    return pa.StructArray.from_arrays(
        [pa.array(sizes, pa.int64()), _signed(a), _signed(b), lists, binary],
        ["n_shingles", "set_a", "set_b", "keys", "signature"])


EDGES = pa.schema([("a", pa.int64()), ("b", pa.int64())])


def _edges(node: np.ndarray, linked: np.ndarray) -> pa.RecordBatch | None:
    pairs = [(node[i], node[j]) for i, j in forest(linked) if node[i] != node[j]]
    return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs)], schema=EDGES) if pairs else None


def close_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect the documents of each tile whose signatures are close and sizes compatible."""
    for tile in whole_tiles(batches):
        node, n = tile["node"].to_numpy(), tile["n_shingles"].to_numpy()
        values = np.frombuffer(b"".join(tile["signature"].to_pylist()), dtype=np.uint8).reshape(len(node), VALUES)
        linked = 100 * np.minimum.outer(n, n) >= SIMILAR * np.maximum.outer(n, n)
        for i in range(len(node)):
            linked[i] &= (values != values[i]).sum(axis=1) <= MAX_DISTANCE
        if edges := _edges(node, linked):
            yield edges


def similar_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that connect the documents of each tile whose full shingle sets are similar."""
    for tile in whole_tiles(batches):
        own = []
        for block in text_blocks(tile["text"].combine_chunks()):
            ids, begin = shingles(find_words(block, NOT_SPACE))
            own += [np.unique(ids[lo:hi]) for lo, hi in zip(begin[:-1], begin[1:])]
        n = np.array([len(x) for x in own])
        _, column, count = np.unique(np.concatenate(own), return_inverse=True, return_counts=True)
        row, column = np.repeat(np.arange(len(own)), n)[count[column] > 1], column[count[column] > 1]
        _, column = np.unique(column, return_inverse=True)
        both = np.zeros((len(own), len(own)), dtype=np.int64)
        width = int(column.max(initial=-1)) + 1
        for lo in range(0, width, 8192):
            now = (column >= lo) & (column < lo + 8192)
            has = np.zeros((len(own), min(8192, width - lo)), dtype=np.float32)
            has[row[now], column[now] - lo] = 1
            both += (has @ has.T).astype(np.int64)
        linked = 100 * both >= SIMILAR * (np.add.outer(n, n) - both)
        if edges := _edges(tile["node"].to_numpy(), linked):
            yield edges


def near_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash``, ``n_shingles`` and ``component_id`` for every document.

    ``component_id`` is the smallest ``doc_id`` reachable through links. A
    text without words is linked with nothing. Rows without a ``doc_id`` are
    linked with nothing and have no component; rows that share one are one
    document.
    """
    texts = docs.select("doc_id", "text")
    sketches = stored(
        texts.withColumn("s", arrow_udf(sketch, SKETCH_TYPE).asNondeterministic()("text"))
        .select("doc_id", F.xxhash64("text").alias("text_hash"), "s.*"), "sketches")
    known = sketches.where("doc_id IS NOT NULL AND n_shingles > 0")
    same = ["n_shingles", "set_a", "set_b"]
    classes = stored(known.groupBy(*same).agg(F.min("doc_id").alias("node")), "shingle_sets")
    nodes = stored(
        known.withColumnRenamed("doc_id", "node").join(classes, [*same, "node"], "left_semi").dropDuplicates(["node", *same]), "nodes")

    met = stored(tiled(nodes.select("node", "n_shingles", F.explode("keys").alias("key")), "key", "node", BLOCK), "index")
    near = met.join(nodes.select("node", "n_shingles", "signature"), ["node", "n_shingles"])
    cells = stored(components(by_tile(near).mapInArrow(close_signatures, "a bigint, b bigint")), "cells")

    members = nodes.select("node", "text_hash").join(cells, "node")
    met = stored(tiled(members, "component", "node", BLOCK).select("node", "text_hash", "tile"), "cell_tiles")
    one_text = texts.select(F.col("doc_id").alias("node"), F.xxhash64("text").alias("text_hash"), "text")
    one_text = one_text.join(nodes.select("node", "text_hash").join(cells, "node", "left_semi"), ["node", "text_hash"], "left_semi")
    with_text = met.join(stored(one_text.dropDuplicates(["node", "text_hash"]), "cell_texts"), ["node", "text_hash"])
    links = stored(components(by_tile(with_text).mapInArrow(similar_sets, "a bigint, b bigint")), "linked")

    labels = stored(
        classes.join(links, "node", "left").select(*same, F.coalesce("component", "node").alias("component_id")), "labels")
    return sketches.join(labels, same, "left").select(
        "doc_id", "text_hash", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents that are the first of their group, with the columns they came with."""
    dropped = near_duplicates(docs).where("doc_id <> component_id").select("doc_id", "text_hash").distinct()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), packed(docs))
    return rows.join(dropped, ["doc_id", "text_hash"], "left_anti").select("doc.*")


def near_duplicate_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document of the corpus, and whether it is kept."""
    found = near_duplicates(corpus_table(spark, tables_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))

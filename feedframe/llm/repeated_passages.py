"""Removing long passages that occur more than once anywhere in a corpus.

A byte goes if it lies in a string of 400 bytes that also starts elsewhere. Texts
are cut at anchors, places chosen by the bytes around them alone, so copies
have the same anchors. Each string belongs to one anchor. Anchors whose
surroundings are nowhere repeated need no more work. For those repeated with
other neighbours, the suffixes around them are put in order by deep-shallow
sorting; equal ones are next to each other and are counted once for the pack of
texts, then over all packs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.packs import (
    answers, asked, pack_block, packed_texts, range_bits, rows_of, squeeze, unpack, unsqueeze, with_answers)
from feedframe.llm.storage import corpus_table, stored
from feedframe.llm.suffix_order import order_suffixes
from feedframe.llm.words import TextBlock, gram_ids, prefix_sums, span_ids

LENGTH = 400
#: An anchor is the least of so many neighbouring grams of GRAM bytes, the first of equal ones.
REACH = 128
GRAM = 16
#: Bytes from an anchor on that all strings that belong to it share.
CORE = LENGTH - REACH + 1
#: Bits that hold a gram's place beside the leading bits of its id; a column's value has less than 4 GB.
_PLACE = np.uint64((1 << 32) - 1)


def anchors(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors with the first and last start of the strings that belong to each, and running sums for ids.

    Every string of ``LENGTH`` bytes within a text belongs to exactly one anchor.
    """
    sums = prefix_sums(block.data)
    least = gram_ids(GRAM, sums)
    least &= ~_PLACE
    least |= np.arange(len(least), dtype=np.uint64)
    step = 1
    while step < REACH:
        least = np.minimum(least[step:], least[:-step])
        step *= 2
    size = np.diff(block.offsets)
    starts = np.maximum(size - LENGTH + 1, 0)
    inside = np.repeat(np.tile([True, False], len(size)), np.stack((starts, size - starts), axis=1).ravel())[: len(least)]
    goes_on = inside[1:] & inside[:-1] & (least[1:] == least[:-1])
    first = np.flatnonzero(inside & ~np.append(False, goes_on)[: len(inside)])
    last = np.flatnonzero(inside & ~np.append(goes_on, False)[: len(inside)])
    return (least[first] & _PLACE).astype(np.int64), first, last, sums


def anchor_ids(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Starts of each anchor's strings, the ids of its core and of all its strings together, and running sums."""
    at, first, last, sums = anchors(block)
    core = span_ids(block.data, at, at + CORE, sums) | np.uint64(1)
    whole = span_ids(block.data, first, last + LENGTH, sums) & ~np.uint64(1)
    return first, last, core, whole, sums


def _ask_anchors(bits: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            _, _, core, whole, _ = anchor_ids(pack_block(row))
            yield asked(row["pack"], *np.unique(np.concatenate((core, whole)), return_counts=True), bits)

    return ask


SUFFIXES = "pack bigint, n_whole bigint, whole binary, n_asked bigint, starts binary, which binary, n_ids bigint, ids binary, counts binary"
_SUFFIXES = pa.schema([
    (x.split()[0], pa.binary() if x.endswith("binary") else pa.int64()) for x in SUFFIXES.split(", ")])


def _order(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the anchors' counts settle, and the ordered suffixes of those they leave open.

    ``whole`` has the first and last start of runs of strings that all occur
    elsewhere. An open anchor whose strings all occur elsewhere together is
    settled too, but others may share some of them, so the first pack to have it
    counts its strings twice.
    """
    for row in rows_of(batches):
        block = pack_block(row)
        first, last, core, whole, sums = anchor_ids(block)
        ids, which = np.unique(np.concatenate((core, whole)), return_inverse=True)
        total, is_first = unpack(row["answers"])[which], unpack(row["answers"], "firsts")[which]
        n = len(first)
        settled = total[n:] > 1
        is_open = total[:n] > total[n:]
        _, one_of_each = np.unique(whole, return_index=True)
        once = np.zeros(n, dtype=bool)
        once[one_of_each] = True
        sort = np.flatnonzero(is_open & (~settled | (once & (is_first[n:] > 0))))
        sizes = last[sort] - first[sort] + 1
        starts = np.repeat(first[sort] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        order, rank = order_suffixes(block.data, starts, LENGTH)
        weight = np.repeat(np.where(settled[sort], 2, 1), sizes)[order]
        starts = starts[order]
        heads = np.flatnonzero(np.diff(rank, prepend=-1))
        string = span_ids(block.data, starts[heads], starts[heads] + LENGTH, sums)
        by_id = np.argsort(string)
        number = np.empty(len(by_id), dtype=np.int64)
        number[by_id] = np.arange(len(by_id))
        counts = np.add.reduceat(weight, heads)[by_id] if len(heads) else weight
        runs = np.stack((first[settled], last[settled]), axis=1).ravel()
        yield pa.RecordBatch.from_pylist([{
            "pack": row["pack"], "n_whole": len(runs), "whole": squeeze(runs), "n_asked": len(starts), "starts": squeeze(starts),
            "which": squeeze(number[rank]), "n_ids": len(by_id), "ids": squeeze(string[by_id]), "counts": squeeze(counts)}],
            schema=_SUFFIXES)


def _ask_suffixes(bits: int):
    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows_of(batches):
            yield asked(row["pack"], unsqueeze(row["ids"], row["n_ids"]), unsqueeze(row["counts"], row["n_ids"]), bits)

    return ask


KEPT = "doc_id bigint, n_bytes bigint, removed array<struct<first:bigint,end:bigint>>, kept binary"
_KEPT = pa.schema([
    ("doc_id", pa.int64()), ("n_bytes", pa.int64()),
    ("removed", pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())])


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in rows_of(batches):
        block = pack_block(row)
        runs = unsqueeze(row["whole"], row["n_whole"]).astype(np.int64).reshape(-1, 2)
        twice = unpack(row["answers"]) > 1
        starts = unsqueeze(row["starts"], row["n_asked"]).astype(np.int64)
        if len(starts):
            starts = starts[twice[unsqueeze(row["which"], row["n_asked"]).astype(np.int64)]]
        change = np.zeros(len(block.data) + 1, dtype=np.int64)
        np.add.at(change, np.concatenate((runs[:, 0], starts)), 1)
        np.add.at(change, np.concatenate((runs[:, 1], starts)) + LENGTH, -1)
        gone = np.cumsum(change[:-1]) > 0
        out = []
        for doc_id, lo, hi in zip(row["doc_ids"], block.offsets[:-1].tolist(), block.offsets[1:].tolist()):
            own = gone[lo:hi]
            edges = np.flatnonzero(np.diff(np.concatenate(([0], own.view(np.int8), [0])))).tolist() if own.any() else []
            out.append({
                "doc_id": doc_id, "n_bytes": hi - lo, "removed": [{"first": a, "end": b} for a, b in zip(edges[::2], edges[1::2])],
                "kept": (block.data[lo:hi][~own] if edges else block.data[lo:hi]).tobytes()})
        yield pa.RecordBatch.from_pylist(out, schema=_KEPT)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, the ``removed`` runs of bytes and the ``kept`` ones of every document.

    Texts are judged as they are, not as they are after removals; strings never
    cross from one text into another. A null or empty text has no bytes. What is kept may
    end within a character, so it is binary.
    """
    packs = packed_texts(docs)
    bits = range_bits(packs)
    found = answers(packs, _ask_anchors(bits))
    suffixes = stored(with_answers(packs, found).mapInArrow(_order, SUFFIXES), "suffixes")
    counted = answers(suffixes.select("pack", "n_ids", "ids", "counts"), _ask_suffixes(bits))
    small = with_answers(suffixes.select("pack", "n_whole", "whole", "n_asked", "starts", "which"), counted)
    return packs.join(small, "pack").mapInArrow(_remove, KEPT)


def repeated_passage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes removed from every document of the corpus, and a digest of the others."""
    found = remove_repeats(corpus_table(spark, tables_dir, "documents", "doc_id", "text"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["first"])
    return found.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"))

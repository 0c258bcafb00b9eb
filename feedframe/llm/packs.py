"""Corpus-wide counts of 64-bit ids, asked for and answered by the pack.

Counting every n-gram or passage of a corpus as a row of its own would move far
more than the texts. Here texts are kept in packs of a few megabytes, one row
each. A pack asks once for each id it holds; the asks of all packs that fall in one
range of ids meet in a task, which adds them up and answers every pack in the
order in which it asked. A frequent id is one entry for each pack.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedframe.llm.storage import stored
from feedframe.llm.words import TextBlock, text_blocks

PACK_BYTES = 4 << 20
#: Bytes of text whose ids meet in one task.
RANGE_BYTES = 16 << 20

PACKS = "pack bigint, apart boolean, n_bytes bigint, doc_ids array<bigint>, sizes array<bigint>, data binary"
_PACKS = pa.schema([
    ("pack", pa.int64()), ("apart", pa.bool_()), ("n_bytes", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("sizes", pa.list_(pa.int64())), ("data", pa.binary())])
ASKS = "pack bigint, part int, n int, ids binary, counts binary"
_ASKS = pa.schema([("pack", pa.int64()), ("part", pa.int32()), ("n", pa.int32()), ("ids", pa.binary()), ("counts", pa.binary())])
ANSWERS = "pack bigint, part int, n int, totals binary, firsts binary, n_ids bigint, sum_ids bigint"
_ANSWERS = pa.schema([
    ("pack", pa.int64()), ("part", pa.int32()), ("n", pa.int32()), ("totals", pa.binary()), ("firsts", pa.binary()),
    ("n_ids", pa.int64()), ("sum_ids", pa.int64())])


def squeeze(numbers: np.ndarray) -> bytes:
    """64-bit numbers as compressed bytes, all first bytes together, then all second ones."""
    planes = np.ascontiguousarray(numbers.astype(np.uint64).view(np.uint8).reshape(-1, 8).T)
    return pa.compress(planes.tobytes(), codec="zstd", asbytes=True)


def unsqueeze(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, decompressed_size=8 * n, codec="zstd", asbytes=True), dtype=np.uint8)
    return np.ascontiguousarray(planes.reshape(8, n).T).view(np.uint64).ravel()


def packed_texts(docs: DataFrame, apart: Column | None = None) -> DataFrame:
    """The texts of ``docs`` in packs; rows for which ``apart`` holds are in packs of their own.

    A null text is an empty one. A text beyond the size of a pack is a pack.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[bool, list[pa.Table]] = {False: [], True: []}

        def flush(flag: bool) -> Iterator[pa.RecordBatch]:
            rows = pa.concat_tables(waiting[flag]).combine_chunks()
            waiting[flag] = []
            numbers, doc_ids = rows["number"], rows["doc_id"]
            at = 0
            for block in text_blocks(rows["text"].chunk(0), PACK_BYTES):
                yield pa.RecordBatch.from_pylist([{
                    "pack": numbers[at].as_py(), "apart": flag, "n_bytes": len(block.data),
                    "doc_ids": doc_ids.slice(at, len(block)).to_pylist(), "sizes": np.diff(block.offsets).tolist(),
                    "data": pa.compress(block.data.tobytes(), codec="zstd", asbytes=True)}], schema=_PACKS)
                at += len(block)

        for batch in batches:
            table = pa.Table.from_batches([batch])
            for flag in (False, True):
                own = table.filter(pa.compute.equal(table["apart"], flag))
                if own.num_rows:
                    waiting[flag].append(own)
                if sum(t.nbytes for t in waiting[flag]) >= PACK_BYTES:
                    yield from flush(flag)
        for flag in (False, True):
            if waiting[flag]:
                yield from flush(flag)

    flag = F.lit(False) if apart is None else F.coalesce(apart, F.lit(False))
    rows = docs.select(F.monotonically_increasing_id().alias("number"), flag.alias("apart"), "doc_id", "text")
    return stored(rows.mapInArrow(pack, PACKS), "packs")


def pack_block(row: dict) -> TextBlock:
    """The texts of a row of packs."""
    data = pa.decompress(row["data"], decompressed_size=row["n_bytes"], codec="zstd", asbytes=True) if row["n_bytes"] else b""
    return TextBlock(np.frombuffer(data, dtype=np.uint8), np.concatenate(([0], np.cumsum(row["sizes"], dtype=np.int64))))


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """One row at a time, so that a task holds one pack of text."""
    for batch in batches:
        for i in range(batch.num_rows):
            yield batch.slice(i, 1).to_pylist()[0]


def range_bits(packs: DataFrame) -> int:
    """How many leading bits of an id say where its asks meet, for this much text."""
    size = packs.agg(F.sum("n_bytes")).first()[0] or 0
    return max(0, int(size // RANGE_BYTES)).bit_length()


def asked(pack: int, ids: np.ndarray, counts: np.ndarray, bits: int) -> pa.RecordBatch:
    """The asks of a pack for its sorted, distinct ids, of which it holds ``counts``."""
    part = (ids >> np.uint64(64 - bits)).astype(np.int64) if bits else np.zeros(len(ids), dtype=np.int64)
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(ids)] if len(ids) else []
    return pa.RecordBatch.from_pylist([
        {"pack": pack, "part": int(part[a]), "n": b - a, "counts": squeeze(counts[a:b]),
         "ids": squeeze(np.diff(ids[a:b], prepend=np.uint64(0)))} for a, b in zip(cuts, cuts[1:])], schema=_ASKS)


def _add_up(asks: pa.Table) -> pa.Table:
    """Totals of one range of ids for every pack that asked.

    ``firsts`` tells a pack for which ids it is the first to ask. ``n_ids`` and
    ``sum_ids`` describe the odd ids with a total; the first answer of a range has them.
    """
    rows = asks.sort_by("pack").to_pylist()
    ids = np.concatenate([np.cumsum(unsqueeze(r["ids"], r["n"]), dtype=np.uint64) for r in rows])
    counts = np.concatenate([unsqueeze(r["counts"], r["n"]) for r in rows])
    distinct, first, which = np.unique(ids, return_index=True, return_inverse=True)
    totals = np.zeros(len(distinct), dtype=np.uint64)
    np.add.at(totals, which, counts)
    is_first = np.zeros(len(ids), dtype=np.uint64)
    is_first[first] = 1
    odd = totals[(distinct & np.uint64(1) == 1) & (totals > 0)]
    out, at = [], 0
    for r in rows:
        own = slice(at, at + r["n"])
        out.append({
            "pack": r["pack"], "part": r["part"], "n": r["n"], "totals": squeeze(totals[which[own]]), "firsts": squeeze(is_first[own]),
            "n_ids": 0 if at else len(odd), "sum_ids": 0 if at else int(odd.sum())})
        at += r["n"]
    return pa.Table.from_pylist(out, schema=_ANSWERS)


def answers(packs: DataFrame, ask: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """What all packs together hold of the ids each asks for."""
    return stored(packs.mapInArrow(ask, ASKS).groupBy("part").applyInArrow(_add_up, ANSWERS), "answers")


def with_answers(packs: DataFrame, found: DataFrame, name: str = "answers") -> DataFrame:
    """Each pack with its answers, in the order in which it asked."""
    lists = found.groupBy("pack").agg(F.sort_array(F.collect_list(F.struct("part", "n", "totals", "firsts"))).alias(name))
    return packs.join(lists, "pack", "left")


def unpack(found: list[dict] | None, column: str = "totals") -> np.ndarray:
    """The answers to a pack's sorted ids as one array."""
    parts = [unsqueeze(r[column], r["n"]) for r in found or []]
    return np.concatenate(parts) if parts else np.zeros(0, dtype=np.uint64)

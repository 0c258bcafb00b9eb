"""Packing documents into training sequences of several permitted lengths.

Longest pieces come first. A piece goes into the open sequence that it fills
best; if none has room, a new one is opened at the length that costs least per
token it is likely to hold. In the end each sequence shrinks to the shortest
permitted length that holds its contents.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.llm.storage import corpus_table, stored
from feedframe.operators.once import with_columns_once

WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]*"
CAPACITIES = (512, 1024, 2048, 4096)
#: Pieces that are packed together; each lot leaves at most a few sequences partly filled.
LOT = 2048
#: Length at which attention costs as much as the rest of the model.
ATTENTION = 16384

PIECE = "struct<doc_id:bigint,first_token:bigint,n_tokens:int>"
PACK_TYPE = f"pack_id bigint, capacity int, n_tokens int, doc_ids array<bigint>, pieces array<{PIECE}>"
TEXTS_TYPE = PACK_TYPE + ", texts array<string>"
PACK_SCHEMA = pa.schema([
    ("pack_id", pa.int64()), ("capacity", pa.int32()), ("n_tokens", pa.int32()), ("doc_ids", pa.list_(pa.int64())),
    ("pieces", pa.list_(pa.struct([("doc_id", pa.int64()), ("first_token", pa.int64()), ("n_tokens", pa.int32())])))])


def _largest_upto(lengths: int, most: int) -> int:
    """The largest bit number up to ``most`` set in ``lengths``, or 0."""
    return max(0, (lengths & ((2 << most) - 1)).bit_length() - 1)


def _least_cost(length: int, waiting: int, capacities: Sequence[int]) -> int:
    """The capacity that costs least per token, if filled greedily from the waiting lengths."""
    best = None
    for capacity in capacities:
        if capacity < length:
            continue
        room = capacity - length
        while room and (fits := _largest_upto(waiting, room)):
            room -= fits
        cost = (capacity + capacity * capacity / ATTENTION) / (capacity - room)
        if best is None or cost < best[0]:
            best = cost, capacity
    return best[1]


def pack_lengths(lengths: Sequence[int], capacities: Sequence[int] = CAPACITIES) -> list[tuple[int, list[int]]]:
    """Bins as (capacity, numbers of the pieces in it) for lengths from 1 to the largest capacity.

    Which bins have how much room, and which lengths still wait, are the bits
    of two integers, so the best fit is found without a search.
    """
    order = sorted(range(len(lengths)), key=lambda i: (-lengths[i], i))
    count: dict[int, int] = {}
    for n in lengths:
        count[n] = count.get(n, 0) + 1
    waiting = sum(1 << n for n in count)
    open_bins: dict[int, list[int]] = {}
    rooms = 0
    bins: list[list[int]] = []
    for i in order:
        n = lengths[i]
        count[n] -= 1
        if not count[n]:
            waiting ^= 1 << n
        fitting = rooms >> n
        if fitting:
            room = n + (fitting & -fitting).bit_length() - 1
            at = open_bins[room].pop()
            if not open_bins[room]:
                rooms ^= 1 << room
        else:
            at, room = len(bins), _least_cost(n, waiting, capacities)
            bins.append([])
        bins[at].append(i)
        if room > n:
            open_bins.setdefault(room - n, []).append(at)
            rooms |= 1 << (room - n)
    return [(min(c for c in capacities if c >= sum(lengths[i] for i in held)), held) for held in bins]


def _packer(capacities: Sequence[int]):
    def pack(lot: pa.Table) -> pa.Table:
        rows = lot.sort_by([("row", "ascending"), ("first_token", "ascending")])
        number, docs = rows["lot"][0].as_py(), rows["doc_id"].to_pylist()
        first, lengths = rows["first_token"].to_pylist(), rows["n_tokens"].to_pylist()
        bins = pack_lengths(lengths, capacities)
        out = [
            {"pack_id": number << 32 | k, "capacity": capacity, "n_tokens": sum(lengths[i] for i in held),
             "doc_ids": [docs[i] for i in held],
             "pieces": [{"doc_id": docs[i], "first_token": first[i], "n_tokens": lengths[i]} for i in held]}
            for k, (capacity, held) in enumerate(bins)]
        packs = pa.Table.from_pylist(out, schema=PACK_SCHEMA)
        if "text" not in rows.column_names:
            return packs
        texts = rows["text"].to_pylist()
        return packs.append_column("texts", pa.array([[texts[i] for i in held] for _, held in bins], pa.list_(pa.string())))

    return pack


def _with_piece_texts(rows: DataFrame, most: int) -> DataFrame:
    """Replace ``text`` by ``texts``: the text cut before every ``most``-th word; white space stays with the word before it."""
    long = F.col("size") > most
    words = F.regexp_extract_all("text", F.lit(f"{WORD}{SPACE}"), F.lit(0))
    cut = F.transform(F.sequence(F.lit(0), F.size("words"), F.lit(most)), lambda at: F.concat(
        F.when(at == 0, F.regexp_extract("text", f"^{SPACE}", 0)).otherwise(""), F.array_join(F.slice("words", at + 1, most), "")))
    return with_columns_once(rows, {"words": F.when(long, words)}).select(
        "doc_id", "row", "size", F.when(long, cut).otherwise(F.array(F.coalesce("text", F.lit("")))).alias("texts"))


def pack_documents(docs: DataFrame, capacities: Sequence[int] = CAPACITIES, texts: bool = False) -> DataFrame:
    """Sequences as ``pack_id, capacity, n_tokens, doc_ids, pieces`` that hold every token of every document once.

    Tokens are the words between white space and one end mark per document, so
    a null or empty text is one token. A document longer than the largest
    capacity is cut into pieces. Documents are packed in lots of bounded size.

    With ``texts``, each sequence also has the text of each of its pieces. A document's pieces,
    put together in the order of ``first_token``, are its text, white space included.
    """
    capacities = sorted(capacities)
    most = capacities[-1]
    size = (F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)) + 1).cast("long")
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row"), size.alias("size"), *["text"] * texts)
    if texts:
        rows = _with_piece_texts(rows, most)
    sizes = stored(rows, "token_counts")
    pieces = sizes.withColumn("first_token", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(most).cast("long"))))
    pieces = pieces.withColumn("n_tokens", F.least(F.lit(most), F.col("size") - F.col("first_token")).cast("int"))
    n = sizes.agg(F.sum(F.ceil(F.col("size") / most))).first()[0] or 0
    lots = max(1, -(-int(n) // LOT))
    lot = F.pmod(F.xxhash64("row", "first_token"), F.lit(lots))
    text = [F.get("texts", (F.col("first_token") / most).cast("int")).alias("text")] * texts
    return pieces.select(lot.alias("lot"), "row", "doc_id", "first_token", "n_tokens", *text).groupBy("lot").applyInArrow(
        _packer(capacities), TEXTS_TYPE if texts else PACK_TYPE)


def packing_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequences that hold the whole corpus."""
    return pack_documents(corpus_table(spark, tables_dir, "documents", "doc_id", "text"))

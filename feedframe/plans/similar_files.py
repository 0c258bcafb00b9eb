"""The files that are most alike in wording."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedframe.operators.ranking import top_k_per_group
from feedframe.plans.words import word_file_tfidf
from feedframe.session import stored

#: About how many word weights and files a block has at most, and different words that are multiplied at once.
BLOCK_WEIGHTS = 2_000_000
BLOCK_FILES = 2_000
WORDS_AT_ONCE = 2_048

#: Words in more than this share of the files are multiplied as matrices, rarer ones only for pairs of files that share them.
COMMON_SHARE = 0.1
PAIRS_AT_ONCE = 500_000


def _of_common_words(files: int, of: np.ndarray, word: np.ndarray, weight: np.ndarray, first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """For each file of ``first`` and each of ``second``, the sum of the products of their weights; ``word`` is in order."""
    alike = np.zeros((len(first), len(second)))
    for start in range(0, int(word.max(initial=-1)) + 1, WORDS_AT_ONCE):
        lo, hi = np.searchsorted(word, (start, start + WORDS_AT_ONCE))
        part = np.zeros((files, WORDS_AT_ONCE))
        part[of[lo:hi], word[lo:hi] - start] = weight[lo:hi]
        alike += part[first] @ part[second].T
    return alike


def _entries(of: np.ndarray, word: np.ndarray, weight: np.ndarray, chosen: np.ndarray, rare: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of the rare words' weights in the ``chosen`` files: the file's place among these, the word and the weight."""
    place = np.full(int(of.max()) + 1, -1, dtype=np.int32)
    place[chosen] = np.arange(len(chosen))
    kept = rare[word] & (place[of] >= 0)
    return place[of[kept]], word[kept], weight[kept]


def _add_rare_words(alike: np.ndarray, rows: tuple[np.ndarray, ...], columns: tuple[np.ndarray, ...], words: int) -> None:
    """Add the products of two files' weights for each pair of files that share a word, some hundred thousand pairs at a time."""
    (row, row_word, row_weight), (column, column_word, column_weight) = rows, columns
    row_from, column_from = (np.append(0, np.cumsum(np.bincount(w, minlength=words))) for w in (row_word, column_word))
    pairs = np.cumsum(np.diff(row_from) * np.diff(column_from))
    cuts = np.searchsorted(pairs, np.arange(0, pairs[-1], PAIRS_AT_ONCE), "right")
    for start, end in zip(cuts, np.append(cuts[1:], words)):
        some = slice(row_from[start], row_from[end])
        begin = column_from[row_word[some]]
        n = column_from[row_word[some] + 1] - begin
        # Each row's weight meets the ``n`` columns that have its word, which follow each other from ``begin``.
        partner = np.arange(n.sum()) + np.repeat(begin - np.cumsum(n) + n, n)
        cell = np.repeat(row[some].astype(np.int64) * alike.shape[1], n) + column[partner]
        np.add.at(alike.reshape(-1), cell, np.repeat(row_weight[some], n) * column_weight[partner])


def _rank_tile(k: int):
    def rank(tile: pd.DataFrame) -> pd.DataFrame:
        """The ``k`` most similar files of the tile's one block for each file of its other block."""
        tile = tile.sort_values("file_name", ignore_index=True)
        sizes = tile["words"].map(len).to_numpy()
        of = np.repeat(np.arange(len(tile), dtype=np.int32), sizes)
        word = np.unique(np.concatenate(tile["words"].to_list()), return_inverse=True)[1].astype(np.int32)
        weight = np.concatenate(tile["weights"].to_list())
        order = np.argsort(word, kind="stable")
        of, word, weight = of[order], word[order], weight[order]
        first, second = (np.flatnonzero(tile["block"] == b) for b in (tile["low"].iloc[0], tile["high"].iloc[0]))
        common = np.bincount(word) > COMMON_SHARE * len(tile)
        often = common[word]
        number = np.cumsum(common, dtype=np.int32) - 1
        alike = _of_common_words(len(tile), of[often], number[word[often]], weight[often], first, second)
        rows, columns = (_entries(of, word, weight, chosen, ~common) for chosen in (first, second))
        _add_rare_words(alike, rows, columns, len(common))
        alike = np.minimum(np.round(alike, 9), 1.0)
        names = tile["file_name"].to_numpy()
        found = []
        ways = [(first, second, alike), (second, first, alike.T)]
        for rows, columns, scores in ways[: tile[["low", "high"]].iloc[0].nunique()]:
            scores = np.where(rows[:, None] == columns, 0.0, scores)
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            found.append(pd.DataFrame({
                "file_name": np.repeat(names[rows], best.shape[1]), "other_file": names[columns[best]].ravel(),
                "similarity": np.take_along_axis(scores, best, axis=1).ravel()}))
        found = pd.concat(found)
        return found[found["similarity"] > 0]

    return rank


def most_similar_files(weights: DataFrame, k: int = 10, block_weights: int = BLOCK_WEIGHTS) -> DataFrame:
    """For each file the ``k`` others with the largest cosine of their word weights (``file_name, word, tfidf``).

    Files are put into blocks of about ``block_weights`` word weights. Each two blocks meet in
    one task, which passes on only the ``k`` best of every file. It multiplies common words as
    matrices, so that a word that most files share never makes a row for each pair of files, and rare
    words only for the files that share them. All pairs are compared, so the work still grows with the
    square of the number of files; a file's own words must fit into a task.
    """
    some = weights.filter(F.col("tfidf") > 0)
    row = F.struct(F.xxhash64("word").alias("id"), "tfidf")
    files = some.groupBy("file_name").agg(
        F.collect_list(row).alias("row"), F.sqrt(F.sum(F.col("tfidf") * F.col("tfidf"))).alias("norm"), F.count(F.lit(1)).alias("n"))
    files = stored(files.select(
        "file_name", "n", F.col("row.id").alias("words"), F.transform("row.tfidf", lambda w: w / F.col("norm")).alias("weights")), "file_words")
    size = files.agg(F.count(F.lit(1)).alias("files"), F.coalesce(F.sum("n"), F.lit(0)).alias("weights")).first()
    blocks = max(1, -(-size["weights"] // block_weights), -(-size["files"] // BLOCK_FILES))
    every = F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))
    other = files.drop("n").withColumns({"block": F.pmod(F.xxhash64("file_name"), F.lit(blocks)), "other": F.explode(every)})
    tiles = other.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("other")
    found = tiles.groupBy("low", "high").applyInPandas(_rank_tile(k), "file_name string, other_file string, similarity double")
    ranked = top_k_per_group(found, ["file_name"], k, [F.col("similarity").desc(), F.col("other_file")])
    return ranked.select("file_name", "rank", "other_file", "similarity")


def similar_text_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_similar_files(word_file_tfidf(spark, tables_dir))

"""Quote reports, trading rules, similar files and language stretches against plain Python statements of their results."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from feedframe.operators.asof import join_latest
from feedframe.plans import backtest, candles, languages, quotes, similar_files, ticks, words
from feedframe.sources.tables import MIXED_TEXTS, read_table


@pytest.fixture(scope="module")
def quote_rows(spark, odd):
    return quotes.quotes_once(ticks.tick_lines(spark, odd, "line_id", "value")).collect()


def best_quotes(rows):
    """The best standing quotes after each moment, one exchange at a time."""
    moments = defaultdict(dict)
    for r in rows:
        if r.ask > 0 and r.bid is not None and r.bid <= r.ask:
            place = moments[r.pair, r.quote_ms]
            place[r.exchange] = min(place.get(r.exchange, (math.inf, 0)), (r.ask, -r.bid))
    found, standing, last = [], defaultdict(dict), {}
    for (pair, ms), new in sorted(moments.items()):
        standing[pair] |= new
        ask, sold_at = min((a, x) for x, (a, _) in standing[pair].items())
        bid, bought_at = min((b, x) for x, (_, b) in standing[pair].items())
        now = (ask, sold_at, -bid, bought_at)
        if last.get(pair) != now:
            found.append((pair, ms, *now))
            last[pair] = now
    nexts = {a[:2]: b[1] for a, b in zip(found, found[1:]) if a[0] == b[0]}
    return {(r[0], r[1], nexts.get(r[:2]), *r[2:]) for r in found}


@pytest.mark.parametrize("rows_at_once", [40, 20_000])
def test_best_quotes_over_time(spark, odd, quote_rows, rows_at_once):
    lines = ticks.clean_quotes(ticks.tick_lines(spark, odd, "value")).filter("reason is null")
    found = quotes.best_quotes_over_time(lines, rows_at_once).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == best_quotes(quote_rows)


def test_join_latest(spark):
    left = spark.createDataFrame([("a", 5), ("a", 10), ("a", 39), ("a", 4), ("b", 99), ("c", 7), ("a", 10)], "k string, t long")
    right = spark.createDataFrame([("a", 5, "x"), ("a", 10, "y"), ("a", 12, "z"), ("b", 1, None), (None, 1, "n")], "k string, since long, v string")
    found = join_latest(left, right, "k", "t", "since", "r", block=10).select("k", "t", "r.since", "r.v").collect()
    assert Counter(map(tuple, found)) == Counter([
        ("a", 5, 5, "x"), ("a", 10, 10, "y"), ("a", 10, 10, "y"), ("a", 39, 12, "z"), ("a", 4, None, None), ("b", 99, 1, None), ("c", 7, None, None)])


def test_quotes_against_candles(spark, odd, quote_rows):
    book = candles.complete_book(spark, odd).withColumn("opened", F.unix_micros("candle_time")).collect()
    closing = defaultdict(list)
    for r in book:
        if r.granularity in candles.STEP_SECONDS:
            step = candles.STEP_SECONDS[r.granularity]
            closing[r.instrument].append((r.opened + step * 1_000_000, -step, [-ord(x) for x in r.type], r.granularity, r.type, r.c))
    expected = {}
    for q in quote_rows:
        if q.ask > 0:
            *_, granularity, side, close = max(
                (c for c in closing[q.pair.replace("/", "_")] if c[0] <= q.quote_ms * 1000), default=(None, None, None))
            expected[q.line_id] = (granularity, side, close, close and q.ask / close - 1)
    found = quotes.quote_candle_check(spark, odd).collect()
    assert len(found) == len(expected)
    assert {r.line_id: (r.granularity, r.type, r.c, r.deviation) for r in found} == expected


def test_quote_candles_read_back(spark, odd, quote_rows, scratch):
    minutes = defaultdict(list)
    for q in quote_rows:
        if q.ask > 0 and (q.bid or 0) > 0:
            minutes[q.pair.replace("/", "_"), q.quote_ms // 60000].append((q.quote_ms, q.line_id, q.ask, q.bid))
    newest = max(m for _, m in minutes)
    expected = set()
    for (instrument, minute), rows in minutes.items():
        rows.sort()
        for side, at in (("ask", 2), ("bid", 3)):
            p = [r[at] for r in rows]
            expected.add((instrument, side, minute, len(rows), minute < newest, p[0], max(p), min(p), p[-1]))
    minute = (F.unix_seconds(candles.iso_instant(F.col("time"))) / 60).cast("long")
    found = quotes.quote_candle_files(spark, odd).select("instrument", "side", minute, "volume", "complete", "o", "h", "l", "c").collect()
    assert len(found) == len(expected) and {tuple(r) for r in found} == expected
    quotes.write_quote_candles(quotes.quotes_once(ticks.tick_lines(spark, odd, "line_id", "value")), f"{scratch}/candles")
    assert candles.validate(spark.read.text(f"{scratch}/candles")).filter("error is not null").count() == 0


def trades(rows, entry, exit):
    bought = None
    for i, r in enumerate(rows):
        if bought is None:
            if i >= entry and r.c > max(x.h for x in rows[i - entry : i]):
                bought = i
        elif r.c < min(x.l for x in rows[i - exit : i]):
            b = rows[bought]
            yield b.candle_time, b.c, r.candle_time, r.c, i - bought, r.c / b.c - 1 if b.c else None
            bought = None
    if bought is not None:
        yield rows[bought].candle_time, rows[bought].c, None, None, None, None


@pytest.mark.parametrize("entry, exit", [(20, 10), (3, 2), (1, 1)])
def test_breakout_trades(spark, entry, exit):
    # Made-up prices; a low above the high makes candles that signal both a purchase and a sale.
    price = lambda seed, step: (F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(19)) + F.floor(F.col("id") / step) % 5).cast("double")
    rows = spark.range(1200).select(
        F.concat(F.lit("S"), (F.col("id") % 3).cast("string")).alias("instrument"), F.lit("M1").alias("granularity"), F.lit("bid").alias("type"),
        F.timestamp_seconds(F.col("id") * 60).alias("candle_time"), price(1, 40).alias("c"), price(2, 70).alias("h"), price(3, 90).alias("l")).cache()
    series = defaultdict(list)
    for r in rows.orderBy("candle_time").collect():
        series[r.instrument].append(r)
    expected = {(name, *t) for name, s in series.items() for t in trades(s, entry, exit)}
    found = backtest.breakout_trades(rows, entry, exit).drop("granularity", "type").collect()
    assert expected and len(found) == len(expected) and {tuple(r) for r in found} == expected


@pytest.mark.parametrize("block_weights", [500, similar_files.BLOCK_WEIGHTS])
def test_similar_files(spark, odd, block_weights):
    weights = words.word_file_tfidf(spark, odd)
    files = defaultdict(dict)
    for r in weights.collect():
        files[r.file_name][r.word] = r.tfidf
    norm = {f: math.sqrt(sum(x * x for x in w.values())) for f, w in files.items()}
    expected = []
    for f, w in files.items():
        others = [(-round(sum(x * files[o].get(word, 0) for word, x in w.items()) / norm[f] / norm[o], 9), o)
                  for o in files if o != f and norm[f] and norm[o]]
        expected += [(f, i + 1, o, -s) for i, (s, o) in enumerate(sorted(x for x in others if x[0] < 0)[:10])]
    found = similar_files.most_similar_files(weights, block_weights=block_weights).collect()
    assert expected and len(found) == len(expected)
    for got, want in zip(sorted(map(tuple, found)), sorted(expected)):
        assert got[:3] == want[:3] and got[3] == pytest.approx(want[3], abs=2e-9)


@pytest.mark.parametrize(("share", "pairs"), [(0.1, 500_000), (0.1, 50), (0.0, 50), (1.0, 50)])
def test_only_common_words_are_multiplied_for_all_files(monkeypatch, share, pairs):
    rng = np.random.default_rng(5)
    texts = [np.unique(np.append(rng.integers(10, 990, 12), rng.choice(10, 6))) for _ in range(60)]  # ten words are common
    texts[7] = texts[8] = np.array([999])  # like each other only
    texts[9] = np.array([1000])  # like no other
    sizes = [rng.uniform(0.1, 1, len(t)) for t in texts]
    tile = pd.DataFrame({"file_name": [f"f{i:02}" for i in range(60)], "words": texts, "weights": [w / np.linalg.norm(w) for w in sizes]})
    whole = np.zeros((60, 1001))
    for row, words_of, weights in zip(whole, tile["words"], tile["weights"]):
        row[words_of] = weights
    alike = np.minimum(np.round(whole @ whole.T, 9), 1.0)
    expected = {(f"f{i:02}", f"f{j:02}"): alike[i, j] for i in range(60) for j in sorted(
        (j for j in range(60) if j != i and alike[i, j] > 0), key=lambda j: (-alike[i, j], j))[:10]}
    multiplied = []

    def matrices(files, of, word, *others):
        multiplied.append(len(np.unique(word)))
        return of_common_words(files, of, word, *others)

    of_common_words = similar_files._of_common_words
    monkeypatch.setattr(similar_files, "_of_common_words", matrices)
    monkeypatch.setattr(similar_files, "COMMON_SHARE", share)
    monkeypatch.setattr(similar_files, "PAIRS_AT_ONCE", pairs)
    found = similar_files._rank_tile(10)(tile.assign(block=0, low=0, high=0))
    assert {(r.file_name, r.other_file): r.similarity for r in found.itertuples()} == pytest.approx(expected, abs=2e-9)
    assert multiplied == [{0.0: len(np.unique(np.concatenate(texts))), 0.1: 10, 1.0: 0}[share]]
    # The same files as two blocks: each finds the best of the other block.
    found = similar_files._rank_tile(60)(tile.assign(block=np.arange(60) % 2, low=0, high=1))
    assert {(r.file_name, r.other_file): r.similarity for r in found.itertuples()} == pytest.approx(
        {(f"f{i:02}", f"f{j:02}"): alike[i, j] for i in range(60) for j in range(60) if (i + j) % 2 and alike[i, j] > 0}, abs=2e-9)


def test_language_spans(spark, odd):
    spans, labels = languages.document_language_spans(spark, odd).collect(), defaultdict(dict)
    for r in spans:
        labels[r.text_id] |= {i: r.lang for i in range(r.first_word, r.last_word + 1)}
    assert sum(r.last_word - r.first_word + 1 for r in spans) == sum(len(x) for x in labels.values())
    having, letters = defaultdict(set), defaultdict(set)
    for r in words.tokenize_words(words.text_lines(spark, odd), "value", keep=("file_name",)).distinct().collect():
        lang = r.file_name.split("/")[-2]
        having[r.word].add(lang)
        letters[lang] |= set(r.word)
    checked = 0
    texts = words.tokenize_words(read_table(spark, odd, MIXED_TEXTS), "value", keep=("text_id",)).orderBy("text_id", "position").collect()
    by_text = defaultdict(list)
    for r in texts:
        by_text[r.text_id].append(r.word)
    assert by_text.keys() == labels.keys()
    for text, found in by_text.items():
        assert sorted(labels[text]) == list(range(1, len(found) + 1))
        known = [next(iter(having[w])) if len(having.get(w, ())) == 1 else None for w in found]
        for i, w in enumerate(found):
            before = next((x for x in reversed(known[:i]) if x), None)
            after = next((x for x in known[i + 1 :] if x), None)
            want = known[i] or (before if before and before == after and set(w) <= letters[before] else None)
            if want:
                assert labels[text][i + 1] == want
                checked += 1
    assert checked > 1000
    runs = sorted(map(tuple, spans))
    assert all(a[0] != b[0] or a[3] != b[3] for a, b in zip(runs, runs[1:]))

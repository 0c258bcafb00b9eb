"""Reports on candle lines and on the candle book against plain Python statements of their results."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

import candle_reference as ref
from feedframe.plans import candles as C

SIDES = ("ask", "bid", "mid")


@pytest.fixture(scope="module")
def lines(spark, odd):
    return C.candle_docs(spark, odd).collect()


@pytest.fixture(scope="module")
def valid(lines):
    return {r.doc_id: json.loads(r.value) for r in lines if ref.error_of(r.value) is None}


@pytest.fixture
def contradictory(spark, scratch):
    """A folder of made-up documents whose candles contradict themselves and each other, and the documents."""
    def candle(i):
        prices = {k: str(i * step % 3) for k, step in zip("ohlc", (1, 2, 4, 5))}
        return {"time": f"2026-03-02T00:0{i % 4}:00Z", "complete": i % 5 > 0, "volume": i % 7, SIDES[i % 3]: prices}

    found = {n: {"instrument": "X", "candles": [candle(n + i) for i in range(n % 4)]} for n in range(40)}
    table = [(n, 1, n + 1, json.dumps(d)) for n, d in found.items()]
    spark.createDataFrame(table, "doc_id bigint, file_id bigint, line_no int, value string").write.parquet(f"{scratch}/candle_docs.parquet")
    return scratch, found


@pytest.fixture(scope="module")
def book(spark, odd):
    return sorted(C.candle_book(spark, odd).collect(), key=lambda r: r.candle_time)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def totals(counter):
    return Counter({(*key, n): 1 for key, n in counter.items()})


def in_groups(book, key):
    groups = defaultdict(list)
    for r in book:
        groups[key(r)].append(r)
    return groups


def test_error_summary(spark, odd, lines):
    errors = Counter((r.file_id, ref.error_of(r.value)) for r in lines)
    assert rows(C.candle_error_summary(spark, odd)) == totals({k: n for k, n in errors.items() if k[1]})


def test_parsed_documents(spark, odd, valid):
    assert rows(C.candle_docs_parse(spark, odd)) == Counter(
        (i, d.get("instrument", ""), d.get("granularity", "S5"), len(d.get("candles", []))) for i, d in valid.items())


def test_every_present_side(spark, odd, valid):
    expected = Counter()
    for i, d in valid.items():
        for n, c in enumerate(d.get("candles", [])):
            for side in SIDES:
                texts = ref._side_texts(c.get(side)) or {}
                if any(texts.values()) and all(ref._numeric(t) for t in texts.values()):
                    expected[i, n, d.get("instrument", ""), d.get("granularity", "S5"), c.get("time", ""), side, *map(float, texts.values())] += 1
    assert expected and rows(C.candle_sides_long(spark, odd)) == expected


def test_inconsistent_prices(spark, contradictory):
    folder, documents = contradictory
    expected = Counter()
    for i, d in documents.items():
        for n, c in enumerate(d.get("candles", [])):
            side, texts = ref.chosen_side(c)
            if side:
                o, h, l, close = (float(t) for t in texts.values())
                expected[i, n, side, o, h, l, close] += l > min(o, close) or h < max(o, close) or l > h
    assert +expected and rows(C.candle_ohlc_violations(spark, folder)) == +expected


def test_conflicting_copies(spark, contradictory):
    folder, documents = contradictory
    versions = defaultdict(Counter)
    for d in documents.values():
        for instrument, time, granularity, side, volume, complete, *prices in ref.flat_rows(json.dumps(d)):
            if side and complete and time:
                at = dt.datetime.fromisoformat(time[:19])
                versions[instrument, granularity, at, side][volume, *prices] += 1
    expected = Counter((*k, v.total(), len(v)) for k, v in versions.items() if len(v) > 1)
    assert expected and rows(C.candle_duplicate_conflicts(spark, folder)) == expected


def test_daily_summary(spark, odd, book):
    days = in_groups(book, lambda r: (r.instrument, r.granularity, r.type, r.candle_time.date()))
    assert rows(C.candle_daily_summary(spark, odd)) == Counter(
        (*k, len(g), sum(not r.complete for r in g), g[0].o, max(r.h for r in g), min(r.l for r in g), g[-1].c, sum(r.volume for r in g))
        for k, g in days.items())


def test_minutes_from_shorter_candles(spark, odd, book):
    steps = {"S5": 12, "S10": 6, "S15": 4, "S30": 2}
    minutes = in_groups(
        (r for r in book if r.complete and r.granularity in steps),
        lambda r: (r.instrument, r.granularity, r.type, r.candle_time.replace(second=0, microsecond=0)))
    assert minutes and rows(C.candle_resample_minute(spark, odd)) == Counter(
        (*k, g[0].o, max(r.h for r in g), min(r.l for r in g), g[-1].c, sum(r.volume for r in g), len(g), len(g) == steps[k[1]])
        for k, g in minutes.items())


def test_latest_complete_candles(spark, odd, book):
    series = in_groups((r for r in book if r.complete), lambda r: (r.instrument, r.granularity, r.type))
    assert rows(C.candle_latest_complete(spark, odd)) == Counter(
        (*k, g[-1].candle_time, g[-1].volume, g[-1].o, g[-1].h, g[-1].l, g[-1].c) for k, g in series.items())


def test_volumes_count_each_candle_once(spark, odd, book):
    volumes = {k: max(r.volume for r in g) for k, g in in_groups(
        (r for r in book if r.complete), lambda r: (r.instrument, r.granularity, r.candle_time)).items()}
    hours, sums = defaultdict(list), Counter()
    for (instrument, granularity, at), volume in volumes.items():
        hours[instrument, granularity, at.replace(minute=0, second=0, microsecond=0)].append(volume)
        sums[granularity, instrument] += volume
    assert rows(C.candle_volume_by_hour(spark, odd)) == Counter((*k, len(v), sum(v)) for k, v in hours.items())
    expected = Counter()
    for granularity in {g for g, _ in sums}:
        best = sorted((-n, i) for (g, i), n in sums.items() if g == granularity)[:10]
        expected.update((granularity, rank, i, -n) for rank, (n, i) in enumerate(best, 1))
    assert rows(C.instrument_top_volume(spark, odd)) == expected

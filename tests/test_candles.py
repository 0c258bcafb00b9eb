"""Candle validation, flattening and the candle book against plain-Python statements."""

import datetime
import json
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql import functions as F

import candle_reference as ref
from feedframe.plans import candles as C


def docs_frame(spark, lines):
    rows = [(i, 1, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "doc_id bigint, file_id bigint, line_no int, value string")


A = {"o": "1.10", "h": "1.30", "l": "1.00", "c": "1.20"}
B = {"o": "2", "h": "4", "l": "1", "c": "3"}


def doc(*candles):
    return json.dumps({"instrument": "X", "candles": list(candles)})


CASES = [
    (doc({"ask": A, "bid": B, "mid": B}), "X,,S5,ask,0,false,1.1,1.3,1.0,1.2"),
    (doc({"ask": None, "bid": B, "mid": A}), "X,,S5,bid,0,false,2.0,4.0,1.0,3.0"),
    (doc({"ask": {}, "bid": {"o": "", "h": "", "l": "", "c": ""}, "mid": A}), "X,,S5,mid,0,false,1.1,1.3,1.0,1.2"),
    (doc({}), "X,,S5,,0,false,0.0,0.0,0.0,0.0"),
    (doc({"ask": A, "bid": {"o": "junk"}}), "X,,S5,ask,0,false,1.1,1.3,1.0,1.2"),
    (doc({"bid": {"o": "10000000", "h": "10000000", "l": "0.0001", "c": "0.001"}}),
     "X,,S5,bid,0,false,1.0E7,1.0E7,1.0E-4,0.001"),
]

ERROR_CASES = [
    (doc({"ask": {"o": "1"}, "bid": B}), "bad_price"),
    (doc({"extra": 1}), "unknown_field"),
    (doc({"time": None}), "null_field"),
    (doc(None), "null_field"),
    ("{bad", "malformed"),
    ("", "malformed"),
    ("null", "malformed"),
    ("[" + doc({}) + "]", "malformed"),
    ("{'instrument': 'X'}", "malformed"),
    ('{"granularity":"Z"}', "bad_granularity"),
    ('{"granularity":"s5"}', "bad_granularity"),
    ('{"instrument":"X","candles":[{"volume":1.9}]}', "malformed"),
    ('{"instrument":"X","candles":[{"volume":"abc"}]}', "malformed"),
    ('{"instrument":"X","candles":[{"complete":"yes"}]}', "malformed"),
    ('{"instrument":"X","candles":[{"bid":"1.0"}]}', "malformed"),
    ('{"instrument":"X","candles":[{"bid":{"o":null,"h":"1","l":"1","c":"1"}}]}', "null_field"),
    ('{"instrument":"X","candles":[{"bid":{"o":"1","h":"1","l":"1","c":"1","x":"1"}}]}', "unknown_field"),
    ('{"instrument":null}', "null_field"),
    ('{"candles":null}', "null_field"),
    ('{"extra":1,"candles":[{"volume":"x"}]}', "malformed"),
    ('{"extra":1,"granularity":"Z"}', "unknown_field"),
]

GOOD = {"time": "2026-03-02T00:00:00Z", "volume": 1, "complete": True, "ask": B, "bid": B}
# The second candle of each document is in order; the first one, or what follows the document, is not.
PAIR_CASES = [
    (doc({**GOOD, "time": None}, GOOD), "null_field"),
    (doc({**GOOD, "volume": None}, GOOD), "null_field"),
    (doc({**GOOD, "complete": None}, GOOD), "null_field"),
    (doc(None, GOOD), "null_field"),
    (doc({**GOOD, "ask": {**B, "o": None}}, GOOD), "null_field"),
    (doc({**GOOD, "bid": {**B, "o": None}}, GOOD), "null_field"),
    (doc({**GOOD, "volume": 3000000000}, GOOD), "malformed"),
    (doc({**GOOD, "volume": "3000000000"}, GOOD), "malformed"),
    (doc(GOOD, GOOD) + " x", "malformed"),
    (doc(GOOD, GOOD) + "}", "malformed"),
    (doc(GOOD, GOOD) + doc(GOOD), "malformed"),
    (doc(GOOD, GOOD) + ',"x":1', "malformed"),
    (doc({**GOOD, "ask": {**B, "o": ""}}, GOOD), "bad_price"),
    (doc({**GOOD, "ask": None}, {**GOOD, "volume": 2147483647}), None),
    (doc(GOOD, GOOD) + " ", None),
]


def test_error_kind_beside_a_good_candle(spark):
    got = [r.error for r in C.validate(docs_frame(spark, [line for line, _ in PAIR_CASES])).orderBy("doc_id").collect()]
    assert got == [error for _, error in PAIR_CASES]


def test_number_prices_keep_their_text(spark):
    line = '{"instrument":"\\"o\\": 1.50","candles":[{"bid":{"o": 6.87080,"h":7e0 ,"l":-0.50,"c":"1.0"}}]}'
    row = C.explode_candles(docs_frame(spark, [line])).first()
    assert tuple(row.bid) == ("6.87080", "7e0", "-0.50", "1.0") and row.instrument == '"o": 1.50'
    assert C.validate(docs_frame(spark, [line.replace("6.87080", "06.8")])).first().error == "malformed"


def test_flat_csv_lines_of_fixture_documents(spark):
    lines = [c[0] for c in CASES] + [doc(), "{}"]
    out = [r.value for r in C.csv_line(C.flatten(docs_frame(spark, lines))).collect()]
    assert Counter(out) == Counter(c[1] for c in CASES)


def test_error_kind_of_fixture_lines(spark):
    lines = [line for line, _ in ERROR_CASES]
    got = [r.error for r in C.validate(docs_frame(spark, lines)).orderBy("doc_id").collect()]
    assert got == [error for _, error in ERROR_CASES]
    assert [ref.error_of(line) for line in lines] == got


def test_valid_fixture_lines_have_no_error(spark):
    lines = [c[0] for c in CASES] + ["{}", doc(), '{"instrument":"X","candles":[{"volume":"48","bid":{"o":1.5,"h":2,"l":1,"c":1.5}}]}']
    errors = [r.error for r in C.validate(docs_frame(spark, lines)).collect()]
    assert errors == [None] * len(lines)


def test_price_numbers_and_digit_volumes_are_read(spark):
    line = '{"instrument":"X","candles":[{"volume":"48","bid":{"o":1.5,"h":2,"l":1,"c":1.25}}]}'
    row = C.flatten(docs_frame(spark, [line])).first()
    assert (row.volume, row.type, row.o, row.h, row.l, row.c) == (48, "bid", 1.5, 2.0, 1.0, 1.25)
    exploded = C.explode_candles(docs_frame(spark, [line])).first()
    assert exploded.bid.o == "1.5" and exploded.ask is None


def test_strict_mode_fails_on_an_invalid_line(spark):
    with pytest.raises(Exception):
        C.flatten(docs_frame(spark, [doc({}), "{bad"]), strict=True).collect()


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_validation_and_flattening_match_the_plain_statement(spark, request, folder):
    tables = request.getfixturevalue(folder)
    values = dict(spark.read.parquet(f"{tables}/candle_docs.parquet").select("doc_id", "value").collect())
    expected = {k: ref.error_of(v) for k, v in values.items()}
    got = dict(C.validate_candles(spark, tables).collect())
    assert got == expected
    flat = Counter(tuple(r) for r in C.flatten(C.candle_docs(spark, tables, "doc_id", "value")).collect())
    want = Counter(r for k, v in values.items() if expected[k] is None for r in ref.flat_rows(v))
    assert flat == want


def plain_book(spark, tables):
    """The candle book computed row by row in pandas."""
    docs = spark.read.parquet(f"{tables}/candle_docs.parquet").toPandas()
    files = spark.read.parquet(f"{tables}/landed_files.parquet").select("file_id", "modified_at").toPandas()
    arrival = dict(zip(files.file_id, files.modified_at))
    best = {}
    for r in docs.itertuples():
        if ref.error_of(r.value) is not None:
            continue
        for i, row in enumerate(ref.flat_rows(r.value)):
            inst, time, gran, typ, vol, comp, o, h, l, c = row
            if typ == "":
                continue
            t = pd.to_datetime(time, utc=True, errors="coerce", format="ISO8601")
            if pd.isna(t) or not time.endswith("Z"):
                continue
            key = (inst, gran, t.tz_localize(None), typ)
            order = (comp, arrival[r.file_id], r.file_id, r.line_no, i)
            if key not in best or order > best[key][0]:
                best[key] = (order, (vol, comp, o, h, l, c, r.doc_id))
    return {k: v[1] for k, v in best.items()}


def test_candle_book_matches_plain_merge(spark, sf001):
    want = plain_book(spark, sf001)
    got = {
        (r.instrument, r.granularity, pd.Timestamp(r.candle_time), r.type): (r.volume, r.complete, r.o, r.h, r.l, r.c, r.doc_id)
        for r in C.candle_table_upsert(spark, sf001).collect()
    }
    assert got == want


def test_merging_the_same_files_again_changes_nothing(spark, sf001, scratch):
    book = C.CandleBook(spark, f"{scratch}/book")
    docs, files = C.candle_docs(spark, sf001), C.landed_files(spark, sf001)
    book.merge(docs, files)
    first = Counter(tuple(r) for r in book.read().collect())
    assert book.merge(docs, files) == 2
    assert Counter(tuple(r) for r in book.read().collect()) == first


def test_ewma_follows_the_recurrence(spark, sf001):
    rows = C.complete_book(spark, sf001).select(*C.SERIES, "candle_time", "c").toPandas()
    got = C.candle_close_ewma(spark, sf001).toPandas()
    merged = rows.merge(got, on=[*C.SERIES, "candle_time"])
    assert len(merged) == len(rows) == len(got)
    for _, series in merged.sort_values("candle_time").groupby(C.SERIES):
        prev = None
        for c, e in zip(series.c, series.ewma):
            want = c if prev is None else 0.1 * c + 0.9 * prev
            assert abs(e - want) <= 1e-9 * max(1.0, abs(want))
            prev = want


def test_moving_average_and_returns(spark, sf001):
    rows = C.complete_book(spark, sf001).select(*C.SERIES, "candle_time", "c").toPandas()
    rows = rows.sort_values([*C.SERIES, "candle_time"])
    g = rows.groupby(C.SERIES)["c"]
    rows["sma"] = g.transform(lambda s: s.rolling(20, min_periods=1).mean())
    rows["n"] = g.transform(lambda s: s.rolling(20, min_periods=1).count())
    sma = C.candle_moving_average(spark, sf001).toPandas().merge(rows, on=[*C.SERIES, "candle_time"])
    assert len(sma) == len(rows)
    assert ((sma.sma_x - sma.sma_y).abs() <= 1e-9 * sma.sma_y.abs().clip(lower=1)).all()
    assert (sma.n_x == sma.n_y).all()
    rets = C.candle_close_returns(spark, sf001).toPandas()
    assert len(rets) == len(rows)


def test_quantiles_lie_within_the_rank_error(spark, sf001):
    flat = C.flatten(C.candle_docs(spark, sf001, "doc_id", "value")).toPandas()
    got = C.candle_volume_quantiles_approx(spark, sf001).toPandas()
    for r in got.itertuples():
        vols = sorted(flat[(flat.instrument == r.instrument) & (flat.granularity == r.granularity)].volume)
        n = len(vols)
        assert n == r.n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vols) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= 0.01 * n + 1


def test_time_gaps_count_missing_steps(spark):
    times = ["2026-03-02T00:00:00Z", "2026-03-02T00:00:05Z", "2026-03-02T00:00:25Z"]
    line = json.dumps({"instrument": "X", "granularity": "S5",
                       "candles": [{"time": t, "complete": True, "bid": B} for t in times]})
    docs = docs_frame(spark, [line])
    files = spark.createDataFrame(
        [(1, "f", datetime.datetime(2026, 3, 2))], "file_id bigint, file_name string, modified_at timestamp"
    )
    book = C.candle_book_of(docs, files)
    gaps = C.series_gaps(book).collect()
    assert [(g.gap_start.isoformat(), g.missing) for g in gaps] == [("2026-03-02T00:00:10", 3)]


def test_ewma_carries_over_pieces(spark):
    start = datetime.datetime(2026, 3, 2, 12, tzinfo=datetime.timezone.utc)
    closes = [float(i * i % 17) for i in range(60)]
    rows = [("X", "H1", "bid", start + datetime.timedelta(hours=i), c) for i, c in enumerate(closes)]
    frame = spark.createDataFrame(rows, "instrument string, granularity string, type string, candle_time timestamp, c double")
    got = [r.ewma for r in C.ewma_by_series(frame, 0.1, steps=7).orderBy("candle_time").collect()]
    want = pd.Series(closes).ewm(alpha=0.1, adjust=False).mean()
    assert got == pytest.approx(want.tolist(), rel=1e-12)


def test_days_and_hours_are_utc_in_any_session(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        frame = spark.sql("SELECT timestamp_seconds(1772413200) AS t")  # 2026-03-02 01:00 UTC
        row = frame.select(C.utc_day("t").cast("string"), F.unix_seconds(C.utc_floor("t", 3600))).first()
        assert tuple(row) == ("2026-03-02", 1772413200)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_merging_a_file_twice_leaves_one_rejected_line(spark, scratch):
    lines = [doc({**GOOD, "volume": 5}), "{bad"]
    files = spark.createDataFrame([(1, datetime.datetime(2026, 3, 2))], "file_id bigint, modified_at timestamp")
    book = C.CandleBook(spark, f"{scratch}/book")
    for _ in range(2):
        book.merge(docs_frame(spark, lines), files, quarantine=f"{scratch}/bad")
    assert [(r.value, r.error) for r in spark.read.parquet(f"{scratch}/bad").collect()] == [("{bad", "malformed")]
    assert [r.volume for r in book.read().collect()] == [5]


def test_a_merge_touches_only_its_days(spark, scratch):
    def candles(day, close):
        return docs_frame(spark, [doc({**GOOD, "time": f"2026-03-0{day}T00:00:00Z", "ask": {**B, "c": close}})])

    def arrived(hour):
        return spark.createDataFrame([(1, datetime.datetime(2026, 3, 5, hour))], "file_id bigint, modified_at timestamp")

    book = C.CandleBook(spark, f"{scratch}/book")
    book.merge(candles(2, "3"), arrived(1))
    book.merge(candles(3, "3"), arrived(2))
    before = book.days()
    book.merge(candles(3, "4"), arrived(3))
    after = book.days()
    assert before["2026-03-02"] == after["2026-03-02"] and before["2026-03-03"] != after["2026-03-03"]
    assert sorted((r.candle_time.day, r.c) for r in book.read().collect()) == [(2, 3.0), (3, 4.0)]
    book.merge(docs_frame(spark, ["{bad"]), arrived(4))
    assert book.days() == after


def test_return_correlation_of_shared_periods(spark):
    from feedframe.plans.candles import return_correlations

    series = {"A": [0.1, 0.2, 0.3, 0.4], "B": [0.2, 0.4, 0.6, 0.8], "C": [0.3, 0.2, 0.1, None], "D": [0.5] * 4, "E": [0.1, 0.2]}
    rows = [(name, "M1", "bid", i, i + 1, ret) for name, rets in series.items() for i, ret in enumerate(rets)]
    rows.append(("E", "M1", "bid", 1, 3, 0.7))  # ends with the others' third period but starts earlier
    returns = spark.createDataFrame(
        rows, "instrument string, granularity string, type string, previous_time int, candle_time int, ret double")
    got = {(r.instrument_a, r.instrument_b): (r.n, r["corr"] and round(r["corr"], 9)) for r in return_correlations(returns).collect()}
    assert got == {("A", "B"): (4, 1.0), ("A", "C"): (3, -1.0), ("B", "C"): (3, -1.0), ("A", "D"): (4, None), ("B", "D"): (4, None),
                   ("C", "D"): (3, None)}


def test_the_checks_of_a_line_are_built_once(spark, monkeypatch):
    from feedframe.functions import candles as functions
    from feedframe.plans.candles import validate

    docs = spark.createDataFrame([('{"granularity": "S5"}',), ('{"granularity": "S6"}',)], "value string")
    validate(docs)
    monkeypatch.setattr(functions, "_detailed_code", None)
    assert {r.value: r.error for r in validate(docs).collect()} == {'{"granularity": "S5"}': None, '{"granularity": "S6"}': "bad_granularity"}

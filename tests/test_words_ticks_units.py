"""Small made-up inputs for the word, line and quote operators."""

import datetime
from collections import Counter

from pyspark.sql import functions as F

from feedframe import session
from feedframe.functions.text import shortest_decimal
from feedframe.functions.ticks import finite_number, quote_ms
from feedframe.operators.keyed import group_values, group_values_in_pieces, partition_split, sum_grouped_values, sum_per_key, union_all
from feedframe.operators.metrics import line_metrics, match_metrics
from feedframe.operators.ranking import exclusive_running_sum, top_k
from feedframe.plans import ticks as T
from feedframe.plans import words as W
from feedframe.sources.day_table import DayTable
from feedframe.sources.text import read_lines


def lines(spark, values):
    return spark.createDataFrame([(i, f"f{i % 2}", i, v) for i, v in enumerate(values)],
                                 "line_id bigint, file_name string, line_no int, value string")


def test_words_are_letter_runs(spark):
    df = lines(spark, ["red fox", "red", "", "Red fox", "it's a1b_c", "été 東京", "éx", "﻿ab\r"])
    got = Counter(dict((r.word, r["count"]) for r in W.count_words(df).collect()))
    assert got == Counter({"red": 2, "fox": 2, "Red": 1, "it": 1, "s": 1, "a": 1, "b": 1, "c": 1,
                           "été": 1, "東京": 1, "e": 1, "x": 1, "ab": 1})
    formatted = {r.value for r in W.format_key_value(W.count_words(df), "word", "count", " : ").collect()}
    assert "red : 2" in formatted


def test_minimal_variant_counts_whole_lines(spark, scratch):
    df = lines(spark, ["a b", "a b", "", "x[^\\p{L}]+y"])
    run = W.run_word_count(df.select("value"), f"{scratch}/out", f"{scratch}/metrics", W.MINIMAL_DELIMITER)
    assert dict((r.word, r["count"]) for r in run.counts.collect()) == {"a b": 2, "x": 1, "y": 1}
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out").collect()) == ["a b : 2", "x : 1", "y : 1"]
    m = spark.read.parquet(run.metrics).first()
    assert (m.lines, m.empty_lines) == (4, 1)


def test_line_reader_splits_on_any_line_break(spark, scratch):
    path = f"{scratch}/in.txt"
    with open(path, "wb") as f:
        f.write("﻿ab\r\n\r\ncd\ref\ngh".encode("utf-8"))
    assert [r.value for r in read_lines(spark, path).collect()] == ["ab", "", "cd", "ef", "gh"]


def test_line_metrics_count_utf16_units_and_space_blank_lines(spark):
    df = lines(spark, ["", "  ", "\t", "a\U0001F600"])
    r = line_metrics(df).first()
    assert (r.lines, r.empty_lines, r.len_sum, r.len_min, r.len_max, r.len_mean) == (4, 2, 6, 0, 3, 1.5)


def test_whole_word_match_and_metrics(spark):
    counts = spark.createDataFrame([("ab", 5), ("abc", 1), ("cd", 2)], "word string, count bigint")
    kept = {r.word for r in counts.filter(F.col("word").rlike(r"\A(?:ab|cd)\z")).collect()}
    assert kept == {"ab", "cd"}
    m = match_metrics(counts, "word", "ab|cd").first()
    assert (m.matched_words, m.unmatched_words) == (2, 1)


def test_prefix_sort_upper_orders_before_upper_casing(spark):
    tokens = spark.createDataFrame([(w,) for w in ["bc", "Ba", "ba", "a", "bZ", "ba", "straße", "bß"]], "word string")
    rows = W.prefix_sort_upper(tokens, "b").orderBy("pos").collect()
    assert [(r.pos, r.value) for r in rows] == [(1, "BZ"), (2, "BA"), (3, "BA"), (4, "BC"), (5, "BSS")]


def test_running_sum_gives_global_offsets(spark):
    df = spark.createDataFrame([(f"w{i:04d}", i % 7 + 1) for i in range(3000)], "k string, n bigint")
    got = {r.k: r.start for r in exclusive_running_sum(df, "k", "n", ranges=16).collect()}
    total, want = 0, {}
    for i in range(3000):
        want[f"w{i:04d}"] = total
        total += i % 7 + 1
    assert got == want


def test_top_k_ranks(spark):
    df = spark.createDataFrame([("a", 3), ("b", 5), ("c", 3), ("d", 1)], "word string, count bigint")
    rows = top_k(df, 3, [F.col("count").desc(), F.col("word").asc()]).orderBy("rank").collect()
    assert [(r.rank, r.word) for r in rows] == [(1, "b"), (2, "a"), (3, "c")]


def test_tick_prices_truncate_and_saturate(spark):
    values = ["P,north,1,1.9,0", "P,north,1,1.9,0", "P,south,1,-1.9,0", "P,nan,1,NaN,0", "P,big,1,3e9,0",
              "P,small,1,-3e9,0", "P,inf,1,Infinity,0", "P,north", "", "P,x,1,x,0", "pair,exchange,ms,ask,bid",
              "P,pad,1, 2.5\r,0", "P,North ,1,1,0"]
    df = lines(spark, values)
    totals = dict((r.exchange, r.total) for r in T.exchange_totals_of(df).collect())
    assert totals == {"north": 2, "south": -1, "nan": 0, "big": 2147483647, "small": -2147483648,
                      "inf": 2147483647, "pad": 2, "North ": 1}
    reasons = sorted((r.line_id, r.reason) for r in T.invalid_ticks(df).collect())
    assert reasons == [(7, "too_few_fields"), (8, "too_few_fields"), (9, "bad_price"), (10, "bad_price")]
    assert {r.value for r in T.total_lines(T.exchange_totals_of(df)).collect()} >= {"north2", "south-1"}


def test_wrap32_parity(spark):
    df = spark.createDataFrame([("north", 1127970)] * 1904, "exchange string, price int")
    assert sum_per_key(df, "exchange", "price").first().total == 2147654880
    assert sum_per_key(df, "exchange", "price", wrap32=True).first().total == -2147312416


def test_split_union_and_lists(spark):
    df = spark.createDataFrame([("a", 3), ("a", 1), ("b", 2), ("a", 3)], "exchange string, price int")
    outs = partition_split(df, 10)
    assert [o.count() for o in outs] == [4] + [0] * 9
    assert union_all(outs).count() == 4
    assert union_all([df, df]).count() == 8
    lists = group_values(df, "exchange", "price", "prices")
    assert {r.exchange: r.prices for r in lists.collect()} == {"a": [1, 3, 3], "b": [2]}
    sums = sum_grouped_values(lists, "exchange", "prices")
    assert {r.exchange: r.total for r in sums.collect()} == {"a": 7, "b": 2}


def test_a_hot_key_is_listed_in_pieces(spark):
    held = {"hot": [i * 37 % 101 for i in range(3000)] + [7] * 950, "small": [2, 1], None: [5, 5]}
    rows = [(k, v) for k, values in held.items() for v in [*values, None]]
    pieces = group_values_in_pieces(spark.createDataFrame(rows, "k string, v int"), "k", "v", 100).collect()
    for k, values in held.items():
        own = sorted((r.piece, r["values"]) for r in pieces if r.k == k)
        assert [piece for piece, _ in own] == list(range(-(-len(values) // 100)))
        assert all(len(part) == 100 for _, part in own[:-1])
        assert [v for _, part in own for v in part] == sorted(values)


def test_sessions_and_late_lines(spark):
    # 300000 bridges the first gap; a gap of exactly five minutes starts a session.
    ms = [0, 60_000, 400_000, 400_500, 1_000_000, 1_300_000]
    values = [f"P,ex,{m},1.0,0.9" for m in ms] + ["P,ex,300000,1.0,0.9"]
    df = lines(spark, values)
    sessions = sorted((r.session_start.timestamp(), r.quotes) for r in T.sessions_of(T.usable_quotes(df)).collect())
    assert sessions == [(0.0, 5), (1000.0, 1), (1300.0, 1)]
    one_file = spark.createDataFrame(
        [(i, "f", i, v) for i, v in enumerate(["P,e,100,1,1", "P,e,50,1,1", "P,e,200,1,1", "P,e,150,1,1", "x"])],
        "line_id bigint, file_name string, line_no int, value string",
    )
    late = T.late_lines_of(one_file, block=2)
    assert sorted((r.line_no, r.lateness_ms) for r in late.collect()) == [(1, 50), (3, 50)]


def test_filtered_run_stores_its_metrics(spark, scratch):
    run = W.run_filtered_word_count(lines(spark, ["red fox", "", "red \U0001F600"]), f"{scratch}/out", f"{scratch}/metrics", "red")
    assert [tuple(r) for r in run.counts.collect()] == [("red", 2)]
    m = spark.read.parquet(run.metrics).first().asDict()
    assert m == {"lines": 3, "empty_lines": 1, "len_sum": 13, "len_min": 0, "len_max": 7, "len_mean": 13 / 3,
                 "matched_words": 1, "unmatched_words": 1}


def test_minute_bars_break_ties_by_line_and_skip_impossible_times(spark, tmp_path):
    start = 1772409600000  # 2026-03-02 00:00 UTC
    rows = [f"A/B,x,{start + 5},3,1", f"A/B,x,{start + 1},1,1", f"A/B,x,{start + 1},2,1", f"A/B,x,{start + 5},4,1",
            "A/B,x,9223372036854775807,9,1", f"A/B,x,{start + 60000},7,1\r", f"A/B,x,{start}\r,8,1", f"A/B,x,{start + 2},NaN,1"]
    lines(spark, rows).write.parquet(f"{tmp_path}/tick_lines.parquet")
    got = sorted((r.minute.timestamp() * 1000 - start, *r[3:]) for r in T.tick_minute_ohlc(spark, str(tmp_path)).collect())
    assert got == [(0, 1.0, 4.0, 1.0, 4.0, 4), (60000, 7.0, 7.0, 7.0, 7.0, 1)]


def test_late_lines_need_an_integer_time(spark):
    df = spark.createDataFrame([(i, "f", i, v) for i, v in enumerate(["a,b,50,1", "a,b,40\r", "a,b,30,1", "a,b,60"])],
                               "line_id bigint, file_name string, line_no int, value string")
    assert [(r.line_id, r.lateness_ms) for r in T.late_lines_of(df).collect()] == [(2, 20)]


def test_exchange_totals_of_plain_files(spark, scratch):
    import os

    os.makedirs(f"{scratch}/in")
    for name, text in (("a", "\ufeffp,X,1,2.9,1\r\np,X,1,oops\n"), ("b", "p,X,1,-1.5\np,y ,1,NaN\n\n")):
        with open(f"{scratch}/in/{name}.csv", "w", encoding="utf-8", newline="") as f:
            f.write(text)
    T.scratch_path(spark, "any")
    totals = T.run_exchange_totals(read_lines(spark, f"{scratch}/in"), f"{scratch}/out", f"{scratch}/bad")
    assert {tuple(r) for r in totals.collect()} == {("X", 1), ("y ", 0)}
    assert sorted(r.value for r in spark.read.text(f"{scratch}/out").collect()) == ["X1", "y 0"]
    assert {tuple(r) for r in spark.read.parquet(f"{scratch}/bad").collect()} == {("p,X,1,oops", "bad_price"), ("", "too_few_fields")}


def test_quote_table_has_each_quote_once(spark, tmp_path):
    start = 1772409600000  # 2026-03-02 00:00 UTC
    rows = [f"\ufeffA/B,X ,{start},1.50,1", f"A/B,x,{start} ,1.5,1.0,src=1\r", f"A/B,x,{start},1.5,n/a", f"A/B,x,{start},1.5",
            f"A/B,x,{start - 1},2,1", "A/B,x,9223372036854775807,2,1", f"A/B,x,{start},NaN,1", "A/B,x,1"]
    lines(spark, rows).write.parquet(f"{tmp_path}/tick_lines.parquet")
    got = {(r.line_id, str(r.day), r.exchange, r.ask, r.bid, r.copies) for r in T.quote_table_load(spark, str(tmp_path)).collect()}
    assert got == {(0, "2026-03-02", "x", 1.5, 1.0, 2), (2, "2026-03-02", "x", 1.5, None, 2), (4, "2026-03-01", "x", 2.0, 1.0, 1)}
    table = T.QuoteTable(spark, f"{tmp_path}/table")
    for _ in range(2):
        table.append(lines(spark, rows))
    assert {(r.line_id, r.copies) for r in table.read().collect()} == {(0, 2), (2, 2), (4, 1)}
    assert sorted(r.reason for r in table.rejected().collect()) == ["bad_price", "bad_time", "too_few_fields"]


def test_quotes_and_unusable_lines_are_read_from_files_of_their_own(spark):
    # Made-up lines, some of them broken on purpose.
    found = T.read_once(lines(spark, ["A/B,x,1000,1.5,1", "pair", None, "A/B,x,soon,1.5", "A/B,x,1000,1.5,1", "", "A/B,x,1,1e999"]))
    assert [sorted(r.line_id for r in rows.collect()) for rows in found] == [[0, 4], [1, 2, 3, 5, 6]]
    assert {(r.line_id, r.value, r.reason) for r in found[1].collect()} >= {(2, None, "bad_time"), (5, "", "too_few_fields")}
    quotes, rejected = ({r[0] for r in rows.select(F.input_file_name()).collect()} for rows in found)
    assert quotes and rejected and not quotes & rejected


def test_a_number_is_trimmed_and_checked_once(spark):
    texts = ["1.5", " \t1.5\r", "\x01-2e3\x1f", "1e999", "-1e999", "NaN", "Infinity", "1.5d", "0x1p3", "1 5", "", " ", None, "\u00a01", "1,5"]
    df = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, text string")
    got = df.select("i", finite_number(F.col("text")).alias("n"))
    assert {r.i: r.n for r in got.collect() if r.n is not None} == {0: 1.5, 1: 1.5, 2: -2000.0}
    plan = got._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("trim(") == 1 and plan.count("RLIKE") == 1
    times = df.select(quote_ms(F.col("text")).alias("ms"))._jdf.queryExecution().optimizedPlan().toString()
    assert times.count("RLIKE") == 1


def test_quotes_of_one_day_add_up_over_runs(spark, tmp_path):
    start = 1772409600000
    every = lines(spark, [f"A/B,x,{start + i % 4},1.5,1" for i in range(12)] + ["A/B,x,soon,1.5", f"A/B,y,{start + 86400000},2,1"])
    table = T.QuoteTable(spark, f"{tmp_path}/table")
    for first, last in ((8, 13), (0, 5), (3, 9), (0, 5)):  # out of order, overlapping, and one run repeated
        table.append(every.where(F.col("line_id").between(first, last)))
    got = {(r.line_id, r.exchange, r.quote_ms - start, r.copies) for r in table.read().collect()}
    assert got == {(0, "x", 0, 3), (1, "x", 1, 3), (2, "x", 2, 3), (3, "x", 3, 3), (13, "y", 86400000, 1)}
    assert [r.line_id for r in table.rejected().collect()] == [12]


def test_an_update_that_another_overtakes_starts_from_its_result(spark, tmp_path):
    def rows(*values):
        return spark.createDataFrame([(v, datetime.date(2026, 3, 2 + v // 10)) for v in values], schema)

    schema = "v int, day date"
    table = DayTable(spark, f"{tmp_path}/table", schema, ["v"])
    turns = []

    def overtaken(both, within):
        turns.append(sorted(r.v for r in both.collect()))
        if len(turns) == 1:
            table.update(rows(2, 11), lambda both, within: both)
        return both

    assert table.update(rows(1), overtaken) == 2
    assert turns == [[1], [1, 2]]  # the second attempt sees what came first
    assert sorted(r.v for r in table.read().collect()) == [1, 2, 11]
    assert sorted(r.v for r in table.read(version=1).collect()) == [2, 11]

    def beside(both, within):
        turns.append("once")
        table.update(rows(21), lambda both, within: both)
        return both

    assert table.update(rows(12), beside) == 4 and turns[2:] == ["once"]  # other days are no reason to start again
    assert sorted(r.v for r in table.read().collect()) == [1, 2, 11, 12, 21]


def test_an_update_reads_its_rows_once_for_their_days_and_once_to_write_them(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    @F.udf("date")
    def seen(day):
        read.add(1)
        return day

    table = DayTable(spark, f"{tmp_path}/table", "v bigint, day date", ["v"])
    rows = spark.range(10).selectExpr("id AS v", "date'2026-03-02' AS day").withColumn("day", seen.asNondeterministic()("day"))
    for times in (1, 2):  # a day that is new, and one that the table has
        table.update(rows, lambda both, within: both)
        assert read.value == 20 * times and table.read().count() == 10 * times


def test_a_large_day_is_divided_over_more_tasks_than_the_session_has(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    table = DayTable(spark, f"{tmp_path}/table", "v bigint, day date", ["v"])
    held = []

    def merge(both, within):
        held.extend(r["count"] for r in both.groupBy(F.spark_partition_id()).count().collect())
        return both

    table.update(spark.range(5000).selectExpr("id AS v", "date'2026-03-02' AS day"), merge)
    assert sum(held) == 5000 and max(held) < 5000 / 8  # the session has 8 shuffle partitions
    assert table.read().agg(F.sum("v")).first()[0] == sum(range(5000))


def test_no_task_gets_many_parts_of_large_days(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "ROWS_PER_TASK", 100)
    table = DayTable(spark, f"{tmp_path}/table", "v bigint, day date", ["v"])
    held, shuffles = [], []

    def merge(both, within):
        held.extend(r["count"] for r in both.groupBy(F.spark_partition_id()).count().collect())
        once = both.groupBy(*within, "v").agg(F.count(F.lit(1)).alias("n"))
        shuffles.append(once._jdf.queryExecution().executedPlan().toString().count("Exchange"))
        return once

    table.update(spark.range(20000).selectExpr("id AS v", "date_add(date'2026-03-02', CAST(id % 4 AS int)) AS day"), merge)
    assert sum(held) == 20000 and max(held) < 350
    assert shuffles == [1]  # the grouping needs no further shuffle


def test_doubles_print_as_the_shortest_decimal(spark):
    texts = ["2.0E23", "1.0E23", "0.1", "100.0", "1.0E7", "1.0E-4", "0.001", "107.492", "0.30000000000000004", "-1234567.1234567892",
             "1.7976931348623157E308", "NaN", "Infinity", "0.0", "-0.0"]
    frame = spark.createDataFrame([(t, float(t)) for t in texts], "t string, x double")
    assert [r.s for r in frame.select(shortest_decimal("x").alias("s")).collect()] == texts


def test_word_counts_and_line_metrics_come_from_one_scan(spark):
    frame = spark.createDataFrame([(v,) for v in ["the cat", "", "  ", "the \U0001F600", None, "42"]], "value string")
    counts, metrics = W.counts_and_metrics(frame)
    assert {tuple(r) for r in counts.collect()} == {("the", 2), ("cat", 1)}
    assert metrics.collect() == line_metrics(frame).collect()
    nothing = frame.limit(0)
    assert W.counts_and_metrics(nothing)[1].collect() == line_metrics(nothing).collect()


def test_arbitrage_uses_each_exchanges_last_quote(spark, tmp_path):
    rows = ["A/B,x,1000,10,9", "A/B,x,2000,12,11", "A/B,y,1500,10,9.5", "A/B,Z,1600,10,9", "A/B,y,61000,10,9", "A/B,x,61000,10,10",
            "A/B,w,1700,5,6"]
    lines(spark, rows).write.parquet(f"{tmp_path}/tick_lines.parquet")
    got = [(r.minute.timestamp(), *r[2:]) for r in T.cross_exchange_arbitrage(spark, str(tmp_path)).collect()]
    assert got == [(0.0, "y", 10.0, "x", 11.0, 0.1)]


def test_price_counts_hold_what_the_lists_hold(spark, tmp_path):
    rows = ["p,x,1,2.9", "p,x,2,2.1", "p,x,3,-1", "p,Y,4,NaN", "p,x,5,oops"]
    lines(spark, rows).write.parquet(f"{tmp_path}/tick_lines.parquet")
    got = {tuple(r) for r in T.exchange_price_counts(spark, str(tmp_path)).collect()}
    assert got == {("x", 2, 2), ("x", -1, 1), ("Y", 0, 1)}


def test_words_of_all_files_weigh_nothing(spark, tmp_path):
    import math

    lines(spark, ["red fox", "red", "", "red"]).write.parquet(f"{tmp_path}/text_lines.parquet")
    got = {(r.file_name, r.word): (r.tf, r.tfidf) for r in W.word_file_tfidf(spark, str(tmp_path)).collect()}
    assert got == {("f0", "red"): (0.5, 0.0), ("f0", "fox"): (0.5, 0.5 * math.log(2)), ("f1", "red"): (1.0, 0.0)}

"""Approximate queries stay within their stated error of the exact answer."""

from feedframe.plans import ticks as T
from feedframe.plans import words as W


def test_distinct_words_within_five_percent(spark, sf001):
    exact = W.count_words(W.text_lines(spark, sf001, "value")).count()
    est = W.word_distinct_approx(spark, sf001).first().distinct_words_est
    assert abs(est - exact) <= 0.05 * exact


def test_heavy_hitters_bounds(spark, sf001):
    counts = {r.word: r["count"] for r in W.count_words(W.text_lines(spark, sf001, "value")).collect()}
    n = sum(counts.values())
    got = {r.word: r.count_est for r in W.word_heavy_hitters_approx(spark, sf001).collect()}
    assert all(w in got for w, c in counts.items() if c >= 0.001 * n)
    assert all(counts[w] >= 0.0005 * n and abs(got[w] - counts[w]) <= 0.0001 * n for w in got)


def test_median_ask_rank_error(spark, sf001):
    quotes = T.usable_quotes(T.tick_lines(spark, sf001, "line_id", "value")).select("exchange", "ask").toPandas()
    for r in T.tick_price_median_approx(spark, sf001).collect():
        asks = sorted(quotes[quotes.exchange == r.exchange].ask)
        n = len(asks)
        assert n == r.quotes
        ranks = [i + 1 for i, a in enumerate(asks) if a == r.median_ask]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= 0.01 * n + 1

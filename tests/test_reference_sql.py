"""Each query with a reference SQL statement returns the same bag of rows as DuckDB."""

import pytest

import compare
from feedframe.plans import candles, streams, ticks, words
from feedframe.plans.oracles import ORACLE_SQL

MODULES = (words, ticks, candles, streams)


def query(name):
    return next(getattr(m, name) for m in MODULES if hasattr(m, name))


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, sf001, name):
    got = [tuple(r) for r in query(name)(spark, sf001).collect()]
    expected = compare.duckdb_rows(sf001, ORACLE_SQL[name])
    extra, missing = compare.diff(got, expected)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])


@pytest.mark.parametrize("name", ["word_count", "text_line_metrics", "exchange_totals", "tick_parse",
                                  "tick_line_validation", "repeated_lines", "tick_late_lines"])
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    got = [tuple(r) for r in query(name)(spark, odd).collect()]
    expected = compare.duckdb_rows(odd, ORACLE_SQL[name])
    extra, missing = compare.diff(got, expected)
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])

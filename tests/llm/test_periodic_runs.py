import random
import re

import pytest

from feedframe.llm.periodic_runs import run_digest, with_runs

SCHEMA = "doc_id bigint, text string, runs string"


def runs_by_trial(words):
    """Every run, found by trying all periods, and the words left after collapsing."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        same = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i - start + period >= max(12, 2 * period):
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    dropped = {i for (start, length), period in found.items() for i in range(start + period, start + length)}
    runs = sorted((start, period, length) for (start, length), period in found.items())
    return [(s, n, p) for s, p, n in runs], " ".join(w for i, w in enumerate(words) if i not in dropped)


def made_texts():
    rng = random.Random(5)
    texts = [None, "", " \n\t", "one", "a " * 3000, "a b " * 6, "a b " * 5, "Go go " * 6, ("x " * 11) + "y " + ("x " * 12)]
    for _ in range(150):
        n = rng.choice([12, 40, 200, 700])
        words = [f"w{rng.randrange(rng.choice([1, 2, 4, 300]))}" for _ in range(n)]
        for _ in range(rng.randrange(4)):
            start = rng.randrange(n)
            period = rng.randrange(1, (n - start) // 2 + 2)
            for i in range(start, min(n, start + int(period * rng.uniform(1.5, 6)))):
                words[i] = words[start + (i - start) % period]
        texts.append(rng.choice(["", "\n"]) + rng.choice([" ", "\n", "\x0b "]).join(words) + rng.choice(["", " "]))
    return texts


def test_runs_and_collapsed_texts_equal_those_found_by_trial(spark):
    texts = made_texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)] * 2, SCHEMA).repartition(3)
    got = with_runs(docs).collect()
    assert len(got) == 2 * len(texts)
    for row in got:
        runs, collapsed = runs_by_trial(re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or ""))
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed_text == collapsed


def test_a_period_beyond_the_longest_block_is_found(spark):
    rng = random.Random(1)
    words = [f"w{rng.randrange(10**6)}" for _ in range(40_001)]
    docs = spark.createDataFrame([(1, " ".join(["start", *words, *words, *words[:5]]), None)], SCHEMA)
    row = with_runs(docs).first()
    assert [tuple(r) for r in row.runs] == [(1, 80_007, 40_001)]
    assert row.collapsed_text == " ".join(["start", *words])


def test_digest_names_the_longest_run_first_of_equals(spark):
    docs = spark.createDataFrame([(1, "a " * 12 + "- " + "b c " * 6, None), (2, "no runs", None), (3, None, None)], SCHEMA)
    rows = {r.doc_id: r for r in run_digest(docs).collect()}
    assert tuple(rows[1])[1:6] == (2, 0, 12, 1, 12_000)
    assert tuple(rows[2])[1:6] == (0, None, None, None, None)
    assert rows[2].runs_sha256 == rows[3].runs_sha256 == rows[3].collapsed_sha256
    assert rows[1].collapsed_sha256 != rows[3].collapsed_sha256


@pytest.mark.parametrize("operator", [with_runs, run_digest])
def test_no_documents_give_no_rows(spark, operator):
    assert operator(spark.createDataFrame([], SCHEMA)).count() == 0

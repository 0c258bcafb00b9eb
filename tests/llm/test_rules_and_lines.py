import hashlib
import re
from collections import defaultdict

from made_corpus import SCHEMA, SPACED, documents, lower, no_documents, rows
from pyspark.sql import functions as F

from feedframe.llm import line_dedup, quality_rules


def test_measures_equal_a_plain_count(spark):
    got = {r.doc_id: r for r in quality_rules.ledger(documents(spark)).collect()}
    for doc_id, text, *_ in rows():
        text = text or ""
        found, lines = re.findall(SPACED, text), [x for x in text.split("\n") if re.search(SPACED, x)]
        seen = defaultdict(list)
        for i in range(len(found) - 7):
            seen[tuple(found[i : i + 8])].append(i)
        repeated = {j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        r = got[doc_id]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))


def test_policies_and_ablation_come_from_the_bits(spark):
    entries = quality_rules.ledger(documents(spark)).cache()
    few = entries.where("n_words < 20").count()
    effect = {r.rule: r for r in quality_rules.ablation(entries, "v2").collect()}
    assert effect["few_words"].failing == few
    kept = entries.where(quality_rules.passes("v2")).count()
    without = entries.where(F.col("failed").bitwiseAND(F.lit(quality_rules.policy_mask("v2") & ~1)) == 0).count()
    assert without - kept == effect["few_words"].only


def test_rules_keep_clean_text_and_extra_columns(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    insulting = clean + " you idiot, you stupid moron"  # made up for the test
    docs = spark.createDataFrame([(1, clean, 5), (2, insulting, 6), (3, None, 7)], "doc_id bigint, text string, n_words int")
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and [tuple(r) for r in kept.collect()] == [(1, clean, 5)]


def test_toxic_stems_are_learned_from_labels(spark):
    # Names, insults and labels are made up for the test.
    def text(i, toxic):
        return " ".join(f"{chr(97 + (i + k) % 26) * 4}ing" for k in range(24)) + (" Grumpfel, grumpfeln!" if toxic else "")

    docs = spark.createDataFrame([(i, text(i, i % 3 == 0) if i else None) for i in range(60)], "doc_id bigint, text string")
    marks = [(i, int(i % 3 == 0), 1) for i in range(40)]
    labels = spark.createDataFrame([*marks, *marks, (None, 1, 1), (50, None, 1), (999, 0, 1)], "doc_id bigint, toxic int, text int")
    stems = quality_rules.learn_toxic_stems(docs, labels)
    assert stems == ["grum"]
    failed = quality_rules.ledger(docs, toxic_stems=stems).where("n_toxic_stems = 2")
    assert {r.doc_id for r in failed.collect()} == {i for i in range(1, 60) if i % 3 == 0}
    assert {r.doc_id for r in quality_rules.keep_good(docs, toxic_stems=stems).collect()} == {i for i in range(60) if i % 3}
    assert quality_rules.learn_toxic_stems(docs, labels.limit(0)) == []
    assert quality_rules.learn_toxic_stems(docs.limit(0), labels) == []


def test_shared_lines_stay_in_the_first_document(spark):
    def key(line):
        return lower(line.strip(" \t\n\x0b\x0c\r"))

    holders = defaultdict(set)
    for doc_id, text, *_ in rows():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    got = {r.doc_id: r for r in line_dedup.with_kept_text(documents(spark)).collect()}
    for doc_id, text, *_ in rows():
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 10 or min(holders[key(x)]) == doc_id]
        r = got[doc_id]
        assert (r.n_lines, r.n_dropped, r.kept_text) == (len(lines), len(lines) - len(kept), "\n".join(kept))


def test_line_dedup_of_odd_rows(spark):
    line = "a line that two documents hold"
    docs = spark.createDataFrame(
        [(None, line), (2, line), (3, line + "\nown"), (3, line + "\nown"), (4, line)], "doc_id bigint, text string")
    docs = docs.withColumn("n_lines", F.lit("mine"))
    got = line_dedup.drop_shared_lines(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(None, line, "mine"), (2, line, "mine"), (3, "own", "mine"), (3, "own", "mine")], key=str)
    assert line_dedup.with_kept_text(no_documents(spark)).count() == 0
    assert quality_rules.ledger(no_documents(spark)).count() == 0


def test_kept_text_digest_is_utf8(spark):
    docs = spark.createDataFrame([(1, "Ünïcode\nçé", None, None, None)], SCHEMA)
    kept = line_dedup.with_kept_text(docs).select(F.sha2(F.encode("kept_text", "UTF-8"), 256)).first()[0]
    assert kept == hashlib.sha256("Ünïcode\nçé".encode()).hexdigest()

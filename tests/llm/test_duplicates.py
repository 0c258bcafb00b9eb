import random
from collections import Counter

import numpy as np
import pytest
from made_corpus import SCHEMA, documents, no_documents, rows, sentence, words

from feedframe.llm import near_dedup, repeated_passages
from feedframe.llm.components import components
from feedframe.llm.suffix_order import SHALLOW, BlindTrie, order_suffixes


def groups_of(pairs, nodes):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def shingle_set(text):
    found = words(text)
    return {tuple(found[i : i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def test_near_duplicates_equal_all_pairs(spark):
    sets = {doc_id: shingle_set(text) for doc_id, text, *_ in rows()}
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    want = groups_of(pairs, sets)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_dedup.near_duplicates(documents(spark)).collect()}
    assert got == {k: (len(s), want[k]) for k, s in sets.items()}
    assert near_dedup.keep_one_of_each(documents(spark)).count() == len(set(want.values()))


def test_a_group_larger_than_a_block_is_found_whole(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK", 8)
    rng = random.Random(3)
    base = sentence(rng, 150).split()
    texts = []
    for i in range(60):
        copy = list(base)
        copy[rng.randrange(150)] = f"edit{i}"
        texts.append((i, " ".join(copy), None, None, None))
    got = near_dedup.near_duplicates(spark.createDataFrame(texts, SCHEMA)).collect()
    assert {r.component_id for r in got} == {0}


def test_rows_without_an_id_or_sharing_one(spark):
    docs = spark.createDataFrame([(None, "a b c d e f"), (5, "a b c d e f"), (5, "a b c d e f"), (7, "a b c d e f")], "doc_id bigint, text string")
    got = sorted((r.doc_id or 0, r.component_id) for r in near_dedup.near_duplicates(docs).collect())
    assert got == [(0, None), (5, 5), (5, 5), (7, 5)]
    assert near_dedup.near_duplicates(no_documents(spark)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(160, 159), (7, 7)]
    want = groups_of(edges, {n for e in edges for n in e})
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a bigint, b bigint")).collect()}
    assert got == want


@pytest.mark.parametrize("letters", [b"a", b"ab", b"abcdefgh"])
def test_suffixes_are_in_order(letters):
    rng = random.Random(1)
    text = bytes(rng.choice(letters) for _ in range(700)) * 2
    data, starts = np.frombuffer(text, dtype=np.uint8), np.arange(len(text) - 99)
    order, rank = order_suffixes(data, starts, 100)
    strings = [text[i : i + 100] for i in order]
    assert sorted(order.tolist()) == starts.tolist() and strings == sorted(strings)
    assert rank.tolist() == [sorted(set(strings)).index(s) for s in strings]


def test_only_suffixes_that_agree_for_long_go_into_tries(monkeypatch):
    rng = np.random.default_rng(5)
    text = np.concatenate((rng.integers(0, 256, 5000), np.full(150, 7), rng.integers(0, 256, 200))).astype(np.uint8)
    tried, add = [], BlindTrie.add
    monkeypatch.setattr(BlindTrie, "add", lambda trie, string, member: (tried.append(member), add(trie, string, member)))
    order_suffixes(text, np.arange(len(text) - 99), 100)
    assert sorted(tried) == list(range(5000, 5150 - SHALLOW + 1))


def test_repeated_passages_equal_all_strings(spark):
    data = {doc_id: (text or "").encode() for doc_id, text, *_ in rows()}
    count = Counter(t[i : i + 400] for t in data.values() for i in range(len(t) - 399))
    got = {r.doc_id: r for r in repeated_passages.remove_repeats(documents(spark)).collect()}
    assert len(got) == len(data)
    for doc_id, text in data.items():
        gone = {j for i in range(len(text) - 399) if count[text[i : i + 400]] > 1 for j in range(i, i + 400)}
        r = got[doc_id]
        assert {j for s in r.removed for j in range(s.first, s.end)} == gone
        assert (r.n_bytes, bytes(r.kept)) == (len(text), bytes(b for j, b in enumerate(text) if j not in gone))
    assert any(r.removed for r in got.values())
    assert repeated_passages.remove_repeats(no_documents(spark)).count() == 0


def test_signatures_within_the_distance_always_meet_in_the_index():
    rng = np.random.default_rng(4)
    chunks = near_dedup.INDEXED // near_dedup.CHUNK
    mins = rng.integers(1, 2**63, (600, near_dedup.VALUES), dtype=np.uint64)
    other = mins.copy()
    for i, row in enumerate(other):
        if i % 2:
            wrong = rng.choice(near_dedup.VALUES, near_dedup.MAX_DISTANCE, replace=False)
        else:  # the worst case: two errors in as many chunks as possible
            wrong = (rng.permutation(chunks)[: near_dedup.MAX_DISTANCE // 2, None] * near_dedup.CHUNK + [0, 2]).ravel()
        row[wrong] += np.uint64(1)
    assert (near_dedup.index_keys(mins) == near_dedup.index_keys(other)).any(axis=1).all()

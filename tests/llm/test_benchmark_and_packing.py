import random

from made_corpus import SCHEMA, documents, no_documents, rows, sentence, words

from feedframe.llm import decontamination, packing

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def items(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "item_id int, text string")


def test_passages_equal_plain_search_and_are_cut(spark, monkeypatch):
    rng = random.Random(9)
    long, short = sentence(rng, 14, "q"), "quite rare"
    texts = [f"Start É. {long.upper()}! End.", f"x {long} y {short} z", "quite, RARE", "rare quite", None, "", long[: len(long) // 2]]
    docs = spark.createDataFrame([(i, t, None, None, len(t or "")) for i, t in enumerate(texts)], SCHEMA)
    tests = items(spark, [long, short, None, "", long])
    grams = {}
    for i, text in enumerate([long, short, None, "", long]):
        found = words(text, WORD)
        for k in range(max(1, len(found) - 9)) if found else ():
            grams.setdefault(tuple(found[k : k + 10]), set()).add(str(i))
    for at_once in (500_000, 3):
        monkeypatch.setattr(decontamination, "GRAMS_AT_ONCE", at_once)
        got = decontamination.scan_texts(docs, decontamination.test_grams(tests)).orderBy("doc_id").collect()
        for text, r in zip(texts, got):
            found, hit, of = words(text, WORD), set(), set()
            for gram, ids in grams.items():
                for i in range(len(found) - len(gram) + 1):
                    if tuple(found[i : i + len(gram)]) == gram:
                        hit |= set(range(i, i + len(gram)))
                        of |= ids
            assert (r.n_words, r["items"]) == (len(found), sorted(of))
            assert {j for s in r.spans for j in range(s.first_word, s.end_word)} == hit
    clean = {r.doc_id: r.text for r in decontamination.decontaminate(docs, tests).collect()}
    assert clean == {0: "Start É. ! End.", 1: "x  y  z", 3: "rare quite", 4: None, 5: "", 6: texts[6]}
    assert decontamination.decontaminate(no_documents(spark), tests).count() == 0
    assert decontamination.decontaminate(docs, items(spark, [None])).count() == len(texts)


def test_every_token_is_packed_once(spark):
    got = packing.pack_documents(documents(spark), (64, 128, 1024)).collect()
    pieces = sorted((p.doc_id, p.first_token, p.n_tokens) for r in got for p in r.pieces)
    for doc_id, text, *_ in rows():
        at = 0
        for _, first, n in (p for p in pieces if p[0] == doc_id):
            assert first == at
            at += n
        assert at == len(words(text)) + 1
    for r in got:
        assert r.n_tokens == sum(p.n_tokens for p in r.pieces) <= r.capacity
        assert r.capacity == min(c for c in (64, 128, 1024) if c >= r.n_tokens)
        assert r.doc_ids == [p.doc_id for p in r.pieces]
    assert len({r.pack_id for r in got}) == len(got)
    assert packing.pack_documents(no_documents(spark)).count() == 0


def test_packed_texts_are_the_documents(spark):
    odd = [(900, " \n" + "ä  b\t\n" * 64, None, None, 0), (901, "w " * 63, None, None, 0), (902, "w " * 127 + "w", None, None, 0)]
    docs = documents(spark).union(spark.createDataFrame(odd, documents(spark).schema))
    got = packing.pack_documents(docs, (32, 64), texts=True).collect()
    texts = {}
    pieces = [(*p, text) for r in got for p, text in zip(r.pieces, r.texts, strict=True)]
    for doc_id, _, n_tokens, text in sorted(pieces):
        texts.setdefault(doc_id, []).append(text)
        assert len(words(text)) in (n_tokens, n_tokens - 1)
    assert {k: "".join(v) for k, v in texts.items()} == {r.doc_id: r.text or "" for r in docs.collect()}
    assert packing.pack_documents(no_documents(spark), texts=True).count() == 0


def test_packing_fills_sequences():
    rng = random.Random(6)
    lengths = [min(4096, int(rng.lognormvariate(5.5, 1.2)) + 1) for _ in range(3000)]
    bins = packing.pack_lengths(lengths)
    assert sorted(i for _, held in bins for i in held) == list(range(3000))
    assert sum(lengths) >= 0.98 * sum(capacity for capacity, _ in bins)


def test_pipeline_keeps_columns_and_reaches_every_stage(spark, scratch):
    import corpus_pipeline

    documents(spark).write.parquet(f"{scratch}/documents.parquet")
    items(spark, ["no such passage is in any of these texts at all"]).write.parquet(f"{scratch}/benchmark.parquet")
    docs = documents(spark)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, scratch)
        assert after.dtypes == docs.dtypes
        docs = after
    packed = corpus_pipeline.run(spark, scratch).collect()
    assert {i for r in packed for i in r.doc_ids} == {r.doc_id for r in docs.collect()}

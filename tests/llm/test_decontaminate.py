"""Benchmark passages are found exactly, in one block or several, and cut or dropped."""

import re

from bankwright.llm import decontaminate as dc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def brute(docs, items):
    grams = {}
    for item, text in items:
        w = words(text)
        size = min(13, len(w))
        for i in range(len(w) - size + 1 if size else 0):
            grams.setdefault(tuple(w[i : i + size]), set()).add(str(item))
    sizes = {len(g) for g in grams}
    out = {}
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in sizes:
            for i in range(len(w) - size + 1):
                if tuple(w[i : i + size]) in grams:
                    hit |= set(range(i, i + size))
                    found |= grams[tuple(w[i : i + size])]
        out[doc] = (len(w), len(hit), sorted(found))
    return out


def found(df):
    return {r.doc_id: (r.n_words, sum(r.hit_runs[1::2]) - sum(r.hit_runs[::2]), sorted(r.hit_items)) for r in df.collect()}


def test_hits_match_brute_force(spark, sf_small, texts):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    benchmark = spark.read.parquet(f"{sf_small}/benchmark.parquet")
    want = brute(texts, [tuple(r) for r in benchmark.collect()])
    assert found(dc.benchmark_hits(docs, benchmark, keep=["doc_id"])) == want
    assert any(n for _, n, _ in want.values())
    assert found(dc.benchmark_hits(docs, benchmark, keep=["doc_id"], block_bytes=4000)) == want


def test_odd_rows(spark, odd_docs, no_docs):
    items = [(1, "One, TWO three four five six seven eight nine ten eleven twelve thirteen"), (2, None), (3, "!!"), (None, "emoji"), (5, "C d")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    hits = dc.benchmark_hits(odd_docs, benchmark, keep=["doc_id"], names=("n", "hit_runs", "hit_items")).collect()
    by_id = {r.doc_id: r for r in hits}
    assert len(hits) == odd_docs.count()
    assert by_id[0].n == by_id[1].n == 0 and by_id[0].hit_runs == []
    assert by_id[5].hit_runs == [0, 13] and by_id[7].hit_items == ["1"]
    assert by_id[9].hit_runs and by_id[9].hit_items == []
    assert dc.drop_contaminated(no_docs, benchmark).count() == 0
    assert dc.drop_contaminated(odd_docs, benchmark.limit(0)).count() == odd_docs.count()


def test_drop_and_cut(spark, odd_docs):
    benchmark = spark.createDataFrame([(1, "two three"), (2, "twelve thirteen")], "item_id long, text string")
    kept = dc.drop_contaminated(odd_docs, benchmark)
    assert kept.columns == odd_docs.columns
    assert {r.doc_id for r in kept.collect()} == set(range(11)) - {5, 6, 7}
    cut = {r.doc_id: r.text for r in dc.cut_spans(odd_docs, benchmark).collect()}
    assert cut[5] == "one  four five six seven eight nine ten eleven  fourteen"
    assert cut[0] is None and cut[8] == "x\nx\n\nx\n | | <b>###"

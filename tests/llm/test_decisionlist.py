"""Shape counts match their definitions; learned rules find junk they have not seen and leave prose alone."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from bankwright.llm import decisionlist, textstats, wordscan

from .conftest import ODD_TEXTS


def brute(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    triples = Counter(zip(words, words[1:], words[2:], strict=False))
    repeated = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_counts_match_definitions(texts):
    all_texts = [t for _, t in texts] + ODD_TEXTS
    parts = [textstats.counts(t) for t in wordscan.slices(pa.array(all_texts), 50_000)]
    got = zip(*(np.concatenate([p[c] for p in parts]).tolist() for c in textstats.COUNTS[:5]), strict=True)
    assert list(got) == [brute(t) for t in all_texts]


def test_learned_rules_on_rows_not_seen(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    rules = decisionlist.fit(docs, labels.where("doc_id % 2 = 0"))
    assert rules
    judged = decisionlist.judge(docs, rules, keep=["doc_id"]).join(labels.where("doc_id % 2 = 1"), "doc_id").toPandas()
    junk, rule = judged["quality"] == 0, judged["rule"].notna()
    assert (junk & ~judged["kept"]).sum() >= 0.8 * junk.sum()
    assert (rule & ~junk).sum() <= 0.03 * (~junk).sum()


def test_rules_as_columns_hold_for_the_same_rows(spark):
    rng = np.random.default_rng(3)
    table = {"a": rng.random(600), "b": rng.random(600)}
    bad = (table["a"] > 0.7) & (table["b"] <= 0.4)
    rules = decisionlist.learn(table, bad)
    rows = spark.createDataFrame([(float(a), float(b)) for a, b in zip(table["a"], table["b"], strict=True)], "a double, b double")
    from pyspark.sql import functions as F

    got = rows.select(decisionlist.as_column(rules, {"a": F.col("a"), "b": F.col("b")}).isNotNull()).collect()
    want = np.any([decisionlist.covered(r, table) for r in rules], axis=0)
    assert [r[0] for r in got] == want.tolist()
    assert (want == bad).mean() > 0.97


def test_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 0), (1, 0), (None, 1), (5, None)], "doc_id long, quality int")
    kept = decisionlist.keep_good(odd_docs, labels)
    assert kept.columns == odd_docs.columns
    assert kept.count() == 0
    assert decisionlist.keep_good(no_docs, labels.limit(0)).count() == 0

"""The mix comes near its targets, takes no text too often, and is the same each time."""

import numpy as np
import pytest

from bankwright.llm import mixture


def test_targets():
    assert mixture.targets([100, 10, 50], [3, 1, 2], 240).tolist() == [132, 20, 88]
    assert mixture.targets([10, 10], [1, 1], 60).tolist() == [20, 20]
    assert mixture.targets([], [], 0).tolist() == []


def test_draws_use_every_slot():
    slots = np.array([1000, 3, 400, 0])
    draws = mixture.shard_draws(slots, 8, 1)
    assert draws.sum(axis=0).tolist() == slots.tolist()
    assert np.ptp(draws.sum(axis=1)) <= 1


@pytest.mark.parametrize("size", [1, 2, 3, 17, 1000])
def test_permutation(size):
    assert sorted(mixture.permuted(np.arange(size), size, 9).tolist()) == list(range(size))


def test_mix_of_a_table(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")

    def run():
        sizes, pieces = mixture.mix(docs)
        taken = pieces.selectExpr("doc_id", "n * times as n").groupBy("doc_id").sum("n").toDF("doc_id", "taken")
        return sizes.join(taken, "doc_id", "left").fillna(0, ["taken"]).toPandas().sort_values("doc_id").reset_index(drop=True)

    got = run()
    assert len(got) == docs.count()
    assert (got["taken"] <= 2 * got["size"]).all()
    assert abs(got["taken"].sum() / (1.5 * got["size"].sum()) - 1) < 0.01
    by_source = got.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert (abs(by_source["taken"] / by_source["target"] - 1) < 0.02).all()
    assert got.equals(run())


def test_mixed_documents_hold_the_words_taken(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    _, pieces = mixture.mix(docs)
    want = {r.doc_id: r.taken for r in pieces.groupBy("doc_id").agg({"n": "sum"}).toDF("doc_id", "taken").collect()}
    mixed = mixture.mixed_documents(docs)
    assert mixed.columns == docs.columns
    whole = {r.doc_id: r.text for r in docs.collect()}
    longest: dict[int, int] = {}
    for r in mixed.collect():
        assert set(r.text.split()) <= set(whole[r.doc_id].split())
        assert r.n_chars == len(r.text)
        longest[r.doc_id] = max(longest.get(r.doc_id, 0), len(r.text.split()))
    assert longest == want


def test_odd_rows(odd_docs, no_docs):
    sizes, pieces = mixture.mix(odd_docs)
    rows = {r.doc_id: r for r in sizes.collect()}
    assert len(rows) == 11 and rows[0].size == rows[1].size == rows[2].size == 0
    assert {r.doc_id for r in pieces.collect()} <= set(range(3, 11))
    assert mixture.mixed_documents(odd_docs).columns == odd_docs.columns
    assert mixture.mixed_documents(no_docs).count() == 0


def test_repeated_and_missing_ids(spark):
    """Made-up rows: each is mixed for itself, whatever its id."""
    words = " ".join(f"w{i}" for i in range(200))
    rows = [(1, words, "a", 9), (1, words.upper(), "a", 9), (None, words, "b", 9), (None, words, "b", 9), (2, "few words", None, 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, _number int").repartition(3)
    sizes, pieces = mixture.mix(docs)
    taken = {r.row: r.taken for r in pieces.selectExpr("row", "n * times as n").groupBy("row").sum("n").toDF("row", "taken").collect()}
    found = sizes.collect()
    assert len({r.row for r in found}) == 5 and taken.keys() <= {r.row for r in found}
    assert all(taken.get(r.row, 0) <= 2 * r.size for r in found)
    mixed = mixture.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(r.text.split()) for r in mixed.collect()) == sum(taken.values())

"""The network's gradients are right, and it tells toxic texts apart that it has not seen."""

import numpy as np
import pyarrow as pa

from bankwright.llm import toxicity, wordscan


def test_windows_cover_every_word():
    bounds = np.array([0, 0, 5, 29, 29 + 24, 200])
    first, size, text = toxicity.windows(bounds)
    for t in range(5):
        covered = {w for a, n, x in zip(first, size, text, strict=True) if x == t for w in range(a, a + n)}
        assert covered == set(range(bounds[t], bounds[t + 1]))


def test_gradients_match_differences():
    texts = next(wordscan.slices(pa.array(["a few words here", "one", "some more words that make a second longer text"])))
    ids, bounds = toxicity.inputs(texts)
    first, size, _ = toxicity.windows(bounds)
    label = np.array([0, 1, 0])
    net = toxicity.Network.fresh(1)
    net.p = {k: v.astype(np.float64) for k, v in net.p.items()}

    def loss():
        z = net.forward(ids, first, size).astype(float)
        return np.mean(np.log1p(np.exp(z)) - label * z)

    got = net.gradients(ids, first, size, label)
    for name in ("wf", "wb", "uf", "ub", "cf", "cb", "attend", "out", "bias"):
        values = net.p[name].reshape(-1)
        for i in range(0, len(values), 7):
            kept = values[i]
            values[i] = kept + 1e-2
            more = loss()
            values[i] = kept - 1e-2
            less = loss()
            values[i] = kept
            assert abs((more - less) / 2e-2 - got[name].reshape(-1)[i]) < 2e-4


def test_held_out_texts(spark, sf_large):
    """On enough texts that the result does not hang on a handful of toxic ones."""
    docs = spark.read.parquet(f"{sf_large}/documents.parquet")
    labels = spark.read.parquet(f"{sf_large}/labels.parquet")
    network = toxicity.fit(docs, labels, usable=labels["doc_id"] % 4 != 0)
    rows = toxicity.score_texts(docs, network, keep=["doc_id"]).join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    toxic, score = rows["toxic"] == 1, rows["toxicity"]
    better = np.mean([(score[toxic] > s).mean() for s in score[~toxic]])
    assert better > 0.93
    assert ((score >= 0.5) & ~toxic).sum() <= 0.05 * (~toxic).sum()
    assert ((score >= 0.5) & toxic).sum() > 0.7 * toxic.sum()


def test_odd_rows(spark, odd_docs, no_docs):
    network = toxicity.fit(odd_docs, spark.createDataFrame([(5, 1), (6, 0), (0, 1), (None, 1), (7, None)], "doc_id long, toxic int"))
    rows = toxicity.score_texts(odd_docs, network).collect()
    assert len(rows) == 11 and all(0 <= r.toxicity <= 1 for r in rows)
    assert toxicity.score_texts(no_docs, network).count() == 0


def test_long_texts_take_part_in_training(spark, monkeypatch):
    """Made-up texts: a label on a long text is learned from too."""
    monkeypatch.setattr(toxicity, "TRAINING_CHARS", 300)
    rows = [(i, ("vile foul " if i % 2 else "calm kind ") * (100 if i < 40 else 5)) for i in range(80)]
    labels = spark.createDataFrame([(i, i % 2) for i in range(40)], "doc_id long, toxic int")
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_texts(docs, toxicity.fit(docs, labels)).collect()}
    assert min(scores[i] for i in range(1, 80, 2)) > max(scores[i] for i in range(0, 80, 2))

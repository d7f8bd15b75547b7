"""Score texts for toxicity with a small bidirectional recurrent network.

A text is read in overlapping windows of words.  Each word enters as the sum
of learned vectors for the word itself and for the characters it begins and
ends with, so that unseen words built from known parts are understood.  A
gated recurrent network reads the window in both directions, attention pools
its states, and the window's score follows; a text scores as its worst window.

Labels mark whole texts, not windows.  In training, each text is therefore
represented by the windows that the network currently finds worst.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from . import wordscan
from .frames import with_arrow_columns

# Words in a window, and between the starts of two windows.
WINDOW = 24
STRIDE = 16
# Hashed vectors, their length, and the states of each direction.
VECTORS = 1 << 16
WIDTH = 12
STATES = 8
# Bytes at the beginning and at the end of a word that have vectors of their own.
BEGINNINGS = (4, 6, 8)
ENDINGS = (4,)
# Labelled texts used in training, at most, and the characters of each; of a longer one, a passage is used.
TRAINING_ROWS = 6_000
TRAINING_CHARS = 20_000
EPOCHS = 9
BATCH = 256


def inputs(texts: wordscan.Texts) -> tuple[np.ndarray, np.ndarray]:
    """Vector numbers of every word (one row each), and each text's first word."""
    w = wordscan.words(texts, wordscan.ALPHANUMERIC)
    hashed = wordscan.SpanHasher(texts.data)
    spans = [(w.start, w.end)]
    spans += [(w.start, np.minimum(w.end, w.start + n)) for n in BEGINNINGS]
    spans += [(np.maximum(w.start, w.end - n), w.end) for n in ENDINGS]
    ids = [(wordscan.mix(hashed(a, b) + np.uint64(k)) % np.uint64(VECTORS)).astype(np.int32) for k, (a, b) in enumerate(spans)]
    return np.stack(ids, axis=1), w.bounds


def windows(bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first word, words, text) of the overlapping windows that cover every text; texts without words have none."""
    counts = np.diff(bounds)
    n = np.where(counts > 0, 1 + np.maximum(0, -(-(counts - WINDOW) // STRIDE)), 0)
    text = np.repeat(np.arange(len(counts)), n)
    turn = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    # The last window ends with the text.
    inside = np.minimum(turn * STRIDE, np.maximum(counts[text] - WINDOW, 0))
    return bounds[text] + inside, np.minimum(counts[text], WINDOW), text


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


@dataclass
class Network:
    """Parameters by name; ``scale`` and ``shift`` turn the worst window's score into a probability."""

    p: dict[str, np.ndarray]
    scale: float = 1.0
    shift: float = 0.0

    @classmethod
    def fresh(cls, seed: int) -> Network:
        rng = np.random.default_rng(seed)
        p = {"vectors": rng.normal(0, 0.1, (VECTORS, WIDTH))}
        for way in "fb":
            p[f"w{way}"] = rng.normal(0, WIDTH**-0.5, (WIDTH, 3 * STATES))
            p[f"c{way}"] = np.zeros(3 * STATES)
            p[f"u{way}"] = rng.normal(0, STATES**-0.5, (STATES, 3 * STATES))
        p["attend"] = rng.normal(0, 0.3, 2 * STATES)
        p["out"] = rng.normal(0, 0.3, 2 * STATES)
        p["bias"] = np.array([-1.0])
        return cls({k: v.astype(np.float32) for k, v in p.items()})

    def _steps(self, first: np.ndarray, size: np.ndarray, way: str) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per step the word each window reads, and whether it still has one."""
        out = []
        for t in range(int(size.max(initial=0))):
            live = t < size
            step = np.minimum(t, size - 1)
            out.append((first + (step if way == "f" else size - 1 - step), live))
        return out

    def _run(self, x: np.ndarray, first: np.ndarray, size: np.ndarray, way: str, trace: list | None) -> list[np.ndarray]:
        """States after each step; ``trace`` receives what the way back needs."""
        gates, u = x @ self.p[f"w{way}"] + self.p[f"c{way}"], self.p[f"u{way}"]
        h = np.zeros((len(first), STATES), np.float32)
        states = []
        for word, live in self._steps(first, size, way):
            own, back = gates[word], h @ u
            zr = _sigmoid(own[:, : 2 * STATES] + back[:, : 2 * STATES])
            z, r = zr[:, :STATES], zr[:, STATES:]
            n = np.tanh(own[:, 2 * STATES :] + r * back[:, 2 * STATES :])
            new = n + z * (h - n)
            if not live.all():
                new = np.where(live[:, None], new, h)
            if trace is not None:
                trace.append((word, live, h, z, r, n, back[:, 2 * STATES :]))
            h = new
            states.append(h)
        return states

    def forward(self, ids: np.ndarray, first: np.ndarray, size: np.ndarray, trace: dict | None = None) -> np.ndarray:
        """The score of each window, before the logistic function."""
        if not len(first):
            return np.zeros(0, np.float32)
        vectors = self.p["vectors"]
        x = vectors[ids[:, 0]].copy()
        for k in range(1, ids.shape[1]):
            x += vectors[ids[:, k]]
        ways = {way: [] if trace is not None else None for way in "fb"}
        forth, back = (self._run(x, first, size, way, ways[way]) for way in "fb")
        steps = len(forth)
        live = np.arange(steps)[:, None] < size
        a, v = self.p["attend"], self.p["out"]
        # Step t backwards reads the word that step size - 1 - t reads forwards; each way attends over its own steps.
        scores, parts, weights = np.full(len(first), self.p["bias"][0], np.float32), [], []
        for states, half in ((forth, slice(0, STATES)), (back, slice(STATES, None))):
            h = np.stack(states)
            e = np.where(live, h @ a[half], -np.inf)
            e = np.exp(e - e.max(axis=0))
            e /= e.sum(axis=0)
            value = h @ v[half]
            scores += (e * value).sum(axis=0)
            parts.append((h, value))
            weights.append(e)
        if trace is not None:
            trace.update(x=x, ways=ways, parts=parts, weights=weights)
        return scores

    def gradients(self, ids: np.ndarray, first: np.ndarray, size: np.ndarray, label: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean logistic loss; those of the word vectors as a gradient per word.

        No two windows may share words, which holds for packed ones.
        """
        trace: dict = {}
        scores = self.forward(ids, first, size, trace)
        d = ((_sigmoid(scores) - label) / len(label)).astype(np.float32)
        g = {k: np.zeros_like(v) for k, v in self.p.items() if k != "vectors"}
        g["bias"][0] = d.sum()
        dx = np.zeros_like(trace["x"])
        for k, (way, half) in enumerate((("f", slice(0, STATES)), ("b", slice(STATES, None)))):
            (h, value), e = trace["parts"][k], trace["weights"][k]
            a, v, u, w = self.p["attend"][half], self.p["out"][half], self.p[f"u{way}"], self.p[f"w{way}"]
            dvalue = e * d
            de = e * (value - (e * value).sum(axis=0)) * d
            g["out"][half] = np.einsum("tbs,tb->s", h, dvalue)
            g["attend"][half] = np.einsum("tbs,tb->s", h, de)
            dh_all = dvalue[:, :, None] * v + de[:, :, None] * a
            dh = np.zeros_like(h[0])
            dgates = np.zeros((len(dx), 3 * STATES), np.float32)
            for t in range(len(h) - 1, -1, -1):
                word, live, before, z, r, n, hn = trace["ways"][way][t]
                dh = dh + dh_all[t]
                own = np.where(live[:, None], dh, 0)
                dn = own * (1 - z) * (1 - n * n)
                dz = own * (before - n) * z * (1 - z)
                dr = dn * hn * r * (1 - r)
                back = np.concatenate([dz, dr, dn * r], axis=1)
                g[f"u{way}"] += before.T @ back
                # A way reads every packed word once.
                dgates[word[live]] = np.concatenate([dz, dr, dn], axis=1)[live]
                dh = np.where(live[:, None], own * z + back @ u.T, dh)
            g[f"w{way}"] = trace["x"].T @ dgates
            g[f"c{way}"] = dgates.sum(axis=0)
            dx += dgates @ w.T
        g["x"] = dx
        return g

    def text_scores(self, texts: wordscan.Texts) -> np.ndarray:
        """The probability that each text is toxic; a text without words gets that of an empty window."""
        ids, bounds = inputs(texts)
        first, size, text = windows(bounds)
        worst = np.full(len(texts), self.p["bias"][0], np.float32)
        if len(first):
            starts = np.flatnonzero(np.diff(text, prepend=-1))
            worst[text[starts]] = np.maximum.reduceat(self.forward(ids, first, size), starts)
        return _sigmoid(self.scale * worst.astype(np.float64) + self.shift)


def _packed(ids: np.ndarray, first: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words of some windows end to end, and each one's first word among them."""
    start = np.cumsum(size) - size
    return ids[np.repeat(first - start, size) + np.arange(size.sum())], start


def _calibrate(score: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Scale and shift of a logistic fit of the labels on the worst windows' scores."""
    scale, shift = 1.0, 0.0
    for _ in range(50):
        p = _sigmoid(scale * score + shift)
        weight = p * (1 - p) + 1e-6
        a = np.array([[np.sum(weight * score * score) + 1, np.sum(weight * score)], [np.sum(weight * score), np.sum(weight) + 1e-3]])
        step = np.linalg.solve(a, [np.sum((label - p) * score) - (scale - 1), np.sum(label - p)])
        scale, shift = scale + step[0], shift + step[1]
        if np.abs(step).max() < 1e-6:
            break
    return float(np.clip(scale, 0.1, 10)), float(np.clip(shift, -20, 20))


def train(texts: list[str | None], label: np.ndarray, seed: int = 5, epochs: int = EPOCHS) -> Network:
    """Fit a network to labelled texts; without both labels it stays near its first state."""
    net = Network.fresh(seed)
    rng = np.random.default_rng(seed)
    label = np.asarray(label, np.float32)
    if not 0 < label.sum() < len(label):
        return net
    parts = [inputs(t) for t in wordscan.slices(pa.array(texts, pa.string()))]
    ids = np.concatenate([p[0] for p in parts])
    bounds = np.concatenate([[0], np.cumsum(np.concatenate([np.diff(p[1]) for p in parts]))])
    first, size, text = windows(bounds)
    starts = np.flatnonzero(np.diff(text, prepend=-1))
    ends = np.append(starts[1:], len(text))
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in net.p.items() if k != "vectors"}
    seen = np.full(VECTORS, 1e-6, np.float32)
    steps = 0

    def scores() -> np.ndarray:
        out = [net.forward(*_packed_part(k)) for k in range(0, len(first), 20_000)]
        return np.concatenate(out)

    def _packed_part(k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        words, start = _packed(ids, first[k : k + 20_000], size[k : k + 20_000])
        return words, start, size[k : k + 20_000]

    # Toxic texts are few; they come as often as others.
    toxic = label[text[starts]] == 1
    repeat = max(1, int((~toxic).sum() / max(toxic.sum(), 1) / 2))
    for epoch in range(epochs):
        score = scores() if epoch else rng.normal(size=len(first))
        worst = np.array([a + int(np.argmax(score[a:b])) for a, b in zip(starts, ends, strict=True)])
        chosen = [worst[~toxic], np.tile(worst[toxic], repeat)]
        if epoch < epochs // 2:
            # At first any window of a toxic text may be the one, and clean texts are clean throughout.
            at_random = starts + (rng.random(len(starts)) * (ends - starts)).astype(int)
            chosen += [at_random[~toxic], np.tile(at_random[toxic], repeat if epoch < 3 else 0)]
        order = rng.permutation(np.concatenate(chosen))
        for k in range(0, len(order), BATCH):
            own = order[k : k + BATCH]
            words, start = _packed(ids, first[own], size[own])
            g = net.gradients(words, start, size[own], label[text[own]])
            steps += 1
            for name, (m, v) in moment.items():
                m += 0.1 * (g[name] - m)
                v += 0.001 * (g[name] ** 2 - v)
                net.p[name] -= 0.01 * (m / (1 - 0.9**steps)) / (np.sqrt(v / (1 - 0.999**steps)) + 1e-8)
            flat = words.ravel()
            dx = np.repeat(g["x"], words.shape[1], axis=0)
            order_ = np.argsort(flat, kind="stable")
            edges = np.flatnonzero(np.diff(flat[order_], prepend=-1))
            rows = flat[order_][edges]
            change = np.add.reduceat(dx[order_], edges, axis=0)
            seen[rows] += (change**2).mean(axis=1)
            net.p["vectors"][rows] -= 0.05 * change / np.sqrt(seen[rows])[:, None]
    final = np.maximum.reduceat(scores(), starts).astype(np.float64)
    net.scale, net.shift = _calibrate(final, label[text[starts]].astype(np.float64))
    return net


def fit(docs: DataFrame, labels: DataFrame, *, doc_id: str = "doc_id", text: str = "text", usable: Column | None = None) -> Network:
    """Train on at most TRAINING_ROWS labelled texts, chosen by a hash of their id.

    Of a text over TRAINING_CHARS characters, a passage of that length is
    used, from a place that the hash chooses.

    ``labels`` has doc_id and toxic (0 or 1); ``usable`` is a condition on its
    rows that says which may be learned from.
    """
    rows = labels.where(F.lit(True) if usable is None else usable).select(F.col("doc_id").alias("_labelled"), F.col("toxic").alias("_toxic"))
    rows = rows.where("_labelled is not null and _toxic is not null")
    chosen = rows.orderBy(F.xxhash64("_labelled"), "_labelled", "_toxic").limit(TRAINING_ROWS)
    texts = docs.select(F.col(doc_id).alias("_id"), F.col(text).alias("_text"))
    sample = texts.join(F.broadcast(chosen), F.col("_id") == F.col("_labelled"))
    place = F.pmod(F.xxhash64("_id"), F.greatest(F.length("_text") - TRAINING_CHARS, F.lit(0)) + 1)
    sample = sample.where("_text is not null").withColumn("_text", F.substring("_text", place.cast("int") + 1, F.lit(TRAINING_CHARS)))
    data = sample.select("_id", "_text", "_toxic").toArrow().to_pandas().sort_values(["_id", "_toxic", "_text"])
    return train(data["_text"].tolist(), data["_toxic"].to_numpy())


def score_texts(df: DataFrame, network: Network, *, text: str = "text", keep: list[str] | None = None, name: str = "toxicity") -> DataFrame:
    """Add the probability, 0 to 1, that each whole text is toxic; null and empty texts are scored as empty windows."""
    model = df.sparkSession.sparkContext.broadcast(network)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        parts = [model.value.text_scores(t) for t in wordscan.slices(batch.column(text), 2 * wordscan.SLICE_BYTES)]
        return [pa.array(np.concatenate(parts), pa.float64())]

    return with_arrow_columns(df, [StructField(name, DoubleType())], compute, keep)

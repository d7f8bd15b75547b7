"""The queries over whole folders, column by column, against plain Python."""

import hashlib
import math
import re
import zlib

import pytest

from bankwright.llm import queries

SPACE = " \t\n\v\f\r"


def lower(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.fixture(scope="module")
def rows(spark, sf_small):
    def read(query):
        found = getattr(queries, query)(spark, sf_small).collect()
        by_id = {r[0]: r for r in found}
        assert len(by_id) == len(found)
        return by_id

    return read


def test_contamination(spark, sf_small, texts, rows):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    items = {}
    for r in spark.read.parquet(f"{sf_small}/benchmark.parquet").collect():
        w = words(r.text)
        for i in range(max(len(w) - 12, min(len(w), 1))):
            items.setdefault(tuple(w[i : i + 13]), set()).add(str(r.item_id))
    sizes = {len(k) for k in items}
    got = rows("benchmark_contamination")
    for doc, text in texts:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if ids := items.get(tuple(w[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= ids
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        assert tuple(got[doc]) == (doc, len(w), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(w))


def test_quality_counts(texts, rows):
    got = rows("quality_rules")
    for doc, text in texts:
        text = text or ""
        w = re.findall(r"[^\x20\x09-\x0D]+", text)
        triples = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        repeated = {i + k for i, t in enumerate(triples) if triples.count(t) > 1 for k in range(3)} if len(set(triples)) < len(triples) else set()
        lines = [x for x in text.split("\n") if x.strip(SPACE)]
        r = got[doc]
        assert tuple(r)[1:6] == (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert r.kept == (not r.base_failed and r.rule is None)


def test_mixture(texts, rows):
    got = rows("source_mixture")
    assert {d: r.size for d, r in got.items()} == {d: len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for d, t in texts}
    assert all(r.taken <= 2 * r.size and r.target <= 2 * r.source_size for r in got.values())


def test_toxicity(rows):
    got = rows("toxicity_scores")
    for doc, r in got.items():
        assert r.held_out == (zlib.crc32(str(doc).encode()) % 5 == 0)
        assert 0 <= r.score <= 1 and r.predicted == (r.score >= 0.5)


def test_secrets(texts, rows):
    got = rows("secret_spans")
    for doc, text in texts:
        text, spans = text or "", []
        for m in re.finditer(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", text, re.I | re.A):
            spans += [(m.start(), 0, f"assign:{m.start()}:{m.end()}")] * (len(m[1]) >= 8)
        for k, (kind, pattern, least) in enumerate((("access", "AKIA[A-Z0-9]+", 16), ("hex", "[0-9a-f]+", 32)), 1):
            spans += [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text) if len(m[0]) >= least]
        own = [s for _, _, s in sorted(spans)]
        r = got[doc]
        assert [r.n_assign, r.n_access, r.n_hex] == [sum(s.startswith(k) for s in own) for k in ("assign", "access", "hex")]
        assert r.base_sha256 == hashlib.sha256(",".join(own).encode()).hexdigest()
        assert set(own) <= set(r.spans.split(","))


def test_clusters(spark, sf_small, rows):
    got = rows("centroid_clusters")
    vectors = {}
    for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").collect():
        v = r.embedding
        if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v):
            vectors[r.vec_id] = [math.floor(64 * x) for x in v]
    assert got.keys() == vectors.keys()
    assert {r.inertia for r in got.values()} == {sum(r.distance for r in got.values())}
    for c in {r.cluster for r in got.values()}:
        own = [r for r in got.values() if r.cluster == c]
        assert {r.cluster_inertia for r in own} == {sum(r.distance for r in own)}
        assert len({r.centroid_sha256 for r in own}) == 1


def test_fingerprints(rows):
    got = rows("simhash_groups")
    prints = {d: int(r.fingerprint, 16) for d, r in got.items()}
    assert all(re.fullmatch("[0-9a-f]{16}", r.fingerprint) for r in got.values())
    near = {(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3}
    assert all(got[a].component_id == got[b].component_id <= a for a, b in near)
    assert all(got[r.component_id].component_id == r.component_id for r in got.values())

"""SimHash groups equal those of comparing all pairs of fingerprints."""

import random
import re

import numpy as np
import pytest
import xxhash

from bankwright.llm import simhash


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    size = min(3, len(words))
    shingles = [" ".join(words[i : i + size]) for i in range(len(words) - size + 1)] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute(prints):
    """The smallest index that chains of fingerprints at most three bits apart lead to."""
    values = np.array(prints, dtype=np.uint64)
    root = list(range(len(prints)))

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values[i + 1 :] ^ values[i]) <= 3) + i + 1:
            a, b = sorted((find(i), find(int(j))))
            root[b] = a
    return [find(i) for i in range(len(prints))]


def groups(spark, prints):
    """Group number by place, from the links between the distinct fingerprints."""
    signed = np.array(prints, dtype=np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame([(p,) for p in set(signed)], "fingerprint long").repartition(3)
    links = [tuple(r) for r in simhash.fingerprint_links(df).collect()]
    at = {}
    for i, p in enumerate(signed):
        at.setdefault(p, i)
    root = [at[p] for p in signed]

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        x, y = sorted((find(at[a]), find(at[b])))
        root[y] = x
    return [find(i) for i in range(len(prints))], len(links)


def near_values(n, spread, seed=1):
    """Made-up fingerprints: chains that drift by up to three bits, over ``spread`` low or all bits."""
    rng = random.Random(seed)
    out = [0, (1 << 64) - 1]
    while len(out) < n:
        p = rng.getrandbits(64)
        for _ in range(rng.randrange(1, 12)):
            out.append(p)
            for b in rng.sample(range(spread), rng.randrange(5)):
                p ^= 1 << b
    return out


@pytest.mark.parametrize("spread", [64, 12])
def test_links_equal_all_pairs(spark, spread):
    prints = near_values(1500, spread)
    assert groups(spark, prints)[0] == brute(prints)


def test_dense_group_in_split_cells(spark, monkeypatch):
    """Many fingerprints round one value: cells split, and links stay far below all pairs."""
    monkeypatch.setattr(simhash, "CELL_LIMIT", 200)
    monkeypatch.setattr(simhash, "LOOKUPS", 5000)
    rng = random.Random(7)
    centre = rng.getrandbits(64)
    prints = list({centre ^ sum(1 << b for b in rng.sample(range(40), rng.randrange(6))) for _ in range(1200)})
    found, links = groups(spark, prints)
    assert found == brute(prints)
    assert links < 60 * len(prints)


def test_fingerprints(odd_docs, texts, monkeypatch):
    monkeypatch.setattr(simhash, "PIECE_BYTES", 50)
    for _, text in texts[:100]:
        assert simhash.fingerprint((text or "").encode()) == plain_fingerprint(text)
    for row in odd_docs.collect():
        if len(row.text or "") < 10_000:
            assert simhash.fingerprint((row.text or "").encode()) == plain_fingerprint(row.text)


def test_whole_table(spark, sf_small, texts):
    prints = [plain_fingerprint(t) for _, t in texts]
    ids = [i for i, _ in texts]
    root = brute(prints)
    least = {}
    for i, r in zip(ids, root, strict=True):
        least[r] = min(i, least.get(r, i))
    want = {i: (p, least[r]) for i, p, r in zip(ids, prints, root, strict=True)}
    got = simhash.near_duplicates(spark.read.parquet(f"{sf_small}/documents.parquet")).collect()
    assert {r.doc_id: (r.fingerprint & (1 << 64) - 1, r.component_id) for r in got} == want


def test_odd_rows(spark, odd_docs, no_docs):
    repeated = odd_docs.union(odd_docs)
    got = simhash.near_duplicates(repeated).collect()
    assert len(got) == 22
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].component_id for i in (0, 1, 2)] == [0, 0, 0]
    assert by_id[5].component_id == by_id[6].component_id == 5
    assert simhash.near_duplicates(no_docs).count() == 0
    nameless = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (4, "a b c d"), (None, "x")], "doc_id long, text string")
    assert sorted(str(r.component_id) for r in simhash.near_duplicates(nameless).collect()) == ["4", "4", "4", "None"]

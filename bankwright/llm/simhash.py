"""Near duplicates by SimHash: fingerprints that differ in at most three of 64 bits, found exactly.

Two fingerprints at most three bits apart meet in the middle: some value is at
most two flips from one and one flip from the other.  So each fingerprint
stands for its variants within half the radius, and equal variants link:

1. Of the variants only those with an even number of set bits are needed.  An
   odd fingerprint has 64 of them (one flip), an even one 2,017 (itself and
   every two flips).
2. Variants are shuffled by their low bits, their cell.  A fingerprint is sent
   once to each cell that one of its variants lies in, and the task there makes
   those variants.  Cells that many fingerprints reach are split by further
   bits.
3. Inside a cell, all fingerprints that share a variant with an even
   fingerprint itself, or with an odd one, link to it.  Every such pair is
   verified, and a cell returns a spanning forest, never all pairs of a group.
"""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from ..session import ship_package
from .components import components
from .frames import stored, with_arrow_columns

SHINGLE = 3
SEED = 42
RADIUS = 3
# Long texts are read in pieces of about this many bytes.
PIECE_BYTES = 1_000_000
# Fingerprints of one cell, about, and the number from which a cell is split by further bits.
CELL = 5_000
CELL_LIMIT = 100_000
# Bits that one split of a cell adds.
SPLIT_BITS = 6
# Variants that a task looks up at a time.
LOOKUPS = 2_000_000

_SPACE = re.compile(rb"[ \t\n\v\f\r]")
_ONE = np.uint64(1)


def _word_pieces(text: bytes) -> Iterator[list[bytes]]:
    """The lower-cased words in order, in lists that start with the last SHINGLE - 1 words before them."""
    at, tail = 0, []
    while at < len(text):
        space = _SPACE.search(text, at + PIECE_BYTES)
        end = space.start() if space else len(text)
        words = tail + text[at:end].lower().split()
        yield words
        tail, at = words[-(SHINGLE - 1) :], end


def fingerprint(text: bytes) -> int:
    """The SimHash of a text's word shingles: each bit is set if over half of the shingle hashes set it."""
    ones, n, words = np.zeros(64, np.int64), 0, []
    for words in _word_pieces(text):
        if len(words) < SHINGLE:
            continue
        shingles = map(b" ".join, zip(*(itertools.islice(words, k, None) for k in range(SHINGLE)), strict=False))
        hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64, len(words) - SHINGLE + 1)
        ones += np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").reshape(-1, 64).sum(axis=0, dtype=np.int64)
        n += len(hashes)
    if not n:
        return xxhash.xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int.from_bytes(np.packbits(2 * ones > n, bitorder="little").tobytes(), "little")


def with_fingerprints(docs: DataFrame, text: str, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and ``fingerprint``, a long that holds the 64 bits."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        texts = batch.column(text).cast(pa.large_string()).cast(pa.large_binary())
        found = np.fromiter((fingerprint(t.as_py() or b"") for t in texts), np.uint64, len(texts))
        return [pa.array(found.view(np.int64))]

    return with_arrow_columns(docs, [StructField("fingerprint", LongType())], compute, keep)


def _flips(bits: range, most: int) -> list[np.ndarray]:
    """The masks that flip exactly 0, 1, ... ``most`` of the given bits."""
    single = _ONE << np.array(bits, dtype=np.uint64)
    i, j = np.triu_indices(len(single), 1)
    return [np.zeros(1, np.uint64), single, single[i] | single[j]][: most + 1]


def _low(depth: int) -> np.uint64:
    return np.uint64((1 << depth) - 1)


def reach(prints: np.ndarray, cells: np.ndarray, depth: int, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, cell) for each cell of ``depth + bits`` bits, inside the row's own one, that a variant of the row lies in."""
    used = np.bitwise_count((prints ^ cells) & _low(depth))
    left = np.where(np.bitwise_count(prints) % 2, 1, 2) - used
    rows, found = [], []
    for flips, masks in enumerate(_flips(range(depth, depth + bits), 2)):
        able = np.flatnonzero(left >= flips)
        own = cells[able] | (prints[able] & (_low(depth + bits) ^ _low(depth)))
        rows.append(np.repeat(able, len(masks)))
        found.append((own[:, None] ^ masks).ravel())
    return np.concatenate(rows), np.concatenate(found)


class _Forest:
    """Trees of linked rows; each row points at its tree's least row."""

    def __init__(self, n: int):
        self.root = np.arange(n)

    def link(self, a: np.ndarray, b: np.ndarray) -> None:
        while True:
            x, y = self.root[a], self.root[b]
            apart = x != y
            if not apart.any():
                return
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            self.root[np.maximum(x, y)] = np.minimum(x, y)
            while (self.root != self.root[self.root]).any():
                self.root = self.root[self.root]


def cell_links(prints: np.ndarray, cell: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of the distinct ``prints`` that connect all those which links with a variant in the cell connect."""
    low = _low(depth)
    inside = (prints & ~low) | (np.uint64(cell) & low)
    used = np.bitwise_count(prints ^ inside)
    odd = np.bitwise_count(prints) % 2 == 1
    _, single, double = _flips(range(depth, 64), 2)
    forest = _Forest(len(prints))

    def link(a: np.ndarray, b: np.ndarray) -> None:
        near = np.bitwise_count(prints[a] ^ prints[b]) <= RADIUS
        forest.link(a[near], b[near])

    # Centres: even fingerprints themselves, and the variants of odd ones.
    even, done, open_ = (np.flatnonzero(x) for x in (~odd & (used == 0), odd & (used == 1), odd & (used == 0)))
    keys = np.concatenate([inside[even], inside[done], (inside[open_][:, None] ^ single).ravel()])
    owner = np.concatenate([even, done, np.repeat(open_, len(single))])
    order = np.argsort(keys)
    keys, owner = keys[order], owner[order]
    if not len(keys):
        return owner, owner
    same = np.flatnonzero(keys[1:] == keys[:-1])
    link(owner[same], owner[same + 1])

    def look_up(rows: np.ndarray, variants: np.ndarray) -> None:
        at = np.minimum(np.searchsorted(keys, variants), len(keys) - 1)
        hit = np.flatnonzero(keys[at] == variants)
        link(rows[hit], owner[at[hit]])

    # Even fingerprints two flips away from a centre; the flips not used to reach the cell are made here.
    for flips, masks in ((2, np.zeros(1, np.uint64)), (1, single), (0, double)):
        rows = np.flatnonzero(~odd & (used == flips))
        step = max(1, LOOKUPS // max(1, len(masks)))
        for i in range(0, len(rows) if len(masks) else 0, step):
            part = rows[i : i + step]
            # Sorted variants are looked up faster.
            look_up(np.repeat(part, len(masks)), np.sort(inside[part][:, None] ^ masks, axis=1).ravel())
    linked = np.flatnonzero(forest.root != np.arange(len(prints)))
    return linked, forest.root[linked]


def _spread(cells: DataFrame, depth: int, bits: int) -> DataFrame:
    """(cell, fingerprint) one level deeper."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, prints = (c.to_numpy(zero_copy_only=False).view(np.uint64) for c in batch.columns)
            for i in range(0, len(prints), 2_000):
                rows, found = reach(prints[i : i + 2_000], own[i : i + 2_000], depth, bits)
                columns = [found.view(np.int64), prints[i : i + 2_000][rows].view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["cell", "fingerprint"])

    return cells.select("cell", "fingerprint").mapInArrow(run, "cell long, fingerprint long")


def _cell_joins(cells: DataFrame, depth: int) -> DataFrame:
    def join(table: pa.Table) -> pa.Table:
        prints = np.unique(table["fingerprint"].to_numpy()).view(np.uint64)
        a, b = cell_links(prints, table["cell"][0].as_py() & ((1 << 64) - 1), depth)
        return pa.table({"a": pa.array(prints[a].view(np.int64)), "b": pa.array(prints[b].view(np.int64))})

    return cells.groupBy("cell").applyInArrow(join, "a long, b long")


def fingerprint_links(prints: DataFrame) -> DataFrame:
    """Links (a, b) that connect exactly the distinct ``fingerprint`` values which chains of near ones connect."""
    ship_package(prints.sparkSession)
    bits = min(24, max(4, (prints.count() // CELL).bit_length() + 2))
    cells = _spread(prints.select(F.lit(0).cast("long").alias("cell"), "fingerprint"), 0, bits)
    depth, links = bits, None
    while True:
        cells = stored(cells, "fingerprint-cells")
        large = cells.groupBy("cell").count().where(F.col("count") > CELL_LIMIT).select("cell")
        split = depth + SPLIT_BITS < 64 and not large.isEmpty()
        found = _cell_joins(cells.join(large, "cell", "left_anti") if split else cells, depth)
        links = found if links is None else links.unionByName(found)
        if not split:
            return links
        cells = _spread(cells.join(large, "cell", "left_semi"), depth, SPLIT_BITS)
        depth += SPLIT_BITS


def near_duplicates(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, fingerprint, component_id) for every row of ``docs``; the fingerprint is a long.

    Words are runs of non-space characters, with A-Z lower-cased; the
    fingerprint is taken over all shingles of three words, repeats included.
    Fewer words make one shingle.  A text without words, or null, has the
    fingerprint zero and links like any other.  ``component_id`` is the
    smallest id that links lead to.  Rows that repeat an id are each judged
    and returned; a row with a null id keeps null only where no row of its
    group has an id.  An empty table gives an empty result.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    rows = stored(with_fingerprints(rows, "text", ["doc_id"]), "fingerprints")
    prints = stored(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    roots = components(fingerprint_links(prints))
    # Copies are one row from here on; only the last join sees all documents.
    keyed = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").withColumn("key", F.coalesce("root", "fingerprint"))
    least = keyed.groupBy("key").agg(F.min("first").alias("component_id"))
    found = keyed.join(least, "key").select("fingerprint", "component_id")
    return rows.join(found, "fingerprint").select("doc_id", "fingerprint", "component_id")

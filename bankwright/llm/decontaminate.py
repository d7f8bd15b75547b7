"""Remove benchmark passages from training texts.

The benchmark's word windows form a hash set that every task receives.  The
tasks slide windows over the words of each text, look their hashes up in the
set, and compare the words of each hit with the benchmark's own before it
counts.  A benchmark too large for one set is taken in blocks of bounded
size, and the hits of a block are stored before the next block is sent out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField

from . import wordscan
from .frames import free_name, stored, with_arrow_columns

# Words in a window.
WINDOW = 13
# Benchmark text, in bytes, whose windows are broadcast at once.
BLOCK_BYTES = 8_000_000
# A text is contaminated when windows cover at least one word in this many.
ONE_IN = 20
_BITS = np.uint64((1 << 22) - 1)


@dataclass
class WindowSet:
    """Windows of one size: sorted hashes, a bitmap that rules most texts' windows out, words and items by hash."""

    hashes: np.ndarray
    maybe: np.ndarray
    items: dict[int, dict[bytes, set[str]]] = field(default_factory=dict)


def _window_bytes(texts: wordscan.Texts, w: wordscan.Words, at: int, size: int) -> bytes:
    data = texts.data
    return b" ".join(data[w.start[k] : w.end[k]].tobytes().lower() for k in range(at, at + size))


def build_window_sets(items: list[tuple[str | None, str | None]], window: int = WINDOW) -> dict[int, WindowSet]:
    """The windows of the (item id, text) rows by size; an item with fewer than ``window`` words is one window."""
    found: dict[int, dict[int, dict[bytes, set[str]]]] = {}
    at = 0
    for texts in wordscan.slices(pa.array([t for _, t in items], pa.string())):
        w = wordscan.words(texts, wordscan.ALPHANUMERIC)
        hashes = wordscan.span_hashes(texts.data, w.start, w.end)
        for i, n in enumerate(w.counts):
            size = min(window, int(n))
            if size:
                own = wordscan.window_hashes(hashes[w.bounds[i] : w.bounds[i + 1]], size)
                for k, h in enumerate(own.tolist()):
                    ids = found.setdefault(size, {}).setdefault(h, {}).setdefault(
                        _window_bytes(texts, w, int(w.bounds[i]) + k, size), set()
                    )
                    if items[at + i][0] is not None:
                        ids.add(items[at + i][0])
        at += len(texts)
    sets = {}
    for size, by_hash in found.items():
        hashes = np.array(sorted(by_hash), dtype=np.uint64)
        maybe = np.zeros(int(_BITS) + 1, dtype=bool)
        maybe[hashes & _BITS] = True
        sets[size] = WindowSet(hashes, maybe, by_hash)
    return sets


def scan(texts: wordscan.Texts, sets: dict[int, WindowSet]) -> tuple[np.ndarray, np.ndarray, list[set[str]], wordscan.Words]:
    """Per text its number of words and the items found; per word whether a window covers it."""
    w = wordscan.words(texts, wordscan.ALPHANUMERIC)
    hashes = wordscan.span_hashes(texts.data, w.start, w.end)
    edges = np.zeros(len(w.start) + 1, dtype=np.int64)
    items: list[set[str]] = [set() for _ in range(len(texts))]
    for size, known in sets.items():
        at = wordscan.windows_within(w, size)
        own = wordscan.window_hashes(hashes, size)[at]
        likely = known.maybe[own & _BITS]
        at, own = at[likely], own[likely]
        place = np.minimum(np.searchsorted(known.hashes, own), len(known.hashes) - 1)
        same = known.hashes[place] == own
        for k, h in zip(at[same].tolist(), own[same].tolist(), strict=True):
            ids = known.items[h].get(_window_bytes(texts, w, k, size))
            if ids is not None:
                edges[k] += 1
                edges[k + size] -= 1
                items[w.doc[k]] |= ids
    return w.counts, np.cumsum(edges[:-1]) > 0, items, w


def _blocks(benchmark: DataFrame, item_id: str, text: str, block_bytes: int) -> Iterator[list[tuple[str | None, str | None]]]:
    """The benchmark's rows on the driver, one bounded block after another."""
    rows = benchmark.select(F.col(item_id).cast("string").alias("i"), F.col(text).alias("t")).where("t is not null")
    total = rows.agg(F.sum(F.octet_length("t"))).first()[0] or 0
    n = max(1, math.ceil(total / block_bytes))
    for b in range(n):
        part = rows if n == 1 else rows.where(F.pmod(F.xxhash64("i", "t"), F.lit(n)) == b)
        yield [tuple(r) for r in part.collect()]


def benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    keep: list[str] | None = None,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
    names: tuple[str, str, str] = ("n_words", "hit_runs", "hit_items"),
) -> DataFrame:
    """Add, per row of ``docs``, the word count, the runs of hit words and the benchmark items found.

    Words are runs of a-z, 0-9 and characters beyond ASCII, with A-Z
    lower-cased.  ``hit_runs`` lists start, end (exclusive), start, end, ...
    as word numbers in ascending order.  A null or empty text has no words
    and no hits.  Items without an id count for hits and are not listed; items
    without words find nothing.  Repeated rows are each judged by themselves.
    """
    spark = docs.sparkSession
    count, runs, found = names
    keep = list(docs.columns if keep is None else keep)
    fields = [
        StructField(count, LongType()),
        StructField(runs, ArrayType(IntegerType())),
        StructField(found, ArrayType(StringType())),
    ]
    out = docs
    blocks = _blocks(benchmark, item_id, item_text, block_bytes)
    block = next(blocks)
    first = True
    while block is not None:
        following = next(blocks, None)
        sets = spark.sparkContext.broadcast(build_window_sets(block, window))

        def compute(batch: pa.RecordBatch, sets=sets, first=first) -> list[pa.Array]:
            counts, all_runs, all_items = [], [], []
            for texts in wordscan.slices(batch.column(text)):
                n_words, hit, items, w = scan(texts, sets.value)
                counts.append(n_words)
                for i in range(len(texts)):
                    own = hit[w.bounds[i] : w.bounds[i + 1]]
                    row = texts.first + i
                    if not first:
                        own = own.copy()
                        before = batch.column(runs)[row].as_py()
                        for a, b in zip(before[::2], before[1::2], strict=True):
                            own[a:b] = True
                        items[i] |= set(batch.column(found)[row].as_py())
                    all_runs.append(np.flatnonzero(np.diff(own.astype(np.int8), prepend=0, append=0)) if own.any() else [])
                    all_items.append(sorted(items[i]))
            return [
                pa.array(np.concatenate(counts), pa.int64()),
                pa.array(all_runs, pa.list_(pa.int32())),
                pa.array(all_items, pa.list_(pa.string())),
            ]

        carried = keep if following is None else list(dict.fromkeys([*keep, text]))
        out = with_arrow_columns(out, fields, compute, carried)
        if following is not None:
            out = stored(out, "benchmark-hits")
        block, first = following, False
    return out


def hit_words(runs: Column) -> Column:
    """Words covered by runs given as start, end, start, end, ..."""
    signed = F.transform(runs, lambda x, i: F.when(i % 2 == 1, x).otherwise(-x).cast("long"))
    return F.aggregate(signed, F.lit(0).cast("long"), lambda a, x: a + x)


def is_contaminated(n_words: Column, n_hit: Column, one_in: int = ONE_IN) -> Column:
    """True where benchmark windows cover at least one word in ``one_in``."""
    return (n_hit > 0) & (n_hit * one_in >= n_words)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, *, text: str = "text", one_in: int = ONE_IN) -> DataFrame:
    """The rows of ``docs`` that are not contaminated, with their columns unchanged."""
    names = tuple(free_name(docs, f"_{n}") for n in ("n_words", "hit_runs", "hit_items"))
    hits = benchmark_hits(docs, benchmark, text=text, names=names)
    return hits.where(~is_contaminated(F.col(names[0]), hit_words(F.col(names[1])), one_in)).select(*docs.columns)


def cut_spans(docs: DataFrame, benchmark: DataFrame, *, text: str = "text") -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; rows without hits are unchanged."""
    names = tuple(free_name(docs, f"_{n}") for n in ("n_words", "hit_runs", "hit_items"))
    hits = benchmark_hits(docs, benchmark, text=text, names=names)
    cut = free_name(hits, "_cut")

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        kept = []
        for texts in wordscan.slices(batch.column(text)):
            w = wordscan.words(texts, wordscan.ALPHANUMERIC)
            for i in range(len(texts)):
                row = texts.first + i
                runs = batch.column(names[1])[row].as_py()
                if not runs:
                    kept.append(batch.column(text)[row].as_py())
                    continue
                at, parts, base = int(texts.offsets[i]), [], int(w.bounds[i])
                for a, b in zip(runs[::2], runs[1::2], strict=True):
                    parts.append(texts.data[at : w.start[base + a]].tobytes())
                    at = int(w.end[base + b - 1])
                parts.append(texts.data[at : texts.offsets[i + 1]].tobytes())
                kept.append(b"".join(parts).decode("utf-8"))
        return [pa.array(kept, pa.string())]

    out = with_arrow_columns(hits, [StructField(cut, StringType())], compute)
    return out.select(*[F.col(cut).alias(c) if c == text else F.col(c) for c in docs.columns])

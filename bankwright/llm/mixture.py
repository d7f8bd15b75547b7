"""Mix sources of text to target weights, in fixed-length blocks.

The words of a source lie end to end and are cut into blocks of equal length.
Output shards get a multinomial number of blocks from each source; the slots
they fill are numbered per source and mapped to blocks by a pseudorandom
permutation of the block numbers, a new one for each pass over the source.
Slots and blocks meet in a join on that number, so the mix is drawn from the
whole source without sorting or collecting it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField

from ..session import ship_package
from . import wordscan
from .frames import free_name, stored, with_arrow_columns

# Words in a block.
BLOCK_WORDS = 64
# Weights of the sources in order of their names, repeated; a source without a name comes last.
WEIGHTS = (3.0, 1.0, 2.0)
# Size of the mix as a share of all words, and passes over one source at most.
GROWTH = 1.5
MAX_PASSES = 2
# Blocks in an output shard, at most, and shards, at least.
SHARD_BLOCKS = 1 << 20
LEAST_SHARDS = 8
# Rows that are laid end to end in one task, about.
CHUNK_ROWS = 5_000


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, most: float = MAX_PASSES) -> np.ndarray:
    """Share ``total`` by weight; no source gets over ``most`` times its size, and others share what it leaves."""
    size, weight = np.asarray(sizes, dtype=float), np.asarray(weights, dtype=float)
    out, full = np.zeros(len(size)), np.zeros(len(size), dtype=bool)
    while not full.all():
        rest = total - most * size[full].sum()
        out = np.where(full, most * size, rest * weight / weight[~full].sum())
        over = ~full & (out > most * size)
        if not over.any():
            return out
        full |= over
    return most * size


def shard_draws(slots: np.ndarray, shards: int, seed: int) -> np.ndarray:
    """Blocks of each source (columns) in each shard (rows): multinomial draws that use every slot up.

    Each shard draws by what the sources have left, so that the columns add
    up to ``slots``; what a draw takes beyond a source's rest goes to the
    sources that have most left.
    """
    rng = np.random.default_rng(seed)
    left = slots.astype(np.int64).copy()
    out = np.zeros((shards, len(slots)), dtype=np.int64)
    for k in range(shards):
        wanted = math.ceil(left.sum() / (shards - k))
        if wanted:
            drawn = np.minimum(rng.multinomial(wanted, left / left.sum()), left)
            while (missing := wanted - int(drawn.sum())) > 0:
                spare = left - drawn
                s = int(np.argmax(spare))
                drawn[s] += min(missing, int(spare[s]))
            out[k] = drawn
            left -= drawn
    return out


def permuted(index: np.ndarray, size: int, key: int) -> np.ndarray:
    """Each index below ``size`` mapped by a pseudorandom permutation of range(size): a Feistel network, walked until inside."""
    half = np.uint64(max(1, (max(size - 1, 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)
    keys = np.random.default_rng(key).integers(1, 1 << 62, 4, dtype=np.uint64)
    out = index.astype(np.uint64)
    todo = np.arange(len(out))
    while len(todo):
        x = out[todo]
        left, right = x >> half, x & mask
        for k in keys:
            left, right = right, left ^ (wordscan.mix(right + k) & mask)
        x = (left << half) | right
        out[todo] = x
        todo = todo[x >= size]
    return out.astype(np.int64)


def _laid_out(sized: DataFrame) -> DataFrame:
    """Add ``start``: the words of the row's source that come before it, in an order fixed by ids and texts.

    Rows are dealt to chunks by a hash; sums run inside a chunk, and over the
    few totals of the chunks, so that one large source is spread over tasks.
    """
    chunks = max(1, math.ceil(sized.count() / CHUNK_ROWS))
    rows = sized.withColumn("chunk", F.pmod(F.xxhash64("id.doc_id", "id.text_hash"), F.lit(chunks)))
    before = Window.partitionBy("s", "chunk").orderBy("id", "size").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum("size").over(before), F.lit(0)))
    totals = rows.groupBy("s", "chunk").agg(F.sum("size").alias("total"))
    before = Window.partitionBy("s").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("s", "chunk", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("offset"))
    return rows.join(totals, ["s", "chunk"]).select("id", "s", "size", (F.col("offset") + F.col("inside")).alias("start"))


def _slots(spark, blocks: np.ndarray, slots: np.ndarray, seed: int) -> DataFrame:
    """(shard, s, block) for every slot of the mix."""
    ship_package(spark)
    shards = max(LEAST_SHARDS, math.ceil(int(slots.sum()) / SHARD_BLOCKS))
    draws = shard_draws(slots, shards, seed)
    first = np.cumsum(draws, axis=0) - draws
    shard, s = np.nonzero(draws)
    plan = pd.DataFrame({"shard": shard, "s": s, "first": first[shard, s], "n": draws[shard, s], "blocks": blocks[s]}).astype("int64")

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, s, first, n, blocks in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                slot = np.arange(first, first + n)
                for turn in range(first // blocks, (first + n - 1) // blocks + 1):
                    own = slot[slot // blocks == turn] - turn * blocks
                    block = permuted(own, blocks, seed + 1_000_003 * s + turn + 1)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(own), shard)), pa.array(np.full(len(own), s)), pa.array(block)], names=["shard", "s", "block"]
                    )

    schema = "shard long, s long, first long, n long, blocks long"
    planned = spark.createDataFrame(plan, schema) if len(plan) else spark.createDataFrame([], schema)
    return planned.repartition(F.col("shard"), F.col("s")).mapInArrow(fill, "shard long, s long, block long")


def mix(
    docs: DataFrame,
    *,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: Sequence[float] = WEIGHTS,
    growth: float = GROWTH,
    block_words: int = BLOCK_WORDS,
    seed: int = 11,
) -> tuple[DataFrame, DataFrame]:
    """The mix as (sizes, pieces).

    ``sizes`` has a row per row of ``docs``: doc_id, row (a number of its own,
    since ids may repeat or be null), size (its words), source_size and target
    (of its source, in words).  ``pieces`` says which words the mix takes:
    doc_id, row, shard, block, first (its first word in the document), n
    (words) and times; a document of which nothing is taken has no row there.  Null and empty texts have size 0 and rows without a source
    form a source of their own.  One row per source goes through the driver.
    The same input gives the same mix.
    """
    spark = docs.sparkSession

    def size(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array(np.concatenate([wordscan.words(t).counts for t in wordscan.slices(batch.column("text"))]), pa.int64())]

    texts = docs.select(
        F.col(doc_id).alias("doc_id"), F.xxhash64(F.col(text)).alias("text_hash"), F.col(source).alias("source"), F.col(text).alias("text")
    )
    counted = with_arrow_columns(texts, [StructField("size", LongType())], size, ["doc_id", "text_hash", "source"])
    # Only equal rows are told apart by their number, so the mix does not depend on how the table is split.
    key = F.struct("doc_id", "text_hash", F.monotonically_increasing_id().alias("row"))
    sized = stored(counted.select(key.alias("id"), "source", "size"), "mixture-sizes")
    totals = [tuple(r) for r in sized.groupBy("source").agg(F.sum("size")).collect()]
    totals.sort(key=lambda r: (r[0] is None, (r[0] or "").encode("utf-8")))
    sizes = np.array([n for _, n in totals], dtype=np.int64)
    target = targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], growth * float(sizes.sum()))
    listed = spark.createDataFrame(
        [(name, i, int(n), float(t)) for i, ((name, n), t) in enumerate(zip(totals, target, strict=True))],
        "name string, s long, source_size long, target double",
    )
    rows = sized.join(F.broadcast(listed), sized["source"].eqNullSafe(F.col("name")))
    report = rows.select("id.doc_id", "id.row", "size", "source_size", "target")

    blocks = -(-sizes // block_words)
    # A source's blocks average a little under the full length, as its last one is short.
    slots = np.round(target * blocks / np.maximum(sizes, 1)).astype(np.int64)
    picks = _slots(spark, blocks, slots, seed).groupBy("s", "block").agg(F.count("*").alias("times"), F.min("shard").alias("shard"))
    # The planner judges the slots by the short plan they come from; once stored, their true size decides how to join.
    picks = stored(picks, "mixture-picks")
    laid = _laid_out(rows.where("size > 0").select("id", "s", "size"))
    block = F.explode(F.sequence(F.floor(F.col("start") / block_words), F.floor((F.col("start") + F.col("size") - 1) / block_words)))
    cut = laid.select("id", "s", "start", "size", block.alias("block"))
    first = F.greatest(F.col("block") * block_words, F.col("start"))
    last = F.least((F.col("block") + 1) * block_words, F.col("start") + F.col("size"))
    cut = cut.select("id", "s", "block", (first - F.col("start")).alias("first"), (last - first).alias("n"))
    pieces = cut.join(picks, ["s", "block"]).select("id.doc_id", "id.row", "shard", "block", "first", "n", "times")
    return report, pieces


def mixed_documents(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", source: str = "source", n_chars: str = "n_chars") -> DataFrame:
    """The mix as documents, with the columns of ``docs``.

    A document comes once for each pass that took words of it, with the words
    of that pass in ``text``; a whole document keeps its text as it was, and
    pieces that do not adjoin are joined by a line break.  ``n_chars``, where
    there is such a column, is counted anew.  Documents of which nothing was
    taken are left out.  Ids may repeat or be null.
    """
    number, own, runs, turn, made = (free_name(docs, n) for n in ("_number", "_taken_id", "_runs", "_pass", "_mixed"))
    if docs.where(F.col(doc_id).isNull()).isEmpty() and docs.groupBy(doc_id).count().where("count > 1").isEmpty():
        numbered, number = docs, doc_id
    else:
        numbered = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    _, pieces = mix(numbered, doc_id=number, text=text, source=source)
    passes = pieces.select("doc_id", "first", "n", F.explode(F.sequence(F.lit(1).cast("long"), "times")).alias(turn))
    passes = passes.groupBy(F.col("doc_id").alias(own), turn).agg(F.sort_array(F.collect_list(F.struct("first", "n"))).alias(runs))
    taken = numbered.join(passes, numbered[number] == F.col(own))

    def cut(batch: pa.RecordBatch) -> list[pa.Array]:
        out = []
        for texts in wordscan.slices(batch.column(text)):
            w = wordscan.words(texts)
            for i in range(len(texts)):
                wanted = np.zeros(int(w.counts[i]) + 2, dtype=np.int8)
                for run in batch.column(runs)[texts.first + i].as_py():
                    wanted[run["first"] + 1 : run["first"] + run["n"] + 1] = 1
                edges = np.flatnonzero(np.diff(wanted)).reshape(-1, 2) + w.bounds[i]
                if len(edges) == 1 and edges[0, 1] - edges[0, 0] == w.counts[i]:
                    out.append(texts.text(i))
                else:
                    out.append("\n".join(texts.data[w.start[a] : w.end[b - 1]].tobytes().decode("utf-8") for a, b in edges))
        return [pa.array(out, pa.string())]

    mixed = with_arrow_columns(taken, [StructField(made, StringType())], cut, [c for c in taken.columns if c != text])
    columns = {text: F.col(made)}
    if n_chars in docs.columns:
        columns[n_chars] = F.length(made).cast(docs.schema[n_chars].dataType)
    return mixed.select(*[columns.get(c, F.col(c)).alias(c) for c in docs.columns])

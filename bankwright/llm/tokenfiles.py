"""Write texts as token ids to ORC files, and read them back.

The files hold the documents in ascending order of their id, so that a range
of ids lies in few stripes: a reader skips the others by the stripe and row
index statistics, and single ids by Bloom filters.  Token ids are integer
lists, which ORC stores run-length encoded.  Stripes can be read in parallel.
"""

from __future__ import annotations

import json
import os
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from ..session import ship_package
from . import wordscan
from .frames import with_arrow_columns

FILE_COLUMNS = "shard int, doc_id long, start long, n_tokens long, ids array<int>"
# Id that ends every document.
END = 2
# Bytes of text that one file is made from, about.
FILE_BYTES = 32_000_000
# Words whose ids a Python worker remembers, at most; then it starts anew.
REMEMBERED = 700_000
# Bytes of text that a worker holds as single words at a time, about.
SPLIT_AT_ONCE = 500_000
# New words in one call of the tokenizer, which needs much memory for each.
LEARNED_AT_ONCE = 4_000

_SPLIT_ONLY_BY_PYTHON = "\x1c\x1d\x1e\x1f"
_MARK = "\x01"

# The pieces that many tokenizers cut lower-case text into.  A run of letters always ends where a symbol follows.
_PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LATIN = [chr(c) for c in range(256)]
_LOWER = "".join(_LATIN).lower().encode("latin-1")
# 1 for letters, 2 for symbols, 0 for digits and white space.
_KINDS = bytes(1 if c.isalpha() else 2 if regex.fullmatch(r"[^\s\p{L}\p{N}]", c) else 0 for c in _LATIN)


def _encodes_pieces(steps: dict) -> bool:
    """Whether a tokenizer only lower-cases Latin text, cuts it by the pattern above and encodes the pieces' bytes."""
    normal = (steps["normalizer"] or {}).get("normalizers", [])
    cut = (steps["pre_tokenizer"] or {}).get("pretokenizers", [])
    return (
        {"type": "Lowercase"} in normal
        and not {n["type"] for n in normal} - {"NFC", "Replace", "Lowercase"}
        and all(n["pattern"] == {"Regex": r"\s+"} for n in normal if n["type"] == "Replace")
        and [c["type"] for c in cut] == ["Split", "ByteLevel"]
        and (cut[0]["pattern"], cut[0]["behavior"], cut[0]["invert"]) == ({"Regex": _PIECES}, "Removed", True)
        and not (cut[1]["use_regex"] or cut[1]["add_prefix_space"])
    )


class _Words(dict):
    """Remembered ids of words, as bytes; those of a lower-case Latin word are found when it is first asked for."""

    def __init__(self, tokenizer, remembered: int):
        from tokenizers import pre_tokenizers

        as_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str
        self._characters = {ord(c): as_bytes(c)[0][0] for c in _LATIN}
        self._model, self._remembered, self._cut = tokenizer.model, remembered, regex.compile(_PIECES).findall

    def __missing__(self, word: str) -> bytes:
        self.make_room(1)
        pieces = [word] if word.isalpha() else self._cut(word)
        tokens = [t.id for piece in pieces for t in self._model.tokenize(piece.translate(self._characters))]
        ids = self[word] = array("I", tokens).tobytes()
        return ids

    def make_room(self, words: int) -> bool:
        """Forget all words if so many more would be too many; tell whether that was so."""
        full = len(self) + words > self._remembered
        if full:
            self.clear()
        return full


class WordEncoder:
    """Token ids of whole texts, by a tokenizer that never joins text across white space.

    Such a tokenizer gives a word the same ids wherever it stands, so each
    distinct word is encoded once and remembered.  New words are encoded
    together, parted by a mark that becomes one id of its own.  Where the
    tokenizer allows it, texts in Latin-1 are lower-cased and cut before the
    symbols that follow a letter first, which leaves fewer distinct words.
    """

    def __init__(self, definition: str, remembered: int | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._known = _Words(self._tokenizer, remembered or REMEMBERED)
        steps = json.loads(definition)
        self._by_pieces = _encodes_pieces(steps)
        # Tokens that the tokenizer finds in a text before it changes or cuts anything.
        self._added = [t["content"].lower().encode() for t in steps["added_tokens"]]
        mark = self._plain(_MARK)
        sample = "it's 12 Cafés, (Áb)\n\n don't"
        joined = [i for w in sample.split() for i in self._plain(w)]
        # Tokenizers that keep white space encode every text as a whole.
        self._mark = mark[0] if len(mark) == 1 and joined == self._plain(sample) else None

    def _plain(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def _latin_words(self, text: str) -> list[str] | None:
        """Lower-case words of a text in Latin-1, cut before symbols that follow a letter; None for other texts."""
        try:
            data = text.encode("latin-1").translate(_LOWER)
        except UnicodeEncodeError:
            return None
        if any(a in data for a in self._added):
            return None
        kinds = np.frombuffer(data.translate(_KINDS), np.uint8)
        cuts = np.flatnonzero((kinds[:-1] == 1) & (kinds[1:] == 2)) + 1
        return np.insert(np.frombuffer(data, np.uint8), cuts, ord(" ")).tobytes().decode("latin-1").split()

    def _learn(self, words: set[str]) -> None:
        """Remember the ids of all ``words``."""
        new = words.difference(self._known)
        if new and self._known.make_room(len(new)):
            new = words
        new = list(new)
        for k in range(0, len(new), LEARNED_AT_ONCE):
            part = new[k : k + LEARNED_AT_ONCE]
            ids = np.array(self._plain(f" {_MARK} ".join(part)), dtype=np.uint32)
            at = np.concatenate([[-1], np.flatnonzero(ids == self._mark), [len(ids)]])
            for word, a, b in zip(part, (at[:-1] + 1).tolist(), at[1:].tolist(), strict=True):
                self._known[word] = ids[a:b].tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, as the tokenizer gives them for the whole text."""
        if self._mark is None or any(c in text for c in _SPLIT_ONLY_BY_PYTHON + _MARK):
            return np.array(self._plain(text), np.uint32)
        words = self._latin_words(text) if self._by_pieces else None
        if words is None:
            words = text.split()
            self._learn(set(words))
        return np.frombuffer(b"".join(map(self._known.__getitem__, words)), np.uint32)


_ENCODERS: dict[int, WordEncoder] = {}


def _encoder(definition: str, remembered: int | None) -> WordEncoder:
    """The worker's encoder for a definition, kept from task to task."""
    key = hash((definition, remembered))
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = WordEncoder(definition, remembered)
    return _ENCODERS[key]


def write_tokens(
    docs: DataFrame, path: str, tokenizer: str, *, doc_id: str = "doc_id", text: str = "text", end: int = END, remembered: int | None = None
) -> None:
    """Write (shard, doc_id, start, n_tokens, ids) for every row of ``docs`` to ORC files at ``path``.

    ``tokenizer`` is a tokenizer's JSON file on the driver.  Each document's
    ids end with ``end``; a null or empty text has that id alone.  ``start``
    counts the ids before the document in its shard, and shards follow one
    another in order of ids; null ids come first and equal ids in the order of
    their texts.  ``remembered`` bounds the words that a worker keeps ids for
    (REMEMBERED by default): fewer take less memory and more time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer, encoding="utf-8") as file:
        definition = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ordered = rows.repartitionByRange(max(1, -(-size // FILE_BYTES)), "doc_id").sortWithinPartitions("doc_id", "text")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = _encoder(definition.value, remembered), TaskContext.get().partitionId(), 0
        for batch in batches:
            for texts in wordscan.slices(batch.column("text"), SPLIT_AT_ONCE):
                ids = [encoder.encode(texts.text(i)) for i in range(len(texts))]
                sizes = np.array([len(x) + 1 for x in ids])
                ends = np.cumsum(sizes)
                flat = np.empty(ends[-1], np.int32)
                for x, b in zip(ids, ends, strict=True):
                    flat[b - len(x) - 1 : b - 1] = x
                flat[ends - 1] = end
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends]).astype(np.int32)), pa.array(flat))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(ids), shard, np.int32)),
                        batch.column("doc_id").slice(texts.first, len(texts)),
                        pa.array(start + ends - sizes),
                        pa.array(sizes),
                        lists,
                    ],
                    names=["shard", "doc_id", "start", "n_tokens", "ids"],
                )
                start += int(ends[-1])

    tokens = ordered.mapInArrow(encode, FILE_COLUMNS)
    options = {"orc.bloom.filter.columns": "doc_id", "orc.row.index.stride": "1000", "orc.create.index": "true", "compression": "zstd"}
    tokens.write.options(**options).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The documents written to ``path``: doc_id, start (ids of all documents before it) and ids.

    Conditions on doc_id reach the files and skip stripes.
    """
    files = spark.read.schema(FILE_COLUMNS).orc(path)
    # One row per file: the ids it holds.
    sizes = files.groupBy("shard").agg(F.max(F.col("start") + F.col("n_tokens")).alias("n")).collect()
    before, starts = 0, []
    for shard, n in sorted(map(tuple, sizes)):
        starts.append((shard, before))
        before += n
    offsets = spark.createDataFrame(starts, "shard int, before long")
    return files.join(F.broadcast(offsets), "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "ids")


def with_checksums(tokens: DataFrame, name: str = "ids_crc32") -> DataFrame:
    """Replace ``ids`` by n_tokens and the CRC-32 of the ids as little-endian unsigned 32-bit integers."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        # Reading needs no encoder: a worker that has written before gives its memory back.
        _ENCODERS.clear()
        column = batch.column("ids")
        offsets, flat = column.offsets.to_numpy(), column.values.to_numpy().astype("<u4", copy=False)
        sums = [zlib.crc32(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        return [pa.array(np.diff(offsets).astype(np.int64)), pa.array(sums, pa.int64())]

    keep = [c for c in tokens.columns if c != "ids"]
    return with_arrow_columns(tokens, [StructField("n_tokens", LongType()), StructField(name, LongType())], compute, keep)

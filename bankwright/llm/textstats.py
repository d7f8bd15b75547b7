"""Counts that describe a text's shape, for rules that tell prose from junk."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField

from . import wordscan
from .frames import with_arrow_columns

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_upper",
    "n_digits",
    "n_marks",
    "n_lone_marks",
    "n_distinct_words",
)
_SYMBOLS = ~wordscan.byte_table("#*$%&|<>")
_UPPER = ~wordscan.byte_table("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_DIGITS = ~wordscan.byte_table("0123456789")
_MARKS = ~wordscan.byte_table("".join(chr(c) for c in range(33, 127) if not chr(c).isalnum()))


def _per_text(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(mask) + 1, dtype=np.int64)
    np.cumsum(mask, out=sums[1:])
    return np.diff(sums[offsets])


def _in_text(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return hashes ^ wordscan.mix(doc.astype(np.uint64) + np.uint64(1))


def counts(texts: wordscan.Texts) -> dict[str, np.ndarray]:
    """Each of COUNTS for every text."""
    n = len(texts)
    w = wordscan.words(texts)
    hashes = wordscan.span_hashes(texts.data, w.start, w.end, lower=False)
    chars = np.zeros(len(texts.data) + 1, dtype=np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=chars[1:])
    length = chars[w.end] - chars[w.start]
    marks = np.zeros(len(texts.data) + 1, dtype=np.int64)
    np.cumsum(_MARKS[texts.data], out=marks[1:])
    lone = marks[w.end] - marks[w.start] == w.end - w.start

    # Lines with a word; the first of equal lines is no duplicate.
    breaks = np.flatnonzero(texts.data == 10)
    start = np.union1d(texts.offsets[:-1], breaks + 1)
    end = np.minimum(np.append(start[1:], len(texts.data)), len(texts.data))
    end = end - ((end > start) & (texts.data[np.maximum(end, 1) - 1] == 10) if len(texts.data) else 0)
    worded = np.searchsorted(w.start, end) > np.searchsorted(w.start, start)
    start, end = start[worded], end[worded]
    line_doc = np.searchsorted(texts.offsets, start, side="right") - 1
    lines = _in_text(wordscan.span_hashes(texts.data, start, end, lower=False), line_doc)
    _, first = np.unique(lines, return_index=True)
    n_lines = np.bincount(line_doc, minlength=n)

    at = wordscan.windows_within(w, 3)
    triples = _in_text(wordscan.window_hashes(hashes, 3)[at], w.doc[at])
    _, inverse, times = np.unique(triples, return_inverse=True, return_counts=True)
    again = at[times[inverse] > 1]
    covered = np.zeros(len(w.start), dtype=bool)
    for k in range(3):
        covered[again + k] = True

    _, first_word = np.unique(_in_text(hashes, w.doc), return_index=True)
    return {
        "n_words": w.counts,
        "word_chars": np.bincount(w.doc, weights=length, minlength=n).astype(np.int64),
        "n_symbols": _per_text(_SYMBOLS[texts.data], texts.offsets),
        "n_dup_lines": n_lines - np.bincount(line_doc[first], minlength=n),
        "n_repeat_words": np.bincount(w.doc[covered], minlength=n),
        "n_lines": n_lines,
        "n_upper": _per_text(_UPPER[texts.data], texts.offsets),
        "n_digits": _per_text(_DIGITS[texts.data], texts.offsets),
        "n_marks": _per_text(_MARKS[texts.data], texts.offsets),
        "n_lone_marks": np.bincount(w.doc[lone], minlength=n),
        "n_distinct_words": np.bincount(w.doc[first_word], minlength=n),
    }


def with_counts(df: DataFrame, text: str = "text", keep: list[str] | None = None, prefix: str = "") -> DataFrame:
    """Add COUNTS of each whole text; null and empty texts count 0 throughout."""

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        parts = [counts(t) for t in wordscan.slices(batch.column(text))]
        return [pa.array(np.concatenate([p[c] for p in parts]), pa.int64()) for c in COUNTS]

    return with_arrow_columns(df, [StructField(prefix + c, LongType()) for c in COUNTS], compute, keep)


def ratios(prefix: str = "") -> dict[str, Column]:
    """Shares and means made of COUNTS, by name: the statistics that rules put thresholds on."""
    c = {name: F.col(prefix + name).cast("double") for name in COUNTS}
    words, chars = F.greatest(c["n_words"], F.lit(1.0)), F.greatest(c["word_chars"], F.lit(1.0))
    return {
        "words": c["n_words"],
        "word_length": c["word_chars"] / words,
        "symbols_per_word": c["n_symbols"] / words,
        "duplicate_lines": c["n_dup_lines"] / F.greatest(c["n_lines"], F.lit(1.0)),
        "repeated_words": c["n_repeat_words"] / words,
        "words_per_line": c["n_words"] / F.greatest(c["n_lines"], F.lit(1.0)),
        "capitals": c["n_upper"] / chars,
        "digits": c["n_digits"] / chars,
        "marks_per_word": c["n_marks"] / words,
        "lone_marks": c["n_lone_marks"] / words,
        "distinct_words": c["n_distinct_words"] / words,
    }

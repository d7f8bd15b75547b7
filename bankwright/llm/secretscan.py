"""Find secrets in texts by way of a trigram index.

Each rule's pattern yields a Boolean query over the character triples that
any match must contain.  Every group of texts gets an inverted index of those
triples; the query is answered by intersecting and uniting posting lists, and
only texts that satisfy it are searched with the pattern itself.  A pattern
that guarantees no triple is searched for in every text.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import product
from re import _constants as op
from re import _parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from . import wordscan
from .frames import with_arrow_columns

# Strings that one stretch of a pattern may stand for before it counts as free text.
MAX_STRINGS = 64

# All of these must hold; each holds if all triples of one of its sets occur.
Query = list[list[frozenset[str]]]


def _strings(parsed: Sequence[tuple]) -> tuple[Query, set[str] | None]:
    """The query of a pattern part, and the strings it matches if these are few."""
    query: Query = []
    known: set[str] = {""}

    def flush() -> None:
        clause = [frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in known]
        if all(clause):
            query.append(clause)

    exact = True
    for code, value in parsed:
        inner: set[str] | None = None
        if code is op.LITERAL:
            inner = {chr(value).lower()}
        elif code is op.IN:
            chars = set()
            for kind, x in value:
                if kind is op.LITERAL:
                    chars.add(chr(x).lower())
                elif kind is op.RANGE and x[1] - x[0] < 8:
                    chars |= {chr(c).lower() for c in range(x[0], x[1] + 1)}
                else:
                    chars = set()
                    break
            inner = chars or None
        elif code is op.SUBPATTERN:
            more, inner = _strings(value[3])
            if inner is None:
                query += more
        elif code is op.BRANCH:
            parts = [_strings(p) for p in value[1]]
            if all(p[1] is not None for p in parts):
                inner = set().union(*(p[1] for p in parts))
        elif code in (op.MAX_REPEAT, op.MIN_REPEAT):
            least, most, part = value
            more, once = _strings(part)
            if once is not None and most <= 3:
                inner = {"".join(p) for n in range(least, most + 1) for p in product(once, repeat=n)}
            elif least and once is None:
                query += more
        elif code is op.AT:
            inner = {""}
        if inner is not None and len(known) * len(inner) <= MAX_STRINGS:
            known = {a + b for a in known for b in inner}
        else:
            flush()
            exact = exact and inner is not None
            known = inner if inner is not None else {""}
            exact = False
    if exact:
        return query, known
    flush()
    return query, None


def trigram_query(pattern: str) -> Query:
    """Triples, in lower case, that a match of ``pattern`` must contain; empty if none is certain."""
    query, known = _strings(list(_parser.parse(pattern)))
    if known is not None:
        clause = [frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in known]
        if all(clause):
            query.append(clause)
    return query


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its pattern, and the least length of a match (or of its ``group``)."""

    kind: str
    pattern: str
    least: int = 0
    group: int = 0
    ignore_case: bool = False

    @cached_property
    def regex(self) -> re.Pattern[str]:
        return re.compile(self.pattern, re.ASCII | (re.IGNORECASE if self.ignore_case else 0))

    def spans(self, text: str) -> list[tuple[int, int]]:
        found = self.regex.finditer(text)
        return [m.span() for m in found if m.end(self.group) - m.start(self.group) >= self.least]


BASE_RULES = (
    Rule("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 8, 2, True),
    Rule("access", r"AKIA[A-Z0-9]+", 16),
    Rule("hex", r"[0-9a-f]+", 32),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[opsu]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("payment", r"sk_live_[A-Za-z0-9]{24,}"),
    Rule("map_key", r"AIza[A-Za-z0-9_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]*"),
)


class TrigramIndex:
    """Posting lists of the given triples over a group of texts."""

    def __init__(self, texts: wordscan.Texts, triples: np.ndarray):
        data = wordscan._LOWER[texts.data].astype(np.uint32)
        codes = data[:-2] | (data[1:-1] << 8) | (data[2:] << 16) if len(data) > 2 else np.zeros(0, np.uint32)
        maybe = np.zeros(1 << 16, dtype=bool)
        maybe[self._slot(triples)] = True
        at = np.flatnonzero(maybe[self._slot(codes)])
        codes = codes[at]
        place = np.minimum(np.searchsorted(triples, codes), len(triples) - 1)
        doc = np.searchsorted(texts.offsets, at, side="right") - 1
        # A triple must not reach into the next text.
        same = (triples[place] == codes) & (at + 3 <= texts.offsets[doc + 1])
        self.size = len(texts)
        postings = np.unique(place[same].astype(np.int64) * self.size + doc[same])
        self._bounds = np.searchsorted(postings, np.arange(len(triples) + 1) * self.size)
        self._docs = postings % self.size
        self._triples = triples

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint32(2654435761)) >> np.uint32(16)

    def postings(self, triple: str) -> np.ndarray:
        k = int(np.searchsorted(self._triples, triple_code(triple)))
        return self._docs[self._bounds[k] : self._bounds[k + 1]]

    def candidates(self, query: Query) -> np.ndarray:
        """Texts that satisfy the query, by number."""
        found = np.arange(self.size)
        for clause in query:
            either = [np.zeros(0, np.int64)]
            for triples in clause:
                both = found
                for t in sorted(triples):
                    both = np.intersect1d(both, self.postings(t), assume_unique=True)
                either.append(both)
            found = np.unique(np.concatenate(either))
        return found


def triple_code(triple: str) -> int:
    a, b, c = triple.encode("ascii")
    return a | b << 8 | c << 16


def find_secrets(df: DataFrame, *, text: str = "text", rules: Sequence[Rule] = BASE_RULES + MORE_RULES, keep: list[str] | None = None, name: str = "secrets") -> DataFrame:
    """Add ``secrets``: an array of (kind, start, end) per row, by start and then by the order of ``rules``.

    Offsets count characters of the whole text, the end excluded.  Matches of
    one kind do not overlap.  Null and empty texts have none.  Patterns must
    be ASCII.
    """
    queries = [trigram_query(r.pattern) for r in rules]
    triples = np.array(sorted({triple_code(t) for q in queries for c in q for s in c for t in s}), dtype=np.uint32)

    def compute(batch: pa.RecordBatch) -> list[pa.Array]:
        out: list[list[dict]] = []
        for texts in wordscan.slices(batch.column(text)):
            index = TrigramIndex(texts, triples) if len(triples) else None
            found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
            decoded: dict[int, str] = {}
            for number, (rule, query) in enumerate(zip(rules, queries, strict=True)):
                for i in (index.candidates(query) if query else np.arange(len(texts))).tolist():
                    if i not in decoded:
                        decoded[i] = texts.text(i)
                    found[i] += [(a, number, b) for a, b in rule.spans(decoded[i])]
            out += [[{"kind": rules[n].kind, "start": a, "end": b} for a, n, b in sorted(f)] for f in found]
        kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
        return [pa.array(out, pa.list_(kind))]

    span = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
    return with_arrow_columns(df, [StructField(name, ArrayType(span))], compute, keep)

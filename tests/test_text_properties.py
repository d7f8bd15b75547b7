"""Spark text counts and rounding agree with Python's own rules on random input."""

import random
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from bankwright.functions import numeric as N
from bankwright.functions import text as T

PIECES = [
    "a", "Zoë", "7", "3.5", ".", "?!", "!", " ", "  ", "\t", "\n", "\x1c", "\x1f", "\xa0", " ", "　",
    "Dr.", "Mr.", "e.g.", "i.e.", "etc.", "vs.", "Mrs.", "xDr.", "$", "(A)", "(E)", "été", "Δ",
]
SENTENCE_ABBREV = re.compile(r"\b(Mr|Mrs|Ms|Dr|vs|etc|e\.g|i\.e)\.")
SENTENCE_END = re.compile(r"[.?!]+")


def py_counts(text):
    if not text:
        return 0, 0, 0
    cleaned = SENTENCE_ABBREV.sub("", text)
    return len(text.split()), len(text), len(SENTENCE_END.findall(cleaned))


@settings(max_examples=4, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=12), min_size=40, max_size=40))
def test_counts_match_python(spark, parts):
    texts = ["".join(p) for p in parts]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [tuple(r) for r in df.select(T.word_count("t"), T.char_count("t"), T.sentence_count("t")).collect()]
    assert got == [py_counts(t) for t in texts]


def test_ratio_rounding_matches_python(spark):
    rng = random.Random(11)
    pairs = [(rng.randint(0, 5000), rng.randint(1, 400)) for _ in range(3000)]
    pairs += [(n, d) for d in (8, 16, 32, 80) for n in range(1, 40)]
    df = spark.createDataFrame(pairs, "a long, b long")
    got = [r[0] for r in df.select(N.safe_ratio("a", "b", 4)).collect()]
    assert got == [round(a / b, 4) for a, b in pairs]

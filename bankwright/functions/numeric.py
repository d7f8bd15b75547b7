"""Numeric helpers with exact decimal rounding.

``round`` in Spark rounds the shortest decimal string of a double half-up,
which differs from rounding the exact binary value half-to-even (the rule of
Python's ``round`` and of IEEE printf).  ``format_number`` with a pattern uses
``java.text.DecimalFormat``, which rounds the exact value half-to-even, so the
helpers below go through it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_round(x, digits: int) -> Column:
    """Round a double to ``digits`` places as the correctly rounded decimal, halves to even."""
    x = _col(x).cast("double")
    pattern = "0." + "#" * digits if digits > 0 else "0"
    formatted = F.call_function("format_number", x, F.lit(pattern))
    finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
    return F.when(finite, formatted.cast("double")).otherwise(x)


def clip_unit(x) -> Column:
    """Clamp to [0, 1]; NULL and NaN stay missing (returned as NULL)."""
    x = _col(x)
    return F.when(x.isNotNull() & ~F.isnan(x), F.least(F.greatest(x, F.lit(0.0)), F.lit(1.0)))


def nan_to_null(x) -> Column:
    x = _col(x)
    return F.when(~F.isnan(x), x)


def difficulty_from_position(problem_number, num_problems, lo, hi, digits: int = 3) -> Column:
    """``lo + (hi - lo) * (n - 1) / (count - 1)`` in doubles, rounded to ``digits`` places."""
    span = (_col(hi) - _col(lo)) * (_col(problem_number) - 1).cast("double")
    value = _col(lo) + F.try_divide(span, (_col(num_problems) - 1).cast("double"))
    return exact_round(value, digits)


def minutes_from_words(words) -> Column:
    """Unrounded fallback solve time: ``max(words / 18, 2)`` with NULL words as 0."""
    w = F.coalesce(_col(words), F.lit(0)).cast("double")
    return F.greatest(w / F.lit(18.0), F.lit(2.0))


def solve_minutes(stored, words, rounded: bool = True) -> Column:
    """The stored estimate unless it is NULL or 0, else the word-count fallback."""
    fallback = minutes_from_words(words)
    if rounded:
        fallback = exact_round(fallback, 2)
    stored = _col(stored)
    return F.when(stored.isNull() | (stored == 0), fallback).otherwise(stored)


def safe_ratio(num, den, digits: int = 4) -> Column:
    """``num / den`` rounded exactly; NULL when the denominator is NULL or 0."""
    den = _col(den)
    return F.when(den.isNotNull() & (den != 0), exact_round(_col(num).cast("double") / den.cast("double"), digits))

"""Text measures with the same meaning as Python's ``str`` methods.

Python's ``str.split()`` splits on Unicode white space plus the four
separators U+001C..U+001F, which Java's ``\\s`` lacks even in Unicode mode, so
the class is spelled out.  ``(?U)`` makes ``\\b`` Unicode-aware as in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WORD = r"(?U)[^\s\x{1c}-\x{1f}]+"

# Abbreviations whose trailing period does not end a sentence (case-sensitive).
_ABBREVIATIONS = r"(?U)\b(Mr|Mrs|Ms|Dr|vs|etc|e\.g|i\.e)\."
_SENTENCE_END = r"[.?!]+"
_CHOICE_LABEL = r"\([A-E]\)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def word_count(text) -> Column:
    """Maximal runs of non-white-space; 0 for NULL or empty text."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(_WORD)), F.lit(0)).cast("int")


def char_count(text) -> Column:
    """Unicode code points; 0 for NULL."""
    return F.coalesce(F.length(_col(text)), F.lit(0)).cast("int")


def sentence_count(text) -> Column:
    """Runs of ``.?!`` after dropping common abbreviations; 0 for NULL."""
    cleaned = F.regexp_replace(_col(text), _ABBREVIATIONS, "")
    return F.coalesce(F.regexp_count(cleaned, F.lit(_SENTENCE_END)), F.lit(0)).cast("int")


def dollar_count(text) -> Column:
    """Number of ``$`` characters (LaTeX delimiters, not pairs); 0 for NULL."""
    t = _col(text)
    return F.coalesce(F.length(t) - F.length(F.replace(t, F.lit("$"), F.lit(""))), F.lit(0)).cast("int")


def choice_label_count(text) -> Column:
    """Occurrences of ``(A)``..``(E)``, repeats included; 0 for NULL."""
    return F.coalesce(F.regexp_count(_col(text), F.lit(_CHOICE_LABEL)), F.lit(0)).cast("int")


def non_empty(text) -> Column:
    """False for NULL or '', true otherwise (blank text counts as present)."""
    return F.coalesce(F.length(_col(text)) > 0, F.lit(False))


def normalize_topic(text) -> Column:
    """Topics compare without case or surrounding white space, tabs and line breaks included."""
    return F.lower(F.trim(_col(text), F.lit(" \t\n\r\v\f")))

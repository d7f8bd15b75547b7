"""Recognise licences by their sentences and by name in notices.

Texts are compared as words in lower case, so line breaks, comment marks and
punctuation do not matter.  Known licence sentences become identifiers, and a
licence is found where the identifiers follow one another as one of its rules
says.  A notice such as "distributed under the MIT License" names its licences
itself.  All of it is column expressions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .frames import free_name

# Licence families of the GNU project: words before "general public license", short name, versions.
_GNU = (("", "GPL", ("1", "2", "3")), ("lesser ", "LGPL", ("2", "2 1", "3")), ("library ", "LGPL", ("2", "2 1")), ("affero ", "AGPL", ("3",)))


def _version(words: str) -> str:
    return words.replace(" ", ".") if " " in words else f"{words}.0"


# Known sentences, or the telling part of one, by identifier: lower case, with one space for each run of other characters than letters and digits.
SENTENCES = {
    "apache_title": "apache license version 2 0 january 2004",
    "mit_title": "mit license copyright",
    "mit_grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files "
        "the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject "
        "to the following conditions"
    ),
    "mit_condition": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "mit_condition_next": (
        "the above copyright notice and this permission notice including the next paragraph shall be included in all copies or substantial "
        "portions of the software"
    ),
    "isc_grant": (
        "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that "
        "the above copyright notice and this permission notice appear in all copies"
    ),
    "isc_grant_and": (
        "permission to use copy modify and distribute this software for any purpose with or without fee is hereby granted provided that "
        "the above copyright notice and this permission notice appear in all copies"
    ),
    "0bsd_grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "bsd_grant": (
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following "
        "conditions are met"
    ),
    "bsd_source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd_names": "may be used to endorse or promote products derived from this software without specific prior written permission",
    "boost_grant": (
        "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying "
        "documentation covered by this license"
    ),
    "zlib_grant": (
        "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and "
        "redistribute it freely"
    ),
    "unlicense_grant": "this is free and unencumbered software released into the public domain",
    "cc0_title": "cc0 1 0 universal",
    "wtfpl_title": "do what the fuck you want to public license",
    "mpl_title": "mozilla public license version 2 0 1 definitions",
    "gpl2_title": "gnu general public license version 2 june 1991",
    "gpl3_title": "gnu general public license version 3 29 june 2007",
    "lgpl21_title": "gnu lesser general public license version 2 1 february 1999",
    "lgpl3_title": "gnu lesser general public license version 3 29 june 2007",
    "agpl3_title": "gnu affero general public license version 3 19 november 2007",
}
# (licence, sentences in a row), tried in this order; sentences that a rule has used are gone for later ones.
RULES = (
    ("Apache-2.0", ("apache_title",)),
    ("MIT", ("mit_grant", "mit_condition")),
    ("MIT", ("mit_grant", "mit_condition_next")),
    ("MIT", ("mit_title",)),
    ("ISC", ("isc_grant",)),
    ("ISC", ("isc_grant_and",)),
    ("0BSD", ("0bsd_grant",)),
    ("BSD-4-Clause", ("bsd_grant", "bsd_source", "bsd_advertising", "bsd_names")),
    ("BSD-3-Clause", ("bsd_grant", "bsd_source", "bsd_names")),
    ("BSD-2-Clause", ("bsd_grant", "bsd_source")),
    ("BSL-1.0", ("boost_grant",)),
    ("Zlib", ("zlib_grant",)),
    ("Unlicense", ("unlicense_grant",)),
    ("CC0-1.0", ("cc0_title",)),
    ("WTFPL", ("wtfpl_title",)),
    ("MPL-2.0", ("mpl_title",)),
    ("GPL-2.0", ("gpl2_title",)),
    ("GPL-3.0", ("gpl3_title",)),
    ("LGPL-2.1", ("lgpl21_title",)),
    ("LGPL-3.0", ("lgpl3_title",)),
    ("AGPL-3.0", ("agpl3_title",)),
)
for _kind, _short, _versions in _GNU:
    for _v in _versions:
        _start = f"under the terms of the gnu {_kind}general public license as published by the free software foundation"
        _id = f"{_short.lower()}_{_kind.strip()}_{_v.replace(' ', '')}".replace("__", "_")
        for _end, _way, _words in (
            ("-or-later", "later", f"either version {_v} of the license or at your option any later version"),
            ("", "only", f"version {_v} of the license"),
        ):
            SENTENCES[f"{_id}_{_way}"] = f"{_start} {_words}"
            RULES += ((f"{_short}-{_version(_v)}{_end}", (f"{_id}_{_way}",)),)

# Names of licences in notices, without "version" and a closing "license"; a family without a version stands for itself.
NAMES = {
    "Apache-2.0": "apache 2|apache license 2|apache software license 2|apache license|asl 2",
    "Apache-1.1": "apache 1 1|apache license 1 1|apache software license 1 1",
    "MIT": "mit|expat|mit expat|mit x11",
    "X11": "x11",
    "ISC": "isc",
    "0BSD": "0bsd|zero clause bsd|bsd zero clause",
    "BSD": "bsd|bsd style",
    "BSD-2-Clause": "bsd 2 clause|2 clause bsd|two clause bsd|simplified bsd|freebsd|bsd 2 clause simplified",
    "BSD-3-Clause": "bsd 3 clause|3 clause bsd|three clause bsd|new bsd|modified bsd|revised bsd|bsd 3 clause new or revised",
    "BSD-4-Clause": "bsd 4 clause|4 clause bsd|four clause bsd|original bsd",
    "MPL-1.1": "mpl 1 1|mozilla public license 1 1",
    "MPL-2.0": "mpl 2|mozilla public license 2|mozilla public license mpl 2",
    "EPL-1.0": "epl 1|eclipse public license 1",
    "EPL-2.0": "epl 2|eclipse public license 2",
    "CDDL-1.0": "cddl 1|cddl|common development and distribution license 1|common development and distribution license",
    "CDDL-1.1": "cddl 1 1|common development and distribution license 1 1",
    "EUPL-1.1": "eupl 1 1|european union public license 1 1",
    "EUPL-1.2": "eupl 1 2|european union public license 1 2",
    "BSL-1.0": "bsl 1|boost software license 1|boost software license|boost",
    "Zlib": "zlib|zlib libpng",
    "Unlicense": "unlicense",
    "CC0-1.0": "cc0 1|cc0|cc0 1 universal|creative commons zero|creative commons zero 1|creative commons cc0|creative commons cc0 1|creative commons cc0 1 universal",
    "WTFPL": "wtfpl",
    "Artistic-1.0": "artistic 1|artistic license 1",
    "Artistic-2.0": "artistic 2|artistic license 2",
    "OFL-1.1": "ofl 1 1|sil ofl 1 1|sil open font license 1 1|sil open font license|open font license",
    "PSF-2.0": "psf|psf 2|python software foundation license 2|python software foundation",
    "PostgreSQL": "postgresql",
    "NCSA": "ncsa|university of illinois ncsa open source",
    "MS-PL": "ms pl|microsoft public",
    "GFDL-1.2": "gfdl 1 2|gnu free documentation license 1 2",
    "GFDL-1.3": "gfdl 1 3|gnu free documentation license 1 3",
}
_NAMED = {name: license_ for license_, names in NAMES.items() for name in names.split("|")}
for _kind, _short, _versions in _GNU:
    _s, _full = _short.lower(), f"{_kind}general public license"
    for _name in (_s, f"gnu {_s}", _full, f"gnu {_full}", f"gnu {_full} {_s}", f"gnu {_full} gnu {_s}"):
        _NAMED[_name] = _short
        for _v in _versions:
            _NAMED |= {f"{_name} {_v}{e}": f"{_short}-{_version(_v)}" for e in ("", " only")}
            for _end in ("or later", "or newer", "or any later version", "or later version", "or at your option any later version"):
                _NAMED[f"{_name} {_v} {_end}"] = f"{_short}-{_version(_v)}-or-later"
_PARTS = {"SA": ("sharealike", "share alike"), "ND": ("noderivatives", "noderivs", "no derivatives"), "NC": ("noncommercial", "non commercial")}
for _parts in ((), ("SA",), ("ND",), ("NC",), ("NC", "SA"), ("NC", "ND")):
    _long = ["attribution"]
    for _part in _parts:
        _long = [f"{a} {b}" for a in _long for b in _PARTS[_part]]
    _code = "-".join(("CC-BY", *_parts))
    _short = _code.lower().replace("-", " ")
    for _name in (_short, f"creative commons {_short[3:]}", f"creative commons {_short}", *(f"creative commons {x}" for x in _long)):
        _NAMED[_name] = _code
        _NAMED |= {f"{_name} {v}": f"{_code}-{_version(v)}" for v in ("1", "2", "2 5", "3", "4")}

# Words that begin a notice.  "by" needs a word that only licences go with: "published by MIT" names no licence.
NOTICE_STARTS = (
    *(f"{verb} under" for verb in "licensed released distributed redistributed published available provided covered shared offered used".split()),
    "licensed by",
    "covered by",
    "governed by",
    "under the terms",
    "subject to the terms",
    "spdx license identifier",
)
# Every known sentence has one of these words, and every notice one of its starts, with any marks, or the word that opens
# a comment line, between the words; texts without them need no closer look.
_GAP = "[^a-z]+(?:(?:dnl|rem)[^a-z]+)?"
ANCHOR = "(?i)licen[cs]e|redistribution|permission|public domain|cc0|advertising materials|" + "|".join(x.replace(" ", _GAP) for x in NOTICE_STARTS)

# Spellings that mean the same, in words parted by single spaces.
_SAME = (("licence", "license"), (r"\b(gpl|mpl|epl|apache|bsd)v?(?=[0-9])", "$1 "), (r"\b(?:version|ver|v) ?(?=[0-9])", ""), (r"(?<= [0-9]) 0\b", ""))


def _same(words: str) -> str:
    for pattern, replacement in _SAME:
        words = re.sub(pattern, replacement.replace("$", "\\"), words)
    return words


def _any(words) -> str:
    """A pattern for the longest of the given words, which tries only those that begin with the right word."""
    first: dict[str, list[str]] = {}
    for w in sorted(words, key=len, reverse=True):
        head, _, rest = w.partition(" ")
        first.setdefault(head, []).append(f" {rest}" if rest else "")
    return "(?:" + "|".join(f"{head}\\b(?:{'|'.join(f'{r}\\b' if r else '' for r in rests)})" for head, rests in first.items()) + ")"


_KNOWN = {_same(v): k for k, v in SENTENCES.items()}
_NAME = _any(_NAMED)
# Bounded, since the search of a long row of repeats would need as deep a stack.
_LINK = "(?: (?:the|terms|of|either|both|a|an|or|and|conditions|with|license|licenses|your|choice|dual)){0,10}"
_NOTICE = (
    "(?<!\\b(?:not|never|longer|t|formerly|previously) )"
    # "License: MIT" is a notice, "the license of MIT students" is none.
    f"(?:(?:{'|'.join(NOTICE_STARTS)})|license(?! of\\b))"
    f"(?:{_LINK} {_NAME}){{1,50}}"
)
_SEARCH = f"\\b(?:{_any(_KNOWN)}|{_NOTICE})"


def normalised(text: Column) -> Column:
    """The words of a text in lower case, parted by single spaces, without the words that open comment lines."""
    words = F.regexp_replace(F.lower(F.regexp_replace(text, "(?im)^[ \\t]*(?:dnl|rem)\\b", " ")), "[^\\p{L}\\p{N}]+", " ")
    for pattern, replacement in _SAME:
        words = F.regexp_replace(words, pattern, replacement)
    return F.trim(words)


def _lookup(table: dict[str, str], key: Column) -> Column:
    return F.try_element_at(F.create_map(*[F.lit(x) for pair in table.items() for x in pair]), key)


def _identifiers(words: Column) -> Column:
    """Identifiers of the known sentences and "notice:" with the licence of each notice, in text order."""

    def identify(found: Column) -> Column:
        named = F.transform(F.regexp_extract_all(found, F.lit(f"\\b{_NAME}"), F.lit(0)), lambda n: F.concat(F.lit("notice:"), _lookup(_NAMED, n)))
        return F.when(found.isin(*_KNOWN), F.array(_lookup(_KNOWN, found))).otherwise(named)

    return F.flatten(F.transform(F.regexp_extract_all(words, F.lit(_SEARCH), F.lit(0)), identify))


def _matched(identifiers: Column) -> Column:
    """Licences that notices name or whose rules the identifiers fulfil."""
    rules = F.array(*[F.struct(F.lit(n).alias("name"), F.lit("".join(f"<{i}>" for i in ids)).alias("row")) for n, ids in RULES])
    start = F.struct(
        F.array_join(F.transform(identifiers, lambda i: F.concat(F.lit("<"), i, F.lit(">"))), "").alias("left"),
        F.array().cast("array<string>").alias("found"),
    )

    def step(state: Column, rule: Column) -> Column:
        hit = F.contains(state["left"], rule["row"])
        return F.struct(
            F.when(hit, F.replace(state["left"], rule["row"], F.lit("|"))).otherwise(state["left"]).alias("left"),
            F.when(hit, F.array_append(state["found"], rule["name"])).otherwise(state["found"]).alias("found"),
        )

    notices = F.transform(F.filter(identifiers, lambda i: i.startswith("notice:")), lambda i: F.substring(i, len("notice:") + 1, 1000))
    return F.concat(notices, F.aggregate(rules, start, step, lambda state: state["found"]))


def find_licenses(df: DataFrame, *, text: str = "text", keep: list[str] | None = None, names: tuple[str, str] = ("license_sentences", "licenses")) -> DataFrame:
    """Add the identifiers of the licence sentences of each whole text and, sorted, the licences they make up.

    Each identifier is listed once, in text order.  Licences have their SPDX
    names, without "-only"; a notice that gives no version or number of
    clauses has the family's name, such as "GPL" or "BSD".  Null and empty
    texts have none.  Columns of the same names are replaced.
    """
    none = F.array().cast("array<string>")
    keep = [c for c in (df.columns if keep is None else keep) if c.lower() not in {n.lower() for n in names}]
    # Arrays of one element make each step's result a variable, which is computed once.
    words = F.when(F.col(text).rlike(ANCHOR), F.array(normalised(F.col(text)))).otherwise(none)
    ids = F.flatten(F.transform(words, _identifiers))

    def judged(i: Column) -> Column:
        found = F.when(F.size(i) > 0, F.array_sort(F.array_distinct(_matched(i)))).otherwise(none)
        return F.struct(F.array_distinct(i).alias("ids"), found.alias("found"))

    both = F.transform(F.array(ids), judged)[0]
    judgement = free_name(df, "_licenses")
    found = df.select(*keep, both.alias(judgement))
    return found.select(*keep, F.col(judgement)["ids"].alias(names[0]), F.col(judgement)["found"].alias(names[1]))

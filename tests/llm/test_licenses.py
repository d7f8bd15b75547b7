"""Licences are found by their sentences, wrapped or not, and only where the sentences follow as a rule says."""

import re

from bankwright.llm import licenses

MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""


def test_texts(spark):
    rows = {
        0: (None, []),
        1: ("", []),
        2: ("Some prose\nLicensed under the Apache License, Version 2.0.", ["Apache-2.0"]),
        3: (MIT, ["MIT"]),
        4: (MIT.split("\n\n")[0], []),
        5: ("Released under the MIT License. Licensed under CC BY-NC 4.0. Licensed under CC BY-NC 4.0.", ["CC-BY-NC-4.0", "MIT"]),
        6: ("# SPDX-License-Identifier: MIT\ncode", ["MIT"]),
        7: ("It is not released under the MIT license, sadly.", []),
    }
    df = spark.createDataFrame([(i, t, "own") for i, (t, _) in rows.items()], "doc_id long, text string, sentence string")
    assert {r.doc_id: r.licenses for r in licenses.find_licenses(df).collect()} == {i: w for i, (_, w) in rows.items()}
    assert licenses.find_licenses(df.limit(0)).count() == 0


APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with
the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
GPL2 = """This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public
License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version."""


def test_wordings_and_wrappings(spark):
    texts = {
        "This project is licensed under the MIT License - see the LICENSE file for details": ["MIT"],
        "Distributed under the MIT License.": ["MIT"],
        "Released under GPLv3": ["GPL-3.0"],
        "Licensed under either of Apache License, Version 2.0 or MIT license at your option.": ["Apache-2.0", "MIT"],
        "This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0.": ["MPL-2.0"],
        "// SPDX-License-Identifier: LGPL-2.1-or-later": ["LGPL-2.1-or-later"],
        "SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
        "Licensed under CC0 1.0": ["CC0-1.0"],
        "License: AGPL-3.0": ["AGPL-3.0"],
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": ["CC-BY-SA-4.0"],
        "The licence was not released under\nthe MIT license.": [],
        "This code is governed by the MPL 2.0.": ["MPL-2.0"],
        "This file is used under the GPL.": ["GPL"],
        "Ask for permission: the book is published by MIT Press.": [],
        "A permission is provided by MIT.": [],
        "The license of MIT students is valid for a year.": [],
    }
    for text, want in ((APACHE, ["Apache-2.0"]), (GPL2, ["GPL-2.0-or-later"]), (GPL2.replace("General", "Affero General").replace("version 2", "version 3"), ["AGPL-3.0-or-later"])):
        words = text.split()
        for width in (1, 5, 11, len(words)):
            for mark in ("", "# ", " * ", "// ", "dnl "):
                texts["\n".join(mark + " ".join(words[i : i + width]) for i in range(0, len(words), width))] = want
    found = licenses.find_licenses(spark.createDataFrame([(t,) for t in texts], "text string"))
    assert {r.text: r.licenses for r in found.collect()} == texts


def test_sentences_once_and_in_text_order(spark):
    """A notice broken by line and a wrapped licence are both listed."""
    notice = "Licensed under the Apache License, Version 2.0\n"
    row = licenses.find_licenses(spark.createDataFrame([(notice + MIT + "\n\n" + notice,), ("license the " * 50_000,)], "text string")).collect()
    assert row[0].license_sentences == ["notice:Apache-2.0", "mit_grant", "mit_condition"]
    assert row[0].licenses == ["Apache-2.0", "MIT"]
    assert row[1].license_sentences == row[1].licenses == []


def test_table(spark, sf_mid):
    """The tables' notices stand on lines of their own."""
    notices = {"Licensed under the Apache License, Version 2.0.": "Apache-2.0", "Released under the MIT License.": "MIT", "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0"}
    notices["This work is licensed under the GNU General Public License, version 3."] = "GPL-3.0"
    found = licenses.find_licenses(spark.read.parquet(f"{sf_mid}/documents.parquet")).collect()
    for r in found:
        assert r.licenses == sorted({notices[x] for x in r.text.split("\n") if x in notices})
    assert any(r.licenses for r in found)


def test_sentences_and_rules_fit_together():
    used = {i for _, ids in licenses.RULES for i in ids}
    assert used == set(licenses.SENTENCES)
    assert all(re.fullmatch(r"[a-z0-9]+( [a-z0-9]+)*", s) for s in licenses.SENTENCES.values())
    assert all(re.search(licenses.ANCHOR, s) for s in licenses.SENTENCES.values())


def test_no_notice_is_skipped(spark):
    """Every start of a notice is searched, also where a comment line breaks it."""
    texts = [f"{gap.join(start.split())} the GPL 3.0" for start in licenses.NOTICE_STARTS for gap in (" ", "\n# ", "\ndnl ", ", ")]
    found = licenses.find_licenses(spark.createDataFrame([(t, "own") for t in texts], "text string, licenses string"))
    assert found.columns == ["text", "license_sentences", "licenses"]
    assert [r.text for r in found.collect() if r.licenses != ["GPL-3.0"]] == []

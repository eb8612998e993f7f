import random
import re

from courtside.llm.license_scan import license_notices
from courtside.llm.license_templates import NOTICES
from tests.llm.rows import ODD_TEXTS, documents, words


def test_notices_are_found_inside_other_text(spark):
    rows, expected = [], set()
    for k, (name, texts) in enumerate(NOTICES.items()):
        for n, text in enumerate(texts):
            doc_id = 10 * k + n
            rows.append((doc_id, f"{' '.join(words(doc_id, 37 * n + k))}\n{text.upper()} {' '.join(words(-doc_id, 20))}"))
            expected.add((doc_id, name))
    mit = NOTICES["MIT"][2].split()
    rows += [
        (900, " ".join(mit[: len(mit) * 9 // 10])),
        (901, " ".join(mit[: len(mit) // 2])),
        (902, "the MIT License is released under conditions"),
        (903, " ".join(words(5, 30000)) + " Released under the MIT License."),
        (904, "Released under the MIT License. " * 50),
    ]
    rows += [(1000 + i, t) for i, t in enumerate(ODD_TEXTS)]
    expected |= {(900, "MIT"), (903, "MIT"), (904, "MIT")}
    found = license_notices(documents(spark, rows)).collect()
    pairs = {(r.doc_id, r.license) for r in found}
    assert pairs == expected
    place = {(r.doc_id, r.license): (r.first_word, r.last_word) for r in found}
    assert place[903, "MIT"] == (30000, 30004)
    assert all(0.8 <= r.containment <= 1 for r in found)


def test_common_licenses_are_covered(spark):
    rows = {
        "ISC": "Permission to use, copy, modify, and distribute this software for any purpose with or without "
        "fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of "
        "the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
        "LGPL-2.1": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU "
        "Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, "
        "or (at your option) any later version.",
        "Unlicense": "This is free and unencumbered software released into the public domain.",
        "CC0-1.0": "To the extent possible under law, the author has waived all copyright and related or neighboring "
        "rights to this work.",
    }
    docs = documents(spark, list(enumerate(rows.values())))
    assert {(r.doc_id, r.license) for r in license_notices(docs).collect()} == set(enumerate(rows))


def test_versions_are_told_apart(spark):
    gpl, bsd = NOTICES["GPL-3.0"], NOTICES["BSD-3-Clause"][0]
    rows = {
        1: ("This work is licensed under the GNU General Public License, version 2.", {"GPL-2.0"}),
        2: ("This work is licensed under the GNU General Public License, version 1.", set()),
        3: (gpl[1].replace("General", "Affero General"), {"AGPL-3.0"}),
        4: (f"{gpl[1]} {NOTICES['GPL-2.0'][1]}", {"GPL-3.0", "GPL-2.0"}),
        5: (bsd.replace("Redistributions of", "1. Redistributions of").replace("Neither", "3. Neither"), {"BSD-3-Clause"}),
        6: (bsd[: bsd.index("Redistributions")], {"BSD"}),
    }
    docs = documents(spark, [(i, text) for i, (text, _) in rows.items()])
    pairs = {(r.doc_id, r.license) for r in license_notices(docs).collect()}
    assert pairs == {(i, name) for i, (_, names) in rows.items() for name in names}


def test_spdx_tags(spark):
    rows = {
        1: ("// SPDX-License-Identifier: MIT\nint x;", {"MIT"}),
        2: ("/* SPDX-License-Identifier: Apache-2.0 */", {"Apache-2.0"}),
        3: ("# SPDX-License-Identifier: GPL-3.0-or-later", {"GPL-3.0"}),
        4: ("spdx-license-identifier: (mit OR GPL-2.0-only WITH Classpath-exception-2.0) AND 0BSD", {"MIT", "GPL-2.0", "0BSD"}),
        5: ("SPDX-License-Identifier: NOASSERTION", set()),
        6: ("SPDX-License-Identifier:", set()),
        7: ("a b SPDX-License-Identifier: LGPL-2.1+ Copyright\nSPDX-License-Identifier: Zlib", {"LGPL-2.1", "Zlib"}),
        8: ("xSPDX-License-Identifier: MIT and the SPDX-License-Identifier field", set()),
    }
    found = license_notices(documents(spark, [(i, text) for i, (text, _) in rows.items()])).collect()
    assert {(r.doc_id, r.license) for r in found} == {(i, name) for i, (_, names) in rows.items() for name in names}
    places = {(r.doc_id, r.license): (r.first_word, r.last_word) for r in found}
    assert places[7, "LGPL-2.1"] == (2, 7) and places[7, "Zlib"] == (9, 12)


def plain_scan(text):
    """Licenses of which some stretch of ``text``, as long as a template, has four fifths of its shingles."""

    def split(t):
        return re.findall(r"[^\W_]+", t.lower())

    def shingles(w):
        return [tuple(w[i : i + 5]) for i in range(len(w) - 4)]

    found, runs = [], shingles(split(text))
    for name, texts in NOTICES.items():
        for template in texts:
            words_, wanted = split(template), shingles(split(template))
            numbers = [wanted[max(0, i - 4) : i + 1] for i, w in enumerate(words_) if w.isdigit()]
            for at in range(len(runs)):
                hit = set(wanted) & set(runs[at : at + len(wanted)])
                if len(hit) >= 0.8 * len(set(wanted)) and all(hit & set(n) for n in numbers):
                    found.append((name, hit))
    return {name for name, hit in found if not any(o != name and hit < other for o, other in found)}


def test_edited_notices_equal_a_plain_scan(spark):
    draw = random.Random(11)
    rows = []
    for doc_id in range(150):
        text = draw.choice(draw.choice(list(NOTICES.values()))).split()
        for _ in range(draw.choice([0, 0, 1, 1, 2, 3])):
            text[draw.randrange(len(text))] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(words(doc_id, 40) + text + words(-doc_id, 30))))
    expected = {(i, name) for i, text in rows for name in plain_scan(text)}
    assert {(r.doc_id, r.license) for r in license_notices(documents(spark, rows)).collect()} == expected
    assert 50 < len(expected) < 150


def test_empty_table(spark):
    assert license_notices(documents(spark, [])).count() == 0

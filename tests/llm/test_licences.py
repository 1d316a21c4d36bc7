"""Licence notices in texts made up for the tests."""

from grantscape.llm.licences import LEAST_TEMPLATE, NOTICES, _phrases, find_licences, telling_words

TEXTS = [
    (1, "Some prose.\nReleased under the MIT License.\nMore prose.", [(1, "mit")]),
    (2, "Licensed under the Apache License, Version 2.0.", [(0, "apache")]),
    (3, "This work is licensed under the GNU General Public License, version 2.", [(0, "gpl")]),
    (4, "x\n\nLicensed under CC BY-NC 3.0.", [(2, "cc-by-nc")]),
    (5, "Our code is released under the MIT license, see the file.\nThe docs are licensed under CC BY-SA 4.0", [(0, "mit"), (1, "cc-by-sa")]),
    (6, "She renewed her driving licence in Boston.", []),
    (7, "Copyright 2019 Example Ltd. All rights reserved.", []),
    (8, "Licensed under the Sunflower License, version 7.", []),
    (9, None, []),
    (10, "", []),
    (11, "The mit of the general public is under the apache.", []),
    (11, "The mit of the general public is under the apache.", []),
    (12, "Text is available under CC BY-SA 4.0.", [(0, "cc-by-sa")]),
    (13, "Some prose.\nDistributed under the GNU GPL v3.", [(1, "gpl")]),
    (14, "Some prose\nabout it. This work is licensed under the\nGNU General Public License, version 3\n\nMore.", [(1, "gpl")]),
    (15, "Permission is hereby granted, free of\ncharge, to any person obtaining a\ncopy of this software and associated files", [(0, "mit")]),
    (None, "DISTRIBUTED UNDER THE TERMS OF THE MIT LICENSE", [(0, "mit")]),
]


def test_notices(spark):
    found = find_licences(spark.createDataFrame([(i, t, "x") for i, t, _ in TEXTS], "doc_id long, text string, notices string")).collect()
    assert sorted((str(r.doc_id), [(n.paragraph, n.family) for n in r.notices]) for r in found) == sorted((str(i), n) for i, _, n in TEXTS)
    assert {tuple(r.families) for r in found if r.doc_id == 5} == {("cc-by-sa", "mit")}


def test_long_text_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "word " * 200_000 + "\nReleased under the MIT License.")], "doc_id long, text string")
    assert find_licences(docs).first().families == ["mit"]
    assert find_licences(docs.limit(0)).collect() == []


def test_no_text_without_telling_words_holds_enough_of_a_notice():
    for notice in (x for notices in NOTICES.values() for x in notices):
        phrases = _phrases(notice)
        assert sum(telling_words(notice).isdisjoint(p.split()) for p in phrases) / len(phrases) < LEAST_TEMPLATE


#: Wordings that the classifier has not seen.
OTHER_WORDINGS = {
    "agpl": ["The server is available under the GNU Affero General Public License v3 or later.", "Our backend is licensed under the AGPL-3.0."],
    "apache": ["The code is licensed under the Apache License 2.0 (see LICENSE).", "Distributed under the Apache License, version 2.0."],
    "artistic": ["This module is released under the Artistic License."],
    "boost": ["All headers are distributed under the Boost Software License."],
    "bsd": ["This library is released under the 2-clause BSD License.", "Source code is governed by a BSD-style license found in the LICENSE file."],
    "cc-by": ["The photographs are licensed under CC BY 3.0.", "This article is licensed under a Creative Commons Attribution 3.0 License."],
    "cc-by-nc": ["All images are licensed under CC BY-NC 2.0.", "Except where noted, content is licensed under a Creative Commons Attribution-NonCommercial 3.0 License."],
    "cc-by-nc-nd": ["The talk is licensed under CC BY-NC-ND 3.0."],
    "cc-by-nc-sa": ["Course notes are licensed under CC BY-NC-SA 4.0."],
    "cc-by-nd": ["The report is licensed under CC BY-ND 4.0."],
    "cc-by-sa": ["Wiki content is available under CC BY-SA 3.0.", "The map is licensed under a Creative Commons Attribution-ShareAlike 2.0 License."],
    "cc0": ["The data are released under CC0.", "To the extent possible under law, the authors have waived all copyright and related rights to the data."],
    "cddl": ["The container is licensed under the Common Development and Distribution License (CDDL)."],
    "epl": ["The plug-in is made available under the Eclipse Public License 1.0."],
    "eupl": ["Licensed under the EUPL."],
    "gpl": ["This tool is licensed under the GNU General Public License v2.", "The game is released under the GNU GPL."],
    "isc": ["The daemon is released under the ISC license.", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted."],
    "lgpl": ["The bindings are licensed under the GNU Lesser General Public License, version 2.1.", "The library is released under the LGPL."],
    "mit": ["My dotfiles are released under the MIT license.", "This package is licensed under the terms of the MIT License."],
    "mpl": ["This file is subject to the terms of the Mozilla Public License, v. 2.0."],
    "ofl": ["The typeface is licensed under the SIL Open Font License."],
    "unlicense": ["The script is released under the Unlicense."],
    "zlib": ["The decoder is released under the zlib license."],
    None: ["Her pilot licence was renewed in May.", "Released under a license that the vendor has yet to publish.", "The ministry licensed three new pharmacies.", "Copyright 2011, all rights reserved by the estate.",
           "They asked the public for permission to use the park.", "The license of the bar was withdrawn.", "Licensed under the Meadow Licence, version 2.", "The apache helicopter was distributed to four bases.",
           "You may not copy this text without permission.", "A general public meeting was held under the terms of the treaty."],
}


def test_wordings_not_seen_in_training(spark):
    rows = [(i, text, family) for i, (text, family) in enumerate((t, f) for f, texts in OTHER_WORDINGS.items() for t in texts)]
    found = {r.doc_id: r.families for r in find_licences(spark.createDataFrame(rows, "doc_id int, text string, family string")).collect()}
    right = sum(found[i] == [family] for i, _, family in rows if family)
    wrong = [(text, found[i]) for i, text, family in rows if found[i] != ([family] if family else [])]
    assert right / sum(map(len, found.values())) >= 0.9 and right / sum(family is not None for *_, family in rows) >= 0.9, wrong

"""Licence notices in texts, in Spark SQL functions alone.

Every paragraph that could hold most phrases of a notice is
classified by logistic regression on its one- to three-word phrases; lines that a text breaks
within a sentence are also read together.  The classes are
licence families and "unknown"; their chances are calibrated on notices that the
regression had not seen.  A family counts only if the paragraph also holds most phrases
of one of its notice templates.
"""

from __future__ import annotations

import re
from itertools import chain

import numpy as np
from pyspark.sql import Column, DataFrame, functions as F

#: Usual wordings of notices by licence family; numbers are left out when they are compared.
NOTICES = {
    "agpl": ["Licensed under the GNU Affero General Public License, version 3", "Released under the AGPL license", "Licensed under the AGPL license", "This program is distributed under the terms of the GNU AGPL license",
             "you can redistribute it and/or modify it under the terms of the GNU Affero General Public License"],
    "apache": ["Licensed under the Apache License, Version 2.0", "Released under the Apache License", "This project is distributed under the terms of the Apache License 2.0",
               "you may not use this file except in compliance with the License. You may obtain a copy of the License at apache.org"],
    "artistic": ["Released under the Artistic License 2.0", "Licensed under the Perl Artistic License", "you can redistribute it and/or modify it under the terms of the Artistic License"],
    "boost": ["Distributed under the Boost Software License, Version 1.0", "Licensed under the Boost Software License", "Released under the Boost license"],
    "bsd": ["Released under the BSD License", "Licensed under the BSD 3-Clause License", "Use of this source code is governed by a BSD-style license", "This software is released under the BSD license",
            "Redistribution and use in source and binary forms, with or without modification, are permitted"],
    "cc-by": ["Licensed under CC BY 4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License", "Content on this site is licensed under a Creative Commons Attribution License",
              "Available under the Creative Commons Attribution License"],
    "cc-by-nc": ["Licensed under CC BY-NC 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License", "Content on this site is licensed under a Creative Commons Attribution-NonCommercial License",
                 "Shared under the CC BY-NC license"],
    "cc-by-nc-nd": ["Licensed under CC BY-NC-ND 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License", "Content on this site is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives License",
                    "Shared under the CC BY-NC-ND license"],
    "cc-by-nc-sa": ["Licensed under CC BY-NC-SA 4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License", "Content on this site is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike License",
                    "Shared under the CC BY-NC-SA license"],
    "cc-by-nd": ["Licensed under CC BY-ND 4.0", "This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License", "Content on this site is licensed under a Creative Commons Attribution-NoDerivatives License",
                 "Shared under the CC BY-ND license"],
    "cc-by-sa": ["Licensed under CC BY-SA 4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License", "Content on this site is licensed under a Creative Commons Attribution-ShareAlike License",
                 "Text is available under the CC BY-SA license"],
    "cc0": ["Released under CC0 1.0", "Licensed under Creative Commons Zero", "To the extent possible under law, the author has waived all copyright and related rights to this work", "dedicated to the public domain under CC0 license terms"],
    "cddl": ["Licensed under the Common Development and Distribution License", "Released under the CDDL license", "Licensed under the CDDL license", "subject to the terms of the Common Development and Distribution License"],
    "epl": ["Released under the Eclipse Public License", "Licensed under the EPL 2.0 license", "subject to the terms of the Eclipse Public License"],
    "eupl": ["Licensed under the European Union Public Licence", "Released under the EUPL license, version 1.2", "Licensed under the EUPL license", "distributed under the terms of the EUPL license"],
    "gpl": ["This work is licensed under the GNU General Public License, version 3", "Released under the GNU GPL license", "Licensed under the GPL version 2",
            "you can redistribute it and/or modify it under the terms of the GNU General Public License"],
    "isc": ["Released under the ISC License", "Licensed under the ISC license", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"],
    "lgpl": ["Licensed under the GNU Lesser General Public License, version 3", "Released under the LGPL license", "Licensed under the LGPL license", "This library is distributed under the terms of the GNU LGPL license",
             "you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License"],
    "mit": ["Released under the MIT License", "Licensed under the MIT License", "Distributed under the terms of the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "mpl": ["Released under the Mozilla Public License", "Licensed under the MPL version 2.0 license", "subject to the terms of the Mozilla Public License"],
    "ofl": ["This font is licensed under the SIL Open Font License", "Released under the OFL license", "Licensed under the OFL license", "This font software is licensed under the SIL Open Font License, Version 1.1"],
    "unlicense": ["Released under the Unlicense license", "This is free and unencumbered software released into the public domain"],
    "zlib": ["Released under the zlib License", "Licensed under the zlib/libpng license", "provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages"],
}
#: Sentences that speak of licences or rights but name no family.
OTHER_MENTIONS = [
    "All rights reserved", "Copyright 2020 by the author. All rights reserved", "He lost his driving licence last year", "The doctor is licensed to practise in this state",
    "You need the permission of the owner", "Released under a proprietary license", "Licensed under terms to be agreed with the publisher", "The license fee is due every year",
    "Please read the license before you use this work", "The city council may redistribute the funds", "This product is distributed under an exclusive license", "A fishing license is required here",
    "The public library extended its opening hours with permission of the council", "The general terms of the license agreement apply", "See the license file for details", "Copyright notice",
    "The font of the title is open to debate", "The eclipse was visible to the public", "The union published a common development plan", "The artistic director released a statement", "A boost for the software industry",
]
#: Words of notices that are too common in other texts to look for.
COMMON = {"a", "all", "an", "and", "any", "as", "at", "available", "be", "by", "event", "fee", "file", "for", "free", "has", "held", "in", "into", "is", "it", "library", "made", "may", "nc", "nd", "no", "not", "obtain", "of",
          "on", "or", "person", "possible", "program", "provided", "public", "purpose", "released", "sa", "shared", "site", "terms", "text", "the", "this", "to", "under", "use", "version", "will", "with", "without", "work", "you"}
#: Lines read together where a text breaks them within a sentence.
WRAPPED = 4

LEAST_CHANCE, LEAST_TEMPLATE = 0.5, 0.6
UNKNOWN = "unknown"


def _phrases(text: str) -> set[str]:
    words = re.findall("[a-z]+", text.lower())
    return {" ".join(words[i:i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}


def telling_words(notice: str, least: float = LEAST_TEMPLATE) -> set[str]:
    """Words of which a text must hold one to have a share of ``least`` of the notice's phrases."""
    phrases, chosen = [set(p.split()) for p in _phrases(notice)], set()
    left = phrases
    while len(left) >= least * len(phrases):  # what is left without the chosen words could still be enough
        words = sorted(set().union(*left))
        word = max(words, key=lambda w: (w not in COMMON, sum(w in p for p in left)))
        chosen.add(word)
        left = [p for p in left if word not in p]
    return chosen


def _softmax(scores: np.ndarray) -> np.ndarray:
    e = np.exp(scores - scores.max(1, keepdims=True))
    return e / e.sum(1, keepdims=True)


def _fit(x: np.ndarray, y: np.ndarray, classes: int, steps: int = 200, penalty: float = 0.002) -> np.ndarray:
    """Multinomial logistic regression by accelerated proximal gradient steps; the last row is the bias."""
    x = np.hstack((x, np.ones((len(x), 1)))).astype(np.float32)
    weights = ahead = np.zeros((x.shape[1], classes), np.float32)
    truth, rate = np.eye(classes, dtype=np.float32)[y], 4 * len(x) / np.linalg.norm(x, 2) ** 2
    for step in range(steps):
        new = ahead + rate * x.T @ (truth - _softmax(x @ ahead)) / len(x)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * penalty / 4, 0)
        ahead, weights = new + step / (step + 3) * (new - weights), new
    return weights.astype(float)


class LicenceModel:
    """Weights of phrases by family, fitted on wordings of notices.

    Each wording also appears inside ordinary sentences, since a paragraph may hold more
    than its notice.
    """

    def __init__(self, notices: dict[str, list[str]] = NOTICES, other: list[str] = OTHER_MENTIONS):
        self.families, self.notices = [*sorted(notices), UNKNOWN], notices
        rows = [(t, self.families.index(f)) for f in notices for t in notices[f]] + [(t, len(notices)) for t in other]
        rows += [(f"{text} {other[i % len(other)]}", family) for i, (text, family) in enumerate(rows)]
        self.phrases = sorted(set(chain.from_iterable(_phrases(t) for t, _ in rows)))
        x = np.array([[p in found for p in self.phrases] for found in (_phrases(t) for t, _ in rows)], float)
        y = np.array([f for _, f in rows])
        self.weights = _fit(x, y, len(self.families))
        self.sharpness = self._calibrate(x, y)

    def _calibrate(self, x: np.ndarray, y: np.ndarray) -> float:
        """The factor on scores under which the chances of left-out wordings fit best."""
        scores, half = np.zeros((len(y), len(self.families))), len(y) // 2
        for fold in range(2):
            out = np.arange(len(y)) % half % 2 == fold  # a wording and its longer form are left out together
            scores[out] = np.hstack((x[out], np.ones((out.sum(), 1)))) @ _fit(x[~out], y[~out], len(self.families))
        loss = lambda s: -np.log(_softmax(scores * s)[np.arange(len(y)), y] + 1e-12).mean()
        return min(np.geomspace(0.25, 4, 33).tolist(), key=loss)


def _paragraph_phrases(paragraph: Column) -> Column:
    words = F.filter(F.split(F.lower(paragraph), "[^a-z]+"), lambda x: x != "")
    following = lambda w, n: F.slice(w, n, F.greatest(F.size(w), F.lit(0)))
    two = F.zip_with(words, following(words, 2), lambda a, b: F.concat_ws(" ", a, b))
    three = F.zip_with(two, following(words, 3), lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(words, two, three)


def _strings(values: list[str]) -> Column:
    return F.array(*map(F.lit, values))


def find_licences(docs: DataFrame, model: LicenceModel | None = None, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, ``notices`` and ``families`` for every row.

    ``notices`` lists each notice's paragraph (the line it starts on, counted from 0), family
    and chance.  A family that no single line names is looked for in up to WRAPPED
    successive lines, and then listed once.  ``families`` has the distinct families in order
    of name.  Both are empty for null or empty texts and for texts without a known notice.
    """
    model = model or LicenceModel()
    words = set().union(*(telling_words(notice) for notices in model.notices.values() for notice in notices))
    mention = lambda x: F.rlike(x, F.lit(f"(?<![a-z])(?:{'|'.join(sorted(words))})(?![a-z])"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.when(mention(F.lower(F.col(text))), F.split(F.col(text), "\n", -1)).alias("lines"))
    part = lambda line, i, wrapped: F.struct(i.alias("paragraph"), F.lit(wrapped).alias("wrapped"), line.alias("line"))
    ended = lambda line: F.rlike(line, F.lit(r"(^|[.!?:;])\s*$"))
    together = lambda line, i: part(F.when(ended(line), "").otherwise(F.array_join(F.slice("lines", i + 1, WRAPPED), " ")), i, True)
    rows = rows.select("doc_id", F.concat(F.transform("lines", lambda line, i: part(line, i, False)), F.transform("lines", together)).alias("lines"))
    rows = rows.select("doc_id", F.filter("lines", lambda x: mention(F.lower(x["line"]))).alias("lines"))
    rows = rows.select("doc_id", F.transform("lines", lambda x: F.struct(x["paragraph"].alias("paragraph"), x["wrapped"].alias("wrapped"), F.array_intersect(_paragraph_phrases(x["line"]), _strings(model.phrases)).alias("found"))).alias("lines"))

    used = [(p, w) for p, w in zip(model.phrases, model.weights[:-1] * model.sharpness) if np.abs(w).max() > 1e-9]
    place = F.create_map(*chain.from_iterable((F.lit(p), F.array(*map(F.lit, w.tolist()))) for p, w in used))
    bias = F.array(*map(F.lit, (model.weights[-1] * model.sharpness).tolist()))
    add = lambda total, phrase: F.zip_with(total, F.coalesce(F.try_element_at(place, phrase), F.array_repeat(F.lit(0.0), len(model.families))), lambda a, b: a + b)
    scored = F.transform("lines", lambda x: F.struct(x["paragraph"].alias("paragraph"), x["wrapped"].alias("wrapped"), x["found"].alias("found"), F.aggregate(x["found"], bias, add).alias("scores")))
    rows = rows.select("doc_id", scored.alias("lines"))

    def judged(x: Column) -> Column:
        best = F.array_max(x["scores"])
        family = F.element_at(_strings(model.families), F.array_position(x["scores"], best).cast("int"))
        chance = 1 / F.aggregate(x["scores"], F.lit(0.0), lambda s, y: s + F.exp(y - best))
        share = lambda notice: F.size(F.array_intersect(x["found"], _strings(sorted(_phrases(notice))))) / len(_phrases(notice))
        template = F.coalesce(*(F.when(family == name, F.greatest(*map(share, notices))) for name, notices in model.notices.items()), F.lit(0.0))
        return F.struct(x["paragraph"].alias("paragraph"), x["wrapped"].alias("wrapped"), family.alias("family"), chance.alias("chance"), template.alias("template"))

    notices = F.filter(F.transform("lines", judged), lambda x: (x["family"] != UNKNOWN) & (x["chance"] >= LEAST_CHANCE) & (x["template"] >= LEAST_TEMPLATE))
    rows = rows.select("doc_id", notices.alias("all"))
    rows = rows.select("doc_id", "all", F.filter("all", lambda x: ~x["wrapped"]).alias("own"))
    # Of the overlapping groups of lines that hold a family, the last with most of the notice starts where it does.
    fuller = lambda y, x: F.struct(y["template"], y["paragraph"]) > F.struct(x["template"], x["paragraph"])
    other = lambda x: F.exists("all", lambda y: (y["family"] == x["family"]) & (~y["wrapped"] | fuller(y, x)))
    found = F.concat("own", F.filter("all", lambda x: x["wrapped"] & ~other(x)))
    found = F.array_sort(F.transform(found, lambda x: F.struct(*(x[name].alias(name) for name in ("paragraph", "family", "chance", "template")))))
    rows = rows.select("doc_id", F.coalesce(found, F.expr("array()").cast("array<struct<paragraph: int, family: string, chance: double, template: double>>")).alias("notices"))
    return rows.select("doc_id", "notices", F.array_sort(F.array_distinct(F.transform("notices", lambda x: x["family"]))).alias("families"))

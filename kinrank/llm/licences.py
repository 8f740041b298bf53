"""Licence notices in whole texts: each line, sentence and paragraph against templates, by the word pairs they share."""

from __future__ import annotations

import json
import math
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinrank.llm.frames import once

#: Names under which notices refer to licences, by SPDX identifier.
LICENCE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPLv3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "BSL-1.0": ("Boost Software License, Version 1.0",),
    "CC-BY-4.0": ("CC BY 4.0", "Creative Commons Attribution 4.0 International License"),
    "CC-BY-NC-4.0": ("CC BY-NC 4.0", "Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC-BY-ND-4.0": ("CC BY-ND 4.0", "Creative Commons Attribution-NoDerivatives 4.0 International License"),
    "CC-BY-SA-4.0": ("CC BY-SA 4.0", "Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC0-1.0": ("CC0 1.0", "CC0 1.0 Universal Public Domain Dedication"),
    "EPL-2.0": ("Eclipse Public License, version 2.0",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPLv2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPLv3"),
    "ISC": ("ISC License",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3",),
    "MIT": ("MIT License",),
    "MPL-2.0": ("Mozilla Public License, version 2.0",),
    "Zlib": ("zlib License",),
}

#: Sentences in which notices name a licence.
NOTICE_FORMS = (
    "Licensed under {}", "Licensed under the {}", "Released under {}", "Released under the {}", "Distributed under the {}",
    "This work is licensed under {}", "This work is licensed under a {}", "This work is licensed under the {}",
    "This project is licensed under the {}", "This software is released under the {}", "SPDX-License-Identifier: {}",
)

#: Passages of the licences themselves and of the headers that they ask for.
LICENCE_PASSAGES = (
    ("AGPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero "
     "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) "
     "any later version."),
    ("All-rights-reserved", "All rights reserved."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in "
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("Apache-2.0", "Unless required by applicable law or agreed to in writing, software distributed under the License is "
     "distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the "
     "License for the specific language governing permissions and limitations under the License."),
    ("BSD-2-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
     "that the following conditions are met:"),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
     "promote products derived from this software without specific prior written permission."),
    ("BSL-1.0", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
     "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, execute, and "
     "transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is "
     "furnished to do so, all subject to the following:"),
    ("EPL-2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
     "which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("GPL-2.0", "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any "
     "later version."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
     "later version."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
     "granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("LGPL-2.1", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any "
     "later version."),
    ("LGPL-3.0", "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General "
     "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any "
     "later version."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the "
     "rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit "
     "persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
     "not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("Zlib", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to "
     "alter it and redistribute it freely, subject to the following restrictions:"),
)


#: Lines without a letter or digit, such as blank ones and those of a comment that hold only its mark.
BETWEEN_PARAGRAPHS = "\n(?:[^A-Za-z0-9\n\x80-\U0010FFFF]*\n)+"
BETWEEN_SENTENCES = f"(?<=[.!?:;])[ \t\r\n]+(?=[^a-z])|{BETWEEN_PARAGRAPHS}"


def licence_templates() -> list[tuple[str, str]]:
    """All templates as (licence, text): passages, and every notice form with every name and identifier."""
    return [*LICENCE_PASSAGES, *((licence, form.format(name)) for licence, names in LICENCE_NAMES.items()
                                 for name in (*names, licence) for form in NOTICE_FORMS)]


def word_pairs(text: str) -> list[str]:
    """The different pairs of neighbouring words, in lower case and without punctuation."""
    words = re.sub("[^a-z0-9]+", " ", text.lower()).split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:], strict=False)})


def marker_pairs(templates: list[list[str]], threshold: float) -> list[str]:
    """Word pairs of which any text that reaches ``threshold`` with a template has at least one.

    Such a text shares at least ``threshold / (2 - threshold)`` of the template's
    pairs, so it cannot lack all of the others and one more. The longest pairs
    are taken, since they are rare elsewhere.
    """
    found = set()
    for pairs in templates:
        shared = math.ceil(len(pairs) * threshold / (2 - threshold) - 1e-9)
        found |= set(sorted(pairs, key=len, reverse=True)[:len(pairs) - shared + 1])
    return sorted(found)


def _pairs(text: Column) -> Column:
    """What :func:`word_pairs` gives, as an expression."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), "[^a-z0-9]+", " ")), " ")
    return once(words, lambda w: F.array_distinct(F.zip_with(
        F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))), F.slice(w, 2, F.size(w)), lambda a, b: F.concat_ws(" ", a, b))))


def find_licences(docs: DataFrame, templates: list[tuple[str, str]] | None = None, threshold: float = 0.8) -> DataFrame:
    """``(doc_id, part, number, licence, score, notice)``: each part of a text that reads like a licence notice.

    ``part`` is ``line``, ``paragraph`` for several lines between those without
    words, or ``sentence`` for what ends with a full stop, colon or such a line
    and is no whole line or paragraph; each is numbered from 0 within the text. Thus notices
    are found that stand in a comment or beside other text. ``score`` is the Dice coefficient of the
    different word pairs of notice and template, at least ``threshold``; only
    templates whose size allows it are compared, and the best one counts, on a
    tie the last by name. Null and empty texts have no row, repeated rows each
    their own, and all other columns are ignored.
    """
    known = [(licence, word_pairs(text)) for licence, text in (licence_templates() if templates is None else templates)]
    known = [(licence, pairs) for licence, pairs in known if pairs]
    # One constant for the whole plan.
    table = F.from_json(F.lit(json.dumps([{"licence": n, "size": len(p), "pairs": p} for n, p in known])),
                        "array<struct<licence:string,size:int,pairs:array<string>>>")
    pairs = [p.replace(" ", "[^a-z0-9]+") for p in marker_pairs([p for _, p in known], threshold)]
    markers = rf"(?<![a-z0-9])(?:{'|'.join(pairs) or '(?!)'})(?![a-z0-9])"
    bound = threshold / (2 - threshold)

    def parts(name: str, pattern: str) -> Column:
        return F.transform(F.split("text", pattern, -1), lambda t, i: F.struct(F.lit(name).alias("part"), i.alias("number"), t.alias("notice")))

    lines, paragraphs = parts("line", "\n"), F.filter(parts("paragraph", BETWEEN_PARAGRAPHS), lambda p: F.contains(F.trim(p["notice"]), F.lit("\n")))
    sentences = F.filter(parts("sentence", BETWEEN_SENTENCES), lambda s: F.lower(s["notice"]).rlike(markers) & ~F.array_contains(
        F.concat(F.split("text", "\n"), F.split("text", BETWEEN_PARAGRAPHS)), s["notice"]))
    marked = docs.select("doc_id", "text").where(F.lower("text").rlike(markers)).select("doc_id", F.inline(F.concat(lines, paragraphs, sentences)))

    def best(own: Column) -> Column:
        size = F.size(own)
        close = F.filter(table, lambda t: (t["size"] >= size * bound) & (size >= t["size"] * bound))
        return F.array_max(F.transform(close, lambda t: F.struct(
            (2 * F.size(F.array_intersect(own, t["pairs"])) / (size + t["size"])).alias("score"), t["licence"].alias("licence"))))

    return marked.where(F.lower("notice").rlike(markers)).withColumn("best", once(_pairs(F.col("notice")), best)).where(F.col("best.score") >= threshold).select(
        "doc_id", "part", "number", "best.licence", "best.score", "notice")

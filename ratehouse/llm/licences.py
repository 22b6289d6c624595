"""Finding licence notices by Dice similarity of word bigrams.

Text and templates are normalised to lower-case words. A passage matches a template
if 2 * common / (its bigrams + the template's) reaches the threshold. That bounds both
the common bigrams a text must hold and the length a passage may have, so most texts
need no comparison and the others only around the template's own bigrams. The words
that tell related licences apart, such as Lesser or a version, must agree as well.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Licence notices as they are commonly written, by SPDX identifier.
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("MIT", "Released under the MIT License"),
    ("MIT", "This project is licensed under the terms of the MIT license"),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
     "documentation files (the \"Software\"), to deal in the Software without restriction"),
    ("LicenseRef-BSD", "Redistribution and use in source and binary forms, with or without modification, are permitted "
     "provided that the following conditions are met"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("LicenseRef-Proprietary", "All rights reserved"),
]
_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to
use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall
be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND,
EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND
NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER
IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS
IN THE SOFTWARE."""
_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies."""
_ISC_END = """THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT,
NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the
following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the
following disclaimer in the documentation and/or other materials provided with the distribution."""
_BSD_THIRD = """3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
products derived from this software without specific prior written permission."""
_BSD_END = """THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO
EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR
CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR
BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE."""
TEMPLATES += [
    ("MIT", _MIT), ("ISC", _ISC), ("ISC", f"{_ISC} {_ISC_END}"), ("ISC", "Released under the ISC License"),
    ("BSD-2-Clause", f"{_BSD} {_BSD_END}"), ("BSD-3-Clause", f"{_BSD} {_BSD_THIRD} {_BSD_END}"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
     "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"),
    ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007 Copyright (C) 2007 Free Software Foundation, Inc. "
     "Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."),
]
for _name, _gnu, _version in [
    ("GPL-2.0", "GNU", "2"), ("GPL-3.0", "GNU", "3"), ("AGPL-3.0", "GNU Affero", "3"),
    ("LGPL-2.0", "GNU Library", "2"), ("LGPL-2.1", "GNU Lesser", "2.1"), ("LGPL-3.0", "GNU Lesser", "3"),
]:
    TEMPLATES += [
        (_name, f"This work is licensed under the {_gnu} General Public License, version {_version}"),
        (_name, f"Licensed under the {_gnu} General Public License, version {_version}"),
        (_name, f"This program is free software: you can redistribute it and/or modify it under the terms of the {_gnu} General "
         f"Public License as published by the Free Software Foundation, either version {_version} of the License"),
    ]
for _kind, _title in [
    ("BY", "Attribution"), ("BY-SA", "Attribution-ShareAlike"), ("BY-NC", "Attribution-NonCommercial"),
    ("BY-ND", "Attribution-NoDerivatives"), ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    for _version, _scope in [("1.0", "Generic"), ("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")]:
        TEMPLATES += [
            (f"CC-{_kind}-{_version}", f"Licensed under CC {_kind} {_version}"),
            (f"CC-{_kind}-{_version}", f"Creative Commons {_title} {_version} {_scope}"),
            (f"CC-{_kind}-{_version}", f"This work is licensed under a Creative Commons {_title} {_version} {_scope} License"),
        ]
#: Words that only some of several related licences hold, by what they stand for.
TELLING = {
    "lesser": "lesser", "affero": "affero", "endorse": "endorse", "sa": "sa", "sharealike": "sa", "alike": "sa", "nc": "nc",
    "noncommercial": "nc", "commercial": "nc", "nd": "nd", "noderivatives": "nd", "noderivs": "nd", "derivatives": "nd",
}
#: A number after one of these is a version.
BEFORE_VERSION = {"version", "v", "by", "attribution", "sa", "sharealike", "alike", "nc", "noncommercial", "commercial", "nd",
                  "noderivatives", "noderivs", "derivatives"}
#: Templates with more bigrams are whole licences, which name their relatives too: only their first words must agree.
LONG, TITLE_WORDS = 500, 12
THRESHOLD = 0.8
WORD = re.compile(r"\w+")


def full_texts() -> list[tuple[str, str]]:
    """The long licences, whose texts lie beside this module."""
    return [(path.stem, path.read_text("utf-8")) for path in sorted((Path(__file__).parent / "licence_texts").glob("*.txt"))]


def telling_words(words: list[str]) -> dict[int, str]:
    """What tells related licences apart in ``words``, by place: :data:`TELLING` words and versions."""
    found = {}
    for i, word in enumerate(words):
        if word in TELLING:
            found[i] = TELLING[word]
        elif word == "library" and words[i + 1 : i + 2] == ["general"]:
            found[i] = word
        elif word.isdigit() and i and words[i - 1] in BEFORE_VERSION:
            part = words[i + 1] if i + 1 < len(words) else "0"
            found[i] = f"{word}.{part}" if part.isdigit() and len(part) == 1 else f"{word}.0"
    return found


def bigrams(words: list[str]) -> set[tuple[str, str]]:
    """Neighbouring word pairs."""
    return set(zip(words, words[1:]))


class LicenceScan:
    """Templates indexed by bigram."""

    def __init__(self, templates: list[tuple[str, str]] = TEMPLATES, threshold: float = THRESHOLD):
        self.threshold = threshold
        self.names = [name for name, _ in templates]
        texts = [WORD.findall(text.lower()) for _, text in templates]
        self.grams = [bigrams(words) for words in texts]
        self.telling = [
            set(telling_words(words[:TITLE_WORDS] if len(grams) > LONG else words).values()) for words, grams in zip(texts, self.grams)
        ]
        self.having: dict[tuple[str, str], list[int]] = {}
        for i, grams in enumerate(self.grams):
            for gram in grams:
                self.having.setdefault(gram, []).append(i)
        # Dice >= t with a passage no smaller than the common part needs common >= t * size / (2 - t).
        self.least = [math.ceil(threshold * len(g) / (2 - threshold) - 1e-9) for g in self.grams]
        # Long texts repeat bigrams, so that a passage may have as many more words as the template.
        self.most = [int(max(len(g), len(w) - 1) * (2 - threshold) / threshold + 1e-9) for g, w in zip(self.grams, texts)]

    def find(self, text: str) -> list[tuple[str, float, int, int]]:
        """(licence, similarity, start, end) of the best match at each place, in order of the text.

        Of overlapping matches of one template the most similar one counts, then the longest; of
        those of several templates the one with most bigrams in common, so a whole licence goes before its parts.
        """
        words = WORD.findall(text.lower())
        hits: dict[int, list[int]] = {}
        for place, templates in enumerate(map(self.having.get, zip(words, words[1:]))):
            for i in templates or ():
                hits.setdefault(i, []).append(place)
        found, telling = [], None
        for i, places in hits.items():
            if len(places) >= self.least[i]:
                telling = telling_words(words) if telling is None else telling
                found += _apart(sorted(self._passages(i, places, words, telling), key=lambda f: (-f[0], f[1] - f[2], f[1])))
        if not found:
            return []
        spans = [m.span() for m in WORD.finditer(text)]
        if len(spans) != len(words):  # lower-casing changed the words of a rare script
            spans = [m.span() for m in WORD.finditer("".join(c.lower() if len(c.lower()) == 1 else c for c in text))]
        kept = _apart(sorted(found, key=lambda f: (-f[4], -f[0], f[1], f[3])))
        return [
            (self.names[i], score, spans[a][0], spans[min(b, len(spans) - 1)][1])
            for score, a, b, i, _ in sorted(kept, key=lambda f: f[1])
        ]

    def _passages(self, i: int, places: list[int], words: list[str], telling: dict[int, str]) -> list[tuple]:
        """The best passage that begins at each place with a bigram of template ``i``.

        Each is similarity, first and last word, template and common bigrams. Within a whole
        licence only the first passage that matches is looked for, and then its best beginning.
        """
        size, out, after = len(self.grams[i]), [], 0
        for n, a in enumerate(places[: len(places) - self.least[i] + 1]):
            if a < after or places[n + self.least[i] - 1] - a >= self.most[i]:
                continue
            score, b, common = self._best_end(i, a, words, telling, 1)
            if size > LONG:
                if score < self.threshold:  # a few words further on, the similarity is nearly the same
                    after = a + 1 + int((self.threshold - score) * size / 3)
                    continue
                score, a, common = self._best_end(i, b - 1, words, telling, -1)
                title = telling_words(words[max(0, a - 3) : a + TITLE_WORDS])
                after = b
                if set(title.values()) != self.telling[i]:
                    continue
            if score >= self.threshold:
                out.append((score, a, b, i, common))
        return out

    def _best_end(self, i: int, begin: int, words: list[str], telling: dict[int, str], step: int) -> tuple[float, int, int]:
        """Similarity, other end and common bigrams of the best passage from the bigram at ``begin`` on, or back if step is -1."""
        grams, seen, common, best = self.grams[i], set(), 0, (0.0, begin, 0)
        whole = len(grams) > LONG
        own = {telling[begin]} if begin in telling else set()
        for b in range(begin, max(-1, min(len(words) - 1, begin + step * self.most[i])), step):
            if not whole and b + 1 in telling:
                own.add(telling[b + 1])
            gram = (words[b], words[b + 1])
            if gram in seen:
                if whole and gram in grams and best[1] == b + (step < 0):  # repeated words at the edge, as in titles, belong to it
                    best = (best[0], b + (step > 0), best[2])
                continue
            seen.add(gram)
            if gram in grams:
                common += 1
                score = 2 * common / (len(seen) + len(grams))
                if score > best[0] and (whole or own == self.telling[i]):
                    best = (score, b + 1 if step > 0 else b, common)
        return best


def _apart(found: list[tuple]) -> list[tuple]:
    """The matches that overlap none before them in the list."""
    kept: list[tuple] = []
    # Kept matches lie apart, so only the two next to a new one can overlap it.
    starts: list[int] = []
    ends: list[int] = []
    for match in found:
        i = bisect_right(starts, match[1])
        if (i == 0 or ends[i - 1] < match[1]) and (i == len(starts) or match[2] < starts[i]):
            kept.append(match)
            starts.insert(i, match[1])
            ends.insert(i, match[2])
    return kept


def licences_in(text: Column) -> Column:
    """Licence notices of whole texts: licence, similarity, start, end. None for null or empty texts."""

    known = TEMPLATES + full_texts()

    @F.pandas_udf("array<struct<licence:string,similarity:double,start:int,end:int>>")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        templates = LicenceScan(known)
        for texts in batches:
            rows = [[dict(licence=n, similarity=s, start=a, end=b) for n, s, a, b in templates.find(t or "")] for t in texts]
            yield pd.Series(rows, dtype=object)

    return scan(text)

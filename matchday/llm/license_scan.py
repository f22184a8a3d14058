"""License notices by conditional compression.

A passage that may be a notice is compressed with the wordings of the known licenses as raw dictionaries. The more bytes
a wording saves, the closer it is; the winner must then hold every word that tells its license from others. Headers and
permission texts are looked for first, by runs of their words over any number of lines, then short notices in what is left.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Usual short notices by SPDX name.
NOTICES = {
    "AGPL-3.0": ["This program is licensed under the GNU Affero General Public License, version 3."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "Artistic-2.0": ["Licensed under the Artistic License 2.0."],
    "BSD-2-Clause": ["Distributed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Distributed under the BSD 3-Clause License."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.", "Creative Commons Attribution 4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.", "Creative Commons Attribution-NonCommercial 4.0"],
    "CC-BY-NC-ND-4.0": ["Licensed under CC BY-NC-ND 4.0.", "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0"],
    "CC-BY-NC-SA-4.0": ["Licensed under CC BY-NC-SA 4.0.", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0"],
    "CC-BY-ND-4.0": ["Licensed under CC BY-ND 4.0.", "Creative Commons Attribution-NoDerivatives 4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.", "Creative Commons Attribution-ShareAlike 4.0"],
    "CC0-1.0": ["Released under CC0 1.0.", "CC0 1.0 Universal", "Creative Commons Zero 1.0"],
    "EPL-1.0": ["Licensed under the Eclipse Public License 1.0."],
    "EPL-2.0": ["Licensed under the Eclipse Public License 2.0."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "ISC": ["Released under the ISC License."],
    "LGPL-2.0": ["This library is licensed under the GNU Library General Public License, version 2."],
    "LGPL-2.1": ["This library is licensed under the GNU Lesser General Public License, version 2.1."],
    "LGPL-3.0": ["This library is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": ["Released under the MIT License."],
    "MPL-2.0": ["This file is subject to the terms of the Mozilla Public License, version 2.0."],
    "OFL-1.1": ["This font is licensed under the SIL Open Font License, Version 1.1."],
    "Unlicense": ["Released under the Unlicense."],
    "Zlib": ["Released under the zlib License."],
}
#: The terms of GNU notices, with the kind and version of the license.
GNU_HEADER = "is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."
GNU_ONLY = "is free software; you can redistribute it and/or modify it under the terms of the GNU {} version {} as published by the Free Software Foundation."
GNU_TITLE = "GNU {} Version {}, {} Copyright (C) {} Free Software Foundation, Inc. Everyone is permitted to copy and distribute verbatim copies of this license document, but changing it is not allowed."
BSD = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
#: Standard headers, permission texts and beginnings of full license texts: SPDX name, the words that tell it from others, wording.
TEXTS = [
    *[
        (name, f"{kind} {version}", wording.format(kind, version, date, date[-4:]))
        for name, kind, version, date in (
            ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
            ("GPL-2.0", "General Public License", "2", "June 1991"),
            ("GPL-3.0", "General Public License", "3", "29 June 2007"),
            ("LGPL-2.0", "Library General Public License", "2", "June 1991"),
            ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
            ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
        )
        for wording in (GNU_HEADER, GNU_ONLY, GNU_TITLE)
    ],
    ("Apache-2.0", "Apache 2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0'),
    ("Apache-2.0", "Apache 2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/ TERMS AND CONDITIONS FOR USE, REPRODUCTION, AND DISTRIBUTION"),
    ("BSD-2-Clause", "redistribution source binary", BSD),
    ("BSD-3-Clause", "redistribution source binary endorse promote", f"{BSD} 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("BSL-1.0", "permission granted third-parties", 'Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the Software is furnished to do so'),
    ("EPL-2.0", "Eclipse 2.0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"),
    ("ISC", "permission granted fee", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("MIT", "permission granted sublicense", 'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.'),
    ("MPL-2.0", "Mozilla 2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("Unlicense", "unencumbered", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means."),
    ("Zlib", "permission granted alter", "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:"),
]
#: So many words in a row that a text has in common with a wording make it worth a comparison.
RUN = 4
#: Words of a notice that do not tell one license from another.
COMMON = set("this work program library font file is subject to the terms of licensed released distributed under license version spdx-license-identifier".split())
#: A text without any of these has no notice; a sentence without any is no short notice.
CUE = r"(?i)licen[cs]e|\bCC0\b|\bCC.BY\b|creative\s+commons|permission\W+is\W+(?:hereby|granted)|is\W+hereby\W+granted|unencumbered\W+software|redistributions?\W+and\W+use"

Found = tuple[int, str, float, list[str], str]


def _words(text: str) -> list[str]:
    return [w for w, _, _ in _placed(text)]


def _placed(text: str) -> list[tuple[str, int, int]]:
    """Lower-case words with their start and end."""
    return [(m[0].lower(), m.start(), m.end()) for m in re.finditer(r"\w[\w-]*(?:\.\w+)*", text)]


class Wording:
    def __init__(self, name: str, text: str, telling: set[str] | None = None):
        self.name, self.words = name, _words(text)
        self.telling = set(self.words) - COMMON if telling is None else telling
        self.with_ = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))

    def differences(self, words: list[str]) -> list[str] | None:
        """Words that lack (``-``) and that are added (``+``); None if a telling word lacks."""
        parts = [op for op in SequenceMatcher(None, self.words, words, autojunk=False).get_opcodes() if op[0] != "equal"]
        lacking = [w for _, a, b, _, _ in parts for w in self.words[a:b]]
        return None if self.telling & set(lacking) else [f"-{w}" for w in lacking] + [f"+{w}" for _, _, _, c, d in parts for w in words[c:d]]


class Scanner:
    def __init__(self, notices: dict[str, list[str]], texts: list[tuple[str, str, str]]):
        self.plain, self.cue = zstandard.ZstdCompressor(level=3), re.compile(CUE)
        self.short = [Wording(name, text) for name, wordings in notices.items() for text in (*wordings, f"SPDX-License-Identifier: {name}")]
        self.long = [Wording(name, text, set(_words(telling))) for name, telling, text in texts]
        self.runs: dict[tuple[str, ...], list[tuple[int, int]]] = {}
        for number, wording in enumerate(self.long):
            for at in range(len(wording.words) - RUN + 1):
                self.runs.setdefault(tuple(wording.words[at:at + RUN]), []).append((number, at))

    def best(self, block: str) -> tuple[str, float, list[str]] | None:
        """Name, share of bytes saved and words that differ, of the short notice that saves most and holds; else None."""
        data, words = block.encode(), _words(block)
        alone = len(self.plain.compress(data))
        for size, name, wording in sorted(((len(w.with_.compress(data)), w.name, w) for w in self.short), key=lambda x: x[:2]):
            if size < alone and (differences := wording.differences(words)) is not None:
                return name, 1 - size / alone, differences
        return None

    def laid(self, text: str, words: list[tuple[str, int, int]], wording: Wording, start: int) -> tuple[int, str, float, list[str], int, int] | None:
        """The passage near a word that repeats at least half of a wording, the bytes that this saves first; else None."""
        first = max(0, start - RUN)
        near = [w for w, _, _ in words[first:start + len(wording.words) * 5 // 4 + RUN]]
        equal = [m for m in SequenceMatcher(None, wording.words, near, autojunk=False).get_matching_blocks() if m.size > 1]
        if 2 * sum(m.size for m in equal) < len(wording.words):
            return None
        a, b = first + equal[0].b, first + equal[-1].b + equal[-1].size
        differences = wording.differences([w for w, _, _ in words[a:b]])
        data = text[words[a][1]:words[b - 1][2]].encode()
        alone, size = len(self.plain.compress(data)), len(wording.with_.compress(data))
        return None if differences is None or size >= alone else (alone - size, wording.name, 1 - size / alone, differences, a, b)

    def passages(self, text: str) -> Iterator[tuple[int, int, str, float, list[str]]]:
        """Start and end of headers and permission texts, with license, share of bytes saved and words that differ."""
        words, tried, at = _placed(text), set(), 0
        names = [w for w, _, _ in words]
        while at <= len(names) - RUN:
            places = {(number, at - k) for number, k in self.runs.get(tuple(names[at:at + RUN]), ())} - tried
            tried |= places
            found = [x for number, start in sorted(places) if (x := self.laid(text, words, self.long[number], start))]
            at += 1
            if found:
                _, name, saved, differences, a, b = max(found, key=lambda x: x[0])
                yield words[a][1], words[b - 1][2], name, saved, differences
                at = max(at, b)

    def scan(self, text: str) -> list[Found]:
        """All notices of a text, each with the number of the sentence in which it begins."""
        bounds = [0, *(m.end() for m in re.finditer(r"\n|(?<=[.!?])\x20", text)), len(text) + 1]
        sentences = [text[a:b - 1] for a, b in zip(bounds, bounds[1:])]
        out, taken = [], set()
        for start, end, name, saved, differences in self.passages(text):
            first, last = bisect_right(bounds, start) - 1, bisect_right(bounds, end - 1) - 1
            taken.update(range(first, last + 1))
            out.append((first, name, saved, differences, text[start:end]))
        wraps = lambda i: 0 <= i < len(sentences) - 1 and not {i, i + 1} & taken and sentences[i].strip() and sentences[i + 1].strip() and sentences[i].rstrip()[-1] not in ".!?"
        cued = [i for i, sentence in enumerate(sentences) if self.cue.search(sentence)]
        for joined in (False, True):  # sentences by themselves, then with the lines that they are wrapped over
            for i in cued:
                if i in taken:
                    continue
                a, b = (i - bool(wraps(i - 1)), i + bool(wraps(i))) if joined else (i, i)
                block = "\n".join(sentences[a:b + 1])
                if (b > a or not joined) and (best := self.best(block)):
                    taken.update(range(a, b + 1))
                    out.append((a, *best, block))
        return sorted(out, key=lambda x: x[0])


def find_notices(docs: DataFrame, notices: dict[str, list[str]] = NOTICES, texts: list[tuple[str, str, str]] = TEXTS) -> DataFrame:
    """License notices in all texts: ``doc_id``, ``sentence`` (its number from 0), ``license``, ``saved``, ``differences``, ``notice``.

    ``saved`` is the share of compressed bytes that the known wording saves; ``differences`` lists words of it that
    lack (``-``) and words that are added (``+``). Sentences end at line ends and after a full stop before a space; a notice over
    several has the number of the first. Of a long license, its beginning is the notice. Null and empty texts have no row;
    repeated rows repeat theirs. On equal sizes the first license by name is tried first.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(notices, texts)
        for batch in batches:
            found = [scanner.scan(text) for text in batch.column("text").to_pylist()]
            at = pa.array([i for i, rows in enumerate(found) for _ in rows], pa.int64())
            columns = list(zip(*(row for rows in found for row in rows), strict=True)) or [()] * 5
            types = [pa.int32(), pa.string(), pa.float64(), pa.list_(pa.string()), pa.string()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(at), *map(pa.array, columns, types)], ["doc_id", "sentence", "license", "saved", "differences", "notice"])

    found = docs.where(F.col("text").rlike(CUE)).select("doc_id", "text")
    return found.mapInArrow(scan, "doc_id long, sentence int, license string, saved double, differences array<string>, notice string")

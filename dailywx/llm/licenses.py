"""Licence notices in documents, by a suffix automaton of licence texts."""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from dailywx.llm.contamination import words_of
from dailywx.llm.text import slices, texts_of

#: Phrases that name a licence wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Texts and notices of licences, in paragraphs that are looked for one by one.  Short licences are here as a whole; of
#: long ones, the notice by which works are put under them.
NOTICES = {
    "mit": """Released under the MIT License.

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy,
modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
Software is furnished to do so, subject to the following conditions:

Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation
files, to deal in the Software without restriction.

The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.

THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE,
ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.""",
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies.

THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED
WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR
CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF
CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF THIS
SOFTWARE.""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:

Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.

Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.

Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products
derived from this software without specific prior written permission.

THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL,
EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF
USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT
LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED
OF THE POSSIBILITY OF SUCH DAMAGE.""",
    "zlib": """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
liable for any damages arising from the use of this software.

Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and
redistribute it freely, subject to the following restrictions:

The origin of this software must not be misrepresented; you must not claim that you wrote the original software. If you use
this software in a product, an acknowledgment in the product documentation would be appreciated but is not required.

Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software.

This notice may not be removed or altered from any source distribution.""",
    "unlicense": """This is free and unencumbered software released into the public domain.

Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
    "apache": """Licensed under the Apache License, Version 2.0.

You may not use this file except in compliance with the License.

Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS
IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "gpl": """This work is licensed under the GNU General Public License, version 3.

This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License.

This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty
of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.""",
    "cc-by": """This work is licensed under a Creative Commons Attribution 4.0 International License.

Licensed under CC BY 4.0.""",
    "cc-by-sa": """This work is licensed under a Creative Commons Attribution ShareAlike 4.0 International License.

Licensed under CC BY SA 4.0.""",
    "cc-by-nc": """This work is licensed under a Creative Commons Attribution NonCommercial 4.0 International License.

Licensed under CC BY NC 4.0.""",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "epl": """This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0
which is available at""",
}


class NoticeAutomaton:
    """All runs of words of the notices' paragraphs in one automaton; a state knows where its runs end."""

    def __init__(self, notices: dict[str, str]):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.ends: list[set[tuple[int, int]]] = [set()]
        self.paragraphs: list[tuple[str, int]] = []
        for label, text in notices.items():
            for paragraph in text.split("\n\n"):
                words = words_of(paragraph.encode())
                last = 0
                for i, word in enumerate(words):
                    last = self._extend(last, word)
                    self.ends[last].add((len(self.paragraphs), i + 1))
                self.paragraphs.append((label, len(words)))
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            self.ends[self.link[state]] |= self.ends[state]

    def _state(self, length: int, link: int, after: dict[bytes, int]) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        self.ends.append(set())
        return len(self.next) - 1

    def _split(self, before: int, word: bytes) -> int:
        """The state of exactly the run before + word, parted from longer runs if need be."""
        to = self.next[before][word]
        if self.length[to] == self.length[before] + 1:
            return to
        own = self._state(self.length[before] + 1, self.link[to], dict(self.next[to]))
        self.link[to] = own
        while before >= 0 and self.next[before].get(word) == to:
            self.next[before][word] = own
            before = self.link[before]
        return own

    def _extend(self, last: int, word: bytes) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new, at = self._state(self.length[last] + 1, 0, {}), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            self.link[new] = self._split(at, word)
        return new

    def matches(self, words: list[bytes]) -> Iterator[tuple[int, int, int]]:
        """(word after it, length, state) of each run that can't be longer, from the longest match at every word."""
        state, length = 0, 0
        for i, word in enumerate(words):
            if word not in self.next[state]:
                if length:
                    yield i, length, state
                while state > 0 and word not in self.next[state]:
                    state = self.link[state]
                length = self.length[state]
            if (to := self.next[state].get(word)) is not None:
                state, length = to, length + 1
            else:
                length = 0
        if length:
            yield len(words), length, state

    def covered(self, words: list[bytes], least: int, gap: int, share: float) -> list[tuple[str, float, int, int]]:
        """(label, share, start, stop) of every place where a chain of matches covers that ``share`` of a paragraph.

        A chain is matches of ``least`` words or more that follow each other in the text and in the paragraph, with up to
        ``gap`` words between them.  Of chains of one paragraph that overlap, the one with most words counts.
        """
        growing: dict[int, list[tuple[int, int, int, int]]] = {}  # by paragraph: (start, stop, end in it, words)
        whole: dict[int, list[tuple[int, int, int]]] = {}
        for stop, length, state in self.matches(words):
            if length < least:
                continue
            for paragraph, end in self.ends[state]:
                start, n = stop - length, length
                # Matches come in text order, so a chain that is too far behind can't grow any more.
                near = [c for c in growing.get(paragraph, ()) if c[1] + gap >= stop - length]
                for a, b, e, m in near:
                    if b <= stop - length and e <= end - length and m + length > n:
                        start, n = a, m + length
                growing[paragraph] = [*near, (start, stop, end, n)]
                if n >= share * self.paragraphs[paragraph][1]:
                    whole.setdefault(paragraph, []).append((n, start, stop))
        found = []
        for paragraph, chains in whole.items():
            label, size = self.paragraphs[paragraph]
            taken: list[tuple[int, int]] = []
            for n, start, stop in sorted(chains, key=lambda c: (-c[0], c[1])):
                at = bisect.bisect(taken, (start, stop))
                if (not at or taken[at - 1][1] <= start) and (at == len(taken) or stop <= taken[at][0]):
                    taken.insert(at, (start, stop))
                    found.append((label, n / size, start, stop))
        return sorted(found, key=lambda x: x[2:])


def scan_licenses(
    docs: DataFrame, notices: dict[str, str] = NOTICES, phrases: dict[str, str] = PHRASES, least: int = 3, gap: int = 5,
    share: float = 0.7, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Licence phrases and notices in every whole text.

    Returns (doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score, spans).  ``n_base`` counts the
    places of ``phrases``, and ``first_word`` and ``last_word`` are the smallest and largest of them, null if there is
    none.  ``labels`` also has the licences of which a paragraph is covered to at least ``share``; ``spans`` has every such place.
    ``score`` is the largest share, or 1 with a phrase.  Null text has no words.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = (
        f"doc_id {id_type}, n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, "
        "labels string, score double, spans array<struct<label:string,share:double,start:bigint,stop:bigint>>"
    )
    wanted = {tuple(words_of(p.encode())): label for p, label in phrases.items()}
    ends = {p[-1] for p in wanted}
    names = [part.split()[0] for part in schema.split(", ")]
    kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
    spans_type = pa.list_(pa.struct([("label", pa.string()), ("share", pa.float64()), ("start", pa.int64()), ("stop", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = NoticeAutomaton(notices)
        for batch in (part for whole in batches for part in slices(whole, 1)):
            out = []
            for text in batch.column(1).cast(pa.large_binary()).to_pylist():
                words = words_of(text)
                found = [
                    (i + 1 - len(p), label) for i, word in enumerate(words) if word in ends
                    for p, label in wanted.items() if i + 1 >= len(p) and tuple(words[i + 1 - len(p):i + 1]) == p
                ]
                spans = automaton.covered(words, least, gap, share)
                base = {label for _, label in found}
                at = [i for i, _ in found]
                out.append((
                    len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted(base)),
                    ",".join(sorted(base | {x[0] for x in spans})), 1.0 if found else max((x[1] for x in spans), default=0.0),
                    [dict(zip(("label", "share", "start", "stop"), x)) for x in spans],
                ))
            columns = [pa.array(c, k) for c, k in zip(zip(*out), [*kinds, spans_type])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names[:9])

    return texts_of(docs, id_col, text_col).mapInArrow(scan, schema)

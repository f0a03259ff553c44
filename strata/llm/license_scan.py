"""Find licence notices in texts with a suffix automaton of licence templates.

The automaton holds every run of words of every template.  A text's words are
streamed through it once: after each word it knows the longest run of template
words that ends there (the matching statistics).  Long runs that follow each
other in both the text and one template are chained into a span, which counts if
it covers enough of the template.  Short phrases are templates of their own that
must be found whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import lowered

# Phrases that are found wherever their words stand consecutively, and their labels.
PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
# Notices and grants of common licences, and their labels.
TEMPLATES = {
    "apache-2.0": [
        "licensed under the apache license version 2.0",
        "licensed under the apache license version 2.0 the license you may not use this file except in compliance with the license"
        " you may obtain a copy of the license at http www.apache.org licenses license-2.0"
        " unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis"
        " without warranties or conditions of any kind either express or implied"
        " see the license for the specific language governing permissions and limitations under the license",
    ],
    "mit": [
        "released under the mit license",
        "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software"
        " to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense"
        " and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions"
        " the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    ],
    "bsd": [
        "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met"
        " redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer"
        " redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer"
        " in the documentation and or other materials provided with the distribution",
    ],
    "gpl-notice": [
        "this work is licensed under the gnu general public license version 3",
        "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license"
        " as published by the free software foundation either version 3 of the license or at your option any later version",
    ],
    "cc-by-nc": ["licensed under cc by-nc 4.0", "this work is licensed under a creative commons attribution-noncommercial 4.0 international license"],
    "cc-by-sa": ["this work is licensed under a creative commons attribution-sharealike 4.0 international license"],
    "warranty-disclaimer": [
        "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability"
        " fitness for a particular purpose and noninfringement",
    ],
}
# Least words of a run that is chained, and words that may separate two runs.
RUN_WORDS = 4
GAP_WORDS = 8
# Share of a template that its span must cover.
COVERAGE = 0.6

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def words(text: str | None) -> list[bytes]:
    """Lower-case words: runs of ASCII letters and digits and of all characters beyond ASCII."""
    return _WORD.findall(lowered(text))


@dataclass
class Template:
    label: str
    words: list[bytes]
    phrase: bool


@dataclass
class Automaton:
    """Generalised suffix automaton of templates over word numbers.

    length, link and next are those of each state.  where: a template and the
    position of a word in it at which the state's runs end.  phrases: the
    phrases whose words end the state's runs, with their lengths.
    """

    templates: list[Template]
    ids: dict[bytes, int] = field(default_factory=dict)
    next: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    where: list[list[tuple[int, int]]] = field(default_factory=lambda: [[]])
    phrases: list[tuple[tuple[int, int], ...]] = field(default_factory=list)

    def __post_init__(self) -> None:
        for number, template in enumerate(self.templates):
            last = 0
            for at, word in enumerate(template.words):
                last = self._add(last, self.ids.setdefault(word, len(self.ids)))
                self.where[last].append((number, at))
        # A state's runs also end wherever those of the states that link to it do.
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__, reverse=True):
            if self.link[state] > 0:
                self.where[self.link[state]] = sorted({*self.where[self.link[state]], *self.where[state]})
        whole = {}
        for number, template in enumerate(self.templates):
            if template.phrase:
                state = 0
                for word in template.words:
                    state = self.next[state][self.ids[word]]
                whole.setdefault(state, []).append((len(template.words), number))
        self.phrases = [()] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.phrases[state] = (*whole.get(state, ()), *self.phrases[self.link[state]])

    def _state(self, length: int, link: int, after: dict[int, int]) -> int:
        self.next.append(after)
        self.link.append(link)
        self.length.append(length)
        self.where.append([])
        return len(self.link) - 1

    def _split(self, state: int, word: int) -> int:
        """The state of the runs of ``state`` followed by ``word``, parted from longer runs if need be."""
        old = self.next[state][word]
        if self.length[old] == self.length[state] + 1:
            return old
        copy = self._state(self.length[state] + 1, self.link[old], dict(self.next[old]))
        self.link[old] = copy
        while state >= 0 and self.next[state].get(word) == old:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _add(self, last: int, word: int) -> int:
        if word in self.next[last]:
            return self._split(last, word)
        new = self._state(self.length[last] + 1, 0, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, word)
        return new

    def statistics(self, ids: list[int]) -> Iterator[tuple[int, int]]:
        """After each word: the state, and how many words of the longest run that ends there."""
        state, length = 0, 0
        for word in ids:
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if word in self.next[state]:
                state, length = self.next[state][word], length + 1
            yield state, length


def built_in() -> Automaton:
    phrases = [Template(label, words(text), True) for text, label in PHRASES.items()]
    return Automaton(phrases + [Template(label, words(text), False) for label, texts in TEMPLATES.items() for text in texts])


def scan_text(text: str | None, automaton: Automaton) -> dict:
    """Phrases and template spans of one text.

    phrases: (first word, label).  spans: (first word, end, label, coverage).
    """
    found = words(text)
    known = np.fromiter(map(automaton.ids.get, found, repeat(-1)), np.int64, len(found))
    # Only stretches of template words can hold a phrase or a run to chain.
    shortest = min([RUN_WORDS, *(len(t.words) for t in automaton.templates if t.phrase)])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], known >= 0, [False]])))
    phrases, runs = [], []
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        if end - start < shortest:
            continue
        stats = list(automaton.statistics(known[start:end].tolist()))
        for at, (state, length) in enumerate(stats):
            for size, number in automaton.phrases[state]:
                if size <= length:
                    phrases.append((start + at - size + 1, automaton.templates[number].label))
            # A run is as long as it gets where the next word does not extend it.
            if length >= RUN_WORDS and (at + 1 == len(stats) or stats[at + 1][1] <= length):
                runs.append((start + at - length + 1, length, state))
    return {"n_words": len(found), "phrases": sorted(phrases), "spans": _chain(runs, automaton)}


def _chain(runs: list[tuple[int, int, int]], automaton: Automaton) -> list[tuple[int, int, str, float]]:
    """Join runs, by their start in the text, that also follow each other in a template."""
    open_: dict[int, list[int]] = {}  # template -> first word, end, end in the template, words covered
    done = []

    def close(number: int) -> None:
        first, end, _, covered = open_.pop(number)
        if covered >= COVERAGE * len(automaton.templates[number].words):
            done.append((first, end, automaton.templates[number].label, covered / len(automaton.templates[number].words)))

    for start, length, state in runs:
        for number, at in automaton.where[state]:
            if automaton.templates[number].phrase:
                continue
            if number in open_:
                first, end, position, covered = open_[number]
                if start - end <= GAP_WORDS and at > position:
                    new = min(length, at - position, start + length - end)
                    open_[number] = [first, start + length, at, covered + new]
                    continue
                if start < end and length <= covered:
                    continue
                close(number)
            open_[number] = [start, start + length, at, length]
    for number in list(open_):
        close(number)
    return sorted(done)


def scan_licenses(documents: DataFrame) -> DataFrame:
    """Licence phrases and notices of every document.

    documents: doc_id and text; other columns are not read.  Returns doc_id,
    n_words, phrases (first word and label of every place of a phrase), spans
    (first word, end, label and coverage of every notice) and score, the best
    coverage, 1 for a phrase.  Null and empty texts have no words.  Repeated rows
    each give a row.  No rows give no rows.
    """
    automaton = documents.sparkSession.sparkContext.broadcast(built_in())

    @F.pandas_udf("struct<n_words:long,phrases:array<struct<word:long,label:string>>,spans:array<struct<word:long,end:long,label:string,coverage:double>>>")
    def scan(texts: pd.Series) -> pd.DataFrame:
        rows = [scan_text(t, automaton.value) for t in texts]
        return pd.DataFrame({
            "n_words": [r["n_words"] for r in rows],
            "phrases": [[{"word": w, "label": l} for w, l in r["phrases"]] for r in rows],
            "spans": [[{"word": a, "end": b, "label": l, "coverage": c} for a, b, l, c in r["spans"]] for r in rows],
        })

    score = F.greatest(F.when(F.size("phrases") > 0, 1.0).otherwise(0.0), F.coalesce(F.array_max(F.col("spans.coverage")), F.lit(0.0)))
    return documents.select("doc_id", scan("text").alias("s")).select("doc_id", "s.*").withColumn("score", score)

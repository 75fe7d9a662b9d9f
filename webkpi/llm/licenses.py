"""Licence texts inside documents, found with a generalised suffix automaton.

The words of all licence templates form one suffix automaton. A document is
streamed through it word by word; at every word the automaton knows the longest
run of words ending there that occurs in some template (the matching
statistics), and the longest for each template. Runs that cannot grow further
are chained, template by template, into spans of the document that cover the
template in order.

Notices of related licences differ in a word or two, so a span counts only if
it also agrees with its template in those: the version and words such as
"Lesser" or "ShareAlike".

Short phrases that are to be found at every place belong to the automaton too:
a phrase ends at a word exactly when the run there is long enough and the
phrase's state lies on the suffix links of the current one.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webkpi.llm.columns import lower_ascii, whole_text
from webkpi.llm.license_texts import LICENSE_TEXTS

#: Letters and digits in ASCII, and everything beyond it.
LICENSE_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Phrases that name a licence wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: What may follow "Attribution" in the name of a Creative Commons licence, and its label.
_CREATIVE_COMMONS = {
    "": "cc-by",
    "-ShareAlike": "cc-by-sa",
    "-NoDerivatives": "cc-by-nd",
    "-NonCommercial": "cc-by-nc",
    "-NonCommercial-ShareAlike": "cc-by-nc-sa",
    "-NonCommercial-NoDerivatives": "cc-by-nc-nd",
}
_CREATIVE_COMMONS_VERSIONS = ["1.0 Generic", "2.0 Generic", "2.5 Generic", "3.0 Unported", "4.0 International"]

#: Whole licences, and the notices that they ask to be put into works, with their labels.
TEMPLATES = LICENSE_TEXTS | {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the \"Software\"), to deal in the Software without restriction": "mit",
    "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at": "apache-2",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License": "gpl-3",
    "licensed under the GNU General Public License, version 3": "gpl-3",
    "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation; either version 2 of the License": "gpl-2",
    "licensed under the GNU General Public License, version 2": "gpl-2",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation": "gpl",
    "licensed under the GNU General Public License": "gpl",
    "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation": "lgpl",
    "licensed under the GNU Lesser General Public License": "lgpl",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General "
    "Public License as published by the Free Software Foundation": "agpl",
    "licensed under the GNU Affero General Public License": "agpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met": "bsd",
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0": "mpl-2",
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies": "isc",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "Distributed under the Boost Software License, Version 1.0": "bsl-1",
    "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and "
    "accompanying documentation covered by this license (the \"Software\") to use, reproduce, display, distribute, "
    "execute, and transmit the Software": "bsl-1",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0":
        "epl-1",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License v. 2.0":
        "epl-2",
    "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0":
        "epl-2",
    "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this "
    "work": "cc0",
} | {
    f"This work is licensed under a Creative Commons Attribution{more} {version} License": label
    for more, label in _CREATIVE_COMMONS.items() for version in _CREATIVE_COMMONS_VERSIONS
}

#: What tells a licence from its relatives, in words parted by single blanks. The Lesser licence was first named Library;
#: the BSD licence with three clauses protects names.
_VARIANTS = [re.compile(rf"\b{words}") for words in (
    "(?:lesser|library) general", "affero general", "share ?alike", "non ?commercial", "no ?deriv",
    "neither the names?")]
_VERSION = re.compile(r"\b(?:v(?:ersion)?|public license) ?(\d+)\b")


def _variants(words: list[str]) -> tuple[list[bool], set[str]]:
    """Which variants of a licence the words name, and which versions."""
    text = " ".join(words)
    return [bool(variant.search(text)) for variant in _VARIANTS], set(_VERSION.findall(text))


@dataclass
class _State:
    length: int = 0
    link: int = -1
    next: dict[int, int] = field(default_factory=dict)
    #: Template number: where in it a run of this state ends first.
    ends: dict[int, int] = field(default_factory=dict)
    #: Template number: the same for the longest end of the run that is in it, and that end's length (0: the whole run).
    longest: dict[int, tuple[int, int]] = field(default_factory=dict)
    #: Phrases that end here, with their lengths.
    phrases: list[tuple[int, int]] = field(default_factory=list)


class TemplateAutomaton:
    """The generalised suffix automaton of word sequences."""

    def __init__(self, templates: list[list[str]], phrases: list[list[str]]):
        self.states = [_State()]
        self.words: dict[str, int] = {}
        for number, words in enumerate(templates + phrases):
            last = 0
            for end, word in enumerate(words, 1):
                last = self._extend(last, self.words.setdefault(word, len(self.words)))
                self.states[last].ends.setdefault(number, end)
        by_length = sorted(range(1, len(self.states)), key=lambda s: self.states[s].length)
        for s in reversed(by_length):  # what ends at a state also ends at those on its suffix links
            for number, end in self.states[s].ends.items():
                first = self.states[self.states[s].link].ends
                first[number] = min(end, first.get(number, end))
        for number, words in enumerate(phrases):
            state = 0
            for word in words:
                state = self.states[state].next[self.words[word]]
            self.states[state].phrases.append((number, len(words)))
        for s in by_length:
            self.states[s].phrases += self.states[self.states[s].link].phrases
        for state in self.states:
            state.ends = {n: end for n, end in state.ends.items() if n < len(templates)}
        for s in by_length:
            link = self.states[self.states[s].link]
            shorter = {n: (end, size or link.length) for n, (end, size) in link.longest.items()}
            self.states[s].longest = shorter | {n: (end, 0) for n, end in self.states[s].ends.items()}

    def _extend(self, last: int, word: int) -> int:
        states = self.states
        if word in states[last].next:
            target = states[last].next[word]
            return target if states[target].length == states[last].length + 1 else self._split(last, word)
        new = len(states)
        states.append(_State(states[last].length + 1))
        while last >= 0 and word not in states[last].next:
            states[last].next[word] = new
            last = states[last].link
        if last < 0:
            states[new].link = 0
        else:
            target = states[last].next[word]
            exact = states[target].length == states[last].length + 1
            states[new].link = target if exact else self._split(last, word)
        return new

    def _split(self, last: int, word: int) -> int:
        """Give the shorter runs of a state a state of their own."""
        states = self.states
        old, new = states[last].next[word], len(states)
        states.append(_State(states[last].length + 1, states[old].link, dict(states[old].next)))
        states[old].link = new
        while last >= 0 and states[last].next.get(word) == old:
            states[last].next[word] = new
            last = states[last].link
        return new

    def runs(self, words: list[str]) -> Iterator[tuple[int, _State, int]]:
        """For every word that ends a run: its place, and the longest run's state and length."""
        states = self.states
        state = length = 0
        for place, word in enumerate(map(self.words.get, words)):
            if word is None:
                state = length = 0
                continue
            while state and word not in states[state].next:
                state = states[state].link
                length = states[state].length
            if word in states[state].next:
                state, length = states[state].next[word], length + 1
                yield place, states[state], length


@dataclass(frozen=True)
class LicenseScanner:
    """Finds phrases and templates in texts; see :func:`scan_licenses` for the settings."""

    phrases: Mapping[str, str]
    templates: Mapping[str, str]
    least_run: int
    widest_gap: int
    least_cover: float

    def __post_init__(self):
        sources, wanted = (
            [re.findall(LICENSE_WORD, text.lower()) for text in texts] for texts in (self.templates, self.phrases))
        object.__setattr__(self, "sizes", list(map(len, sources)))
        object.__setattr__(self, "automaton", TemplateAutomaton(sources, wanted))
        object.__setattr__(self, "variants", list(map(_variants, sources)))

    def _template_runs(
        self, words: list[str], found: list[tuple[int, int]]
    ) -> Iterator[tuple[int, int, int, int]]:
        """Each template's runs that cannot grow: its number, the run's end and length, and its end in the template.

        Adds the phrases on the way to ``found``.
        """
        growing: dict[int, tuple[int, int]] = {}
        before = -1
        for place, state, length in self.automaton.runs(words):
            if state.phrases:
                found += [(place + 1 - size, number) for number, size in state.phrases if size <= length]
            if length < self.least_run and not growing:
                continue
            now = {n: (last, size or length) for n, (last, size) in state.longest.items()
                   if (size or length) >= self.least_run}
            for number, (last, size) in growing.items():
                if place != before + 1 or number not in now or now[number][1] != size + 1:
                    yield number, before + 1, size, last
            growing, before = now, place
        for number, (last, size) in growing.items():
            yield number, before + 1, size, last

    def _agreeing(self, words: list[str], spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
        """The spans whose variant and version are their template's, without those that a better one makes needless.

        Of overlapping spans of one licence the one that names the version stays, then the one that covers most.
        """
        labels = list(self.templates.values())
        kept: list[tuple[int, int, int, int]] = []
        for span in sorted(spans, key=lambda s: (-len(self.variants[s[0]][1]), -s[3], s)):
            number, start, end, _ = span
            variant, versions = self.variants[number]
            named, named_versions = _variants(words[start:end])
            if named == variant and versions <= named_versions and not any(
                start < b and a < end and (variant == self.variants[n][0] or a <= start and end <= b)
                and f"{labels[n]}-".startswith(f"{labels[number]}-") for n, a, b, _ in kept
            ):
                kept.append(span)
        return kept

    def scan(self, text: str) -> dict:
        words = re.findall(LICENSE_WORD, text)
        found: list[tuple[int, int]] = []
        chains: dict[int, list[int]] = {}  # by template: start and end in the text, end in the template, words covered
        spans: list[tuple[int, int, int, int]] = []
        for number, end, length, last in self._template_runs(words, found):
            start = end - length
            chain = chains.get(number)
            if chain and start - chain[1] <= self.widest_gap and last > chain[2]:
                chain[3] += min(length, last - chain[2])
                chain[1:3] = end, last
            else:
                if chain:
                    spans.append((number, chain[0], chain[1], chain[3]))
                chains[number] = [start, end, last, length]
        spans += [(number, c[0], c[1], c[3]) for number, c in chains.items()]
        spans = [s for s in spans if s[3] >= self.least_cover * self.sizes[s[0]]]
        labels = list(self.templates.values())
        covered = [
            {"label": labels[n], "start": a, "end": b, "cover": words_covered / self.sizes[n]}
            for n, a, b, words_covered in self._agreeing(words, spans)
        ]
        names = list(self.phrases.values())
        return {
            "n_words": len(words),
            "phrases": [{"label": names[n], "start": start} for start, n in sorted(found)],
            "spans": sorted(covered, key=lambda s: (s["start"], s["label"])),
        }


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    least_run: int = 3,
    widest_gap: int = 8,
    least_cover: float = 0.75,
) -> DataFrame:
    """Licences named or quoted in each whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id, n_words``; ``phrases``, every place of a phrase, as
    ``label, start``; and ``spans``, the parts of the text that follow a
    template, as ``label, start, end, cover``. Places count words from 0.
    Matching runs have ``least_run`` words or more and are chained over up to
    ``widest_gap`` foreign words; a chain is reported when it covers the share
    ``least_cover`` of its template and names the same variant and version of
    the licence. A template without a version stands for all versions that have
    none of their own.

    A null or empty text has no words and finds nothing. There is one row out
    per row in, repeated rows and null ids included; other columns are not
    read.
    """
    scanner = LicenseScanner(dict(phrases), dict(templates), least_run, widest_gap, least_cover)
    rows = docs.select(F.col("doc_id").cast("long"), lower_ascii(whole_text(F.col("text"))).alias("text"))
    found = "array<struct<label: string, start: long>>"
    covered = "array<struct<label: string, start: long, end: long, cover: double>>"
    place = pa.struct({"label": pa.string(), "start": pa.int64()})
    span = pa.struct({"label": pa.string(), "start": pa.int64(), "end": pa.int64(), "cover": pa.float64()})

    def scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [scanner.scan(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([r["n_words"] for r in results], pa.int64()),
                 pa.array([r["phrases"] for r in results], pa.list_(place)),
                 pa.array([r["spans"] for r in results], pa.list_(span))],
                ["doc_id", "n_words", "phrases", "spans"])

    return rows.mapInArrow(scanned, f"doc_id long, n_words long, phrases {found}, spans {covered}")

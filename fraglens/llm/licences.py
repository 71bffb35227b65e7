"""Finds licence texts in documents with a suffix automaton of known licence wordings.

The automaton holds every run of words that occurs in any template. Streaming
a text through it gives, at each word, the longest run ending there that some
template also holds, and where in the template it stands. Long runs are
chained: runs that follow each other in both the text and the template, with
small gaps for changed words, form one span, and a template counts as present
when its spans cover enough of it. Short phrases that name a licence are found
exactly, wherever their words stand one after the other.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fraglens.llm.rows import WORDS, map_rows, start, text_bytes
from fraglens.sources.tables import Tables

#: Phrases that name a licence, and the label each stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Characteristic passages of common licence texts, and the label of each.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this
        software and associated documentation files (the "Software"), to deal in the Software without
        restriction, including without limitation the rights to use, copy, modify, merge, publish,
        distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
        Software is furnished to do so, subject to the following conditions""",
    "apache": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this
        file except in compliance with the License. You may obtain a copy of the License at
        http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT
        WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "gpl": """This program is free software: you can redistribute it and/or modify it under the terms
        of the GNU General Public License as published by the Free Software Foundation, either version
        3 of the License, or (at your option) any later version. This program is distributed in the
        hope that it will be useful, but WITHOUT ANY WARRANTY""",
    "bsd": """Redistribution and use in source and binary forms, with or without modification, are
        permitted provided that the following conditions are met: Redistributions of source code must
        retain the above copyright notice, this list of conditions and the following disclaimer.""",
    "cc-by": """This work is licensed under a Creative Commons Attribution 4.0 International License.
        To view a copy of this license, visit http://creativecommons.org/licenses/by/4.0/""",
}

#: Words in a run that counts as evidence for a template.
MIN_RUN = 6
#: Words that may differ between two runs of one span.
MAX_GAP = 5
#: Share of a template that its spans must cover.
MIN_COVERED = 0.5


def words_of(text: bytes) -> list[bytes]:
    """Lower-case runs of letters, digits and non-ASCII characters."""
    return text.translate(WORDS).split()


class Automaton:
    """A generalised suffix automaton over the words of several token sequences.

    ``label`` and ``end`` give, for each state, one sequence that holds the
    state's runs and the position just after their first occurrence there.
    """

    def __init__(self, sequences: list[list[int]]):
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length, self.label, self.end = [-1], [0], [-1], [0]
        for number, sequence in enumerate(sequences):
            last = 0
            for at, token in enumerate(sequence):
                last = self._extend(last, token, number, at + 1)

    def _state(self, length: int, link: int, follow: dict[int, int], label: int, end: int) -> int:
        self.next.append(follow)
        self.length.append(length)
        self.link.append(link)
        self.label.append(label)
        self.end.append(end)
        return len(self.next) - 1

    def _split(self, state: int, target: int, token: int) -> int:
        """The state for the runs of ``target`` that extend ``state`` only; made if need be."""
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._state(self.length[state] + 1, self.link[target], dict(self.next[target]),
                            self.label[target], self.end[target])
        self.link[target] = clone
        while state >= 0 and self.next[state].get(token) == target:
            self.next[state][token] = clone
            state = self.link[state]
        return clone

    def _extend(self, last: int, token: int, label: int, end: int) -> int:
        if token in self.next[last]:
            return self._split(last, self.next[last][token], token)
        new = self._state(self.length[last] + 1, 0, {}, label, end)
        while last >= 0 and token not in self.next[last]:
            self.next[last][token] = new
            last = self.link[last]
        if last >= 0:
            self.link[new] = self._split(last, self.next[last][token], token)
        return new

    def stream(self, tokens: list[int]):
        """Yields, for each token, the state and length of the longest known run ending there."""
        state = length = 0
        for token in tokens:
            while state and token not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            if token in self.next[state]:
                state = self.next[state][token]
                length += 1
            yield state, length


class Scanner:
    """Finds phrases and template spans in texts."""

    def __init__(self, phrases: dict[str, str], templates: dict[str, str]):
        named = [words_of(p.encode()) for p in phrases]
        whole = [words_of(t.encode()) for t in templates.values()]
        self.vocabulary = {w: i for i, w in enumerate(sorted({w for s in named + whole for w in s}), 1)}
        sequences = [[self.vocabulary[w] for w in s] for s in whole + named]
        self.labels, self.sizes = list(templates), [len(s) for s in whole]
        self.automaton = Automaton(sequences)
        self.phrases = {}
        for words, label in zip(sequences[len(whole):], phrases.values()):
            *_, (state, _length) = self.automaton.stream(words)
            self.phrases[state] = (len(words), label)
        size = len(self.vocabulary) + 1
        self.follows = np.zeros(size * size, bool)
        for sequence in sequences:
            for a, b in zip(sequence, sequence[1:]):
                self.follows[a * size + b] = True
        self.size = size

    def scan(self, text: bytes) -> tuple[int, list[tuple[int, str]], list[tuple[int, int, str, float]]]:
        """Word count, phrases as (start, label), and spans as (start, end, label, share covered).

        Only stretches in which every two neighbours also stand next to each
        other in some template can hold a run, so only those are streamed.
        """
        words = words_of(text)
        n = len(words)
        get = self.vocabulary.get
        ids = np.fromiter((get(w, 0) for w in words), np.int64, n)
        known = self.follows[ids[:-1] * self.size + ids[1:]] if n > 1 else np.zeros(0, bool)
        edges = np.flatnonzero(np.diff(np.concatenate([[False], known, [False]]).astype(np.int8)))
        places, runs = [], []
        for begin, stop in edges.reshape(-1, 2).tolist():
            self._stretch(begin, ids[begin:stop + 1].tolist(), places, runs)
        return n, sorted(places), self._chain(runs)

    def _stretch(self, begin: int, tokens: list[int], places: list, runs: list) -> None:
        a = self.automaton
        open_run = None
        for at, (state, length) in enumerate(a.stream(tokens), begin + 1):
            up = state
            while up > 0:
                if up in self.phrases and length >= self.phrases[up][0]:
                    places.append((at - self.phrases[up][0], self.phrases[up][1]))
                up = a.link[up]
            run = (at - length, at, a.label[state], a.end[state]) if length >= MIN_RUN else None
            if open_run and (run is None or run[0] != open_run[0]):
                runs.append(open_run)
            open_run = run
        if open_run:
            runs.append(open_run)

    def _chain(self, runs: list[tuple[int, int, int, int]]) -> list[tuple[int, int, str, float]]:
        """Joins runs of one template whose gaps in text and template are small."""
        spans: list[list[int]] = []
        last: dict[int, list[int]] = {}
        for begin, stop, label, end in runs:
            if label >= len(self.labels):
                continue
            span = last.get(label)
            if span and begin - span[1] <= MAX_GAP and -MAX_GAP <= end - (stop - begin) - span[3] <= MAX_GAP:
                span[4] += stop - max(begin, span[1])
                span[1], span[3] = stop, end
            else:
                last[label] = span = [begin, stop, label, end, stop - begin]
                spans.append(span)
        return [(begin, stop, self.labels[label], min(1.0, covered / self.sizes[label]))
                for begin, stop, label, _end, covered in spans
                if covered >= MIN_COVERED * self.sizes[label]]


def scan_licences(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: dict[str, str] | None = None) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, places (start, label) and spans (start, stop, label, covered).

    Starts and stops count words from 0. Null and empty texts have no words
    and no finds. Repeated rows stay. The automaton is built in each task from
    the wordings alone, so its size does not depend on the documents.
    """
    phrases, templates = phrases or PHRASES, templates or TEMPLATES

    def begin():
        scanner = Scanner(phrases, templates)
        return lambda doc_id, text: [(doc_id, *scanner.scan(text))]
    return map_rows(
        docs.select("doc_id", text_bytes().alias("text")),
        "doc_id long, n_words long, places array<struct<start: long, label: string>>, "
        "spans array<struct<start: long, stop: long, label: string, covered: double>>", begin)


def licence_report(spark: SparkSession, base: str) -> DataFrame:
    """Which licences each document names or quotes, where, and how surely."""
    start(spark)
    found = scan_licences(Tables(spark, base).documents)
    named = F.array_sort(F.array_distinct("places.label"))
    starts = F.col("places.start")
    covered = F.coalesce(F.array_max("spans.covered"), F.lit(0.0))
    return found.select(
        "doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        F.array_join(named, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, F.col("spans.label"))), ",").alias("labels"),
        F.greatest(covered, F.when(F.size("places") > 0, 0.5).otherwise(0.0)).alias("score"), "spans")

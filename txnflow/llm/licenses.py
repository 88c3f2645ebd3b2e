"""Find license notices by matching text against templates with optional and replaceable regions.

A template is plain wording with markup: ``<<optional>> ... <<end>>`` may be
missing, and ``<<any:n>>`` stands for up to n words of any kind.  Each template is
compiled into an automaton over words.  A text is accepted where some run of its
words passes from the automaton's start to its end, so all mandatory wording must
match exactly, while case, punctuation and line breaks don't count.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from txnflow.llm import text_arrays as X
from txnflow.llm.bpe import with_document

#: Phrases that name a license on their own.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: The conditions that the BSD licenses share.
BSD_CONDITIONS = """redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: <<optional>> 1. <<end>> redistributions of source code must retain the above copyright
        notice, this list of conditions and the following disclaimer. <<optional>> 2. <<end>> redistributions in binary form
        must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
        and/or other materials provided with the distribution."""

#: Label and template of each notice.
TEMPLATES = [
    ("apache-2.0", "licensed under the apache license <<optional>> version <<end>> 2.0"),
    ("mit", "<<optional>> this <<any:3>> is <<end>> released under the <<optional>> terms of the <<end>> mit license"),
    ("mit", "licensed under the <<optional>> terms of the <<end>> mit license"),
    (
        "mit",
        """permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the <<optional>> "software" <<end>>), to deal in the software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of
        the software, and to permit persons to whom the software is furnished to do so, subject to the following
        conditions: the above copyright notice and this permission notice <<optional>> (including the next paragraph)
        <<end>> shall be included in all copies or substantial portions of the software""",
    ),
    ("gpl-2.0", "licensed under the <<optional>> terms of the <<end>> gnu general public license <<optional>> as published by the free software foundation <<end>> <<optional>> either <<end>> version 2"),
    ("gpl-3.0", "licensed under the <<optional>> terms of the <<end>> gnu general public license <<optional>> as published by the free software foundation <<end>> <<optional>> either <<end>> version 3"),
    ("gpl-2.0", "redistribute it and/or modify it under the terms of the gnu general public license as published by the free software foundation <<optional>> either <<end>> version 2"),
    ("gpl-3.0", "redistribute it and/or modify it under the terms of the gnu general public license as published by the free software foundation <<optional>> either <<end>> version 3"),
    ("lgpl-2.1", "redistribute it and/or modify it under the terms of the gnu lesser general public license as published by the free software foundation <<optional>> either <<end>> version 2.1"),
    ("lgpl-3.0", "redistribute it and/or modify it under the terms of the gnu lesser general public license as published by the free software foundation <<optional>> either <<end>> version 3"),
    ("mpl-2.0", "subject to the terms of the mozilla public license <<optional>> v. <<end>> <<optional>> version <<end>> 2.0"),
    (
        "isc",
        """permission to use, copy, modify, and <<optional>> or <<end>> distribute this software for any purpose with or without
        fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies""",
    ),
    ("bsd-2-clause", BSD_CONDITIONS + " this software is provided by"),
    (
        "bsd-3-clause",
        BSD_CONDITIONS
        + """ <<optional>> 3. <<end>> neither the name of <<any:12>> nor the names of its contributors may be used to endorse or
        promote products derived from this software without specific prior written permission""",
    ),
    ("cc-by-4.0", "licensed under <<optional>> a <<end>> <<optional>> creative commons <<end>> cc by 4.0"),
    ("cc-by-sa-4.0", "licensed under <<optional>> a <<end>> <<optional>> creative commons <<end>> cc by-sa 4.0"),
    ("cc-by-nc-4.0", "licensed under <<optional>> a <<end>> <<optional>> creative commons <<end>> cc by-nc 4.0"),
    ("reserved", "copyright <<optional>> (c) <<end>> <<any:8>> all rights reserved"),
]

#: Words are runs of digits, a-z (after lower-casing) and characters beyond ASCII.
IS_WORD = X.separators(bytes([*range(0x30), *range(0x3A, 0x61), *range(0x7B, 0x80)]))
ANY = -2


def word_hashes(texts: X.Texts) -> tuple[X.Words, np.ndarray]:
    texts.data = X.ASCII_LOWER[texts.data]
    words = X.words_of(texts, IS_WORD)
    return words, X.span_hashes(texts.data, words.start, words.end)


def hashes_of(wording: str) -> list[int]:
    return word_hashes(X.texts_of(pa.array([wording])))[1].tolist()


class TemplateAutomaton:
    """States are places in a template; ``steps`` has each state's (word or ANY, next state)."""

    def __init__(self, label: str, template: str):
        self.label = label
        self.steps: list[list[tuple[int, int]]] = [[]]
        free: list[tuple[int, int]] = []  # moves that take no word
        opened: list[int] = []
        for part in re.split(r"(<<[^>]*>>)", template):
            if part == "<<optional>>":
                opened.append(self._state())
                free.append((opened[-1] - 1, opened[-1]))
            elif part == "<<end>>":
                free.append((opened.pop(), len(self.steps) - 1))
            elif part.startswith("<<any:"):
                first = len(self.steps) - 1
                for _ in range(int(part[6:-2])):
                    self._word(ANY)
                free += [(s, len(self.steps) - 1) for s in range(first, len(self.steps) - 1)]
            else:
                for word in hashes_of(part):
                    self._word(word)
        self.end = len(self.steps) - 1
        closed = []
        for state in range(len(self.steps)):
            reach, todo = {state}, [state]
            while todo:
                at = todo.pop()
                new = {b for a, b in free if a == at} - reach
                reach |= new
                todo += new
            closed.append(frozenset(reach))
        self.closed = closed

    def _state(self) -> int:
        self.steps.append([])
        return len(self.steps) - 1

    def _word(self, word: int) -> None:
        self.steps[-1].append((word, len(self.steps)))
        self._state()

    def starts(self) -> set[int]:
        return {word for state in self.closed[0] for word, _ in self.steps[state]}

    def match(self, words: list[int]) -> int:
        """How many of the first words the template takes up, 0 if it doesn't match there."""
        states, longest = self.closed[0], 0
        for i, word in enumerate(words):
            reached = {to for state in states for need, to in self.steps[state] if need in (word, ANY)}
            if not reached:
                break
            states = frozenset().union(*(self.closed[s] for s in reached))
            if self.end in states:
                longest = i + 1
        return longest


def find_licenses(docs: DataFrame, text: str = "text", phrases: dict[str, str] = PHRASES, templates: Iterable[tuple[str, str]] = TEMPLATES) -> DataFrame:
    """Each input row as ``document``, with the license phrases and notices in its whole text.

    n_phrases counts the places of all phrases; first_word and last_word are the
    smallest and largest word numbers (from 0) where one starts, or null.
    phrase_labels and labels are sorted and comma-joined; labels also has those of
    matching templates.  score is 1 if a template matches, 0.5 if only a phrase does,
    else 0.  A null text is empty.
    """
    known = [(label, np.array(hashes_of(phrase), np.uint64)) for phrase, label in phrases.items()]
    automata = [TemplateAutomaton(label, template) for label, template in templates]
    longest = max((len(a.steps) for a in automata), default=0)

    def scan(batches):
        for batch in batches:
            for rows in X.slices(batch, "text"):
                words, hashes = word_hashes(X.texts_of(rows.column("text")))
                document = words.document()
                n, low, high = np.zeros(len(rows), np.int64), np.full(len(rows), np.iinfo(np.int64).max), np.full(len(rows), -1)
                base = [set() for _ in range(len(rows))]
                for label, phrase in known:
                    at = np.flatnonzero(hashes[: max(0, len(hashes) - len(phrase) + 1)] == phrase[0])
                    at = at[(document[at] == document[at + len(phrase) - 1]) & np.all([hashes[at + k] == w for k, w in enumerate(phrase)], axis=0)]
                    where, place = document[at], at - words.first[document[at]]
                    np.add.at(n, where, 1)
                    np.minimum.at(low, where, place)
                    np.maximum.at(high, where, place)
                    for d in set(where.tolist()):
                        base[d].add(label)
                labels, matched = [set(x) for x in base], np.zeros(len(rows), bool)
                for automaton in automata:
                    starts = np.array(sorted(automaton.starts()), np.uint64)
                    at = np.flatnonzero(np.isin(hashes, starts))
                    second = {w for s in automaton.closed[0] for _, to in automaton.steps[s] for c in automaton.closed[to] for w, _ in automaton.steps[c]}
                    if ANY not in second and len(at):
                        at = at[at + 1 < len(hashes)]
                        at = at[np.isin(hashes[at + 1], np.array(sorted(second), np.uint64))]
                    for i in at.tolist():
                        if automaton.match(hashes[i : min(i + longest, words.first[document[i] + 1])].tolist()):
                            labels[document[i]].add(automaton.label)
                            matched[document[i]] = True
                found = n > 0
                yield pa.record_batch(
                    [
                        rows.column("document"),
                        pa.array(words.counts(), pa.int64()),
                        pa.array(n),
                        pa.array(low, mask=~found),
                        pa.array(high, mask=~found),
                        pa.array([",".join(sorted(x)) for x in base], pa.string()),
                        pa.array([",".join(sorted(x)) for x in labels], pa.string()),
                        pa.array(np.where(matched, 1.0, np.where(found, 0.5, 0.0))),
                    ],
                    ["document", *names],
                )

    given = with_document(docs, text)
    names = ["n_words", "n_phrases", "first_word", "last_word", "phrase_labels", "labels", "score"]
    schema = T.StructType([given.schema["document"]])
    for name, kind in zip(names, ["long"] * 4 + ["string"] * 2 + ["double"]):
        schema.add(name, kind)
    return given.mapInArrow(scan, schema)

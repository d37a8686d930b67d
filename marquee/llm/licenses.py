"""Licence notices in texts, by an exact set-similarity join with templates.

A text matches a template where some stretch of its words, a quarter longer than
the template, holds at least the wanted share of the template's distinct words.
Every stretch counts, wherever it starts and across line feeds, since notices are
often wrapped; words scattered more widely are no notice.  The words of all
templates are ordered by how often the corpus has them, rarest first.  A match
must then hold one of a template's first words (prefix filter), must lie in a text
with enough words (length filter), and must have enough of the template's later
words near that first one (positional filter); stretches that pass are counted
exactly.  Set phrases are found beside this, as words in a row.

A null or empty text has no words and no notices, an empty table gives an empty
result, and repeated rows get equal results.  A task looks at blocks of about a
megabyte of texts; a longer text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.texts import PLAIN_WORDS, WordBlock, hash_words, map_batches, read_table, text_blocks

#: Phrases that name a licence, and its label.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Headers, grants and short notices of common licences, and the label of each.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    (
        "mit",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
        "furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall "
        "be included in all copies or substantial portions of the Software",
    ),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    (
        "apache",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("lgpl", "redistribute it and/or modify it under the terms of the GNU Lesser General Public License"),
    ("agpl", "redistribute it and/or modify it under the terms of the GNU Affero General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    (
        "bsd",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
        "disclaimer. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the "
        "following disclaimer in the documentation and/or other materials provided with the distribution",
    ),
    (
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies",
    ),
    (
        "zlib",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it "
        "and redistribute it freely, subject to the following restrictions",
    ),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc0", "has waived all copyright and related or neighboring rights to this work"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("reserved", "Copyright. All rights reserved"),
]
PLACES = "array<struct<label:string,word:long,share:double>>"


def word_hashes(text: str) -> np.ndarray:
    data = np.frombuffer(text.encode(), np.uint8)
    return hash_words(data, np.array([0, len(data)]), PLAIN_WORDS).hashes


def word_frequencies(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often the corpus has each word of the sorted ``vocabulary``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for batch in batches:
            for block in text_blocks(batch.column(0)):
                _, found = _members(block.words(PLAIN_WORDS).hashes, vocabulary)
                total += np.bincount(found, minlength=len(vocabulary))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(vocabulary))), pa.array(total)], ["word", "n"])

    counts = np.zeros(len(vocabulary), np.int64)
    rows = map_batches(docs.select(F.col("text").cast("string")), count, "word long, n long")
    for row in rows.groupBy("word").agg(F.sum("n").alias("n")).collect():  # a row for each word of the templates
        counts[row["word"]] = row["n"]
    return counts


def _members(hashes: np.ndarray, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that are in ``vocabulary``, and their numbers there."""
    low = np.zeros(1 << 16, bool)
    low[vocabulary & np.uint64(0xFFFF)] = True
    at = np.flatnonzero(low[hashes & np.uint64(0xFFFF)])
    number = np.minimum(np.searchsorted(vocabulary, hashes[at]), len(vocabulary) - 1)
    real = vocabulary[number] == hashes[at]
    return at[real], number[real]


class Template:
    """A notice as a set of words.  ``place`` gives the place in it, rarest word
    first, of each word of the vocabulary, or -1."""

    def __init__(self, label: str, n_words: int, ranks: np.ndarray, n_vocabulary: int, least_share: float):
        self.label, self.size = label, len(ranks)
        self.wanted = ceil(least_share * self.size - 1e-9)
        self.span = n_words + max(2, n_words // 4)
        self.place = np.full(n_vocabulary, -1)
        self.place[np.sort(ranks)] = np.arange(self.size)

    def near_first_words(self, at: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Which of the template's words, at ``at``, may be in a match."""
        steps = np.zeros(len(at) + 1, np.int64)
        for first in range(self.size - self.wanted + 1):
            # If this is the rarest word of a match, the others come later in the template.
            x, later = at[place == first], at[place >= first]
            n_near = np.searchsorted(later, x + self.span) - np.searchsorted(later, x - self.span, side="right")
            x = x[n_near >= self.wanted]
            np.add.at(steps, np.searchsorted(at, x - self.span, side="right"), 1)
            np.add.at(steps, np.searchsorted(at, x + self.span), -1)
        return np.cumsum(steps[:-1]) > 0

    def count_distinct(self, at: np.ndarray, place: np.ndarray) -> np.ndarray:
        """How many different words the stretch that starts at each word holds."""
        order = np.lexsort((at, place))
        again = place[order[1:]] == place[order[:-1]]
        after = at - self.span
        after[order[1:][again]] = np.maximum(after[order[1:][again]], at[order[:-1][again]])
        # A word counts for the stretches that start after its last occurrence, up to itself.
        steps = np.bincount(np.searchsorted(at, after, side="right"), minlength=len(at) + 1)
        steps[1:] -= 1
        return np.cumsum(steps[:-1])


class TemplateIndex:
    """All templates, their words ordered by how often the corpus has them."""

    def __init__(self, notices: list[tuple[str, str]], docs: DataFrame, least_share: float):
        hashed = [word_hashes(text) for _, text in notices]
        self.vocabulary = np.unique(np.concatenate(hashed))
        self.rank = np.argsort(np.argsort(word_frequencies(docs, self.vocabulary), kind="stable"))
        ranks = [self.rank[np.searchsorted(self.vocabulary, np.unique(words))] for words in hashed]
        self.templates = [
            Template(label, len(words), own, len(self.vocabulary), least_share)
            for (label, _), words, own in zip(notices, hashed, ranks)
        ]

    def matches(self, words: WordBlock) -> Iterator[tuple[int, str, float]]:
        """First word, label and share of every match.  Of stretches that overlap,
        the fullest counts, or the first of those."""
        word, number = _members(words.hashes, self.vocabulary)
        rank = self.rank[number]
        doc = np.searchsorted(words.offsets, word, side="right") - 1
        n_words = np.diff(words.offsets)[doc]
        # Texts are set apart by more than the longest stretch, so that none holds words of two.
        apart = word + doc * max(t.span for t in self.templates)
        for template in self.templates:
            place = template.place[rank]
            own = np.flatnonzero((place >= 0) & (n_words >= template.wanted))
            own = own[template.near_first_words(apart[own], place[own])]
            if not len(own):
                continue
            at, common = apart[own], template.count_distinct(apart[own], place[own])
            full = np.flatnonzero(common >= template.wanted)
            for run in np.split(full, np.flatnonzero(np.diff(at[full]) >= template.span) + 1):
                if len(run):
                    best = run[np.argmax(common[run])]
                    yield int(word[own[best]]), template.label, int(common[best]) / template.size


def find_notices(
    docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES, least_share: float = 0.9
) -> DataFrame:
    """``doc_id``, ``n_words``, the places of the ``phrases`` and of the stretches
    that match ``notices``: label, first word (from 0) and share of the
    template's words."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    index = TemplateIndex(notices, docs, least_share)
    spelled = [(label, word_hashes(phrase)) for phrase, label in phrases.items()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, found = [np.zeros(0, np.int64)], [[[] for _ in range(batch.num_rows)] for _ in range(2)]
            for block in text_blocks(batch.column("text")):
                words = block.words(PLAIN_WORDS)
                n_words.append(np.diff(words.offsets))
                matches = set(index.matches(words))
                places = [
                    (int(i), label, 1.0)
                    for label, phrase in spelled
                    for i in _in_a_row(words, phrase)
                ]
                for kind, rows in zip(found, (places, matches)):
                    for word, label, share in sorted(rows):
                        doc = int(np.searchsorted(words.offsets, word, side="right")) - 1
                        kind[block.first + doc].append({"label": label, "word": word - int(words.offsets[doc]), "share": share})
            place = pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("share", pa.float64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(np.concatenate(n_words)), *(pa.array(x, place) for x in found)],
                ["doc_id", "n_words", "phrases", "notices"],
            )

    return map_batches(docs, run, f"doc_id long, n_words long, phrases {PLACES}, notices {PLACES}")


def _in_a_row(words: WordBlock, phrase: np.ndarray) -> np.ndarray:
    """Where the words of ``phrase`` stand in a row within one document."""
    at = np.flatnonzero(words.hashes == phrase[0])
    at = at[at + len(phrase) <= len(words.hashes)]
    for k in range(1, len(phrase)):
        at = at[words.hashes[at + k] == phrase[k]]
    doc = lambda i: np.searchsorted(words.offsets, i, side="right")
    return at[doc(at) == doc(at + len(phrase) - 1)]


def scan_documents(spark: SparkSession, root: str) -> DataFrame:
    """Licence phrases and notices of every document; ``score`` is the largest
    share of a phrase or notice found."""
    found = find_notices(read_table(spark, root, "documents"))
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("long").alias("n_base"),
        F.array_min(F.col("phrases.word")).alias("first_word"),
        F.array_max(F.col("phrases.word")).alias("last_word"),
        labels(F.col("phrases")).alias("base_labels"),
        labels(F.concat("phrases", "notices")).alias("labels"),
        F.coalesce(F.array_max(F.concat("phrases.share", "notices.share")), F.lit(0.0)).alias("score"),
    )

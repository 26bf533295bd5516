"""Licence labels of documents: fixed phrases, and an exact set-similarity join with licence notices.

A notice rarely stands word for word: names, years and punctuation differ.  So
each text is cut into overlapping blocks of words, and a block carries a notice
if it contains 95 % of the notice's distinct words.  To find all such
pairs without comparing every block with every notice, words are put in one
order, the rarest in the corpus first:

* prefix: a block that lacks 5 % of the words at most holds one of the notice's
  first few words in this order, so only blocks with one are looked at;
* length: it has enough words that occur in notices at all;
* position: from the first word they share on, both have enough words left.

What passes is counted word by word, so no pair is missed and none is wrong.
Word order is left aside: two notices close together may contain the words of a
third, such as another version of one of them.
Notices are few and go to every task; the corpus is not shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from itertools import chain
from math import ceil

from pyspark.sql import DataFrame, SparkSession

from txflow.llm.text import documents, map_batches, strings

#: Words and their label, where they stand next to each other.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Labels and the notices by which works are put under these licences.
NOTICES = [
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("apache-2", "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with the License"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following"
        " conditions are met: Redistributions of source code must retain the above copyright notice",
    ),
    ("gpl-2", "licensed under the GNU General Public License, version 2"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("lgpl-2.1", "licensed under the GNU Lesser General Public License, version 2.1"),
    ("lgpl-3", "licensed under the GNU Lesser General Public License, version 3"),
    ("agpl-3", "licensed under the GNU Affero General Public License, version 3"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution ShareAlike 4.0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution NonCommercial 4.0 International License"),
]
#: Share of a notice's distinct words that a block must contain.
CONTAINED = 0.95
#: Words of a block.  Blocks start every half of this, so a passage of up to half a block lies in one.
BLOCK = 64
#: ASCII letters and digits and all other characters beyond ASCII make words.
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words_of(text: str) -> list[str]:
    """The words of a text, with A-Z in lower case."""
    return WORD.findall(text.lower() if text.isascii() else text.translate(LOWER))


def blocks_of(words: list[str]) -> Iterator[set[str]]:
    """The distinct words of each block of a text."""
    for start in range(0, max(len(words) - BLOCK // 2, 1), BLOCK // 2):
        yield set(words[start : start + BLOCK])


def phrase_places(words: list[str], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """Where each phrase starts, as a number of words from 0, and its label."""
    joined, found = f" {' '.join(words)} ", []
    for phrase, label in phrases.items():
        word, before, at = 0, 0, joined.find(f" {phrase} ")
        while at >= 0:
            word += joined.count(" ", before, at)
            found.append((word, label))
            before, at = at, joined.find(f" {phrase} ", at + 1)
    return found


class NoticeIndex:
    """Licence notices, ready to be joined with blocks: their words by rarity, and the prefix words that lead to them."""

    def __init__(self, notices: Iterable[tuple[str, str]], counts: dict[str, int], share: float = CONTAINED):
        known = [(label, set(words_of(text))) for label, text in notices]
        by_rarity = sorted({word for _, words in known for word in words}, key=lambda word: (counts.get(word, 0), word))
        self.order = {word: place for place, word in enumerate(by_rarity)}
        self.notices, self.prefixes = [], {}
        for label, words in known:
            if not words:
                continue
            needed = ceil(share * len(words))
            ordered = sorted(words, key=self.order.__getitem__)
            for word in ordered[: len(words) - needed + 1]:
                self.prefixes.setdefault(word, []).append(len(self.notices))
            self.notices.append((label, ordered, words, needed))

    def matches(self, block: set[str]) -> dict[int, float]:
        """The notices that a block contains, and the share of their words that it has."""
        own = sorted(map(self.order.__getitem__, self.order.keys() & block))
        found = {}
        for notice in {n for word in self.prefixes.keys() & block for n in self.prefixes[word]}:
            _, ordered, words, needed = self.notices[notice]
            if len(own) < needed:
                continue  # length
            first, place = next((i, self.order[word]) for i, word in enumerate(ordered) if word in block)
            if min(len(ordered) - first, len(own) - own.index(place)) < needed:
                continue  # position
            if (shared := len(words & block)) >= needed:
                found[notice] = shared / len(words)
        # A notice whose words all belong to another one found here is part of that one.
        return {n: share for n, share in found.items() if not any(self.notices[n][2] < self.notices[m][2] for m in found)}

    def labels(self, words: list[str]) -> dict[str, float]:
        """The labels of all notices in a text's blocks, each with the largest share found."""
        best: dict[str, float] = {}
        if self.prefixes.keys().isdisjoint(words):
            return best
        for block in blocks_of(words):
            for notice, share in self.matches(block).items():
                label = self.notices[notice][0]
                best[label] = max(share, best.get(label, 0.0))
        return best


def word_counts(docs: DataFrame, wanted: set[str]) -> dict[str, int]:
    """In how many texts each of the ``wanted`` words occurs; a row for each of them at most reaches the driver."""

    def step(texts):
        found = list(chain.from_iterable(wanted.intersection(words_of(text)) for text in strings(texts)))
        return {"word": found}

    counts = map_batches(docs.select("text"), step, "word string").groupBy("word").count()
    return {row["word"]: row["count"] for row in counts.collect()}


def find_licenses(docs: DataFrame, notices: list[tuple[str, str]] = NOTICES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """``doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score`` of every row's whole text.

    ``n_base`` counts the places of the ``phrases``; the first and the last start
    at ``first_word`` and ``last_word``.  ``labels`` adds those of the ``notices``
    to ``base_labels``; both are sorted and joined by commas, and empty where
    nothing was found.  ``score`` is 1 with a phrase, else the largest share of a
    notice's words in a block, and 0 without a notice.  A null or empty text has
    no words and no labels.  Rows stay as they are, repeated ones included, and
    other columns are left out.
    """
    counts = word_counts(docs, {word for _, text in notices for word in words_of(text)})
    shared = docs.sparkSession.sparkContext.broadcast(NoticeIndex(notices, counts))

    def step(doc_ids, texts):
        rows = []
        for text in strings(texts):
            words = words_of(text)
            places, joined = phrase_places(words, phrases), shared.value.labels(words)
            starts, base = [at for at, _ in places], {label for _, label in places}
            score = 1.0 if base else max(joined.values(), default=0.0)
            names = [",".join(sorted(labels)) for labels in (base, base | joined.keys())]
            rows.append((len(words), len(places), min(starts, default=None), max(starts, default=None), *names, score))
        columns = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
        return {"doc_id": doc_ids} | dict(zip(columns, zip(*rows) if rows else [[]] * 7))

    schema = (
        "doc_id bigint, n_words bigint, n_base bigint, first_word bigint, last_word bigint,"
        " base_labels string, labels string, score double"
    )
    return map_batches(docs.select("doc_id", "text"), step, schema)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The licence phrases and notices of every document."""
    return find_licenses(documents(spark, folder))

"""Find license notices in texts: known phrases, and blocks that hold most of a template.

A document is cut into blocks of words that overlap by half, so a notice lies whole in one
of them, wherever it stands and however its lines are wrapped. A block matches a template
if it holds at least the share ``CONTAINMENT`` of the template's distinct words. This set
join is exact, but compares few pairs:

* Words are ordered by the number of documents that have them, rarest first, counted over
  the whole table. A block that holds enough of a template must have one of the first
  words of that order (the template's prefix), so only blocks with such a word are looked at.
* Blocks with fewer template words than a match needs are left out by their length.
* The places of the first common word in both orders bound how many can follow.

The templates are given by the caller as a dictionary and go to every task.

Defined results for odd input: null texts count as empty and have no words; repeated rows
are scanned alike; an empty table gives an empty result; other columns are kept, except
those with the names of the results, which are replaced.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases and the licenses that they name.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
#: Opening passages of the notices of common licenses.
TEMPLATES = {
    "apache": "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance "
    "with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "bsd": "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met: Redistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer.",
    "cc-by": "This work is licensed under the Creative Commons Attribution 4.0 International License. To view a copy of this "
    "license, visit http://creativecommons.org/licenses/by/4.0/",
    "cc-by-sa": "This work is licensed under the Creative Commons Attribution-ShareAlike 4.0 International License. To view a "
    "copy of this license, visit http://creativecommons.org/licenses/by-sa/4.0/",
    "gpl": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public "
    "License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
    "granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "lgpl": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General "
    "Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.",
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
    "documentation files (the Software), to deal in the Software without restriction, including without limitation the rights "
    "to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    "mpl": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
    "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    "unlicense": "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, "
    "publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary",
}
CONTAINMENT = 0.8
#: Words in a block; half of it is the most that a template may have.
BLOCK_WORDS = 160
#: Bytes that belong to words: digits, letters (in lower case), and all of other scripts.
WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
RESULT = "n_words long, starts array<int>, phrases array<string>, notices array<string>, score double"


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(WORD_BYTES).split()


@dataclass(frozen=True)
class Index:
    """Templates as sorted ranks of their words, found by the words of their prefixes."""

    ranks: dict[bytes, int]
    templates: list[tuple[str, list[int]]]
    #: From a word's rank to the templates with it in their prefix, and its place there.
    prefixes: dict[int, list[tuple[int, int]]]
    share: float

    def needed(self, size: int) -> int:
        """How many of ``size`` words a match must hold."""
        return math.ceil(self.share * size - 1e-9)


def index_templates(templates: dict[str, str], counts: dict[bytes, int], share: float) -> Index:
    words = {name: split_words(text) for name, text in templates.items()}
    if long := [name for name, found in words.items() if not 0 < len(found) <= BLOCK_WORDS // 2]:
        raise ValueError(f"templates need 1 to {BLOCK_WORDS // 2} words: {long}")
    order = sorted({w for found in words.values() for w in found}, key=lambda w: (counts.get(w, 0), w))
    ranks = {w: i for i, w in enumerate(order)}
    index = Index(ranks, [(name, sorted({ranks[w] for w in found})) for name, found in words.items()], defaultdict(list), share)
    for number, (_, template) in enumerate(index.templates):
        for place in range(len(template) - index.needed(len(template)) + 1):
            index.prefixes[template[place]].append((number, place))
    return index


def block_matches(block: list[int], index: Index) -> list[tuple[float, str]]:
    """Containment and name of the templates that a block holds; its ranks are sorted and distinct.

    Of templates that are nearly the same, such as those of two versions, the best stays.
    """
    held, seen, found = set(block), set(), []
    for at, rank in enumerate(block):
        for number, place in index.prefixes.get(rank, ()):
            name, template = index.templates[number]
            needed = index.needed(len(template))
            if number not in seen and min(len(block) - at, len(template) - place) >= needed:
                common = len(held.intersection(template))
                if common >= needed:
                    found.append((common / len(template), len(template), name, set(template)))
            seen.add(number)
    best: list[tuple[float, int, str, set[int]]] = []
    for match in sorted(found, key=lambda m: m[:3], reverse=True):
        if all(len(match[3] & other[3]) < index.needed(min(match[1], other[1])) for other in best):
            best.append(match)
    return [(share, name) for share, _, name, _ in best]


def notices(words: list[bytes], index: Index, rare: set[bytes]) -> tuple[list[str], float]:
    """The names of all templates that some block holds, and the greatest share held."""
    if rare.isdisjoint(words):
        return [], 0.0
    half = BLOCK_WORDS // 2
    last = max(0, (len(words) - 1) // half - 1)
    near = {at // half for at, word in enumerate(words) if word in rare}
    found = []
    for block in sorted({min(b, last) for n in near for b in (n - 1, n) if b >= 0}):
        ranks = {index.ranks[w] for w in words[block * half : block * half + BLOCK_WORDS] if w in index.ranks}
        found += block_matches(sorted(ranks), index)
    return sorted({name for _, name in found}), max((share for share, _ in found), default=0.0)


def phrase_places(words: list[bytes], phrases: dict[str, str]) -> list[tuple[int, str]]:
    """The first word and the license of every place where the words of a phrase follow each other."""
    text = b" %b " % b" ".join(words)
    found = []
    for phrase, label in phrases.items():
        sought = b" %b " % phrase.encode()
        at, end, place = text.find(sought), 0, 0
        while at >= 0:
            place += text.count(b" ", end, at)
            found.append((place, label))
            end, at = at, text.find(sought, at + 1)
    return sorted(found)


def document_counts(docs: DataFrame, templates: dict[str, str]) -> dict[bytes, int]:
    """How many documents have each word of the templates. The driver gets one row a word."""
    sought = {w for text in templates.values() for w in split_words(text)}

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = Counter()
        for batch in batches:
            for text in batch["text"]:
                counts.update(sought.intersection(split_words(text)))
        yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    found = docs.select("text").mapInPandas(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {bytes(r["word"]): r["n"] for r in found.collect()}


def find_licenses(
    docs: DataFrame, templates: dict[str, str] = TEMPLATES, phrases: dict[str, str] = PHRASES, share: float = CONTAINMENT
) -> DataFrame:
    """Add ``n_words``, ``starts``, ``phrases``, ``notices`` and ``score`` to every row.

    ``starts`` are the places (in words, from 0) of known phrases, and ``phrases`` the
    licenses they name. ``notices`` are the licenses whose templates some block holds.
    ``score`` is 1 with a phrase, else the greatest share of a template that is held.
    """
    index = index_templates(templates, document_counts(docs, templates), share)

    def scan(texts: pd.Series) -> pd.DataFrame:
        prefixes = set(index.prefixes)
        rare = {word for word, rank in index.ranks.items() if rank in prefixes}
        rows = []
        for text in texts:
            words = split_words(text)
            places = phrase_places(words, phrases)
            labels, score = notices(words, index, rare)
            rows.append((len(words), [p for p, _ in places], [label for _, label in places], labels, 1.0 if places else score))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in RESULT.split(", ")])

    found = docs.withColumn("found_licenses", F.pandas_udf(scan, RESULT)("text"))
    names = [c.split()[0] for c in RESULT.split(", ")]
    return found.select(*[F.col(c) for c in docs.columns if c not in names], "found_licenses.*")

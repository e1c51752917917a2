"""License notices in documents: windows of the text retrieve templates by MinHash, shingles confirm them.

A template of ``n`` shingles is compared with every window of as many shingles; a notice shorter than a
shingle is one shingle of all its words.  Window and template share a
band of MinHash values with near certainty where they are similar enough, which names the candidates; exact
containment of the template's shingles in the window decides.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame

from buildledger.llm.common import prepare

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8
BAND_ROWS = 1
MISS_CHANCE = 1e-4

# Notices by which software and texts name their license.
LICENSE_NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
    "All-Rights-Reserved": "All rights reserved",
    "MIT text": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    "ISC text": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    "Apache-2.0 header": "you may not use this file except in compliance with the License. You may obtain a copy of the License at",
    "GPL header": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
    "LGPL header": "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License",
}
_WORD = re.compile(r"[^\W_]+")


def bands_needed(similarity: float, rows: int = BAND_ROWS, miss: float = MISS_CHANCE) -> int:
    """Bands of ``rows`` values that make texts of this similarity collide but for a chance of ``miss``."""
    return math.ceil(math.log(miss) / math.log(1 - similarity ** rows))


class NoticeFinder:
    """Templates indexed by the bands of their MinHash signatures, for each length and number of shingles."""

    def __init__(self, notices: dict[str, str], min_containment: float = MIN_CONTAINMENT, seed: int = 5):
        # Sets of equal size that share a part c of each have similarity c / (2 - c).
        self.bands = bands_needed(min_containment / (2 - min_containment))
        self.min_containment = min_containment
        rng = np.random.default_rng(seed)
        self.factors = rng.integers(1, 1 << 63, (self.bands * BAND_ROWS, 1), dtype=np.uint64) | np.uint64(1)
        self.shifts = rng.integers(0, 1 << 63, (self.bands * BAND_ROWS, 1), dtype=np.uint64)
        self.templates: dict[int, dict[int, list[tuple[str, frozenset[int], np.ndarray]]]] = {}
        for name, text in notices.items():
            words = word_hashes(words_of(text))
            if not len(words):
                raise ValueError(f"the notice {name} has no words")
            length = min(SHINGLE_WORDS, len(words))
            hashes = self.shingles(words, length)
            self.templates.setdefault(length, {}).setdefault(len(hashes), []).append(
                (name, frozenset(hashes.tolist()), self.signatures(hashes, len(hashes))[:, 0]))

    @staticmethod
    def shingles(words: np.ndarray, length: int) -> np.ndarray:
        n = max(0, len(words) - length + 1)
        out = np.zeros(n, np.uint64)
        for k in range(length):
            out = (out ^ words[k:k + n]) * np.uint64(0x9E3779B97F4A7C15)
            out ^= out >> np.uint64(29)
        return out

    def signatures(self, shingles: np.ndarray, size: int) -> np.ndarray:
        """Band values, a row for each band, of every window of ``size`` shingles."""
        bands = []
        for band in range(self.bands):
            value = np.zeros(len(shingles) - size + 1, np.uint64)
            for row in range(band * BAND_ROWS, (band + 1) * BAND_ROWS):
                mixed = shingles * self.factors[row] + self.shifts[row]
                value = value * np.uint64(0x100000001B3) ^ _sliding_min(mixed, size)
            bands.append(value)
        return np.stack(bands)

    def find(self, words: np.ndarray) -> Iterator[tuple[str, int, int, float]]:
        """Notices among hashed words: name, first word, number of words, share of the notice's shingles."""
        for length, sizes in self.templates.items():
            shingles = self.shingles(words, length)
            for size, templates in sizes.items():
                if len(shingles) < size:
                    continue
                signatures = self.signatures(shingles, size)
                for name, wanted, signature in templates:
                    for at in np.flatnonzero((signatures == signature[:, None]).any(axis=0)).tolist():
                        share = len(wanted.intersection(shingles[at:at + size].tolist())) / len(wanted)
                        if share >= self.min_containment:
                            yield name, at, size + length - 1, share


def words_of(text: str) -> list[str]:
    """The words of a text in lower case.  A few letters get longer that way; then each word is lower-cased by itself."""
    lowered = text.lower()
    return _WORD.findall(lowered) if len(lowered) == len(text) else [w.lower() for w in _WORD.findall(text)]


def word_hashes(words: list[str]) -> np.ndarray:
    return np.fromiter((xxhash.xxh64_intdigest(w) for w in words), np.uint64, len(words))


def _sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    span = 1
    while span * 2 <= size:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (size - span)], values[size - span:]) if size > span else values


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """``doc_id``, ``license``, ``start``, ``n_chars`` and ``containment`` of each notice in each whole text.

    Words are compared without case and punctuation.  Of overlapping windows that match one notice the best,
    then first, is returned; a notice that occurs again further on gives another row.  Missing and empty
    texts have none, and repeated rows are scanned alike.  An empty table gives an empty result, and other
    columns are ignored.
    """
    prepare(docs.sparkSession)
    notices = LICENSE_NOTICES if notices is None else notices

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        finder = NoticeFinder(notices)
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            words = [words_of(t) for t in texts]
            # All texts of the batch at once; a notice never spans two, since a word no text holds stands between.
            ends = np.cumsum([len(w) + 1 for w in words])
            hashes = word_hashes([w for own in words for w in (*own, "\n")])
            hits: list[tuple[str, int, int, float]] = []
            for hit in sorted(finder.find(hashes)):
                if not hits or hit[0] != hits[-1][0] or hit[1] >= hits[-1][1] + hit[2]:
                    hits.append(hit)
                elif hit[3] > hits[-1][3]:
                    hits[-1] = hit
            rows = []
            for name, at, n, share in hits:
                doc = int(np.searchsorted(ends, at, side="right"))
                first = at - int(ends[doc]) + len(words[doc]) + 1
                places = [m.span() for m in islice(_WORD.finditer(texts[doc]), first, first + n)]
                rows.append((batch["doc_id"].iloc[doc], name, places[0][0], places[-1][1] - places[0][0], share))
            yield pd.DataFrame(rows, columns=["doc_id", "license", "start", "n_chars", "containment"])

    return docs.select("doc_id", "text").mapInPandas(scan, "doc_id long, license string, start long, n_chars long, containment double")

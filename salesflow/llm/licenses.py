"""Licence notices in documents, found by MinHash and confirmed by containment.

A text is read through overlapping windows of words.  Each window is reduced to
the smallest values of its five-word shingles under many hash functions; a
window that shares one of them with a template may contain it.  The number of
functions follows from how small a part of a window the template may be, so
that a notice is missed with a probability of 0.001 at most.  A match needs
four fifths of the template's shingles in the window.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesflow.llm.batches import as_binary, spread, text_column
from salesflow.llm.words import combine, words_of
from salesflow.sources import load

SHINGLE = 5
CONTAINED = 0.8
MISSED = 0.001
TAIL = np.uint64((1 << 12) - 1)

# Common licence notices as authors put them into texts and files.
NOTICES = {
    "all-rights-reserved": ["All rights reserved."],
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License.",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ],
    "cc0-1.0": [
        "Licensed under CC0 1.0 Universal.",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work",
    ],
    "epl-2.0": ["made available under the terms of the Eclipse Public License 2.0"],
    "isc": [
        "Released under the ISC License.",
        "Licensed under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "mit": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "unlicense": ["This is free and unencumbered software released into the public domain."],
}

# The GNU licences share one notice.  These parts are short enough that another
# licence's name or version leaves less than is needed for a match.
GNU = {
    "agpl": ("Affero General", ["3"]),
    "gpl": ("General", ["2", "3"]),
    "lgpl": ("Lesser General", ["2.1", "3"]),
}
for _name, (_title, _versions) in GNU.items():
    NOTICES[_name] = [f"modify it under the terms of the GNU {_title} Public License"]
    for _version in _versions:
        NOTICES[f"{_name}-{_version if '.' in _version else _version + '.0'}"] = [
            f"GNU {_title} Public License, version {_version}",
            f"under the terms of the GNU {_title} Public License as published by the Free Software Foundation, "
            f"either version {_version} of the License",
        ]
NOTICES["lgpl-2.0"] = [
    "under the terms of the GNU Library General Public License as published by the Free Software Foundation, "
    "either version 2 of the License"
]

# Creative Commons licences, by the short name and by the full one.
COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
for _name, _title in COMMONS.items():
    for _version, _scope in (("2.0", "Generic"), ("2.5", "Generic"), ("3.0", "Unported"), ("4.0", "International")):
        NOTICES[f"cc-{_name.lower()}-{_version}"] = [
            f"Licensed under CC {_name} {_version}.",
            f"This work is licensed under a Creative Commons {_title} {_version} {_scope} License.",
        ]

# Source files name their licence in one line, by the names used here.  Without
# the line's first word, a template is short enough to tell versions apart.
for _name in NOTICES.keys() - {"all-rights-reserved", "agpl", "gpl", "lgpl"}:
    NOTICES[_name].append(f"License-Identifier: {_name}")


@dataclass
class Templates:
    """Templates of similar length, searched with the same windows."""

    shingle: int
    step: int
    names: list[str]
    shingles: list[np.ndarray]
    functions: np.ndarray
    lowest: np.ndarray


def template_groups(notices: dict[str, list[str]]) -> list[Templates]:
    """Group templates by length.  A window is two steps long and one step from
    the next, so it holds any run of words up to a step."""
    groups: dict[tuple[int, int], list[tuple[str, np.ndarray]]] = {}
    for name, texts in notices.items():
        for text in texts:
            hashes = words_of(as_binary(pa.array([text]))).hashes
            size = min(SHINGLE, len(hashes))
            if size:
                step = max(8, 1 << (len(hashes) - 1).bit_length())
                groups.setdefault((size, step), []).append((name, np.unique(combine(hashes, size))))
    out = []
    for (size, step), members in sorted(groups.items(), key=lambda g: g[0]):
        fewest = min(math.ceil(CONTAINED * len(s)) for _, s in members)
        share = fewest / (2 * step + max(len(s) for _, s in members) - fewest)
        number = math.ceil(math.log(MISSED) / math.log1p(-share))
        functions = np.random.Generator(np.random.PCG64(3)).integers(0, 1 << 63, number, np.uint64) * np.uint64(2) + np.uint64(1)
        lowest = np.array([[(s * f).min() for _, s in members] for f in functions])
        out.append(Templates(size, step, [n for n, _ in members], [s for _, s in members], functions, lowest))
    return out


def find_notices(texts: pa.Array, groups: list[Templates]) -> list[set[str]]:
    """The names of the templates that each text contains, "gpl" only if no
    version such as "gpl-3.0" is found."""
    words = words_of(texts)
    found: list[set[str]] = [set() for _ in range(len(texts))]
    for group in groups:
        shingles = combine(words.hashes, group.shingle)
        if not len(shingles):
            continue
        steps = -(-len(shingles) // group.step)
        padded = np.resize(shingles, steps * group.step)
        padded[len(shingles) :] = shingles[-1]
        hits = []
        for function, lowest in zip(group.functions, group.lowest):
            low = (padded * function).reshape(steps, group.step).min(axis=1)
            low = np.minimum(low, np.append(low[1:], low[-1]))
            likely = np.zeros(1 << 12, bool)
            likely[lowest & TAIL] = True
            near = np.flatnonzero(likely[low & TAIL])
            window, template = np.nonzero(low[near, None] == lowest)
            hits.append(near[window] * len(lowest) + template)
        for hit in np.unique(np.concatenate(hits)).tolist():
            window, template = divmod(hit, len(group.names))
            start = window * group.step
            part = shingles[start : start + 2 * group.step]
            wanted = group.shingles[template]
            shared = np.flatnonzero(np.isin(part, wanted)) + start
            text = np.searchsorted(words.first, shared, "right") - 1
            inside = shared + group.shingle <= words.first[text + 1]
            for doc in np.unique(text[inside]).tolist():
                if len(np.unique(shingles[shared[inside & (text == doc)]])) >= CONTAINED * len(wanted):
                    found[doc].add(group.names[template])
    return [{n for n in names if not any(other.startswith(f"{n}-") for other in names)} for names in found]


def with_licenses(
    docs: DataFrame, notices: dict[str, list[str]] = NOTICES, text: str = "text", into: str = "licenses"
) -> DataFrame:
    """Add the array column ``into``: the names, sorted, of the licences whose
    notices the text contains.  Case and punctuation don't matter.  A notice of
    fewer than five words has to occur whole.  A null or empty text has none."""
    groups = template_groups(notices)

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(names) for names in find_notices(texts, groups)], pa.list_(pa.string()))

    return docs.withColumn(into, text_column(scan, "array<string>", F.col(text)))


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licences that every document names: doc_id, licenses, n_licenses."""
    found = with_licenses(spread(load(spark, root, "documents").select("doc_id", "text")))
    return found.select("doc_id", "licenses", F.size("licenses").alias("n_licenses"))

"""License statements in texts, found by conditional compression.

Blocks around a license cue are compressed twice: alone, and with a license's
wording as a raw zstandard dictionary.  The more the dictionary saves, the
more of the wording the block repeats.  Wordings are tried in the order of
their savings, and the first that the block repeats is reported, with the
exact words that differ.

Wordings are the opening passages of license texts and file headers, and short
statements and tags that are built from the names of licenses.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.tables import read_table


class Wording(NamedTuple):
    """A license's identifier, the words that tell it from others, and a usual statement of it."""
    license: str
    names: str
    text: str


# Identifier, the words of the names that tell it from others, and its names in full.
LICENSE_NAMES = (
    ("MIT", "mit", ("MIT License",)),
    ("Apache-2.0", "apache 2.0", ("Apache License, Version 2.0", "Apache 2.0 License")),
    ("GPL-2.0", "gnu general 2", ("GNU General Public License, version 2",)),
    ("GPL-3.0", "gnu general 3", ("GNU General Public License, version 3",)),
    ("LGPL-2.1", "gnu lesser 2.1", ("GNU Lesser General Public License, version 2.1",)),
    ("LGPL-3.0", "gnu lesser 3", ("GNU Lesser General Public License, version 3",)),
    ("AGPL-3.0", "gnu affero 3", ("GNU Affero General Public License, version 3",)),
    ("MPL-2.0", "mozilla 2.0", ("Mozilla Public License, version 2.0",)),
    ("BSD-2-Clause", "bsd 2-clause", ("BSD 2-Clause License",)),
    ("BSD-3-Clause", "bsd 3-clause", ("BSD 3-Clause License",)),
    ("ISC", "isc", ("ISC License",)),
    ("Unlicense", "unlicense", ("Unlicense",)),
    ("CC-BY-4.0", "attribution 4.0", ("Creative Commons Attribution 4.0 International License",)),
    ("CC-BY-SA-4.0", "attribution-sharealike 4.0",
     ("Creative Commons Attribution-ShareAlike 4.0 International License",)),
    ("CC-BY-NC-4.0", "attribution-noncommercial 4.0",
     ("Creative Commons Attribution-NonCommercial 4.0 International License",)),
)
# Short names that take no article.
SHORT_NAMES = (("CC-BY-4.0", "cc by 4.0", "CC BY 4.0"), ("CC-BY-SA-4.0", "cc by-sa 4.0", "CC BY-SA 4.0"),
               ("CC-BY-NC-4.0", "cc by-nc 4.0", "CC BY-NC 4.0"), ("CC0-1.0", "cc0 1.0", "CC0 1.0"),
               ("GPL-2.0", "gplv2", "GPLv2"), ("GPL-3.0", "gplv3", "GPLv3"))
_GNU = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as
published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."""
_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with
the distribution. {}THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS"""
# Opening passages of license texts and the usual file headers.
PASSAGES = (
    Wording("MIT", "permission granted", """Permission is hereby granted, free of charge, to any person
obtaining a copy of this software and associated documentation files (the "Software"), to deal in the
Software without restriction, including without limitation the rights to use, copy, modify, merge,
publish, distribute, sublicense, and/or sell copies of the Software"""),
    Wording("ISC", "permission granted", """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice
appear in all copies."""),
    Wording("BSD-2-Clause", "redistributions", _BSD.format("")),
    Wording("BSD-3-Clause", "neither contributors", _BSD.format("""3. Neither the name of the copyright holder nor the
names of its contributors may be used to endorse or promote products derived from this software without specific prior
written permission. """)),
    Wording("Unlicense", "unencumbered", "This is free and unencumbered software released into the public domain."),
    Wording("CC0-1.0", "cc0 1.0", "To the extent possible under law, the author has dedicated all copyright to this "
            "work to the public domain under CC0 1.0"),
    Wording("Apache-2.0", "apache 2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not
use this file except in compliance with the License."""),
    Wording("MPL-2.0", "mozilla 2.0",
            "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    Wording("GPL-2.0", "gnu general 2", _GNU.format("General Public License", 2)),
    Wording("GPL-3.0", "gnu general 3", _GNU.format("General Public License", 3)),
    Wording("LGPL-2.1", "gnu lesser 2.1", _GNU.format("Lesser General Public License", 2.1)),
    Wording("LGPL-3.0", "gnu lesser 3", _GNU.format("Lesser General Public License", 3)),
    Wording("AGPL-3.0", "gnu affero 3", _GNU.format("Affero General Public License", 3)),
)


def statements() -> tuple[Wording, ...]:
    """Short statements and tags of every license, built from its names."""
    named = [(name, words, f"{'a' if full.startswith('Creative') else 'the'} {full}")
             for name, words, names in LICENSE_NAMES for full in names]
    said = [Wording(name, words, f"{lead} {full}") for name, words, full in (*named, *SHORT_NAMES)
            for lead in ("Licensed under", "Released under", "Licensed under the terms of")]
    tags = {name: (name, f"{name}-only", f"{name}-or-later") if "GPL" in name else (name,)
            for name, *_ in (*LICENSE_NAMES, *SHORT_NAMES)}
    return (*said, *(Wording(name, tag.lower(), f"{lead}: {tag}") for name, own in tags.items() for tag in own
                     for lead in ("SPDX-License-Identifier", "License")))


WORDINGS = (*PASSAGES, *statements())
CUE = re.compile(r"licen[sc]e|released under|free software|permission (?:is hereby|to use)|redistribution and use"
                 r"|public domain", re.IGNORECASE)
WORD = re.compile(r"\w+(?:[.-]\w+)*")
# Least share of a wording's own compressed size that it must save to be compared word by word.
LEAST_SAVING = 0.2
# Most words that may differ, as a share of the wording.
MOST_DIFFERENT = 0.2
# How far a block reaches on both sides of its cue, in lengths of the wording.
ROOM = 1.3


class Found(NamedTuple):
    license: str
    start: int
    end: int
    saving: float
    differences: list[str]


class LicenseScanner:
    def __init__(self, wordings: tuple[Wording, ...] = WORDINGS):
        bare = zstandard.ZstdCompressionParameters.from_level(9, write_content_size=False)
        self._alone = zstandard.ZstdCompressor(compression_params=bare)
        frame = len(self._alone.compress(b""))
        self._farthest = int(max(len(w.text) for w in wordings) * ROOM)
        self._wordings = [
            (w, set(w.names.split()), [x.lower() for x in WORD.findall(w.text)],
             len(self._alone.compress(w.text.encode())) - frame,
             zstandard.ZstdCompressor(compression_params=bare, dict_data=zstandard.ZstdCompressionDict(
                 w.text.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)))
            for w in wordings]

    def scan(self, text: str) -> list[Found]:
        """All license statements of a text, in order and apart from each other."""
        found, free, at = [], 0, 0
        while cue := CUE.search(text, at):
            match = self._best(text, free, cue.start(), cue.end())
            at = cue.end()
            if match:
                found.append(match)
                free = match.end
                at = max(at, free)
        return found

    def _best(self, text: str, free: int, cue: int, cue_end: int) -> Found | None:
        """The wording around a cue, from ``free`` on, that saves most among those that the text repeats."""
        near = {m.group().lower() for m in WORD.finditer(
            text, max(free, cue - self._farthest), min(len(text), cue_end + self._farthest))}
        ranked, sizes = [], {}
        for wording, names, words, own, compressor in self._wordings:
            if not names <= near:  # it could not be confirmed
                continue
            reach = int(len(wording.text) * ROOM)
            span = max(free, cue - reach), cue_end + reach
            block = text[span[0]:span[1]].encode()
            if span not in sizes:
                sizes[span] = len(self._alone.compress(block))
            saved = sizes[span] - len(compressor.compress(block))
            if saved >= LEAST_SAVING * own:
                ranked.append((saved, -len(words), saved / own, wording, words, span))
        for _, _, saving, wording, words, span in sorted(ranked, key=lambda r: r[:2], reverse=True):
            if match := self._confirmed(text, *span, wording, words):
                first, last, differences = match
                return Found(wording.license, first, last, saving, differences)
        return None

    def _confirmed(self, text: str, start: int, end: int, wording: Wording,
                   words: list[str]) -> tuple[int, int, list[str]] | None:
        """Where the wording stands and which words differ (``-`` missing, ``+`` added), if few do."""
        spans = list(WORD.finditer(text, start, end))
        own = [m.group().lower() for m in spans]
        blocks = [b for b in SequenceMatcher(None, words, own, autojunk=False).get_matching_blocks() if b.size]
        # A few equal words far outside the statement don't belong to it.
        while len(blocks) > 1 and blocks[1].b - blocks[0].b - blocks[0].size > blocks[0].size:
            blocks.pop(0)
        while len(blocks) > 1 and blocks[-1].b - blocks[-2].b - blocks[-2].size > blocks[-1].size:
            blocks.pop()
        if not blocks:
            return None
        first, last = blocks[0].b, blocks[-1].b + blocks[-1].size
        same = {i for b in blocks for i in range(b.a, b.a + b.size)}
        same_own = {i for b in blocks for i in range(b.b, b.b + b.size)}
        missing = [w for i, w in enumerate(words) if i not in same]
        added = [own[i] for i in range(first, last) if i not in same_own]
        named = set(wording.names.split()) <= {words[i] for i in same}
        if not named or len(missing) + len(added) > MOST_DIFFERENT * len(words):
            return None
        return spans[first].start(), spans[last - 1].end(), [f"-{w}" for w in missing] + [f"+{w}" for w in added]


@lru_cache(maxsize=4)
def _scanner(wordings: tuple[Wording, ...]) -> LicenseScanner:
    return LicenseScanner(wordings)


def license_statements(docs: DataFrame, wordings: tuple[Wording, ...] = WORDINGS,
                       id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row for each license statement: ``doc_id, license, start, end, saving, differences``.

    Start and end count characters.  Texts that are missing, empty or without
    a statement give no rows; a statement that stands twice gives two.  Ids
    may repeat or be missing and are passed on.  Other columns are not read,
    and an empty table gives no rows.
    """
    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(wordings)
        for batch in batches:
            rows = [(doc_id, *found) for doc_id, text in zip(*(c.to_pylist() for c in batch.columns))
                    for found in scanner.scan(text)]
            columns = zip(*rows) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(c), kind) for c, kind in zip(columns, (batch.schema[0].type, *schema[1:]))],
                ["doc_id", "license", "start", "end", "saving", "differences"])

    schema = (None, pa.string(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.string()))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.where(F.col("text").rlike(f"(?i){CUE.pattern}")).mapInArrow(
        of_batches, f"doc_id {kind}, license string, start long, end long, saving double, "
        "differences array<string>")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the license statements in all documents."""
    return license_statements(read_table(spark, tables_dir, "documents"))

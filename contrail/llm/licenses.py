"""Licences of files, from their headers, from licence files, or inherited from the folders above.

Every passage that speaks of a licence is compared with the notices below by the cosine of
sparse TF-IDF vectors. Passages are lines, pairs of lines, and sentences of paragraphs whose lines are joined; licences that
only differ in their clauses are compared as a whole. A file without a notice of its own takes the licence of the nearest
folder above it that has a licence file.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.common import Scratch, by_bytes, texts

BSD_START = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution. "
BSD_NAMES = "3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission. "
BSD_END = "THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS \"AS IS\" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE"
#: Usual notices by SPDX identifier; several wordings are set apart by a bar.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0|Apache License Version 2.0, January 2004",
    "MIT": "Released under the MIT License|Permission is hereby granted, free of charge, to any person obtaining a copy of this software|The MIT License (MIT)",
    "GPL-2.0": "licensed under the GNU General Public License, version 2|GNU General Public License Version 2, June 1991",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3|GNU General Public License Version 3, 29 June 2007",
    "LGPL-2.1": "licensed under the GNU Lesser General Public License, version 2.1|GNU Lesser General Public License Version 2.1, February 1999",
    "LGPL-3.0": "licensed under the GNU Lesser General Public License, version 3|GNU Lesser General Public License Version 3, 29 June 2007",
    "AGPL-3.0": "licensed under the GNU Affero General Public License, version 3|GNU Affero General Public License Version 3, 19 November 2007",
    "BSD-2-Clause": f"licensed under the BSD 2-Clause License|{BSD_START}{BSD_END}",
    "BSD-3-Clause": f"licensed under the BSD 3-Clause License|{BSD_START}{BSD_NAMES}{BSD_END}",
    "MPL-2.0": "subject to the terms of the Mozilla Public License, v. 2.0|Mozilla Public License Version 2.0",
    "CC-BY-4.0": "Licensed under CC BY 4.0|licensed under a Creative Commons Attribution 4.0 International License",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0|licensed under a Creative Commons Attribution-ShareAlike 4.0 International License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0|licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
    "CC0-1.0": "released under CC0 1.0 Universal public domain dedication",
}
SPEAKS = re.compile(rb"licen[cs]e|permission is hereby|redistribution and use|under cc0")
PASSAGE = re.compile(rb"\n|(?<=[a-z0-9)][.!?])\s+")
#: A line's end, with the comment signs of the next line.
WRAP = re.compile(rb"[ \t\r]*\n[ \t#*/;%-]*")
#: A licence that is told from others by its clauses.
WHOLE = re.compile(rb"redistribution and use in source and binary forms(?:.{0,3000}?possibility of such damage|.{0,1500})", re.S)
TERM = re.compile(rb"[a-z]+|\d+(?:\.\d+)?")
LICENCE_FILE = r"(?i)(?:^|/)(?:licen[cs]e|copying|unlicense)[^/]*$"


def terms(text: bytes) -> Counter:
    return Counter(TERM.findall(text.lower()))


def passages(low: bytes) -> set[bytes]:
    """The parts of a text in lower case that may be a notice."""
    lines = WRAP.split(low)
    found = set(PASSAGE.split(low)) | {a + b" " + b for a, b in zip(lines, lines[1:], strict=False)}
    for paragraph in b"\n".join(lines).split(b"\n\n"):
        found.update(PASSAGE.split(paragraph.replace(b"\n", b" ")))
    return found | set(WHOLE.findall(b" ".join(lines)))


class Notices:
    """TF-IDF vectors of the notices; a word that no notice has weighs as much as one that a single notice has."""

    def __init__(self) -> None:
        known = [(name, terms(form.encode())) for name, forms in NOTICES.items() for form in forms.split("|")]
        often = Counter(t for _, found in known for t in found)
        self.weight = {t: math.log((1 + len(known)) / (1 + n)) + 1 for t, n in often.items()}
        self.other = math.log((1 + len(known)) / 2) + 1
        self.vectors = [(name, self.vector(found)) for name, found in known]

    def vector(self, found: Counter) -> dict[bytes, float]:
        raw = {t: n * self.weight.get(t, self.other) for t, n in found.items()}
        size = math.sqrt(sum(x * x for x in raw.values())) or 1.0
        return {t: x / size for t, x in raw.items()}

    def best(self, text: bytes) -> tuple[str | None, float]:
        """The notice most like a passage of the text, and the cosine; ties go to the first name."""
        low = text.lower()
        found: tuple[str | None, float] = (None, 0.0)
        if not SPEAKS.search(low):
            return found
        for passage in passages(low):
            if SPEAKS.search(passage):
                vector = self.vector(terms(passage))
                for name, notice in self.vectors:
                    cosine = sum(x * vector.get(t, 0.0) for t, x in notice.items())
                    if (-cosine, name) < (-found[1], found[0] or ""):
                        found = (name, cosine)
        return found


def _matched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    notices = Notices()
    for batch in by_bytes(batches):
        found = [notices.best(t) for t in texts(batch)]
        yield pa.RecordBatch.from_arrays(
            [batch.column("path"), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())],
            names=["path", "notice", "similarity"],
        )


def licence_scan(files: DataFrame, least: float = 0.6, path_col: str = "path", text_col: str = "text") -> DataFrame:
    """One row for each file: ``path_col``, ``license`` (SPDX), ``similarity``, ``origin`` and ``inherited_from``.

    ``origin`` is ``notice`` for a passage of the whole text with a cosine of ``least`` or more,
    ``inherited`` for the licence of the nearest folder above with a licence file (then ``inherited_from``), else ``none``. If a
    folder has several licence files, the most similar one counts, then the first by name.

    Null and empty texts have no notice of their own, and a file without a path inherits nothing. Repeated rows
    are each reported. An empty table gives an empty result. Other columns are ignored.
    """
    rows = files.select(F.col(path_col).cast("string").alias("path"), F.col(text_col).cast("string").alias("text"))
    own = Scratch(files.sparkSession, "licences").store(rows.mapInArrow(_matched, "path string, notice string, similarity double"), "own")
    own = own.withColumn("folder", F.regexp_replace("path", r"[^/]*$", "")).withColumn("has", F.col("similarity") >= least)
    given = own.where(F.col("has") & F.col("path").rlike(LICENCE_FILE)).groupBy("folder")
    given = given.agg(F.min(F.struct((-F.col("similarity")).alias("order"), "path", "notice")).alias("best")).select(F.col("folder").alias("above"), "best")

    folders = own.where(~F.col("has") & F.col("path").isNotNull()).select("folder").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts) - 1), lambda k: F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.when(k > 0, "/").otherwise("")))
    nearest = (
        folders.select("folder", F.explode(above).alias("above")).join(given, "above")
        .groupBy("folder").agg(F.max_by("best", F.length("above")).alias("best"))
    )
    out = own.join(nearest, "folder", "left")
    takes = ~F.col("has") & F.col("best").isNotNull()
    return out.select(
        F.col("path").alias(path_col),
        F.when(F.col("has"), F.col("notice")).otherwise(F.col("best.notice")).alias("license"),
        "similarity",
        F.when(F.col("has"), "notice").when(takes, "inherited").otherwise("none").alias("origin"),
        F.when(takes, F.col("best.path")).alias("inherited_from"),
    )

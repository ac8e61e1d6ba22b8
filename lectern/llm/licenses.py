"""Licences of files, from notices in their text or inherited from a directory above.

A text is compared with licence texts, their standard headers and usual one-line notices by
the cosine of sparse TF-IDF vectors: as a whole, in overlapping passages around words that
may belong to a notice, and line by line. The licence found in a licence file holds for its
directory; files without a notice take that of the nearest directory above them with a
licence file, found by joins on the path.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from math import log, sqrt
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_COSINE = 0.5
NOTICE = r"(?i)licen[sc]|copyright|spdx|public domain"
LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)[^/]*$"
# Licence files by name that are no source code: these hold for their directory even if
# their licence is not recognised.
LICENSE_TEXT_FILE = r"(?i)(^|/)(licen[sc]e|copying|unlicense)([^/.]|\.\d)*(\.(txt|md|rst|html?))?$"
# Lengths of the compared passages in words; each starts a quarter of its length after the one before.
PASSAGES = (40, 80, 160, 240)

# Usual notices of common licences, by SPDX identifier.
TEMPLATES = (
    ("MIT", "Released under the MIT License. SPDX-License-Identifier: MIT"),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0. SPDX-License-Identifier: Apache-2.0"),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2. SPDX GPL-2.0"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3. SPDX GPL-3.0"),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3. SPDX LGPL-3.0"),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style 3-Clause license. SPDX BSD-3-Clause"),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0. SPDX MPL-2.0"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0, Creative Commons Attribution 4.0 International"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0, Creative Commons Attribution-NonCommercial 4.0 International"),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0 Universal, no rights reserved"),
)


_TERM = re.compile(r"(?:[^\W_]|\.(?=\d))+")
_NOTICE = re.compile(NOTICE)


def license_texts() -> list[tuple[str, str]]:
    """Full licence texts and standard headers, by SPDX identifier."""
    found = [(re.sub(r"(\.header2?)?\.txt$", "", p.name), p.read_text())
             for p in sorted((Path(__file__).parent / "license_texts").glob("*.txt"))]
    # The Affero licence is the GPL under its own name, but for one section.
    return found + [("AGPL-3.0", re.sub(r"(?i)GNU\s+General", "GNU Affero General", text))
                    for name, text in found if name == "GPL-3.0"]


def _versions(terms: list[str]) -> set[str]:
    """The numbers that follow the word version."""
    return {b.removesuffix(".0") for a, b in zip(terms, terms[1:]) if a == "version"}


class Templates:
    """TF-IDF vectors of texts with known licences."""

    def __init__(self, texts: Sequence[tuple[str, str]], whole_texts: bool = True):
        counts = [(name, Counter(_TERM.findall(text.lower()))) for name, text in texts]
        spread = Counter(term for _, terms in counts for term in terms)
        # A word of no template has the highest rarity: it makes a text less like all of them.
        self.unknown = log(len(counts) + 1)
        self.rarity = {term: log((len(counts) + 1) / n) for term, n in spread.items()}
        self.names = [name for name, _ in counts]
        # The GPL's headers differ in their version alone, so a longer text has to state it.
        stated = [re.search(r"GPL-(\d(?:\.[1-9])?)", name) if whole_texts else None for name in self.names]
        self.versions = [m[1] if m else None for m in stated]
        self.shares: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for number, (_, terms) in enumerate(counts):
            norm = sqrt(sum((n * self.rarity[t]) ** 2 for t, n in terms.items()))
            for term, n in terms.items():
                self.shares[term].append((number, n * self.rarity[term] / norm))

    def closest(self, terms: list[str]) -> tuple[float, str]:
        """The highest cosine and its licence, on a tie the last by name."""
        products, total = [0.0] * len(self.names), 0.0
        for term, n in Counter(terms).items():
            weight = n * self.rarity.get(term, self.unknown)
            total += weight ** 2
            for number, share in self.shares.get(term, ()):
                products[number] += weight * share
        if not total:
            return 0.0, ""
        said = _versions(terms)
        return max(((round(p / sqrt(total), 6), name) for p, name, version in zip(products, self.names, self.versions)
                    if version is None or version in said), default=(0.0, ""))


def passages(text: str) -> Iterator[list[str]]:
    """The words of the whole text, and of each passage that holds a word of a notice."""
    found = list(_TERM.finditer(text.lower()))
    words = [m[0] for m in found]
    yield words
    starts, at = [m.start() for m in _NOTICE.finditer(text.lower())], 0
    places = []
    for number, m in enumerate(found):
        while at < len(starts) and starts[at] < m.end():
            places.append(number)
            at += 1
    for size in PASSAGES:
        step = size // 4
        for k in sorted({k for p in places for k in range(max(0, p // step - 3), p // step + 1)}):
            yield words[k * step:k * step + size]


def notices(files: DataFrame, templates=TEMPLATES, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Return (path, license, cosine) for the closest licence of each path that has one."""
    lines, texts = Templates(templates, whole_texts=False), Templates(license_texts())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            best = []
            for text in batch.column("text").to_pylist():
                best.append(max([*(lines.closest(_TERM.findall(x.lower())) for x in text.split("\n") if _NOTICE.search(x)),
                                 *map(texts.closest, passages(text))]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("path"), pa.array([name for _, name in best], pa.string()),
                 pa.array([cosine for cosine, _ in best], pa.float64())], ["path", "license", "cosine"])

    near = files.where(F.col("text").rlike(NOTICE)).select("path", "text").mapInArrow(
        run, "path string, license string, cosine double")
    return (near.where(F.col("cosine") >= min_cosine).groupBy("path")
            .agg(F.max(F.struct("cosine", "license")).alias("best")).select("path", "best.license", "best.cosine"))


def scan_licenses(files: DataFrame, templates=TEMPLATES) -> DataFrame:
    """Return (path, license, cosine, inherited_from) for each row of ``files`` (path, text).

    ``license`` is null where neither the text nor a directory above has one, and
    ``inherited_from`` is the directory it was taken from, if it was. Of several notices
    the closest counts, on a tie the last by name. A licence file whose licence is not
    recognised keeps its directory from inheriting one. Null and empty texts have no notice,
    null paths no licence. Repeated paths share the best notice of all their texts. Other
    columns are ignored.
    """
    files = files.select("path", "text")
    own = notices(files, templates)
    folder = F.regexp_extract("path", "^(.*)/[^/]*$", 1)
    unknown = files.where(F.col("path").rlike(LICENSE_TEXT_FILE)).select(
        "path", F.lit(None).cast("string").alias("license"), F.lit(None).cast("double").alias("cosine"))
    holders = (own.where(F.col("path").rlike(LICENSE_FILE)).unionByName(unknown).groupBy(folder.alias("holder"))
               .agg(F.max(F.struct("cosine", "license")).alias("best"))
               .select("holder", F.col("best.license").alias("folder_license")))
    folders = files.where("path IS NOT NULL").select(folder.alias("folder")).distinct()
    steps = F.split("folder", "/")
    above = folders.select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.size(steps)), lambda n: F.array_join(F.slice(steps, 1, n), "/"))).alias("holder"))
    inherited = (above.distinct().join(holders, "holder").groupBy("folder")
                 .agg(F.max_by(F.struct("holder", "folder_license"), F.length("holder")).alias("near")))
    return (files.select("path", folder.alias("folder")).join(own, "path", "left").join(inherited, "folder", "left")
            .select("path", F.coalesce("license", "near.folder_license").alias("license"), "cosine",
                    F.when(F.col("license").isNull() & F.col("near.folder_license").isNotNull(), F.col("near.holder"))
                    .alias("inherited_from")))

"""Licences of files: own notices first, then those of the nearest directory.

Every line of every file, and every licence file as a whole, is compared with
notice templates by the cosine of their TF-IDF vectors. Document frequencies
are counted over all files, for the templates' words only; a word that no
template has weighs as much as the rarest.

Licence files as a whole, and the comment that other files begin with, are also
compared with the usual file headers and with full licence texts; copyright
lines do not count there. Such a match goes before that of a line, and an SPDX
tag in those places before both.

A file without a notice of its own gets the licence of the nearest directory
above it that holds a licence file. Where that file's terms are unknown, so is
the licence of the files below it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from importlib.resources import files as resources

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.llm.storage import stored
from seatwise.llm.textscan import Words, scan_words, slices

#: Public short notices, by SPDX identifier.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("ISC", "Released under the ISC License."),
    ("MPL-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("AGPL-3.0", "This work is licensed under the GNU Affero General Public License, version 3."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC0-1.0", "Dedicated to the public domain under CC0 1.0."),
)
#: Names of files that speak for their directory.
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)([.\-_].*)?$"
#: Those among them that often hold no terms at all.
NOTICE_FILE = r"(?i)^notice([.\-_].*)?$"
SIMILAR = 0.7
#: Long texts share many common words, so they need to be closer.
SIMILAR_TEXT = 0.9

_GNU = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0}General "
        "Public License as published by the Free Software Foundation, either version {1} of the License, or (at your "
        "option) any later version. This program is distributed in the hope that it will be useful, but WITHOUT ANY "
        "WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU "
        "{0}General Public License for more details. You should have received a copy of the GNU {0}General Public License "
        "along with this program. If not, see <https://www.gnu.org/licenses/>.")
#: Usual headers of source files, by SPDX identifier.
HEADERS = (
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
     "compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 "
     "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on "
     'an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the '
     "specific language governing permissions and limitations under the License."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
     "was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
    ("GPL-2.0", _GNU.format("", "2")), ("GPL-3.0", _GNU.format("", "3")), ("LGPL-2.1", _GNU.format("Lesser ", "2.1")),
    ("LGPL-3.0", _GNU.format("Lesser ", "3")), ("AGPL-3.0", _GNU.format("Affero ", "3")),
)
TAG = (r"SPDX-License-Identifier:[ \t]*(?P<id>\(?[A-Za-z0-9][A-Za-z0-9.+\-]*"
       r"(?:[ \t]+(?:OR|AND|WITH)[ \t]+\(?[A-Za-z0-9][A-Za-z0-9.+\-]*\)?)*)")
#: The comment at the start of a file, and what is left out of it.
HEAD = (r"^(?:#![^\n]*\n)?\s*(?P<head>/\*(?s:.*?)\*/|<!--(?s:.*?)-->|"
        r"(?:[ \t]*(?:#|//|--|;|%)[^\n]*(?:\n|$)|[ \t]*\n)+)")
MARKS = r"(?im)^[ \t]*(?:/\*+|\*+/?|#+|//+|--+|;+|%+|<!--)|^\W*(?:copyright\b|all rights reserved)[^\n]*$"


def full_texts() -> tuple[tuple[str, str], ...]:
    """Licence texts by SPDX identifier."""
    found = {f.name.removesuffix(".txt"): f.read_text() for f in resources(__package__).joinpath("licence_texts").iterdir()}
    # The Affero text differs from the plain one by its name and one section.
    found["AGPL-3.0"] = found["GPL-3.0"].replace("GNU GENERAL", "GNU AFFERO GENERAL").replace("GNU General", "GNU Affero General")
    return tuple(sorted(found.items()))


def _words(texts: pa.Array) -> Words:
    """Words without the marks at their ends."""
    return scan_words(pc.replace_substring_regex(pc.fill_null(texts, ""), r"[.,;:)\"']+(\s|$)", r" \1"))


@dataclass
class Templates:
    names: list[str]
    words: np.ndarray  #: sorted hashes of all words in the templates
    counts: np.ndarray  #: of each word (row) in each template (column)

    @classmethod
    def of(cls, notices: tuple[tuple[str, str], ...]) -> Templates:
        found = _words(pa.array([text for _, text in notices]))
        words, place = np.unique(found.hashes, return_inverse=True)
        counts = np.zeros((len(words), len(notices)))
        np.add.at(counts, (place, found.text_of_word()), 1)
        return cls([name for name, _ in notices], words, counts)

    def place(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each word, or the number of rows for a word in no template."""
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at, len(self.words))


def _document_frequencies(files: DataFrame, templates: Templates) -> tuple[np.ndarray, int]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros(len(templates.words) + 1, np.int64), 0
        for batch in batches:
            for part in slices(batch, "text"):
                found = _words(part.column("text"))
                seen = np.unique(found.text_of_word() * (len(total)) + templates.place(found.hashes))
                total += np.bincount(seen % len(total), minlength=len(total))
                n += part.num_rows
        total[-1] = n
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["word", "files"])

    rows = files.select("text").mapInArrow(count, "word bigint, files bigint").groupBy("word").agg(F.sum("files")).collect()
    found = np.zeros(len(templates.words) + 1, np.int64)
    for word, n in rows:
        found[word] = n
    return found[:-1], int(found[-1])


def _best(found: Words, starts: np.ndarray, templates: Templates, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Most similar template of each unit of words, and the cosine."""
    place = templates.place(found.hashes)
    vectors = templates.counts * idf[:-1, None]
    vectors /= np.sqrt((vectors ** 2).sum(axis=0))
    vectors = np.vstack((vectors, np.zeros(vectors.shape[1])))
    n = len(starts)
    best, cosine = np.zeros(n, np.int64), np.zeros(n)
    # The squares of counted words add up to at most the square of their sum for
    # template words, and to at least the sum of squares for others.
    known = np.add.reduceat((place < len(templates.words)) * idf[place], starts) ** 2
    others = np.add.reduceat((place == len(templates.words)) * idf[place] ** 2, starts)
    ends = np.append(starts[1:], len(place))
    for unit in np.flatnonzero(known >= SIMILAR ** 2 * (known + others) * 0.999):
        part = slice(starts[unit], ends[unit])
        _, first, counts = np.unique(found.hashes[part], return_index=True, return_counts=True)
        rows = place[part][first]
        weights = counts * idf[rows]
        scores = weights @ vectors[rows] / np.sqrt((weights ** 2).sum())
        best[unit], cosine[unit] = int(scores.argmax()), scores.max()
    return best, cosine


def _statements(part: pa.RecordBatch) -> pa.Array:
    """Where a file states its licence: a licence file as a whole, the opening
    comment of any other."""
    heads = pc.struct_field(pc.extract_regex(part.column("text"), HEAD), "head")
    return pc.if_else(part.column("speaks"), part.column("text"), heads)


def _best_text(units: pa.Array, texts: Templates, idf: np.ndarray, needed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Header or full text that each statement is, or -1, and the cosine."""
    found = _words(pc.replace_substring_regex(pc.fill_null(units, ""), MARKS, ""))
    vectors = texts.counts * idf[:-1, None]
    vectors /= np.sqrt((vectors ** 2).sum(axis=0))
    place = texts.place(found.hashes)
    best, cosine = np.full(len(units), -1), np.zeros(len(units))
    for i in np.flatnonzero(found.counts):
        _, first, counts = np.unique(found.hashes[found.bounds[i]:found.bounds[i + 1]], return_index=True, return_counts=True)
        rows = place[found.bounds[i]:found.bounds[i + 1]][first]
        weights, known = counts * idf[rows], rows < len(texts.words)
        scores = weights[known] @ vectors[rows[known]] / np.sqrt((weights ** 2).sum())
        scores[scores < needed] = 0
        if scores.any():
            best[i], cosine[i] = int(scores.argmax()), scores.max()
    return best, cosine


def _matches(templates: Templates, idf: np.ndarray, texts: Templates, text_idf: np.ndarray, needed: np.ndarray):
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                found = _words(part.column("text"))
                name, score = np.full(part.num_rows, -1), np.zeros(part.num_rows)
                if len(found.hashes):
                    text = found.text_of_word()
                    line = np.add.reduceat(found.data == 10, found.starts, dtype=np.int64) > 0
                    whole = np.append(True, text[1:] != text[:-1])
                    licence_file = part.column("speaks").to_numpy(zero_copy_only=False).astype(bool)
                    for starts, allowed in ((np.flatnonzero(whole | np.append(True, line[:-1])), np.ones(part.num_rows, bool)),
                                            (np.flatnonzero(whole), licence_file)):
                        best, cosine = _best(found, starts, templates, idf)
                        for unit in np.flatnonzero((cosine >= SIMILAR) & allowed[text[starts]]):
                            i = text[starts[unit]]
                            if cosine[unit] > score[i]:
                                name[i], score[i] = best[unit], cosine[unit]
                names = [templates.names[k] if k >= 0 else None for k in name]
                statements = _statements(part)
                best, cosine = _best_text(statements, texts, text_idf, needed)
                tags = pc.struct_field(pc.extract_regex(statements, TAG), "id").to_pylist()
                for i in range(part.num_rows):
                    if tags[i]:
                        names[i], score[i] = tags[i].strip("()") if " " not in tags[i] else tags[i], 1.0
                    elif best[i] >= 0:
                        names[i], score[i] = texts.names[best[i]], cosine[i]
                yield pa.RecordBatch.from_arrays(
                    [part.column("path"), part.column("id"), part.column("speaks"), pa.array(names, pa.string()),
                     pa.array(np.where([k is not None for k in names], score, np.nan), from_pandas=True)],
                    names=["path", "id", "speaks", "own", "score"])
    return match


def scan_licences(files: DataFrame, notices: tuple[tuple[str, str], ...] = NOTICES, id_column: str = "doc_id",
                  path_column: str = "path", text_column: str = "text") -> DataFrame:
    """Licence of every file, one row per input row.

    Returns ``doc_id``, ``path``, ``licence`` (SPDX identifier, missing where
    none applies), ``score`` (cosine of the file's own notice) and
    ``inherited_from`` (the directory whose licence file decided, ``''`` for
    the top one; with a missing ``licence``, its terms are not known). Of
    equally good notices the first in ``notices`` counts; of several licence
    files in a directory the known one with the smallest path. NOTICE files
    count only where they name a licence. A file without a path inherits
    nothing; a missing text has no notice. Repeated rows get equal results, no
    rows give none, and other columns are not read.
    """
    templates = Templates.of(notices)
    rows = files.select(
        F.col(path_column).alias("path"), F.col(id_column).cast("bigint").alias("id"), F.col(text_column).alias("text"),
        F.coalesce(F.element_at(F.split(path_column, "/"), -1).rlike(LICENCE_FILE), F.lit(False)).alias("speaks"))
    longer = HEADERS + full_texts()
    texts, every = Templates.of(longer), Templates.of(notices + longer)
    needed = np.repeat((SIMILAR, SIMILAR_TEXT), (len(HEADERS), len(longer) - len(HEADERS)))
    seen, n = _document_frequencies(rows, every)
    idf, text_idf = (np.log((1 + n) / (1 + np.append(seen[every.place(t.words)], 0))) + 1 for t in (templates, texts))
    found = stored(rows.select("path", "id", "speaks", "text").mapInArrow(
        _matches(templates, idf, texts, text_idf, needed), "path string, id bigint, speaks boolean, own string, score double"), "notices")
    parts = F.split("path", "/")
    found = found.withColumn("dir", F.array_join(F.slice(parts, 1, F.size(parts) - 1), "/"))

    only_notices = F.element_at(parts, -1).rlike(NOTICE_FILE)
    speaking = found.where(F.col("speaks") & (F.col("own").isNotNull() | ~only_notices)).groupBy("dir").agg(
        F.min_by("own", F.struct(F.col("own").isNull(), "path")).alias("licence"))
    steps = F.split("dir", "/")
    above = found.where("own is null and dir is not null").select("dir").distinct().select("dir", F.explode(
        F.transform(F.sequence(F.lit(0), F.size(steps)), lambda i: F.struct(
            i.alias("depth"), F.array_join(F.slice(steps, 1, i), "/").alias("ancestor")))).alias("up")).select("dir", "up.*")
    nearest = above.join(speaking.withColumnRenamed("dir", "ancestor"), "ancestor").groupBy("dir").agg(
        F.max_by(F.struct("licence", "ancestor"), "depth").alias("nearest"))
    inherited = F.when(F.col("own").isNull(), F.col("nearest"))
    return found.join(nearest, "dir", "left").select(
        F.col("id").alias("doc_id"), "path", F.coalesce("own", inherited["licence"]).alias("licence"), "score",
        inherited["ancestor"].alias("inherited_from"))

"""Licences of the files of a source tree, from headers, notices and licence files.

Whole licence files, the header of every file, and single sentences that speak
of licensing are compared with full licence texts, standard headers and short
notices by the cosine of their TF-IDF weights.  The longest passage that is
clearly one of them decides, since a sentence of one licence often stands in
others too.  A file without a licence of its own inherits that of the nearest
directory above it that has a licence file.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_COSINE = 0.6
#: From here on a whole file or header counts as the text it is compared with.
WHOLE_COSINE = 0.8
CUE = "(?i)licen[sc]e|copyright|spdx|permission is hereby granted|redistribution and use"
LICENCE_FILE = "(?i)^(licen[sc]e|copying|unlicense)([.-].*)?$"
_CC = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
#: Short notices by which files state a licence, by SPDX identifier.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-2.0", "This program is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "Licensed under the GNU Lesser General Public License, version 3."),
    ("LGPL-2.1", "Licensed under the GNU Lesser General Public License, version 2.1."),
    ("AGPL-3.0", "Licensed under the GNU Affero General Public License, version 3."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("BSD-2-Clause", "Licensed under the BSD 2-Clause License."),
    ("BSD-3-Clause", "Licensed under the BSD 3-Clause License."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("ISC", "Released under the ISC License."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    *((f"CC-{k}-4.0", f"Licensed under CC {k} 4.0.") for k in _CC),
    *((f"CC-{k}-4.0", f"Creative Commons {name} 4.0 International Public License") for k, name in _CC.items()),
    *((f"CC-{k}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for k, name in _CC.items()),
]
_GNU = [
    ("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
    ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3"),
]
_GNU_TERMS = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {0} Public License"
    " as published by the Free Software Foundation, {1}."
)
_GNU_REST = (
    " This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied"
    " warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {0} Public License for more details."
    " You should have received a copy of the GNU {0} Public License along with this program"
)
_GNU_ENDS = (
    ". If not, see <https://www.gnu.org/licenses/>.",
    "; if not, write to the Free Software Foundation, Inc., 51 Franklin Street, Fifth Floor, Boston, MA 02110-1301 USA.",
)
_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the'
    " License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable"
    ' law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES'
    " OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and"
    " limitations under the License."
)
_MOZILLA_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not"
    " distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."
)
#: The gist of what the Affero licence adds to the text that it shares with the General Public License.
_AFFERO = (
    " Remote Network Interaction. If you modify the Program, your modified version must prominently offer all users interacting"
    " with it remotely through a computer network an opportunity to receive the Corresponding Source of your version."
)
_MARKER = r"""(?m)^[ \t]*(?:/\*+|\*+/?|//+!?|#+|--+|;+|%+|<!--|-->|\"\"\"|'''|dnl\b|(?i:rem)\b)?[ \t]*"""
_BLOCK_COMMENT = r"""(?s)\A(?:(?:#!|<\?)[^\n]*\n)?\s*(/\*.*?\*/|<!--.*?-->|\"\"\".*?\"\"\"|'''.*?''')"""
_COMMENT_LINE = r"^\s*(?:$|//|#|--|;|%|dnl\b|(?i:rem)\b)"


def known_texts() -> list[tuple[str, str]]:
    """``(SPDX identifier, text)`` of every licence, header and notice to compare with."""
    folder = resources.files(__package__).joinpath("licence_texts")
    texts = {f.name.removesuffix(".txt"): f.read_text("utf-8") for f in folder.iterdir()}
    shared = texts["GPL-3.0"].replace("General Public", "Affero General Public").replace("GENERAL PUBLIC", "AFFERO GENERAL PUBLIC")
    texts["AGPL-3.0"] = shared + _AFFERO
    headers = [("Apache-2.0", _APACHE_HEADER), ("MPL-2.0", _MOZILLA_HEADER)]
    for licence, name, version in _GNU:
        for scope in (f"either version {version} of the License, or (at your option) any later version", f"version {version} of the License"):
            terms = _GNU_TERMS.format(name, scope)
            headers += [(licence, terms), *((licence, terms + _GNU_REST.format(name) + end) for end in _GNU_ENDS)]
    tags = [(k, k + end) for k in sorted({*texts, *(k for k, _ in NOTICES)}) for end in ("", "-only", "-or-later") if not end or "GPL" in k]
    return [*sorted(texts.items()), *headers, *NOTICES, *((k, f"SPDX-License-Identifier: {tag}") for k, tag in tags)]


def _passages(name: Column, text: Column) -> Column:
    """``(rank, passage)`` of all that may state a file's licence.

    Rank 1 is a whole licence file, 2 the comment that a file starts with or
    all paragraphs that speak of licensing, and 3 a line or sentence.
    """
    text = F.regexp_replace(text, r"\r\n?", "\n")
    bare = lambda c: F.regexp_replace(c, _MARKER, "")
    lines = F.split(text, "\n")
    code = F.array_position(F.transform(lines, lambda x: ~x.rlike(_COMMENT_LINE)), True).cast("int")
    comment = F.when(code == 0, text).otherwise(F.array_join(F.slice(lines, 1, F.greatest(code - 1, F.lit(0))), "\n"))
    block = F.regexp_extract(text, _BLOCK_COMMENT, 1)
    spoken = lambda parts: F.filter(parts, lambda x: x.rlike(CUE))
    paragraphs = F.array_join(spoken(F.split(bare(text), r"\n\s*\n")), "\n")
    sentences = F.flatten(F.transform(spoken(lines), lambda x: F.split(x, r"(?<=[.!?])\s+(?=\p{Lu})")))
    ranked = lambda rank, c: F.struct(F.lit(rank).alias("rank"), c.alias("passage"))
    longer = F.array(
        ranked(1, F.when(name.rlike(LICENCE_FILE), text)), ranked(2, bare(F.when(block != "", block).otherwise(comment))), ranked(2, paragraphs)
    )
    short = F.transform(F.array_distinct(F.concat(spoken(lines), sentences)), lambda x: ranked(3, x))
    return F.filter(F.concat(longer, short), lambda p: p["passage"].rlike(CUE))


def _terms(passages: DataFrame, key: str, text: str) -> DataFrame:
    """``(key, term, tf)`` of every passage, with damped counts; numbers keep their points."""
    words = F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"([a-z]+|\d+(?:\.\d+)*)"))
    return passages.select(key, F.explode(words).alias("term")).groupBy(key, "term").agg((1 + F.log(F.count("*"))).alias("tf"))


def scan(files: DataFrame, path_col: str = "path", text_col: str = "text", min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(path, licence, cosine, declared_in)`` for every file.

    ``licence`` comes from the file's own best passage (ties to the smaller
    identifier), else from the nearest ancestor directory with a licence
    file; ``declared_in`` is the path that states it.  All three are null
    where neither exists, and for files without path.  Null and empty texts
    have no notice.  Repeated rows give one row per path; an empty table
    gives an empty result.
    """
    spark = files.sparkSession
    rows = files.select(F.col(path_col).alias("path"), F.col(text_col).alias("text"))
    folder, name = F.regexp_extract("path", "^(.*)/", 1), F.regexp_extract("path", "([^/]*)$", 1)
    stating = rows.filter(F.col("text").rlike(CUE)).select("path", F.explode(_passages(name, F.col("text"))).alias("p"))
    passages = stating.select("path", "p.rank", "p.passage", F.md5("p.passage").alias("line"))
    notices = passages.select("path", "rank", "line")
    # the same notice stands in many files: each wording is compared once
    wordings = passages.groupBy("line").agg(F.count("*").alias("n"), F.first("passage").alias("passage"))
    known = spark.createDataFrame([(i, *n) for i, n in enumerate(known_texts())], "template int, licence string, notice string")
    wanted = _terms(known, "template", "notice")
    found = _terms(wordings, "line", "passage")
    size = wordings.agg(F.sum("n").alias("size"))
    # notices that hold a term, over all files
    spread = found.join(wordings.select("line", "n"), "line").groupBy("term").agg(F.sum("n").alias("df"))
    idf = wanted.select("term").distinct().join(spread, "term", "left").crossJoin(F.broadcast(size)).select(
        "term", F.log((1 + F.coalesce("size", F.lit(0))) / (1 + F.coalesce("df", F.lit(0))) + 1).alias("idf")
    )
    weigh = lambda terms, key: terms.join(F.broadcast(idf), "term", "left").select(
        key, "term", (F.col("tf") * F.coalesce("idf", F.lit(1.0))).alias("w")
    )
    ours, theirs = weigh(found, "line"), weigh(wanted, "template")
    norm = lambda w, key: w.groupBy(key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias(f"{key}_norm"))
    dots = ours.join(F.broadcast(theirs.withColumnRenamed("w", "v")), "term").groupBy("line", "template").agg(F.sum(F.col("w") * F.col("v")).alias("dot"))
    cosines = (
        dots.join(norm(ours, "line"), "line")
        .join(F.broadcast(norm(theirs, "template")), "template")
        .join(F.broadcast(known.select("template", "licence")), "template")
        .select("line", "licence", (F.col("dot") / F.col("line_norm") / F.col("template_norm")).alias("cosine"))
        .filter(F.col("cosine") >= min_cosine)
    )
    best = F.min(F.struct((-F.round("cosine", 9)).alias("far"), "licence")).alias("best")
    matched = cosines.groupBy("line").agg(best)
    rank = F.when(F.col("best.far") <= -WHOLE_COSINE, F.col("rank")).otherwise(3)
    own = notices.join(matched, "line").groupBy("path").agg(F.min(F.struct(rank.alias("rank"), "best.*")).alias("best"))
    declared = own.filter(name.rlike(LICENCE_FILE)).groupBy(folder.alias("folder")).agg(F.min(F.struct("path", "best")).alias("from"))
    parts = F.split(folder, "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("folder")))
    paths = rows.select("path").distinct()
    inherited = (
        paths.select("path", F.explode(above).alias("up"))
        .select("path", "up.depth", "up.folder")
        .join(declared, "folder")
        .groupBy("path")
        .agg(F.max_by("from", "depth").alias("from"))
    )
    told = paths.join(own, "path", "left").join(inherited, "path", "left")
    stated = F.coalesce(F.col("best"), F.col("from.best"))
    return told.select(
        "path", stated["licence"].alias("licence"), (-stated["far"]).alias("cosine"),
        F.when(F.col("best").isNotNull(), F.col("path")).otherwise(F.col("from.path")).alias("declared_in"),
    )

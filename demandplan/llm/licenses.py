"""Licences of files in a tree, in Spark SQL functions only.

Lines, paragraphs, comment headers and whole licence files are compared with
standard notices by the cosine of their TF-IDF vectors. What matches with the
most weight decides, so a full notice counts for more than a phrase in it. A
passage can only reach the threshold if it has one of a notice's decisive words,
so files without any are not split at all. Files without a licence of their own
inherit from the licence file in the nearest directory above them, found by
joins on path.
"""

from __future__ import annotations

import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandplan.session import fresh_dir

# Standard wording of licence notices, as published with the licences.
_BSD_GRANT = ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
              "following conditions are met:")
_BSD_CONDITIONS = ("1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following "
                   "disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
                   "the following disclaimer in the documentation and/or other materials provided with the distribution.")
_BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
              "derived from this software without specific prior written permission.")
_BSD_DISCLAIMER = (
    'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT '
    "LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE "
    "COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES "
    "(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) "
    "HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) "
    "ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.")
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
    '"Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, '
    "distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject "
    "to the following conditions:")
_MIT_REST = (
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. "
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF '
    "MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR "
    "ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH "
    "THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.")
_APACHE_GRANT = ('Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the '
                 "License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0")
_APACHE_REST = ('Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" '
                "BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language "
                "governing permissions and limitations under the License.")
_GNU_GRANT = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free "
              "Software Foundation, either version {} of the License, or (at your option) any later version.")
_GNU_REST = ("This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of "
             "MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {} for more details.")
# The GNU licences: identifier, name, version and date. Without a version the identifier is the short name alone.
_GNU = [("GPL-2.0", "General Public License", "2", "June 1991"), ("GPL-3.0", "General Public License", "3", "29 June 2007"),
        ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"), ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
        ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007")]
_IDENTIFIERS = ("Apache-2.0", "MIT", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0", "CC-BY-4.0", "CC-BY-SA-4.0", "CC-BY-NC-4.0", *[g[0] for g in _GNU])
TEMPLATES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("Apache-2.0", "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/"),
    ("Apache-2.0", _APACHE_GRANT),
    ("Apache-2.0", f"{_APACHE_GRANT} {_APACHE_REST}"),
    ("MIT", "MIT License"),
    ("MIT", "Released under the MIT License"),
    ("MIT", _MIT_GRANT),
    ("MIT", f"{_MIT_GRANT} {_MIT_REST}"),
    ("BSD-2-Clause", _BSD_GRANT),
    ("BSD-2-Clause", f"{_BSD_GRANT} {_BSD_CONDITIONS} {_BSD_DISCLAIMER}"),
    ("BSD-3-Clause", _BSD_NAMES),
    ("BSD-3-Clause", f"{_BSD_GRANT} {_BSD_CONDITIONS} 3. {_BSD_NAMES} {_BSD_DISCLAIMER}"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed "
                "with this file, You can obtain one at http://mozilla.org/MPL/2.0/."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-4.0", "Creative Commons Attribution 4.0 International"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike 4.0 International"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial 4.0 International"),
    ("proprietary", "All rights reserved"),
    ("proprietary", "Copyright. All rights reserved"),
    *[(name, f"SPDX-License-Identifier: {name}") for name in _IDENTIFIERS],
    *[(name.split("-")[0], f"GNU {title}") for name, title, _, _ in _GNU],
    *[(name, text) for name, title, version, date in _GNU for text in (
        f"GNU {title}, version {version}", f"GNU {title} Version {version}, {date}",
        f"This work is licensed under the GNU {title}, version {version}", _GNU_GRANT.format(title, version),
        f"{_GNU_GRANT.format(title, version)} {_GNU_REST.format(title)}")],
]
# Words of every text, which say nothing about a licence.
FUNCTION_WORDS = ("a", "an", "and", "any", "are", "in", "is", "of", "or", "the", "this", "to", "with", "without")
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|notice)(\.[a-z]+)?$"
_COMMENT = r"^\s*(#|//|/?\*|--|;|%|<!--|$)"
# Year and holder of a lower-cased copyright line.
_HOLDER = r"(?m)copyright[^\n]{0,20}?[12][0-9]{3}[^\n]{0,100}?(?=all rights reserved|$)"


def template_vectors(templates: list[tuple[str, str]], threshold: float):
    """(template, license, word, weight) rows of unit length, each word's idf, and the decisive words."""
    texts = [(k, name, Counter(w for w in re.findall(r"[a-z0-9]+", text.lower()) if w not in FUNCTION_WORDS)) for k, (name, text) in enumerate(templates)]
    often = Counter(w for _, _, words in texts for w in words)
    idf = {w: math.log(1 + len(texts) / n) for w, n in often.items()}
    rows, decisive = [], set()
    for k, name, words in texts:
        size = math.sqrt(sum((n * idf[w]) ** 2 for w, n in words.items()))
        vector = sorted(((n * idf[w] / size, w) for w, n in words.items()))
        rows += [(k, name, w, v) for v, w in vector]
        rest = 0.0  # one word, or words that together stay below the threshold, decide nothing
        for n, (v, w) in enumerate(sorted(vector, key=lambda x: (len(x[1]), x[1]))):  # short words are common: let longer ones decide
            rest += v * v
            if n and rest >= threshold ** 2 - 1e-9:
                decisive.add(w)
    return rows, idf, sorted(decisive)


def _passages(path: Column, text: Column, decisive: str) -> Column:
    """What can be a notice: lines, paragraphs, the comments at the top and, in a licence file, all of it."""
    lines = F.split(text, r"\n")
    code = F.array_position(F.transform(lines, lambda x: x.rlike(_COMMENT)), False)
    header = F.array_join(F.when(code > 0, F.slice(lines, 1, code.cast("int") - 1)).otherwise(lines), "\n")
    whole = F.when(F.regexp_extract(path, r"[^/]*$", 0).rlike(LICENSE_FILE), text).otherwise("")
    found = F.concat(lines, F.split(text, r"\n[^\p{L}\p{N}\n]*\n"), F.array(header, whole))
    return F.array_distinct(F.filter(found, lambda x: x.rlike(decisive)))


def own_licenses(files: DataFrame, templates: list[tuple[str, str]] | None = None, threshold: float = 0.75) -> DataFrame:
    """(path, license, score): the notice that a passage of each file is most like, if at least ``threshold``.

    Among several such passages the one that shares the most weight with its
    notice decides. Years and holders of copyright lines are left out, and a
    single word in common is never enough.
    """
    spark = files.sparkSession
    rows, idf, decisive = template_vectors(templates or TEMPLATES, threshold)
    vectors = F.broadcast(spark.createDataFrame(rows, "template int, license string, word string, share double"))
    weights = F.broadcast(spark.createDataFrame(sorted(idf.items()), "word string, idf double"))
    unknown = math.log(1 + len(templates or TEMPLATES))
    any_decisive = r"\b(" + "|".join(decisive) + r")\b"
    passages = (files.where("path is not null").select("path", F.lower("text").alias("text")).where(F.col("text").rlike(any_decisive))
                .select("path", F.regexp_replace("text", _HOLDER, "copyright ").alias("text"))
                .select("path", F.explode(_passages(F.col("path"), F.col("text"), any_decisive)).alias("passage")))
    words = (passages.select("path", F.xxhash64("passage").alias("passage"), F.explode(F.regexp_extract_all("passage", F.lit("[a-z0-9]+"), F.lit(0))).alias("word"))
             .where(~F.col("word").isin(*FUNCTION_WORDS)).groupBy("path", "passage", "word").count().join(weights, "word", "left")
             .withColumn("weight", F.col("count") * F.coalesce("idf", F.lit(unknown))))
    size = words.groupBy("path", "passage").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("size"))
    dot = (words.join(vectors, "word").groupBy("path", "passage", "template", "license")
           .agg(F.sum(F.col("weight") * F.col("share")).alias("dot"), F.count(F.lit(1)).alias("common")).where("common > 1"))
    return (dot.join(size, ["path", "passage"]).withColumn("score", F.col("dot") / F.col("size")).where(F.col("score") >= threshold - 1e-9)
            .groupBy("path").agg(F.max(F.struct(F.round("dot", 6).alias("shared"), "license", "score")).alias("best"))
            .select("path", F.col("best.license").alias("license"), F.col("best.score").alias("score")))


def license_scan(files: DataFrame, templates: list[tuple[str, str]] | None = None, threshold: float = 0.75) -> DataFrame:
    """(path, license, score, source) for each file of ``files`` (path, text).

    ``source`` is the file's own path, the licence file that it inherits from, or
    null with a null ``license`` if there is none above it. Null and empty texts
    have no licence of their own; rows without a path are left out and repeated
    paths count once, with the best score.
    """
    path = fresh_dir(files.sparkSession, "licenses")
    own_licenses(files, templates, threshold).write.parquet(path)  # read three times below
    own = files.sparkSession.read.parquet(path)
    name, folder = F.regexp_extract("path", r"[^/]*$", 0), F.regexp_replace("path", r"/?[^/]*$", "")
    given = (own.where(name.rlike(LICENSE_FILE)).groupBy(folder.alias("above"))
             .agg(F.max(F.struct("score", "license", F.col("path").alias("source"))).alias("from")))
    paths = files.where("path is not null").select("path").distinct().withColumn("folder", folder)
    # Looked up once per folder, not once per file.
    parts = F.split("folder", "/")
    above = (paths.select("folder").distinct().select("folder", parts.alias("parts"), F.explode(F.sequence(F.lit(0), F.size(parts))).alias("depth"))
             .select("folder", "depth", F.array_join(F.expr("slice(parts, 1, depth)"), "/").alias("above")))
    nearest = above.join(given, "above").groupBy("folder").agg(F.max_by("from", "depth").alias("from"))
    own = own.select("path", F.struct("score", "license", F.col("path").alias("source")).alias("own"))
    return (paths.join(own, "path", "left").join(nearest, "folder", "left").withColumn("found", F.coalesce("own", "from"))
            .select("path", "found.license", "found.score", "found.source"))

"""Labels files with a licence, from notices in them or from a licence file in a directory above.

Notices are compared with licence templates by the cosine of TF-IDF vectors.
Everything runs on built-in functions; the templates are a small parameter.
"""

from __future__ import annotations

import json
import math
import re
from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from visitlens.session import new_run_dir

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use,
copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software
is furnished to do so, subject to the following conditions: The above copyright notice and this permission notice shall be included in
all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED,
INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

BSD_TEXT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following
conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution. 3. Neither the name of the copyright holder nor
the names of its contributors may be used to endorse or promote products derived from this software without specific prior written
permission. THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING,
BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED."""

TEMPLATES = {
    "Apache-2.0": (
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.
        You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in
        writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND,
        either express or implied. See the License for the specific language governing permissions and limitations under the License."""),
    "BSD-3-Clause": ("Use of this source code is governed by a BSD-style license.", "BSD 3-Clause License", BSD_TEXT),
    "CC-BY-4.0": (
        "This work is licensed under a Creative Commons Attribution 4.0 International License.", "Licensed under CC BY 4.0.",
        "Creative Commons Attribution 4.0 International Public License"),
    "CC-BY-NC-4.0": (
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", "Licensed under CC BY-NC 4.0.",
        "Creative Commons Attribution-NonCommercial 4.0 International Public License"),
    "GPL-3.0": (
        "This program is free software under the GNU General Public License, version 3.", "GNU General Public License Version 3, 29 June 2007",
        """This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published
        by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
        """This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of
        MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details."""),
    "MIT": ("Released under the MIT License.", "The MIT License (MIT)", MIT_TEXT),
    "MPL-2.0": (
        "Mozilla Public License Version 2.0",
        """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with
        this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
}
"""Usual notices, titles, standard headers and short licence texts, by SPDX id."""

COMMON = frozenset(
    "a all an and any are as at be been but by can do for free from have if in is it may more no nor not of on one or other s shall so software "
    "such than that the these they this to under up use used v version was when which will with without work you your 0 1 2 3 4".split())
"""Words that stand in any text; they carry no weight."""

LICENSE_FILE = r"(?i)(^|/)(licen[sc]e|copying|notice)[^/]*$"


def _terms(text: str) -> list[str]:
    return re.findall(r"[a-z0-9]+", text.lower())


def template_weights(templates: dict[str, tuple[str, ...]], threshold: float) -> tuple[dict, float, list[tuple[str, dict]], list[str]]:
    """Term idf, the idf of unknown terms, the unit-length vector of each template and telling terms.

    A text without any telling term cannot reach the threshold with any
    template: the weight that is left of each template's vector is too small.
    """
    bags = [(name, Counter(_terms(t))) for name, texts in sorted(templates.items()) for t in texts]
    df = Counter(term for _, bag in bags for term in bag)
    idf = {t: 0.0 if t in COMMON else math.log((1 + len(bags)) / (1 + n)) + 1 for t, n in (Counter(COMMON) | df).items()}
    vectors, telling = [], set()
    for name, bag in bags:
        norm = math.sqrt(sum((n * idf[t]) ** 2 for t, n in bag.items()))
        vector = {t: n * idf[t] / norm for t, n in bag.items()}
        vectors.append((name, vector))
        spare = 0.0
        for t in sorted(vector, key=lambda t: (vector[t] > 0, -df[t], t)):
            spare += vector[t] ** 2
            if spare >= 0.99 * threshold**2:
                telling.add(t)
    return idf, math.log(1 + len(bags)) + 1, vectors, sorted(telling)


def _with(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """``rows`` with one more column that is computed once for each row.

    A plain column may be moved into the lambdas that use it and computed again for each element.
    """
    return rows.select(*(c for c in rows.columns if c != name), F.explode(F.array(value)).alias(name))


def _scored(pieces: DataFrame, templates: dict[str, tuple[str, ...]], threshold: float) -> DataFrame:
    """``pieces`` with ``best``, the closest template by cosine as (score, rank, license).

    A piece is scored inside its row: its terms are sorted and counted by where
    each one starts, so no term is ever shuffled.
    """
    idf, unknown, vectors, _ = template_weights(templates, threshold)
    table = json.dumps({t: [idf[t], *(v.get(t, 0.0) for _, v in vectors)] for t in sorted(idf)})
    weights = F.from_json(F.lit(table), "map<string, array<double>>")  # a constant
    terms = _with(pieces, "terms", F.array_sort(F.regexp_extract_all("piece", F.lit("[a-z0-9]+"), F.lit(0))))
    starts = _with(terms, "starts", F.filter(
        F.sequence(F.lit(0), F.size("terms")), lambda i: (i == 0) | ~F.get("terms", i).eqNullSafe(F.get("terms", i - 1))))
    bags = _with(starts, "bag", F.transform(F.slice("starts", F.lit(1), F.size("starts") - 1), lambda start, i: F.struct(
        F.get("terms", start).alias("term"), (F.get("starts", i + 1) - start).cast("double").alias("n"))))
    weighted = _with(bags, "bag", F.transform("bag", lambda e: F.struct(e["n"].alias("n"), F.element_at(weights, e["term"]).alias("w"))))
    size = F.aggregate("bag", F.lit(0.0), lambda s, e: s + F.pow(e["n"] * F.coalesce(F.get(e["w"], F.lit(0)), F.lit(unknown)), F.lit(2.0)))
    dots = F.aggregate(F.filter("bag", lambda e: e["w"].isNotNull()), F.array_repeat(F.lit(0.0), len(vectors) + 1),
                       lambda sums, e: F.zip_with(sums, e["w"], lambda s, w: s + e["n"] * F.get(e["w"], F.lit(0)) * w))
    cosines = [F.struct(F.round(F.get("dots", F.lit(i + 1)) / F.sqrt("size"), 9).alias("score"), F.lit(-i).alias("rank"), F.lit(name).alias("license"))
               for i, (name, _) in enumerate(vectors)]
    return _with(_with(weighted, "size", size).where("size > 0"), "dots", dots).select("path", F.array_max(F.array(*cosines)).alias("best"))


def _parent(path: Column) -> Column:
    return F.regexp_replace(path, "/?[^/]*$", "")


def scan_licenses(files: DataFrame, path_col: str = "path", text_col: str = "text", templates: dict[str, tuple[str, ...]] | None = None,
                  threshold: float = 0.6) -> DataFrame:
    """The licence of each file: path, license, score, origin and license_path.

    Candidates are the lines of a text, its blocks of lines between blank lines
    (headers that wrap) and, in licence files, the whole text.  The best cosine of
    at least ``threshold`` with a template gives the file's own licence (origin
    ``notice``; ties go to the smaller name).  Other files take that of the
    licence file in the nearest directory at or above theirs (origin
    ``directory``), else null.  One row per distinct path; rows that share a
    path count as one file, and rows without a path are left out.  A null text has no notice.
    """
    spark, templates, folder = files.sparkSession, templates or TEMPLATES, new_run_dir(files.sparkSession, "licenses")
    telling = "|".join(template_weights(templates, threshold)[3])
    rows = files.select(F.col(path_col).alias("path"), F.lower(text_col).alias("text")).where("path is not null")
    whole = F.when(F.col("path").rlike(LICENSE_FILE), F.array("text")).otherwise(F.array().cast("array<string>"))
    pieces = F.array_distinct(F.concat(F.split("text", "\n"), F.split("text", r"\n\s*\n"), whole))
    noticed = rows.where(F.col("text").rlike(rf"(?<![a-z0-9])({telling})(?![a-z0-9])")).select("path", F.explode(pieces).alias("piece"))
    scored = _scored(noticed.where(F.col("piece").rlike(rf"(?<![a-z0-9])({telling})(?![a-z0-9])")), templates, threshold)
    scored.where(F.col("best.score") >= threshold).groupBy("path").agg(F.max("best").alias("best")).write.parquet(f"{folder}/notices")
    rows.select("path").distinct().write.parquet(f"{folder}/paths")
    own = spark.read.parquet(f"{folder}/notices").select("path", "best.license", "best.score")
    paths = spark.read.parquet(f"{folder}/paths").withColumn("folder", _parent(F.col("path")))

    holders = own.where(F.col("path").rlike(LICENSE_FILE)).groupBy(_parent(F.col("path")).alias("above")).agg(
        F.min(F.struct("path", "license", "score")).alias("held"))
    parts = F.split("folder", "/")
    above = paths.select("folder").distinct().select("folder", F.explode(F.transform(
        F.sequence(F.lit(0), F.when(F.col("folder") == "", 0).otherwise(F.size(parts))),
        lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(parts, 1, n), "/").alias("above")))).alias("a"))
    nearest = above.select("folder", "a.depth", "a.above").join(holders, "above").groupBy("folder").agg(F.max_by("held", "depth").alias("held"))
    held = F.col("license").isNull()
    return paths.join(own, "path", "left").join(nearest, "folder", "left").select(
        "path", F.coalesce("license", "held.license").alias("license"), F.coalesce("score", "held.score").alias("score"),
        F.when(~held, "notice").when(F.col("held").isNotNull(), "directory").alias("origin"),
        F.when(held, F.col("held.path")).otherwise(F.col("path")).alias("license_path"))

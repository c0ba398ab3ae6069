"""Which licence a paragraph puts a document under.

Wrapped lines are joined first: a line goes on in the next one if a word triple of
the templates below runs across the break, so that separate notices and the text
around them stay apart.  A logistic regression on word n-grams, trained on the
labelled paragraphs below, names the licence family of each paragraph that speaks
of licences or rights or shares a word triple or a licence's short name with them.
Families that it isn't sure of become ``unknown``: the least certainty is the
one that best tells known from unknown licences in the paragraphs held back
from training.  The words of the family's templates then confirm the answer.

Everything runs as Spark column expressions and MLlib transformers.  Null and
empty texts have no paragraphs and no result row.  In other rows, each paragraph
that speaks of licences or rights has one, and of the rest each confirmed one.
"""

from __future__ import annotations

import math
import re
from itertools import groupby

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram, RegexTokenizer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UNKNOWN = "unknown"
CUE = r"(?i)licen[cs]|copyright|all rights|public domain|warrant"
NO_WORD = r"[^\p{L}\p{N}]+"
LEAST_SHARE = 0.6  # of a template's words that a paragraph must have

# Usual wordings of licence notices and texts; the last of each family is held back to set the least certainty.
LABELLED = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License.",
        "SPDX-License-Identifier: Apache-2.0",
        'Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.',
        "This project is released under the Apache 2.0 license.",
    ],
    "mit": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software, to deal in the Software without restriction. MIT License",
        "SPDX-License-Identifier: MIT",
        'Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:',
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.',
        "This code is licensed under the MIT license.",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it under the terms of the GNU General Public License.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
        "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU General Public License for more details.",
        "GPLv2",
        "GPLv3",
        "Distributed under the GNU GPL license, version 2 or later.",
    ],
    "bsd": [
        "Licensed under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license.",
        "SPDX-License-Identifier: BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
        'THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.',
        "Released under the 2-clause BSD license.",
    ],
    "mpl": [
        "This file is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.",
        "Available under the Mozilla Public License (MPL).",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-4.0",
        "Text is available under the Creative Commons Attribution license.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "SPDX-License-Identifier: CC-BY-NC-4.0",
        "Available under the Creative Commons Attribution NonCommercial license, no commercial use.",
    ],
    "cc0": [
        "CC0",
        "CC0 1.0 Universal",
        "SPDX-License-Identifier: CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
        "Dedicated to the public domain under CC0 1.0.",
    ],
    "proprietary": [
        "Copyright, all rights reserved.",
        "All rights reserved. No part may be reproduced without written permission.",
        "Proprietary and confidential. Unauthorized copying is prohibited. All rights reserved.",
        "Copyright by the publisher. All rights reserved worldwide.",
    ],
    UNKNOWN: [
        "You need a driving licence to rent a car.",
        "The pub lost its licence last year.",
        "Licensed under the terms that the author sent by mail.",
        "The software license costs ten euros a month.",
        "This comes without any warranty.",
        "The committee discussed copyright and fishing licences.",
        "Licensed dealers sell the tickets.",
        "Parking is permitted provided that the following conditions are met.",
        "The software is used in the hope that sales and profits will rise in the following years, including those of other products.",
        "Released under our own community terms, see the licence page.",
    ],
}


def labelled_paragraphs(spark: SparkSession) -> DataFrame:
    """paragraph, family and whether it is held back from training."""
    rows = [(text, family, k == len(texts) - 1) for family, texts in LABELLED.items() for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "paragraph string, family string, held_back boolean").coalesce(1)


def train(spark: SparkSession) -> tuple[PipelineModel, list[str], float]:
    """The classifier, its family names, and the least certainty of an answer."""
    labelled = labelled_paragraphs(spark)
    stages = [
        RegexTokenizer(inputCol="paragraph", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        *(NGram(n=n, inputCol="words", outputCol=f"grams{n}") for n in (1, 2, 3)),
        *(HashingTF(numFeatures=1 << 12, binary=True, inputCol=f"grams{n}", outputCol=f"counts{n}") for n in (1, 2, 3)),
        VectorAssembler(inputCols=["counts1", "counts2", "counts3"], outputCol="features"),
    ]
    label = StringIndexer(inputCol="family", outputCol="label", stringOrderType="alphabetAsc").fit(labelled)
    regression = LogisticRegression(regParam=0.01, maxIter=50)
    model = Pipeline(stages=[*stages, regression]).fit(label.transform(labelled.filter("not held_back")))
    held = classified(labelled.filter("held_back or family = 'unknown'"), model, label.labels).select("family", "answer", "certainty").collect()
    right = lambda least: sum((r.answer if r.certainty >= least else UNKNOWN) == r.family for r in held)
    return model, label.labels, max(sorted(r.certainty for r in held), key=right)


def classified(paragraphs: DataFrame, model: PipelineModel, families: list[str]) -> DataFrame:
    """``paragraphs`` with words, the likeliest family as answer, and its certainty."""
    names = F.array(*(F.lit(f) for f in families))
    found = model.transform(paragraphs)
    return found.select(*paragraphs.columns, "words", F.get(names, F.col("prediction").cast("int")).alias("answer"), F.array_max(vector_to_array("probability")).alias("certainty"))


def template_words() -> list[list[str]]:
    """The words of each template of a known licence, in order."""
    return [re.findall(r"[^\W_]+", text.lower()) for family, texts in LABELLED.items() if family != UNKNOWN for text in texts]


def needed_words() -> str:
    """A pattern that every text with ``LEAST_SHARE`` of a template's words matches.

    Such a text lacks only so many of the words; of one more than that, here the
    longest, it has at least one.
    """
    needed = set()
    for words in map(set, template_words()):
        lacking = len(words) - math.ceil(LEAST_SHARE * len(words))
        needed.update(sorted(words, key=lambda w: (-len(w), w))[: lacking + 1])
    starts = (f"{first}(?:{'|'.join(w[1:] for w in words)})" for first, words in groupby(sorted(needed), key=lambda w: w[0]))
    return rf"(?i)\b(?:{'|'.join(starts)})\b"


def _words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), NO_WORD), lambda w: w != "")


def paragraphs(text: Column, triples: list[str]) -> Column:
    """``text`` as an array of ``line:paragraph``, wrapped lines joined."""
    lines = F.split(text, "\n")
    pairs = F.arrays_zip(lines.alias("line"), F.concat(F.array(F.lit("")), lines).alias("before"))

    def placed(pair: Column, number: Column) -> Column:
        end, start = _words(F.substring(pair["before"], -100, 100)), _words(F.substring(pair["line"], 1, 100))
        across = F.concat_ws(" ", F.slice(end, -2, 2), F.slice(start, 1, 1)), F.concat_ws(" ", F.slice(end, -1, 1), F.slice(start, 1, 2))
        goes_on = across[0].isin(triples) | across[1].isin(triples)
        return F.concat(F.when(goes_on, " ").otherwise(F.concat(F.lit("\n"), number, F.lit(":"))), pair["line"])

    return F.split(F.array_join(F.transform(pairs, placed), ""), "\n")


def like_a_template(text: Column, triples: list[str], names: list[str]) -> Column:
    """Whether ``text`` has one of the word ``triples`` or ``names``."""

    def read(so_far: Column, word: Column) -> Column:
        found = so_far["found"] | word.isin(names) | F.concat_ws(" ", so_far["a"], so_far["b"], word).isin(triples)
        return F.struct(so_far["b"].alias("a"), word.alias("b"), found.alias("found"))

    start = F.struct(F.lit("").alias("a"), F.lit("").alias("b"), F.lit(False).alias("found"))
    return F.aggregate(_words(text), start, read, lambda done: done["found"])


def find_licences(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Licence paragraphs: doc_id, line (their first, from 0), family, certainty,
    template_share (of the closest template's words) and confirmed."""
    model, families, least = train(docs.sparkSession)
    known = template_words()
    triples = sorted({" ".join(words[k : k + 3]) for words in known for k in range(len(words) - 2)})
    names = sorted({words[0] for words in known if len(words) == 1})
    text, paragraph, speaks = F.col(f"`{text_col}`"), F.col("paragraph"), F.col("paragraph").rlike(CUE)
    numbered = docs.filter(text.rlike(CUE) | text.rlike(needed_words())).select(F.col(f"`{id_col}`").alias("doc_id"), F.explode(paragraphs(text, triples)).alias("numbered"))
    lines = numbered.filter("numbered != ''").select(
        "doc_id", F.substring_index("numbered", ":", 1).cast("int").alias("line"), F.expr("substr(numbered, instr(numbered, ':') + 1)").alias("paragraph")
    )
    found = classified(lines.filter(speaks | like_a_template(paragraph, triples, names)), model, families)
    family = F.when(F.col("certainty") >= least, F.col("answer")).otherwise(UNKNOWN)
    words = F.split(F.lower("template"), NO_WORD)
    rows = [(f, text) for f, texts in LABELLED.items() if f != UNKNOWN for text in texts]
    templates = docs.sparkSession.createDataFrame(rows, "known string, template string").select("known", F.array_distinct(F.array_remove(words, "")).alias("template"))
    templates = templates.groupBy("known").agg(F.collect_list("template").alias("templates"))
    found = found.withColumn("family", family).join(F.broadcast(templates), F.expr("family = known"), "left")
    share = F.array_max(F.transform("templates", lambda t: F.size(F.array_intersect(t, F.col("words"))) / F.size(t)))
    found = found.withColumn("template_share", F.coalesce(share, F.lit(0.0))).withColumn("confirmed", F.col("template_share") >= LEAST_SHARE)
    return found.filter(speaks | F.col("confirmed")).select("doc_id", "line", "family", "certainty", "template_share", "confirmed")


def document_licences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence paragraphs of every document."""
    return find_licences(spark.read.parquet(f"{base_dir}/documents.parquet"))

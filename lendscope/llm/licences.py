"""Licence statements in documents, found by a trained paragraph classifier. DataFrame functions only.

Logistic regression over hashed word 1- and 2-grams tells licence families, other licences and
ordinary text apart. It is trained on pieces of the templates below, on short forms made of licence
names, and on a bounded sample of the corpus's own paragraphs. How sure it must be is calibrated on
the scores of all paragraphs. A paragraph counts only if it also shares enough word pairs with a
template of the predicted family.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import pairwise

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.tables import id_and_text, run_folder, stored

SAMPLE_PARAGRAPHS = 20_000  # ordinary paragraphs, at most, to train on
FALSE_ALARMS = 0.001  # share of ordinary paragraphs that may pass the calibrated probability
LEAST_CERTAINTY = 0.5  # that a paragraph states a licence, whatever the calibration says
SHARED_PAIRS = 0.5  # of the paragraph's or the template's word pairs, whichever are fewer
ORDINARY = "ordinary"  # text that states no licence
UNKNOWN = "unknown"  # a licence of none of the families
#: Usual wordings of licence notices, by family.
TEMPLATES = {
    "MIT": [
        "Released under the MIT License.", "This software is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute",
        "and to permit persons to whom the Software is furnished to do so, subject to the following conditions",
        "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.",
        "The software is provided \"as is\", without warranty of any kind, express or implied",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "Apache": [
        "Licensed under the Apache License, Version 2.0.",
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at",
    ],
    "GPL": [
        "This work is licensed under the GNU General Public License, version 3.",
        "you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation",
        "but WITHOUT ANY WARRANTY; without even the implied warranty of merchantability or fitness for a particular purpose.",
        "You should have received a copy of the GNU General Public License along with this program.",
    ],
    "BSD": [
        "Released under the BSD 3-Clause License.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.",
        "Redistributions in binary form must reproduce the above copyright notice in the documentation and/or other materials provided with the distribution.",
        "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software",
        "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties are disclaimed.",
    ],
    "MPL": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    "CC BY": ["Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC BY-NC": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    ],
    "CC BY-SA": [
        "Licensed under CC BY-SA 4.0.",
        "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    ],
    "reserved": [
        "All rights reserved.", "Alle Rechte vorbehalten.", "Todos los derechos reservados.", "Tous droits réservés.", "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ],
}
#: Names that the short forms below are made of. The GPL family includes the LGPL and AGPL.
NAMES = {
    "MIT": ["MIT", "Expat"],
    "Apache": ["Apache", "Apache-2.0"],
    "GPL": ["GPL", "GPLv2", "GPLv3", "GPL-3.0-or-later", "LGPL", "LGPL-2.1", "LGPLv3", "AGPL", "AGPLv3", "GNU", "GNU General Public"],
    "BSD": ["BSD", "BSD-2-Clause", "BSD-3-Clause"],
    "ISC": ["ISC"],
    "MPL": ["MPL", "MPL-2.0", "Mozilla Public"],
    "CC BY": ["CC BY", "CC-BY-4.0", "Creative Commons Attribution"],
    "CC BY-NC": ["CC BY-NC", "CC-BY-NC-4.0", "Creative Commons Attribution-NonCommercial"],
    "CC BY-SA": ["CC BY-SA", "CC-BY-SA-4.0", "Creative Commons Attribution-ShareAlike"],
    UNKNOWN: [
        "", "Eclipse Public", "EPL-2.0", "zlib", "Boost Software", "BSL-1.0", "Artistic", "Unlicense", "EUPL-1.2", "WTFPL",
        "CDDL-1.0", "SIL Open Font", "OFL-1.1", "ODbL", "CC0-1.0", "CC BY-ND", "CC BY-NC-SA", "CC BY-NC-ND", "Python Software Foundation",
        "Microsoft Public", "proprietary", "commercial",
    ],
}
SHORT_FORMS = [
    "SPDX-License-Identifier: {}", "License: {}", "{} license", "{} licensed", "Licensed under {}", "Licensed under the {} license",
    "Released under the {} license", "Available under the {} license", "Distributed under the terms of the {} license",
    "Lizenziert unter der {} Lizenz", "Veröffentlicht unter der {} Lizenz", "Steht unter der {} Lizenz",
    "Publicado bajo la licencia {}", "Distribuido bajo los términos de la licencia {}",
    "Publié sous licence {}", "Distribué sous les termes de la licence {}",
]
#: Sentences that speak of licences and state none.
OTHER_USES = [
    "You need a driving license.", "He lost his license.", "The shop is licensed to sell alcohol.", "A fishing license costs ten euros.",
    "The license fee was raised.", "Ask a licensed electrician.", "They discussed the terms of the license.", "Nobody had read the license.",
    "The court found that the license was void.", "Die Lizenz wurde ihm entzogen.", "Er sprach lange über die Lizenz.",
    "Le retiraron la licencia.", "La licencia de conducir cuesta diez euros.", "Il a perdu sa licence.", "Elle prépare une licence de droit.",
]
#: A long line without an end of sentence goes on in the next one, behind its comment sign.
#: The line end is looked for first: what stands before it would be slow to check at every character.
WRAPPED = r"(?=\r?\n)(?<=[^\n]{50})(?<![.!?:;]\s{0,2})\r?\n[ \t]*(?:#|//|\*|;|--)?[ \t]*(?=[\p{L}(\"])"
NAMED_FIRST = r"(?i)^\W*licen[sc]e\s*:\s*\w"  # a line "License: X" states a licence, whatever X is
FAMILIES = [ORDINARY, *TEMPLATES, UNKNOWN]


def _words(text: Column) -> Column:
    return F.filter(F.split(F.replace(F.lower(text), F.lit("licence"), F.lit("license")), r"[^\p{L}\p{N}]+"), lambda w: w != "")


def _pairs(words: Column) -> Column:
    return F.zip_with(words, F.slice(words, 2, F.greatest(F.size(words), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _with_fixed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Adds a column behind a generator, so that filters and later columns read it and never compute it anew."""
    return df.select("*", F.explode(F.array(value)).alias(name))


def paragraphs_of(text: str) -> Column:
    """The paragraphs of a text column: its lines, wrapped ones joined."""
    return F.split(F.regexp_replace(text, WRAPPED, " "), "\n")


def _with_terms(paragraphs: DataFrame) -> DataFrame:
    terms = _once(_words(F.col("paragraph")), lambda words: F.concat(words, _pairs(words)))
    return _with_fixed(paragraphs.where("trim(paragraph) != ''"), "terms", terms)


def _plain_words(text: str) -> list[str]:
    return re.findall(r"[^\W_]+", text.lower().replace("licence", "license"))


def _short_forms(family: str) -> list[str]:
    return [form.format(name) for name in NAMES.get(family, []) for form in SHORT_FORMS if name or _states_by_itself(form)]


def _states_by_itself(form: str) -> bool:
    """Whether the form states a licence with no name in it; "the terms of the license" also occurs in plain talk."""
    return len(_plain_words(form)) > 1 and not re.search("terms|términos|termes", form)


def _template_pieces(spark: SparkSession) -> DataFrame:
    """Short forms, and each template whole and without each stretch of up to a third of its words.

    A piece that lost the licence's name could be of any licence."""
    rows = [(ORDINARY, text) for text in OTHER_USES]
    for family in FAMILIES[1:]:
        rows += [(family, text) for text in _short_forms(family)]
        names = {_plain_words(name)[0] for name in NAMES.get(family, []) if name}
        for template in TEMPLATES.get(family, []):
            words, named = template.split(), names & set(_plain_words(template))
            for at in range(len(words)):
                for cut in range(len(words) // 3 + 1):
                    piece = " ".join(words[:at] + words[at + cut:])
                    rows.append((family if not named or names & set(_plain_words(piece)) else UNKNOWN, piece))
    return spark.createDataFrame([(float(FAMILIES.index(f)), text) for f, text in rows], "label double, paragraph string")


def train_classifier(docs: DataFrame, folder: str, sample_documents: int) -> PipelineModel:
    """The model fitted to the templates and to ordinary paragraphs of ``sample_documents`` documents."""
    spark = docs.sparkSession
    some = docs.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents)
    ordinary = some.select(F.explode(paragraphs_of("text")).alias("paragraph")).where("trim(paragraph) != ''")
    ordinary = _with_terms(ordinary.distinct().orderBy(F.xxhash64("paragraph")).limit(SAMPLE_PARAGRAPHS))
    ordinary = ordinary.where(_template_match(FAMILIES[1:]) < SHARED_PAIRS)
    training = _with_terms(_template_pieces(spark)).select("label", "terms").union(ordinary.select(F.lit(0.0), "terms"))
    return Pipeline(stages=[
        HashingTF(inputCol="terms", outputCol="features", numFeatures=1 << 14, binary=True),
        LogisticRegression(family="multinomial", regParam=1e-4, maxIter=30),
    ]).fit(stored(training, f"{folder}/training"))


def least_certainty(scores: DataFrame) -> float:
    """What a licence paragraph must reach, so that of all others only the share FALSE_ALARMS does."""
    others = scores.where(F.coalesce("template_match", F.lit(0.0)) < SHARED_PAIRS)
    passed = others.agg(F.percentile_approx("certainty", 1 - FALSE_ALARMS, 100_000)).first()[0]
    return min(max(passed or 0.0, LEAST_CERTAINTY), 0.9)


def _classified(model: PipelineModel, paragraphs: DataFrame) -> DataFrame:
    """Adds the likeliest ``family`` and the ``certainty`` that the paragraph states a licence at all."""
    scored = _with_fixed(model.transform(paragraphs), "shares", vector_to_array("probability"))
    likeliest = F.array_position("shares", F.array_max("shares")).cast("int")
    return scored.withColumns({
        "family": F.element_at(F.array(*map(F.lit, FAMILIES)), likeliest), "certainty": F.lit(1.0) - F.col("shares")[0]})


def _template_match(families: list[str]) -> Column:
    """Largest share of word pairs common to the paragraph and a template or short form of these families."""
    texts = [t for family in families for t in (*TEMPLATES.get(family, []), *_short_forms(family))]
    theirs = {tuple(sorted({f"{a} {b}" for a, b in pairwise(_plain_words(t))})) for t in texts}
    distinct = _once(_words(F.col("paragraph")), lambda words: F.array_distinct(_pairs(words)))
    share = _once(distinct, lambda pairs: _overlap(pairs, sorted(theirs - {()})))
    return F.when(F.col("paragraph").rlike(NAMED_FIRST), 1.0).otherwise(share) if UNKNOWN in families else share


def _overlap(pairs: Column, templates: list[tuple[str, ...]]) -> Column:
    def listed(values: Iterable[str]) -> str:
        return f"array({', '.join(values)})"

    def quoted(template: Iterable[str]) -> str:
        return listed(f"'{pair}'" for pair in template)

    def share(template: Column) -> Column:
        return F.try_divide(F.size(F.array_intersect(pairs, template)), F.least(F.size(pairs), F.size(template)))

    any_shared = F.arrays_overlap(pairs, F.expr(quoted(sorted({pair for t in templates for pair in t}))))
    shares = F.transform(F.expr(listed(map(quoted, templates))), share)
    return F.when(any_shared, F.array_max(shares)).otherwise(0.0)


def find_licences(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", sample_documents: int = SAMPLE_PARAGRAPHS // 10
) -> DataFrame:
    """A row per paragraph (a line with those it is wrapped into) that states a licence: ``doc_id``, ``paragraph`` (its number from 0),
    ``family``, ``probability`` and ``template_match``. The family of any other licence is ``unknown``.
    Null and empty texts have no paragraphs. Ordinary text is learned from ``sample_documents``
    documents, chosen by a hash of their ids; every paragraph is scored."""
    docs = id_and_text(docs, id_col, text_col)
    folder = run_folder(docs.sparkSession, "licences")
    model = train_classifier(docs, folder, sample_documents)
    lines = docs.select("doc_id", F.posexplode(paragraphs_of("text")).alias("number", "paragraph"))
    match = F.coalesce(*(F.when(F.col("family") == f, _template_match([f])) for f in FAMILIES[1:]))
    scores = _classified(model, _with_terms(lines)).select(
        "doc_id", "number", "family", "certainty", F.when(F.col("certainty") >= LEAST_CERTAINTY, match).alias("template_match"))
    scores = stored(scores, f"{folder}/scores")
    return scores.where((F.col("certainty") >= least_certainty(scores)) & (F.col("template_match") >= SHARED_PAIRS)).select(
        "doc_id", F.col("number").alias("paragraph"), "family", F.col("certainty").alias("probability"), "template_match")

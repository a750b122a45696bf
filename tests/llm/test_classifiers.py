"""Held-out accuracy of the trained classifiers, and what they do without anything to learn."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from lendscope.llm.jobs import score_toxicity
from lendscope.llm.licences import find_licences, least_certainty, paragraphs_of
from lendscope.llm.toxicity import fit_toxicity


def test_toxicity_separates_documents_it_has_not_learned_from(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    scored = score_toxicity(spark, tables).where("held_out").join(labels, "doc_id")
    right = scored.groupBy("toxic").agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).collect()
    shares = {r[0]: r[1] for r in right}
    assert shares[0] >= 0.98 and shares[1] >= 0.75


def test_toxicity_without_labels_scores_every_text(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    scores = fit_toxicity(docs, labels).scored(docs)
    assert scores.count() == docs.count() and scores.where("score != 0").isEmpty()


def test_licence_lines_are_found_and_ordinary_text_is_not(spark, docs):
    notices = spark.createDataFrame(
        [(1000, "Some text.\nReleased under the MIT License."), (1001, "Licensed under the Apache License, Version 2.0.\nEnd"),
         (1002, None)], "doc_id long, text string")
    found = find_licences(docs.select("doc_id", "text").union(notices)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(1000, 1, "MIT"), (1001, 0, "Apache")]


def test_licence_notices_in_other_words_are_found(spark, docs):
    notices = {  # made up for the test
        "SPDX-License-Identifier: MIT": "MIT", "License: MIT": "MIT", "This project is MIT licensed.": "MIT",
        "The code is available under the BSD license.": "BSD", "# SPDX-License-Identifier: GPL-2.0-only": "GPL",
        "Published under the Apache licence 2.0": "Apache", "Licensed under the Eclipse Public License 2.0.": "unknown",
        "Licensed under the Acme Widget License 1.0.": "unknown", "License: Acme-1.0": "unknown",
        "This work is licensed under the Acme License, version 3.": "unknown",
        "Dieses Programm steht unter der MIT-Lizenz.": "MIT", "Publicado bajo la licencia Apache 2.0.": "Apache",
        "Ce texte est publié sous licence CC BY-SA 4.0.": "CC BY-SA", "Alle Rechte vorbehalten.": "reserved",
        "Permission to use, copy, modify, and/or distribute this software for any purpose\nwith or without fee is hereby granted.": "ISC",
        "The committee discussed the terms of the licence for two hours.": None, "Die Lizenz des Piloten ist abgelaufen.": None,
        "Mit der Zeit": None, "She renewed her driving license in May.": None, "He studied at MIT.": None,
    }
    rows = spark.createDataFrame([(1000 + k, text) for k, text in enumerate(notices)], "doc_id long, text string")
    found = {r.doc_id - 1000: r.family for r in find_licences(docs.select("doc_id", "text").union(rows)).collect()}
    assert {text: found.get(k) for k, text in enumerate(notices)} == notices


def test_wrapped_licence_text_is_found_whole(spark, docs):
    text = """Some words about the program.

# Permission is hereby granted, free of charge, to any person obtaining a copy
# of this software and associated documentation files (the "Software"), to deal
# in the Software without restriction, including without limitation the rights
# to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
# copies of the Software, subject to the following conditions:
#
# The above copyright notice and this permission notice shall be included in all
# copies or substantial portions of the Software.
The rest of the file has other things to tell."""
    notice = spark.createDataFrame([(1000, text)], "doc_id long, text string")
    found = find_licences(docs.select("doc_id", "text").union(notice)).collect()
    assert sorted((r.doc_id, r.paragraph, r.family) for r in found) == [(1000, 2, "MIT"), (1000, 4, "MIT")]
    assert find_licences(docs.select("doc_id", "text").limit(0)).isEmpty()


def test_licence_threshold_comes_from_all_paragraphs(spark, docs):
    scores = spark.range(50_000).selectExpr("IF(id % 500 = 0, 0.8D, 0.1D) AS certainty", "CAST(NULL AS double) AS template_match")
    licences = spark.range(50_000).selectExpr("0.99D AS certainty", "1D AS template_match")
    assert least_certainty(scores.union(licences)) == 0.8
    assert least_certainty(scores.where("certainty < 0.5")) == least_certainty(scores.limit(0)) == 0.5
    notice = spark.createDataFrame([(1000, "Released under the MIT License.")], "doc_id long, text string")
    found = find_licences(docs.select("doc_id", "text").union(notice), sample_documents=10).collect()
    assert [(r.doc_id, r.family) for r in found] == [(1000, "MIT")]


def test_a_long_line_is_split_about_as_fast_as_it_is_read(spark):
    text = spark.createDataFrame([("word " * 1_000_000,)], "text string").localCheckpoint()

    def seconds(split):
        times = []
        for _ in range(3):
            start = time.perf_counter()
            assert text.select(F.size(split)).first()[0] == 1
            times.append(time.perf_counter() - start)
        return min(times)

    assert seconds(paragraphs_of("text")) < 5 * seconds(F.split(F.regexp_replace("text", r"\r?\n", " "), "\n"))

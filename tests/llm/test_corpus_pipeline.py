"""What the steps of the corpus pipeline keep."""

from __future__ import annotations

import random

from tokenizers import Tokenizer

from corpus_pipeline import drop_near_duplicates, run
from lendscope.llm.bpe import default_tokenizer
from tests.llm.texts import words

DOCUMENTS = "doc_id long, text string, source string, row string"


def write_tables(spark, folder, documents, labels, benchmark):
    spark.createDataFrame(documents, DOCUMENTS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_step_takes_effect_and_clean_documents_stay(spark, scratch):
    rng = random.Random(11)
    clean = {k: words(rng, 60) for k in range(60)}
    rude = {100 + k: [*words(rng, 30), *"you utter blorg , you blorg !".split() * 3, *words(rng, 10)] for k in range(30)}  # a made-up insult
    item = words(rng, 30)
    edited, quoting = [*clean[6][:-1], "edited"], [*words(rng, 30), *clean[7][10:40], *words(rng, 30)]
    texts = clean | rude | {200: clean[5], 201: edited, 202: quoting, 203: [*words(rng, 40), *item], 205: []}
    rows = [(k, " ".join(text), "web", "x") for k, text in texts.items()] + [(204, None, None, None)]
    write_tables(spark, scratch, rows, [(k, int(k in rude)) for k in (*clean, *rude)], [("a", " ".join(item)), ("b", None)])
    got = {r.doc_id: r.n_tokens for r in run(spark, scratch).collect()}
    assert set(got) == {*clean, 202, 204, 205}
    tokenizer = Tokenizer.from_file(default_tokenizer())
    lengths = {k: len(tokenizer.encode(" ".join(texts.get(k, [])), add_special_tokens=False).ids) for k in got}
    assert {k: n for k, n in got.items() if n != lengths[k]}.keys() == {202} and got[202] < 0.75 * lengths[202]


def test_no_documents_pass_through_every_step(spark, scratch):
    write_tables(spark, scratch, [], [], [])
    assert run(spark, scratch).isEmpty()


def test_different_texts_that_share_an_id_are_all_kept(spark):
    rows = [(1, "a river in spring", "x"), (1, "some other words entirely", "y"), (1, "a river in spring", "x"), (1, None, "z"),
            (2, "paper and light", "x"), (None, "no id at all here", "x"), (None, "neither has this one", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    expected = {(1, None, "z"), (3, "a river in spring", "x"), (4, "some other words entirely", "y"), *rows[4:]}
    for parts in (1, 5):
        kept = [tuple(r) for r in drop_near_duplicates(spark, docs.repartition(parts), "").collect()]
        assert len(kept) == len(expected) and set(kept) == expected

"""Phrase mining against counting every run of words, on texts made up for the tests."""

from __future__ import annotations

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from lendscope.llm import phrases
from lendscope.llm.quotient_filter import QuotientFilter, permuted, restored, summed


def made_up_texts() -> list[tuple[str | None, str | None]]:
    rng = random.Random(3)
    rows: list[tuple[str | None, str | None]] = [(None, None), ("en", ""), ("en", " .. \n"), (None, "no no no no no no " * 60)]
    fixed = ["New York City", "in the middle of nowhere", "as well as", "a a a", "qé Tal\tamigo", "\U0001f600 river bank"]
    for _ in range(900):
        words = [rng.choice("the of a river bank new city in Zoë x1".split()) for _ in range(rng.randint(0, 9))]
        words.insert(rng.randint(0, len(words)), rng.choice(fixed))
        rows.append((rng.choice(["en", "en", "es", None]), rng.choice([" ", "  "]).join(words) + rng.choice([".", "", "; and", "\r\nso"])))
    return rows


def counted(rows: list, top: int) -> list[tuple]:
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, 6):
                counts[lang or "und"].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    found = []
    for lang, count in counts.items():
        frequent = {p: a for p, a in count.items() if len(p) > 1 and a >= 100}
        inside = {p[i : i + k] for p, a in frequent.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a == count[p[i : i + k]]}
        scored = []
        for p in frequent.keys() - inside:
            score, cut = min((1000 * count[p] * totals[lang] // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
            scored.append((-score, -count[p], " ".join(p).encode(), count[p[:cut]], count[p[cut:]]))
        found += [(lang, k + 1, p.decode(), -a, left, right, totals[lang], -score)
                  for k, (score, a, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(found)


@pytest.mark.parametrize("chunk_words, top", [(1 << 20, 2000), (500, 7)])
def test_phrases(spark, monkeypatch, chunk_words, top):
    monkeypatch.setattr(phrases, "CHUNK_WORDS", chunk_words)
    monkeypatch.setattr(phrases, "SPAN_WORDS", chunk_words)
    rows = made_up_texts()
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "lang string, text string, chunk int, phrase string").repartition(3)
    got = sorted(tuple(r) for r in phrases.find_phrases(docs, top=top).collect())
    assert got == counted(rows, top) and len(got) > 5


def test_only_the_texts_are_stored_by_chunk(spark, monkeypatch, scratch):
    docs = spark.createDataFrame(made_up_texts(), "lang string, text string")
    rows = []
    for chunks in (1, 6):
        folder = f"{scratch}/{chunks}"
        monkeypatch.setattr(phrases, "run_folder", lambda *_, folder=folder: folder)
        phrases.find_phrases(docs.repartition(chunks))
        rows.append(sum(spark.read.parquet(f"{folder}/{name}").count() for name in os.listdir(folder) if name != "chunks"))
    assert rows[0] == rows[1] > 0


def test_nothing_to_find(spark):
    empty = spark.createDataFrame([], "lang string, text string")
    assert phrases.find_phrases(empty).isEmpty()
    assert phrases.find_phrases(spark.createDataFrame([("en", "one two")], "lang string, text string")).isEmpty()


@pytest.mark.parametrize("size, span_bits", [(0, 1), (1, 3), (5_000, 1), (5_000, 9)])
def test_filters_give_back_what_went_in(size, span_bits):
    keys = np.random.default_rng(size).integers(0, 1 << 63, size).astype(np.uint64)
    assert (restored(permuted(keys)) == keys).all()
    keys, counts = summed(permuted(keys), np.arange(size) ** 2 + 1)
    spans = (keys >> np.uint64(64 - span_bits)).astype(int)
    for span in set(spans.tolist()):
        own = spans == span
        back = QuotientFilter.of(keys[own], counts[own], span_bits).items(span, span_bits)
        assert (back[0] == keys[own]).all() and (back[1] == counts[own]).all()

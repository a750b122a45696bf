"""Spelling variants against a comparison of all words, on texts made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from lendscope.llm import spelling


def made_up_texts() -> list[str | None]:
    rng = random.Random(11)
    letters = "abé"
    words = ["".join(rng.choice(letters) for _ in range(rng.randint(5, 9))) for _ in range(250)] + ["z" * 300, "z" * 301, "ÉTUDES", "Études"]
    texts: list[str | None] = [None, "", "a1b2", "x" * 5_000]
    for word in words:
        texts += [f"{word} {word.upper()}-{word}; 7{word}"] * rng.choice([1, 2, 2, 12, 70])
    return texts


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def expected(texts: list) -> dict:
    counts = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {w: min(vs, key=lambda v: (-words[v], v)) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if words[v] >= 5 * words[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {w: (n, len(near[w]), form.get(w), words.get(form.get(w)), root(w)) for w, n in words.items()}


@pytest.mark.parametrize("together", [4096, 20])
def test_spelling_variants(spark, monkeypatch, together):
    monkeypatch.setattr(spelling, "WORDS_TOGETHER", together)
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n int, word string").repartition(3)
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(docs).collect()}
    assert got == expected(texts)
    assert any(v[2] and v[4] != v[2] for v in got.values())  # some words need two steps to their root


def test_letters_that_few_words_have(spark, monkeypatch):
    """A large group is compared piece by piece, and a piece may lack letters that another has."""
    monkeypatch.setattr(spelling, "WORDS_TOGETHER", 5)
    words = [f"prefix{a}{b}" for a, b in zip("abcdefghijklmnopqrstuvwxyzéÿ", "ÿzaybxcwdveuftgshriqjpkoélmn")] + ["prefixa", "prefixÿ", "prefixaa"]
    texts = [" ".join([word] * (5 + 9 * k)) for k, word in enumerate(words)]
    docs = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.word: (r.n, r.n_near, r.form, r.form_n, r.root) for r in spelling.spelling_variants(docs).collect()}
    assert got == expected(texts)


def test_no_words(spark):
    for rows in ([], [(None,)], [("short",)]):
        assert spelling.spelling_variants(spark.createDataFrame(rows, "text string")).isEmpty()

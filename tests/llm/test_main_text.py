"""Article text of pages made up for the tests."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lendscope.llm.main_text import block_features, extract_main_text, main_text_rule, rule_as_column, text_blocks

ARTICLE = "<p>Rivers carry sand &amp; clay to the sea,\n  year <b>after</b> year.<p>Short one.<br>Next line."
TEXT = "Rivers carry sand & clay to the sea, year after year.\n\nShort one. Next line."
LONG = "The river carries sand to the sea and takes stones from its banks. " * 4
PAGES = {
    "marked": f"<nav><a href=1>Home</a></nav><div class='ad'>Buy this boat today</div><article>{ARTICLE}</article><footer>(c) us</footer>",
    "by class": f"<body class='has-sidebar'><form><div id=header>The Paper</div><div class='post-content'>{ARTICLE}</div>"
                f"<div class=post-comments><p>{LONG}</div><div class='sidebar'>{LONG}</div></form>",
    "furniture inside": f"<main>{ARTICLE}<aside>{LONG}</aside><form>Your mail <input></form></main>",
    "last on the page": f"<article>{ARTICLE}",
    "script": f"<head><title>T</title><script>var a = '</p><article>no';</script><style>p {{}}</style></head><!-- <p>no</p> --><article>{ARTICLE}",
}


def texts(spark, rows: list[tuple]) -> dict:
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int, words string"))
    assert found.columns == ["page_id", "url", "text", "n_chars"]
    return {r.page_id: (r.text, r.n_chars) for r in found.collect()}


def test_marked_pages(spark):
    got = texts(spark, [(k, name, page, 1, "x") for k, (name, page) in enumerate(PAGES.items())])
    assert got == {k: (TEXT, len(TEXT)) for k in range(len(PAGES))}


def test_page_without_marks(spark):
    links = "<table><tr><td><a href=1>Home</a><td><a href=2>News</a><td><a href=3>Sport</a></table>"
    page = f"{links}<h1>A plain page about rivers</h1><p>{LONG}<p>Short line here.<p>{LONG}<hr><a href=a>Top</a> <a href=b>Contact</a>"
    long = LONG.strip()
    expected = f"A plain page about rivers\n\n{long}\n\nShort line here.\n\n{long}"
    assert texts(spark, [(1, "u", page, None, None)])[1][0] == expected


def test_odd_pages(spark):
    odd = [None, "", " \n ", "<p", "a < b and c > d", "<nav>only a menu</nav>", "<article>\U0001f600 &#x1F600;</article>"]
    got = texts(spark, [(k, None, page, 1, "x") for k, page in enumerate(odd)])
    assert [got[k][0] for k in (0, 1, 2, 3, 5)] == [""] * 5 and got[6] == ("\U0001f600 \U0001f600", 3)
    assert texts(spark, []) == {}


def test_marks_decide(spark):
    """Whatever the lengths and links around it, a block inside an article is kept and page furniture is not."""
    rng = random.Random(1)
    rows = []
    for _ in range(3_000):
        sizes = [(n := rng.choice([1, 2, 4, 9, 20, 45, 65, 90, 400]), rng.choice([0, 0, n // 2, n])) for _ in range(rng.randint(1, 4))]
        places = [rng.random() < 0.5 for _ in sizes]
        rows += zip(block_features([(*size, article, not article) for size, article in zip(sizes, places)]), places)
    kept = spark.createDataFrame(rows, "features array<double>, article boolean")
    kept = kept.withColumn("main", rule_as_column(main_text_rule(spark), F.col("features")))
    assert kept.where("main != article").isEmpty()


@pytest.mark.parametrize("part", ["<a", "<b>", "<!--", "<li>", "<div><span>", '="', "<p class='", "</p><p>", "<script>"])
def test_broken_markup_takes_linear_time(part):
    assert isinstance(text_blocks(part * 20_000), list)

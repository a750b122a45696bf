"""The article of a web page, without menus, adverts and the rest around it.

A page is read as a flat run of text blocks. A block is described by its number of words, the share
of them inside links, the same of the blocks before and after it, and its place: what the markup
says about it, if anything. A decision tree, trained on the small table below,
picks the blocks that are article text; it is applied as a Spark expression.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.tables import map_batches

#: Comments and tags. Quotes count only after an equals sign, so a stray one hides nothing.
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?/][^>]*>""", re.S)
NAMES = re.compile(r"""(?:^|[\s"'])(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
#: Elements whose content is no text of the page.
SKIPPED = frozenset("script style noscript template title textarea select button iframe object svg canvas audio video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that only style the text inside a block.
STYLING = frozenset("b i em strong u s small big font tt code sub sup mark abbr cite q kbd time".split())
BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split())
#: An element on the left ends an open one of the same kind, unless one on the right lies between them.
ENDS = {
    "li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
    "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
}
ARTICLE_TAGS, FURNITURE_TAGS, FORM_TAGS = {"article", "main"}, {"nav", "footer", "aside", "menu", "dialog"}, {"form", "fieldset"}
#: Words in class names, ids and roles that tell what an element holds.
ARTICLE_NAMES = frozenset("article content entry main post story".split())
FURNITURE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo "
    "cookie cookies dialog discussion footer gdpr login masthead menu modal nav navbar navigation newsletter notice notification "
    "pager pagination popup promo promotion recommended related replies respond search share sharing sidebar signup social sponsor "
    "sponsored subscribe teaser toolbar widget".split())
LAYOUT_NAMES = frozenset("has no with without".split())

#: One page a line, one block a word: number of words, "/" and those in links; then a for a block inside
#: an article element, f for page furniture; then + for the blocks that are main text.
LABELLED_PAGES = """
1/1f 2f 2/2f 9f 10a+ 14a+ 120a+ 45a+ 6a+ 80a+ 12f
2/2f 12f 4f 3a+ 2a+ 2a+ 60a+ 1a+ 9f
8f 30f 7/7a+ 200/4a+ 30/20a+ 1a+ 9/6a+ 60f 45f 3f
12f 8/8a+ 70/3a+ 2a+ 150/6a+ 4/4a+ 20f 35
9f 40 2a+ 2/2a+ 15a+ 3a+ 65a+ 8 3/1
6 25 2a+ 1a+ 12a+ 50 7 90
3f 10f 2a+ 3a+ 15f 7f
20f 5a+ 1a+ 6a+ 2a+ 9f 70f 24f
5f 14f 1a+ 1a+ 1a+ 11f 16f
3f 9f 2a+ 40a+ 4/4a+
8f 1/1a+ 5a+ 3/3a+ 2/2a+
2/2a+ 1a+ 1/1a+ 4a+
70a+ 2f 65a+ 12f 90a+ 3f 60a+ 20f
3f 60f 8f 65f 3f 66f 20f 150f 2f
4/4f 3/3f 65+ 20+ 8+ 90+ 12f 30f
3/3 2/2 1/1 9+ 80+ 130/5+ 60+ 12+ 5/3 2/2 10/1
4/4 5/5 3/3 12+ 160+ 75/8+ 210+ 2/2 1/1 7
6/6 6/6 35+ 40+ 28+ 50/4+ 3/3 8/6
2 3 5/5 10+ 90+ 3+ 33+ 110+ 6 5/5 4
3 1 4 12+ 70+ 55+ 5 2 3 6 1
1/1 1/1 1/1 6+ 96+ 81+ 2+ 60+ 8/6 3
150+ 90+ 200+
"""
#: ``place`` is 2 inside an article, 1 on a page that marks none, and 0 for anything else.
FEATURES = ("place", "words", "linked", "words_before", "linked_before", "words_after", "linked_after")


def _said_by(names: str) -> str | None:
    """What class names, ids and roles call an element: "furniture", "article" or nothing."""
    found = None
    for name in names.lower().split():
        words = re.findall("[a-z]+", name)
        if not words or not LAYOUT_NAMES.isdisjoint(words):
            continue
        article = not ARTICLE_NAMES.isdisjoint(words)
        if words[-1] in FURNITURE_NAMES or (not article and not FURNITURE_NAMES.isdisjoint(words)):
            return "furniture"
        if words[-1] in ARTICLE_NAMES or (article and words[-1] in ("body", "text", "header", "title", "headline")):
            found = "article"
    return found


class _Open:
    """An open element and what holds for the text in it."""

    __slots__ = ("tag", "article", "furniture", "form", "linked")

    def __init__(self, tag: str, attributes: str, around: _Open | None) -> None:
        self.tag = tag
        self.article, self.furniture, self.form, self.linked = (
            (around.article, around.furniture, around.form, around.linked) if around else (False, False, False, False))
        said = None
        if attributes and tag not in ("html", "body"):
            said = _said_by(" ".join(m[1].strip("\"'") for m in NAMES.finditer(attributes)))
        if tag in FURNITURE_TAGS or said == "furniture" or (tag == "header" and not self.article):
            self.furniture = True
        elif tag in ARTICLE_TAGS or said == "article":
            self.article, self.form = True, False  # some sites wrap the whole page in a form
        elif tag in FORM_TAGS:
            self.form = True
        self.linked |= tag == "a"


def text_blocks(page: str) -> list[tuple[str, int, int, bool, bool]]:
    """Text, words, linked words, whether in an article and whether furniture, of each block in page order."""
    blocks, pieces, linked = [], [], []
    stack, open_tags, at = [_Open("", "", None)], Counter(), 0

    def close_down_to(k: int) -> None:
        open_tags.subtract(e.tag for e in stack[k:])
        del stack[k:]

    def end_implied(tags: tuple[str, ...], walls: frozenset | tuple) -> None:
        if any(open_tags[t] for t in tags):
            for k in range(len(stack) - 1, 0, -1):
                if stack[k].tag in tags:
                    return close_down_to(k)
                if stack[k].tag in walls:
                    return None
        return None

    def add(text: str) -> None:
        if text:
            text = html.unescape(text)
            pieces.append(text)
            if stack[-1].linked:
                linked.append(text)

    def end_block() -> None:
        words = "".join(pieces).split()
        if words:
            top = stack[-1]
            n_linked = min(len(" ".join(linked).split()), len(words))
            blocks.append((" ".join(words), len(words), n_linked, top.article, top.furniture or top.form))
        pieces.clear()
        linked.clear()

    end = page.rfind(">") + 1
    while at < end and (tag := MARKUP.search(page, at, end)):
        add(page[at : tag.start()])
        at = tag.end()
        if tag[2] is None:
            continue
        name = tag[2].lower()
        if name in SKIPPED:
            if not tag[1]:
                closing = re.compile(rf"</{name}(?![^\s/>])[^>]*>", re.I).search(page, at)
                at = closing.end() if closing else len(page)
            continue
        if name in BLOCKS:
            end_block()
        elif name == "br":
            pieces.append(" ")
        if name in VOID or name in STYLING:
            continue
        if tag[1]:
            if open_tags[name] > 0:
                close_down_to(next(k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == name))
            continue
        if name in BLOCKS:
            end_implied(("p",), BLOCKS - {"p"})
        if name in ENDS:
            end_implied(*ENDS[name])
        if name == "a":
            end_implied(("a",), BLOCKS)
        stack.append(_Open(name, tag[3], stack[-1]))
        open_tags[name] += 1
    add(re.split("<[a-zA-Z/!?]", page[at:], maxsplit=1)[0])  # without a tag that the page's end cuts off
    end_block()
    return blocks


def block_features(blocks: list[tuple[int, int, bool, bool]]) -> list[list[float]]:
    """``FEATURES`` of each block, from the words, linked words, article and furniture marks of them all."""
    marked = any(article and not furniture for _, _, article, furniture in blocks)
    sizes = [(0.0, 0.0), *((float(words), linked / words) for words, linked, _, _ in blocks), (0.0, 0.0)]
    return [
        [0.0 if furniture else 2.0 if article else 0.0 if marked else 1.0, *sizes[k + 1], *sizes[k], *sizes[k + 2]]
        for k, (_, _, article, furniture) in enumerate(blocks)
    ]


def labelled_blocks() -> list[tuple[list[float], float]]:
    """Features and label (1: main text) of every block in ``LABELLED_PAGES``."""
    rows = []
    for page in LABELLED_PAGES.split("\n")[1:-1]:
        found = [re.fullmatch(r"(\d+)(?:/(\d+))?([af]?)(\+?)", block).groups() for block in page.split()]
        blocks = [(int(words), int(linked or 0), place == "a", place == "f") for words, linked, place, _ in found]
        rows += zip(block_features(blocks), [float(main == "+") for *_, main in found])
    return rows


def main_text_rule(spark: SparkSession) -> str:
    """The trained tree, as text: nested conditions on numbered features."""
    rows = spark.createDataFrame(labelled_blocks(), "features array<double>, label double").coalesce(1)
    rows = rows.select(array_to_vector("features").alias("features"), "label")
    return DecisionTreeClassifier(maxDepth=7, maxBins=64, seed=1).fit(rows).toDebugString


def rule_as_column(rule: str, features: Column) -> Column:
    """A printed decision tree as one Spark condition: true where it predicts 1."""
    lines = iter([line.strip() for line in rule.split("\n")[1:] if line.strip()])

    def node() -> Column:
        line = next(lines)
        if line.startswith("Predict"):
            return F.lit(float(line.split(":")[1]) == 1.0)
        feature, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
        low = node()
        next(lines)  # the "Else" that belongs to it
        return F.when(features[int(feature)] <= float(limit), low).otherwise(node())

    return node()


def _blocks_of_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for page in batch.column(2):
            blocks = text_blocks(page.as_py() or "")
            rows.append([{"text": b[0], "features": f} for b, f in zip(blocks, block_features([b[1:] for b in blocks]))])
        kind = pa.list_(pa.struct([("text", pa.string()), ("features", pa.list_(pa.float64()))]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(rows, kind)], ["page_id", "url", "blocks"])


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page.

    The text holds the blocks of the article in page order, joined by empty lines; character
    references are decoded and white space inside a block becomes one space. A null or empty page,
    and one without any article text, gives an empty text. Equal rows are all kept.
    """
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    id_type = rows.schema["page_id"].dataType.simpleString()
    blocks = map_batches(rows, _blocks_of_pages, f"page_id {id_type}, url string, blocks array<struct<text string, features array<double>>>")
    rule = main_text_rule(pages.sparkSession)
    main = F.filter("blocks", lambda b: rule_as_column(rule, b["features"]))
    text = F.array_join(F.transform(main, lambda b: b["text"]), "\n\n")
    return blocks.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.char_length("text").cast("long"))

"""Benchmark passages inside training documents, found by winnowing. DataFrame functions only.

Both sides are fingerprinted: of the hashes of all runs of k words, the smallest in each group of
neighbouring runs is kept. Any shared span of 13 words contains a whole group, so it shares a
fingerprint. Items shorter than that are fingerprinted with runs as long as they are.
A shared fingerprint fixes how item and document lie over each other; the hit is then extended by
comparing all words of the item at that alignment. Only texts with a shared fingerprint are moved.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.tables import id_and_text, possibly_among, run_folder, stored

WINDOW_WORDS = 13
GRAM_WORDS = 8
POSITION_BITS = 30  # of a fingerprint; the hash has the rest
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """Runs of a-z, 0-9 and everything beyond ASCII, with A-Z in lower case; none for null."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), SEPARATORS), lambda w: w != "")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed a single time, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _smallest_of_neighbours(values: Column, count: int) -> Column:
    """Minimum of each ``count`` neighbouring entries, in about log2(count) passes."""

    def lower_of_shifted(shift: int) -> Callable[[Column], Column]:
        def lower(v: Column) -> Column:
            rest = F.greatest(F.size(v) - shift, F.lit(0))
            return F.zip_with(F.slice(v, 1, rest), F.slice(v, shift + 1, rest), lambda a, b: F.least(a, b))

        return lower

    span = 1
    while span < count:
        shift = min(span, count - span)
        values = _once(values, lower_of_shifted(shift))
        span += shift
    return values


def _fingerprints(words_col: str, gram: int, window: int) -> Column:
    """Hash (upper bits) and position (lower bits) of the runs of ``gram`` words that winnowing keeps."""
    runs = F.when(F.size(words_col) >= window, F.sequence(F.lit(0), F.size(words_col) - gram))
    marked = F.transform(
        runs, lambda i: F.xxhash64(F.slice(words_col, i + 1, gram)).bitwiseAND(F.lit(-1 << POSITION_BITS)).bitwiseOR(i)
    )
    return F.array_distinct(_smallest_of_neighbours(marked, window - gram + 1))


def _exploded_fingerprints(table: DataFrame, windows: list[int], *keep: str) -> DataFrame:
    """Fingerprints for every window length given, from one pass over the words."""
    marks = F.concat(*[
        F.coalesce(_fingerprints("words", GRAM_WORDS if n == WINDOW_WORDS else n, n), F.array().cast("array<bigint>")) for n in windows])
    mark = table.select(*keep, F.explode(marks).alias("mark"))
    position = F.col("mark").bitwiseAND(F.lit((1 << POSITION_BITS) - 1))
    return mark.select(*keep, F.shiftright("mark", POSITION_BITS).alias("hash"), position.cast("int").alias("at"))


def _occurrences(item_words: Column, shift: Column) -> Column:
    """Document positions where a whole window of the item starts, at one alignment."""
    equal = F.transform(item_words, lambda w, i: F.coalesce(F.get("words", i + shift) == w, F.lit(False)))
    long_item = F.size(item_words) >= WINDOW_WORDS
    whole = F.when(long_item, _smallest_of_neighbours(equal, WINDOW_WORDS)).otherwise(
        F.array(F.forall(equal, lambda e: e))
    )
    return F.filter(F.transform(whole, lambda hit, i: F.when(hit, i + shift)), lambda at: at.isNotNull())


def benchmark_overlap(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """How much of each document occurs in benchmark items.

    A window is 13 consecutive words of an item; an item of fewer words is one window. Returns
    ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a window), ``items`` (the
    sorted distinct ids, as strings, of items with an occurrence) and ``contaminated``: at least
    one word in twenty is hit. Null and empty texts have no words, on either side, and items
    without an id are ignored. Rows that share an id are judged together; give each its own.
    """
    folder = run_folder(docs.sparkSession, "benchmark-overlap")
    docs = id_and_text(docs, id_col, text_col)
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), words(F.col(item_text_col)).alias("item_words"))
    items = stored(items.where("item is not null and size(item_words) > 0").distinct(), f"{folder}/items")
    own_window = F.least(F.size("item_words"), F.lit(WINDOW_WORDS))
    windows = sorted(r[0] for r in items.select(own_window).distinct().collect())  # 13 at most
    docs = docs.withColumn("version", F.xxhash64("text"))  # tells texts that share an id apart
    counted = docs.select("doc_id", "version", F.size(words(F.col("text"))).alias("n_words"))
    if windows:
        hits = stored(_aligned(docs, items, windows, folder), f"{folder}/hits")
        texts = possibly_among(docs, hits).dropDuplicates(["doc_id", "version"]).join(hits, "doc_id")
        found = _extended(texts.withColumn("words", words(F.col("text")))).select("doc_id", "version", "n_hit", "items")
        counted = counted.join(found, ["doc_id", "version"], "left")
    else:
        counted = counted.withColumns({"n_hit": F.lit(0), "items": F.lit(None).cast("array<string>")})
    n_hit = F.coalesce("n_hit", F.lit(0))
    return counted.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )


def _aligned(docs: DataFrame, items: DataFrame, windows: list[int], folder: str) -> DataFrame:
    """``(doc_id, hits)``: every alignment of an item with the document where they share a fingerprint."""
    known = [
        _exploded_fingerprints(
            items.where(F.least(F.size("item_words"), F.lit(WINDOW_WORDS)) == n).withColumn("words", F.col("item_words")), [n], "item", "item_words")
        for n in windows
    ]
    known = stored(reduce(DataFrame.union, known).withColumnRenamed("at", "item_at"), f"{folder}/fingerprints")
    ours = _exploded_fingerprints(docs.select("doc_id", words(F.col("text")).alias("words")), windows, "doc_id")
    hit = F.struct("item", "item_words", (F.col("at") - F.col("item_at")).alias("shift"))
    return ours.join(known, "hash").groupBy("doc_id").agg(F.collect_set(hit).alias("hits"))


def _extended(aligned: DataFrame) -> DataFrame:
    """From alignments to hit words: only documents with one do any work here."""
    checked = F.transform("hits", lambda h: F.struct(
        h["item"].alias("item"), F.least(F.size(h["item_words"]), F.lit(WINDOW_WORDS)).alias("length"),
        _occurrences(h["item_words"], h["shift"]).alias("starts")))
    real = aligned.withColumn("real", F.filter(checked, lambda h: F.size(h["starts"]) > 0))
    covered = F.flatten(F.transform("real", lambda h: F.flatten(
        F.transform(h["starts"], lambda s: F.sequence(s, s + h["length"] - 1)))))
    items = F.array_sort(F.array_distinct(F.transform("real", lambda h: h["item"])))
    return real.withColumns({
        "n_hit": F.coalesce(F.size(F.array_distinct(covered)), F.lit(0)),
        "items": F.coalesce(items, F.array().cast("array<string>")),
    })

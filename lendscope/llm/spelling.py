"""Words that differ by a single letter, and the common spelling that a rare one probably means.

Words within one edit of each other share their first or their last letters, so the vocabulary is
dealt out by both. Each part is indexed as bit sets: for every position and letter, the words that
have this letter there. Reading a word letter by letter, a few operations on these sets track all
words of the part at once: those equal so far, those with one letter replaced and those with one
letter more, for which the positions are shifted by one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.tables import map_batches, run_folder, share_package, stored

WORDS_TOGETHER = 4096  # per index, about; a larger group is split and its parts are compared in turn
QUERIES_TOGETHER = 512
COUNTED_AT_ONCE = 500_000
MIN_LETTERS = 6
#: How many times as often a spelling must occur to count as the form that another one means.
TIMES_AS_OFTEN = 5


def word_counts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word`` and ``n``: runs of Latin letters (A-Z in lower case) of six letters or more."""
    run = re.compile(f"[a-zÀ-ÿ]{{{MIN_LETTERS},}}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                counts.update(run.findall((text.as_py() or b"").lower().decode()))  # of bytes, lower() changes A-Z only
                if len(counts) > COUNTED_AT_ONCE:
                    yield counted()
                    counts.clear()
        yield counted()

    return map_batches(docs.select(F.col(text_col).alias("text")), count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class PositionIndex:
    """For each position and letter, the set of words with that letter there, one bit a word."""

    def __init__(self, words: np.ndarray) -> None:
        """``words``: letters as code points, one row a word, 0 after its end."""
        self.letters = np.unique(words)
        self.size = len(words)
        width = -(-self.size // 64)
        has = np.zeros((words.shape[1], len(self.letters) + 1, width * 64), bool)
        has[np.arange(words.shape[1])[None, :], self._codes(words), np.arange(self.size)[:, None]] = True
        self.sets = np.packbits(has, axis=2, bitorder="little").view("<u8")

    def _codes(self, letters: np.ndarray) -> np.ndarray:
        """The place of each letter's sets; letters that no indexed word has share the last one, which stays empty."""
        codes = np.searchsorted(self.letters, letters)
        return np.where(self.letters.take(codes, mode="clip") == letters, codes, len(self.letters))

    def near(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, word) where one letter of the query, all of one length, is replaced or one is added."""
        length = queries.shape[1]
        codes = self._codes(queries)
        equal = np.full((len(queries), self.sets.shape[2]), ~np.uint64(0))
        replaced, longer = np.zeros_like(equal), np.zeros_like(equal)
        for k in range(length):
            here, behind = self.sets[k, codes[:, k]], self.sets[k + 1, codes[:, k]]
            longer = (longer | equal) & behind
            replaced = (replaced & here) | (equal & ~here)
            equal &= here
        ended = self.sets[length, self._codes(np.array(0))]  # words as long as the queries
        found = (replaced & ended) | ((longer | equal) & ~ended)
        rows, columns = np.nonzero(found)
        bits = np.unpackbits(found[rows, columns].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        at, bit = np.nonzero(bits)
        words = columns[at] * 64 + bit
        inside = words < self.size
        return rows[at][inside], words[inside]


def _code_points(words: list[str], width: int) -> np.ndarray:
    """One row a word, 0 after its end."""
    return np.array(words, f"<U{width}").view("<u4").reshape(len(words), width)


def _near_in_cell(table: pa.Table) -> pa.Table:
    """Both directions of every near pair between the cell's queries and its indexed words."""
    length = table["length"][0].as_py()
    words = table["word"].to_pylist()
    asks, known = (np.flatnonzero(table[c].to_numpy()) for c in ("asks", "known"))
    pairs = [np.empty((0, 2), np.int64)]
    if len(asks) and len(known):
        index = PositionIndex(_code_points([words[k] for k in known], length + 2))
        queries = _code_points([words[k] for k in asks], length)
        for start in range(0, len(asks), QUERIES_TOGETHER):
            rows, found = index.near(queries[start : start + QUERIES_TOGETHER])
            pairs.append(np.column_stack([asks[start + rows], known[found]]))
    pairs = np.concatenate(pairs)
    left, right = np.concatenate([pairs, pairs[:, ::-1]]).T
    return pa.table({"word": table["word"].take(pa.array(left)), "near": table["word"].take(pa.array(right)),
                     "near_n": table["n"].take(pa.array(right))})


def near_words(words: DataFrame) -> DataFrame:
    """``word``, ``near``, ``near_n``: every pair of the distinct ``word`` (with count ``n``) that one edit separates.

    For words of m and m + 1 letters, m - 1 letters at least stay the same around the edit, so half
    of them stand at the start or at the end. A word of m letters meets those of m and of m + 1.
    """
    length = F.char_length("word")
    entries = words.where(length > 1).select("word", "n", F.explode(F.array(length, length - 1)).alias("length"), (length).alias("own"))
    half = F.ceil((F.col("length") - 1) / 2).cast("int")
    entries = entries.where("length > 1").select(
        "word", "n", "length", (F.col("own") == F.col("length")).alias("asks"),
        F.explode(F.array(F.concat(F.lit("<"), F.substring("word", F.lit(1), half)),
                          F.concat(F.lit(">"), F.right("word", half)))).alias("part"))
    sizes = entries.groupBy("length", "part").agg(F.count(F.lit(1)).alias("size"))
    cells = sizes.groupBy("length").agg(F.ceil(F.sum("size") / WORDS_TOGETHER).alias("cells"))
    # Small parts share a cell. A large one has cells of its own: one for each two of its pieces.
    pieces = F.ceil(F.col("size") / WORDS_TOGETHER)
    entries = entries.join(sizes.join(cells, "length"), ["length", "part"]).withColumn("pieces", pieces)
    whole = entries.where("pieces = 1").select(
        "word", "n", "length", "asks", F.lit(True).alias("known"), F.pmod(F.xxhash64("part"), "cells").cast("string").alias("cell"))
    split = entries.where("pieces > 1").withColumn("piece", F.pmod(F.xxhash64("word"), "pieces"))
    others = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("other")
    split = split.select("*", others).select("word", "n", "length", "asks", F.explode(F.array(
        F.struct(F.col("asks").alias("role"), F.lit(False).alias("known"), F.concat_ws("/", "part", "piece", "other").alias("cell")),
        F.struct(F.lit(False).alias("role"), F.lit(True).alias("known"), F.concat_ws("/", "part", "other", "piece").alias("cell")))).alias("to"))
    split = split.where("to.role or to.known").select("word", "n", "length", F.col("to.role").alias("asks"), "to.known", "to.cell")
    share_package(words.sparkSession)
    pairs = whole.unionByName(split).groupBy("length", "cell").applyInArrow(_near_in_cell, "word string, near string, near_n long")
    return pairs.dropDuplicates(["word", "near"])


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """``word``, ``root``: the last form that is reached from each word that has one.

    Every pass doubles the steps taken. A form is several times as common as the word, so few are needed.
    """
    roots, done = forms.select("word", F.col("form").alias("root")), 0
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"), f"{folder}/roots-{done}")
        if roots.where("next is not null").isEmpty():
            return roots.drop("next")
        roots, done = roots.drop("next"), done + 1


def spelling_variants(docs: DataFrame, min_count: int = 5, text_col: str = "text") -> DataFrame:
    """Each word of six letters or more that occurs ``min_count`` times, and the word it probably means.

    Two words are near if one letter inserted, deleted or replaced turns one into the other.
    ``form`` is the most common near word (the first in code-point order of equals) if it occurs at
    least five times as often, else null; ``root`` follows forms to the last. Returns ``word``, ``n``,
    ``n_near`` (its near words), ``form``, ``form_n`` and ``root``. Null texts have no words.
    """
    folder = run_folder(docs.sparkSession, "spelling")
    words = stored(word_counts(docs, text_col).where(F.col("n") >= min_count), f"{folder}/words")
    best = near_words(words).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.max("near_n").alias("near_n"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    often = F.col("near_n") >= TIMES_AS_OFTEN * F.col("n")
    found = words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(often, F.col("best.near")).alias("form"), F.when(often, F.col("near_n")).alias("form_n"))
    found = stored(found, f"{folder}/forms")
    roots = _roots(found.where("form is not null"), folder)
    return found.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))

"""Passages that occur more than once: documents are joined on winnowed seeds, and matches extended word by word.

A seed is the smallest hash among neighbouring word 6-grams. Every window of 20 words contains
one, chosen by the window's words alone, so equal windows always share their seed. The windows
around a seed that occurs more than once tell which earlier passage it may repeat, and at what
distance. From there the words of both texts are compared, as far as they agree in both directions;
repeats as long as a window are cut. Hashes only propose: no word goes unless its text occurs
earlier. Exact copies of a document never need that: their first copy decides.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.llm.shingles import WordHashes, ngram_hashes, sliding_minimum
from lendscope.llm.tables import binaries, id_and_text, map_batches, possibly_among, run_folder, stored

SEED_WORDS = 6
BLOCK_WORDS = 32  # earlier texts are handed over in blocks of so many words
WORD_WITH_SPACE = re.compile(rb"[ \t-\r]*[^ \t-\r]+")


def window_seeds(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """All seeds of a text (a repeated one as often as it occurs), and the seed of each window."""
    grams = ngram_hashes(words, SEED_WORDS)
    near = window - SEED_WORDS + 1
    if len(grams) < near:
        return grams[:0], grams[:0]
    of_window = sliding_minimum(grams, near)
    edge = np.zeros(near - 1, np.uint64)
    highest = ~sliding_minimum(~np.concatenate([edge, of_window, edge]), near)
    return grams[highest == grams], of_window


def _seeds(docs: DataFrame, window: int) -> DataFrame:
    """``(seed, doc_id, times)`` for every distinct seed of every document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            seeds, counts, sizes = [], [], []
            for text in binaries(batch.column(1)):
                found, _ = window_seeds(hashes.of(text.split()), window)
                found, times = np.unique(found, return_counts=True)
                seeds.append(found)
                counts.append(times)
                sizes.append(len(found))
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(sizes)), sizes)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(seeds).view(np.int64)), ids, pa.array(np.concatenate(counts).astype(np.int32))],
                ["seed", "doc_id", "times"],
            )

    return map_batches(docs, find, "seed long, doc_id long, times int")


def _packed(docs: DataFrame) -> DataFrame:
    """Texts compressed for a shuffle."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            texts = [packer.compress(t) for t in binaries(batch.column(1))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["doc_id", "packed"])

    return map_batches(docs, pack, "doc_id long, packed binary")


def _unpacked(column: pa.Array) -> Iterator[bytes]:
    opener = zstandard.ZstdDecompressor()
    return map(opener.decompress, binaries(column))


def _packed_with(docs: DataFrame, facts: DataFrame, how: str = "inner") -> DataFrame:
    """Documents, packed, with what is known about each. Both sides are shuffled even if one is small: packing and
    what comes next would else be one stage, in which every task holds two Python workers."""
    return _packed(docs).join(facts.hint("merge"), "doc_id", how)


def _windows_at(docs: DataFrame, window: int) -> DataFrame:
    """``(hash, doc_id, start)`` of every window whose seed is among the document's ``seeds``."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            ids, seeds = batch.column("doc_id").to_pylist(), batch.column("seeds")
            for k, text in enumerate(_unpacked(batch.column("packed"))):
                words = hashes.of(text.split())
                _, of_window = window_seeds(words, window)
                known = seeds[k].values.to_numpy(zero_copy_only=False).view(np.uint64)
                starts = np.flatnonzero(np.isin(of_window, known))
                found = ngram_hashes(words, window)[starts].view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found), pa.array(np.full(len(starts), ids[k], np.int64)), pa.array(starts.astype(np.int32))],
                    ["hash", "doc_id", "start"],
                )

    return map_batches(docs, extend, "hash long, doc_id long, start int")


def _blocks(docs: DataFrame) -> DataFrame:
    """``(source, block, theirs)``: the words of each wanted block of a text, joined by one space."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wanted = batch.column("blocks")
            for k, text in enumerate(_unpacked(batch.column("packed"))):
                words, blocks = text.split(), wanted[k].as_py()
                theirs = [b" ".join(words[b * BLOCK_WORDS : (b + 1) * BLOCK_WORDS]) for b in blocks]
                source = pa.array(np.full(len(blocks), batch.column("doc_id")[k].as_py(), np.int64))
                yield pa.RecordBatch.from_arrays(
                    [source, pa.array(blocks, pa.int32()), pa.array(theirs, pa.binary())], ["source", "block", "theirs"])

    return map_batches(docs, pick, "source long, block int, theirs binary")


def repeated_stretches(words: list[bytes], earlier: Iterable[dict], window: int) -> Iterator[tuple[int, int]]:
    """Start and end of every longest stretch of ``window`` or more words that equals an earlier text.

    ``earlier`` has blocks of earlier texts: ``source``, ``block``, ``theirs`` and ``shift``, by how many
    words the text at hand is ahead of the source where the two match.
    """
    equal = defaultdict(list)
    for block in earlier:
        theirs, first = block["theirs"].split(b" "), block["block"] * BLOCK_WORDS + block["shift"]
        theirs, first = theirs[max(-first, 0) :], max(first, 0)
        ours = words[first : first + len(theirs)]
        same = range(first, first + len(ours)) if ours == theirs else [k for k, (a, b) in enumerate(zip(ours, theirs), first) if a == b]
        equal[block["source"], block["shift"]].extend(same)
    for places in equal.values():
        at = np.sort(np.array(places, np.int64))
        breaks = np.flatnonzero(np.diff(at) != 1) + 1
        for start, end in zip([0, *breaks], [*breaks, len(at)]):
            if end - start >= window:
                yield int(at[start]), int(at[end - 1]) + 1


def _without(docs: DataFrame, window: int, keep_spacing: bool) -> DataFrame:
    """Each text without the words that repeat an earlier text (all words, if ``copy``)."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            totals, removed, texts = [], [], []
            earlier, copies = batch.column("earlier"), batch.column("copy").to_pylist()
            for k, text in enumerate(_unpacked(batch.column("packed"))):
                words = text.split()
                kept = words
                if copies[k] and len(words) >= window:
                    kept = []
                elif earlier[k].is_valid:
                    edges = np.zeros(len(words) + 1, np.int32)
                    for start, end in repeated_stretches(words, earlier[k].as_py(), window):
                        edges[start] += 1
                        edges[end] -= 1
                    parts = WORD_WITH_SPACE.findall(text) if keep_spacing else words
                    kept = list(compress(parts, (np.cumsum(edges[:-1]) == 0).tolist())) if edges.any() else words
                totals.append(len(words))
                removed.append(len(words) - len(kept))
                texts.append(text if keep_spacing and kept is words else (b"" if keep_spacing else b" ").join(kept))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(totals, pa.int64()), pa.array(removed, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "text"],
            )

    return map_batches(docs, cut, "doc_id long, n_words long, n_removed long, text string")


def _text_key() -> list[Column]:
    return [F.xxhash64("text").alias("key"), F.xxhash64(F.lit(1), "text").alias("key_2")]


def without_repeated_passages(
    docs: DataFrame, window: int = 20, keep_spacing: bool = False, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Remove every word covered by a run of ``window`` words that also starts earlier.

    Earlier means in a document with a smaller id, or further up in the same document; runs are
    judged on the texts as given. Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``: the
    kept words joined by one space, or with their own white space if ``keep_spacing``. Words are
    case-sensitive runs of anything but ASCII white space. A null text has no words. Rows without
    an id keep all their words; rows that share an id must be removed beforehand.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "repeated-passages")
    docs = id_and_text(docs, id_col, text_col)
    named = docs.where("doc_id is not null")

    keyed = named.select("doc_id", *_text_key())
    first = keyed.groupBy("key", "key_2").agg(F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    first = stored(first.where("copies > 1"), f"{folder}/first-copies")
    copies = keyed.join(first, ["key", "key_2"]).where("doc_id > first").select("doc_id", F.lit(True).alias("copy"))
    copies = stored(copies, f"{folder}/copies")

    seeds = stored(_seeds(named, window), f"{folder}/seeds-of-documents")
    repeated = stored(
        seeds.groupBy("seed").agg(F.sum("times").alias("times")).where("times > 1").select("seed"), f"{folder}/seeds"
    )
    marked = seeds.select("seed", "doc_id").join(repeated, "seed").join(copies, "doc_id", "left_anti")
    marked = marked.groupBy("doc_id").agg(F.collect_list("seed").alias("seeds"))
    windows = stored(_windows_at(_packed_with(named, marked), window), f"{folder}/windows")
    earliest = stored(
        windows.groupBy("hash").agg(F.min(F.struct("doc_id", "start")).alias("earliest"), F.count("*").alias("times"))
        .where("times > 1").select("hash", "earliest"),
        f"{folder}/earliest",
    )
    source_start = F.col("earliest.start")
    last_word = source_start + F.lit(window - 1)
    matches = (
        windows.join(earliest, "hash").where(F.struct("doc_id", "start") > F.col("earliest"))
        .select("doc_id", F.col("earliest.doc_id").alias("source"), (F.col("start") - source_start).alias("shift"),
                F.explode(F.sequence(*(F.floor(w / BLOCK_WORDS).cast("int") for w in (source_start, last_word)))).alias("block"))
        .distinct()
    )
    matches = stored(matches, f"{folder}/matches")
    wanted = matches.groupBy(F.col("source").alias("doc_id")).agg(F.collect_set("block").alias("blocks"))
    blocks = stored(_blocks(_packed_with(possibly_among(named, wanted), wanted)), f"{folder}/blocks")
    earlier = matches.join(blocks, ["source", "block"]).groupBy("doc_id").agg(
        F.collect_list(F.struct("source", "shift", "block", "theirs")).alias("earlier"))
    return _without(_packed_with(docs, earlier.join(copies, "doc_id", "full"), "left"), window, keep_spacing)

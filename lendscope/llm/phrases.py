"""Phrases whose words stand together more often than chance explains.

Texts are stored once as chunks of word numbers, which every step reads in place: they are never
shuffled. Runs of words first grow by a word at a time: a run can only be frequent if both runs inside
it that are a word shorter are, so only such runs are counted, by short hashes in quotient filters.
What is frequent by its hash is marked in a bitmap of fixed size, the only thing copied to all tasks.
A hash may mark a rare run too, but never misses a frequent one; so in the end the marked runs, and no
others, are counted once more by their words, which makes the counts exact. Of single words only those
in frequent runs are needed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.quotient_filter import QuotientFilter, permuted, summed
from lendscope.llm.tables import map_batches, possibly_among, run_folder, stored

MAX_WORDS = 5
CHUNK_WORDS = 1 << 20
SPAN_WORDS = 1 << 22  # word occurrences per span of hashes, which one task merges
MARK_BITS = 27  # of a hash, which name its bit among the marks: 16 MB in all
HASH_BITS = np.uint64((1 << 64) - (1 << 32))  # the upper half is enough to tell most runs apart
#: Capitals to small letters, and everything that ends a piece of text to a full stop.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")

CHUNKS = "tokens binary, langs array<string>, words array<string>, counts array<int>, totals map<string,bigint>"
FILTERS = "span int, slots binary, remainders binary, counts binary, large binary"


def _chunks_of_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts as arrays of places in the chunk's own word list, from 1; place 0 ends a piece."""

    def start() -> tuple[list, defaultdict]:
        place = count(1).__next__
        return [], defaultdict(lambda: defaultdict(place, {b".": 0}))

    def finished(texts: list, lists: dict) -> pa.RecordBatch:
        tokens = np.concatenate(texts)
        counts = np.bincount(tokens)
        counts[0] = 0
        totals = [(lang, counts[list(words.values())].sum()) for lang, words in lists.items()]
        entries = sorted((place, lang, word) for lang, words in lists.items() for word, place in words.items() if place)
        _, langs, words = zip(*entries) if entries else ((), (), ())
        columns = [pa.array([tokens.astype("<i4").tobytes()], pa.binary()), pa.array([langs], pa.list_(pa.string())),
                   pa.array([words], pa.list_(pa.string())), pa.array([counts[1:]], pa.list_(pa.int32())), pa.array([totals], pa.map_(pa.string(), pa.int64()))]
        return pa.RecordBatch.from_arrays(columns, ["tokens", "langs", "words", "counts", "totals"])

    texts, lists = start()
    size = 0
    for batch in batches:
        for lang, text in zip(batch.column(0), batch.column(1).cast(pa.binary())):
            words = text.as_py().translate(PLAIN).replace(b".", b" . ").split()
            texts.append(np.fromiter(map(lists[lang.as_py()].__getitem__, words), np.int32, len(words)))
            texts.append(np.zeros(1, np.int32))
            size += len(words)
            if size >= CHUNK_WORDS:
                yield finished(texts, lists)
                (texts, lists), size = start(), 0
    if texts:
        yield finished(texts, lists)


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    place = (hashes >> np.uint64(64 - MARK_BITS)).astype(np.int64)
    return (marks[place >> 3] >> (place & 7).astype(np.uint8) & 1).astype(bool)


def _runs(tokens: np.ndarray, words: np.ndarray, marks: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1, 2, ... words: the hash of the run at each place, and whether it can be frequent.

    It can if it lies within a piece and both runs inside it that are a word shorter are marked.
    """
    words = np.concatenate([np.zeros(1, np.uint64), permuted(words.astype(np.uint64))])[tokens]
    hashes, possible = words, tokens > 0
    for size in range(1, MAX_WORDS + 1):
        yield hashes, possible
        possible = possible & _marked(marks, hashes)
        possible = possible[:-1] & possible[1:]
        hashes = permuted(hashes[:-1] * np.uint64(3) + words[size:])


def _mark_frequent(chunks: DataFrame, marks: np.ndarray, size: int, span_bits: int, min_count: int) -> None:
    """Add to ``marks`` the runs of ``size`` words whose hash occurs ``min_count`` times."""
    shared = chunks.sparkSession.sparkContext.broadcast(marks)

    def count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans = np.arange(1 << span_bits, dtype=np.uint64) << np.uint64(64 - span_bits)
        for batch in batches:
            for tokens, words in zip(batch["tokens"], batch["hashes"]):
                runs = _runs(np.frombuffer(tokens.as_buffer(), "<i4"), words.values.to_numpy(), shared.value)
                hashes, possible = [next(runs) for _ in range(size)][-1]
                hashes, counts = np.unique(hashes[possible] & HASH_BITS, return_counts=True)
                edges = [*np.searchsorted(hashes, spans).tolist(), len(hashes)]
                rows = [{"span": span, **vars(QuotientFilter.of(hashes[a:b], counts[a:b], span_bits))}
                        for span, (a, b) in enumerate(zip(edges, edges[1:])) if a < b]
                if rows:
                    yield pa.RecordBatch.from_pylist(rows, pa.schema(
                        [("span", pa.int32()), *((n, pa.binary()) for n in ("slots", "remainders", "counts", "large"))]))

    def merge(table: pa.Table) -> pa.Table:
        span = table["span"][0].as_py()
        filters = zip(*(table[n].to_pylist() for n in ("slots", "remainders", "counts", "large")))
        hashes, counts = zip(*(QuotientFilter(*row).items(span, span_bits) for row in filters))
        hashes, counts = summed(np.concatenate(hashes), np.concatenate(counts))
        own = np.zeros(1 << (MARK_BITS - span_bits), np.uint8)
        own[(hashes[counts >= min_count] >> np.uint64(64 - MARK_BITS)).astype(np.int64) & (len(own) - 1)] = 1
        return pa.table({"span": pa.array([span], pa.int32()), "marks": [np.packbits(own, bitorder="little").tobytes()]})

    filters = map_batches(chunks.select("tokens", "hashes"), count_runs, FILTERS)
    parts = marks.reshape(1 << span_bits, -1)
    for span, own in filters.groupBy("span").applyInArrow(merge, "span int, marks binary").collect():
        parts[span] |= np.frombuffer(own, np.uint8)
    shared.destroy()


def _marked_runs(chunks: DataFrame, marks: np.ndarray) -> DataFrame:
    """Each chunk's marked runs of two words and more as text, with their counts there."""
    shared = chunks.sparkSession.sparkContext.broadcast(marks)

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for tokens, words, langs, hashes in zip(*(batch[n] for n in ("tokens", "words", "langs", "hashes"))):
                tokens = np.frombuffer(tokens.as_buffer(), "<i4")
                numbers = np.zeros(len(tokens), np.int64)  # of the run at each place, a word shorter; equal for equal words
                for k, (found, possible) in enumerate(_runs(tokens, hashes.values.to_numpy(), shared.value)):
                    at = np.flatnonzero(possible & _marked(shared.value, found))
                    _, first, same, counts = np.unique(
                        numbers[at] << 32 | tokens[at + k], return_index=True, return_inverse=True, return_counts=True)
                    numbers[at] = same
                    if not k:
                        continue
                    first = at[first]
                    spelled = [words.values.take(pa.array(tokens[first + i] - 1)) for i in range(k + 1)]
                    yield pa.RecordBatch.from_arrays(
                        [langs.values.take(pa.array(tokens[first] - 1)), pc.binary_join_element_wise(*spelled, " "),
                         pa.array(np.full(len(first), k + 1, np.int32)), pa.array(counts)], ["lang", "phrase", "size", "a"])

    return map_batches(chunks.select("tokens", "words", "langs", "hashes"), spell, "lang string, phrase string, size int, a long")


def _score(a: Column, total: Column, left: Column, right: Column) -> Column:
    """Products are exact up to 36 digits."""
    def product(x: Column, y: Column) -> Column:
        return x.cast("decimal(18,0)") * y.cast("decimal(18,0)")

    return F.call_function("div", product(a * 1000, total), product(left, right))


def find_phrases(docs: DataFrame, min_count: int = 100, top: int = 2000, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The ``top`` phrases of 2 to 5 words in each language, by how much more often than chance they occur.

    Words are runs of anything but spaces and tabs, with A-Z in lower case; phrases never cross
    ``. , ; : ! ?`` or a line end. A phrase must occur ``min_count`` times (at least 100). It is cut
    in two where that explains it best: ``score`` is 1000 times its count ``a``, times the language's
    words ``n``, over the counts ``l`` and ``r`` of the parts, rounded down. A phrase that only
    occurs inside one longer phrase is left out. Null texts are empty, a null language is ``und``.
    Returns lang, rank, phrase, a, l, r, n, score; no rows if nothing is frequent enough.
    """
    if min_count < 100:
        raise ValueError("min_count must be 100 or more")
    folder = run_folder(docs.sparkSession, "phrases")
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    chunks = map_batches(texts, _chunks_of_words, CHUNKS).withColumn("hashes", F.zip_with("langs", "words", lambda lang, word: F.hash(lang, word)))
    chunks = stored(chunks, f"{folder}/chunks", "zstd")
    totals = stored(chunks.select(F.explode("totals").alias("lang", "n")).groupBy("lang").agg(F.sum("n").alias("n")), f"{folder}/totals")

    occurrences = totals.agg(F.sum("n")).first()[0] or 0
    span_bits = max(1, (occurrences // SPAN_WORDS).bit_length())
    marks = np.zeros(1 << (MARK_BITS - 3), np.uint8)
    for size in range(1, MAX_WORDS + 1):
        _mark_frequent(chunks, marks, size, span_bits, min_count)
    runs = _marked_runs(chunks, marks).groupBy("lang", "phrase", "size").agg(F.sum("a").alias("a")).where(F.col("a") >= min_count)
    phrases = stored(runs, f"{folder}/phrases")

    key = F.struct("lang", "phrase").alias("key")
    needed = phrases.select("lang", F.explode(F.split("phrase", " ")).alias("phrase")).distinct().select(key)
    listed = chunks.select(F.explode(F.arrays_zip("langs", "words", "counts")).alias("e")).select(
        F.struct(F.col("e.langs").alias("lang"), F.col("e.words").alias("phrase")).alias("key"), F.col("e.counts").alias("a"))
    words = possibly_among(listed, needed, "key").groupBy("key.lang", "key.phrase").agg(F.sum("a").alias("a"))
    runs = stored(phrases.select("lang", "phrase", "a").unionByName(words), f"{folder}/runs")

    shorter = F.array(F.expr("substring_index(phrase, ' ', size - 1)"), F.expr("substring_index(phrase, ' ', 1 - size)"))
    inside = phrases.where("size > 2").select("lang", F.explode(shorter).alias("phrase"), "a").distinct()
    kept = phrases.join(inside, ["lang", "phrase", "a"], "left_anti").join(totals, "lang")
    cuts = kept.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)"))).withColumns({
        "left": F.expr("substring_index(phrase, ' ', cut)"), "right": F.expr("substring_index(phrase, ' ', cut - size)")})
    cuts = cuts.join(runs.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
    cuts = cuts.join(runs.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
    scored = F.struct(_score(F.col("a"), F.col("n"), F.col("l"), F.col("r")).alias("score"), "cut", "l", "r")
    best = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(scored).alias("best")).select(
        "lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")

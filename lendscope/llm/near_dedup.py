"""Near-duplicate documents: min-max hashing finds candidates, full shingle sets confirm them.

Every hash function contributes both its smallest and its largest value over a document's
shingles, which halves the hashing for a signature of the same length. Signatures are cut into
bands; documents that agree in a band share a bucket and are candidates.

Copies with equal shingle sets are folded into one representative first. Within a bucket,
documents are compared with the bucket's most central member, not with each other: that
connects a group of near copies in linear work. Documents which that leaves apart are compared
further only if one of their rarest shingles is also among the rarest of the other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.llm.links import components
from lendscope.llm.shingles import WordHashes, ngram_hashes, shingle_set
from lendscope.llm.tables import binaries, id_and_text, map_batches, run_folder, stored

BANDS = 32
ROWS_PER_BAND = 5  # a pair at similarity 0.8 is missed with probability (1 - 0.8^5)^32 = 3e-6
HASHES = BANDS * ROWS_PER_BAND // 2
BLOCK_DOCS = 500  # documents of either side that one task compares
CHUNK = 4096  # shingles hashed at a time: HASHES x CHUNK values stay in the processor's cache


def multipliers() -> np.ndarray:
    return np.random.default_rng(20_240_229).integers(1, 2**63, HASHES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def minmax_bands(shingles: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """One 64-bit bucket per band, from the minimum and maximum under each hash function."""
    low = np.full(len(factors), np.iinfo(np.uint64).max, np.uint64)
    high = np.zeros(len(factors), np.uint64)
    for start in range(0, len(shingles), CHUNK):
        values = factors[:, None] * shingles[None, start : start + CHUNK]
        np.minimum(low, values.min(axis=1), out=low)
        np.maximum(high, values.max(axis=1), out=high)
    rows = np.concatenate([low, high]).reshape(ROWS_PER_BAND, BANDS)
    numbered = np.concatenate([np.arange(BANDS, dtype=np.uint64)[None, :], rows])
    return ngram_hashes_by_column(numbered)


def ngram_hashes_by_column(rows: np.ndarray) -> np.ndarray:
    return ngram_hashes(rows.T.ravel(), len(rows))[:: len(rows)]


def _words_of(column: pa.Array, fold_case: bool) -> Iterator[list[bytes]]:
    for text in binaries(column):
        yield (text.lower() if fold_case else text).split()


def signatures(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per document: ``n_shingles``, ``digest`` of its shingle set and its ``buckets`` (none without words)."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, factors = WordHashes(), multipliers()
        for batch in batches:
            sizes, digests, buckets = [], [], []
            for words in _words_of(batch.column(1), fold_case=True):
                shingles = shingle_set(hashes.of(words), shingle_words)
                sizes.append(len(shingles))
                digests.append(hashlib.blake2b(shingles.tobytes(), digest_size=16).digest())
                buckets.append(minmax_bands(shingles, factors).view(np.int64) if len(shingles) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(buckets, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "digest", "buckets"],
            )

    return map_batches(docs, sign, "doc_id long, n_shingles long, digest binary, buckets array<long>")


def shingle_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``(doc_id, shingles)``: the distinct shingle hashes of each document."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = [shingle_set(hashes.of(w), shingle_words).view(np.int64) for w in _words_of(batch.column(1), True)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sets, pa.list_(pa.int64()))], ["doc_id", "shingles"]
            )

    return map_batches(docs, collect, "doc_id long, shingles array<long>")


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets reach the similarity."""
    first = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("of_a"))
    second = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    return (
        pairs.join(first, "a").join(second, "b")
        .select("a", "b", shared.alias("shared"), (F.size("of_a") + F.size("of_b")).alias("total"))
        .where(100 * F.col("shared") >= percent * (F.col("total") - F.col("shared")))
        .select("a", "b")
    )


def _bucket_members(representatives: DataFrame, folder: str) -> DataFrame:
    """``(bucket, doc_id, members)`` for every bucket that at least two documents share."""
    entries = representatives.select("doc_id", F.explode("buckets").alias("bucket"))
    shared = stored(
        entries.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), f"{folder}/buckets"
    )
    return stored(entries.join(shared, "bucket"), f"{folder}/members")


def _centres(members: DataFrame) -> DataFrame:
    """Each bucket's most central member: the one that meets most other documents over all its buckets."""
    weight = members.groupBy("doc_id").agg(F.sum("members").alias("weight"))
    return (
        members.join(weight, "doc_id").groupBy("bucket")
        .agg(F.max_by("doc_id", F.struct("weight", "doc_id")).alias("centre"))
    )


def _links_left_out(members: DataFrame, labels: DataFrame, sets: DataFrame, percent: int, folder: str) -> DataFrame:
    """Links between different components, found by the rarest shingles of each document.

    Two sets of the similarity share a shingle among the rarest of both: of n shingles, all but
    the ``percent`` commonest, and one more. So documents from one template, which have only common
    shingles in common, never meet. The first shingle that two sets share also bounds what they can
    share at all, by what either has from there on: ``reach`` is the size of the largest set that a
    document can be linked with from a shingle. Those that meet ask whole components, smaller ones the larger.
    """
    placed = members.select("bucket", "doc_id").join(labels.withColumnRenamed("id", "doc_id"), "doc_id", "left")
    placed = placed.withColumn("component", F.coalesce("component", "doc_id"))
    several = placed.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    apart = placed.join(several.where("low != high").select("bucket"), "bucket", "left_semi")
    apart = stored(apart.select("doc_id", "component").distinct(), f"{folder}/apart")

    open_sets = sets.join(apart.select("doc_id"), "doc_id", "left_semi")
    held = stored(open_sets.select("doc_id", F.explode("shingles").alias("shingle")), f"{folder}/held")
    common = held.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    common = held.join(common, "shingle").groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("holders", "shingle"))).alias("common"))
    sizes = open_sets.select("doc_id", F.size("shingles").alias("n"))
    most_apart = F.floor(F.col("n") * (100 - percent) / 100)
    rare = (most_apart + 1 - (F.col("n") - F.size("common"))).cast("int")  # shingles of one document alone come first
    rarest = common.join(sizes, "doc_id").withColumn("rare", rare).where("rare > 0").join(apart, "doc_id")
    rarest = rarest.select("doc_id", "component", "n", F.size("common").alias("left"),
                           F.posexplode(F.slice("common.shingle", F.lit(1), F.col("rare"))).alias("place", "shingle"))
    reach = F.floor((F.col("left") - F.col("place")) * (100 + percent) / percent) - F.col("n")
    rarest = stored(rarest.select("doc_id", "component", "n", "shingle", reach.alias("reach")), f"{folder}/rarest")

    asking = stored(rarest.select("doc_id", "component").distinct(), f"{folder}/asking")
    weights = asking.groupBy("component").agg(F.count("*").alias("weight"))
    rarest = rarest.join(weights, "component")
    others = rarest.groupBy("shingle", "component").agg(
        F.first("weight").alias("their_weight"), F.min("n").alias("least"), F.max("reach").alias("their_reach")).withColumnRenamed("component", "other")
    smaller = F.struct("weight", "component") < F.struct("their_weight", "other")
    alike = (F.col("reach") >= F.col("least")) & (F.col("their_reach") >= F.col("n"))
    asked = rarest.join(others, "shingle").where(smaller & alike).select("doc_id", F.col("other").alias("component")).distinct()
    return _links_to_component(stored(asked, f"{folder}/asked"), asking, sets, percent)


def _links_to_component(outside: DataFrame, inside: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents and a component they are not part of yet.

    Both sides are cut into blocks of about ``BLOCK_DOCS`` documents; a task compares two blocks
    and returns nothing but the links it confirms.
    """

    def blocks(rows: DataFrame) -> DataFrame:
        return rows.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_DOCS).alias("blocks"))

    def cut(rows: DataFrame, others: DataFrame, own: str, other: str) -> DataFrame:
        own_blocks, other_blocks = blocks(rows), blocks(others).withColumnRenamed("blocks", "others")
        return (
            rows.join(own_blocks, "component").join(other_blocks, "component").join(sets, "doc_id")
            .withColumn(own, F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
            .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)))
            .select(*(F.col(c).alias(c) for c in ("component", "left", "right", "doc_id", "shingles")))
        )

    key = ["component", "left", "right"]
    return (
        cut(outside, inside, "left", "right").groupBy(*key)
        .cogroup(cut(inside, outside, "right", "left").groupBy(*key))
        .applyInArrow(_compare_blocks(percent), "a long, b long")
    )


def _compare_blocks(percent: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        first, second = [], []
        if len(left) and len(right):
            theirs = right["shingles"].combine_chunks()
            sizes = theirs.value_lengths().to_numpy()
            owner, values = np.repeat(np.arange(len(right)), sizes), theirs.flatten().to_numpy()
            for doc, ours in zip(left["doc_id"].to_pylist(), left["shingles"]):
                ours = ours.values.to_numpy()
                shared = np.bincount(owner[np.isin(values, ours)], minlength=len(right))
                linked = np.flatnonzero(100 * shared >= percent * (len(ours) + sizes - shared))
                first += [doc] * len(linked)
                second += right["doc_id"].take(pa.array(linked)).to_pylist()
        return pa.table({"a": pa.array(first, pa.int64()), "b": pa.array(second, pa.int64())})

    return compare


def near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group documents whose sets of word shingles have a Jaccard similarity of ``percent`` or more.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id
    reachable over such links, itself included) and ``kept`` (whether it is that smallest one).
    A-Z count as a-z. A document with fewer words than a shingle is one shingle; one without
    words, or with a null text, is linked with nothing. Rows without an id are linked with
    nothing and have null in place of a component; rows that share an id are one document.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "near-duplicates")
    docs = id_and_text(docs, id_col, text_col)
    signed = stored(signatures(docs, shingle_words), f"{folder}/signatures")
    linkable = signed.where("n_shingles > 0 and doc_id is not null")
    copies = stored(linkable.groupBy("digest").agg(F.min("doc_id").alias("first")), f"{folder}/copies")
    representatives = (
        linkable.join(copies, (linkable.doc_id == copies["first"]) & (linkable.digest == copies.digest), "left_semi")
        .select("doc_id", "buckets").dropDuplicates(["doc_id"])
    )
    members = _bucket_members(representatives, folder)
    centres = stored(_centres(members), f"{folder}/centres")
    sets = stored(
        shingle_sets(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), shingle_words)
        .dropDuplicates(["doc_id"]),
        f"{folder}/sets",
    )

    to_centre = members.join(centres, "bucket").where("doc_id != centre")
    to_centre = to_centre.select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct()
    links = stored(confirmed(to_centre, sets, percent), f"{folder}/links")
    labels = components(links, f"{folder}/near-centres")
    more = stored(_links_left_out(members, labels, sets, percent, folder), f"{folder}/more-links")
    if not more.isEmpty():
        labels = components(links.union(more), f"{folder}/all")

    labels = labels.withColumnRenamed("id", "first")
    groups = copies.join(labels, "first", "left").select(
        "digest", F.coalesce("component", "first").alias("component_id")
    )
    groups = stored(groups, f"{folder}/groups")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return signed.select("doc_id", "n_shingles", "digest").join(groups, "digest", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )

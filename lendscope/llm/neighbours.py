"""Approximate nearest neighbours by cosine, with cross-polytope hashing and exact reranking.

A table of buckets rotates the unit vectors pseudo-randomly (sign flips and fast Hadamard transforms)
and takes the signed axis each is nearest to. Further rotations split these buckets, more of them the
more vectors there are, so that a bucket holds about two. A query looks into the buckets nearest to it.
Their share falls as the table grows, and so does the share of vectors that it is compared with.

Buckets that share their first axes travel together, cut into blocks of limited size. Equal vectors are
searched as one. A query that finds too few neighbours this way is compared with all vectors, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.llm.tables import map_batches, run_folder, share_package, stored

TABLES = 8
ROWS_PER_BUCKET = 2
ROWS_PER_GROUP = 100  # at least, of the buckets that travel together
# A query looks into PROBED / rows ** PROBED_FALL of a table's buckets: 5.6 % at 2,000 rows, 1.7 % at 51,000.
# That finds more than nine in ten neighbours even of vectors in random directions, the hardest case.
PROBED = 0.86
PROBED_FALL = 0.36
BLOCK_NUMBERS = 1_000_000  # vector components in one block
PAIRS_AT_ONCE = 20_000


@dataclass(frozen=True)
class Buckets:
    """How the vectors of one length are hashed: the coordinates used of each rotation, and how many buckets a query sees."""

    widths: tuple[int, ...]
    group_levels: int  # rotations whose axes name the group of buckets that travels together
    probes: int

    @classmethod
    def for_table(cls, rows: int, length: int) -> Buckets:
        size = 1 << max(length - 1, 0).bit_length()
        widths = [size]
        while (room := rows // (ROWS_PER_BUCKET * 2 * prod(2 * w for w in widths))) >= 1:
            widths.append(min(size, 1 << (room.bit_length() - 1)))
        levels = 1
        while levels < len(widths) - 1 and rows >= ROWS_PER_GROUP * prod(2 * w for w in widths[: levels + 1]):
            levels += 1
        buckets = prod(2 * w for w in widths)
        return cls(tuple(widths), levels, max(1, min(buckets, round(buckets * PROBED / max(rows, 1) ** PROBED_FALL))))

    def closeness(self, units: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """For each rotation, how near every vector is to every signed axis."""
        size = self.widths[0]
        for level, width in enumerate(self.widths):
            rotated = np.zeros((len(units), size))
            rotated[:, : units.shape[1]] = units
            for signs in np.random.default_rng([table, level, size]).choice([-1.0, 1.0], (3, size)):
                rotated = hadamard(rotated * signs) / np.sqrt(size)
            yield np.concatenate([rotated[:, :width], -rotated[:, :width]], axis=1)

    def own(self, units: np.ndarray, table: int) -> np.ndarray:
        """The bucket of each vector."""
        bucket = np.zeros(len(units), np.int64)
        for near in self.closeness(units, table):
            bucket = bucket * near.shape[1] + near.argmax(axis=1)
        return bucket

    def nearest(self, units: np.ndarray, table: int) -> np.ndarray:
        """A row of buckets for each vector: those that its neighbours are likeliest to be in."""
        bucket, cost = np.zeros((len(units), 1), np.int64), np.zeros((len(units), 1))
        for near in self.closeness(units, table):
            further = (near.max(axis=1, keepdims=True) - near) ** 2
            cost = (cost[:, :, None] + further[:, None, :]).reshape(len(units), -1)
            bucket = (bucket[:, :, None] * near.shape[1] + np.arange(near.shape[1])).reshape(len(units), -1)
            if cost.shape[1] > self.probes:
                least = np.argpartition(cost, self.probes - 1, axis=1)[:, : self.probes]
                cost, bucket = np.take_along_axis(cost, least, 1), np.take_along_axis(bucket, least, 1)
        return bucket

    def split(self, buckets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The group of each bucket and its place within the group."""
        return np.divmod(buckets, prod(2 * w for w in self.widths[self.group_levels :]))

    def queries_at_once(self) -> int:
        return max(1, 4_000_000 // (self.probes * 2 * self.widths[0]))


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; their length is a power of two."""
    count, size, half = *rows.shape, 1
    while half < size:
        pairs = rows.reshape(count, size // (2 * half), 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, size)
        half *= 2
    return rows


def _matrix(column: pa.Array) -> np.ndarray:
    rows = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def _by_length(batches: Iterator[pa.RecordBatch], at_once: int | None = None) -> Iterator[tuple[int, pa.RecordBatch, np.ndarray]]:
    """Rows of one vector length at a time, with their unit vectors."""
    for batch in batches:
        lengths = batch.column("vector").value_lengths().to_numpy()
        for length in np.unique(lengths):
            rows = batch.take(pa.array(np.flatnonzero(lengths == length)))
            for start in range(0, len(rows), at_once or len(rows)):
                some = rows.slice(start, at_once or len(rows))
                units = _matrix(some.column("vector"))
                units = units / np.abs(units).max(axis=1, keepdims=True)
                yield int(length), some, units / np.linalg.norm(units, axis=1, keepdims=True)


def _group_sizes(vectors: DataFrame, layouts: dict[int, Buckets]) -> DataFrame:
    """Rows in each group of buckets, counted within every batch before anything is shuffled."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, _, units in _by_length(batches):
            for table in range(TABLES):
                groups, sizes = np.unique(layouts[length].split(layouts[length].own(units, table))[0], return_counts=True)
                same = [np.full(len(groups), v, np.int32) for v in (length, table)]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in (*same, groups, sizes)], ["length", "table", "group", "n"])

    counted = map_batches(vectors.select("vector"), count, "length int, table int, group long, n long")
    return counted.groupBy("length", "table", "group").agg(F.sum("n").alias("n"))


def _in_buckets(vectors: DataFrame, layouts: dict[int, Buckets]) -> DataFrame:
    """Every vector once per table, with its group of buckets and its ``cell`` in there."""

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, rows, units in _by_length(batches):
            for table in range(TABLES):
                groups, cells = layouts[length].split(layouts[length].own(units, table))
                same = [np.full(len(rows), v, np.int32) for v in (length, table)]
                columns = [*(pa.array(a) for a in (*same, groups, cells)), rows.column("id"), rows.column("vector")]
                yield pa.RecordBatch.from_arrays(columns, ["length", "table", "group", "cell", "id", "vector"])

    return map_batches(
        vectors.select("id", "vector"), assign, "length int, table int, group long, cell long, id long, vector array<double>"
    )


def _looking_into(queries: DataFrame, layouts: dict[int, Buckets]) -> DataFrame:
    """Every query once per group of buckets that it looks into, with the ``cells`` it wants there."""
    at_once = min((layout.queries_at_once() for layout in layouts.values()), default=1)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, rows, units in _by_length(batches, at_once):
            for table in range(TABLES):
                buckets = np.sort(layouts[length].nearest(units, table), axis=1)
                groups, cells = layouts[length].split(buckets.ravel())
                row = np.repeat(np.arange(len(rows)), buckets.shape[1])
                first = np.flatnonzero(np.r_[True, (groups[1:] != groups[:-1]) | (row[1:] != row[:-1])])
                wanted = pa.ListArray.from_arrays(pa.array(np.r_[first, len(cells)].astype(np.int32)), pa.array(cells))
                same = [np.full(len(first), v, np.int32) for v in (length, table)]
                taken = rows.take(pa.array(row[first]))
                columns = [*(pa.array(a) for a in (*same, groups[first])), wanted, taken.column("id"), taken.column("vector")]
                yield pa.RecordBatch.from_arrays(columns, ["length", "table", "group", "cells", "id", "vector"])

    return map_batches(
        queries.select("id", "vector"), probe, "length int, table int, group long, cells array<long>, id long, vector array<double>"
    )


def _best_of_block(count: int):
    """Of each query, the ``count`` nearest vectors in the wanted cells of one block."""

    def best(queries: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if len(queries) and len(block):
            block = block.sort_by("cell")
            cells, ids, near = block["cell"].to_numpy(), queries["id"].to_numpy(), block["id"].to_numpy()
            ours, theirs = _matrix(queries["vector"]), _matrix(block["vector"])
            our_norms, their_norms = np.linalg.norm(ours, axis=1), np.linalg.norm(theirs, axis=1)
            wanted = queries["cells"].combine_chunks()
            asking = np.repeat(np.arange(len(ids)), wanted.value_lengths().to_numpy())
            wanted = wanted.flatten().to_numpy()
            start = np.searchsorted(cells, wanted)
            sizes = np.searchsorted(cells, wanted, "right") - start
            asking, start, sizes = asking[sizes > 0], start[sizes > 0], sizes[sizes > 0]
            before = np.cumsum(sizes) - sizes
            cuts = np.flatnonzero(np.diff(before // PAIRS_AT_ONCE, prepend=-1))
            for a, b in zip(cuts, [*cuts[1:], len(sizes)]):
                query = np.repeat(asking[a:b], sizes[a:b])
                other = np.arange(len(query)) + np.repeat(start[a:b] - before[a:b] + before[a], sizes[a:b])
                score = (theirs[other] * ours[query]).sum(axis=1) / (their_norms[other] * our_norms[query])
                order = np.lexsort([near[other], -score, query])
                query, other, score = query[order], other[order], score[order]
                top = np.arange(len(query)) - np.searchsorted(query, query) < count
                found.append((ids[query[top]], near[other[top]], score[top]))
        columns = [np.concatenate(f) for f in zip(*found)] if found else [np.empty(0)] * 3
        return pa.table({"query": columns[0].astype(np.int64), "near": columns[1].astype(np.int64),
                         "score": columns[2].astype(np.float64)})

    return best


def _compared(looking: DataFrame, held: DataFrame, sizes: DataFrame, folder: str, count: int) -> DataFrame:
    """Score the queries against the cells they want; groups of more than a block's size are cut into several."""
    group = ["length", "table", "group"]
    blocks = F.ceil(F.col("n") * F.col("length") / BLOCK_NUMBERS).cast("long")
    large = stored(sizes.select(*group, blocks.alias("blocks")).where("blocks > 1"), folder)
    blocks = F.coalesce("blocks", F.lit(1))
    held = held.join(large, group, "left").withColumn("block", F.pmod(F.xxhash64("id"), blocks)).drop("blocks")
    looking = looking.join(large, group, "left").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).drop("blocks")
    scored = looking.groupBy(*group, "block").cogroup(held.groupBy(*group, "block"))
    scored = scored.applyInArrow(_best_of_block(count), "query long, near long, score double")
    return _ranked(scored.groupBy("query", "near").agg(F.max("score").alias("score")), "query", "near", count)


def _ranked(rows: DataFrame, key: str, near: str, count: int) -> DataFrame:
    order = Window.partitionBy(key).orderBy(F.desc("score"), near)
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def nearest_neighbours(
    vectors: DataFrame, is_query: str, count: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``count`` nearest other rows, by cosine, of every row that satisfies the SQL condition ``is_query``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller id.
    Vectors that are null, empty, zero or hold a null, NaN or infinite component take no part.
    Vectors are compared with those of their own length. A query with fewer candidates gets them all.
    """
    spark = vectors.sparkSession
    share_package(spark)
    folder = run_folder(spark, "neighbours")
    vector = F.col(vector_col).cast("array<double>")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"), F.expr(is_query).alias("asks"))
    rows = rows.where(usable & F.col("id").isNotNull())

    first = Window.partitionBy("vector").orderBy("id")  # limited before the shuffle: copies never gather
    members = rows.withColumn("k", F.row_number().over(first)).where(F.col("k") <= count + 1)
    distinct = stored(
        members.groupBy("vector").agg(F.min("id").alias("id"), F.array_sort(F.collect_set("id")).alias("ids")),
        f"{folder}/distinct",
    )
    asked = rows.where("asks").select(F.col("id").alias("query_id"), "vector")
    asked = stored(asked.join(distinct.select("vector", "id"), "vector").select("query_id", "id"), f"{folder}/asked")
    queries = distinct.join(asked.select("id").distinct(), "id", "left_semi").select("id", "vector")

    lengths = distinct.groupBy(F.size("vector").alias("length")).agg(F.count("*").alias("n"))  # a row per vector length
    layouts = {r["length"]: Buckets.for_table(r["n"], r["length"]) for r in lengths.collect()}
    best = stored(
        _compared(_looking_into(queries, layouts), _in_buckets(distinct, layouts), _group_sizes(distinct, layouts), f"{folder}/large", count + 1),
        f"{folder}/best",
    )
    enough = best.where(F.col("rank") == count + 1).select(F.col("query").alias("id"))
    left = stored(queries.join(enough, "id", "left_anti"), f"{folder}/left")
    if not left.isEmpty():
        everywhere = [F.size("vector").alias("length"), F.lit(0).alias("table"), F.lit(0).cast("long").alias("group")]
        none = F.lit(0).cast("long")
        sizes = lengths.select("length", F.lit(0).alias("table"), none.alias("group"), "n")
        rest = _compared(left.select(*everywhere, F.array(none).alias("cells"), "id", "vector"),
                         distinct.select(*everywhere, none.alias("cell"), "id", "vector"), sizes, f"{folder}/all", count + 1)
        best = best.join(left.select(F.col("id").alias("query")), "query", "left_anti").unionByName(rest)

    near = best.join(distinct.select(F.col("id").alias("near"), "ids"), "near").select("query", "score", F.explode("ids").alias("vec_id"))
    near = _ranked(near, "query", "vec_id", count + 1).select(F.col("query").alias("id"), "vec_id", "score")
    answers = asked.join(near, "id").where("query_id != vec_id").drop("id")
    return _ranked(answers, "query_id", "vec_id", count).select("query_id", "rank", "vec_id", "score")

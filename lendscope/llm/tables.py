"""Reading the corpus tables and storing intermediate results in the shared folder."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.session import job_folder
from lendscope.sources.tables import read_table


def corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder: documents, pages, embeddings, benchmark or labels."""
    return read_table(spark, tables_dir, name)


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of a job, on storage that every executor reaches."""
    return job_folder(spark, f"llm/{job}", fresh=True)


def stored(df: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once and read it back: later steps neither recompute it nor depend on
    the executors that made it, and joins on it see a plain scan whose hot keys Spark can split."""
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the two columns an operator needs, under fixed names, so that further columns
    of the input can have any name."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))


def hex_sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def possibly_among(rows: DataFrame, ids: DataFrame, column: str = "doc_id") -> DataFrame:
    """The rows whose ``column`` occurs in ``ids``, and a few others: for use before a join that shuffles.

    The ids are hashed into 2**26 bits, so what is copied to every task stays below 9 MB however many there are.
    """
    place = F.pmod(F.xxhash64(column), F.lit(1 << 26))
    bits = ids.select(F.bitmap_bucket_number(place).alias("_part"), F.bitmap_bit_position(place).alias("_bit"))
    bits = bits.groupBy("_part").agg(F.bitmap_construct_agg("_bit").alias("_bits"))
    at = F.bitmap_bit_position(place)
    byte = F.conv(F.hex(F.substring("_bits", (at / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.call_function("getbit", byte, (at % 8).cast("int")) == 1
    return rows.join(F.broadcast(bits), (F.bitmap_bucket_number(place) == F.col("_part")) & is_set, "left_semi")


def one_task_per_row(rows: DataFrame, column: str) -> DataFrame:
    """Spread a small stored table of work items (files, key ranges) over as many tasks as it has rows.

    A given number of partitions stands; otherwise Spark would merge such tiny ones into one task.
    """
    return rows.repartition(max(rows.count(), 1), column)


BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from where the calling program did, and get texts in small batches.

    Spark's own 10,000 rows at once are tens of megabytes of text, held several times over by each task and its worker.
    A number that the session has chosen stands.
    """
    if spark.conf.get(BATCH_ROWS) == "10000":
        spark.conf.set(BATCH_ROWS, "1000")
    environment = spark.sparkContext.environment
    root = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


_kept: list[Callable] = []


def kept_by_worker(make: Callable) -> Callable:
    """Call ``make`` once per Python worker: tasks of one kind that follow each other there share its result."""
    _kept.append(cache(make))
    return _kept[-1]


def forget_others(keeps: Callable | None = None) -> None:
    """Free what this Python worker keeps for other kinds of tasks; Spark hands it on from job to job with all it holds."""
    for made in _kept:
        if made is not keeps:
            made.cache_clear()


def binaries(column: pa.Array) -> Iterator[bytes]:
    """The values one by one, so that a batch of texts is not copied as a whole; null counts as empty."""
    return (value.as_py() or b"" for value in column.cast(pa.binary()))


def map_batches(
    df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str, keeps: Callable | None = None
) -> DataFrame:
    """``df.mapInArrow`` with this package at hand; ``keeps`` is the ``kept_by_worker`` function that ``function`` calls, if any."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_others(keeps)
        yield from function(batches)

    share_package(df.sparkSession)
    return df.mapInArrow(run, schema)

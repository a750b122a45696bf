"""From raw documents to a training corpus: toxic texts out, copies out, repeats and test data out, tokens checked.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, sf_dir)`` and works on all that the
one before it kept; ``run`` applies them to the documents table, storing every step's result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import jobs, toxicity
from lendscope.llm.decontamination import benchmark_overlap
from lendscope.llm.near_dedup import near_duplicates
from lendscope.llm.substring_dedup import without_repeated_passages
from lendscope.llm.tables import corpus_table, run_folder, stored
from lendscope.operators.faults import number_in_order


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents whose toxicity score reaches the threshold; null texts count as empty."""
    model = toxicity.fit_toxicity(docs, corpus_table(spark, sf_dir, "labels"))
    return model.scored(docs).where(F.col("score") < toxicity.THRESHOLD).select("row.*")


def with_unique_ids(docs: DataFrame) -> DataFrame:
    """Rows that share both id and text become one; different texts that share an id are all kept.

    The smallest of those texts keeps the id. The others are numbered on from the table's largest id,
    in order of id and text, so that a rerun gives every text the same id. Rows without an id stay.
    """
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if repeated.isEmpty():
        return docs
    texts = docs.join(repeated, "doc_id", "left_semi").groupBy("doc_id", "text").agg(F.min(F.struct(*docs.columns)).alias("row"))
    smallest = texts.groupBy("doc_id").agg(F.min(F.struct("text")).alias("smallest"))
    texts = texts.join(smallest, "doc_id").withColumn("keeps_id", F.col("text").eqNullSafe(F.col("smallest.text")))
    others = number_in_order(texts.where("not keeps_id").select("doc_id", "text", "row"), ["doc_id", "text"], "number")
    new_id = (F.lit(docs.agg(F.max("doc_id")).first()[0]) + F.col("number")).cast(docs.schema["doc_id"].dataType)
    others = others.select(*(new_id.alias(c) if c == "doc_id" else F.col("row")[c].alias(c) for c in docs.columns))
    alone = docs.join(repeated, "doc_id", "left_anti").select(docs.columns)
    return alone.union(texts.where("keeps_id").select("row.*")).union(others)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once."""
    docs = with_unique_ids(docs)
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut runs of 20 words or more that an earlier text has; a text without any stays as it is."""
    cut = without_repeated_passages(docs.where("doc_id is not null"), keep_spacing=True).where("n_removed > 0")
    cut = cut.select("doc_id", F.struct("text").alias("cut"))
    text = F.when(F.col("cut").isNotNull(), F.col("cut.text")).otherwise(F.col("row.text"))
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(cut, "doc_id", "left")
    new = {"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)} if "n_chars" in docs.columns else {})
    return rows.select(*(new.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents of which benchmark items make up a twentieth or more."""
    spoiled = benchmark_overlap(docs, corpus_table(spark, sf_dir, "benchmark")).where("contaminated").select("doc_id")
    return docs.join(spoiled, "doc_id", "left_anti").select(docs.columns)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text, per remaining document."""
    return jobs.token_digests(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("BPE encoding and decoding", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``; returns the last one's result."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = corpus_table(spark, sf_dir, "documents")
    for k, (name, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), f"{folder}/{k}-{name.replace(' ', '-')}")
    return docs

"""The corpus jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``.

Every job applies one operator to its whole table. Long outputs (texts, token ids) are returned
as digests, so that two runs can be compared without moving the corpus.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm import bpe, toxicity
from lendscope.llm.decontamination import benchmark_overlap
from lendscope.llm.licences import find_licences
from lendscope.llm.main_text import extract_main_text
from lendscope.llm.near_dedup import near_duplicates
from lendscope.llm.neighbours import nearest_neighbours
from lendscope.llm.phrases import find_phrases
from lendscope.llm.sharding import assign_shards
from lendscope.llm.substring_dedup import without_repeated_passages
from lendscope.llm.tables import corpus_table, hex_sha256, run_folder
from lendscope.llm.token_records import read_token_records, write_token_records
from lendscope.llm.warc import capture_history, write_warc


def score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document; a fixed quarter of the ids is never learned from."""
    docs, labels = corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = toxicity.fit_toxicity(docs.where(~held_out), labels.where(~held_out))
    scored = model.scored(docs.select("doc_id", "text")).select("row.doc_id", "score")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= toxicity.THRESHOLD).cast("int").alias("predicted")
    )


def write_and_read_token_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents written as binary token records and read back: position, length and checksum of each."""
    folder = run_folder(spark, "token-records")
    write_token_records(corpus_table(spark, tables_dir, "documents"), folder, bpe.default_tokenizer())
    return read_token_records(spark, folder, checksums=True).select("doc_id", "start", "n_tokens", "ids_crc32")


def encode_and_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document to BPE token ids and back to text: lengths and digests of both."""
    return token_digests(corpus_table(spark, tables_dir, "documents"))


def token_digests(docs: DataFrame) -> DataFrame:
    decoded = bpe.encode_documents(docs, bpe.default_tokenizer(), decode=True)
    ids = F.array_join(F.col("ids").cast("array<string>"), ",")
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), hex_sha256(ids).alias("ids_sha256"),
        hex_sha256(F.col("text")).alias("decoded_sha256"),
    )


def find_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the words that benchmark items share with it and whether that spoils it."""
    docs, items = corpus_table(spark, tables_dir, "documents"), corpus_table(spark, tables_dir, "benchmark")
    return benchmark_overlap(docs, items).select(
        "doc_id", F.col("n_words").cast("long"), F.col("n_hit").cast("long"), F.size("items").cast("long").alias("n_items"),
        hex_sha256(F.array_join("items", ",")).alias("items_sha256"), "contaminated",
    )


def group_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its group of near copies and whether it is the one to keep."""
    return near_duplicates(corpus_table(spark, tables_dir, "documents"), shingle_words=4)


def cut_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many words repeat an earlier passage, and a digest of the rest."""
    cut = without_repeated_passages(corpus_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "n_words", "n_removed", hex_sha256(F.col("text")).alias("kept_sha256"))


def shard_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The shard of every document, none above 64 MiB of text."""
    return assign_shards(corpus_table(spark, tables_dir, "documents"))


def search_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth one."""
    return nearest_neighbours(corpus_table(spark, tables_dir, "embeddings"), "vec_id % 50 = 0")


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC files and read back through the merged capture history."""
    folder = run_folder(spark, "warc")
    write_warc(corpus_table(spark, tables_dir, "pages"), folder)
    return capture_history(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at")


def scan_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every paragraph of the documents that states a licence, with the licence's family."""
    return find_licences(corpus_table(spark, tables_dir, "documents"))


def extract_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article text of every page."""
    return extract_main_text(corpus_table(spark, tables_dir, "pages"))


def mine_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 most telling phrases of each language."""
    return find_phrases(corpus_table(spark, tables_dir, "documents"))

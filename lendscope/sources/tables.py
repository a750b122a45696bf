"""Readers for the desk's tables, always with their declared schema.

A folder of tables holds one Parquet dataset per table, named ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lendscope.sources.schemas import TABLE_SCHEMAS


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema (other tables: the file's own schema)."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lending_feed")


def read_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "borrow_metrics")


def read_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "sector_universe")


def read_eligibility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "eligibility_list")

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.llm.texts import documents


@pytest.fixture(scope="session")
def docs(spark: SparkSession) -> DataFrame:
    """Made-up documents, with a column whose name an operator also uses inside."""
    return spark.createDataFrame(documents(), "doc_id long, text string").selectExpr("*", "'x' AS hash").repartition(3).cache()

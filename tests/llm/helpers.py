"""Rows built for the tests of text preparation; all texts are made up for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string, content string, fingerprint string"


def documents(spark: SparkSession, texts: list[str | None], first_id: int = 0) -> DataFrame:
    """A documents table with these texts, and extra columns whose names the operators use inside."""
    rows = [(first_id + i, t, None, "s", None, "x", None, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)

"""From raw documents to token ids: toxic texts, copies, near copies and test items go, the rest is encoded.

Each stage takes (spark, docs, folder) and returns a DataFrame; :func:`run`
writes each result to the shared folder and hands it to the next stage.  All
but the last return the columns of documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadscope.llm import bpe, decontamination, exact_dedup, simhash, toxicity
from roadscope.llm.storage import table, written


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a model of the labelled ones predicts to be toxic; held-out labels stay unseen."""
    seen = ~toxicity.is_held_out(F.col("doc_id"))
    model = toxicity.fit(docs.where(seen), table(spark, folder, "labels").where(seen))
    return toxicity.without_toxic(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group linked by SimHash fingerprints."""
    return simhash.one_per_group(docs)


def drop_test_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark table."""
    return decontamination.without_test_items(docs, table(spark, folder, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, decoded again: count and digests of both."""
    return bpe.round_trip(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact dedup", drop_copies),
    ("SimHash near-dedup", drop_near_copies),
    ("benchmark decontamination", drop_test_items),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents table of ``sf_dir``."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), "corpus-pipeline")
    return docs

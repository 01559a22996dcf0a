"""Exact deduplication by content hash, with the texts themselves compared inside each hash."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadscope.llm.storage import one_row_each, table, written

WHITE_SPACE = " \t\n\x0b\x0c\r"


def content_hash(text: Column) -> Column:
    """128 bits that equal texts share."""
    return F.unhex(F.md5(text))


def duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    hashed: Callable[[Column], Column] = content_hash,
) -> DataFrame:
    """For every document, the group of equal texts it belongs to and the one document that stays.

    Texts are equal when they are identical without white space; a null text
    counts as empty.  The longest original text of a group stays (it keeps
    the most white space), the smallest id among equally long ones.

    One aggregation groups by the hash *and* the text, so two texts that share
    a hash are told apart by their bytes; copies collapse before the shuffle,
    however many there are.  Documents then find their group through the hash
    and the text's SHA-256, without moving their text again.

    Returns one row per input row: ``id_col``, keep_id, group_size, kept,
    text_sha256.  Rows that repeat an id within a group are one document:
    they are counted each and stay or go together.  A null id stays only where
    no row of the group has an id and a text as long.  Other columns of
    ``docs`` are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.char_length(text).alias("length"), F.translate(text, WHITE_SPACE, "").alias("content")
    ).withColumn("hash", hashed(F.col("content")))
    best = F.max(F.struct("length", (-F.col("id")).alias("smallest_id")))
    groups = (
        rows.groupBy("hash", "content")
        .agg(F.count(F.lit(1)).alias("group_size"), best.alias("best"))
        .select("hash", F.sha2("content", 256).alias("text_sha256"), "group_size", (-F.col("best.smallest_id")).alias("keep_id"))
    )
    members = rows.select("id", "hash", F.sha2("content", 256).alias("text_sha256"))
    return members.join(written(groups, "exact-dedup"), ["hash", "text_sha256"]).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns kept.

    Ids may repeat: a row is known by its id and its text.
    """
    own = [f"c{i}" for i in range(len(docs.columns))]  # names that no added column has
    rows, id_col, text_col = docs.toDF(*own), own[docs.columns.index(id_col)], own[docs.columns.index(text_col)]
    kept = duplicate_groups(rows, id_col, text_col).where("kept").groupBy("keep_id", "text_sha256")
    kept = written(kept.agg(F.count(F.lit(1)).alias("copies")), "exact-dedup")
    text = F.coalesce(F.col(text_col), F.lit(""))
    same = F.col(id_col).eqNullSafe(F.col("keep_id")) & (F.sha2(F.translate(text, WHITE_SPACE, ""), 256) == F.col("text_sha256"))
    return one_row_each(rows, kept, same, F.char_length(text)).toDF(*docs.columns)


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return duplicate_groups(table(spark, folder, "documents"))

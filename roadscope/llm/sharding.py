"""Shards of even size that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadscope.llm.storage import table, written
from roadscope.operators.numbering import number_rows

SHARDS = 8
ROUNDS = 8


def exchange_plan(wishes: dict[tuple[int, int | None], int], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Which rows change shards so that every shard keeps its size.

    ``wishes`` counts rows by their shard and the shard they would rather be
    in, -1 if they do not mind.  Between two shards as many rows go one way as
    the other: first rows that wish to, then rows that do not mind make room.
    Returns (shard, wish, first, last, new shard) with ranks within the rows of
    that shard and wish, from 1.
    """
    moves, free = [], {s: [1, wishes.get((s, -1), 0)] for s in range(shards)}
    for a in range(shards):
        for b in range(a + 1, shards):
            there, back = wishes.get((a, b), 0), wishes.get((b, a), 0)
            source, target, more = (a, b, there - back) if there >= back else (b, a, back - there)
            first, last = free[target]
            room = min(more, last - first + 1)
            free[target][0] += room
            moves.append((target, -1, first, first + room - 1, source))
            moves.append((source, target, 1, min(there, back) + room, target))
            moves.append((target, source, 1, min(there, back), source))
    return [m for m in moves if m[3] >= m[2]]


def balanced_shards(rows: DataFrame, shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """Add ``shard`` to ``rows`` (id, link, ...): counts differ by one at most, equal links meet where there is room.

    Rows start in turn by id.  In each round every linked row learns, by a
    join, in which shard most rows of its link are, and wishes to go there; rows
    change places only in exchange (:func:`exchange_plan`), so the sizes stay
    even in every round.  It ends when no exchange is left, or after ``rounds``
    rounds, which only leaves more links cut.  A shard whose rows all want to stay is closed; links
    too large for it gather their other rows elsewhere.  Only the table of wishes, at most ``shards`` x (``shards`` + 1)
    rows, reaches the driver.
    """
    spark = rows.sparkSession
    now = number_rows(rows, "id").withColumn("shard", ((F.col("row_no") - 1) % shards).cast("int")).drop("row_no")
    closed: set[int] = set()
    for _ in range(rounds):
        now = written(now, "shards")
        held = now.groupBy("link", "shard").agg(F.count(F.lit(1)).alias("n"))
        most = F.max_by("shard", F.struct("n", F.xxhash64("link", "shard"))).alias("best")
        best = held.where(~F.col("shard").isin(*closed)).groupBy("link").agg(most)
        linked = held.groupBy("link").agg(F.sum("n").alias("linked")).where("linked > 1")
        wish = F.when(F.col("shard").isin(*closed), F.col("shard")).when(F.col("linked").isNull(), -1).otherwise(F.col("best"))
        wishing = now.join(linked.join(best, "link", "left"), "link", "left")
        # Small links come first: they need the least room to be whole.  The id spreads a popular link over many tasks.
        turn = F.struct(F.coalesce("linked", F.lit(0)).alias("linked"), "link", "id").alias("turn")
        wishing = written(wishing.select(*now.columns, wish.cast("int").alias("wish"), turn), "shards")
        counts = {(r.shard, r.wish): r.n for r in wishing.groupBy("shard", "wish").agg(F.count(F.lit(1)).alias("n")).collect()}
        plan = exchange_plan(counts, shards)
        settled = {s for s in range(shards) if {w for own, w in counts if own == s} == {s}}
        if not any(wish >= 0 for _, wish, *_ in plan) and settled <= closed:
            break
        closed |= settled
        if not plan:
            continue
        moves = spark.createDataFrame(plan, "from_shard int, from_wish int, first bigint, last bigint, to int")
        ranked = number_rows(wishing, "turn", ("shard", "wish"), "rank")
        here = (F.col("shard") == F.col("from_shard")) & (F.col("wish") == F.col("from_wish"))
        moved = ranked.join(F.broadcast(moves), here & F.col("rank").between(F.col("first"), F.col("last")), "left")
        now = moved.withColumn("shard", F.coalesce("to", "shard")).select(*now.columns)
    return now


def sharded(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Deal all documents into shards whose row counts differ by one at most; equal texts are linked.

    Returns ``id_col``, size (UTF-8 bytes plus 1; a null text has none),
    text_crc32, law (``rows``), shard, slot (place in the shard by id, from 0)
    and grown_shard, which this law does not use.  Null and empty texts are
    linked like any others; rows that repeat an id have places of their own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(
        F.col(id_col).alias("id"), F.unhex(F.md5(text)).alias("link"),
        (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"),
    )
    placed = number_rows(balanced_shards(written(rows, "shards"), shards), "id", ("shard",), "slot")
    return placed.select(
        F.col("id").alias(id_col), "size", "text_crc32", F.lit("rows").alias("law"), "shard",
        (F.col("slot") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in eight shards."""
    return sharded(table(spark, folder, "documents"))

"""Documents that hold test items: shared word sequences find candidates, local alignment decides."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadscope.llm.storage import table, written

SEED_WORDS = 4
MIN_SCORE = 0.5
SEED_BLOCK = 1 << 20  # sequences looked for in one pass over the documents
PART_BYTES = 1 << 20
KEY_PASSAGES = 100_000  # passages joined through one key

# Thai, Lao, Burmese, Khmer, Japanese and Chinese are written without spaces: each of their characters is a word.
UNSPACED = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
WORD = re.compile(rf"[^\W{UNSPACED}]+|(?!\W)[{UNSPACED}]")
FACTOR = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(FACTOR), -1, 1 << 64))
PLACES = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3], np.uint64)
TABLE_BITS = 22


def plain(text: str | None) -> bytes:
    """The lower-cased text in UTF-8, with every word of ``WORD`` set apart by ASCII signs."""
    text = (text or "").lower()
    return (text if text.isascii() else " ".join(WORD.findall(text))).encode("utf-8", "replace")


class Sequences:
    """Hashes of all word sequences of many texts at once.

    A word is a run of letters, digits, underscores and non-ASCII characters
    of a text from :func:`plain`.  Its hash is a polynomial over its bytes, taken
    from one running sum over all texts.
    """

    def __init__(self):
        self.is_word = np.array([b >= 128 or chr(b).isalnum() or b == 95 for b in range(256)])
        self.powers = self.inverses = np.ones(1, np.uint64)

    def hashes(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Hash and text of each sequence of ``SEED_WORDS`` words, its first word, and the start of every word."""
        data = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
        if len(data) > len(self.powers):
            self.powers = np.multiply.accumulate(np.full(len(data), FACTOR))
            self.inverses = np.multiply.accumulate(np.full(len(data), INVERSE))
        inside = self.is_word[data]
        edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
        starts, ends = edges[::2], edges[1::2]
        sums = np.append(np.uint64(0), np.cumsum((data + np.uint64(1)) * self.powers[: len(data)]))
        words = (sums[ends] - sums[starts]) * self.inverses[starts]
        words ^= words >> np.uint64(29)
        owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), starts, "right")
        n = max(0, len(words) - SEED_WORDS + 1)
        found = np.zeros(n, np.uint64)
        for i, place in enumerate(PLACES):
            found += words[i : i + n] * place
        found ^= found >> np.uint64(32)
        whole = np.flatnonzero(owner[:n] == owner[SEED_WORDS - 1 :])
        return found[whole], owner[whole], whole, starts


def item_sequences(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """(item_id, place, seed): the hash of every word sequence of the test items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = Sequences()
        for batch in batches:
            texts = [plain(t) for t in batch.column(1).to_pylist()]
            seeds, owner, place, _ = sequences.hashes(texts)
            columns = [batch.column(0).take(pa.array(owner)), pa.array(place), pa.array(seeds.view(np.int64))]
            yield pa.record_batch(columns, names=["item_id", "place", "seed"])

    rows = items.select(F.col(id_col).cast("bigint").alias("item_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "item_id bigint, place bigint, seed bigint")


def passages(docs: DataFrame, seeds: np.ndarray, reach: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, passage, seeds): stretches of documents around the sought sequences, ``reach`` words wider on both sides."""
    sought = np.sort(seeds.astype(np.int64).view(np.uint64))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = Sequences()
        marked = np.zeros(1 << TABLE_BITS, bool)
        marked[sought >> np.uint64(64 - TABLE_BITS)] = True

        def found(ids: list[int], texts: list[bytes]) -> pa.RecordBatch:
            hashes, owner, first, starts = sequences.hashes(texts)
            maybe = np.flatnonzero(marked[hashes >> np.uint64(64 - TABLE_BITS)])
            at = np.minimum(np.searchsorted(sought, hashes[maybe]), len(sought) - 1)
            hits = maybe[sought[at] == hashes[maybe]] if len(sought) else maybe[:0]
            begins = np.cumsum([0, *(len(t) + 1 for t in texts)])
            cuts = np.flatnonzero((np.diff(first[hits]) > 2 * reach) | (np.diff(owner[hits]) > 0)) + 1
            rows = []
            for group in np.split(hits, cuts) if len(hits) else []:
                doc = int(owner[group[0]])
                a = int(starts[max(0, first[group[0]] - reach)])
                b = int(starts[min(len(starts) - 1, first[group[-1]] + SEED_WORDS + reach)])
                a, b = max(a, int(begins[doc])), min(b, int(begins[doc + 1]) - 1)
                if first[group[-1]] + SEED_WORDS + reach >= len(starts):
                    b = int(begins[doc + 1]) - 1
                text = texts[doc][a - int(begins[doc]) : b - int(begins[doc])]
                rows.append((ids[doc], text.decode("utf-8", "replace"), np.unique(hashes[group]).view(np.int64).tolist()))
            columns = [*zip(*rows)] or [(), (), ()]
            kinds = (pa.int64(), pa.string(), pa.list_(pa.int64()))
            return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names=["id", "passage", "seeds"])

        for batch in batches:
            ids, texts, size = [], [], 0
            for i, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(i)
                texts.append(plain(text.as_py()))
                size += len(texts[-1])
                if size > PART_BYTES:
                    yield found(ids, texts)
                    ids, texts, size = [], [], 0
            yield found(ids, texts)

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id bigint, passage string, seeds array<bigint>")


def alignment_score(passage: str, item: str, least: float = 0.0) -> float:
    """Best local alignment of the item's words in the passage, as a share of a verbatim copy's score.

    Smith-Waterman with 1 for an equal word, -1 for a changed, missing or
    added one; each row of the table is computed at once.  The score is 0
    without alignment where too few of the item's words occur in the passage
    to reach ``least``.
    """
    names: dict[str, int] = {}
    theirs, own = (np.array([names.setdefault(w, len(names)) for w in WORD.findall(t.lower())]) for t in (passage, item))
    if not len(own) or not len(theirs) or np.isin(own, theirs).sum() / len(own) < least:
        return 0.0
    columns = np.arange(len(theirs) + 1)
    row, best = np.zeros(len(theirs) + 1, np.int64), 0
    for word in own:
        ahead = np.maximum(row - 1, 0)
        ahead[1:] = np.maximum(ahead[1:], row[:-1] + np.where(theirs == word, 1, -1))
        row = np.maximum.accumulate(ahead + columns) - columns
        best = max(best, int(row.max()))
    return best / len(own)


def candidates(found: DataFrame, sequences: DataFrame, key_passages: int = KEY_PASSAGES) -> DataFrame:
    """(passage_id, item_id) of every passage and test item that share a sequence, each joined through a rare one.

    ``found`` has passage_id and seeds, ``sequences`` item_id and seed, of
    ``SEED_BLOCK`` different seeds or so.  Of the sequences that a passage
    shares with the same set of items only the one found in the fewest
    passages is joined: a verbatim copy needs one, not one per word.  A
    sequence that is the rarest for more than ``key_passages`` passages is
    dealt into several join keys.  No pair is lost.
    """
    sequences = sequences.select("item_id", "seed").distinct()
    hits = found.select("passage_id", F.explode("seeds").alias("seed"))
    # Equal for sequences of the same items, without gathering the items.
    own_items = F.struct(*[F.bit_xor(F.xxhash64("item_id", F.lit(i))).alias(f"x{i}") for i in range(2)]).alias("own_items")
    seeds = sequences.groupBy("seed").agg(own_items).join(hits.groupBy("seed").agg(F.count(F.lit(1)).alias("passages")), "seed")
    seeds = written(seeds, "decontamination-seeds")
    rarest = hits.join(F.broadcast(seeds), "seed").groupBy("passage_id", "own_items").agg(F.min(F.struct("passages", "seed")).alias("rarest"))
    keys = F.ceil(F.col("passages") / key_passages)
    by_key = sequences.join(seeds, "seed").select("item_id", "seed", F.explode(F.sequence(F.lit(0).cast("bigint"), keys - 1)).alias("key"))
    rarest = rarest.select("passage_id", "rarest.*").select("passage_id", "seed", F.pmod("passage_id", keys).alias("key"))
    return rarest.join(by_key, ["seed", "key"]).select("passage_id", "item_id").distinct()


def contaminated(
    docs: DataFrame, items: DataFrame, min_score: float = MIN_SCORE, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pairs of a document and a test item (item_id, text) that it holds, verbatim, edited or in part.

    Every passage that shares a sequence of ``SEED_WORDS`` words with an item
    is aligned with it, however many documents hold that sequence.  Returns ``id_col``, item_id and score
    (1 for a verbatim copy) from ``min_score`` on, the best score of each
    pair.  Null texts count as empty; items of fewer than ``SEED_WORDS`` words
    are too short to tell and never reported; rows with a null id are skipped.
    """
    items = items.where("item_id is not null").groupBy("item_id", "text").agg(F.count(F.lit(1)).alias("rows"))
    items = written(items.select("item_id", "text"), "decontamination-items")
    sequences = written(item_sequences(items), "decontamination-items")
    longest = sequences.groupBy("item_id").count().agg(F.max("count")).first()[0] or 0
    blocks = -(-sequences.count() // SEED_BLOCK)
    pairs = docs.sparkSession.createDataFrame([], "id bigint, item_id bigint, passage string")
    for block in range(blocks):
        own = sequences.where(F.pmod("seed", F.lit(blocks)) == block)
        seeds = own.select("seed").distinct().toPandas()["seed"].to_numpy()
        found = passages(docs.where(F.col(id_col).isNotNull()), seeds, longest + SEED_WORDS, id_col, text_col)
        found = written(found.withColumn("passage_id", F.monotonically_increasing_id()), "decontamination-passages")
        pairs = pairs.union(candidates(found, own).join(found, "passage_id").select("id", "item_id", "passage"))
    pairs = pairs.join(items, "item_id").select("id", "item_id", "passage", "text")

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [alignment_score(p or "", t or "", min_score) for p, t in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.record_batch([batch.column(0), batch.column(1), pa.array(scores, pa.float64())], names=["id", "item_id", "score"])

    scored = pairs.mapInArrow(align, "id bigint, item_id bigint, score double").where(F.col("score") >= min_score)
    return scored.groupBy(F.col("id").alias(id_col), "item_id").agg(F.max("score").alias("score"))


def without_test_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` less the documents that hold a test item, all columns kept."""
    found = contaminated(docs, items, id_col=id_col, text_col=text_col).select(F.col(id_col).alias("_found_id")).distinct()
    return docs.join(found, F.col(id_col) == F.col("_found_id"), "left_anti")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold an item of the benchmark table."""
    return contaminated(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

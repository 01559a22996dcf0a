"""Ranked search for texts: the best documents for each item of a query table, exactly, by the words they share.

The impact of every term in every document is a point of a grid of terms and
documents.  Blocks of documents keep their part of the grid as a quadtree that
stores only cells with a point, each with its largest impact.  An item's terms
are rows of the grid; their paths descend together through ranges of
documents, the most promising range first, until no range left can hold a
document better than those found.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadscope.llm.storage import table, written

BEST = 20
BLOCK = 8192  # documents per quadtree
WIDTH = 256  # ranges that descend in one step
ITEM_BYTES = 50_000_000  # text of the items that are searched for in one pass over the documents
TERM = re.compile(rb"[0-9a-z\x80-\xff]+")


def terms(text: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and all other characters beyond ASCII; only A to Z are lower-cased."""
    return TERM.findall(text.lower())


def _spread(x: np.ndarray) -> np.ndarray:
    """The lower 32 bits of each number, moved to every second place."""
    x = x.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | (x << np.uint64(shift))) & np.uint64(mask)
    return x


class ImpactTree:
    """A quadtree over (row, column) points with the largest impact of each cell; cell 0 of a level is the empty one."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> None:
        self.depth = max(1, int(max(rows.max(initial=0), columns.max(initial=0))).bit_length())
        keys = (_spread(rows) << np.uint64(1)) | _spread(columns)
        order = np.argsort(keys)
        keys, largest = keys[order], impacts[order]
        self.largest, self.children = [np.append(0, largest)], []
        for _ in range(self.depth):
            parents = keys >> np.uint64(2)
            first = np.flatnonzero(np.append(True, parents[1:] != parents[:-1])[: len(parents)])
            children = np.zeros((len(first) + 1, 4), np.int32)
            owner = np.repeat(np.arange(1, len(first) + 1), np.diff(np.append(first, len(parents))))
            children[owner, (keys & np.uint64(3)).astype(np.int64)] = np.arange(1, len(keys) + 1)
            keys = parents[first]
            largest = np.maximum.reduceat(largest, first) if len(first) else largest
            self.largest.insert(0, np.append(0, largest))
            self.children.insert(0, children.ravel())

    def best(self, rows: np.ndarray, times: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores (impacts of ``rows``, each ``times`` over) of all columns that can be among the best ``most``.

        Ties with the last of the best are included.
        """
        columns, scores, least = np.empty(0, np.int64), np.empty(0, np.int64), 1
        start = np.full((1, len(rows)), len(self.largest[0]) - 1)
        waiting = {0: (self.largest[0][start] @ times, np.zeros(1, np.int64), start)}
        while waiting:
            level = max(waiting, key=lambda at: waiting[at][0].max(initial=0))
            bounds, ranges, cells = waiting.pop(level)
            order = np.argsort(-bounds)[: np.count_nonzero(bounds >= least)]
            if not len(order):
                break
            if len(order) > WIDTH:
                waiting[level] = tuple(x[order[WIDTH:]] for x in (bounds, ranges, cells))
            ranges, cells = ranges[order[:WIDTH]], cells[order[:WIDTH]]
            down = cells * 4 + ((rows >> (self.depth - 1 - level)) & 1) * 2
            cells = self.children[level][np.concatenate([down, down + 1])]
            ranges = np.concatenate([ranges * 2, ranges * 2 + 1])
            bounds = self.largest[level + 1][cells] @ times
            if level + 1 < self.depth:
                known = waiting.get(level + 1)
                new = (bounds, ranges, cells)
                waiting[level + 1] = tuple(map(np.concatenate, zip(known, new))) if known else new
            else:
                columns, scores = np.append(columns, ranges), np.append(scores, bounds)
                kept = scores >= least
                columns, scores = columns[kept], scores[kept]
                if len(scores) >= most:
                    least = max(least, np.partition(scores, -most)[-most])
        return columns[scores >= least], scores[scores >= least]


def term_counts(docs: DataFrame, places: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """Per document its number of terms ``n``, and which of the known terms it holds how often."""
    known = docs.sparkSession.sparkContext.broadcast(places)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, held, times = [], [], []
            for text in batch.column(1).cast(pa.binary()):
                found = terms(text.as_py() or b"")
                ids = np.fromiter(map(known.value.get, found, repeat(-1)), np.int32, len(found))
                term, n = np.unique(ids[ids >= 0], return_counts=True)
                sizes.append(len(found))
                held.append(term)
                times.append(n.astype(np.int32))
            yield pa.record_batch(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(held, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int32()))],
                names=["id", "n", "terms", "times"],
            )

    return docs.select(F.col(id_col).cast("bigint").alias("id"), text_col).mapInArrow(run, "id bigint, n bigint, terms array<int>, times array<int>")


def _searched(docs: DataFrame, items: list[tuple[int | None, Counter]], most: int, id_col: str, text_col: str) -> DataFrame:
    """The best documents of every block of documents for each item."""
    places = {term: i for i, term in enumerate(sorted(set().union(*[count for _, count in items])))}
    counted = written(term_counts(docs, places, id_col, text_col).where("n > 0"), "search-terms")
    total = counted.agg(F.count(F.lit(1)).alias("documents"), F.sum("n").alias("terms")).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n")).toPandas()
    weights = np.zeros(len(places), np.int64)
    weights[holding["term"]] = [math.floor(1000 * math.log((2 * total.documents + 2) / (2 * n + 1))) for n in holding["n"]]
    # Terms of like weight are neighbours, so that a cell's largest impact is near those of its other terms.
    rows = np.empty(len(places), np.int64)
    rows[np.argsort(-weights, kind="stable")] = np.arange(len(places))
    asked = [
        (item, rows[[places[t] for t in count]], np.array(list(count.values()), np.int64)) for item, count in items if count
    ]
    model = docs.sparkSession.sparkContext.broadcast((weights, rows, asked))

    def search(block: pa.Table) -> pa.RecordBatch:
        weights, rows, asked = model.value
        ids, n = block["id"].to_pylist(), block["n"].to_numpy()
        held = block["terms"].combine_chunks()
        column = np.repeat(np.arange(len(n)), held.value_lengths().to_numpy())
        term, times = held.flatten().to_numpy(), block["times"].combine_chunks().flatten().to_numpy().astype(np.int64)
        length = 75 + 25 * n * total.documents // total.terms
        tree = ImpactTree(rows[term], column, weights[term] * (1_000_000_000 * times // (1000 * times + 12 * length[column])))
        found = []
        for item, own_rows, own_times in asked:
            best = zip(*(x.tolist() for x in tree.best(own_rows, own_times, most)))
            ranked = sorted((-score, ids[at] is None, ids[at] or 0) for at, score in best)[:most]
            found += [(item, None if unnamed else doc, -score) for score, unnamed, doc in ranked]
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [], []))], names=["item", "doc", "score"]
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for batch in batches:
            kept.append(batch)
            size += len(batch)
            if size >= BLOCK:
                yield search(pa.Table.from_batches(kept))
                kept, size = [], 0
        if size:
            yield search(pa.Table.from_batches(kept))

    return counted.mapInArrow(run, "item bigint, doc bigint, score bigint")


def best_documents(
    docs: DataFrame, items: DataFrame, most: int = BEST, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text"
) -> DataFrame:
    """The ``most`` highest-scoring documents for each item among all ``docs``, whole texts compared.

    Returns ``item_col``, rank (from 1), ``id_col`` and score, for scores above
    0; equal scores rank by ascending id.  A document scores for each of the
    item's terms, repeats included, more for rare terms and for frequent use in
    a short text.  Null texts have no terms.  Equal items are one; the texts of
    different items with one id are searched for together.  Ids must be whole
    numbers; null ones come last, and rows that repeat an id rank one by one.

    The items' words are sent to every task: items with more than
    ``ITEM_BYTES`` of text are searched for in several passes.
    """
    asked = items.select(F.col(item_col).cast("bigint").alias("item"), F.col(text_col).alias("text")).dropna(subset=["text"]).distinct()
    passes = math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES)
    found = docs.sparkSession.createDataFrame([], "item bigint, doc bigint, score bigint")
    for number in range(passes):
        part: dict[int | None, Counter] = {}
        for row in asked.where(F.pmod(F.xxhash64("item"), F.lit(passes)) == number).toLocalIterator():
            part.setdefault(row.item, Counter()).update(terms(row.text.encode()))
        found = found.union(_searched(docs, list(part.items()), most, id_col, text_col))
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)
    return ranked.select(F.col("item").alias(item_col), "rank", F.col("doc").alias(id_col), "score")


def benchmark_search(spark: SparkSession, folder: str) -> DataFrame:
    """The best documents for every benchmark item."""
    return best_documents(table(spark, folder, "documents"), table(spark, folder, "benchmark"))

"""Near-duplicate groups by SimHash fingerprints, compared exactly in tiles."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadscope.llm.components import components
from roadscope.llm.storage import one_row_each, table, written

SHINGLE_WORDS = 4
MAX_BITS = 4
TILE = 1 << 18  # fingerprints in a tile, on average at most; each tile is sent once per tile it is compared with
BLOCK = 1 << 20  # pairs compared in one numpy call


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """64 bits, each set if more than half of the text's shingle hashes have it set; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    ends = np.append(gaps, len(line))[min(shingle_words, len(words)) - 1 :].tolist()
    starts = [0, *(gaps[: len(ends) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(starts, ends)), np.uint64, len(ends))
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[i : i + (1 << 16)].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes)).view(">u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, text_hash, fingerprint) of every document; the fingerprint is a signed long."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((fingerprint(t.as_py(), shingle_words) for t in batch.column(2)), np.uint64, batch.num_rows)
            yield pa.record_batch([*batch.columns[:2], pa.array(prints.view(np.int64))], names=["id", "text_hash", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id bigint, text_hash bigint, fingerprint bigint")


def _runs(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows ordered by the bit counts of their four quarters; those counts, and where each run of equal ones starts."""
    quarters = np.bitwise_count(prints.view(np.uint16).reshape(-1, 4)).astype(np.int16)
    order = np.lexsort(quarters.T)
    quarters = quarters[order]
    starts = np.flatnonzero(np.r_[True, (quarters[1:] != quarters[:-1]).any(axis=1)])
    return order, quarters[starts], np.append(starts, len(order))


def _near(left: np.ndarray, right: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs at most ``max_bits`` apart, in blocks of bounded size."""
    step = max(1, BLOCK // len(right))
    for i in range(0, len(left), step):
        a, b = np.nonzero(np.bitwise_count(left[i : i + step, None] ^ right) <= max_bits)
        if len(a):
            yield a + i, b


def _near_by_runs(left: np.ndarray, right: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """As :func:`_near`; in large tiles, runs whose bit counts differ beyond the radius are skipped as well."""
    if len(left) * len(right) <= 16 * BLOCK:
        yield from _near(left, right, max_bits)
        return
    (order, counts, at), (order_r, counts_r, at_r) = _runs(left), _runs(right)
    for i, own in enumerate(counts):
        rows = order[at[i] : at[i + 1]]
        for j in np.flatnonzero(np.abs(counts_r - own).sum(axis=1) <= max_bits):
            others = order_r[at_r[j] : at_r[j + 1]]
            for a, b in _near(left[rows], right[others], max_bits):
                yield rows[a], others[b]


def tile_links(left: np.ndarray, right: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the rows of two tiles just as all their near pairs do, at most one per row.

    Rows of ``right`` are numbered after those of ``left``.  Keeping a spanning
    forest instead of every pair holds a large group of near copies to a
    number of links in proportion to its size.
    """
    root = np.arange(len(left) + len(right))
    for a, b in _near_by_runs(left, right, max_bits):
        b = b + len(left)
        while True:
            ra, rb = root[a], root[b]
            apart = ra != rb
            if not apart.any():
                break
            a, b, ra, rb = a[apart], b[apart], ra[apart], rb[apart]
            np.minimum.at(root, np.maximum(ra, rb), np.minimum(ra, rb))
            while (root[root] != root).any():
                root = root[root]
    nodes = np.flatnonzero(root != np.arange(len(root)))
    return nodes, root[nodes]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS, tile: int = TILE) -> DataFrame:
    """Links (a, b) between fingerprints that connect all those at most ``max_bits`` apart.

    ``prints`` holds distinct fingerprints.  They are dealt
    into tiles by the number of bits set in either half; a pair of tiles is
    compared only if those counts are within the radius together, since each
    differing bit changes them by one at most.  The comparison itself is exact.
    """
    halves = prints.select(
        "fingerprint",
        F.bit_count(F.shiftrightunsigned("fingerprint", 32)).alias("high"),
        F.bit_count(F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF))).alias("low"),
    )
    # At most 33 x 33 rows, whatever the input.
    parts = halves.groupBy("high", "low").agg(F.ceil(F.count(F.lit(1)) / tile).cast("int").alias("parts"))
    parts = written(parts.coalesce(1), "simhash-tiles")
    tiles = (
        halves.join(F.broadcast(parts), ["high", "low"])
        .withColumn("part", F.pmod(F.xxhash64("fingerprint"), F.col("parts")).cast("int"))
        .groupBy("high", "low", "part")
        .agg(F.collect_list("fingerprint").alias("rows"))
    )
    tiles = written(tiles, "simhash-tiles")
    steps = [
        (h, w) for h in range(max_bits + 1) for w in range(-max_bits, max_bits + 1) if h + abs(w) <= max_bits and (h, w) >= (0, 0)
    ]
    step = F.explode(F.array(*[F.struct(F.lit(h).alias("h"), F.lit(w).alias("w")) for h, w in steps]))
    sought = (
        tiles.select("high", "low", "part", step.alias("step"), F.col("rows").alias("left"))
        .select((F.col("high") + F.col("step.h")).alias("high"), (F.col("low") + F.col("step.w")).alias("low"),
                F.when((F.col("step.h") == 0) & (F.col("step.w") == 0), F.col("part")).alias("own_part"), "left")
        .join(F.broadcast(parts), ["high", "low"])
        .withColumn("part", F.explode(F.sequence(F.coalesce("own_part", F.lit(0)), F.col("parts") - 1)))
    )
    pairs = sought.join(tiles, ["high", "low", "part"]).select("left", F.col("rows").alias("right"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                sides = [batch.column(side)[i].values.to_numpy() for side in (0, 1)]
                a, b = tile_links(*[side.view(np.uint64) for side in sides], max_bits)
                both = np.concatenate(sides)
                yield pa.record_batch([pa.array(both[a]), pa.array(both[b])], names=["a", "b"])

    return pairs.mapInArrow(compare, "a bigint, b bigint")


def linked_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Add component_id, the smallest id reachable over links of ``max_bits`` bits, to ``prints`` (id, fingerprint, ...)."""
    distinct = written(prints.where("id is not null").groupBy("fingerprint").agg(F.min("id").alias("id")), "simhash")
    groups = components(near_links(distinct.select("fingerprint"), max_bits))
    found = distinct.join(groups, F.col("fingerprint") == F.col("node"), "left")
    found = written(found.select("fingerprint", "id", F.coalesce("component", "fingerprint").alias("component")), "simhash")
    smallest = found.groupBy("component").agg(F.min("id").alias("component_id"))
    return prints.join(found.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint", "left")


def near_duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Every document with its fingerprint and the smallest id it is linked to, directly or through others.

    Words are the runs between ASCII white space, A-Z lower-cased.  Documents
    whose fingerprints differ in at most ``max_bits`` bits are linked.  A null
    or empty text has fingerprint zero and links like any other.  Rows that
    share an id are one document per row; rows with a null id are returned
    without linking others.  Returns ``id_col``, fingerprint (16 hex digits),
    component_id; other columns are ignored.
    """
    prints = written(fingerprints(docs, id_col, text_col, shingle_words), "simhash")
    return linked_fingerprints(prints, max_bits).select(
        F.col("id").alias(id_col),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of the smallest id of each near-duplicate group, all columns kept; rows without an id stay.

    Ids may repeat: a row is known by its id and its text.
    """
    own = [f"c{i}" for i in range(len(docs.columns))]  # names that no added column has
    rows, id_col, text_col = docs.toDF(*own), own[docs.columns.index(id_col)], own[docs.columns.index(text_col)]
    groups = linked_fingerprints(written(fingerprints(rows, id_col, text_col), "simhash"))
    first = groups.where("id = component_id").groupBy("id", "component_id", "text_hash").agg(F.count(F.lit(1)).alias("copies"))
    kept = first.groupBy("id").agg(F.min(F.struct("text_hash", "copies")).alias("kept")).select("id", "kept.*")
    same = (F.col(id_col) == F.col("id")) & (F.xxhash64(text_col) == F.col("text_hash"))
    chosen = one_row_each(rows, written(kept, "simhash"), same, F.char_length(text_col))
    return chosen.union(rows.where(F.col(id_col).isNull())).toDF(*docs.columns)


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups over all documents."""
    return near_duplicate_groups(table(spark, folder, "documents"))

"""A Merkle manifest: one digest for a whole dataset, and for every row the proof that it belongs to it.

The rows of each group (a source, say) are the leaves of a tree in id order;
every three consecutive nodes become one until a single node remains, and the
groups' roots become the dataset's root in the same way.
"""

from __future__ import annotations

from hashlib import sha256
from itertools import chain

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadscope.llm.storage import table, written
from roadscope.operators.numbering import number_rows

FANOUT = 3
HEIGHT = 8  # levels that one task group builds: at most FANOUT ** HEIGHT nodes
BLOCK = FANOUT**HEIGHT
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
NO_ID = -(1 << 63)
WORD_BITS, CHUNK_BITS = 6, 14  # a bitmap word holds 64 ids, a chunk of the directory 2^14 words

NODES = "tree string, at bigint, size bigint, digest string"
PATHS = "tree string, at bigint, before array<string>, after array<string>"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields; each is preceded by its length, so no two rows of different fields read the same."""
    sized = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in (f.cast("string") for f in fields)]
    return F.sha2(F.concat(*sized), 256)


def placed(leaves: DataFrame) -> DataFrame:
    """Leaves (tree, id, ...) with their place ``at`` in the tree by id, from 0, and its ``size``.

    The ids of each tree are gathered in a bitmap of which only the words with
    an id are kept.  A directory counts the ids before each chunk of words and
    each word, and the bits before an id's own bit give the rest of its rank;
    the leaves themselves are not sorted.  Rows that share an id share a place.
    """
    leaves = leaves.withColumn("word", F.shiftright("id", WORD_BITS))
    place = f"cast(id & {(1 << WORD_BITS) - 1} AS int)"
    bit, lower_bits = F.expr(f"shiftleft(1L, {place})"), F.expr(f"~shiftleft(-1L, {place})")
    words = leaves.groupBy("tree", "word").agg(F.bit_or(bit).alias("bits")).withColumn("chunk", F.shiftright("word", CHUNK_BITS))
    chunks = words.groupBy("tree", "chunk").agg(F.sum(F.bit_count("bits")).alias("ids"))
    earlier = Window.partitionBy("tree").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        "tree", "chunk", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before_chunk"), F.sum("ids").over(Window.partitionBy("tree")).alias("size")
    )
    inside = Window.partitionBy("tree", "chunk").orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    words = words.withColumn("before_word", F.coalesce(F.sum(F.bit_count("bits")).over(inside), F.lit(0))).join(chunks, ["tree", "chunk"])
    rank = F.col("before_chunk") + F.col("before_word") + F.bit_count(F.col("bits").bitwiseAND(lower_bits))
    found = leaves.join(words, ["tree", "word"]).withColumn("at", rank.cast("bigint"))
    return found.drop("word", "chunk", "bits", "before_chunk", "before_word")


def levels(nodes: list[str], size: int) -> list[list[str]]:
    """A block of consecutive nodes and the levels above it, as far as one block reaches in a tree of ``size`` nodes."""
    grown = [nodes]
    while size > 1 and len(grown) <= HEIGHT:
        size = -(-size // FANOUT)
        grown.append([digest("".join(grown[-1][i : i + FANOUT])) for i in range(0, len(grown[-1]), FANOUT)])
    return grown


def path_up(grown: list[list[str]], place: int) -> tuple[list[str], list[str]]:
    """What stands before and after a node in its run, level by level."""
    before, after = [], []
    for nodes in grown[:-1]:
        first = place - place % FANOUT
        before.append("".join(nodes[first:place]))
        after.append("".join(nodes[place + 1 : first + FANOUT]))
        place //= FANOUT
    return before, after


def slots(block: pd.DataFrame) -> list[str]:
    """The nodes of a block by place; of different leaves with one id, the smallest digest stands in the tree."""
    return block.groupby("at")["digest"].min().tolist()


def _block() -> Column:
    return F.floor(F.col("at") / BLOCK).alias("block")


def _blocks_joined(nodes: DataFrame) -> DataFrame:
    """Each block of nodes as one node of the next stage."""

    def join(key: tuple, block: pd.DataFrame) -> pd.DataFrame:
        size = int(block["size"].iloc[0])
        return pd.DataFrame([(key[0], key[1], -(-size // BLOCK), levels(slots(block), size)[-1][0])], columns=["tree", "at", "size", "digest"])

    return nodes.select("tree", "at", "size", "digest").groupBy("tree", _block()).applyInPandas(join, NODES)


def grown(nodes: DataFrame) -> list[DataFrame]:
    """The nodes (tree, at, size, digest), and the blocks above them up to one node per tree."""
    stages, size = [nodes], nodes.agg(F.max("size")).first()[0] or 1
    while size > 1:
        stages.append(written(_blocks_joined(stages[-1]), "manifest-blocks"))
        size = -(-size // BLOCK)
    return stages


def _paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Path to the root for every node, given the paths of the blocks above."""

    def extend(key: tuple, block: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        up = levels(slots(block), int(block["size"].iloc[0]))
        first = key[1] * BLOCK
        paths = [path_up(up, at - first) for at in block["at"]]
        rest = parent.iloc[0]
        return pd.DataFrame({
            "tree": key[0], "at": block["at"], "before": [[*b, *rest["before"]] for b, _ in paths], "after": [[*a, *rest["after"]] for _, a in paths],
        })

    return nodes.groupBy("tree", _block()).cogroup(above.groupBy("tree", "at")).applyInPandas(extend, PATHS)


def folded(leaf: str, before: list[str], after: list[str]) -> str:
    """The root that follows from a leaf and what stands beside its path."""
    for left, right in zip(before, after):
        leaf = digest(left + leaf + right)
    return leaf


def proved(leaves: DataFrame) -> DataFrame:
    """Build the tree of ``leaves`` and check each one's ``current`` digest against its root.

    Takes rows (tree, id, digest, current).  Ids are ranked by bitmaps; blocks
    of at most ``BLOCK`` consecutive leaves, found by their place alone, are
    joined in one task group each, then the blocks in the same way.  Going down
    again, every block gets the path above it once.  Returns tree, id, digest,
    subroot, root, proof_sha256 (of all digests beside the path) and folded_root.
    """
    leaves = written(placed(leaves), "manifest-leaves")
    stages = grown(leaves)
    subroots = written(number_rows(stages[-1].select("tree", "digest").distinct(), "tree"), "manifest-roots")
    trees = subroots.select(F.lit("").alias("tree"), (F.col("row_no") - 1).alias("at"), F.lit(subroots.count()).alias("size"), "digest")
    top = grown(trees)
    root = top[-1].select("digest").first()

    none = F.array().cast("array<string>")
    above = top[-1].select("tree", "at", none.alias("before"), none.alias("after"))
    for stage in reversed(top[:-1]):
        above = _paths(stage, above)
    above = subroots.join(above.withColumn("row_no", F.col("at") + 1).drop("tree"), "row_no").select(
        "tree", F.lit(0).cast("bigint").alias("at"), "before", "after"
    )
    for stage in reversed(stages[1:-1]):
        above = _paths(stage, above)
    above = written(above.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree"), "manifest-paths")

    def prove(key: tuple, block: pd.DataFrame, parent: pd.DataFrame) -> pd.DataFrame:
        up, rest = levels(slots(block), int(block["size"].iloc[0])), parent.iloc[0]
        rows = []
        for at, current in zip(block["at"], block["current"]):
            before, after = (list(chain(own, more)) for own, more in zip(path_up(up, at - key[1] * BLOCK), (rest["before"], rest["after"])))
            rows.append((digest("".join(chain.from_iterable(zip(before, after)))), folded(current, before, after)))
        proofs = pd.DataFrame(rows, columns=["proof_sha256", "folded_root"])
        return pd.concat([block[["tree", "id", "digest"]].reset_index(drop=True), proofs], axis=1).assign(subroot=rest["subroot"], root=root and root.digest)

    return leaves.groupBy("tree", _block()).cogroup(above.groupBy("tree", "at")).applyInPandas(
        prove, "tree string, id bigint, digest string, subroot string, root string, proof_sha256 string, folded_root string"
    )


def manifest(
    docs: DataFrame,
    current: dict[str, Column] | None = None,
    fields: tuple[str, ...] = FIELDS,
    id_col: str = "doc_id",
    group_col: str = "source",
) -> DataFrame:
    """Register all rows by the digests of their ``fields`` and verify them as they are now.

    ``current`` maps fields to what stands in their place now; without it the
    rows are unaltered.  Returns one row per input row: ``id_col``, leaf,
    subroot (of its group), root (of the dataset), proof_sha256, folded_root
    and verified.

    Ids must be whole numbers; a null id comes before all others, a null group
    before all others.  Equal rows are one leaf.  Of different rows that share
    an id and a group only one is in the tree, the others are not verified.
    """
    now = [(current or {}).get(f, F.col(f)) for f in fields]
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit(""))
    leaves = docs.select(
        tree.alias("tree"), F.coalesce(F.col(id_col).cast("bigint"), F.lit(NO_ID)).alias("id"),
        leaf_digest([F.col(f) for f in fields]).alias("digest"), leaf_digest(now).alias("current"),
    )
    return proved(leaves).select(
        F.nullif("id", F.lit(NO_ID)).alias(id_col), F.col("digest").alias("leaf"), "subroot", "root", "proof_sha256", "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )


def document_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, verified after half of them have lost their line breaks."""
    damaged = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    text = F.when(damaged, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    return manifest(table(spark, folder, "documents"), {"text": text})

"""Token-id files: canonical Huffman codes in blocks that decode independently."""

from __future__ import annotations

import heapq
import json
import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadscope.llm.storage import table, written
from roadscope.session import fresh_output_folder

END_ID = 1
LONGEST_CODE = 20  # bits; the decoding table has 2 ** LONGEST_CODE places
BLOCK_IDS = 1 << 17  # ids in a block, after which the next document starts a new one
CHECKPOINT_IDS = 1 << 9  # ids between two recorded bit offsets
MOST_PIECES = 800_000  # remembered at once by a Python worker
WHITE_SPACE = " \t\n\x0b\x0c\r"

ID_TYPE = np.uint16

BLOCK_SCHEMA = (
    "before bigint, doc_ids array<bigint>, sizes array<int>, n_ids bigint, offsets array<int>, payload binary"
)


class Remembered(dict):
    """Results of a function by argument, each computed once."""

    def __init__(self, function: Callable[[str], bytes]):
        super().__init__()
        self.function = function

    def __missing__(self, argument: str) -> bytes:
        self[argument] = result = self.function(argument)
        return result


class TextEncoder:
    """Token ids of whole texts by the tokenizers library.

    For texts of Latin letters, digits and signs, normalising and splitting is
    done here, as the tokenizer's file describes it, and the library's model
    encodes each distinct piece once.  Other texts, and those that may hold a
    special token, go through the whole library word by word.
    """

    CHARACTERS = [chr(c) for c in (*range(0x21, 0x7F), *range(0xA1, 0x130), *range(0x131, 0x180))]
    PLAIN = re.compile(f"[{re.escape(''.join(CHARACTERS))}{WHITE_SPACE}]*")
    STEPS = ["NFC", "Replace", "Lowercase"]

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_padding()
        self.tokenizer.no_truncation()
        settings = json.loads(spec)
        self.special = [t["content"].lower() for t in settings["added_tokens"]]
        split, _ = settings["pre_tokenizer"]["pretokenizers"]
        if [n["type"] for n in settings["normalizer"]["normalizers"]] != self.STEPS or split["type"] != "Split":
            raise ValueError("the tokenizer must drop white space, lower case and split by a pattern")
        pattern = split["pattern"]["Regex"]
        for kind in (r"\p{L}", r"\p{N}"):  # always within brackets, so the characters themselves can stand there
            pattern = pattern.replace(kind, "".join(c for c in self.CHARACTERS if regex.match(kind, c)))
        self.split = re.compile(pattern).findall
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        self.names = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in printable)}
        self.pieces, self.words = Remembered(self._piece), Remembered(self._word)

    def _piece(self, text: str) -> bytes:
        name = text if text.isascii() else text.encode().decode("latin-1").translate(self.names)
        return array("H", [t.id for t in self.tokenizer.model.tokenize(name)]).tobytes()

    def _word(self, text: str) -> bytes:
        return array("H", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        for known in (self.pieces, self.words):
            if len(known) > MOST_PIECES:
                known.clear()
        lower = text.lower()
        if self.PLAIN.fullmatch(text) and not any(t in lower for t in self.special):
            return b"".join(map(self.pieces.__getitem__, self.split(lower)))
        return b"".join(map(self.words.__getitem__, filter(None, re.split(f"[{WHITE_SPACE}]+", text))))


def token_ids(docs: DataFrame, tokenizer_path: str, end_id: int = END_ID, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, ids): every whole text's ids by the tokenizers library, then ``end_id``, as ``ID_TYPE`` in a binary.

    For tokenizers of at most 65,536 ids that drop white space and never join
    over it.  A Python worker keeps its copy of a broadcast value from task to
    task; the encoder is kept there with the pieces that it knows.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        spec = file.read()
    kept = docs.sparkSession.sparkContext.broadcast({})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = kept.value.get("encoder") or kept.value.setdefault("encoder", TextEncoder(spec))
        last = ID_TYPE(end_id).tobytes()
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                rows = batch.slice(start, 256)
                ids = [encoder.encode(t.as_py() or "") + last for t in rows.column(1)]
                yield pa.record_batch([rows.column(0), pa.array(ids, pa.binary())], names=["id", "ids"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id bigint, ids binary")


def id_counts(tokens: DataFrame) -> dict[int, int]:
    """How often each id occurs in all documents; at most one row per id of the vocabulary reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.bincount(np.frombuffer(b"".join(batch.column(0).to_pylist()), ID_TYPE))
            ids = np.flatnonzero(n)
            yield pa.record_batch([pa.array(ids), pa.array(n[ids])], names=["token", "n"])

    sums = tokens.select("ids").mapInArrow(run, "token bigint, n bigint").groupBy("token").agg(F.sum("n").alias("n"))
    return {r.token: r.n for r in sums.collect()}


def code_lengths(counts: dict[int, int], longest: int = LONGEST_CODE) -> dict[int, int]:
    """Huffman code length of each id, none above ``longest``; rare ids share the cost of the limit.

    If the tree is deeper than allowed, counts are halved (rounded up) until it fits.
    """
    if len(counts) > 1 << longest:
        raise ValueError(f"{len(counts)} ids do not fit codes of {longest} bits")
    if len(counts) == 1:
        return dict.fromkeys(counts, 1)
    while counts:
        parent: dict[int, int] = {}
        heap = [(n, i) for i, (_, n) in enumerate(sorted(counts.items()))]
        heapq.heapify(heap)
        for node in range(len(heap), 2 * len(heap) - 1):
            (a, left), (b, right) = heapq.heappop(heap), heapq.heappop(heap)
            parent[left] = parent[right] = node
            heapq.heappush(heap, (a + b, node))
        depth = {heap[0][1]: 0}
        for node in sorted(parent, reverse=True):
            depth[node] = depth[parent[node]] + 1
        lengths = {token: depth[i] for i, token in enumerate(sorted(counts))}
        if max(lengths.values()) <= longest:
            return lengths
        counts = {token: -(-n // 2) for token, n in counts.items()}
    return {}


def canonical_codes(lengths: dict[int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids in code order with their lengths and codes: the lengths alone determine the codes."""
    order = np.array(sorted(lengths, key=lambda t: (lengths[t], t)), np.int64)
    sizes = np.array([lengths[t] for t in order.tolist()], np.int64)
    longest = int(sizes.max(initial=0))
    ends = np.cumsum(np.int64(1) << (longest - sizes))
    return order, sizes, np.append(0, ends[:-1])[: len(order)] >> (longest - sizes)


class Encoder:
    """Packs ids into bits."""

    def __init__(self, lengths: dict[int, int]):
        order, sizes, codes = canonical_codes(lengths)
        self.sizes, self.codes = np.zeros((2, int(order.max(initial=0)) + 1), np.int64)
        self.sizes[order], self.codes[order] = sizes, codes

    def encode(self, ids: np.ndarray, every: int = CHECKPOINT_IDS) -> tuple[bytes, np.ndarray]:
        """The packed bits, and the bit offset of every ``every``-th id."""
        sizes = self.sizes[ids]
        starts = np.cumsum(sizes) - sizes
        aligned = (self.codes[ids] << (32 - sizes)).astype(">u4")
        bits = np.unpackbits(aligned.view(np.uint8).reshape(-1, 4), axis=1)
        bits = bits[np.arange(32, dtype=np.uint8) < sizes.astype(np.uint8)[:, None]]
        return np.packbits(bits).tobytes(), starts[::every]


class Decoder:
    """Looks up each next id in a table of all bit strings of the longest length."""

    def __init__(self, lengths: dict[int, int]):
        order, sizes, _ = canonical_codes(lengths)
        self.longest = int(sizes.max(initial=1))
        repeats = np.int64(1) << (self.longest - sizes)
        self.ids, self.sizes = np.repeat(order.astype(np.uint32), repeats), np.repeat(sizes, repeats)

    def decode(self, payload: bytes, offsets: np.ndarray, n_ids: int, every: int = CHECKPOINT_IDS) -> np.ndarray:
        """All ids of a block; the stretches between its recorded offsets are decoded side by side."""
        data = np.frombuffer(payload + bytes(8), np.uint8).astype(np.int64)
        words = data[:-3] << 24 | data[1:-2] << 16 | data[2:-1] << 8 | data[3:]
        at = offsets.astype(np.int64)
        found = np.zeros((every, len(at)), np.uint32)
        last = len(payload) * 8
        for row in found:
            entry = words[at >> 3] >> (32 - self.longest - (at & 7)) & ((1 << self.longest) - 1)
            row[:] = self.ids[entry]
            at = np.minimum(at + self.sizes[entry], last)
        return found.T.ravel()[:n_ids]


def write_token_files(tokens: DataFrame, out_dir: str) -> None:
    """Write (id, ids) to ``out_dir`` in ascending order of id: ``codes`` and ``blocks``.

    ``blocks`` is a Parquet table with one block per row: whole documents of
    at least ``BLOCK_IDS`` ids together, packed with one code for all blocks,
    the bit offset of every ``CHECKPOINT_IDS``-th id, and the number of ids
    before it in its range of documents.  A block can be
    decoded with ``codes`` alone.  Documents of equal id follow each other;
    null ids come first.
    """
    lengths = code_lengths(id_counts(tokens))
    spark = tokens.sparkSession
    spark.createDataFrame([*lengths.items()], "token bigint, bits int").coalesce(1).write.parquet(f"{out_dir}/codes")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(lengths)
        docs: list[int | None] = []
        parts: list[bytes] = []
        size = before = 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), ID_TYPE)
            payload, offsets = encoder.encode(ids)
            row = {"before": before, "doc_ids": docs, "sizes": [len(p) // ids.itemsize for p in parts],
                   "n_ids": len(ids), "offsets": offsets.tolist(), "payload": payload}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        schema = pa.schema([("before", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())),
                            ("n_ids", pa.int64()), ("offsets", pa.list_(pa.int32())), ("payload", pa.binary())])
        for batch in batches:
            for doc, ids in zip(batch.column(0).to_pylist(), batch.column(1)):
                docs.append(doc)
                parts.append(ids.as_py())
                size += len(parts[-1]) // ID_TYPE().itemsize
                if size >= BLOCK_IDS:
                    yield block()
                    before += size
                    docs, parts, size = [], [], 0
        if docs:
            yield block()

    ordered = tokens.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(run, BLOCK_SCHEMA).withColumn("part", F.spark_partition_id()).write.parquet(f"{out_dir}/blocks")


def read_token_files(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every document in the files: id, start (ids of all documents before it), ids (32-bit integers in a binary)."""
    lengths = {r.token: r.bits for r in spark.read.schema("token bigint, bits int").parquet(f"{out_dir}/codes").collect()}
    blocks = spark.read.schema(f"{BLOCK_SCHEMA}, part int").parquet(f"{out_dir}/blocks")
    # One row per range of ids that was written: as many as that job had partitions.
    parts = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                ids = decoder.decode(row["payload"], np.array(row["offsets"]), row["n_ids"])
                ends = np.cumsum(row["sizes"], dtype=np.int64)
                begins = ends - row["sizes"]
                own = [ids[a:b].tobytes() for a, b in zip(begins.tolist(), ends.tolist())]
                columns = [pa.array(row["doc_ids"], pa.int64()), pa.array(begins + row["start"]), pa.array(own, pa.binary())]
                yield pa.record_batch(columns, names=["id", "start", "ids"])

    located = blocks.join(F.broadcast(starts), "part").withColumn("start", F.col("start") + F.col("before"))
    return located.mapInArrow(run, "id bigint, start bigint, ids binary")


def document_token_files(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write the ids of all documents to token files and describe what the files hold."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    out_dir = fresh_output_folder(spark, "token-files")
    write_token_files(written(token_ids(table(spark, folder, "documents"), path), "token-ids"), out_dir)
    return read_token_files(spark, out_dir).select(
        F.col("id").alias("doc_id"), "start", (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )

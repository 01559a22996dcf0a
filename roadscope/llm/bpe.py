"""Byte-level BPE encoding in batched merge rounds, and decoding."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadscope.llm.pieces import byte_vocabulary, character_kinds, cut, in_batches
from roadscope.llm.storage import table

MOST_PIECES = 300_000  # remembered at once by a task
NONE = np.iinfo(np.int32).max


class MergeTable:
    """The merges of a vocabulary as sorted pair keys, with the rank and the resulting token of each."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        first = {}
        for rank, (a, b) in enumerate(merges):
            first.setdefault(vocabulary[a] << 32 | vocabulary[b], (rank, vocabulary[a + b]))
        self.keys = np.array(sorted(first), np.int64)
        self.ranks, self.merged = np.array([first[k] for k in self.keys.tolist()], np.int32).reshape(-1, 2).T
        self.bytes = np.array([vocabulary[bytes((b,))] for b in range(256)], np.int32)

    def encode(self, words: list[bytes]) -> list[bytes]:
        """The token ids of each word as little-endian 32-bit integers.

        The symbols of all words lie in one array.  Each round looks up every
        adjacent pair, finds the lowest rank in each word and merges that pair
        wherever it occurs there; words without a known pair are done.
        """
        done = [b""] * len(words)
        symbols = self.bytes[np.frombuffer(b"".join(words), np.uint8)]
        owner = np.repeat(np.arange(len(words)), [len(w) for w in words])
        while len(symbols):
            pairs = symbols[:-1].astype(np.int64) << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.keys, pairs), len(self.keys) - 1)
            known = (self.keys[at] == pairs) & (owner[:-1] == owner[1:])
            ranks = np.append(np.where(known, self.ranks[at], NONE), NONE)
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.append(starts, len(owner)))
            lowest = np.minimum.reduceat(ranks, starts)
            finished = lowest == NONE
            for i, a, n in zip(owner[starts[finished]].tolist(), starts[finished].tolist(), sizes[finished].tolist()):
                done[i] = symbols[a : a + n].tobytes()
            hits = np.flatnonzero((ranks != NONE) & (ranks == np.repeat(lowest, sizes)))
            # Equal pairs may overlap, as in "aaa": within a run of adjacent hits every second one merges.
            run = np.flatnonzero(np.diff(hits, prepend=-2) != 1)
            offset = np.arange(len(hits)) - np.repeat(run, np.diff(np.append(run, len(hits))))
            hits = hits[offset % 2 == 0]
            symbols[hits] = self.merged[at[hits]]
            keep = np.repeat(~finished, sizes)
            keep[hits + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return done


class Encoder:
    """Token ids of texts; the pieces met so far are remembered."""

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]], special: dict[str, int], kinds: np.ndarray):
        self.merges, self.special, self.kinds = MergeTable(vocabulary, merges), special, kinds
        self.specials = re.compile("(" + "|".join(map(re.escape, special)) + ")" if special else r"((?!))")
        self.known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text."""
        split = [self.specials.split(t) for t in texts]
        # Every second segment is a special token: it is known as a whole and needs no cutting.
        pieces, each = cut([s for segments in split for s in segments[::2]], self.kinds)
        if len(self.known) > MOST_PIECES:
            self.known.clear()
        new = [*{p for p in pieces if p not in self.known}]
        self.known.update(zip(new, self.merges.encode([p.encode("utf-8", "replace") for p in new])))
        ends, first, found = iter(np.cumsum(each).tolist()), 0, []
        for segments in split:
            ids = []
            for i, segment in enumerate(segments):
                if i % 2:
                    ids.append(np.int32(self.special[segment]).tobytes())
                else:
                    last = next(ends)
                    ids += map(self.known.__getitem__, pieces[first:last])
                    first = last
            found.append(np.frombuffer(b"".join(ids), np.int32))
        return found


class Decoder:
    """Texts of token ids."""

    def __init__(self, vocabulary: dict[bytes, int], special: dict[str, int]):
        names = {i: b for b, i in vocabulary.items()} | {i: t.encode() for t, i in special.items()}
        self.names = [names.get(i, b"") for i in range(max(names, default=-1) + 1)]

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.names.__getitem__, ids)).decode("utf-8", "replace")


def _encoded_parts(batches: Iterator[pa.RecordBatch], encoder: Encoder) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    """Ids of documents and of their tokens, for a bounded amount of text at a time."""
    for batch in batches:
        sizes = pc.fill_null(pc.utf8_length(batch.column(1)), 0).to_pylist()
        for part in in_batches(sizes):
            rows = batch.slice(part.start, part.stop - part.start)
            yield rows.column(0), encoder.encode([t or "" for t in rows.column(1).to_pylist()])


def encoded(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The token ids of every whole text under a byte-level BPE tokenizer file.

    No begin or end tokens are added; strings of special tokens inside a text
    become those tokens.  A null text counts as empty and has no ids.  Returns
    one row per input row, (``id_col``, ids); other columns are ignored.
    """
    vocabulary, merges, special = byte_vocabulary(tokenizer_path)
    kinds = character_kinds()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs_ids, ids in _encoded_parts(batches, Encoder(vocabulary, merges, special, kinds)):
            offsets = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([np.empty(0, np.int32), *ids])))
            yield pa.record_batch([docs_ids, lists], names=["id", "ids"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id bigint, ids array<int>").withColumnRenamed("id", id_col)


def decoded(tokens: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """``tokens`` with the column ``text`` that its ids stand for, special tokens included.

    A column ``text`` that ``tokens`` already has is replaced.
    Bytes that are no valid UTF-8 become U+FFFD; null ids give a null text; an
    id outside the vocabulary is an error.
    """
    vocabulary, _, special = byte_vocabulary(tokenizer_path)
    tokens = tokens.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(vocabulary, special)
        for batch in batches:
            lists = batch.column(batch.schema.get_field_index(ids_col))
            texts = [decoder.decode(ids.values.to_pylist()) if ids.is_valid else None for ids in lists]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema)
    return tokens.mapInArrow(run, f"{schema}, text string")


def round_trip(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Count and digests of every document's token ids and of the text decoded from them.

    As :func:`encoded` and :func:`decoded` in one pass, so that ids and texts
    need not leave the task that made them.
    """
    vocabulary, merges, special = byte_vocabulary(tokenizer_path)
    kinds = character_kinds()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoder = Decoder(vocabulary, special)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for docs_ids, ids in _encoded_parts(batches, Encoder(vocabulary, merges, special, kinds)):
            rows = []
            for own in ids:
                own = own.tolist()
                rows.append((len(own), digest(",".join(map(str, own))), digest(decoder.decode(own))))
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows), (pa.int64(), pa.string(), pa.string()))]
            yield pa.record_batch([docs_ids, *columns], names=["id", "n_tokens", "ids_sha256", "decoded_sha256"])

    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    schema = "id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token round trip of every document."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return round_trip(table(spark, folder, "documents"), path)

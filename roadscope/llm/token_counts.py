"""Token counts from a tokenizer compiled into a finite-state transducer."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadscope.llm.pieces import byte_vocabulary, character_kinds, cut, in_batches
from roadscope.llm.storage import table

TOKEN_LIMIT = 1024
MOST_PIECES = 1_000_000  # remembered at once by a task


class TokenCounter(dict):
    """Number of tokens by piece, counted by a transducer that is compiled as far as texts reach.

    After any prefix of a piece, its encoding ends in exactly one token: the
    one that ends there and does not merge with the token before it.  A state
    holds the token starts still open at this point: the bytes since then, the
    token before, and how many tokens fewer had been emitted.  Reading a byte
    leads to one next state and is annotated with the change in the number of
    emitted tokens, so a piece's count is a sum along its path.
    """

    def __init__(self, vocabulary: dict[bytes, int], merges: list[tuple[bytes, bytes]]):
        super().__init__()
        self.parts = {vocabulary[a + b]: (vocabulary[a], vocabulary[b]) for a, b in reversed(merges)}
        self.merges = {(vocabulary[a], vocabulary[b]): rank for rank, (a, b) in reversed([*enumerate(merges)])}
        self.edges: tuple[dict, dict] = ({}, {})
        self.tokens = {text: i for text, i in vocabulary.items() if self.whole(i)}
        self.prefixes = {text[:n] for text in self.tokens for n in range(1, len(text))}
        self.joins: dict[tuple[int, int], bool] = {}
        self.states: list[tuple] = [((b"", -1, 0),)]
        self.numbers = {self.states[0]: 0}
        self.steps: dict[int, tuple[int, int]] = {}

    def edge(self, token: int, side: int) -> list[tuple[int, float]]:
        """The token and its outermost parts on one side, each with the rank at which it is merged away."""
        known = self.edges[side].get(token)
        if known is None:
            known = [(token, float("inf"))]
            while known[-1][0] in self.parts:
                parts = self.parts[known[-1][0]]
                known.append((parts[side], self.merges[parts]))
            self.edges[side][token] = known
        return known

    def merge_across(self, left: int, right: int, before: float = float("inf")) -> bool:
        """Whether two adjacent tokens would have merged over their boundary, at a rank below ``before``."""
        for a, a_gone in self.edge(left, 1):
            for b, b_gone in self.edge(right, 0):
                rank = self.merges.get((a, b))
                # Of overlapping equal pairs, the left one merges first.
                if rank is not None and rank < before and rank < a_gone and rank <= b_gone:
                    return True
        return False

    def whole(self, token: int) -> bool:
        """Whether the token's own bytes are encoded as this token."""
        return token not in self.parts or not self.merge_across(*self.parts[token], self.merges[self.parts[token]])

    def compiled(self, state: int, byte: int) -> tuple[int, int]:
        """The step from a state on a byte: next state, change in emitted tokens."""
        open_now, added, last = [], 0, -1
        for text, before, fewer in self.states[state]:
            text += bytes((byte,))
            token = self.tokens.get(text)
            if token is not None:
                pair = (before, token)
                if pair not in self.joins:
                    self.joins[pair] = before >= 0 and self.merge_across(before, token)
                if not self.joins[pair]:
                    last, added = token, fewer + 1
            if text in self.prefixes:
                open_now.append((text, before, fewer))
        key = (*((t, b, fewer - added) for t, b, fewer in open_now), (b"", last, 0))
        if key not in self.numbers:
            self.numbers[key] = len(self.states)
            self.states.append(key)
        self.steps[state << 8 | byte] = step = (self.numbers[key], added)
        return step

    def __missing__(self, piece: str) -> int:
        state = total = 0
        steps = self.steps
        for byte in piece.encode("utf-8", "replace"):
            state, added = steps.get(state << 8 | byte) or self.compiled(state, byte)
            total += added
        self[piece] = total
        return total


def token_counts(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The number of tokens of every text under a byte-level BPE tokenizer file.

    Counts are those of encoding the whole text without begin or end tokens;
    the strings of special tokens inside a text count as one token each.  A
    null text counts as empty and has none.  Returns one row per input row:
    ``id_col``, n_bytes (UTF-8), n_tokens; other columns are ignored.
    """
    vocabulary, merges, special = byte_vocabulary(tokenizer_path)
    kinds = character_kinds()
    specials = re.compile("|".join(map(re.escape, special)) or r"(?!)")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = TokenCounter(vocabulary, merges)
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            totals = []
            for part in in_batches([*map(len, texts)]):
                split = [specials.split(t) for t in texts[part]]
                pieces, each = cut([s for segments in split for s in segments], kinds)
                tokens = np.fromiter(map(counts.__getitem__, pieces), np.int64, len(pieces))
                ends = np.cumsum(each)[np.cumsum([len(s) for s in split], dtype=np.int64) - 1]
                totals += (np.diff(np.append(0, np.cumsum(tokens))[ends], prepend=0) + [len(s) - 1 for s in split]).tolist()
                if len(counts) > MOST_PIECES:
                    counts.clear()
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(totals, pa.int64())], names=["id", "n_bytes", "n_tokens"])

    text = F.col(text_col)
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), text.alias("text"), size.alias("n_bytes"))
    return rows.mapInArrow(run, "id bigint, n_bytes bigint, n_tokens bigint").withColumnRenamed("id", id_col)


def document_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of ``TOKEN_LIMIT``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = token_counts(table(spark, folder, "documents"), path)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)

"""Token counts, encoding and decoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import os
import random

import pytest
from tokenizers import Tokenizer

from roadscope.llm import bpe, token_counts
from roadscope.llm.pieces import character_kinds, cut
from tests.llm.helpers import SCHEMA, documents


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def odd_texts() -> list[str | None]:
    """Made-up texts of letters, signs, spaces, endings, special strings and rare characters."""
    rng = random.Random(3)
    parts = ["'s", "'re", "'ll", "'", "''", " '", "a", "the", " the", "ing", "  ", "\n", "\t", " ", "　", "\x1c", "\x85", "é", "漢字", "ß",
             "1", "2024", "½", "!", "...", "<|endoftext|>", "<|endof", "\0", "😀", "aaaa", "'T", "́", "tion", "zq", "Xx", "-", "_"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(3000)]
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", rng.choices([1, 9], k=26), k=rng.randrange(1, 30))) for _ in range(3000)]
    return [None, "", " ", "\n\n", "a" * 20_001, "ab" * 9000, "x y " * 50_000, " ".join(words), "".join(words[:800]), *texts]


def test_pieces_follow_the_pattern():
    import regex

    space = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
    pattern = regex.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?[^{space}\p{{L}}\p{{N}}]+|[{space}]+(?![^{space}])|[{space}]+"
    )
    texts = [t for t in odd_texts() if t is not None]
    pieces, each = cut(texts, character_kinds())
    assert pieces == [p for t in texts for p in pattern.findall(t)]
    assert each.tolist() == [len(pattern.findall(t)) for t in texts]


def test_counts_and_ids_equal_the_library(spark, path):
    texts = odd_texts()
    library = Tokenizer.from_file(path)
    ids = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    docs = documents(spark, texts)
    counts = {r.doc_id: (r.n_bytes, r.n_tokens) for r in token_counts.token_counts(docs, path).collect()}
    assert counts == {i: (len((t or "").encode()), len(ids[i])) for i, t in enumerate(texts)}
    encoded = bpe.encoded(docs, path)
    assert {r.doc_id: r.ids for r in encoded.collect()} == dict(enumerate(ids))
    trips = {r.doc_id: tuple(r[1:]) for r in bpe.round_trip(docs, path).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert trips == {i: (len(x), digest(",".join(map(str, x))), digest(library.decode(x, skip_special_tokens=False))) for i, x in enumerate(ids)}


def test_decoding_any_ids(spark, path):
    rng = random.Random(4)
    ids = [[rng.randrange(50257) for _ in range(20)] for _ in range(200)]
    library = Tokenizer.from_file(path)
    rows = spark.createDataFrame([(x,) for x in [*ids, [], None]], "ids array<int>")
    got = [r.text for r in bpe.decoded(rows, path).collect()]
    assert got == [*(library.decode(x, skip_special_tokens=False) for x in ids), "", None]


def test_decoding_replaces_a_text_column(spark, path):
    rows = spark.createDataFrame([("before", [64, 65], 1)], "text string, ids array<int>, n int")
    got = bpe.decoded(rows, path)
    assert got.columns == ["ids", "n", "text"] and got.first().text == Tokenizer.from_file(path).decode([64, 65])


def test_empty_tables(spark, path):
    empty = spark.createDataFrame([], SCHEMA)
    assert token_counts.token_counts(empty, path).count() == 0
    assert bpe.round_trip(empty, path).count() == 0

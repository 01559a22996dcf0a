"""Exact and near duplicates against brute force on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import xxhash
from pyspark.sql import functions as F

from roadscope.llm import exact_dedup, simhash
from roadscope.llm.components import components
from tests.llm.helpers import SCHEMA, documents

TEXTS = [None, "", " \n", "a b", "ab", "a  b", "b a", "ab", "é x", "éx", "long " * 30_000, "long" * 30_000, "a b"]


def expected_groups(texts):
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", t or ""), []).append((-len(t or ""), i))
    return {
        i: (min(g)[1], len(g), i == min(g)[1], hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, i in g
    }


def test_equal_texts_form_groups_and_the_longest_stays(spark):
    got = exact_dedup.duplicate_groups(documents(spark, TEXTS)).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected_groups(TEXTS)


def test_texts_that_share_a_hash_are_told_apart(spark):
    got = exact_dedup.duplicate_groups(documents(spark, TEXTS), hashed=lambda text: F.lit(b"same")).collect()
    assert {r[0]: tuple(r[1:]) for r in got} == expected_groups(TEXTS)


def test_empty_table_and_copies_removed(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_dedup.duplicate_groups(empty).count() == 0
    assert simhash.near_duplicate_groups(empty).count() == 0
    left = exact_dedup.without_copies(documents(spark, TEXTS))
    assert left.columns == documents(spark, []).columns
    assert {r.doc_id for r in left.collect()} == {i for i, x in expected_groups(TEXTS).items() if x[2]}


def slow_fingerprint(text):
    words = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", words)
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def slow_components(prints, max_bits):
    root = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= max_bits:
                    root[i] = root[j] = min(root[i], root[j])
    return root


def near_texts():
    rng = random.Random(5)
    words = [f"W{i}é" for i in range(300)]
    texts = [None, "", "one", "One", "two words", "ONE\x0btwo  three\n four", "one two three four"]
    for _ in range(6):
        base = rng.choices(words, k=400)
        for _ in range(4):
            copy = list(base)
            copy[rng.randrange(400)] = "changed"
            texts.append(" ".join(copy))
    return texts


def test_repeated_ids_lose_no_text_and_keep_no_copy(spark):
    base = [f"word{i}" for i in range(300)]
    near, other = " ".join([*base, "end"]), " ".join(f"other{i}" for i in range(50))
    rows = [(1, " ".join(base)), (2, near), (2, other), (2, other), (3, other), (1, " ".join(base)), (None, "no id"), (None, "no id")]
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in rows], "doc_id bigint, text string, copies int, keep_id string")
    left = exact_dedup.without_copies(docs)
    key = lambda r: (r[0] or 0, r[1])
    assert left.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in left.collect()), key=key) == sorted({*rows} - {(3, other)}, key=key)
    left = simhash.one_per_group(docs.where("doc_id is not null"))
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, " ".join(base)), (2, other)]
    assert simhash.one_per_group(docs).where("doc_id is null").count() == 2


def test_near_duplicates_match_brute_force(spark):
    texts = near_texts()
    prints = [slow_fingerprint(t) for t in texts]
    root = slow_components(prints, 4)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_groups(documents(spark, texts)).collect()}
    assert got == {i: (f"{p:016x}", root[i]) for i, p in enumerate(prints)}
    assert len(set(root)) < len(texts) - 10
    left = simhash.one_per_group(documents(spark, texts))
    assert {r.doc_id for r in left.collect()} == set(root)


def test_tiles_connect_what_all_pairs_connect(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    prints = np.unique(np.concatenate([base[:, None] ^ (np.uint64(1) << rng.integers(0, 64, (12, 9), dtype=np.uint64)), base[:, None]], axis=1))
    prints = np.sort(prints.view(np.int64)).tolist()
    links = simhash.near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint"), max_bits=2, tile=5)
    found = {r.node: r.component for r in components(links).collect()}
    assert [found.get(p, p) for p in prints] == [prints[i] for i in slow_components([p % 2**64 for p in prints], 2)]


def test_large_tiles_skip_no_near_pair():
    rng = np.random.default_rng(2)
    left = rng.integers(0, 1 << 63, 5000, dtype=np.uint64)
    right = np.concatenate([left[:50] ^ np.uint64(0b1011), rng.integers(0, 1 << 63, 5000, dtype=np.uint64)])
    nodes, roots = simhash.tile_links(left, right, 4)
    assert set(zip(roots.tolist(), nodes.tolist())) >= {(i, 5000 + i) for i in range(50)}


def test_components_of_chains_and_hubs(spark):
    chain = [(i, i + 1) for i in range(100, 140)]
    hub = [(7, i) for i in range(200, 260)] + [(200, 200), (7, 7), (None, 3)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain + hub, "x bigint, y bigint")).collect()}
    assert got == {i: 100 for i in range(101, 141)} | {i: 7 for i in range(200, 260)}

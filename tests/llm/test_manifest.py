"""The Merkle manifest against one built by hand from small made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from roadscope.llm import manifest
from tests.llm.helpers import SCHEMA

H = lambda text: sha256(text.encode()).hexdigest()


def leaf(*fields) -> str:
    return H("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def by_hand(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """Root of consecutive nodes, and what stands before and after each one's path."""
    paths, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, p in zip(paths, place):
            path.append(("".join(nodes[p - p % 3 : p]), "".join(nodes[p + 1 : p - p % 3 + 3])))
        nodes, place = [H("".join(nodes[i : i + 3])) for i in range(0, len(nodes), 3)], [p // 3 for p in place]
    return nodes[0], paths


def expected(rows: list[tuple]) -> dict:
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[3] is not None, (r[3] or "").encode(), r[0])):
        groups.setdefault(row[3], []).append(row)
    trees = {g: by_hand([leaf(r[0], r[3], r[2], r[4], r[1]) for r in members]) for g, members in groups.items()}
    root, tops = by_hand([subroot for subroot, _ in trees.values()])
    found = {}
    for (group, (subroot, paths)), top in zip(trees.items(), tops):
        for row, path in zip(groups[group], paths):
            folded = leaf(row[0], group, row[2], row[4], row[1] and row[1].replace("x", ""))
            for before, after in path + top:
                folded = H(before + folded + after)
            found[row[0]] = (leaf(row[0], group, row[2], row[4], row[1]), subroot, root, H("".join(b + a for b, a in path + top)), folded, folded == root)
    return found


@pytest.mark.parametrize("height", [8, 2])
def test_every_row_is_proved(spark, monkeypatch, height):
    # With low blocks, the larger groups take several stages.
    monkeypatch.setattr(manifest, "HEIGHT", height)
    monkeypatch.setattr(manifest, "BLOCK", 3**height)
    groups = [None, "", "b", "é", "a"] + [f"g{i}" for i in range(25)] if height == 2 else [None, "b"]
    rows = [(i * 37 - 3000, ["x y", None, "", "plain", "é𝒳x"][i % 5], None if i % 7 else "en", groups[0 if i < 90 else i % len(groups)], i % 4 or None) for i in range(150)]
    docs = spark.createDataFrame([(*r, "id", "content", "fp") for r in rows], SCHEMA)
    got = manifest.manifest(docs, {"text": F.replace("text", F.lit("x"), F.lit(""))}).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == expected(rows)
    assert {r.verified for r in got} == {True, False}


def test_repeated_and_missing_ids(spark):
    rows = [(1, "a", None, "s", 1), (1, "a", None, "s", 1), (1, "b", None, "s", 1), (None, "c", None, "s", 1), (None, None, None, None, None)]
    got = manifest.manifest(spark.createDataFrame([(*r, "", "", "") for r in rows], SCHEMA)).collect()
    assert len(got) == 5 and len({r.root for r in got}) == 1
    assert sum(r.verified for r in got if r.doc_id is None) == 2
    same = [r.verified for r in got if r.doc_id == 1 and r.leaf == leaf(1, "s", None, 1, "a")]
    other = [r.verified for r in got if r.doc_id == 1 and r.leaf == leaf(1, "s", None, 1, "b")]
    assert same[0] == same[1] != other[0]
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).count() == 0

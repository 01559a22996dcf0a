"""Copied workbooks, acceptance, map tiles and length quantiles on made-up rows."""

from __future__ import annotations

import glob
import random

from roadscope.operators.acceptance import next_inventory
from roadscope.operators.copies import copied_workbooks
from roadscope.plans import pending


def test_every_pair_of_copies_is_found(spark):
    rng = random.Random(9)
    books = {f"b{i}": set(rng.choices(range(60), [60 / (m + 1) for m in range(60)], k=rng.randrange(1, 14))) for i in range(60)}
    books["b60"], books["b61"] = set(books["b3"]), set(range(100, 140)) | books["b3"]
    sets = spark.createDataFrame([(b, m) for b, held in books.items() for m in held], "file_name string, measurement int")
    for share in (0.0, 0.3, 0.5, 0.8, 1.0):
        expected = {
            (a, b, len(books[a]), len(books[a] & books[b])) for a in books for b in books
            if a != b and len(books[a] & books[b]) >= max(1, round(share * len(books[a]), 9))
        }
        assert {tuple(r) for r in copied_workbooks(sets, share).collect()} == expected


def test_accepted_rows_replace_the_segments_they_measure(spark):
    schema = "row_id int, file_name string, regency string, district string, village string, segment_name string, pavement string"
    published = spark.createDataFrame([
        (1, "z", "R", "D", "V", "s1", "Aspal"), (2, "z", "R", "D", "V", "s2", "Aspal"), (3, "z", "R", "D", "V", None, None),
    ], schema)
    accepted = spark.createDataFrame([
        (1, "a", "R", "D", "V", "s1", "ASPAL "), (2, "b", "R", "D", "V", "s1", "as pal"), (3, "b", "R", "D", "V", "s1", "x"),
        (4, "a", "R", "D", "V", None, None),
    ], schema)
    got = {(r.pending, r.row_id, r.pavement) for r in next_inventory(published, accepted).collect()}
    assert got == {(False, 2, "Aspal"), (False, 3, None), (True, 2, "Aspal"), (True, 3, "x"), (True, 4, None)}
    assert next_inventory(published, accepted.limit(0)).count() == 3

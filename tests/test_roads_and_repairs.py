"""Connected roads, matched area names and the repair plan against plain Python on made-up rows."""

from __future__ import annotations

import itertools
import math
import random

import pytest

from roadscope.operators.area_names import matched_areas, similar_names
from roadscope.operators.repairs import repair_plan

ROAD_SCHEMA = "row_id bigint, total_m double, start_lat double, start_lng double, end_lat double, end_lng double"


def metres(a: tuple[float, float], b: tuple[float, float]) -> float:
    (lat, lng), (lat2, lng2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat) / 2) ** 2 + math.cos(lat) * math.cos(lat2) * math.sin((lng2 - lng) / 2) ** 2
    return 2 * 6371000.0 * math.asin(math.sqrt(h))


def roads_by_hand(rows: list[tuple], gap: float) -> dict[int, tuple]:
    """Every row compared with every other one."""
    ends = {r[0]: [(r[2], r[3]), (r[4], r[5])] for r in rows}
    road = {i: i for i in ends}
    for a, b in itertools.combinations(ends, 2):
        if road[a] != road[b] and any(metres(p, q) <= gap for p in ends[a] for q in ends[b]):
            low, high = sorted((road[a], road[b]))
            road = {i: low if r == high else r for i, r in road.items()}
    whole = {r: [x for x in rows if road[x[0]] == r] for r in set(road.values())}
    return {i: (r, len(whole[r]), sum(x[1] or 0 for x in whole[r])) for i, r in road.items()}


@pytest.fixture(scope="module")
def crowded_rows() -> list[tuple]:
    """Short segments in a small square: points on and beside cell borders, shared ends, repeated rows, a long chain."""
    rng = random.Random(7)
    points = [(-6.9 + rng.randrange(60) * 0.0001, 107.6 + rng.randrange(60) * 0.0001) for _ in range(260)]
    rows = [(*a, *b) for a, b in zip(points[::2], points[1::2])]
    rows += [(-8.5, 109.5 - i * 0.0003, -8.5, 109.5 - i * 0.0003 - 0.0001) for i in range(25)]
    rows += [rows[0], rows[1], (*rows[2][2:], *rows[2][:2]), (-5.0, 105.5, -5.0, 105.5)]
    return [(i * 3, rng.choice([None, 10.0, 2.5]), *r) for i, r in enumerate(rows)]


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row = list(itertools.accumulate(
            range(1, len(b) + 1), lambda left, j: min(left + 1, row[j] + 1, row[j - 1] + (x != b[j - 1])), initial=i
        ))
    return row[-1]


def test_every_name_within_two_edits_is_found(spark):
    rng = random.Random(3)
    known = sorted({"".join(rng.choices("ABÉ𝒳", k=rng.randrange(0, 9))) for _ in range(150)} | {"LONG" * 300})
    typed = sorted({"".join(rng.choices("ABÉ𝒳", k=rng.randrange(0, 11))) for _ in range(150)} | {"a b", "LONG" * 299 + "LO"})
    pairs = similar_names(
        spark.createDataFrame([("P", t) for t in typed] + [("Q", "AB")], "parent string, typed string"),
        spark.createDataFrame([("P", k) for k in known], "parent string, known string"), ["parent"],
    )
    key = lambda name: name.upper().replace(" ", "")
    expected = {(t, k, edits(key(t), k)) for t in typed for k in known if abs(len(t) - len(k)) <= 4 and edits(key(t), k) <= 2}
    assert len(expected) > 500
    assert sorted((r.typed, r.known, r.edits) for r in pairs.collect()) == sorted(expected)


def test_areas_are_matched_from_the_top_down(spark):
    # Made-up areas: the village OAK exists under both districts.
    known = [("NORTH", "ELMTOWN", "OAK")] * 2 + [("NORTH", "ELMTOWN", "OAR"), ("NORTH", "PINEHILL", "OAK"), ("NORTH", None, "ASH")]
    typed = [("Nort h", "ELMTOWN", "OAX"), ("NORTH", "PINHIL", "OAR"), ("NORTH", "ASHFORD", "OAK"), ("SOUTHEAST", "ELMTOWN", "OAK"),
             ("NORTH", None, "OAK"), ("NORTH", "ELMTOWN", "OAX")]
    schema = "regency string, district string, village string"
    got = matched_areas(spark.createDataFrame(typed, schema), spark.createDataFrame(known, schema)).collect()
    assert sorted(map(tuple, got), key=str) == sorted([
        ("Nort h", "ELMTOWN", "OAX", "NORTH", "ELMTOWN", "OAK", 1),
        ("NORTH", "ELMTOWN", "OAX", "NORTH", "ELMTOWN", "OAK", 1),
        ("NORTH", "PINHIL", "OAR", "NORTH", "PINEHILL", "OAK", 3),
        ("NORTH", "ASHFORD", "OAK", "NORTH", None, None, 0),
        ("SOUTHEAST", "ELMTOWN", "OAK", None, None, None, 0),
    ], key=str)


def test_repairs_are_a_greedy_choice_by_length(spark):
    rng = random.Random(5)
    names = {"A": "A", "B": "b ", "C": "C", "D": "D"}
    rows = [(i, i, rng.choice("ABCD"), "d", "v", f"s{i}", rng.choice([None, 0.0, 10.0, 10.0, 10.0, 7.5, rng.randrange(90) / 2])) for i in range(400)]
    rows += [(1000 + r[0], 1000, *r[2:]) for r in rows[:50]]  # typed twice
    rows += [(2000, 1, "C", "d", "v", "huge", 1e300), (2001, 1, None, "d", "v", "nowhere", 50.0)]
    budgets = [("A", 2027, 4_000_000), ("A", 2027, 900_000), ("A", 2028, None), ("A", 2029, 30_000_000), ("b ", 2028, 10**12), ("C", 2027, 10**12)]
    plan = repair_plan(
        spark.createDataFrame(rows, "row_id bigint, sheet_row int, regency string, district string, village string, segment_name string, severe_m double"),
        spark.createDataFrame(budgets, "regency string, budget_year int, budget_idr bigint"), 10_001,
    )
    expected = {}
    for regency, budget_name in names.items():
        spent = 0
        once = [r for r in rows[:400] + rows[450:] if r[2] == regency and (r[6] or 0) > 0]
        for row in sorted(once, key=lambda r: (-r[6], r[0])):
            spent += int(row[6] * 10_001)
            money = 0
            for year in (2027, 2028, 2029):
                money += sum(b[2] or 0 for b in budgets if b[0] == budget_name and b[1] == year)
                if money >= spent:
                    expected[row[0]] = (int(row[6] * 10_001), spent, year)
                    break
    got = {r.row_id: (r.cost_idr, r.running_cost_idr, r.planned_year) for r in plan.collect()}
    assert got == expected and {y for *_, y in got.values()} == {2027, 2028, 2029} and 2000 not in got

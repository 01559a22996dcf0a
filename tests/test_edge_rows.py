"""Golden results on the eight hand-made edge rows, worked out by hand."""

from __future__ import annotations

import pytest

from pyspark.sql import functions as F

from roadscope.operators import costs, facets, geo
from roadscope.operators.numbering import number_rows
from roadscope.operators.selection import Selection, filter_segments
from roadscope.sources.inventory import typed_inventory

from .conftest import rows_of
from .edge_rows import edge_segment_rows, edge_workbook_files


@pytest.fixture(scope="module")
def inv(spark):
    return typed_inventory(edge_segment_rows(spark)).cache()


def test_repair_costs_truncate_toward_zero(inv):
    got = {(r[0], r[1]): r[4] for r in rows_of(costs.repair_costs(inv))}
    assert got[("light", "asphalt")] == 157412500
    assert got[("light", "concrete")] == 382287500
    assert got[("light", "paving")] == 71960000
    assert got[("moderate", "concrete")] == 340000000
    assert got[("severe", "paving")] == 152000000
    one = {(r[0], r[1]): r[4] for r in rows_of(costs.repair_costs(inv, {"asphalt": 1}))}
    assert one[("light", "asphalt")] == 449


def test_map_keeps_only_fully_located_rows(spark, inv):
    feats = geo.map_features(inv, edge_workbook_files(spark)).orderBy("row_id").collect()
    assert [r.row_id for r in feats] == [1, 2, 5, 6]
    assert feats[0].directions_url == "https://www.google.com/maps/dir/-6.5,107.25/-6.75,107.5"
    assert feats[0].geometry == [[107.25, -6.5], [107.5, -6.75]]
    assert feats[0].length_m == 1000  # no popup length header, so the declared length
    center = geo.map_center(inv).first()
    assert (center.center_lat, center.center_lng) == (-6.75, 107.5)
    assert geo.map_center(filter_segments(inv, Selection(district="EAST"))).count() == 0


def test_option_menus_follow_the_immediate_parent_only(inv):
    rows = rows_of(facets.option_menus(inv, regency="ALPHA", district="NORTH"))
    villages = sorted(v for f, v in rows if f == "village")
    assert villages == ["ELM", "OAK", "PINE"]  # PINE lies in BETA, yet district NORTH lists it
    districts = sorted(v for f, v in rows if f == "district")
    assert districts == ["NORTH", "SOUTH"]
    assert sorted(v for f, v in rows if f == "regency") == ["ALPHA", "BETA"]


def test_exact_pavement_match_and_file_order_numbering(inv):
    rows = number_rows(filter_segments(inv, Selection(pavement="ASPAL")), "row_id").orderBy("row_no").collect()
    assert [(r.row_no, r.row_id) for r in rows] == [(1, 1), (2, 5)]


def test_very_large_cells_stop_no_total(spark):
    from roadscope.functions.numbers import as_length, exact_sum, parse_number
    from roadscope.functions.text import format_quantity
    from roadscope.operators.costs import cost_of

    cells = spark.createDataFrame([("1e30",), ("2.5",), ("12\n",), ("12\r",)], "cell string").select(parse_number("cell").alias("m"))
    assert [r.m for r in cells.collect()] == [1e30, 2.5, None, None]
    got = cells.agg(
        as_length(exact_sum("m")).alias("total"),
        F.max(format_quantity(F.lit(1e19))).alias("text"),
        F.max(cost_of(F.lit(1e14), F.lit(850000))).alias("cost"),
    ).first()
    assert tuple(got) == (1e30 + 2.5, "10,000,000,000,000,000,000", None)

"""Number parsing and display text against Python's own behaviour."""

from __future__ import annotations

import re
import struct

from hypothesis import given, settings
from hypothesis import strategies as st

from roadscope.functions.numbers import NUMBER_PATTERN, parse_number
from roadscope.functions.text import format_percent, format_quantity, with_decimal_text

_PATTERN = re.compile(NUMBER_PATTERN.replace(r"\z", r"\Z"))


def py_parse(cell):
    if cell is None:
        return None
    t = cell.strip(" ")
    return float(t) if _PATTERN.match(t) else None


def test_number_cells(spark):
    cells = ["12", " 12 ", "12.5", "1e3", "-3", "1.200", "1,5", "-", "", "12 m", "NaN", "inf", "12d", "12f",
             "+5", "5.", ".5", "1.25e+03", "#VALUE!", "#N/A", "n/a", None, "\t12", "0012"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(parse_number("c")).collect()]
    assert got == [py_parse(c) for c in cells]
    assert got[:6] == [12.0, 12.0, 12.5, 1000.0, -3.0, 1.2]
    assert got[6:14] == [None] * 8


@settings(max_examples=30, deadline=None)
@given(st.lists(st.text(alphabet="0123456789.eE+- ,xa", max_size=8), min_size=1, max_size=40))
def test_number_cells_property(spark, cells):
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r[0] for r in df.select(parse_number("c")).collect()]
    assert got == [py_parse(c) for c in cells]


def test_decimal_text_matches_python_repr(spark):
    values = [-6.5, 107.0, 0.0005, 1e-05, 1.5e-05, 1e16, 123456789.0, 1e7, -0.0, 0.0, 0.1 + 0.2,
              1e-4, 9.999e15, 8.41e21, 1e100, 12345678.9, -6.311456, 107.084349, 2.5e-7]
    values += [struct.unpack("d", struct.pack("Q", (i * 0x9E3779B97F4A7C15) % (1 << 62)))[0] for i in range(1, 400)]
    values += [round((i * 7.123456789) % 360 - 180, i % 9) for i in range(2000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i long, x double")
    got = {r.i: r.s for r in with_decimal_text(df, {"s": "x"}).collect()}
    small = [i for i, v in enumerate(values) if abs(v) < 1e15]
    assert all(got[i] == repr(values[i]) for i in small)


def test_card_formatting(spark):
    df = spark.createDataFrame([(6.25,), (0.35,), (-0.04,), (1234.5,), (-1234.7,), (1e6,)], "x double")
    pct = [r[0] for r in df.select(format_percent("x")).collect()]
    assert pct == [f"{v:.1f}%" for v in (6.25, 0.35, -0.04, 1234.5, -1234.7, 1e6)]
    qty = [r[0] for r in df.select(format_quantity("x", suffix=" m")).collect()]
    assert qty == ["6 m", "0 m", "0 m", "1,234 m", "-1,234 m", "1,000,000 m"]

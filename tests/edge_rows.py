"""Eight hand-made inventory rows that exercise the dashboard's edge cases.

The rows are made up for the tests: names, lengths and coordinates are
invented.  Cells are text, as delivered.  Row 3 is a "no road" placeholder,
row 4 lacks a pavement and an end latitude, row 6 lacks a village, row 7's
pavement ends in a space, row 8 lacks a regency, and rows 2 and 5 tie for the
longest severe damage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadscope.schema import REQUIRED_HEADERS

SEGMENT_ROWS_DDL = (
    "row_id bigint, file_name string, sheet_row int, serial_no bigint, regency string, district string, "
    "village string, segment_name string, pavement string, total_m string, good_m string, light_m string, "
    "moderate_m string, severe_m string, start_lat string, start_lng string, end_lat string, end_lng string, "
    "popup_length_m string, remarks string"
)

_EDGE = [
    # row, regency, district, village, segment, pavement, total, good, light, moderate, severe, lat0, lng0, lat1, lng1
    (1, "ALPHA", "NORTH", "OAK", "s1", "ASPAL", "1000", "600", "200", "100", "100", "-6.5", "107.25", "-6.75", "107.5"),
    (2, "ALPHA", "NORTH", "OAK", "s1", "BETON", "500", "100", "0", "0", "400", "-6.25", "107.0", "-6.5", "107.125"),
    (3, "ALPHA", "NORTH", "ELM", "s3", "Tidak Ada", "100", None, None, None, None, None, None, None, None),
    (4, "ALPHA", "SOUTH", "OAK", "s4", None, "300", "100.5", "99.5", "50", "50", "-7.0", "107.5", None, "107.75"),
    (5, "BETA", "NORTH", "PINE", "s5", "ASPAL", "800", "200", "100", "100", "400", "-7.25", "108.0", "-7.5", "108.25"),
    (6, "BETA", "NORTH", None, "s6", "aspal", "200", "150", "50", None, "0", "-7.0", "107.75", "-7.125", "107.875"),
    (7, "BETA", "EAST", "FIR", "s7", "TIDAK ADA ", "0", "0", "0", "0", "0", None, None, None, None),
    (8, None, "WEST", "ASH", "s8", "PAVING", "300", "50", "0.25", "150", "0", None, None, None, None),
]


def edge_segment_rows(spark: SparkSession, file_name: str = "kiriman/a.xlsx") -> DataFrame:
    rows = [
        (r[0], file_name, r[0], r[0], *r[1:], None, None)
        for r in _EDGE
    ]
    return spark.createDataFrame(rows, SEGMENT_ROWS_DDL)


def edge_workbook_files(spark: SparkSession, file_name: str = "kiriman/a.xlsx") -> DataFrame:
    return spark.createDataFrame(
        [(file_name, ["Sheet1"], ["NO", *REQUIRED_HEADERS])],
        "file_name string, sheet_names array<string>, headers array<string>",
    )

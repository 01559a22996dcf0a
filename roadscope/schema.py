"""Column names of the inventory and the workbook headers they come from."""

from __future__ import annotations

# Workbook header text -> inventory column, in the order a delivered sheet
# lists them.  The header texts are the dashboard's own (Indonesian) labels.
HEADER_COLUMNS: dict[str, str] = {
    "NO": "source_no",
    "KABUPATEN": "regency",
    "KECAMATAN": "district",
    "DESA": "village",
    "NAMA RUAS JALAN DESA": "segment_name",
    "JENIS PERKERASAN": "pavement",
    "TOTAL PANJANG JALAN DESA (meter)": "total_m",
    "TOTAL PANJANG JALAN (meter)": "popup_length_m",
    "BAIK (meter)": "good_m",
    "RUSAK RINGAN (meter)": "light_m",
    "RUSAK SEDANG (meter)": "moderate_m",
    "RUSAK BERAT (meter)": "severe_m",
    "LAT AWAL": "start_lat",
    "LNG AWAL": "start_lng",
    "LAT AKHIR": "end_lat",
    "LNG AKHIR": "end_lng",
    "KETERANGAN": "remarks",
}

COLUMN_HEADERS: dict[str, str] = {column: header for header, column in HEADER_COLUMNS.items()}


def headers_of(columns: tuple[str, ...]) -> list[str]:
    """The header each column has in a workbook; columns that no delivered sheet has keep their name."""
    return [COLUMN_HEADERS.get(c, c) for c in columns]


# The fourteen headers a workbook must carry, matched exactly, in report order.
REQUIRED_HEADERS: tuple[str, ...] = (
    "KABUPATEN",
    "KECAMATAN",
    "DESA",
    "NAMA RUAS JALAN DESA",
    "JENIS PERKERASAN",
    "TOTAL PANJANG JALAN DESA (meter)",
    "BAIK (meter)",
    "RUSAK RINGAN (meter)",
    "RUSAK SEDANG (meter)",
    "RUSAK BERAT (meter)",
    "LAT AWAL",
    "LNG AWAL",
    "LAT AKHIR",
    "LNG AKHIR",
)

# Optional header whose presence switches the map popup to its own length.
POPUP_LENGTH_HEADER = "TOTAL PANJANG JALAN (meter)"

AREA_COLUMNS: tuple[str, ...] = ("regency", "district", "village")
TEXT_COLUMNS: tuple[str, ...] = ("regency", "district", "village", "segment_name", "pavement")
CONDITION_COLUMNS: tuple[str, ...] = ("good_m", "light_m", "moderate_m", "severe_m")
DAMAGE_COLUMNS: tuple[str, ...] = ("light_m", "moderate_m", "severe_m")
COORDINATE_COLUMNS: tuple[str, ...] = ("start_lat", "start_lng", "end_lat", "end_lng")
NUMBER_COLUMNS: tuple[str, ...] = (
    "total_m",
    "good_m",
    "light_m",
    "moderate_m",
    "severe_m",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "popup_length_m",
)

# Columns of the landed (typed) inventory, in order.
LANDED_COLUMNS: tuple[str, ...] = (
    "row_id",
    "file_name",
    "sheet_row",
    "source_no",
    *TEXT_COLUMNS,
    *NUMBER_COLUMNS,
    "remarks",
)

LANDED_SCHEMA_DDL = (
    "row_id bigint, file_name string, sheet_row int, source_no bigint, "
    "regency string, district string, village string, segment_name string, pavement string, "
    "total_m double, good_m double, light_m double, moderate_m double, severe_m double, "
    "start_lat double, start_lng double, end_lat double, end_lng double, "
    "popup_length_m double, remarks string"
)

# Pavement value that marks a "no road" placeholder row (compared upper-cased).
NO_ROAD = "TIDAK ADA"

# Choice value the dashboard menus use for "all".
ALL_CHOICE = "Semua"

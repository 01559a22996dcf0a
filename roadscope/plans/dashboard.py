"""Jobs for one dashboard selection: each tab's output, and a whole request end to end.

Every job takes the Spark session and the folder holding the tables
(``segment_rows``, ``workbook_files``), plus the selection; jobs that deliver
files write them into a fresh folder under the session's shared folder
unless one is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadscope.operators import breakdown, costs, facets, geo, summary
from roadscope.operators.numbering import numbered_slices
from roadscope.operators.selection import Selection, filter_segments
from roadscope.schema import AREA_COLUMNS, CONDITION_COLUMNS, LANDED_COLUMNS, headers_of
from roadscope.session import fresh_output_folder, saved
from roadscope.sources.inventory import TYPED_INVENTORY_SQL, read_table, require_rows, typed_inventory
from roadscope.sources.workbooks import write_workbook_parts

# Sheet and file names of the two workbooks the dashboard offers for download.
SUMMARY_SHEET = "Ringkasan Kondisi"
SUMMARY_FILE = "ringkasan_kondisi_jalan"
RAW_SHEET = "Data Mentah"
RAW_FILE = "data_mentah_jalan_desa"
ROWS_PER_WORKBOOK = 1_000_000

SUMMARY_EXPORT_COLUMNS = ("regency", "district", "village", *CONDITION_COLUMNS)


def inventory(spark: SparkSession, folder: str) -> DataFrame:
    """The typed inventory of a data folder (delivered rows, numbers parsed)."""
    return typed_inventory(read_table(spark, folder, "segment_rows"))


def summary_tab(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    """Headline figures of one selection (always one row)."""
    return summary.headline_figures(filter_segments(inventory(spark, folder), selection))


def summary_cards(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    """Display text of the summary cards for one selection."""
    return summary.summary_cards(summary_tab(spark, folder, selection))


def village_summary_rows(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    """Village summary of one selection, closed by its TOTAL row."""
    return summary.village_summary_with_total(filter_segments(inventory(spark, folder), selection))


def export_summary(summary_rows: DataFrame, folder: str, format: str = "xlsx") -> None:
    """Write summary rows: the summary workbook (groups in key order, TOTAL last), or Parquet / CSV.

    Parquet and CSV keep ``is_total`` so the TOTAL row stays recognisable (CSV
    reads its empty names back as NULL).
    """
    if format in ("parquet", "csv"):
        ordered = summary_rows.orderBy("is_total", *AREA_COLUMNS)
        writer = ordered.write.option("header", "true") if format == "csv" else ordered.write
        getattr(writer, format)(folder)
        return
    write_workbook_parts(
        summary_rows,
        folder,
        SUMMARY_FILE,
        SUMMARY_SHEET,
        SUMMARY_EXPORT_COLUMNS,
        headers_of(SUMMARY_EXPORT_COLUMNS),
        order_cols=("is_total", *AREA_COLUMNS),
    )


def village_summary_export(
    spark: SparkSession, folder: str, selection: Selection = Selection(), out_dir: str | None = None
) -> DataFrame:
    """Village summary rows of one selection, also written as the summary workbook."""
    rows = saved(village_summary_rows(spark, folder, selection), fresh_output_folder(spark, "village_summary"))
    export_summary(rows, out_dir or fresh_output_folder(spark, "village_summary_export"))
    return rows


def drilldown_chart(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    return breakdown.drilldown_chart(inventory(spark, folder), selection)


def pavement_chart(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    return breakdown.pavement_chart(inventory(spark, folder), selection)


def repair_cost_tab(
    spark: SparkSession, folder: str, selection: Selection = Selection(), prices: dict[str, int] | None = None
) -> DataFrame:
    return costs.repair_costs(filter_segments(inventory(spark, folder), selection), prices)


def map_tab(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    rows = filter_segments(inventory(spark, folder), selection)
    return geo.map_features(rows, read_table(spark, folder, "workbook_files")).select(*geo.MAP_FEATURE_COLUMNS)


def map_center(spark: SparkSession, folder: str, selection: Selection = Selection()) -> DataFrame:
    return geo.map_center(filter_segments(inventory(spark, folder), selection))


def option_menus(spark: SparkSession, folder: str, regency: str | None = None, district: str | None = None) -> DataFrame:
    return facets.option_menus(read_table(spark, folder, "segment_rows"), regency, district)


def stored_raw_rows(rows: DataFrame, table: str, workbooks: str) -> DataFrame:
    """Selected rows numbered 1..n in file order (``row_no`` first), stored in ``table``.

    The raw-data workbooks, one per slice, are written to ``workbooks`` in the
    same pass, so whole rows are shuffled and stored once.
    """
    numbered = numbered_slices(rows, "row_id", rows.sparkSession.sparkContext.defaultParallelism, ROWS_PER_WORKBOOK)
    numbered = numbered.select("row_no", *LANDED_COLUMNS)
    write_workbook_parts(numbered, workbooks, RAW_FILE, RAW_SHEET, LANDED_COLUMNS, headers_of(LANDED_COLUMNS), table=table)
    return rows.sparkSession.read.schema(numbered.schema).parquet(table)


def export_raw(rows: DataFrame, folder: str, group_col: str | None = None, format: str = "xlsx") -> None:
    """Write selected rows (no ``row_no``) in row_id order: raw-data workbooks, or Parquet / CSV.

    Workbooks: one per output partition, the rows range-partitioned on row_id
    into at least as many slices as the cluster runs tasks at once.  Parquet
    and CSV are written by Spark, partitioned by ``group_col`` when given, and
    keep ``row_id`` so the order survives.
    """
    if format in ("parquet", "csv"):
        ordered = rows.repartitionByRange(*([group_col] if group_col else []), "row_id").sortWithinPartitions(
            *([group_col] if group_col else []), "row_id"
        )
        writer = ordered.write.option("header", "true") if format == "csv" else ordered.write
        if group_col:
            writer = writer.partitionBy(group_col)
        getattr(writer, format)(folder)
        return
    write_workbook_parts(
        rows,
        folder,
        RAW_FILE,
        RAW_SHEET,
        LANDED_COLUMNS,
        headers_of(LANDED_COLUMNS),
        order_cols=("row_id",),
        group_col=group_col,
        min_workbooks=rows.sparkSession.sparkContext.defaultParallelism,
    )


def raw_data_tab(
    spark: SparkSession, folder: str, selection: Selection = Selection(), out_dir: str | None = None
) -> DataFrame:
    """Selected rows numbered in file order, also written as the raw-data workbook(s)."""
    rows = filter_segments(inventory(spark, folder), selection)
    return stored_raw_rows(rows, fresh_output_folder(spark, "raw_rows"), out_dir or fresh_output_folder(spark, "raw_data_tab"))


def dashboard_run(
    spark: SparkSession,
    folder: str,
    selection: Selection = Selection(),
    prices: dict[str, int] | None = None,
    out_dir: str | None = None,
) -> DataFrame:
    """One request end to end: select once, deliver every tab from that selection.

    The selected rows are numbered and written once to the run folder, the raw-data
    workbooks in the same pass, and every other output reads that copy, so all
    outputs agree and none re-scans the inventory.
    Writes the summary and raw-data workbooks and the chart, cost, map and
    centre tables; returns the headline figures.  Fails only when the
    inventory itself is empty.
    """
    out = out_dir or fresh_output_folder(spark, "dashboard_run")
    source = require_rows(read_table(spark, folder, "segment_rows"), "segment_rows table")
    rows = stored_raw_rows(filter_segments(typed_inventory(source), selection), f"{out}/raw_rows", f"{out}/raw_workbook")
    workbooks = read_table(spark, folder, "workbook_files")

    export_summary(saved(summary.village_summary_with_total(rows), f"{out}/summary"), f"{out}/summary_workbook")
    figures = saved(summary.headline_figures(rows), f"{out}/figures")
    summary.summary_cards(figures).write.parquet(f"{out}/summary_cards")
    breakdown.drilldown_chart(rows, Selection(selection.regency, selection.district, selection.village)).write.parquet(
        f"{out}/drilldown_chart"
    )
    breakdown.pavement_chart(rows, Selection()).write.parquet(f"{out}/pavement_chart")
    costs.repair_costs(rows, prices).write.parquet(f"{out}/repair_costs")
    geo.map_features(rows, workbooks).select(*geo.MAP_FEATURE_COLUMNS).write.parquet(f"{out}/map_features")
    geo.map_center(rows).write.parquet(f"{out}/map_center")
    return figures


__all__ = [
    "dashboard_run",
    "drilldown_chart",
    "map_center",
    "map_tab",
    "option_menus",
    "pavement_chart",
    "raw_data_tab",
    "repair_cost_tab",
    "summary_cards",
    "summary_tab",
    "village_summary_export",
]


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names) for the jobs above
# with nothing selected and the default prices.  Tests compare each job with it.

_INV = "inv AS (" + TYPED_INVENTORY_SQL + ")"

_FIGURES_BODY = """
f AS (SELECT *, coalesce(total_m, 0) AS t0, coalesce(good_m, 0) AS g0, coalesce(light_m, 0) AS l0,
             coalesce(moderate_m, 0) AS m0, coalesce(severe_m, 0) AS s0 FROM sel),
a AS (SELECT CAST(count(*) FILTER (WHERE upper(pavement) IS DISTINCT FROM 'TIDAK ADA') AS BIGINT) AS segment_count,
             coalesce(CAST(sum(CAST(t0 AS DECIMAL(38,9))) AS DOUBLE), 0) AS total_m, coalesce(CAST(sum(CAST(g0 AS DECIMAL(38,9))) AS DOUBLE), 0) AS good_m, coalesce(CAST(sum(CAST(l0 AS DECIMAL(38,9))) AS DOUBLE), 0) AS light_m,
             coalesce(CAST(sum(CAST(m0 AS DECIMAL(38,9))) AS DOUBLE), 0) AS moderate_m, coalesce(CAST(sum(CAST(s0 AS DECIMAL(38,9))) AS DOUBLE), 0) AS severe_m FROM f),
w AS (SELECT row_id, regency, district, village, segment_name, s0 FROM f ORDER BY s0 DESC, row_id LIMIT 1),
fig AS (
SELECT segment_count, total_m, good_m, light_m, moderate_m, severe_m,
       light_m + moderate_m + severe_m AS damaged_m,
       CASE WHEN total_m = 0 THEN 0.0 ELSE good_m / total_m * 100 END AS good_pct,
       CASE WHEN total_m = 0 THEN 0.0 ELSE light_m / total_m * 100 END AS light_pct,
       CASE WHEN total_m = 0 THEN 0.0 ELSE moderate_m / total_m * 100 END AS moderate_pct,
       CASE WHEN total_m = 0 THEN 0.0 ELSE severe_m / total_m * 100 END AS severe_pct,
       CASE WHEN total_m = 0 THEN 0.0 ELSE (light_m + moderate_m + severe_m) / total_m * 100 END AS damaged_pct,
       w.row_id AS worst_row_id,
       CASE WHEN w.row_id IS NOT NULL THEN concat_ws(' - ', coalesce(w.regency, '0'), coalesce(w.district, '0'),
            coalesce(w.village, '0')) END AS worst_location,
       CASE WHEN w.row_id IS NOT NULL THEN coalesce(w.segment_name, '0') END AS worst_segment_name,
       w.s0 AS worst_severe_m
FROM a LEFT JOIN w ON true)
"""

SUMMARY_TAB_SQL = "WITH " + _INV + ", sel AS (SELECT * FROM inv)," + _FIGURES_BODY + "SELECT * FROM fig"

SUMMARY_CARDS_SQL = (
    "WITH "
    + _INV
    + ", sel AS (SELECT * FROM inv),"
    + _FIGURES_BODY
    + """
SELECT format('{:,}', segment_count) AS segments,
       format('{:,}', CAST(trunc(total_m) AS BIGINT)) || ' m' AS total,
       format('{:,}', CAST(trunc(good_m) AS BIGINT)) || ' m (' || printf('%.1f', good_pct) || '%)' AS good,
       format('{:,}', CAST(trunc(light_m) AS BIGINT)) || ' m (' || printf('%.1f', light_pct) || '%)' AS light,
       format('{:,}', CAST(trunc(moderate_m) AS BIGINT)) || ' m (' || printf('%.1f', moderate_pct) || '%)' AS moderate,
       format('{:,}', CAST(trunc(severe_m) AS BIGINT)) || ' m (' || printf('%.1f', severe_pct) || '%)' AS severe,
       format('{:,}', CAST(trunc(damaged_m) AS BIGINT)) || ' m (' || printf('%.1f', damaged_pct) || '%)' AS damaged,
       worst_location, worst_segment_name,
       CASE WHEN worst_row_id IS NOT NULL THEN format('{:,}', CAST(trunc(worst_severe_m) AS BIGINT)) || ' m' END AS worst_severe
FROM fig"""
)

DASHBOARD_RUN_SQL = SUMMARY_TAB_SQL

VILLAGE_SUMMARY_EXPORT_SQL = (
    "WITH "
    + _INV
    + """,
g AS (SELECT coalesce(regency, '0') AS regency, coalesce(district, '0') AS district, coalesce(village, '0') AS village,
             sum(CAST(coalesce(good_m, 0) AS DECIMAL(38,9))) AS good_m,
             sum(CAST(coalesce(light_m, 0) AS DECIMAL(38,9))) AS light_m,
             sum(CAST(coalesce(moderate_m, 0) AS DECIMAL(38,9))) AS moderate_m,
             sum(CAST(coalesce(severe_m, 0) AS DECIMAL(38,9))) AS severe_m
      FROM inv GROUP BY 1, 2, 3)
SELECT regency, district, village, CAST(good_m AS DOUBLE) AS good_m, CAST(light_m AS DOUBLE) AS light_m,
       CAST(moderate_m AS DOUBLE) AS moderate_m, CAST(severe_m AS DOUBLE) AS severe_m, false AS is_total FROM g
UNION ALL
SELECT 'TOTAL', '', '', CAST(coalesce(sum(good_m), 0) AS DOUBLE), CAST(coalesce(sum(light_m), 0) AS DOUBLE),
       CAST(coalesce(sum(moderate_m), 0) AS DOUBLE), CAST(coalesce(sum(severe_m), 0) AS DOUBLE), true FROM g"""
)

# Chart tail: group sums ``g`` stay exact decimals; the chart total is their
# exact sum; lengths and shares become doubles only at the end.
_CHART_TAIL = """
l AS (UNPIVOT g ON good_m, light_m, moderate_m, severe_m INTO NAME condition_name VALUE length_dec),
t AS (SELECT CAST(sum(length_dec) AS DOUBLE) AS total FROM l)
SELECT {keys}, condition_name, CAST(length_dec AS DOUBLE) AS length_m,
       CASE WHEN total = 0 THEN NULL ELSE CAST(length_dec AS DOUBLE) / total * 100 END AS share_pct
FROM l CROSS JOIN t"""

_DEC_SUMS = (
    "coalesce(sum(CAST(good_m AS DECIMAL(38,9))), 0) AS good_m, "
    "coalesce(sum(CAST(light_m AS DECIMAL(38,9))), 0) AS light_m, "
    "coalesce(sum(CAST(moderate_m AS DECIMAL(38,9))), 0) AS moderate_m, "
    "coalesce(sum(CAST(severe_m AS DECIMAL(38,9))), 0) AS severe_m"
)

DRILLDOWN_CHART_SQL = (
    "WITH "
    + _INV
    + """,
g AS (SELECT 'regency' AS area_level, regency AS group_value, """
    + _DEC_SUMS
    + """
      FROM inv WHERE regency IS NOT NULL GROUP BY regency),"""
    + _CHART_TAIL.replace("{keys}", "area_level, group_value")
)

PAVEMENT_CHART_SQL = (
    "WITH "
    + _INV
    + """,
g AS (SELECT coalesce(pavement, '0') AS pavement, """
    + _DEC_SUMS
    + """
      FROM inv GROUP BY 1),"""
    + _CHART_TAIL.replace("{keys}", "pavement")
)

_DEFAULT_PRICES_SQL = "(VALUES ('asphalt', 350000), ('concrete', 850000), ('paving', 160000)) AS p(material, price_per_m)"
_CONDITIONS_SQL = "(VALUES ('light'), ('moderate'), ('severe')) AS c(condition_name)"

REPAIR_COST_TAB_SQL = (
    "WITH "
    + _INV
    + """,
s AS (SELECT coalesce(CAST(sum(CAST(light_m AS DECIMAL(38,9))) AS DOUBLE), 0) AS light, coalesce(CAST(sum(CAST(moderate_m AS DECIMAL(38,9))) AS DOUBLE), 0) AS moderate,
             coalesce(CAST(sum(CAST(severe_m AS DECIMAL(38,9))) AS DOUBLE), 0) AS severe FROM inv)
SELECT condition_name, material,
       CASE condition_name WHEN 'light' THEN light WHEN 'moderate' THEN moderate ELSE severe END AS length_m,
       CAST(price_per_m AS BIGINT) AS price_per_m,
       CAST(trunc((CASE condition_name WHEN 'light' THEN light WHEN 'moderate' THEN moderate ELSE severe END)
                  * price_per_m) AS BIGINT) AS cost_idr
FROM s CROSS JOIN """
    + _CONDITIONS_SQL
    + " CROSS JOIN "
    + _DEFAULT_PRICES_SQL
)

MAP_FEATURES_SQL_BODY = """
pop AS (SELECT file_name FROM workbook_files WHERE list_contains(headers, 'TOTAL PANJANG JALAN (meter)')),
feat AS (
SELECT regency, row_id, village, segment_name, pavement,
       CASE WHEN file_name IN (SELECT file_name FROM pop) THEN popup_length_m ELSE total_m END AS length_m,
       start_lat, start_lng, end_lat, end_lng,
       [[start_lng, start_lat], [end_lng, end_lat]] AS geometry,
       'https://www.google.com/maps/dir/' || CAST(start_lat AS VARCHAR) || ',' || CAST(start_lng AS VARCHAR)
         || '/' || CAST(end_lat AS VARCHAR) || ',' || CAST(end_lng AS VARCHAR) AS directions_url
FROM inv
WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL)
"""

MAP_TAB_SQL = (
    "WITH "
    + _INV
    + ","
    + MAP_FEATURES_SQL_BODY
    + "SELECT row_id, village, segment_name, pavement, length_m, start_lat, start_lng, end_lat, end_lng, "
    "geometry, directions_url FROM feat"
)

MAP_CENTER_SQL = (
    "WITH "
    + _INV
    + """
SELECT CAST(sum(CAST(start_lat AS DECIMAL(38,9))) AS DOUBLE) / count(*) AS center_lat, CAST(sum(CAST(start_lng AS DECIMAL(38,9))) AS DOUBLE) / count(*) AS center_lng FROM inv
WHERE start_lat IS NOT NULL AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL
HAVING count(*) > 0"""
)

RAW_DATA_TAB_SQL = "WITH " + _INV + " SELECT CAST(row_number() OVER (ORDER BY row_id) AS BIGINT) AS row_no, * FROM inv"

OPTION_MENUS_SQL = """
SELECT DISTINCT 'regency' AS facet, regency AS value FROM segment_rows WHERE regency IS NOT NULL
UNION ALL SELECT DISTINCT 'district', district FROM segment_rows WHERE district IS NOT NULL
UNION ALL SELECT DISTINCT 'village', village FROM segment_rows WHERE village IS NOT NULL
UNION ALL SELECT DISTINCT 'pavement', pavement FROM segment_rows WHERE pavement IS NOT NULL
"""

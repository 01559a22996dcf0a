"""The typed inventory: delivered workbook rows with headers checked and numbers parsed."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadscope.functions.numbers import parse_number
from roadscope.schema import (
    LANDED_COLUMNS,
    NUMBER_COLUMNS,
    POPUP_LENGTH_HEADER,
    REQUIRED_HEADERS,
    TEXT_COLUMNS,
)
from roadscope.session import fresh_output_folder, saved

log = logging.getLogger(__name__)


class NoInventoryRows(RuntimeError):
    """Raised when a load leaves no inventory row to work on."""


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One Parquet table of a data folder (``{folder}/{name}.parquet``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def typed_inventory(segment_rows: DataFrame, *cells: Column) -> DataFrame:
    """Delivered rows as typed inventory rows.

    Text columns stay exactly as delivered (nothing trimmed or re-cased),
    ``source_no`` is the office's serial number and the ten number cells are
    parsed by :func:`parse_number`.  A column the input lacks is NULL.  This is
    a pure projection, so Catalyst prunes the parsing of unused columns and
    pushes filters on text columns into the scan.  ``cells`` are further
    columns to take from the delivered rows as they are.
    """
    present = set(segment_rows.columns)

    def text(name: str) -> Column:
        return F.col(name) if name in present else F.lit(None).cast("string")

    serial = F.col("serial_no") if "serial_no" in present else F.lit(None)
    return segment_rows.select(
        F.col("row_id").cast("bigint").alias("row_id"),
        F.col("file_name"),
        F.col("sheet_row").cast("int").alias("sheet_row"),
        serial.try_cast("bigint").alias("source_no"),
        *[text(c).alias(c) for c in TEXT_COLUMNS],
        *[(parse_number(c) if c in present else F.lit(None).cast("double")).alias(c) for c in NUMBER_COLUMNS],
        text("remarks").alias("remarks"),
        *cells,
    )


def coerce_measures(df: DataFrame, columns: tuple[str, ...] = NUMBER_COLUMNS) -> DataFrame:
    """Parse the given text number columns in place (see :func:`parse_number`)."""
    return df.withColumns({c: parse_number(c) for c in columns if c in df.columns})


def read_inventory(spark: SparkSession, path: str, format: str = "parquet", staging: str | None = None) -> DataFrame:
    """Typed inventory rows from delivered rows stored as Parquet or CSV, or from a workbook folder.

    Parquet and CSV hold the delivered-row columns (``row_id``, ``file_name``,
    ``sheet_row``, ``serial_no``, the text cells); CSV is read with every
    column as text.  ``xlsx`` reads a folder of workbooks and needs a
    ``staging`` folder for the decoded cells.
    """
    if format == "parquet":
        return typed_inventory(spark.read.parquet(path))
    if format == "csv":
        raw = spark.read.option("header", "true").option("inferSchema", "false").csv(path)
        return typed_inventory(raw)
    if format == "xlsx":
        from roadscope.sources.workbooks import read_inventory_workbooks

        if staging is None:
            raise ValueError("reading workbooks needs a staging folder")
        return read_inventory_workbooks(spark, path, staging)[0]
    raise ValueError(f"unknown inventory format {format!r}")


def missing_headers(headers: Column) -> Column:
    """Required headers absent from a header list, in the required order."""
    required = F.array(*[F.lit(h) for h in REQUIRED_HEADERS])
    return F.filter(required, lambda h: ~F.coalesce(F.array_contains(headers, h), F.lit(False)))


def has_header(headers: Column, header: str) -> Column:
    return F.coalesce(F.array_contains(headers, F.lit(header)), F.lit(False))


def workbook_header_check(workbook_files: DataFrame, segment_rows: DataFrame) -> DataFrame:
    """Validation report per delivered workbook.

    ``missing_headers`` lists required headers not present exactly (a
    re-cased or space-padded header counts as missing), ``data_rows`` counts
    the workbook's rows (repeats included), ``has_popup_length`` tells whether
    the optional popup length header is there, and ``status`` is
    ``rejected`` / ``empty`` / ``accepted``.

    Row counts are a partial-then-final aggregate on ``file_name`` (map-side
    combine, so a huge workbook does not make a hot task); the join to the
    listing is left to adaptive execution, which broadcasts whichever side
    turns out small.
    """
    counts = segment_rows.groupBy("file_name").agg(F.count(F.lit(1)).alias("data_rows"))
    listed = workbook_files.select(
        "file_name",
        missing_headers(F.col("headers")).alias("missing_headers"),
        has_header(F.col("headers"), POPUP_LENGTH_HEADER).alias("has_popup_length"),
    )
    report = listed.join(counts, "file_name", "left").select(
        "file_name",
        "missing_headers",
        F.coalesce(F.col("data_rows"), F.lit(0)).cast("bigint").alias("data_rows"),
        "has_popup_length",
    )
    status = (
        F.when(F.size("missing_headers") > 0, F.lit("rejected"))
        .when(F.col("data_rows") == 0, F.lit("empty"))
        .otherwise(F.lit("accepted"))
    )
    return report.withColumn("status", status)


def accepted_workbooks(workbook_files: DataFrame, *columns: str) -> DataFrame:
    """File names (and further ``columns``) of listed workbooks whose headers hold all required headers."""
    return workbook_files.where(F.size(missing_headers(F.col("headers"))) == 0).select("file_name", *columns)


def rows_of_batch(workbooks: DataFrame, segment_rows: DataFrame, *columns: str) -> DataFrame:
    """The delivered rows of a batch of ``workbooks``, with further ``columns`` of these.

    The batch's names are broadcast, so the delivered rows are read but not
    shuffled, however many batches there are.
    """
    return segment_rows.join(F.broadcast(workbooks.select("file_name", *columns)), "file_name")


def refused_workbooks(delivered: DataFrame, workbook_files: DataFrame) -> DataFrame:
    """Workbooks in ``delivered`` that are not listed or lack required headers, once each.

    ``delivered`` has their ``file_name``, any number of times.  The
    ``quarantine_reason`` names the missing headers.
    """
    header_results = workbook_files.select(
        "file_name", missing_headers(F.col("headers")).alias("missing_headers"), F.lit(True).alias("listed")
    )
    reason = F.when(F.col("listed").isNull(), F.lit("unlisted workbook")).when(
        F.size("missing_headers") > 0, F.concat(F.lit("missing headers: "), F.array_join("missing_headers", ", "))
    )
    checked = delivered.select("file_name").distinct().join(header_results, "file_name", "left")
    return checked.select("file_name", reason.alias("quarantine_reason")).where(F.col("quarantine_reason").isNotNull())


def split_by_workbook(segment_rows: DataFrame, refused: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows, quarantined rows) of delivered rows.

    ``refused`` is the result of :func:`refused_workbooks`.  Store it before:
    few workbooks are refused, and Spark only broadcasts a table that it knows
    to be small, else it shuffles every row.
    """
    named = refused.withColumnRenamed("file_name", "refused_name")
    same = F.col("file_name").eqNullSafe(F.col("refused_name"))
    quarantined = segment_rows.join(named, same).select(*segment_rows.columns, "quarantine_reason")
    return segment_rows.join(named, same, "left_anti"), quarantined


def land_segment_rows(
    spark: SparkSession,
    segment_rows: DataFrame,
    workbook_files: DataFrame,
    landed_path: str,
    quarantine_path: str,
) -> DataFrame:
    """Land delivered rows as the typed inventory table and return it (read back).

    Checks each workbook's header row against the required headers, writes the
    rows of rejected or unlisted workbooks to ``quarantine_path`` with the
    reason, writes accepted rows (copy-pasted repeats kept, numbers parsed) to
    ``landed_path`` as Parquet, and fails when nothing is accepted.  Writing
    and reading back cuts the lineage, so later queries and executor losses do
    not re-run the load.
    """
    refused = saved(refused_workbooks(segment_rows, workbook_files), fresh_output_folder(spark, "refused_workbooks"))
    accepted, quarantined = split_by_workbook(segment_rows, refused)
    quarantined.write.parquet(quarantine_path)
    typed_inventory(accepted).select(*LANDED_COLUMNS).write.parquet(landed_path)
    landed = spark.read.parquet(landed_path)
    if landed.isEmpty():
        raise NoInventoryRows(f"no accepted inventory row to land at {landed_path}")
    return landed


def require_rows(df: DataFrame, what: str = "inventory") -> DataFrame:
    """Return ``df`` unchanged, or raise when it holds no row at all."""
    if df.isEmpty():
        raise NoInventoryRows(f"the {what} is empty")
    return df


def _number_sql(column: str) -> str:
    return (
        f"CASE WHEN regexp_full_match(trim({column}, ' '), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') "
        f"THEN CAST(trim({column}, ' ') AS DOUBLE) END"
    )


# Reference SQL (DuckDB) of typed_inventory over the delivered-row table.
TYPED_INVENTORY_SQL = (
    "SELECT row_id, file_name, sheet_row, serial_no AS source_no, "
    + ", ".join(TEXT_COLUMNS)
    + ", "
    + ", ".join(f"{_number_sql(c)} AS {c}" for c in NUMBER_COLUMNS)
    + ", remarks FROM segment_rows"
)

_REQUIRED_LIST_SQL = "[" + ", ".join("'" + h.replace("'", "''") + "'" for h in REQUIRED_HEADERS) + "]"

# Reference SQL of workbook_header_check.
WORKBOOK_HEADER_CHECK_SQL = f"""
WITH counts AS (SELECT file_name, count(*) AS n FROM segment_rows GROUP BY file_name),
checked AS (
  SELECT w.file_name,
         list_filter({_REQUIRED_LIST_SQL}, lambda h: NOT coalesce(list_contains(w.headers, h), false)) AS missing_headers,
         CAST(coalesce(c.n, 0) AS BIGINT) AS data_rows,
         coalesce(list_contains(w.headers, '{POPUP_LENGTH_HEADER}'), false) AS has_popup_length
  FROM workbook_files w LEFT JOIN counts c USING (file_name))
SELECT file_name, missing_headers, data_rows, has_popup_length,
       CASE WHEN len(missing_headers) > 0 THEN 'rejected' WHEN data_rows = 0 THEN 'empty' ELSE 'accepted' END AS status
FROM checked
"""

# Reference SQL of land_segment_rows: typed rows of workbooks holding every required header.
LAND_SEGMENT_ROWS_SQL = f"""
WITH inv AS ({TYPED_INVENTORY_SQL})
SELECT * FROM inv
WHERE file_name IN (SELECT file_name FROM workbook_files WHERE list_has_all(headers, {_REQUIRED_LIST_SQL}))
"""

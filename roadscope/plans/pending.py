"""Jobs over workbooks that wait for acceptance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadscope.operators import acceptance, area_names, copies
from roadscope.plans.publishing import PUBLISH_INVENTORY_SQL, published_rows, write_inventory_workbook
from roadscope.schema import LANDED_COLUMNS
from roadscope.session import fresh_output_folder, saved
from roadscope.sources.inventory import TYPED_INVENTORY_SQL, read_table, typed_inventory


def pending_area_names(
    spark: SparkSession, folder: str, max_edits: int = area_names.MAX_EDITS, out_dir: str | None = None
) -> DataFrame:
    """The inventory's area for each area typed in waiting workbooks, misspelt ones included."""
    rows = published_rows(spark, folder, out_dir or fresh_output_folder(spark, "pending_area_names"))
    return area_names.matched_areas(read_table(spark, folder, "pending_rows"), rows, max_edits)


def copied_workbooks(spark: SparkSession, folder: str, min_share: float = copies.MIN_SHARE, out_dir: str | None = None) -> DataFrame:
    """Delivered and waiting workbooks that largely repeat another one's measurements."""
    cells = ("file_name", *copies.MEASUREMENT)
    rows = read_table(spark, folder, "segment_rows").select(*cells).union(read_table(spark, folder, "pending_rows").select(*cells))
    sets = saved(copies.measurements(rows), f"{out_dir or fresh_output_folder(spark, 'copied_workbooks')}/measurements")
    return copies.copied_workbooks(sets, min_share)


def accept_pending_workbooks(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The next inventory: the published one and the waiting workbooks that can be accepted.

    Rows held back are written to ``held_back`` with the reason, the new
    inventory under the original headers to ``workbook``.
    """
    out = out_dir or fresh_output_folder(spark, "accept_pending_workbooks")
    published = published_rows(spark, folder, f"{out}/published")
    delivered = read_table(spark, folder, "pending_rows")
    copied = copied_workbooks(spark, folder, out_dir=f"{out}/copies").select("file_name").distinct()
    areas = area_names.matched_areas(delivered, published)
    checked = saved(acceptance.checked_rows(typed_inventory(delivered), copied, areas), f"{out}/checked")
    checked.where(F.col("reason").isNotNull()).write.parquet(f"{out}/held_back")
    accepted = checked.where(F.col("reason").isNull())
    rows = saved(acceptance.next_inventory(published, accepted).select("pending", *LANDED_COLUMNS), f"{out}/inventory")
    write_inventory_workbook(rows, f"{out}/workbook")
    return rows


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables as views under their names).


def _key_sql(column: str) -> str:
    return f"upper(regexp_replace({column}, '[\\s\\x0B\\x{{85}}\\p{{Z}}]', '', 'g'))"


def _closest_sql(column: str, above: str, source: str) -> str:
    """Every typed name against every known one under the same parents."""
    parents = "".join(f"k.{c} = t.right_{c} AND " for c in above.split(", ") if c)
    return f"""
{column}_named AS (SELECT {above}{', ' if above else ''}{column}, sum(n) AS n FROM known GROUP BY ALL),
{column}_matched AS (
  SELECT t.*, k.{column} AS right_{column}, levenshtein({_key_sql('t.' + column)}, {_key_sql('k.' + column)}) AS {column}_edits
  FROM {source} t LEFT JOIN {column}_named k
    ON {parents}levenshtein({_key_sql('t.' + column)}, {_key_sql('k.' + column)}) <= 2
  QUALIFY row_number() OVER (PARTITION BY t.regency, t.district, t.village ORDER BY {column}_edits, k.n DESC, k.{column}) = 1)"""


# DuckDB counts edits in bytes, so this holds for names of ASCII letters.
PENDING_AREA_NAMES_SQL = f"""
WITH known AS (SELECT regency, district, village, count(*) AS n FROM ({PUBLISH_INVENTORY_SQL})
               WHERE regency IS NOT NULL AND district IS NOT NULL AND village IS NOT NULL GROUP BY ALL),
typed AS (SELECT DISTINCT regency, district, village FROM pending_rows
          WHERE regency IS NOT NULL AND district IS NOT NULL AND village IS NOT NULL),
{_closest_sql('regency', '', 'typed')},
{_closest_sql('district', 'regency', 'regency_matched')},
{_closest_sql('village', 'regency, district', 'district_matched')}
SELECT regency, district, village, right_regency, right_district, right_village,
       CAST(coalesce(regency_edits, 0) + coalesce(district_edits, 0) + coalesce(village_edits, 0) AS INTEGER) AS edits
FROM village_matched"""


COPIED_WORKBOOKS_SQL = f"""
WITH cells AS (SELECT row_id, file_name, {', '.join(copies.MEASUREMENT)} FROM segment_rows
               UNION ALL SELECT row_id, file_name, {', '.join(copies.MEASUREMENT)} FROM pending_rows),
m AS (SELECT DISTINCT file_name, row({', '.join(copies.MEASUREMENT)})::VARCHAR AS measurement FROM cells
      WHERE {' AND '.join(f"regexp_full_match(trim({c}, ' '), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?')" for c in copies.COORDINATE_COLUMNS)}),
n AS (SELECT file_name, count(*) AS measurements FROM m GROUP BY 1)
SELECT a.file_name, b.file_name AS copied_from, measurements, count(*) AS shared
FROM m a JOIN m b ON a.measurement = b.measurement AND a.file_name <> b.file_name JOIN n ON n.file_name = a.file_name
GROUP BY 1, 2, 3 HAVING count(*) >= 0.5 * measurements"""

ACCEPT_PENDING_WORKBOOKS_SQL = f"""
WITH published AS (SELECT false AS pending, * FROM ({PUBLISH_INVENTORY_SQL})),
areas AS ({PENDING_AREA_NAMES_SQL}),
pavements AS (SELECT DISTINCT pavement AS spelling, {_key_sql('pavement')} AS name FROM published WHERE pavement IS NOT NULL),
accepted AS (
  SELECT true AS pending, p.* REPLACE (right_regency AS regency, right_district AS district, right_village AS village,
                                       coalesce(s.spelling, p.pavement) AS pavement)
  FROM ({TYPED_INVENTORY_SQL.replace('FROM segment_rows', 'FROM pending_rows')}) p JOIN areas USING (regency, district, village)
  LEFT JOIN pavements s ON s.name = {_key_sql('p.pavement')}
  WHERE right_village IS NOT NULL AND p.file_name NOT IN (SELECT file_name FROM ({COPIED_WORKBOOKS_SQL}))),
both_kinds AS (SELECT *, regency || district || village || segment_name IS NOT NULL AS whole FROM published
               UNION ALL BY NAME SELECT *, regency || district || village || segment_name IS NOT NULL AS whole FROM accepted)
SELECT * EXCLUDE (whole) FROM both_kinds
QUALIFY NOT whole OR dense_rank() OVER (PARTITION BY whole, regency, district, village, segment_name
                                        ORDER BY pending DESC, CASE WHEN pending THEN file_name END DESC) = 1"""

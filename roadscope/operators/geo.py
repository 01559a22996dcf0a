"""Map data: located segments as line features, and where the map opens."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadscope.functions.numbers import exact_mean, exact_sum
from roadscope.functions.text import with_decimal_text
from roadscope.schema import COORDINATE_COLUMNS, POPUP_LENGTH_HEADER

# Route link the map popup offers: start and end point as lat,lng pairs.
DIRECTIONS_URL_PREFIX = "https://www.google.com/maps/dir/"

MAP_FEATURE_COLUMNS = (
    "row_id",
    "village",
    "segment_name",
    "pavement",
    "length_m",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "geometry",
    "directions_url",
)


def mappable_segments(inventory: DataFrame) -> DataFrame:
    """Rows whose four coordinates all parsed; no range check, so 0 and swapped values stay."""
    cond = None
    for c in COORDINATE_COLUMNS:
        cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
    return inventory.where(cond)


def popup_length_workbooks(workbook_files: DataFrame) -> DataFrame:
    """File names of workbooks whose header row carries the popup length header."""
    return workbook_files.where(F.array_contains("headers", F.lit(POPUP_LENGTH_HEADER))).select(
        "file_name", F.lit(True).alias("has_popup_length")
    )


def map_features(inventory: DataFrame, workbook_files: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One line feature per located row: popup fields, geometry and route link.

    ``length_m`` is the popup length where the row's workbook has that header,
    else the declared length.  ``geometry`` is ``[[start_lng, start_lat],
    [end_lng, end_lat]]`` (GeoJSON order).  The workbook flag comes from a left
    join on ``file_name`` against only the workbooks that have the header; AQE
    broadcasts it when small and splits a hot workbook's rows otherwise.
    """
    located = mappable_segments(inventory)
    flagged = located.join(popup_length_workbooks(workbook_files), "file_name", "left")
    length = F.when(F.col("has_popup_length"), F.col("popup_length_m")).otherwise(F.col("total_m"))
    features = flagged.select(
        *keep,
        "row_id",
        "village",
        "segment_name",
        "pavement",
        length.alias("length_m"),
        *COORDINATE_COLUMNS,
        F.array(
            F.array(F.col("start_lng"), F.col("start_lat")), F.array(F.col("end_lng"), F.col("end_lat"))
        ).alias("geometry"),
    )
    texts = {f"_{c}_text": c for c in COORDINATE_COLUMNS}
    features = with_decimal_text(features, texts)
    url = F.concat(
        F.lit(DIRECTIONS_URL_PREFIX),
        F.col("_start_lat_text"),
        F.lit(","),
        F.col("_start_lng_text"),
        F.lit("/"),
        F.col("_end_lat_text"),
        F.lit(","),
        F.col("_end_lng_text"),
    )
    return features.withColumn("directions_url", url).drop(*texts.keys())


def feature_json(features: DataFrame) -> DataFrame:
    """GeoJSON ``Feature`` text per line feature, for newline-delimited export."""
    props = F.struct(
        "row_id", "village", "segment_name", "pavement", "length_m", "directions_url"
    )
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(F.lit("LineString").alias("type"), F.col("geometry").alias("coordinates")).alias("geometry"),
        props.alias("properties"),
    )
    return features.withColumn("feature", F.to_json(feature, {"ignoreNullFields": "false"}))


def map_center(inventory: DataFrame) -> DataFrame:
    """Plain mean of the located rows' start points; no row when none is located."""
    located = mappable_segments(inventory)
    return (
        located.agg(
            exact_sum("start_lat").alias("_lat"),
            exact_sum("start_lng").alias("_lng"),
            F.count(F.lit(1)).alias("_located"),
        )
        .where(F.col("_located") > 0)
        .select(
            exact_mean("_lat", "_located").alias("center_lat"),
            exact_mean("_lng", "_located").alias("center_lng"),
        )
    )


def centers_by(inventory: DataFrame, keys: list[str]) -> DataFrame:
    """Mean start point of the located rows per key (exact sums, one rounding)."""
    located = mappable_segments(inventory)
    sums = located.groupBy(*keys).agg(
        exact_sum("start_lat").alias("_lat"), exact_sum("start_lng").alias("_lng"), F.count(F.lit(1)).alias("_n")
    )
    return sums.select(
        *keys, exact_mean("_lat", "_n").alias("center_lat"), exact_mean("_lng", "_n").alias("center_lng")
    )

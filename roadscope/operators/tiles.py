"""Map tiles: the located segments summed up per tile for every zoom level."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadscope.functions.numbers import as_length, exact_mean, exact_sum, merged_sum, zero_if_null
from roadscope.operators.geo import mappable_segments

MIN_ZOOM, MAX_ZOOM = 5, 15
MAX_LATITUDE = 85.05  # the square world map ends there
_SUMS = ("start_lat", "start_lng", "total_m", "severe_m")


def tiled_segments(inventory: DataFrame, zoom: int = MAX_ZOOM) -> DataFrame:
    """Rows with four coordinates on the map, with the tile of their start point at ``zoom``."""
    lat, angle = F.col("start_lat"), F.radians("start_lat")
    north = (1 - F.log(F.tan(angle) + 1 / F.cos(angle)) / math.pi) / 2
    on_map = (F.abs(lat) <= MAX_LATITUDE) & (F.col("start_lng") >= -180) & (F.col("start_lng") < 180)
    return mappable_segments(inventory).where(on_map).withColumns({
        "tile_x": F.floor((F.col("start_lng") + 180) / 360 * 2**zoom).cast("bigint"),
        "tile_y": F.floor(north * 2**zoom).cast("bigint"),
    })


def map_tiles(tiled: DataFrame, min_zoom: int = MIN_ZOOM, max_zoom: int = MAX_ZOOM) -> DataFrame:
    """Segments, middle and lengths per tile and zoom level, from :func:`tiled_segments` at ``max_zoom``.

    Rows are added up once, per tile of the deepest zoom.  A tile further out
    is found by shifting tile numbers and adds up its tiles, not its rows, so
    the counts of all zoom levels agree.
    """
    deepest = tiled.groupBy("tile_x", "tile_y").agg(F.count(F.lit(1)).alias("segment_count"), *[exact_sum(c).alias(c) for c in _SUMS])
    levels = deepest.withColumn("zoom", F.explode(F.sequence(F.lit(min_zoom), F.lit(max_zoom))))
    out = f"cast({max_zoom} - zoom AS int)"
    tiles = levels.groupBy("zoom", *[F.expr(f"shiftright({c}, {out})").alias(c) for c in ("tile_x", "tile_y")]).agg(
        F.sum("segment_count").alias("segment_count"), *[merged_sum(c).alias(c) for c in _SUMS]
    )
    return tiles.select(
        "zoom", "tile_x", "tile_y", "segment_count", exact_mean("start_lat", "segment_count").alias("center_lat"),
        exact_mean("start_lng", "segment_count").alias("center_lng"), *[zero_if_null(as_length(c)).alias(c) for c in _SUMS[2:]],
    )

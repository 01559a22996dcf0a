"""Selections: the four menu choices that narrow the inventory."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadscope.schema import ALL_CHOICE

CHOICE_COLUMNS: tuple[str, ...] = ("regency", "district", "village", "pavement")

# Drill-down level names, from the top of the hierarchy down.
LEVELS: tuple[str, ...] = ("regency", "district", "village", "segment_name")


@dataclass(frozen=True)
class Selection:
    """Regency, district, village and pavement choices; ``None`` means all.

    Choices match their column exactly: case, spaces and Unicode count and a
    NULL cell never matches a set choice.
    """

    regency: str | None = None
    district: str | None = None
    village: str | None = None
    pavement: str | None = None

    @classmethod
    def from_menus(cls, regency=None, district=None, village=None, pavement=None) -> "Selection":
        """Build from menu values, where the menus' ``Semua`` also means all."""

        def norm(v):
            return None if v is None or v == ALL_CHOICE else v

        return cls(norm(regency), norm(district), norm(village), norm(pavement))

    def chosen(self) -> dict[str, str]:
        return {c: getattr(self, c) for c in CHOICE_COLUMNS if getattr(self, c) is not None}

    def level(self) -> str:
        """Column one level below the deepest chosen area; pavement never sets it."""
        if self.village is not None:
            return "segment_name"
        if self.district is not None:
            return "village"
        if self.regency is not None:
            return "district"
        return "regency"


def filter_segments(df: DataFrame, selection: Selection) -> DataFrame:
    """Rows whose columns equal every set choice (pushed down to the scan)."""
    for column, value in selection.chosen().items():
        df = df.where(F.col(column) == F.lit(value))
    return df


def snapshot_selection(df: DataFrame, selection: Selection) -> DataFrame:
    """Select once and keep the rows for every output of one request.

    The caller unpersists when done.
    """
    return filter_segments(df, selection).persist(StorageLevel.MEMORY_AND_DISK)


def normalized_choice(column: str) -> Column:
    """A request's logged choice, with NULL and ``Semua`` both meaning all (NULL)."""
    c = F.col(column)
    return F.when(c.isNull() | (c == F.lit(ALL_CHOICE)), F.lit(None).cast("string")).otherwise(c)


def level_of(regency: Column, district: Column, village: Column) -> Column:
    """Drill-down level name for chosen (non-NULL) area columns."""
    return (
        F.when(village.isNotNull(), F.lit("segment_name"))
        .when(district.isNotNull(), F.lit("village"))
        .when(regency.isNotNull(), F.lit("district"))
        .otherwise(F.lit("regency"))
    )

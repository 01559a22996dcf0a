"""Number cells: workbooks deliver lengths and coordinates as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A cell counts as a number only when, trimmed of spaces, it is a plain
# decimal with an optional exponent.  This rejects NaN, inf, 12d, 1,5 and
# 12 m, which a bare cast would partly accept.  \z, unlike $, allows no final
# line break.
NUMBER_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"


def parse_number(cell: Column | str) -> Column:
    """Decimal value of a text cell, or NULL when it is not a plain number.

    Runs as a built-in expression (trim, rlike, try_cast) so it stays inside
    whole-stage codegen.
    """
    c = F.col(cell) if isinstance(cell, str) else cell
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.try_cast("double"))


def zero_if_null(column: Column | str) -> Column:
    """The value, or 0.0 where it is NULL (the dashboard fills gaps with 0)."""
    c = F.col(column) if isinstance(column, str) else column
    return F.coalesce(c, F.lit(0.0))


# Lengths are summed exactly as decimals: each double becomes the decimal it
# was read from (Spark converts through the shortest decimal text), the sum is
# exact, and the one rounding back to double happens at the end.  So totals
# do not depend on row order or partitioning, at any scale.  Values too large
# for such a sum are added up as doubles beside it.
EXACT_SUM_TYPE = "decimal(38,9)"
EXACT_BELOW = 1e20


def exact_sum(column: Column | str) -> Column:
    """Exact sum of a double column, as a state for :func:`merged_sum` and :func:`as_length`."""
    c = F.col(column) if isinstance(column, str) else column
    exact = F.abs(c) < EXACT_BELOW
    return F.struct(F.sum(F.when(exact, c.cast(EXACT_SUM_TYPE))).alias("exact"), F.sum(F.when(~exact, c)).alias("large"))


def merged_sum(column: str) -> Column:
    """The state of a whole from the states of its parts."""
    c = F.col(column)
    return F.struct(F.sum(c["exact"]).alias("exact"), F.sum(c["large"]).alias("large"))


def as_length(column: Column | str) -> Column:
    """A sum's state as a double; NULL over no values."""
    c = F.col(column) if isinstance(column, str) else column
    exact, large = c["exact"].cast("double"), c["large"]
    return F.when(large.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + large)


def sum0(column: Column | str) -> Column:
    """Exact sum as a double that is 0.0, not NULL, over no rows or only NULLs."""
    return F.coalesce(as_length(exact_sum(column)), F.lit(0.0))


def percent_of(part: Column, whole: Column) -> Column:
    """part / whole * 100 (divide first, as the dashboard does); NULL when whole is 0."""
    return F.try_divide(part, whole) * F.lit(100.0)


def exact_mean(sum_column: Column | str, count_column: Column | str) -> Column:
    """Mean from an exact sum's state and a count: one rounding, NULL over no values."""
    count = F.col(count_column) if isinstance(count_column, str) else count_column
    return F.try_divide(as_length(sum_column), count.cast("double"))

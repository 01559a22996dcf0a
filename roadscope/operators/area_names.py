"""Misspelt area names matched to the names that the inventory knows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadscope.operators.names import name_key
from roadscope.schema import AREA_COLUMNS

MAX_EDITS = 2


def similar_names(typed: DataFrame, known: DataFrame, within: list[str], max_edits: int = MAX_EDITS) -> DataFrame:
    """Pairs of a typed and a known name at most ``max_edits`` apart, under the same parents.

    ``typed`` has the columns ``within`` and ``typed``, ``known`` has ``within``
    and ``known`` (further columns are kept).  An edit inserts, removes or
    replaces one character; case and white space don't count.

    A known name is cut into one part more than there may be edits, so at least
    one part is found unchanged in every name within reach, moved by
    ``max_edits`` places at most.  Names meet in an equi-join on such parts, and
    only those pairs are compared in full; the number of parts does not grow
    with the length of a name.
    """
    cuts = max_edits + 1
    length, number = F.col("length"), F.col("number")
    first = F.floor(length * number / cuts).cast("int")
    size = F.floor(length * (number + 1) / cuts).cast("int") - first
    numbers = F.explode(F.sequence(F.lit(0), F.lit(max_edits))).alias("number")

    right = known.withColumn("known_key", name_key("known")).withColumn("length", F.char_length("known_key"))
    right = right.select("*", numbers).withColumn("part", F.substr("known_key", first + 1, size))

    left = typed.select(*within, "typed", name_key("typed").alias("typed_key"))
    about = F.char_length("typed_key")
    left = left.select("*", F.explode(F.sequence(F.greatest(about - max_edits, F.lit(0)), about + max_edits)).alias("length"))
    left = left.select("*", numbers).select("*", F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits))).alias("moved"))
    left = left.withColumn("first", first + F.col("moved")).where((F.col("first") >= 0) & (F.col("first") + size <= about))
    left = left.withColumn("part", F.substr("typed_key", F.col("first") + 1, size)).drop("moved", "first").distinct()

    pairs = left.join(right, [*within, "length", "number", "part"]).drop("length", "number", "part").distinct()
    edits = F.levenshtein("typed_key", "known_key", max_edits)  # -1 beyond the limit
    return pairs.withColumn("edits", edits).where(F.col("edits") >= 0).drop("typed_key", "known_key")


def matched_areas(pending: DataFrame, inventory: DataFrame, max_edits: int = MAX_EDITS) -> DataFrame:
    """The inventory's area for each (regency, district, village) typed in ``pending``, spelling as typed.

    Regencies are matched first, districts among those of the matched regency,
    villages among those of both.  The name with the fewest edits wins, on ties
    the one with more inventory rows, then the first in code-point order.
    Returns the typed names, right_regency, right_district, right_village
    (NULL from the first name on that nothing matches) and edits, their sum.
    Areas with a NULL name are left out on both sides.
    """
    known = inventory.select(*AREA_COLUMNS).dropna().groupBy(*AREA_COLUMNS).agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    matched = pending.select(*AREA_COLUMNS).dropna().distinct().withColumn("edits", F.lit(0))
    for level, column in enumerate(AREA_COLUMNS):
        parents, right = list(AREA_COLUMNS[:level]), f"right_{column}"
        above = [f"right_{c}" for c in parents]
        names = known.groupBy(*[F.col(c).alias(a) for c, a in zip(parents, above)], F.col(column).alias("known"))
        typed = matched.select(*above, F.col(column).alias("typed")).dropna().distinct()
        pairs = similar_names(typed, names.agg(F.sum("rows").alias("rows")), above, max_edits)
        best = F.min(F.struct("edits", -F.col("rows"), "known"))
        closest = pairs.groupBy(*above, F.col("typed").alias(column)).agg(best.alias("best"))
        matched = matched.join(closest, [*above, column], "left").withColumns(
            {right: F.col("best.known"), "edits": F.col("edits") + F.coalesce("best.edits", F.lit(0))}
        ).drop("best").checkpoint()  # each level reads the one above twice
    return matched.select(*AREA_COLUMNS, *[f"right_{c}" for c in AREA_COLUMNS], "edits")

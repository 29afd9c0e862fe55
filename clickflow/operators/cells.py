"""Wide-column cell writes where the newest version of a cell wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CELL = ["row_key", "family", "qualifier"]


def upsert_cells(puts: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Apply writes: each cell keeps the value of its greatest version.

    A tie on the version goes to the greatest value by code point, so the
    result does not depend on arrival order and repeating a write changes
    nothing. ``max`` over (version, value) combines map-side, so a hot cell is
    reduced before the shuffle. Cells not written keep their current value.
    """
    writes = puts.select(*CELL, "value", "version")
    if existing is not None:
        writes = writes.unionByName(existing.select(*CELL, "value", "version"))
    return (
        writes.groupBy(*CELL)
        .agg(F.max(F.struct("version", "value")).alias("_top"))
        .select(*CELL, F.col("_top.value").alias("value"), F.col("_top.version").alias("version"))
    )


def cell_version_conflicts(puts: DataFrame) -> DataFrame:
    """Cells whose newest version was written with two or more different values.

    Identical writes are first collapsed to (cell, version, value, writes) with
    a map-side partial count, so even a cell rewritten millions of times moves
    only one row per distinct value through the shuffles that follow.
    """
    per_value = puts.groupBy(*CELL, "version", "value").agg(F.count(F.lit(1)).alias("n"))
    newest = per_value.groupBy(*CELL).agg(F.max("version").alias("version"))
    at_newest = per_value.join(newest, [*CELL, "version"], "left_semi")
    return (
        at_newest.groupBy(*CELL, "version")
        .agg(F.sort_array(F.collect_list("value")).alias("values"), F.sum("n").alias("writes"))
        .where(F.size("values") >= 2)
        .select(*CELL, "version", "values", "writes")
    )

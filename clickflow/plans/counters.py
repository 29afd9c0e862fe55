"""Queries over counter deltas, counter lookups and cell writes."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import cells, counters
from clickflow.plans import access
from clickflow.sources import read_table


def _deltas(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "counter_deltas")


def increment_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Current counter totals from per-batch deltas; rewritten batches replace, never add."""
    return counters.increment_counters(_deltas(spark, folder))


def lookup_counters(spark: SparkSession, folder: str) -> DataFrame:
    """The total of each requested counter key, or 0 when it was never written."""
    totals = counters.increment_counters(_deltas(spark, folder))
    return counters.lookup_counters(read_table(spark, folder, "lookup_keys"), totals)


def counter_totals_as_of(spark: SparkSession, folder: str, as_of: datetime | None = None) -> DataFrame:
    """Totals as of ``as_of`` (default: after every write)."""
    return counters.counter_totals_as_of(_deltas(spark, folder), as_of)


def counter_replay_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Counter batches written more than once, and whether the rewrites changed them."""
    return counters.counter_replay_audit(_deltas(spark, folder))


def counter_row_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Counter totals rendered as wide-column cells keyed by day, optional host and course."""
    return counters.counter_row_keys(counters.increment_counters(_deltas(spark, folder)))


def counter_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Stored course counter totals compared with a recount from the access log."""
    stored = counters.increment_counters(_deltas(spark, folder))
    return counters.counter_reconcile(stored, access.daily_course_clicks(spark, folder))


def upsert_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Each cell's value at its newest version."""
    return cells.upsert_cells(read_table(spark, folder, "cell_puts"))


def cell_version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Cells whose newest version was written with more than one value."""
    return cells.cell_version_conflicts(read_table(spark, folder, "cell_puts"))

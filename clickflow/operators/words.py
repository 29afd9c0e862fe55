"""Tokenizing and word counts over text lines, documents and agent events."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import decode_body, tokenize


def tokenize_lines(lines: DataFrame, id_col: str = "line_id", line_col: str = "line") -> DataFrame:
    """One row per token: (line id, 1-based position, token)."""
    return lines.select(id_col, F.posexplode(tokenize(F.col(line_col))).alias("position", "token")).select(
        id_col, (F.col("position") + 1).cast("int").alias("position"), "token"
    )


def words(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """One row per token, column ``word``, plus any ``keep`` columns."""
    return lines.select(*(keep or []), F.explode(tokenize(F.col(line_col))).alias("word"))


def word_count(lines: DataFrame, line_col: str = "line", count_col: str = "count") -> DataFrame:
    """Occurrences of each word over all lines (map-side partial counts, then one shuffle)."""
    return words(lines, line_col).groupBy("word").agg(F.count(F.lit(1)).alias(count_col))


def batch_label(time_col: str, interval: str):
    """Start of the ``interval``-long, epoch-aligned batch a landing time falls in."""
    return F.window(time_col, interval).start


def word_count_per_batch(
    lines: DataFrame,
    time_col: str,
    interval: str = "5 seconds",
    line_col: str = "line",
    count_col: str = "count",
) -> DataFrame:
    """Word counts per batch: counts restart for every ``interval`` of landing time."""
    labelled = lines.select(batch_label(time_col, interval).alias("batch_start"), F.col(line_col).alias("line"))
    return (
        words(labelled, keep=["batch_start"])
        .groupBy("batch_start", "word")
        .agg(F.count(F.lit(1)).alias(count_col))
    )


def record_count_per_batch(rows: DataFrame, time_col: str, interval: str = "5 seconds") -> DataFrame:
    """Rows per batch; intervals without rows give no row."""
    return rows.groupBy(batch_label(time_col, interval).alias("batch_start")).agg(F.count(F.lit(1)).alias("records"))


def document_lines(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Split each document's text into lines at every newline (CR stays in the line)."""
    return documents.select(F.explode(F.split(F.col(text_col), "\n")).alias("line"))


def decode_agent_bodies(events: DataFrame) -> DataFrame:
    """Agent event bodies as trimmed UTF-8 text lines."""
    return events.select("event_id", "agent", "landed_at", decode_body(F.col("body")).alias("text"))


def agent_event_counts(events: DataFrame) -> DataFrame:
    """Events per agent and landing hour, with distinct ids and empty bodies counted apart."""
    return events.groupBy("agent", F.date_trunc("hour", "landed_at").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_distinct("event_id").alias("distinct_events"),
        F.count_if(decode_body(F.col("body")) == F.lit("")).alias("empty_bodies"),
    )


def event_patterns(events: DataFrame) -> DataFrame:
    """Event texts with every number as '#': how many events and agents have each, and when."""
    pattern = F.regexp_replace(decode_body(F.col("body")), "[0-9]+", "#").alias("pattern")
    # One row per event and text, before distinct ids are counted.
    seen = events.groupBy(pattern, "agent", "event_id").agg(
        F.min("landed_at").alias("first_seen"), F.max("landed_at").alias("last_seen")
    )
    return seen.groupBy("pattern").agg(
        F.count_distinct("event_id").alias("events"),
        F.count_distinct("agent").alias("agents"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def landed_file_inventory(text_lines: DataFrame, retry_suffix: str = "-retry.txt") -> DataFrame:
    """One row per landed file: line count, line-number range, landing time, re-landed flag."""
    return text_lines.groupBy("source").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.min("landed_at").alias("landed_at"),
    ).withColumn("retry", F.col("source").endswith(retry_suffix))


def sample_per_batch(counts: DataFrame, rows: int = 10, group: str = "batch_start") -> DataFrame:
    """At most ``rows`` rows of each batch, unchanged (a per-group limit, no global sort)."""
    w = Window.partitionBy(group).orderBy("word")
    return counts.withColumn("_n", F.row_number().over(w)).where(F.col("_n") <= rows).drop("_n")

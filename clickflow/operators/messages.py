"""Delivery-level views of a message topic: copies, gaps and undecodable payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions import decode_utf8

COORDS = ["topic", "partition", "offset"]


def dedup_messages(messages: DataFrame) -> DataFrame:
    """One copy per (topic, partition, offset); a line resent under a new offset stays."""
    return messages.dropDuplicates(COORDS)


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Per topic partition: rows, distinct offsets, repeats and offsets never seen."""
    return (
        messages.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("offset").alias("distinct_offsets"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
        )
        .select(
            "topic",
            "partition",
            "rows",
            "distinct_offsets",
            (F.col("rows") - F.col("distinct_offsets")).alias("repeated_rows"),
            "min_offset",
            "max_offset",
            (F.col("max_offset") - F.col("min_offset") + 1 - F.col("distinct_offsets")).alias("missing_offsets"),
        )
    )


def undecodable_messages(messages: DataFrame) -> DataFrame:
    """Messages whose non-null payload is not well-formed UTF-8, with the repaired text."""
    raw = F.col("value").cast("string")
    return messages.where(F.col("value").isNotNull() & ~F.is_valid_utf8(raw)).select(
        *COORDS, decode_utf8(F.col("value")).alias("line")
    )

"""Keying comma-separated lines and filtering them against a blocklist.

Matching is exact: case, surrounding spaces, quotes and the empty string all
count. The blocklist side is de-duplicated; Spark broadcasts it if it is small, so
the large side isn't shuffled for a short list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions import day_key, second_field


def key_by_field(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """Key each line by its second comma-separated field (NULL when there is none)."""
    keep = ["line_id"] if keep is None else keep
    return lines.select(*keep, second_field(F.col(line_col)).alias("key"), F.col(line_col).alias("line"))


def key_list(keys: DataFrame, key_col: str = "key") -> DataFrame:
    """The distinct non-null keys of a blocklist table, as column ``key``."""
    return keys.where(F.col(key_col).isNotNull()).select(F.col(key_col).alias("key")).distinct()


def flag_blocked(keyed: DataFrame, blocked: DataFrame) -> DataFrame:
    """Left outer join: ``blocked`` is true for listed keys, NULL otherwise; every keyed line stays."""
    flags = key_list(blocked).withColumn("blocked", F.lit(True))
    return keyed.where(F.col("key").isNotNull()).join(flags, "key", "left")


def drop_blocked(keyed: DataFrame, blocked: DataFrame) -> DataFrame:
    """Anti join: the keyed lines whose key is not listed, unchanged and with repeats kept."""
    return keyed.where(F.col("key").isNotNull()).join(key_list(blocked), "key", "left_anti")


def drop_blocked_since(keyed: DataFrame, blocked: DataFrame, time_col: str = "batch_start") -> DataFrame:
    """Keyed lines whose key wasn't listed yet at ``time_col``, with the ``list_version`` of then.

    ``blocked`` holds keys with the time ``added_at`` from which each is blocked. The version
    is the time of the latest addition, NULL before the first.
    """
    added = blocked.where(F.col("key").isNotNull())
    since = added.groupBy("key").agg(F.min("added_at").alias("since"))
    kept = keyed.where(F.col("key").isNotNull()).join(
        since, (keyed["key"] == since["key"]) & (since["since"] <= keyed[time_col]), "left_anti"
    )
    # One row that holds the few times at which the list changed.
    times = added.agg(F.collect_set("added_at").alias("times"))
    version = F.array_max(F.filter("times", lambda time: time <= F.col(time_col)))
    return kept.join(F.broadcast(times)).withColumn("list_version", version).drop("times")


def unkeyed_lines(keyed: DataFrame) -> DataFrame:
    """Lines without a second field; they cannot be matched and go to a rejects output."""
    return keyed.where(F.col("key").isNull()).withColumn("reason", F.lit("fields"))


def blocked_line_counts(flagged: DataFrame, time_col: str = "arrived_at") -> DataFrame:
    """Dropped lines per arrival day and blocked key."""
    return (
        flagged.where(F.col("blocked"))
        .groupBy(day_key(F.col(time_col)).alias("day"), "key")
        .agg(F.count(F.lit(1)).alias("dropped"))
    )

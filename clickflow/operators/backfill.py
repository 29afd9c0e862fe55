"""Batch recomputation of both daily click counters from the message archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions import day_key, referrer_host
from clickflow.operators import access_log as al
from clickflow.operators import clicks


def daily_counters(per_host: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Course totals (sums over hosts) and referrer totals (rows with a host) from clicks per (day, host, course_id)."""
    course = per_host.groupBy("day", "course_id").agg(F.sum("click_count").cast("bigint").alias("click_count"))
    referrer = per_host.where(F.col("host").isNotNull())
    return course, referrer


def click_backfill(messages: DataFrame, out: str) -> None:
    """Recompute both counters and the rejects from ``messages`` into ``out``.

    Writes ``course/`` and ``referrer/`` partitioned by day and ``rejects/``
    with their reason. Each output folder is replaced as a whole, so a rerun
    overwrites instead of adding.
    """
    both = clicks_and_rejects(al.classify_messages(messages)).persist()
    per_host = both.where(F.col("reject").isNull())
    course, referrer = daily_counters(per_host)
    static = {"partitionOverwriteMode": "static"}
    # Adaptive execution splits a large day over several files and keeps a small one in one.
    course.hint("rebalance", "day").write.mode("overwrite").options(**static).partitionBy("day").parquet(f"{out}/course")
    referrer = referrer.select("day", "host", "course_id", "click_count").hint("rebalance", "day")
    referrer.write.mode("overwrite").options(**static).partitionBy("day").parquet(f"{out}/referrer")
    reject_rows(both).write.mode("overwrite").options(**static).parquet(f"{out}/rejects")
    both.unpersist()


def clicks_and_rejects(classified: DataFrame) -> DataFrame:
    """Clicks per (day, host or NULL, course_id), and each ``reject`` with its number of copies.

    One pass over the archive gives both; neither is more than a small part of it.
    """
    rejected = F.col("reason").isNotNull()
    click = ~rejected & (F.col("course_id") != 0)
    return (
        classified.where(rejected | click)
        .groupBy(
            F.when(click, day_key(F.col("ts"))).alias("day"),
            F.when(click, referrer_host(F.col("referer"))).alias("host"),
            F.when(click, F.col("course_id")).alias("course_id"),
            F.when(rejected, F.struct(*al.COORDS, "line", "reason")).alias("reject"),
        )
        .agg(F.count(F.lit(1)).alias("click_count"))
    )


def reject_rows(both: DataFrame) -> DataFrame:
    """Each reject of ``clicks_and_rejects`` as often as it came."""
    copies = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("click_count")))
    return both.where(F.col("reject").isNotNull()).select("reject.*", copies.alias("copy")).drop("copy")


def read_backfill(spark: SparkSession, out: str) -> DataFrame:
    """The backfilled counters as (counter, day, host, course_id, click_count)."""
    course = spark.read.schema("course_id INT, click_count BIGINT, day STRING").parquet(f"{out}/course")
    referrer = spark.read.schema("host STRING, course_id INT, click_count BIGINT, day STRING").parquet(
        f"{out}/referrer"
    )
    return clicks.counter_rows(course, referrer)

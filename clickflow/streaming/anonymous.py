"""The access log without personal data, published batch by batch.

A client's name is a digest of its address and a secret of the day. Secrets lie in a folder
of their own, one file per day. Without a day's file nobody can tell any more, nor test, who
was behind the names of that day; the published rows stay as they are. Delete a file only
when no more rows of its day can arrive: those would get names from a new secret.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.functions import day_key, referrer_host
from clickflow.operators import access_log as al
from clickflow.streaming.batches import fan_out, run_per_batch

PUBLISHED = "client STRING, ts TIMESTAMP, course_id INT, status_code INT, host STRING"


class DaySecrets:
    """One random secret per day below ``root``, made when the day is first asked for."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def of_days(self, days: list[str]) -> DataFrame:
        """(day, secret) of each of ``days``."""
        for day in days:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/day={day}/_SUCCESS")
            if not path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
                row = self.spark.createDataFrame([(secrets.token_hex(32),)], "secret STRING")
                row.coalesce(1).write.mode("overwrite").parquet(f"{self.root}/day={day}")
        paths = [f"{self.root}/day={day}" for day in days]
        if not paths:
            return self.spark.createDataFrame([], "secret STRING, day STRING")
        return self.spark.read.schema("secret STRING, day STRING").option("basePath", self.root).parquet(*paths)


def anonymous_rows(rows: DataFrame, day_secrets: DataFrame) -> DataFrame:
    """Parsed rows with a name for each client and day, and only the host of their referrers."""
    host = F.nullif(F.regexp_replace(referrer_host(F.col("referer")), "(?s)^.*@", ""), F.lit(""))
    named = rows.withColumn("day", day_key(F.col("ts"))).join(day_secrets, "day")
    client = F.sha2(F.concat("secret", F.lit(" "), F.coalesce("ip", F.lit(""))), 256)
    return named.select(client.alias("client"), "ts", "course_id", "status_code", host.alias("host"))


def start_anonymous_log(messages: DataFrame, root: str, secrets_root: str, trigger: dict | None = None) -> StreamingQuery:
    """Publish every row that can be parsed below ``root``, without addresses; secrets go to ``secrets_root``.

    A replayed batch replaces its rows, with the same names.
    """
    day_secrets = DaySecrets(messages.sparkSession, secrets_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        def publish(rows: DataFrame) -> None:
            days = sorted(row["day"] for row in rows.select(day_key(F.col("ts")).alias("day")).distinct().collect())
            out = anonymous_rows(rows, day_secrets.of_days(days))
            out.write.mode("overwrite").parquet(f"{root}/rows/batch_id={batch_id}")

        fan_out(al.parse_access_log(batch).select("ip", "ts", "course_id", "status_code", "referer"), publish)

    return run_per_batch(messages, process, f"{root}/checkpoint", trigger or {"processingTime": "60 seconds"})


def published_rows(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(PUBLISHED).parquet(f"{root}/rows").select(*[c.split()[0] for c in PUBLISHED.split(", ")])

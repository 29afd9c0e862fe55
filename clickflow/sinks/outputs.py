"""Output helpers shared by batch code and micro-batch callbacks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def preview(df: DataFrame, rows: int | None = 10, label: str | None = None) -> None:
    """Print an unordered sample of at most ``rows`` rows (a cheap ``limit``, no sort).

    With ``rows`` None all rows are printed, fetched one partition at a time. They are put into
    lines where they are, and come as a few long texts instead of very many rows.
    """
    if rows is not None and rows <= 0:
        return
    if label:
        print(f"-------------------------------------------\n{label}\n-------------------------------------------")
    if rows is not None:
        df.show(rows, truncate=False)
        return
    print(" | ".join(df.columns))

    def joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield pa.RecordBatch.from_pydict({"lines": ["\n".join(batch.column(0).to_pylist())]})

    values = [F.coalesce(F.col(f"`{name}`").cast("string"), F.lit("None")) for name in df.columns]
    for piece in df.select(F.concat_ws(" | ", *values).alias("lines")).mapInArrow(joined, "lines string").toLocalIterator():
        print(piece["lines"])

def append_jdbc(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
) -> None:
    """Append rows to a relational table with Spark's JDBC writer.

    Values travel as bound parameters, so apostrophes, quotes and semicolons in
    words are stored unchanged. Connection details come from the caller.
    """
    opts = {"batchsize": str(batch_size), **(properties or {})}
    df.write.mode("append").jdbc(url, table, properties=opts)


def message_frame(df: DataFrame, value_col: str = "line") -> DataFrame:
    """Rows -> keyless text messages (a single ``value`` column)."""
    return df.select(F.col(value_col).cast("string").alias("value"))


def _kafka_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    # Leader acknowledgement only, as the producer this replaces used.
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic, "kafka.acks": "1"}


def publish_messages(df: DataFrame, bootstrap_servers: str, topic: str, value_col: str = "line") -> None:
    """Publish each row of a table as a keyless text message to ``topic``."""
    message_frame(df, value_col).write.format("kafka").options(**_kafka_options(bootstrap_servers, topic)).save()


def publish_stream(df: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str, value_col: str = "line"):
    """Publish a stream's rows as keyless text messages; returns the started query."""
    return (
        message_frame(df, value_col)
        .writeStream.format("kafka")
        .options(**_kafka_options(bootstrap_servers, topic))
        .option("checkpointLocation", checkpoint)
        .start()
    )

"""Per-batch processing with ``foreachBatch``: run a table function on each micro-batch."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery


def run_per_batch(
    stream: DataFrame,
    fn: Callable[[DataFrame, int], None],
    checkpoint: str,
    trigger: dict | None = None,
    query_name: str | None = None,
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query that calls ``fn(batch_df, batch_id)`` for every micro-batch.

    ``trigger`` is passed to ``DataStreamWriter.trigger`` (for example
    ``{"processingTime": "60 seconds"}`` or ``{"availableNow": True}``).
    Progress lives in ``checkpoint``; after a restart the last unfinished batch
    is replayed with the same id, so ``fn`` must be idempotent per batch id.

    A stateful query fixes its number of state partitions when it first starts
    and keeps it in the checkpoint. ``state_partitions`` sets that number for
    this query only (the session setting is restored once the query runs);
    size it to the state, not to one batch.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(**(trigger or {"processingTime": "5 seconds"}))
    if state_partitions is None:
        return writer.start()
    spark = stream.sparkSession
    key = "spark.sql.shuffle.partitions"
    previous = spark.conf.get(key)
    spark.conf.set(key, str(state_partitions))
    try:
        return writer.start()
    finally:
        spark.conf.set(key, previous)


def fan_out(batch: DataFrame, *writers: Callable[[DataFrame], None]) -> None:
    """Send one batch to several sinks, computing it once (persist, write each, unpersist)."""
    batch.persist()
    try:
        for write in writers:
            write(batch)
    finally:
        batch.unpersist()


def query_id(spark: SparkSession, checkpoint: str) -> str:
    """The id a streaming query keeps across restarts from ``checkpoint``.

    It is created with the checkpoint and dies with it, which makes it the
    natural run id for per-batch output: a new checkpoint restarts batch ids at
    0 under a new run id.
    """
    text = spark.read.text(f"{checkpoint.rstrip('/')}/metadata").first()[0]
    return json.loads(text)["id"]


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise err

"""Queries that run the streaming jobs over a table replayed as a stream.

Each function streams the table's files through the real job with an
``availableNow`` trigger into a fresh folder below the cluster's checkpoint
folder, waits for it to finish, and returns what the job stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickflow.operators import backfill, counters, words
from clickflow.session import scratch_path
from clickflow.sinks.outputs import message_frame
from clickflow.sources import read_table, stream_table
from clickflow.streaming import anonymous, jobs, topics
from clickflow.streaming.batches import run_to_end
from clickflow.streaming.counter_store import latest_attempts, read_snapshot, totals_with_snapshot, write_snapshot

ONCE = {"availableNow": True}


def _stream(spark: SparkSession, folder: str, name: str):
    """The whole table as one micro-batch: its rows fall into batches by their own times."""
    return stream_table(spark, folder, name)


def _cores(spark: SparkSession) -> int:
    """Parts of a replay's state: it is read once, so one per core will do."""
    return spark.sparkContext.defaultParallelism


def click_stats_job(spark: SparkSession, folder: str) -> DataFrame:
    """The click statistics job run over the message table; returns both counters."""
    root = scratch_path(spark, "click_stats_job")
    run_to_end(jobs.start_click_stats(_stream(spark, folder, "access_messages"), root, trigger=ONCE))
    return jobs.click_stats_totals(spark, root)


def click_stats_job_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """The messages that the click statistics job could not parse, with the run and batch that read them."""
    root = scratch_path(spark, "click_stats_job_rejects")
    run_to_end(jobs.start_click_stats(_stream(spark, folder, "access_messages"), root, trigger=ONCE))
    return jobs.read_rejects(spark, root).select(
        "run_id", "batch_id", "topic", "partition", "offset", "line", "reason"
    )


def running_daily_course_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Daily course counter accumulated across streaming batches, late rows included."""
    root = scratch_path(spark, "running_daily_course_clicks")
    run_to_end(jobs.start_running_daily_clicks(_stream(spark, folder, "access_messages"), root, "course", trigger=ONCE))
    return jobs.running_daily_totals(spark, root, "course")


def running_daily_referrer_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Daily referrer counter accumulated across streaming batches."""
    root = scratch_path(spark, "running_daily_referrer_clicks")
    messages = _stream(spark, folder, "access_messages")
    run_to_end(jobs.start_running_daily_clicks(messages, root, "referrer", trigger=ONCE))
    return jobs.running_daily_totals(spark, root, "referrer")


def search_phrase_clicks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Daily course clicks per search phrase that visitors came from, kept by a streaming job."""
    root = scratch_path(spark, "search_phrase_clicks_job")
    run_to_end(jobs.start_search_phrase_clicks(_stream(spark, folder, "access_messages"), root, trigger=ONCE))
    return jobs.search_phrase_totals(spark, root)


def deduplicated_daily_course_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Daily course counter from a stream that drops redelivered copies of a message."""
    root = scratch_path(spark, "deduplicated_daily_course_clicks")
    messages = _stream(spark, folder, "access_messages")
    run_to_end(jobs.start_running_daily_clicks(messages, root, trigger=ONCE, deduplicate=True, state_partitions=_cores(spark)))
    return jobs.running_daily_totals(spark, root, "course")


def file_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch word counts of landed text lines."""
    root = scratch_path(spark, "file_word_count_job")
    run_to_end(jobs.start_word_count(_stream(spark, folder, "text_lines"), root, "landed_at", trigger=ONCE))
    return jobs.word_counts_by_batch(spark, root)


def kafka_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch word counts of message payloads."""
    root = scratch_path(spark, "kafka_word_count_job")
    run_to_end(topics.count_topic_words(_stream(spark, folder, "access_messages"), root, trigger=ONCE))
    return jobs.word_counts_by_batch(spark, root)


def kafka_record_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per streaming batch."""
    root = scratch_path(spark, "kafka_record_count_job")
    run_to_end(topics.count_topic_records(_stream(spark, folder, "access_messages"), root, trigger=ONCE))
    return jobs.record_counts_by_batch(spark, root)


def agent_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch word counts of landed agent event bodies."""
    root = scratch_path(spark, "agent_word_count_job")
    bodies = words.decode_agent_bodies(_stream(spark, folder, "agent_events"))
    run_to_end(jobs.start_word_count(bodies, root, "landed_at", line_col="text", trigger=ONCE))
    return jobs.word_counts_by_batch(spark, root)


def jdbc_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch word counts appended (never merged) to a table, one row per word and batch.

    The job is the one ``start_jdbc_word_count`` runs against a database; here
    the append-only sink is a Parquet table in the run folder.
    """
    root = scratch_path(spark, "jdbc_word_count_job")
    lines = _stream(spark, folder, "text_lines")
    sink = jobs.append_parquet(f"{root}/wordcount")
    run_to_end(jobs.start_append_word_count(lines, f"{root}/checkpoint", sink, trigger=ONCE))
    stored = spark.read.schema("word STRING, wordcount BIGINT, batch_start TIMESTAMP, batch_id BIGINT").parquet(
        f"{root}/wordcount"
    )
    return stored.select("batch_start", "word", "wordcount")


def running_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running count per word since the stream started."""
    root = scratch_path(spark, "running_word_count_job")
    run_to_end(jobs.start_running_word_count(_stream(spark, folder, "text_lines"), root, trigger=ONCE, state_partitions=_cores(spark)))
    return jobs.running_word_totals(spark, root)


def sql_word_count_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per-batch word counts computed by SQL over a view of each batch."""
    root = scratch_path(spark, "sql_word_count_job")
    run_to_end(jobs.start_sql_word_count(_stream(spark, folder, "text_lines"), root, "landed_at", trigger=ONCE))
    return jobs.word_counts_by_batch(spark, root, count_col="total")


def preview_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The (at most ten) rows the word-count job prints for each batch."""
    root = scratch_path(spark, "preview_batches")
    lines = _stream(spark, folder, "text_lines")
    run_to_end(jobs.start_word_count(lines, root, "landed_at", trigger=ONCE, keep_preview=True))
    return jobs.previewed_rows(spark, root)


def blocklist_filter_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed keyed lines that survive the blocklist, unchanged."""
    root = scratch_path(spark, "blocklist_filter_job")
    lines = _stream(spark, folder, "keyed_lines")
    blocked = read_table(spark, folder, "blocked_keys")
    run_to_end(jobs.start_blocklist_filter(lines, blocked, root, trigger=ONCE))
    return jobs.blocklist_kept(spark, root)


def live_blocklist_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed lines whose key wasn't blocked when they arrived, by a list that grows meanwhile."""
    root = scratch_path(spark, "live_blocklist_job")
    lines = _stream(spark, folder, "keyed_lines")
    run_to_end(jobs.start_live_blocklist_filter(lines, lambda: read_table(spark, folder, "blocked_keys"), root, trigger=ONCE))
    return jobs.blocklist_kept(spark, root, "line_id BIGINT, line STRING, batch_start TIMESTAMP, list_version TIMESTAMP")


def anonymous_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """The access log with a new name for each client and day, and no other personal data."""
    root = scratch_path(spark, "anonymous_access_log")
    secrets_root = scratch_path(spark, "anonymous_access_log_secrets")
    run_to_end(anonymous.start_anonymous_log(_stream(spark, folder, "access_messages"), root, secrets_root, trigger=ONCE))
    return anonymous.published_rows(spark, root)


def publish_clean_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The messages that would be published: one keyless text value per well-formed line."""
    return message_frame(topics.clean_lines(read_table(spark, folder, "access_messages")), "line")


def click_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Both daily counters recomputed from the archive and written by day; returns what was written."""
    out = scratch_path(spark, "click_backfill")
    backfill.click_backfill(read_table(spark, folder, "access_messages"), out)
    return backfill.read_backfill(spark, out)


def counter_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll all deltas into a snapshot, then read totals back through snapshot + newer batches."""
    deltas = read_table(spark, folder, "counter_deltas")
    path = scratch_path(spark, "counter_rollup")
    write_snapshot(spark, path, counters.held_totals(deltas), latest_attempts(deltas))
    snap_totals, snap_coverage = read_snapshot(spark, path)
    return totals_with_snapshot(snap_totals, snap_coverage, deltas)

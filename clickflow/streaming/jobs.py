"""Long-running streaming jobs.

Every job is a streaming source, a per-batch table function from
``clickflow.operators`` and idempotent per-batch output, wired together with
``foreachBatch`` and a checkpoint. A batch's output goes to a folder named by
its batch id (and run id for counters) and is overwritten on replay, so
restarts and retries never double count.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clickflow.operators import access_log as al
from clickflow.operators import blocklist, clicks, words
from clickflow.operators.backfill import clicks_and_rejects, daily_counters, reject_rows
from clickflow.session import builder, shared_root
from clickflow.sinks import append_jdbc, preview
from clickflow.sources.streams import read_kafka
from clickflow.streaming.batches import fan_out, query_id, run_per_batch
from clickflow.streaming.counter_store import CounterStore
from clickflow.streaming.intervals import OpenIntervals, run_per_interval

MAIN_INTERVAL = "60 seconds"
# Messages per batch at most, so that a first start does not read a topic's whole retention at once.
MAX_OFFSETS = 50_000_000
EXAMPLE_INTERVAL = "5 seconds"
PHRASE_KEY = {"day": "STRING", "phrase": "STRING", "course_id": "INT"}


def _write_batch_dir(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/batch_id={batch_id}")


class _RunId:
    """Resolves the run id from the checkpoint once the query has created it."""

    def __init__(self, spark: SparkSession, checkpoint: str):
        self.spark, self.checkpoint, self.value = spark, checkpoint, None

    def __call__(self) -> str:
        if self.value is None:
            self.value = query_id(self.spark, self.checkpoint)
        return self.value


# ---------------------------------------------------------------- click statistics


def click_stats_batch(store: CounterStore, rejects_root: str, run_id: Callable[[], str]):
    """The per-batch step of the click statistics job.

    Parses the batch once. What is persisted is small: clicks per (day, host, course), which
    give both counters, and the rejects. Each write replaces the batch's own folder.
    """

    def process(batch: DataFrame, batch_id: int) -> None:
        run = run_id()

        def rejects(both: DataFrame) -> None:
            _write_batch_dir(reject_rows(both), f"{rejects_root}/run_id={run}", batch_id)

        def counters(both: DataFrame) -> None:
            course, referrer = daily_counters(both.where(F.col("reject").isNull()))
            course = course.withColumn("host", F.lit(None).cast("string"))
            store.write_counters({"course": course, "referrer": referrer}, run, batch_id)

        fan_out(clicks_and_rejects(al.classify_messages(batch)), rejects, counters)

    return process


def start_click_stats(
    messages: DataFrame,
    root: str,
    checkpoint: str | None = None,
    trigger: dict | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start the click statistics job on a message stream.

    Layout below ``root``: ``counters/`` (a ``CounterStore``), ``rejects/`` and,
    unless given, ``checkpoint/``. Late rows count toward their own event day;
    there is no watermark, so nothing is dropped for lateness.
    """
    spark = messages.sparkSession
    checkpoint = checkpoint or f"{root}/checkpoint"
    store = CounterStore(spark, f"{root}/counters")
    fn = click_stats_batch(store, f"{root}/rejects", _RunId(spark, checkpoint))
    return run_per_batch(messages, fn, checkpoint, trigger or {"processingTime": MAIN_INTERVAL}, query_name)


def click_stats_totals(spark: SparkSession, root: str) -> DataFrame:
    """Both counters as (counter, day, host, course_id, click_count)."""
    return CounterStore(spark, f"{root}/counters").totals()


def read_rejects(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(
        "topic STRING, partition INT, offset BIGINT, line STRING, reason STRING, run_id STRING, batch_id BIGINT"
    ).parquet(f"{root}/rejects")


USAGE = "Usage: click_stats_job <brokers-or-quorum> <group> <topics> <threads>"


def parse_args(argv: list[str]) -> tuple[str, str, str, int]:
    """Exactly four arguments: servers, consumer group, comma-separated topics, thread count."""
    if len(argv) != 4 or not argv[3].isdigit():
        raise SystemExit(USAGE)
    servers, group, topics, threads = argv
    return servers, group, topics, int(threads)


def main(argv: list[str] | None = None) -> None:
    """Run the click statistics job against a topic until stopped.

    Read parallelism follows the topic's partitions; ``threads`` raises it by
    asking the Kafka source for at least that many input partitions. Offsets
    live in the checkpoint below ``spark.checkpoint.dir``, so a restart
    resumes where the last finished batch ended.
    """
    servers, group, topics, threads = parse_args(sys.argv[1:] if argv is None else argv)
    spark = builder("click_stats_job").getOrCreate()
    name = quote(group, safe="") + "/" + quote(topics, safe="")
    root = f"{shared_root(spark)}/clickflow/click_stats_job/{name}"
    messages = read_kafka(spark, servers, topics, group_id=group, min_partitions=threads, max_offsets_per_trigger=MAX_OFFSETS)
    start_click_stats(messages, root, query_name=f"click_stats {group} {topics}").awaitTermination()


# ---------------------------------------------------------------- running daily counters


def start_running_daily_clicks(
    messages: DataFrame,
    root: str,
    counter: str = "course",
    checkpoint: str | None = None,
    trigger: dict | None = None,
    deduplicate: bool = False,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Accumulate one daily counter (``course`` or ``referrer``) across batches.

    Each batch's per-day deltas go to the counter store; a late row is added to
    its own day however old it is (no watermark, no eviction). With
    ``deduplicate``, a (topic, partition, offset) counts once however often it
    is delivered: the stream keeps every seen message id in its state store
    (RocksDB is advisable for large topics), across restarts. ``state_partitions`` fixes in
    how many parts, when the job first starts.
    """
    spark = messages.sparkSession
    checkpoint = checkpoint or f"{root}/checkpoint"
    store = CounterStore(spark, f"{root}/counters")
    run_id = _RunId(spark, checkpoint)
    if deduplicate:
        messages = messages.dropDuplicates(al.COORDS)

    def process(batch: DataFrame, batch_id: int) -> None:
        rows = al.course_clicks(al.parse_access_log(batch))
        if counter == "course":
            daily = clicks.daily_course_clicks(rows).withColumn("host", F.lit(None).cast("string"))
        else:
            daily = clicks.daily_referrer_clicks(al.referred_clicks(rows))
        store.write_batch(counter, run_id(), batch_id, daily)

    return run_per_batch(
        messages,
        process,
        checkpoint,
        trigger or {"processingTime": MAIN_INTERVAL},
        state_partitions=state_partitions if deduplicate else None,
    )


def running_daily_totals(spark: SparkSession, root: str, counter: str = "course") -> DataFrame:
    totals = CounterStore(spark, f"{root}/counters").totals(counter)
    if counter == "course":
        return totals.select("day", "course_id", "click_count")
    return totals.select("day", "host", "course_id", "click_count")


def start_search_phrase_clicks(
    messages: DataFrame, root: str, checkpoint: str | None = None, trigger: dict | None = None
) -> StreamingQuery:
    """Keep daily course clicks per search phrase that the visitor came from.

    Like the daily counters, totals don't depend on how the messages are dealt into batches,
    nor on restarts and replays.
    """
    spark = messages.sparkSession
    checkpoint = checkpoint or f"{root}/checkpoint"
    store, run_id = CounterStore(spark, f"{root}/counters", PHRASE_KEY), _RunId(spark, checkpoint)

    def process(batch: DataFrame, batch_id: int) -> None:
        daily = clicks.daily_phrase_clicks(al.course_clicks(al.parse_access_log(batch)))
        store.write_batch("phrase", run_id(), batch_id, daily)

    return run_per_batch(messages, process, checkpoint, trigger or {"processingTime": MAIN_INTERVAL})


def search_phrase_totals(spark: SparkSession, root: str) -> DataFrame:
    return CounterStore(spark, f"{root}/counters", PHRASE_KEY).totals().drop("counter")


# ---------------------------------------------------------------- event-time windows on a stream


def start_hourly_clicks(messages: DataFrame, root: str, trigger: dict | None = None) -> StreamingQuery:
    """Hourly tumbling-window course clicks, every row counted however late.

    Update mode: each batch writes only the (hour, course) counts it changed,
    so the work per batch follows the batch, not the whole history.
    """
    counts = clicks.hourly_course_clicks(al.course_clicks(al.parse_access_log(messages)))

    def process(batch: DataFrame, batch_id: int) -> None:
        _write_batch_dir(batch, f"{root}/updates", batch_id)

    return run_per_batch(counts, process, f"{root}/checkpoint", trigger, output_mode="update")


def hourly_totals(spark: SparkSession, root: str) -> DataFrame:
    """Latest count of every (hour, course) from the update log."""
    updates = spark.read.schema(
        "window_start TIMESTAMP, course_id INT, click_count BIGINT, batch_id BIGINT"
    ).parquet(f"{root}/updates")
    return updates.groupBy("window_start", "course_id").agg(F.max_by("click_count", "batch_id").alias("click_count"))


def start_watermarked_daily_clicks(
    messages: DataFrame,
    root: str,
    delay: str = "1 day",
    trigger: dict | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Daily course clicks that discard rows arriving later than ``delay`` behind the newest event time.

    Update mode: each batch writes the windows it changed; the state of a day
    is dropped once the watermark passes it, and later rows for it are ignored.
    """
    rows = al.course_clicks(al.parse_access_log(messages)).withWatermark("ts", delay)
    counts = rows.groupBy(F.window("ts", "1 day").alias("w"), "course_id").agg(F.count(F.lit(1)).alias("click_count"))
    counts = counts.select(F.col("w.start").alias("window_start"), "course_id", "click_count")

    def process(batch: DataFrame, batch_id: int) -> None:
        _write_batch_dir(batch, f"{root}/updates", batch_id)

    return run_per_batch(
        counts, process, f"{root}/checkpoint", trigger, output_mode="update", state_partitions=state_partitions
    )


def watermarked_totals(spark: SparkSession, root: str) -> DataFrame:
    """Latest count of every (day, course) from the update log."""
    updates = spark.read.schema(
        "window_start TIMESTAMP, course_id INT, click_count BIGINT, batch_id BIGINT"
    ).parquet(f"{root}/updates")
    return updates.groupBy("window_start", "course_id").agg(F.max_by("click_count", "batch_id").alias("click_count")).select(
        F.date_format("window_start", "yyyyMMdd").alias("day"), "course_id", "click_count"
    )


# ---------------------------------------------------------------- word counts


def start_word_count(
    lines: DataFrame,
    root: str,
    time_col: str,
    interval: str = EXAMPLE_INTERVAL,
    line_col: str = "line",
    trigger: dict | None = None,
    preview_rows: int = 10,
    count_col: str = "count",
    keep_preview: bool = False,
    complete: bool | None = None,
) -> StreamingQuery:
    """Word counts per batch: counts restart every ``interval`` of landing time.

    An interval's rows may come in several micro-batches; its counts are printed and stored
    once, when a later interval has begun. Up to ``preview_rows`` rows of every interval are
    printed; with ``keep_preview`` the printed rows are also stored under ``preview/``.
    """

    def hand_on(counts: DataFrame, number: int) -> None:
        def show(c: DataFrame) -> None:
            sample = words.sample_per_batch(c, preview_rows).persist()
            preview(sample, None, f"Batch: {number}")
            if keep_preview:
                _write_batch_dir(sample, f"{root}/preview", number)
            sample.unpersist()

        fan_out(counts, show, lambda c: _write_batch_dir(c, f"{root}/counts", number))

    def count(batch: DataFrame) -> DataFrame:
        return words.word_count_per_batch(batch, time_col, interval, line_col, count_col)

    intervals = OpenIntervals(lines.sparkSession, f"{root}/open", count_col, hand_on)
    trigger = trigger or {"processingTime": interval}
    return run_per_interval(lines, count, intervals, f"{root}/checkpoint", trigger, complete)


def previewed_rows(spark: SparkSession, root: str, count_col: str = "count") -> DataFrame:
    """The rows the word-count job printed, as stored with ``keep_preview``."""
    return spark.read.schema(f"batch_start TIMESTAMP, word STRING, `{count_col}` BIGINT, batch_id BIGINT").parquet(
        f"{root}/preview"
    ).select("batch_start", "word", count_col)


def word_counts_by_batch(spark: SparkSession, root: str, count_col: str = "count") -> DataFrame:
    out = spark.read.schema(f"batch_start TIMESTAMP, word STRING, `{count_col}` BIGINT, batch_id BIGINT").parquet(
        f"{root}/counts"
    )
    return out.groupBy("batch_start", "word").agg(F.sum(count_col).alias(count_col))


def start_record_count(
    rows: DataFrame,
    root: str,
    time_col: str,
    interval: str = EXAMPLE_INTERVAL,
    trigger: dict | None = None,
    complete: bool | None = None,
) -> StreamingQuery:
    """Rows per ``interval`` of their time, printed and stored once the interval is over."""

    def hand_on(counts: DataFrame, number: int) -> None:
        fan_out(
            counts,
            lambda c: preview(c, None, f"Batch: {number}"),
            lambda c: _write_batch_dir(c, f"{root}/counts", number),
        )

    intervals = OpenIntervals(rows.sparkSession, f"{root}/open", "records", hand_on)
    trigger = trigger or {"processingTime": interval}
    return run_per_interval(
        rows,
        lambda batch: words.record_count_per_batch(batch, time_col, interval),
        intervals,
        f"{root}/checkpoint",
        trigger,
        complete,
    )


def record_counts_by_batch(spark: SparkSession, root: str) -> DataFrame:
    out = spark.read.schema("batch_start TIMESTAMP, records BIGINT, batch_id BIGINT").parquet(f"{root}/counts")
    return out.groupBy("batch_start").agg(F.sum("records").alias("records"))


def start_append_word_count(
    lines: DataFrame,
    checkpoint: str,
    append: Callable[[DataFrame], None],
    time_col: str = "landed_at",
    interval: str = EXAMPLE_INTERVAL,
    trigger: dict | None = None,
    preview_rows: int = 10,
    complete: bool | None = None,
) -> StreamingQuery:
    """Hand each interval's (word, wordcount, batch_start, batch_id) rows to an append-only sink.

    Rows are appended, never merged: one per word and interval, once the interval is over,
    however many micro-batches its lines came in. Lines that land after that give rows of
    their own. Delivery is at least once: what a batch replayed after a failure appends
    again has the same ``batch_id``.
    """

    def hand_on(counts: DataFrame, number: int) -> None:
        fan_out(
            counts.select("word", "wordcount", "batch_start", F.lit(number).cast("bigint").alias("batch_id")),
            lambda c: preview(words.sample_per_batch(c, preview_rows), None, f"Batch: {number}"),
            append,
        )

    intervals = OpenIntervals(lines.sparkSession, f"{checkpoint}-open", "wordcount", hand_on)
    return run_per_interval(
        lines,
        lambda batch: words.word_count_per_batch(batch, time_col, interval, count_col="wordcount"),
        intervals,
        checkpoint,
        trigger or {"processingTime": interval},
        complete,
    )


def start_jdbc_word_count(
    lines: DataFrame,
    checkpoint: str,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    **kwargs,
) -> StreamingQuery:
    """Append each batch's word counts to a relational table with Spark's JDBC writer.

    Connection details (``url``, driver, user, ...) come from the caller; values
    travel as bound parameters, so quotes and semicolons in words are stored
    unchanged.
    """
    return start_append_word_count(lines, checkpoint, lambda c: append_jdbc(c, url, table, properties), **kwargs)


def append_parquet(path: str) -> Callable[[DataFrame], None]:
    """An append-only Parquet table as a per-batch sink."""
    return lambda df: df.write.mode("append").parquet(path)


def start_sql_word_count(
    lines: DataFrame,
    root: str,
    time_col: str,
    interval: str = EXAMPLE_INTERVAL,
    view: str = "words",
    trigger: dict | None = None,
    preview_rows: int = 20,
) -> StreamingQuery:
    """Expose each batch's words as a view and count them with SQL.

    The view holds one row per token: ``word`` and the batch label
    ``batch_start``. The query runs in the batch's own session, where the view
    lives.
    """
    statement = f"SELECT batch_start, word, COUNT(*) AS total FROM {view} GROUP BY batch_start, word"

    def process(batch: DataFrame, batch_id: int) -> None:
        labelled = batch.select(words.batch_label(time_col, interval).alias("batch_start"), "line")
        words.words(labelled, keep=["batch_start"]).createOrReplaceTempView(view)
        totals = batch.sparkSession.sql(statement)
        fan_out(
            totals,
            lambda c: preview(words.sample_per_batch(c, preview_rows), None, f"Batch: {batch_id}"),
            lambda c: _write_batch_dir(c, f"{root}/counts", batch_id),
        )

    return run_per_batch(lines, process, f"{root}/checkpoint", trigger or {"processingTime": interval})


def start_running_word_count(
    lines: DataFrame,
    root: str,
    mode: str = "complete",
    trigger: dict | None = None,
    preview_rows: int = 10,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Running count per word since the start, kept in the checkpointed state store.

    ``mode="complete"`` emits every word each batch (the table is replaced);
    ``mode="update"`` emits only the words whose count changed (rows are
    appended per batch, the latest one per word wins). ``state_partitions`` fixes in how many
    parts the counts are kept, when the job first starts.
    """
    counts = words.words(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))

    def process(batch: DataFrame, batch_id: int) -> None:
        if mode == "complete":
            fan_out(
                batch,
                lambda c: preview(c, preview_rows, f"Batch: {batch_id}"),
                lambda c: c.write.mode("overwrite").parquet(f"{root}/totals"),
            )
        else:
            fan_out(
                batch,
                lambda c: preview(c, preview_rows, f"Batch: {batch_id}"),
                lambda c: _write_batch_dir(c, f"{root}/updates", batch_id),
            )

    return run_per_batch(
        counts, process, f"{root}/checkpoint", trigger, output_mode=mode, state_partitions=state_partitions
    )


def running_word_totals(spark: SparkSession, root: str, mode: str = "complete") -> DataFrame:
    if mode == "complete":
        return spark.read.schema("word STRING, count BIGINT").parquet(f"{root}/totals")
    updates = spark.read.schema("word STRING, count BIGINT, batch_id BIGINT").parquet(f"{root}/updates")
    return updates.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


# ---------------------------------------------------------------- blocklist filter


def start_blocklist_filter(
    lines: DataFrame,
    blocked: DataFrame,
    root: str,
    trigger: dict | None = None,
    preview_rows: int = 10,
    keep: list[str] | None = None,
) -> StreamingQuery:
    """Drop streamed lines whose second comma-separated field is a blocked key.

    The blocklist is read once at the start and pinned with a reliable
    checkpoint, so every batch filters against the same list. Kept lines go to
    ``kept/``, lines without a second field to ``rejects/``.
    """
    keep = ["line_id"] if keep is None else keep
    keys = blocklist.key_list(blocked).checkpoint()

    def process(batch: DataFrame, batch_id: int) -> None:
        keyed = blocklist.key_by_field(batch, keep=keep)

        def kept(k: DataFrame) -> None:
            out = blocklist.drop_blocked(k, keys).select(*keep, "line")
            _write_batch_dir(out, f"{root}/kept", batch_id)

        def rejects(k: DataFrame) -> None:
            _write_batch_dir(blocklist.unkeyed_lines(k).select(*keep, "line", "reason"), f"{root}/rejects", batch_id)

        def show(k: DataFrame) -> None:
            preview(blocklist.drop_blocked(k, keys).select("line"), preview_rows, f"Batch: {batch_id}")

        fan_out(keyed, kept, rejects, show)

    return run_per_batch(lines, process, f"{root}/checkpoint", trigger)


class PinnedLists:
    """What a changing table held when each micro-batch first read it.

    Each content is stored once below ``root``, and each batch notes which one it used, so a
    replayed batch gets the same rows again.
    """

    def __init__(self, read: Callable[[], DataFrame], root: str):
        self.read, self.root = read, root

    def _written(self, spark: SparkSession, path: str) -> bool:
        jpath = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)

    def of_batch(self, batch_id: int) -> DataFrame:
        now = self.read()
        spark, used = now.sparkSession, f"{self.root}/used/batch_id={batch_id}"
        if not self._written(spark, used):
            rows = F.sum(F.xxhash64(*now.columns).cast("decimal(38,0)")).cast("string")
            content = now.agg(F.concat_ws("_", F.count(F.lit(1)), rows)).first()[0]
            if not self._written(spark, f"{self.root}/lists/{content}"):
                now.write.mode("overwrite").parquet(f"{self.root}/lists/{content}")
            spark.createDataFrame([(content,)], "value string").coalesce(1).write.mode("overwrite").text(used)
        content = spark.read.text(used).first()[0]
        return spark.read.schema(now.schema).parquet(f"{self.root}/lists/{content}")


def start_live_blocklist_filter(
    lines: DataFrame,
    read_blocked: Callable[[], DataFrame],
    root: str,
    time_col: str = "arrived_at",
    interval: str = EXAMPLE_INTERVAL,
    trigger: dict | None = None,
    keep: list[str] | None = None,
) -> StreamingQuery:
    """Drop streamed lines whose key is blocked when they arrive, by a list that may grow meanwhile.

    ``read_blocked`` returns the list (key, added_at) as it is now; every micro-batch calls
    it. A key blocks lines of the intervals that begin once it is listed, so how fast the stream
    is read changes nothing. Kept lines go to ``kept/``, lines without a key to ``rejects/``.
    """
    keep = ["line_id"] if keep is None else keep
    lists = PinnedLists(lambda: read_blocked().select("key", "added_at"), f"{root}/blocklist")

    def process(batch: DataFrame, batch_id: int) -> None:
        blocked = lists.of_batch(batch_id)
        labelled = batch.withColumn("batch_start", words.batch_label(time_col, interval))
        keyed = blocklist.key_by_field(labelled, keep=[*keep, "batch_start"])

        def kept(k: DataFrame) -> None:
            out = blocklist.drop_blocked_since(k, blocked).select(*keep, "line", "batch_start", "list_version")
            _write_batch_dir(out, f"{root}/kept", batch_id)

        def rejects(k: DataFrame) -> None:
            _write_batch_dir(blocklist.unkeyed_lines(k).select(*keep, "line", "reason"), f"{root}/rejects", batch_id)

        fan_out(keyed, kept, rejects)

    return run_per_batch(lines, process, f"{root}/checkpoint", trigger or {"processingTime": interval})


def blocklist_kept(spark: SparkSession, root: str, schema: str = "line_id BIGINT, line STRING") -> DataFrame:
    return spark.read.schema(schema).parquet(f"{root}/kept").select(*[c.split()[0] for c in schema.split(", ")])


if __name__ == "__main__":
    main()

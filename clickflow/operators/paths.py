"""Per-client click paths: sessions, what brought them, and course-to-course transitions.

Both need rows in time order per client, and one client may send a large
share of all traffic. Ordering a whole client in one task would not scale, so
each client's timeline is cut into fixed time buckets that are ordered on
their own (window partitions of (client, bucket)); a small per-bucket summary,
ordered per client, then stitches the buckets back together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import day_key, referrer_host

DEFAULT_BUCKET_SECONDS = 3600


def _bucket(ts, seconds: int):
    return F.floor(F.unix_seconds(ts) / F.lit(seconds)).cast("bigint")


def _dealt(rows: DataFrame, keys: list[str], tasks: int | None) -> DataFrame:
    """``rows`` shuffled on ``keys``, over ``tasks`` tasks or as many as the session's settings say."""
    return rows.repartition(*keys) if tasks is None else rows.repartition(tasks, *keys)


def _by_client(rows: DataFrame, bucket_seconds: int, tasks: int | None) -> DataFrame:
    """``rows`` (ip, ts, ...) with their time ``bucket``, shuffled on client and bucket: all later steps need no other."""
    # Stating the join keys' non-null filter here keeps both branches' shuffles identical, so Spark reuses one.
    rows = rows.withColumn("bucket", _bucket(F.col("ts"), bucket_seconds)).where(
        F.col("ip").isNotNull() & F.col("bucket").isNotNull()
    )
    return _dealt(rows, ["ip", "bucket"], tasks)


def _in_sessions(
    rows: DataFrame, keys: list[str], measures: dict[str, Column], used: Column, gap_seconds: int
) -> DataFrame:
    """``rows`` (ip, bucket, ts, ...) summed up per session and ``keys``: ip, session_start, last_ts and ``measures``.

    A session can give several rows, one per time bucket that it touches. Rows are ordered
    only within (client, bucket); a small per-bucket summary, ordered per client, tells which
    session is still open when a bucket begins. Both branches read the same shuffled rows, if
    ``used``, a condition that is always true, mentions each measure.
    """
    gap_us = F.lit(gap_seconds * 1_000_000)
    us = F.unix_micros
    w = Window.partitionBy("ip", "bucket").orderBy("ts")
    prev = F.lag("ts").over(w)
    # A row that opens a session inside its bucket, judged from the previous row of the bucket;
    # ``_open`` is the start of the latest such session at or before the row (NULL: opened earlier).
    marked = rows.withColumn(
        "_inner", F.when(prev.isNotNull() & (us(F.col("ts")) - us(prev) > gap_us), F.col("ts"))
    ).withColumn("_open", F.max("_inner").over(w))
    local = marked.groupBy("ip", "bucket", "_open", *keys).agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"), *[m.alias(name) for name, m in measures.items()]
    )

    # Reading the measures here keeps this branch's input identical to the main branch's
    # (otherwise pruned away), so both read one shuffle of the rows.
    per_bucket = local.groupBy("ip", "bucket").agg(
        F.min(F.when(used, F.col("first_ts"))).alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.max("_open").alias("last_inner"),
    )
    wb = Window.partitionBy("ip").orderBy("bucket")
    prev_last = F.lag("last_ts").over(wb)
    first_opens = prev_last.isNull() | (us(F.col("first_ts")) - us(prev_last) > gap_us)
    stitched = per_bucket.withColumn("_first_opens", first_opens).withColumn(
        "_last_start", F.coalesce(F.col("last_inner"), F.when(F.col("_first_opens"), F.col("first_ts")))
    )
    carried = F.last("_last_start", ignorenulls=True).over(wb.rowsBetween(Window.unboundedPreceding, -1))
    entering = stitched.select(
        "ip", "bucket", F.when(F.col("_first_opens"), F.col("first_ts")).otherwise(carried).alias("_entering")
    )
    return local.join(entering, ["ip", "bucket"]).withColumn(
        "session_start", F.coalesce(F.col("_open"), F.col("_entering"))
    )


def visitor_sessions(
    clicks: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, tasks: int | None = None
) -> DataFrame:
    """Sessions per client: a new session starts after more than ``gap_seconds`` of inactivity.

    Output: ip, session_start, session_end, events (rows, repeats included),
    courses (distinct non-zero course ids). Sessions may cross midnight.

    Before they are ordered, rows are collapsed to (client, second, course) with a
    count: log times have one-second resolution, so an hour bucket of one client
    then holds at most 3,600 x courses rows however hot the client or however many
    copies of a line arrive. ``tasks`` shares the rows out; a long log needs many.
    """
    course = F.when(F.col("course_id") != 0, F.col("course_id")).alias("course")
    rows = _by_client(clicks.select("ip", "ts", course), bucket_seconds, tasks)
    collapsed = rows.groupBy("ip", "bucket", "ts", "course").agg(F.count(F.lit(1)).alias("n"))
    measures = {"events": F.sum("n")}
    sessions = _in_sessions(collapsed, ["course"], measures, F.col("events") > 0, gap_seconds)
    sessions = _dealt(sessions.select("ip", "session_start", "last_ts", "events", "course"), ["ip", "session_start"], tasks)
    return sessions.groupBy("ip", "session_start").agg(
        F.max("last_ts").alias("session_end"),
        F.sum("events").cast("bigint").alias("events"),
        F.count_distinct("course").alias("courses"),
    )


def visit_sources(
    clicks: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, tasks: int | None = None
) -> DataFrame:
    """Visits and their course clicks per day and referrer host, credited to each visit's first row.

    Visits are the sessions of ``visitor_sessions``. The first row is the earliest by ts, topic,
    partition and offset; its host, if any, and its day stand for the whole visit. Rows are
    first collapsed to (client, second), which keeps the first one's host.
    """
    first = F.struct("topic", "partition", "offset", referrer_host(F.col("referer")).alias("host"))
    rows = clicks.select("ip", "ts", first.alias("first"), (F.col("course_id") != 0).alias("of_course"))
    rows = _by_client(rows, bucket_seconds, tasks)
    collapsed = rows.groupBy("ip", "bucket", "ts").agg(F.min("first").alias("first"), F.count_if("of_course").alias("n"))
    measures = {"clicks": F.sum("n"), "source": F.min(F.struct("ts", "first"))}
    used = (F.col("clicks") >= 0) & F.col("source.first").isNotNull()
    visits = _in_sessions(collapsed, [], measures, used, gap_seconds)
    visits = _dealt(visits.select("ip", "session_start", "source", "clicks"), ["ip", "session_start"], tasks)
    visits = visits.groupBy("ip", "session_start").agg(F.min("source").alias("source"), F.sum("clicks").alias("clicks"))
    day = day_key(F.col("session_start")).alias("day")
    return visits.groupBy(day, F.col("source.first.host").alias("host")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("clicks").cast("bigint").alias("course_clicks")
    )


def course_transitions(
    course_rows: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS, tasks: int | None = None
) -> DataFrame:
    """Counts of consecutive (from_course, to_course) pairs per client and day.

    Rows are ordered by ts, topic, partition, offset within (client, day, hour
    bucket); the clicks are shuffled once, on those three, over ``tasks`` tasks. Identical repeated rows
    sit next to each other: they are first collapsed to one row with a count, which
    gives n - 1 self pairs and acts as one row towards its neighbours.

    Each row then emits its pairs and, at the edge of a bucket, the bucket's first or
    last course. Pairs are summed before they are shuffled. The edges, at most one row
    per bucket, are ordered per (client, day) and give the pairs that cross buckets.
    """
    order = ["ts", "topic", "partition", "offset"]
    bucket = ["ip", "day", "bucket"]
    rows = course_rows.select(
        "ip",
        day_key(F.col("ts")).alias("day"),
        _bucket(F.col("ts"), bucket_seconds).alias("bucket"),
        *order,
        "course_id",
    )
    rows = _dealt(rows, bucket, tasks)
    collapsed = rows.groupBy(*bucket, *order, "course_id").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy(*bucket).orderBy(*order)
    course = F.col("course_id")
    around = collapsed.withColumn("_prev", F.lag(course).over(w)).withColumn("_next", F.lead(course).over(w))
    is_first, is_last = F.col("_prev").isNull(), F.col("_next").isNull()

    def emitted(**values):
        """A pair (without client and time) or an edge (without pair); the rest is NULL."""
        kinds = collapsed.schema
        types = {name: kinds[name].dataType for name in bucket}
        types |= dict.fromkeys(["from_course", "to_course", "first_course", "last_course"], kinds["course_id"].dataType)
        types["n"] = kinds["n"].dataType
        return F.struct(*[values.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in types.items()])

    pair = F.when(~is_first, emitted(from_course=F.col("_prev"), to_course=course, n=F.lit(1)))
    copies = F.when(F.col("n") > 1, emitted(from_course=course, to_course=course, n=F.col("n") - 1))
    edge = F.when(
        is_first | is_last,
        emitted(
            **{name: F.col(name) for name in bucket},
            first_course=F.when(is_first, course),
            last_course=F.when(is_last, course),
            n=F.lit(0),
        ),
    )
    summed = (
        around.select(F.inline(F.array_compact(F.array(pair, copies, edge))))
        .groupBy(*bucket, "from_course", "to_course")
        .agg(F.max("first_course").alias("first_course"), F.max("last_course").alias("last_course"), F.sum("n").alias("n"))
    )
    # A pair is alone in its window; the edges of one client and day share one.
    timeline = Window.partitionBy("ip", "day", "from_course", "to_course").orderBy("bucket")
    is_edge = F.col("to_course").isNull()
    return (
        summed.withColumn("_last_before", F.lag("last_course").over(timeline))
        .select(
            F.when(is_edge, F.col("_last_before")).otherwise(F.col("from_course")).alias("from_course"),
            F.when(is_edge, F.col("first_course")).otherwise(F.col("to_course")).alias("to_course"),
            F.when(is_edge, F.lit(1)).otherwise(F.col("n")).alias("n"),
        )
        .where(F.col("from_course").isNotNull())
        .groupBy("from_course", "to_course")
        .agg(F.sum("n").cast("bigint").alias("transitions"))
    )

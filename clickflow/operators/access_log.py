"""From raw access-log messages to typed clicks.

``classify_messages`` parses every message once and records the first rule a
line breaks; the parsed rows and the rejects are the two halves of it, so
together they always account for every input row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.functions import (
    compact_time,
    course_id,
    day_key,
    decode_utf8,
    epoch_millis,
    log_fields,
    parse_log_time,
    parse_status,
    referrer_host,
    request_path,
)

COORDS = ["topic", "partition", "offset"]
CLICK_COLUMNS = ["ip", "ts", "course_id", "status_code", "referer"]
# Reasons a line is rejected, in the order they are checked.
REJECT_REASONS = ("fields", "request", "course_id", "time", "status")


def message_values(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep each message's payload as a text line (``line``), dropping its key.

    The value is decoded as UTF-8 with U+FFFD for invalid bytes; NULL stays
    NULL and nothing is trimmed.
    """
    keep = COORDS if keep is None else keep
    return messages.select(*keep, decode_utf8(F.col("value")).alias("line"))


def _computed_once(df: DataFrame, keep: list[str], *columns: str) -> DataFrame:
    """``df`` with ``columns`` behind a barrier that later filters cannot be pushed through.

    Catalyst pushes a filter below a projection by copying the projected
    expressions into it, which would run the whole parse twice. Emitting the
    columns through a one-element ``inline`` (a generator) keeps a single evaluation.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*columns))))


def classify_lines(lines: DataFrame, keep: list[str] | None = None, with_path: bool = False) -> DataFrame:
    """Parse a ``line`` column; add the click columns and ``reason`` (NULL when well-formed).

    ``with_path`` adds the requested ``path``.

    Each step reads columns of the one before, so nothing is split, matched or
    parsed twice; ``line`` stays outside the barrier and is dropped where unused.
    """
    keep = COORDS if keep is None else keep
    f = F.col("_fields")
    parsed = (
        lines.select(*keep, "line", log_fields(F.col("line")).alias("_fields"))
        .select(
            *keep,
            "line",
            (F.col("line").isNotNull() & (F.size(f) >= 5)).alias("_complete"),
            F.get(f, 0).alias("ip"),
            parse_log_time(F.get(f, 1)).alias("ts"),
            request_path(F.get(f, 2)).alias("_path"),
            parse_status(F.get(f, 3)).alias("status_code"),
            F.get(f, 4).alias("referer"),
        )
        .withColumn("course_id", course_id(F.col("_path")))
    )
    reason = (
        F.when(~F.col("_complete"), F.lit("fields"))
        .when(F.col("_path").isNull(), F.lit("request"))
        .when(F.col("course_id").isNull(), F.lit("course_id"))
        .when(F.col("ts").isNull(), F.lit("time"))
        .when(F.col("status_code").isNull(), F.lit("status"))
    )
    once = _computed_once(parsed, [*keep, "line"], "_complete", "_path", *CLICK_COLUMNS)
    path = [F.col("_path").alias("path")] if with_path else []
    return once.select(*keep, "line", *CLICK_COLUMNS, *path, reason.alias("reason"))


def classify_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Decode and parse every message; one row per input row with ``reason``."""
    keep = COORDS if keep is None else keep
    return classify_lines(message_values(messages, keep), keep)


def parsed_rows(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = COORDS if keep is None else keep
    return classified.where(F.col("reason").isNull()).select(*keep, *CLICK_COLUMNS)


def rejected_rows(classified: DataFrame, keep: list[str] | None = None) -> DataFrame:
    keep = COORDS if keep is None else keep
    return classified.where(F.col("reason").isNotNull()).select(*keep, "line", "reason")


def parse_access_log(messages: DataFrame) -> DataFrame:
    """Typed rows (ip, ts, course_id, status_code, referer), one per well-formed line."""
    return parsed_rows(classify_messages(messages))


def page_views(messages: DataFrame) -> DataFrame:
    """Typed rows like those of ``parse_access_log``, with their message coordinates and ``path``."""
    classified = classify_lines(message_values(messages), with_path=True)
    return classified.where(F.col("reason").isNull()).select(*COORDS, *CLICK_COLUMNS, "path")


def access_log_rejects(messages: DataFrame) -> DataFrame:
    """Every message that gives no parsed row, with its line and the first rule it breaks."""
    return rejected_rows(classify_messages(messages))


def course_clicks(clicks: DataFrame) -> DataFrame:
    """Parsed rows that name a course (course_id != 0), whatever their status."""
    return clicks.where(F.col("course_id") != 0)


def referred_clicks(course_rows: DataFrame) -> DataFrame:
    """Course clicks projected to (host, course, time), keeping those with a referrer host."""
    hosts = course_rows.select(*COORDS, referrer_host(F.col("referer")).alias("host"), "course_id", "ts")
    return _computed_once(hosts, COORDS, "host", "course_id", "ts").where(F.col("host").isNotNull())


def click_time_keys(clicks: DataFrame) -> DataFrame:
    """Epoch milliseconds, 14-digit compact time and day key of each parsed row."""
    ts = F.col("ts")
    return clicks.select(
        *COORDS,
        epoch_millis(ts).alias("epoch_ms"),
        compact_time(ts).alias("compact_time"),
        day_key(ts).alias("day"),
    )


def referrer_hosts(clicks: DataFrame) -> DataFrame:
    """Each distinct referrer string with the host the counters would use and its line count."""
    return (
        clicks.groupBy("referer")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select("referer", referrer_host(F.col("referer")).alias("host"), "lines")
    )


def request_course_ids(messages: DataFrame) -> DataFrame:
    """Each distinct request field of lines with at least five fields, with its path and course id."""
    split = message_values(messages, []).select(log_fields(F.col("line")).alias("_f"))
    requests = split.select(F.get("_f", 2).alias("request"), F.size("_f").alias("_size"))
    fields = _computed_once(requests, [], "request", "_size").where(F.col("_size") >= 5)
    return (
        fields.groupBy("request")
        .agg(F.count(F.lit(1)).alias("lines"))
        .withColumn("path", request_path(F.col("request")))
        .select("request", "path", course_id(F.col("path")).alias("course_id"), "lines")
    )

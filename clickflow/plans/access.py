"""Queries over the access-log message table (``access_messages``)."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickflow.functions import day_key
from clickflow.operators import access_log as al
from clickflow.operators import audience, clicks, messages
from clickflow.operators.clusters import client_traffic_clusters as cluster_clients
from clickflow.operators.forecast import course_click_forecast as forecast_clicks
from clickflow.operators import paths
from clickflow.operators.paths import course_transitions, visitor_sessions as sessionize
from clickflow.operators.rank import course_rank as rank_courses
from clickflow.sources import read_table

_WITH_ARRIVAL = al.COORDS + ["timestamp"]
#: Messages whose rows one task puts in order at most, on average.
ORDERED_AT_ONCE = 500_000


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "access_messages")


def _parsed(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    keep = al.COORDS if keep is None else keep
    return al.parsed_rows(al.classify_messages(_messages(spark, folder), keep), keep)


def _course_rows(spark: SparkSession, folder: str, keep: list[str] | None = None) -> DataFrame:
    return al.course_clicks(_parsed(spark, folder, keep))


def _tasks(spark: SparkSession, folder: str) -> int:
    """Tasks to order the whole log with: the longer it is, the more, so that none gets too much."""
    return max(spark.sparkContext.defaultParallelism, math.ceil(_messages(spark, folder).count() / ORDERED_AT_ONCE))


def kafka_message_values(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's payload as a text line with its coordinates; the key is dropped."""
    return al.message_values(_messages(spark, folder))


def parse_access_log(spark: SparkSession, folder: str) -> DataFrame:
    """Typed rows (ip, ts, course_id, status_code, referer), one per well-formed line, course pages or not."""
    return _parsed(spark, folder)


def access_log_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Every message that gives no parsed row, with its line and the first rule it breaks."""
    return al.access_log_rejects(_messages(spark, folder))


def course_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed rows that name a course (course_id != 0), whatever their status."""
    return _course_rows(spark, folder)


def referred_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Course clicks projected to (host, course, time), kept when the referrer yields a host."""
    return al.referred_clicks(_course_rows(spark, folder))


def daily_course_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Course clicks per event day and course over the whole log, late and repeated rows included."""
    return clicks.daily_course_clicks(_course_rows(spark, folder))


def daily_referrer_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Referred course clicks per event day, exact referrer host and course."""
    return clicks.daily_referrer_clicks(al.referred_clicks(_course_rows(spark, folder)))


def click_time_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Epoch milliseconds, 14-digit compact time and day key of every parsed line."""
    return al.click_time_keys(_parsed(spark, folder))


def referrer_hosts(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct referrer string with the host the counters would use and its line count."""
    return al.referrer_hosts(_parsed(spark, folder))


def request_course_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct request field with its path and course id, exposing malformed course paths."""
    return al.request_course_ids(_messages(spark, folder))


def top_courses_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most clicked courses of each day."""
    return clicks.top_courses_per_day(daily_course_clicks(spark, folder))


def top_referrer_hosts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """The five referrer hosts that sent the most course clicks each day."""
    return clicks.top_referrer_hosts_per_day(daily_referrer_clicks(spark, folder))


def course_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's course clicks broken down by response status class."""
    return clicks.course_status_mix(_course_rows(spark, folder))


def referred_share_per_course(spark: SparkSession, folder: str) -> DataFrame:
    """Each course's daily share of clicks that came with a referrer host."""
    return clicks.referred_share_per_course(_course_rows(spark, folder))


def day_over_day_course_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Each course's daily clicks next to its clicks on the previous calendar day."""
    return clicks.day_over_day(daily_course_clicks(spark, folder))


def distinct_visitors_per_course_day(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct client addresses per course and day."""
    return clicks.distinct_visitors(_course_rows(spark, folder))


def approx_distinct_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based estimate of distinct client addresses per course and day."""
    return clicks.approx_distinct_visitors(_course_rows(spark, folder))


def approx_lateness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile arrival lateness per event day."""
    return clicks.approx_lateness_quantiles(_parsed(spark, folder, _WITH_ARRIVAL))


def top_client_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """The twenty client addresses with the most access lines each day."""
    return clicks.top_client_addresses(_parsed(spark, folder))


def late_click_report(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed lines per event day and arrival-lateness band."""
    return clicks.late_click_report(_parsed(spark, folder, _WITH_ARRIVAL))


def rejects_by_reason_day(spark: SparkSession, folder: str) -> DataFrame:
    """Rejected lines per arrival day and reason."""
    classified = al.classify_messages(_messages(spark, folder), _WITH_ARRIVAL)
    return (
        classified.where(F.col("reason").isNotNull())
        .groupBy(day_key(F.col("timestamp")).alias("day"), "reason")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def hourly_course_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Course clicks per one-hour tumbling event-time window."""
    return clicks.hourly_course_clicks(_course_rows(spark, folder))


def sliding_course_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Course clicks per one-hour event-time window sliding every ten minutes."""
    return clicks.sliding_course_clicks(_course_rows(spark, folder))


def blocked_ip_course_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Daily course clicks after removing clicks from blocklisted client addresses."""
    kept = clicks.without_blocked_ips(_course_rows(spark, folder), read_table(spark, folder, "blocked_keys"))
    return clicks.daily_course_clicks(kept)


def click_count_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The per-batch course click deltas a 60-second streaming job writes."""
    return clicks.click_count_batches(_course_rows(spark, folder, _WITH_ARRIVAL))


def dedup_access_messages(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each message, identified by topic, partition and offset."""
    return messages.dedup_messages(_messages(spark, folder)).select(
        "topic", "partition", "offset", "key", "value", "timestamp", "timestampType"
    )


def redelivery_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated deliveries and offset gaps per topic partition."""
    return messages.redelivery_report(_messages(spark, folder))


def undecodable_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose payload is not well-formed UTF-8, with the repaired text."""
    return messages.undecodable_messages(_messages(spark, folder))


def click_backfill_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Both daily counters recomputed from the whole archive (no files written)."""
    course_rows = _course_rows(spark, folder)
    return clicks.counter_rows(
        clicks.daily_course_clicks(course_rows), clicks.daily_referrer_clicks(al.referred_clicks(course_rows))
    )


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Each client's lines grouped into sessions split by more than 30 minutes of inactivity."""
    sessions = sessionize(_parsed(spark, folder), tasks=_tasks(spark, folder))
    return sessions.select("ip", "session_start", "session_end", "events", "courses")


def course_transition_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often a client moves from one course page to the next on the same day."""
    return course_transitions(_course_rows(spark, folder), tasks=_tasks(spark, folder))


def course_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Stationary importance (PageRank) of courses in the course-to-course transition graph."""
    return rank_courses(course_transition_counts(spark, folder))


def course_click_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Linear-trend click forecast per course for the seven days after the data."""
    return forecast_clicks(daily_course_clicks(spark, folder))


def client_traffic_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Client addresses clustered by traffic profile, with crawler-like clients flagged."""
    return cluster_clients(_parsed(spark, folder))


def referrer_host_families(spark: SparkSession, folder: str) -> DataFrame:
    """Referred course clicks per day, host family (case, port and user info folded) and course."""
    return clicks.referrer_host_families(al.referred_clicks(_course_rows(spark, folder)))


def hourly_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Per hour and course: clicks, error responses (status >= 400) and the error rate."""
    return clicks.hourly_error_rates(_course_rows(spark, folder))


def visit_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Visits and their course clicks per day, credited to the referrer host that brought the visitor."""
    return paths.visit_sources(_parsed(spark, folder), tasks=_tasks(spark, folder))


def related_courses(spark: SparkSession, folder: str) -> DataFrame:
    """For each course the ten others whose visitors overlap most with its own."""
    return audience.related_courses(_course_rows(spark, folder))


def visitor_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the visitors who first came on a day return on each later day."""
    return audience.visitor_retention(_parsed(spark, folder))


def course_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Visitors per day who go from the course list to a course and on to a learning page."""
    return audience.course_funnel(al.page_views(_messages(spark, folder)))


def broken_links(spark: SparkSession, folder: str) -> DataFrame:
    """Links that lead visitors to missing pages, with how often and when they did."""
    return audience.broken_links(al.page_views(_messages(spark, folder)))


def course_owner_clicks(spark: SparkSession, folder: str) -> DataFrame:
    """Each day's course clicks, credited to whoever owned the course at the time of the click."""
    return audience.course_owner_clicks(_course_rows(spark, folder), read_table(spark, folder, "cell_puts"))

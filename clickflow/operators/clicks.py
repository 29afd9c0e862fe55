"""Click aggregates: daily counters, windows, breakdowns, rankings and lateness.

Inputs are parsed rows (see ``access_log``). Every aggregate is a hash
aggregate with a map-side partial step, so a hot course or day is combined
before the shuffle; rankings use ``row_number`` with a rank filter, which Spark
turns into a per-partition group limit ahead of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import day_key, host_family, referrer_host, search_phrase


def _count(name: str = "click_count"):
    return F.count(F.lit(1)).alias(name)


def daily_course_clicks(course_rows: DataFrame) -> DataFrame:
    """Clicks per event day (``yyyyMMdd`` of ts) and course."""
    return course_rows.groupBy(day_key(F.col("ts")).alias("day"), "course_id").agg(_count())


def daily_referrer_clicks(referred: DataFrame) -> DataFrame:
    """Referred clicks per event day, exact referrer host and course."""
    return referred.groupBy(day_key(F.col("ts")).alias("day"), "host", "course_id").agg(_count())


def daily_phrase_clicks(course_rows: DataFrame) -> DataFrame:
    """Clicks per event day, search phrase and course; clicks without a phrase don't count."""
    day, phrase = day_key(F.col("ts")).alias("day"), search_phrase(F.col("referer")).alias("phrase")
    return course_rows.groupBy(day, phrase, "course_id").agg(_count()).where(F.col("phrase").isNotNull())


def counter_rows(course_daily: DataFrame, referrer_daily: DataFrame) -> DataFrame:
    """Both daily counters in one table: (counter, day, host, course_id, click_count)."""
    return course_daily.select(
        F.lit("course").alias("counter"), "day", F.lit(None).cast("string").alias("host"), "course_id", "click_count"
    ).unionByName(referrer_daily.select(F.lit("referrer").alias("counter"), "day", "host", "course_id", "click_count"))


def hourly_course_clicks(course_rows: DataFrame) -> DataFrame:
    """Clicks per one-hour tumbling event-time window and course."""
    return course_rows.groupBy(F.window("ts", "1 hour").start.alias("window_start"), "course_id").agg(_count())


def sliding_course_clicks(course_rows: DataFrame, size: str = "1 hour", slide: str = "10 minutes") -> DataFrame:
    """Clicks per event-time window of ``size`` sliding every ``slide`` (epoch aligned)."""
    return course_rows.groupBy(F.window("ts", size, slide).start.alias("window_start"), "course_id").agg(_count())


def course_status_mix(course_rows: DataFrame) -> DataFrame:
    """Each day's course clicks split by status class."""
    s = F.col("status_code")
    return course_rows.groupBy(day_key(F.col("ts")).alias("day"), "course_id").agg(
        _count("clicks"),
        F.count_if(s.between(200, 299)).alias("status_2xx"),
        F.count_if(s.between(300, 399)).alias("status_3xx"),
        F.count_if(s.between(400, 499)).alias("status_4xx"),
        F.count_if(s.between(500, 599)).alias("status_5xx"),
        F.count_if(~s.between(200, 599)).alias("status_other"),
    )


def referred_share_per_course(course_rows: DataFrame) -> DataFrame:
    """Per day and course: clicks, clicks with a referrer host, and their ratio (one pass)."""
    return (
        course_rows.groupBy(day_key(F.col("ts")).alias("day"), "course_id")
        .agg(_count("clicks"), F.count(referrer_host(F.col("referer"))).alias("referred"))
        .withColumn("share", F.col("referred") / F.col("clicks"))
    )


def day_over_day(daily: DataFrame) -> DataFrame:
    """Each (day, course) count next to the same course's count on the previous calendar day."""
    date = F.to_date("day", "yyyyMMdd")
    w = Window.partitionBy("course_id").orderBy(date)
    prev = F.lag(F.struct(date.alias("d"), F.col("click_count").alias("n"))).over(w)
    out = daily.select("day", "course_id", F.col("click_count").alias("clicks"), prev.alias("_prev"))
    prev_clicks = F.when(F.col("_prev.d") == F.date_sub(F.to_date("day", "yyyyMMdd"), 1), F.col("_prev.n")).otherwise(
        F.lit(0).cast("bigint")
    )
    return out.select(
        "day",
        "course_id",
        "clicks",
        prev_clicks.alias("prev_clicks"),
        (F.col("clicks") - prev_clicks).alias("change"),
    )


def distinct_visitors(course_rows: DataFrame) -> DataFrame:
    """Exact number of distinct client addresses per day and course."""
    return course_rows.groupBy(day_key(F.col("ts")).alias("day"), "course_id").agg(
        F.count_distinct("ip").alias("visitors")
    )


def approx_distinct_visitors(course_rows: DataFrame, lg_config_k: int = 16) -> DataFrame:
    """Estimated distinct client addresses per day and course (DataSketches HLL).

    Small groups stay in the sketch's exact coupon-list mode; large ones use
    2^lg_config_k registers (relative standard error about 1.04 / 2^(k/2),
    0.4% for k = 16). Sketches merge across partitions, so the estimate does
    not depend on row order or partitioning.
    """
    return course_rows.groupBy(day_key(F.col("ts")).alias("day"), "course_id").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("ip", lg_config_k)).cast("double").alias("visitors_estimate")
    )


def top_n_per_group(df: DataFrame, group: str, order: list, n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of each ``group`` by ``order``, numbered from 1."""
    w = Window.partitionBy(group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def top_courses_per_day(daily: DataFrame, n: int = 10) -> DataFrame:
    ranked = top_n_per_group(daily, "day", [F.col("click_count").desc(), F.col("course_id").asc()], n)
    return ranked.select("day", "rank", "course_id", "click_count")


def top_referrer_hosts_per_day(referrer_daily: DataFrame, n: int = 5) -> DataFrame:
    per_host = referrer_daily.groupBy("day", "host").agg(F.sum("click_count").alias("click_count"))
    ranked = top_n_per_group(per_host, "day", [F.col("click_count").desc(), F.col("host").asc()], n)
    return ranked.select("day", "rank", "host", "click_count")


def top_client_addresses(clicks: DataFrame, n: int = 20) -> DataFrame:
    per_ip = clicks.groupBy(day_key(F.col("ts")).alias("day"), "ip").agg(_count("requests"))
    ranked = top_n_per_group(per_ip, "day", [F.col("requests").desc(), F.col("ip").asc()], n)
    return ranked.select("day", "rank", "ip", "requests")


def lateness_seconds(ts_col: str = "ts", arrival_col: str = "timestamp"):
    """Arrival time minus event time, in seconds (DOUBLE)."""
    return (F.unix_micros(F.col(arrival_col)) - F.unix_micros(F.col(ts_col))) / F.lit(1_000_000.0)


def lateness_band(seconds):
    return (
        F.when(seconds < 0, "early")
        .when(seconds < 60, "lt_1m")
        .when(seconds < 3600, "lt_1h")
        .when(seconds < 86400, "lt_1d")
        .when(seconds < 7 * 86400, "lt_7d")
        .otherwise("ge_7d")
    )


def late_click_report(clicks_with_arrival: DataFrame) -> DataFrame:
    """Lines per event day and lateness band (arrival minus event time)."""
    late = lateness_seconds()
    return clicks_with_arrival.groupBy(day_key(F.col("ts")).alias("day"), lateness_band(late).alias("bucket")).agg(
        _count("lines")
    )


def approx_lateness_quantiles(clicks_with_arrival: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile lateness per event day (rank error <= n / accuracy)."""
    q = F.percentile_approx(lateness_seconds(), [0.5, 0.9, 0.99], accuracy)
    return clicks_with_arrival.groupBy(day_key(F.col("ts")).alias("day")).agg(q.alias("_q")).select(
        "day",
        F.col("_q")[0].alias("p50_s"),
        F.col("_q")[1].alias("p90_s"),
        F.col("_q")[2].alias("p99_s"),
    )


def without_blocked_ips(course_rows: DataFrame, blocked_keys: DataFrame) -> DataFrame:
    """Drop clicks whose client address equals a non-null blocklist key exactly."""
    keys = blocked_keys.where(F.col("key").isNotNull()).select(F.col("key").alias("ip")).distinct()
    return course_rows.join(keys, "ip", "left_anti")


def click_count_batches(course_rows_with_arrival: DataFrame, interval: str = "60 seconds") -> DataFrame:
    """Per-batch course click deltas: batches are ``interval`` windows of arrival time."""
    return course_rows_with_arrival.groupBy(
        F.window("timestamp", interval).start.alias("batch_start"),
        day_key(F.col("ts")).alias("day"),
        "course_id",
    ).agg(_count())


def referrer_host_families(referred: DataFrame) -> DataFrame:
    """Referred clicks per day, folded host family and course.

    The counters keep hosts exactly (case, port and user info make different
    keys); this view folds those variants together for reporting.
    """
    return referred.groupBy(
        day_key(F.col("ts")).alias("day"), host_family(F.col("host")).alias("host_family"), "course_id"
    ).agg(F.count(F.lit(1)).alias("click_count"))


def hourly_error_rates(course_rows: DataFrame) -> DataFrame:
    """Per hour and course: clicks, clicks answered with status 400 or above, and their ratio."""
    return (
        course_rows.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "course_id")
        .agg(F.count(F.lit(1)).alias("clicks"), F.count_if(F.col("status_code") >= 400).alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("clicks"))
    )

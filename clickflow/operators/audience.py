"""Who visits what: related courses, returning visitors, how far they get, dead links and owners' clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.functions import day_key
from clickflow.operators.access_log import COORDS

#: Courses of one visitor that are paired with each other at a time.
COURSES_AT_ONCE = 64
DAY_MICROS = 86_400_000_000


def related_courses(course_rows: DataFrame, k: int = 10, courses_at_once: int = COURSES_AT_ONCE) -> DataFrame:
    """For each course the ``k`` others whose visitors overlap most with its own.

    Similarity is the number of visitors of both over that of either. A visitor of n courses
    has n * (n - 1) / 2 pairs of them, which for a crawler are too many for one task. So a
    visitor's courses are dealt into groups of about ``courses_at_once``, and each pair of
    groups is a row of its own that any task can take.
    """
    visits = course_rows.select("ip", "course_id").distinct()
    visitors = visits.groupBy("course_id").agg(F.count("ip").alias("visitors"))
    groups = visits.groupBy("ip").agg(F.ceil(F.count("course_id") / courses_at_once).cast("int").alias("groups"))
    dealt = visits.join(groups, "ip").withColumn("group", F.pmod(F.xxhash64("course_id"), "groups").cast("int"))
    dealt = dealt.groupBy("ip", "groups", "group").agg(F.collect_list("course_id").alias("courses"))

    other = F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("other")
    met = dealt.select("ip", "group", "courses", other)
    met = met.withColumns({"low": F.least("group", "other"), "high": F.greatest("group", "other")})
    met = met.groupBy("ip", "low", "high").agg(
        F.flatten(F.collect_list(F.when(F.col("group") == F.col("low"), F.col("courses")))).alias("some"),
        F.flatten(F.collect_list(F.when(F.col("group") == F.col("high"), F.col("courses")))).alias("others"),
    )
    pairs = met.select("low", "high", F.explode("some").alias("a"), "others")
    pairs = pairs.select("low", "high", "a", F.explode("others").alias("b"))
    # Within one group each pair comes in both orders.
    pairs = pairs.where((F.col("low") != F.col("high")) | (F.col("a") < F.col("b")))
    shared = pairs.groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    shared = shared.agg(F.count(F.lit(1)).alias("shared_visitors"))

    of_a = visitors.select(F.col("course_id").alias("a"), F.col("visitors").alias("of_a"))
    of_b = visitors.select(F.col("course_id").alias("b"), F.col("visitors").alias("of_b"))
    either = F.col("of_a") + F.col("of_b") - F.col("shared_visitors")
    alike = shared.join(of_a, "a").join(of_b, "b").withColumn("similarity", F.col("shared_visitors") / either)
    both_ways = F.array(
        F.struct(F.col("a").alias("course_id"), F.col("b").alias("related_id")),
        F.struct(F.col("b").alias("course_id"), F.col("a").alias("related_id")),
    )
    alike = alike.select(F.inline(both_ways), "shared_visitors", "similarity")
    order = Window.partitionBy("course_id").orderBy(F.desc("similarity"), "related_id")
    ranked = alike.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("course_id", "rank", "related_id", "shared_visitors", "similarity")


def visitor_retention(rows: DataFrame) -> DataFrame:
    """How many of the visitors who first came on a day were there on each later day.

    A visitor's active days are gathered once; there are few of them however many rows.
    """
    active = rows.groupBy("ip").agg(F.collect_set(F.to_date("ts")).alias("days"))
    first = F.array_min("days").alias("first")
    days = active.select(first, F.explode("days").alias("day"))
    counts = days.groupBy("first", F.datediff("day", "first").alias("days_later")).agg(F.count(F.lit(1)).alias("visitors"))
    cohort = F.max(F.when(F.col("days_later") == 0, F.col("visitors"))).over(Window.partitionBy("first"))
    return counts.select(
        F.date_format("first", "yyyyMMdd").alias("cohort_day"), "days_later", cohort.alias("cohort_visitors"), "visitors"
    )


def course_funnel(views: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Visitors per day who saw the course list, then a course, then a learning page.

    ``views`` are rows of ``page_views``. How far a visitor gets within a time bucket, from
    each of the stages at which they can enter it, is found for every bucket on its own. Put
    together in order, the buckets give the day, so no visitor's day is sorted in one task.
    """
    path, at = F.col("path"), F.struct("ts", *COORDS)
    page = (
        F.when(F.substring_index(path, "?", 1) == "/course/list", F.lit("list"))
        .when(F.col("course_id") != 0, F.lit("course"))
        .when(path.startswith("/learn/"), F.lit("learning"))
    )
    bucket = ["ip", "day", "bucket"]
    rows = views.select(
        "ip",
        day_key(F.col("ts")).alias("day"),
        F.floor(F.unix_seconds("ts") / bucket_seconds).alias("bucket"),
        page.alias("page"),
        F.when(page.isNotNull(), at).alias("at"),
    ).distinct()  # copies, and pages that aren't part of the funnel, become one row

    def seen(name: str, after=None):
        found = F.col("page") == name
        return F.when(found if after is None else found & (F.col("at") > after), F.col("at"))

    rows = rows.withColumn("listed", F.min(seen("list")).over(Window.partitionBy(*bucket)))
    buckets = rows.groupBy(*bucket).agg(
        F.min("listed").alias("listed"),
        F.min(seen("course")).alias("course"),
        F.min(seen("course", F.col("listed"))).alias("course_after_list"),
        F.max(seen("learning")).alias("learning"),
    )
    learning = F.col("learning")
    reached = [
        F.when(learning > F.col("course_after_list"), 3)
        .when(F.col("course_after_list").isNotNull(), 2)
        .when(F.col("listed").isNotNull(), 1)
        .otherwise(0),
        F.when(learning > F.col("course"), 3).when(F.col("course").isNotNull(), 2).otherwise(1),
        F.when(learning.isNotNull(), 3).otherwise(2),
        F.lit(3),
    ]
    steps = F.array_sort(F.collect_list(F.struct("bucket", F.array(*reached).alias("reached"))))
    stage = F.aggregate("steps", F.lit(0), lambda stage, step: F.get(step["reached"], stage))
    visitors = buckets.groupBy("ip", "day").agg(steps.alias("steps")).select("day", stage.alias("stage"))
    return visitors.groupBy("day").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("stage") >= 1).alias("saw_list"),
        F.count_if(F.col("stage") >= 2).alias("then_course"),
        F.count_if(F.col("stage") >= 3).alias("then_learning"),
    )


def broken_links(views: DataFrame) -> DataFrame:
    """Links, as (path, referer), to pages whose latest answer was 404, with how often they failed.

    ``views`` are rows of ``page_views``. Every link is summed up first; a path's latest
    answer is then the latest among its links.
    """
    missing = F.col("status_code") == 404
    links = views.groupBy("path", "referer").agg(
        F.count_if(missing).alias("hits"),
        F.min(F.when(missing, F.col("ts"))).alias("first_hit"),
        F.max(F.when(missing, F.col("ts"))).alias("last_hit"),
        F.max(F.struct("ts", *COORDS, "status_code")).alias("latest"),
    )
    gone = links.groupBy("path").agg(F.max("latest").alias("latest")).where(F.col("latest.status_code") == 404)
    named = links.where((F.col("hits") > 0) & ~F.col("referer").isin("-", ""))
    return named.join(gone.select("path"), "path", "left_semi").drop("latest")


def course_owner_clicks(course_rows: DataFrame, cells: DataFrame) -> DataFrame:
    """Clicks per day, course and the owner whom the course had at the time of the click.

    Owners are cell writes (``course_<id>``, ``meta``, ``owner``) that hold from their version,
    in microseconds, until the next one. Clicks are first counted per second. Clicks and writes
    of a course are then put in order together, day by day, and each day begins with the
    last owner of the days before it.
    """
    named = (F.col("family") == "meta") & (F.col("qualifier") == "owner") & F.col("row_key").startswith("course_")
    writes = cells.where(named & F.col("version").isNotNull()).groupBy("row_key", "version").agg(F.max("value").alias("owner"))
    seconds = course_rows.groupBy("course_id", "ts").agg(F.count(F.lit(1)).alias("n"))
    seconds = seconds.select(
        F.concat(F.lit("course_"), F.col("course_id").cast("string")).alias("row_key"),
        F.unix_micros("ts").alias("at"),
        day_key(F.col("ts")).alias("day"),
        "course_id",
        "n",
    )
    written = F.struct(F.col("version").alias("since"), "owner").alias("written")
    timeline = seconds.unionByName(writes.select("row_key", F.col("version").alias("at"), written), allowMissingColumns=True)
    timeline = timeline.withColumn("span", F.floor(F.col("at") / F.lit(DAY_MICROS)).cast("bigint"))
    # Writes at the very moment of a click count as before it.
    until_now = Window.partitionBy("row_key", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    held = timeline.withColumn("held", F.last("written", ignorenulls=True).over(until_now))
    held = held.groupBy("row_key", "span", "day", "course_id", "held").agg(F.sum("n").alias("n"))
    days_before = Window.partitionBy("row_key").orderBy("span").rangeBetween(Window.unboundedPreceding, -1)
    credited = held.withColumn("held", F.coalesce("held", F.max("held").over(days_before))).where(F.col("n").isNotNull())
    return credited.groupBy("day", "course_id", F.col("held.owner").alias("owner")).agg(
        F.sum("n").cast("bigint").alias("clicks")
    )

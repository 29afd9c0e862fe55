"""Property tests: column expressions against plain-Python statements of the same rules."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clickflow.functions import referrer_host, second_field, tokenize
from clickflow.functions.access import course_id
from clickflow.operators import access_log as al
from clickflow.operators import clicks

SETTINGS = settings(max_examples=15, deadline=None, suppress_health_check=list(HealthCheck))
TEXT = st.lists(st.sampled_from(list("/ .:?a1-+0\t,x日é") + ["//", "class", "/class/", "http://"]), max_size=12).map("".join)


def py_host(referer):
    parts = referer.replace("//", "/").split("/")
    while parts and parts[-1] == "":
        parts.pop()
    return parts[1] if len(parts) >= 3 and parts[1] != "" else None


def py_tokens(line):
    if line != "" and line.rstrip(" ") == "":
        return []
    return line.rstrip(" ").split(" ")


def py_course(path):
    if not path.startswith("/class"):
        return 0
    m = re.match(r"/class[^/]*/([+-]?[0-9]+)\.[^./]*(/|\Z)", path)
    if not m:
        return None
    n = int(m.group(1))
    return n if -(2**31) <= n < 2**31 else None


def py_second(line):
    parts = line.rstrip(",").split(",")
    while parts and parts[-1] == "":
        parts.pop()
    return parts[1] if len(parts) >= 2 else None


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=40))
def test_expressions_match_python(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, s string")
    out = df.select(
        "i", referrer_host(F.col("s")).alias("h"), tokenize(F.col("s")).alias("t"), course_id(F.col("s")).alias("c"),
        second_field(F.col("s")).alias("k"),
    ).collect()
    for r in out:
        v = values[r.i]
        assert r.h == py_host(v), v
        assert r.t == py_tokens(v), v
        assert r.c == py_course(v), v
        assert r.k == py_second(v), v


FIELD = st.lists(
    st.sampled_from(list(" a1:-.\"/") + ["/class/12.html", "2026-03-05 10:00:00", "200", "GET "]), max_size=6
).map("".join)


@SETTINGS
@given(st.lists(st.lists(FIELD, min_size=0, max_size=7), min_size=1, max_size=40))
def test_parse_laws(spark, field_lists):
    lines = ["\t".join(f) for f in field_lists]
    df = spark.createDataFrame([("t", 0, i, line) for i, line in enumerate(lines)], "topic string, partition int, offset bigint, line string")
    classified = al.classify_lines(df)
    parsed = al.parsed_rows(classified)
    assert parsed.count() + al.rejected_rows(classified).count() == len(lines)
    course_rows = al.course_clicks(parsed)
    daily = clicks.daily_course_clicks(course_rows).agg(F.sum("click_count")).first()[0] or 0
    assert daily == course_rows.count()

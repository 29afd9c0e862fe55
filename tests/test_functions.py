"""Edge cases of the column expressions and the line parser."""

import pytest
from pyspark.sql import functions as F

from clickflow.functions import decode_body, decode_utf8, referrer_host, second_field, tokenize
from clickflow.functions.access import course_id
from clickflow.operators import access_log as al

# Made-up request paths for the test.
COURSE_CASES = [
    ("/class/101.html", 101),
    ("/class/007.html", 7),
    ("/class/-5.html", -5),
    ("/classic/9.html", 9),
    ("/class/9.php", 9),
    ("/class/9.html/x", 9),
    ("/class/9.html?x=1", 9),
    ("/class/0.html", 0),
    ("/Class/9.html", 0),
    ("/learn/7", 0),
    ("/class/9.html?v=1.2", None),
    ("/class/9", None),
    ("/class", None),
    ("/class/abc.html", None),
    ("/class/2147483648.html", None),
]


def test_course_id(spark):
    df = spark.createDataFrame(COURSE_CASES, "path string, expected int")
    got = df.select("path", "expected", course_id(F.col("path")).alias("got")).collect()
    assert [(r.path, r.got) for r in got] == [(r.path, r.expected) for r in got]


# Made-up referrers for the test.
HOST_CASES = [
    ("http://a.example/s?q=x y", "a.example"),
    ("http://u@A.example:8080/x", "u@A.example:8080"),
    ("//a.example/x", "a.example"),
    ("a.example/x/y", "x"),
    ("-", None),
    ("http://a.example", None),
    ("http://a.example/", None),
    ("http://a.example?q=x", None),
    ("file:///x/y", None),
    ("https://s1.example/find?q=view 日志", "s1.example"),
]


def test_referrer_host(spark):
    df = spark.createDataFrame(HOST_CASES, "referer string, expected string")
    got = df.select("referer", "expected", referrer_host(F.col("referer")).alias("got")).collect()
    assert [(r.referer, r.got) for r in got] == [(r.referer, r.expected) for r in got]


# A made-up access line; the cases below change one field of it at a time.
VALID = "10.0.8.8\t2024-01-05 09:30:07\t\"GET /class/101.html HTTP/1.1\"\t404\thttps://s1.example/find?q=x"


def _line(**change):
    parts = VALID.split("\t")
    names = ["ip", "time", "request", "status", "referer"]
    for k, v in change.items():
        parts[names.index(k)] = v
    return "\t".join(parts)


LINE_CASES = [
    (VALID, None),
    (VALID + "\tMozilla/5.0", None),
    (_line(request='"POST /class/101.html HTTP/1.1"'), None),
    (_line(status="500"), None),
    ("", "fields"),
    (None, "fields"),
    ("\t".join(VALID.split("\t")[:4]), "fields"),
    (_line(referer=""), "fields"),
    (VALID.replace("\t", " "), "fields"),
    (_line(request='"GET"'), "request"),
    (_line(request='"GET/class/1.html"'), "request"),
    (_line(request='"GET /class/9 HTTP/1.1"'), "course_id"),
    (_line(request='"GET /class/2147483648.html HTTP/1.1"', time="soon"), "course_id"),
    (_line(time="soon"), "time"),
    (_line(time="2024-02-30 01:02:03"), "time"),
    (_line(time="2024-1-5 1:2:3"), "time"),
    (_line(time="2024-01-05 01:02:03.5"), "time"),
    (_line(status="OK"), "status"),
    (_line(status=" 200"), "status"),
    (_line(status=""), "status"),
    (_line(status="99999999999"), "status"),
    (VALID + "\r", None),
]


def test_reject_reasons(spark):
    df = spark.createDataFrame(
        [(i, line) for i, (line, _) in enumerate(LINE_CASES)], "offset bigint, line string"
    ).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), "offset", "line")
    got = {r.offset: r.reason for r in al.classify_lines(df).collect()}
    assert [got[i] for i in range(len(LINE_CASES))] == [reason for _, reason in LINE_CASES]
    assert {reason for _, reason in LINE_CASES if reason} == set(al.REJECT_REASONS)


def test_parsed_row_values(spark):
    df = spark.createDataFrame([("t", 0, 1, VALID + "\r")], "topic string, partition int, offset bigint, line string")
    row = al.parsed_rows(al.classify_lines(df)).first()
    assert row.ip == "10.0.8.8"
    assert row.course_id == 101 and row.status_code == 404
    assert str(row.ts) == "2024-01-05 09:30:07"
    assert row.referer == "https://s1.example/find?q=x\r"


TOKEN_CASES = [
    ("a b a", ["a", "b", "a"]),
    (" a  b  ", ["", "a", "", "b"]),
    ("A a, it's", ["A", "a,", "it's"]),
    ("a\tb", ["a\tb"]),
    ("", [""]),
    ("   ", []),
    ("a b​c d", ["a b​c", "d"]),
]


def test_tokenize(spark):
    df = spark.createDataFrame([(i, s) for i, (s, _) in enumerate(TOKEN_CASES)], "i int, line string")
    got = {r.i: r.t for r in df.select("i", tokenize(F.col("line")).alias("t")).collect()}
    assert [got[i] for i in range(len(TOKEN_CASES))] == [t for _, t in TOKEN_CASES]


def test_decode(spark):
    # Made-up bodies for the test, some deliberately corrupted (invalid UTF-8).
    raw = [b"  value: 1 \r\n", b"\x00\tx y\x00", b"", b"   ", b"ab\xff\xfecd", b"\xed\xa0\x80x", b"\xc0\xafz"]
    df = spark.createDataFrame([(i, bytearray(b)) for i, b in enumerate(raw)], "i int, b binary")
    rows = df.select("i", decode_utf8(F.col("b")).alias("u"), decode_body(F.col("b")).alias("t")).collect()
    got = {r.i: (r.u, r.t) for r in rows}
    for i, b in enumerate(raw):
        text = b.decode("utf-8", errors="replace")
        assert got[i][0] == text
        assert got[i][1] == text.strip("".join(chr(c) for c in range(0x21)))


@pytest.mark.parametrize(
    "line,key",
    [("1,bot", "bot"), ("2,bot,extra", "bot"), ("6,,bot", ""), ("5, bot", " bot"), ("7,", None), ("8", None), ("", None),
     ("9,a,,", "a"), ('10,"q"', '"q"')],
)
def test_second_field(spark, line, key):
    assert spark.createDataFrame([(line,)], "line string").select(second_field(F.col("line"))).first()[0] == key

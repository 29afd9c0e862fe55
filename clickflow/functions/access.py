"""Expressions that take an access-log line apart.

A line holds five TAB-separated fields: client address, local time
``yyyy-MM-dd HH:mm:ss``, the quoted request (``"GET /class/101.html HTTP/1.1"``),
the status code and the referrer (``-`` when absent). Later fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from clickflow.functions.text import regex_escape as _regex_escape

LOG_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
_LOG_TIME_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
_INT_SHAPE = r"^[+-]?[0-9]+\z"
COURSE_PREFIX = "/class"
# The segment after a '/class...' segment: signed ASCII digits, a dot, an
# extension without dots, then '/' or the end of the path.
_COURSE_SEGMENT = r"^/class[^/]*/([+-]?[0-9]+)[.][^./]*(/|\z)"
# Host of a referrer once '//' has been collapsed to '/': the second
# '/'-separated piece, provided a non-empty piece follows it.
_HOST = r"^[^/]*/([^/]*)/+[^/]"

# A search site's parameter with the phrase, from the start of the query string or after '&'.
_SEARCH = r"(?:^|&)(?:wd|q|query|p)=([^&]+)"


def log_fields(line: Column) -> Column:
    """Split a line on TAB after dropping trailing empty fields (trailing TABs)."""
    return F.split(F.regexp_replace(line, r"\t+\z", ""), "\t")


def request_path(request: Column) -> Column:
    """Second space-separated token of the request field; NULL when there is none.

    Trailing spaces are removed first; quotes are not stripped.
    """
    return F.get(F.split(F.rtrim(request), " "), 1)


def course_id(path: Column, prefix: str = COURSE_PREFIX) -> Column:
    """Course number of a '/class' page, 0 for any other path, NULL when malformed.

    The prefix test is case-sensitive and plain, so '/classic/9.html' is course 9.
    Signs and leading zeros are accepted; ids outside INT are malformed.
    """
    pattern = "^" + _regex_escape(prefix) + _COURSE_SEGMENT[len("^/class"):]
    number = F.regexp_extract(path, pattern, 1)
    return F.when(path.startswith(prefix), number.try_cast("int")).when(path.isNotNull(), F.lit(0))


def parse_log_time(text: Column) -> Column:
    """Strict ``yyyy-MM-dd HH:mm:ss`` -> TIMESTAMP (session zone, UTC); NULL if invalid.

    Unpadded fields, fractions, trailing text and impossible dates are invalid.
    """
    return F.when(text.rlike(_LOG_TIME_SHAPE), F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT)))


def parse_status(text: Column) -> Column:
    """Status field -> INT: optional sign and ASCII digits within INT, else NULL."""
    return F.when(text.rlike(_INT_SHAPE), text.try_cast("int"))


def epoch_millis(ts: Column) -> Column:
    """Milliseconds since 1970-01-01 UTC."""
    return F.unix_millis(ts)


def compact_time(ts: Column) -> Column:
    """14-digit ``yyyyMMddHHmmss`` (seconds kept)."""
    return F.date_format(ts, "yyyyMMddHHmmss")


def day_key(ts: Column) -> Column:
    """Calendar day ``yyyyMMdd`` in the session zone (UTC)."""
    return F.date_format(ts, "yyyyMMdd")


def referrer_host(referer: Column) -> Column:
    """Host of a referrer, NULL when it has none.

    Each '//' becomes '/', the text is split on '/', and the host is the second
    piece if it is non-empty and a non-empty piece follows it. Case, port, user
    info and spaces are kept: 'http://u@A.example:8080/x' -> 'u@A.example:8080',
    'a.example/x/y' -> 'x', 'http://a.example/' and '-' -> NULL.
    """
    return F.nullif(F.regexp_extract(F.replace(referer, F.lit("//"), F.lit("/")), _HOST, 1), F.lit(""))


def search_phrase(referer: Column) -> Column:
    """What a referrer's query string says was searched for, NULL when it says nothing.

    That is the first non-empty parameter of a usual name. Its value is decoded: '+' is a
    space and '%E9' a byte of UTF-8, invalid bytes become U+FFFD. A value with a broken escape
    stays as it is.
    """
    query = F.regexp_extract(referer, r"^[^?]*[?]([^#]*)", 1)
    value = F.nullif(F.regexp_extract(query, _SEARCH, 1), F.lit(""))
    return F.when(value.rlike("%(?![0-9A-Fa-f]{2})"), value).otherwise(F.try_url_decode(value))


def host_family(host: Column) -> Column:
    """A referrer host folded for grouping: lower case, without user info or port."""
    without_user = F.regexp_replace(F.lower(host), r"^[^@]*@", "")
    return F.regexp_replace(without_user, r":[0-9]*\z", "")


def row_key(*parts: Column) -> Column:
    """Join key parts with '_', skipping NULL parts (day[_host]_course)."""
    return F.concat_ws("_", *[p.cast("string") for p in parts])

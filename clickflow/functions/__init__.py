"""Column expressions (``Column -> Column``) shared by batch and streaming code.

All of them are built-in Spark SQL expressions, so they run inside whole-stage
code generation with no Python on the data path.
"""

from clickflow.functions.access import (
    compact_time,
    course_id,
    day_key,
    epoch_millis,
    host_family,
    log_fields,
    parse_log_time,
    parse_status,
    referrer_host,
    request_path,
    row_key,
    search_phrase,
)
from clickflow.functions.text import decode_body, decode_utf8, second_field, tokenize

__all__ = [
    "compact_time",
    "course_id",
    "day_key",
    "decode_body",
    "decode_utf8",
    "epoch_millis",
    "host_family",
    "log_fields",
    "parse_log_time",
    "parse_status",
    "referrer_host",
    "request_path",
    "row_key",
    "search_phrase",
    "second_field",
    "tokenize",
]

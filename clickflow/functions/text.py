"""Text decoding and tokenizing expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Control characters and space (U+0000..U+0020): what a JVM String.trim() strips.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def decode_utf8(binary: Column) -> Column:
    """Bytes -> text as UTF-8, each invalid sequence replaced by U+FFFD.

    Spark's ``make_valid_utf8`` applies the maximal-subpart rule, the same one
    JVM and Python decoders use. NULL stays NULL. Nothing is trimmed.
    """
    return F.make_valid_utf8(binary.cast("string"))


def decode_body(binary: Column) -> Column:
    """Agent event body -> text line: UTF-8 decode, then strip U+0000..U+0020 at both ends."""
    return F.regexp_replace(decode_utf8(binary), _EDGE_CONTROL, "")


def tokenize(line: Column) -> Column:
    """Split a line into space-separated tokens (an array).

    Only U+0020 separates. Trailing spaces are dropped first, so trailing empty
    tokens vanish while leading and inner ones stay ('a  b' -> a, '', b). A
    non-empty line of spaces gives no tokens; the empty line gives one empty
    token.
    """
    trimmed = F.rtrim(line)
    return F.when((line != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ")
    )


def second_field(line: Column, sep: str = ",") -> Column:
    """The second ``sep``-separated field of a line after trailing separators are removed.

    NULL when the line has fewer than two fields. The field is returned as is:
    untrimmed, case kept, possibly empty. ``sep`` is a single character.
    """
    if len(sep) != 1:
        raise ValueError("sep must be a single character")
    stripped = F.regexp_replace(line, "[" + _regex_class_escape(sep) + r"]+\z", "")
    return F.get(F.split(stripped, regex_escape(sep)), 1)


def regex_escape(s: str) -> str:
    """``s`` as a literal inside a Java regular expression."""
    return "".join("\\" + c if c in r".^$*+?()[]{}|\\" else c for c in s)


def _regex_class_escape(s: str) -> str:
    return "".join("\\" + c if c in r"]\^-[" else c for c in s)

"""Places of pattern matches in texts, with built-in functions only.

A span is a struct (start, rank, end, kind): code points from ``start`` to before ``end``;
``rank`` orders kinds that start at the same place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string>"
#: Lengths summed at a time: sums are built by appending, which copies what is there.
_RUN = 128


def no_spans() -> Column:
    return F.array().cast(f"array<{SPAN}>")


def running_sums(lengths: Column) -> Column:
    """Running totals of an array of integers."""

    def totals(values: Column) -> Column:
        start = F.struct(F.lit(0).alias("total"), F.array().cast("array<int>").alias("sums"))
        return F.aggregate(
            values,
            start,
            lambda done, x: F.struct(
                (done["total"] + x).alias("total"),
                F.concat(done["sums"], F.array(done["total"] + x)).alias("sums"),
            ),
        )

    runs = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(lengths) - 1) / _RUN).cast("int")),
        lambda i: totals(F.slice(lengths, i * _RUN + 1, F.lit(_RUN))),
    )
    ends = totals(F.transform(runs, lambda part: part["total"]))["sums"]
    return F.flatten(
        F.zip_with(
            runs, ends, lambda part, end: F.transform(part["sums"], lambda x: x + end - part["total"])
        )
    )


def matches(text: Column, pattern: str) -> Column:
    """All leftmost matches of a pattern, one after another, as strings."""
    return F.regexp_extract_all(text, F.lit(f"({pattern})"), 1)


def spans_of(
    text: Column, found: Column, pattern: str, kind: str, rank: int, keep: Callable[[Column], Column]
) -> Column:
    """Spans of ``found`` (the ``matches`` of ``pattern``) that ``keep`` accepts.

    The texts between matches, from splitting at the same pattern, give their places.
    """
    between = F.split(text, pattern, -1)
    lengths = F.zip_with(
        F.transform(F.slice(between, F.lit(1), F.size(found)), F.char_length),
        F.transform(found, F.char_length),
        lambda gap, length: gap + length,
    )
    spans = F.zip_with(
        found,
        running_sums(lengths),
        lambda match, end: F.struct(
            (end - F.char_length(match)).alias("start"),
            F.lit(rank).alias("rank"),
            end.alias("end"),
            F.lit(kind).alias("kind"),
            keep(match).alias("kept"),
        ),
    )
    kept = F.transform(
        F.filter(spans, lambda s: s["kept"]),
        lambda s: F.struct(*[s[name].alias(name) for name in ("start", "rank", "end", "kind")]),
    )
    return F.when(F.exists(found, keep), kept).otherwise(no_spans())


def count_of(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, by start, then rank, joined by commas."""
    return F.array_join(
        F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ","
    )


def replaced(text: Column, spans: Column, name: Callable[[Column], Column]) -> Column:
    """The text with ``name(kind)`` in place of each span; what overlaps is replaced once."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def step(done: Column, span: Column) -> Column:
        before = F.substring(text, done["at"] + 1, span["start"] - done["at"])
        more = F.array(before, name(span["kind"]))
        return F.when(span["end"] <= done["at"], done).otherwise(
            F.struct(
                span["end"].alias("at"),
                F.when(span["start"] >= done["at"], F.concat(done["parts"], more))
                .otherwise(done["parts"])
                .alias("parts"),
            )
        )

    cut = F.aggregate(F.array_sort(spans), start, step)
    whole = F.concat(F.array_join(cut["parts"], ""), F.substring(text, cut["at"] + 1, F.char_length(text)))
    return F.when(F.size(spans) == 0, text).otherwise(whole)

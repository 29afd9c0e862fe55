"""Removal of passages that occur more than once anywhere in a corpus.

A byte goes if a string of ``threshold`` bytes that covers it starts at another place too.
Strings of that length are grouped by 64-bit hashes, not sorted; groups of one drop out after
each step, and groups left after the last are the repeated strings.

The first hash is that of the string's anchor: the gram with the smallest hash in it.
Neighbouring strings mostly share their anchor, so the first steps group runs of strings
instead of single ones:

1. by anchor: runs whose anchor occurs once hold nothing repeated;
2. by all bytes that the run's strings cover: equal runs are repeated as a whole;
3. what is left, single strings by all their ``threshold`` bytes.

Defined cases: a null text is the empty text; a repeated row is a repeated text; rows with
equal id and text get equal results; an empty table gives an empty table; other columns
pass through.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.common import map_texts, row_key, stored, text_or_empty
from clickflow.llm.rolling import RollingHash, buffer_parts, text_buffer

#: Bytes hashed at once; longer texts are cut into overlapping parts of this size.
PART_BYTES = 1 << 20
#: Anchors with more than one in ``FREQUENT`` of all runs are looked up in ``SALTS`` tasks each.
FREQUENT, SALTS = 2000, 64


def _text_parts(column: pa.Array, threshold: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(bytes, starts of texts in them, row numbers, places of the bytes in their text).

    Parts of a long text overlap such that each string of ``threshold`` bytes lies in one.
    """
    data, starts = text_buffer(column)
    for first, last in buffer_parts(starts, PART_BYTES):
        begin, end = starts[first], starts[last]
        if last - first > 1 or end - begin <= 2 * PART_BYTES:
            rows = np.arange(first, last)
            yield data[begin:end], starts[first : last + 1] - begin, rows, np.zeros(len(rows), np.int64)
            continue
        for at in range(begin, end - threshold + 1, PART_BYTES):
            to = min(end, at + PART_BYTES + threshold - 1)
            yield data[at:to], np.array([0, to - at]), np.array([first]), np.array([at - begin])


def _smallest_within(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbours, by doubling."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[: len(values) - step], values[step:])
        done += step
    return values


def _runs(column: pa.Array, threshold: int, gram: int) -> Iterator[tuple]:
    """Runs of neighbouring suffixes with one anchor: (rows, starts, lengths, anchors, bodies)."""
    for data, starts, rows, places in _text_parts(column, threshold):
        n = len(data) - threshold + 1
        if n <= 0:
            continue
        hashes = RollingHash(data)
        grams = hashes.windows(gram)
        # Hash first, place second: among equal grams the leftmost is the anchor.
        ranked = (grams & ~np.uint64((1 << 22) - 1)) | np.arange(len(grams), dtype=np.uint64)
        anchor = (_smallest_within(ranked, threshold - gram + 1) & np.uint64((1 << 22) - 1)).astype(np.int64)
        text = np.repeat(np.arange(len(rows)), np.diff(starts))[:n]
        inside = np.arange(n) + threshold <= starts[text + 1]
        new = np.ones(n, bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])
        begin = np.flatnonzero(new & inside)
        # A run ends where the next begins or where the text has no whole string left.
        breaks = np.append(np.flatnonzero(new | ~inside), n)
        end = breaks[np.searchsorted(breaks, begin, "right")]
        at = anchor[begin]
        yield (
            rows[text[begin]],
            begin - starts[text[begin]] + places[text[begin]],
            end - begin,
            grams[at],
            hashes.spans(begin, end + threshold - 1) ^ (at - begin).astype(np.uint64),
        )


def repeated_spans(docs: DataFrame, threshold: int, gram: int, text_col: str, id_col: str) -> DataFrame:
    """(doc, spans): of (start, length), ``length`` strings from ``start`` on that occur elsewhere.

    A document can have several rows.
    """

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, starts, lengths, anchors, bodies in _runs(batch.column(1), threshold, gram):
                yield pa.record_batch(
                    [
                        batch.column(0).take(pa.array(rows)),
                        pa.array(starts, pa.int32()),
                        pa.array(lengths, pa.int32()),
                        pa.array(anchors.view(np.int64)),
                        pa.array(bodies.view(np.int64)),
                    ],
                    names=["doc", "start", "length", "anchor", "body"],
                )

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each string of the open runs, by the hash of all its bytes."""
        for batch in batches:
            for i, spans in enumerate(batch.column(1)):
                data, _ = text_buffer(batch.column(0).slice(i, 1))
                run, start, length = (field.to_numpy() for field in spans.values.flatten())
                for part in np.unique(start // PART_BYTES):
                    chosen = start // PART_BYTES == part
                    at = part * PART_BYTES
                    hashes = RollingHash(data[at : at + 2 * PART_BYTES]).windows(threshold)
                    n = length[chosen]
                    place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                    yield pa.record_batch(
                        [
                            pa.array(hashes[np.repeat(start[chosen] - at, n) + place].view(np.int64)),
                            pa.array(np.repeat(run[chosen], n)),
                            pa.array(place, pa.int32()),
                        ],
                        names=["string", "run", "place"],
                    )

    texts = docs.select(row_key(id_col, text_col).alias("doc"), text_or_empty(text_col).alias("text"))
    doc_type = texts.schema["doc"].dataType.simpleString()
    every = map_texts(
        texts, runs, f"doc {doc_type}, start int, length int, anchor bigint, body bigint"
    )

    anchors = stored(every.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1"), "anchors")
    met = _with_anchors(every, anchors).withColumn("run", F.monotonically_increasing_id())
    met = stored(met, "anchored-runs")

    bodies = met.groupBy("anchor", "body").agg(F.count("*").alias("n"), F.min("run").alias("run"))
    bodies = stored(bodies, "run-bodies")
    equal = met.join(bodies.where("n > 1").select("anchor", "body"), ["anchor", "body"], "left_semi")

    # Runs that differ but share an anchor can share strings: one run of each kind goes on.
    mixed = bodies.groupBy("anchor").agg(F.count("*").alias("kinds")).where("kinds > 1")
    open_runs = met.join(bodies.join(mixed, "anchor").select("run"), "run")
    open_runs = open_runs.groupBy("doc").agg(
        F.collect_list(F.struct("run", "start", "length")).alias("runs")
    )
    open_texts = texts.join(open_runs, "doc").select("text", "runs")
    single = stored(
        map_texts(open_texts, strings, "string bigint, run bigint, place int"), "open-strings"
    )
    again = single.groupBy("string").agg(F.count("*").alias("n")).where("n > 1").select("string")
    shared = single.join(again, "string", "left_semi").groupBy("run")
    shared = shared.agg(F.collect_list("place").alias("places")).join(met, "run")

    one = F.transform("places", lambda p: F.struct((F.col("start") + p).alias("start"), F.lit(1).alias("length")))
    whole = F.array(F.struct("start", "length"))
    return equal.select("doc", whole.alias("spans")).union(shared.select("doc", one.alias("spans")))


def _with_anchors(runs: DataFrame, anchors: DataFrame) -> DataFrame:
    """``runs`` whose anchor is in ``anchors`` (anchor, n).

    A passage that very many texts share has very many runs with one anchor. These are dealt
    out over ``SALTS`` tasks, and such anchors, of which there are few, are copied to each.
    """
    total = anchors.agg(F.sum("n")).first()[0] or 0
    # Fewer than FREQUENT anchors can have so large a share of all runs.
    frequent = anchors.where(F.col("n") > total / FREQUENT).select("anchor", F.lit(SALTS).alias("salts"))
    dealt = runs.join(F.broadcast(frequent), "anchor", "left")
    dealt = dealt.withColumn("salt", F.pmod(F.xxhash64("doc", "start"), F.coalesce("salts", F.lit(1))).cast("int"))
    copies = anchors.join(F.broadcast(frequent), "anchor", "left")
    copies = copies.select("anchor", F.explode(F.sequence(F.lit(0), F.coalesce("salts", F.lit(1)) - 1)).alias("salt"))
    return dealt.join(copies, ["anchor", "salt"]).select(runs.columns)


def remove_repeats(
    docs: DataFrame,
    threshold: int = 200,
    gram: int = 100,
    text_col: str = "text",
    id_col: str = "doc_id",
    as_text: bool = False,
) -> DataFrame:
    """``docs`` with what is left of each text as the last column, ``kept``.

    ``removed`` before it is an array of (start, end) byte spans, ascending, not touching.
    ``kept`` is binary, as a span can end within a character; ``as_text`` makes it a string
    without the characters that were cut.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, removed = [], []
            texts = batch.column(1)
            for i, spans in enumerate(batch.column(2)):
                data, _ = text_buffer(texts.slice(i, 1))
                gone = np.zeros(len(data) + 1, np.int8)
                if spans.is_valid:
                    start = spans.values.field(0).to_numpy()
                    change = np.zeros(len(data) + 1, np.int32)
                    np.add.at(change, start, 1)
                    np.add.at(change, start + spans.values.field(1).to_numpy() + threshold - 1, -1)
                    gone = (np.cumsum(change) > 0).astype(np.int8)
                edges = np.flatnonzero(np.diff(gone, prepend=0))
                removed.append([{"start": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
                rest = data[gone[:-1] == 0].tobytes()
                kept.append(rest.decode(errors="ignore") if as_text else rest)
            span_list = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.record_batch(
                [batch.column(0), pa.array(removed, span_list), pa.array(kept, pa.string() if as_text else pa.binary())],
                names=["row", "removed", "kept"],
            )

    spans = repeated_spans(docs, threshold, gram, text_col, id_col)
    spans = spans.groupBy("doc").agg(F.flatten(F.collect_list("spans")).alias("spans"))
    spans = stored(spans, "repeated-spans")
    kept_columns = [name for name in docs.columns if name not in ("removed", "kept")]
    rows = docs.select(row_key(id_col, text_col).alias("doc"), F.struct(*kept_columns).alias("row"))
    rows = rows.join(spans, "doc", "left")
    text = F.coalesce(F.col("row").getField(text_col).cast("string"), F.lit(""))
    row_type = rows.schema["row"].dataType.simpleString()
    result = map_texts(rows.select("row", text.alias("text"), "spans"), cut, f"row {row_type}, removed array<struct<start:int,end:int>>, kept {'string' if as_text else 'binary'}"
    )
    return result.select("row.*", "removed", "kept")

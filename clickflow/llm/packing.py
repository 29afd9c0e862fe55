"""Packing tokenised documents into training sequences of a fixed length.

Shortest-pack-first over the histogram of lengths: a document's full sequences stand
alone; what remains of it (shorter than a sequence) is placed by length, longest first,
into the emptiest pack that has room. The plan counts patterns, not documents, so the
driver only sees one number per length. Each document then looks up its place by its rank
among the documents of its length.

Defined cases: a null text is the empty text, whose only token is the end mark; repeated
rows are packed one by one; an empty table gives no pieces; other columns are ignored.
"""

from __future__ import annotations

import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickflow.llm.bpe import read_vocabulary
from clickflow.llm.common import map_texts, stored, text_or_empty
from clickflow.llm.pretokens import SPLIT_PATTERN

#: Share of padding above which the emptiest packs are cut up to fill the others.
MAX_PADDING = 0.01


#: White space in runs so long that tiktoken's pattern search gives up on them.
_LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000,}")


def _ids_of(encoding: tiktoken.Encoding, text: str) -> bytes:
    """A text's ids as unsigned 32-bit numbers.

    A run of white space is one piece, up to its last character where something follows:
    that one can begin the next piece. So long runs are encoded apart, without a search.
    """
    ids, at = array("I"), 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids.extend(encoding.encode_ordinary(text[at : run.start()]))
        ids.extend(encoding._encode_single_piece(text[run.start() : end]))
        at = end
    ids.extend(encoding.encode_ordinary(text[at:]))
    return ids.tobytes()


def token_ids(docs: DataFrame, rank_file: str, end_id: int, size: int, id_col: str) -> DataFrame:
    """Each document's ids, and its place among those of its task.

    ``ids`` holds unsigned little-endian 32-bit numbers, ``end_id`` last. ``task``,
    ``nth`` (among the task's documents with the same rest after full sequences) and
    ``full_before`` (full sequences of the task's earlier documents) number the documents;
    they hold once the result is stored.
    """
    ranks = {token: rank for rank, token in enumerate(read_vocabulary(rank_file))}
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    end = array("I", [end_id]).tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding(
            "documents", pat_str=SPLIT_PATTERN, mergeable_ranks=shared.value, special_tokens={}
        )
        task, seen, full = TaskContext.get().partitionId(), Counter(), 0
        for batch in batches:
            ids, nth, before = [], [], []
            for text in batch.column(1).to_pylist():
                ids.append(_ids_of(encoding, text) + end)
                n_full, rest = divmod(len(ids[-1]) // 4, size)
                nth.append(seen[rest])
                before.append(full)
                seen[rest] += 1
                full += n_full
            yield pa.record_batch(
                [
                    batch.column(0),
                    pa.array(ids, pa.binary()),
                    pa.array([task] * len(ids), pa.int32()),
                    pa.array(nth, pa.int64()),
                    pa.array(before, pa.int64()),
                ],
                names=["id", "ids", "task", "nth", "full_before"],
            )

    rows = docs.select(F.col(id_col).alias("id"), text_or_empty().alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_texts(rows, encode, f"id {kind}, ids binary, task int, nth bigint, full_before bigint"
    )


def _padding(used: int, size: int) -> int:
    """Sequences are padded to ``size``, but one whose length is a power of two stays."""
    return 0 if used & (used - 1) == 0 else size - used


def plan_packs(histogram: dict[int, int], size: int) -> list[tuple[int, list[tuple]]]:
    """Groups of equal packs as (number of packs, parts).

    A part is (length of the document's rest, first rank, start in the rest, tokens): the
    group's pack number i holds that part of the document with rank ``first rank + i``.
    """
    groups: dict[int, list] = defaultdict(list)  # by room left

    def place(part: tuple, count: int, room: int) -> int:
        """Puts up to ``count`` documents' parts into one group with that room; how many."""
        packs, parts = groups[room].pop()
        if not groups[room]:
            del groups[room]
        taken = min(packs, count)
        if packs > taken:
            groups[room].append((packs - taken, [_later(p, taken) for p in parts]))
        groups[room - part[3]].append((taken, [*parts, part]))
        return taken

    for length in sorted(histogram, reverse=True):
        count, rank = histogram[length], 0
        while count:
            part, room = (length, rank, 0, length), max(groups, default=0)
            if room >= length:
                taken = place(part, count, room)
            else:
                groups[size - length].append((taken := count, [part]))
            count, rank = count - taken, rank + taken

    # Cut up the emptiest packs to fill the others, while the padding is worth the cuts.
    total = sum(n * length for length, n in histogram.items())
    while groups:
        rooms = [(n, room) for room, same_room in groups.items() for n, _ in same_room]
        if sum(n * _padding(size - room, size) for n, room in rooms) <= MAX_PADDING * total:
            break
        spare = sum(n * room for n, room in rooms) // size  # packs the others can take in
        room = max(groups)
        packs, parts = groups[room][-1]
        if not (taken := min(packs, spare)):
            break
        groups[room].pop()
        if not groups[room]:
            del groups[room]
        if packs > taken:
            groups[room].append((packs - taken, [_later(p, taken) for p in parts]))
        todo = [(taken, part) for part in parts]
        while todo:
            count, (length, rank, start, tokens) = todo.pop()
            gap = max(groups)
            cut = min(gap, tokens)
            done = place((length, rank, start, cut), count, gap)
            if count > done:
                todo.append((count - done, (length, rank + done, start, tokens)))
            if tokens > cut:
                todo.append((done, (length, rank, start + cut, tokens - cut)))
    return [group for same_room in groups.values() for group in same_room]


def _later(part: tuple, by: int) -> tuple:
    length, rank, start, tokens = part
    return length, rank + by, start, tokens


def _places(packs: list[tuple[int, list[tuple]]]) -> tuple[list[tuple], int]:
    """Rows (length, from rank, to rank, parts) that don't overlap, and the number of packs."""
    by_length, first = defaultdict(list), 0
    for count, parts in packs:
        offset = 0
        for length, rank, start, tokens in parts:
            by_length[length].append((rank, rank + count, start, tokens, first - rank, offset))
            offset += tokens
        first += count
    rows = []
    for length, parts in by_length.items():
        bounds = sorted({x for part in parts for x in part[:2]})
        inside = defaultdict(list)
        index = {bound: i for i, bound in enumerate(bounds)}
        for part in parts:
            for i in range(index[part[0]], index[part[1]]):
                inside[i].append(part[2:])
        rows += [(length, bounds[i], bounds[i + 1], cuts) for i, cuts in inside.items()]
    return rows, first


def pack_documents(
    docs: DataFrame, rank_file: str, end_id: int = 0, size: int = 1024, id_col: str = "doc_id"
) -> DataFrame:
    """Pieces of all documents and their places in sequences of at most ``size`` tokens.

    ``rank_file`` holds a byte-level BPE vocabulary by rank. Returns a row per piece:
    ``id``, ``start`` (the document's ids before it), ``length``, ``ids`` (binary, unsigned
    little-endian 32-bit), ``doc_tokens``, ``sequence_id`` (consecutive from 0) and
    ``offset`` in that sequence.
    """
    spark = docs.sparkSession
    tokens = stored(token_ids(docs, rank_file, end_id, size, id_col), "token-ids")
    n_tokens = F.octet_length("ids") / 4
    tokens = tokens.withColumn("doc_tokens", n_tokens.cast("long"))
    tokens = tokens.withColumn("rest", F.col("doc_tokens") % size)

    counts = tokens.groupBy("task", "rest").agg(
        F.count("*").alias("n"), F.sum(F.floor(F.col("doc_tokens") / size)).alias("full")
    )
    tasks = counts.groupBy("task").agg(F.sum("full").alias("full"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = tasks.select("task", F.coalesce(F.sum("full").over(earlier), F.lit(0)).alias("full_base"))
    same_rest = Window.partitionBy("rest").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.select(
        "task", "rest", F.coalesce(F.sum("n").over(same_rest), F.lit(0)).alias("base")
    ).join(tasks, "task")

    histogram = {r["rest"]: r["n"] for r in counts.groupBy("rest").agg(F.sum("n").alias("n")).collect()}
    histogram.pop(0, None)
    rows, n_packs = _places(plan_packs(histogram, size))
    # At most a few rows per length below ``size``, however many documents there are.
    places = spark.createDataFrame(
        rows,
        "rest bigint, from_rank bigint, to_rank bigint, "
        "parts array<struct<start:bigint, tokens:bigint, shift:bigint, offset:bigint>>",
    )

    ranked = tokens.join(bases, ["task", "rest"]).withColumn("rank", F.col("base") + F.col("nth"))
    full = F.expr(f"doc_tokens div {size}")
    placed = ranked.join(
        F.broadcast(places.withColumnRenamed("rest", "length_class")),
        (F.col("rest") == F.col("length_class"))
        & (F.col("rank") >= F.col("from_rank"))
        & (F.col("rank") < F.col("to_rank")),
        "left",
    )
    whole = F.when(
        full > 0,
        F.transform(
            F.sequence(F.lit(0).cast("long"), full - 1),
            lambda i: F.struct(
                (i * size).alias("start"),
                F.lit(size).cast("long").alias("length"),
                (F.lit(n_packs) + F.col("full_base") + F.col("full_before") + i).alias("sequence_id"),
                F.lit(0).cast("long").alias("offset"),
            ),
        ),
    )
    rest = F.transform(
        "parts",
        lambda p: F.struct(
            (full * size + p["start"]).alias("start"),
            p["tokens"].alias("length"),
            (F.col("rank") + p["shift"]).alias("sequence_id"),
            p["offset"].alias("offset"),
        ),
    )
    none = F.array().cast("array<struct<start:bigint,length:bigint,sequence_id:bigint,offset:bigint>>")
    pieces = placed.select(
        "id",
        "ids",
        "doc_tokens",
        F.explode(F.concat(F.coalesce(whole, none), F.coalesce(rest, none))).alias("piece"),
    )
    return pieces.select(
        "id",
        "piece.start",
        "piece.length",
        F.expr("substring(ids, int(piece.start * 4 + 1), int(piece.length * 4))").alias("ids"),
        "doc_tokens",
        "piece.sequence_id",
        "piece.offset",
    )

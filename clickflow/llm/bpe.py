"""Byte-level BPE encoding and decoding from a rank file.

Two tiers: a minimal perfect hash finds pre-tokens that are vocabulary entries as a whole;
the others are merged pair by pair, with a heap of candidate pairs over linked bytes.

Defined cases: a null text has no tokens and decodes to no bytes; repeated rows are
encoded one by one; an empty table gives an empty table; other columns are kept.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from array import array
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickflow.llm.common import map_texts, text_or_empty
from clickflow.llm.pretokens import CachedEncoder, exact_pattern

#: Pieces of text whose ids a worker remembers; they take about 250 bytes each.
CACHED_PIECES = 900_000


def read_vocabulary(path: str) -> list[bytes]:
    """Vocabulary entries in the order of their ranks, which must run from 0 without gaps."""
    with open(path, "rb") as file:
        pairs = [line.split() for line in file if line.strip()]
    ranked = sorted((int(rank), base64.b64decode(token)) for token, rank in pairs)
    vocabulary = [token for _, token in ranked]
    if [rank for rank, _ in ranked] != list(range(len(ranked))):
        raise ValueError(f"{path}: ranks don't run from 0 without gaps")
    if missing := {bytes([b]) for b in range(256)} - set(vocabulary):
        raise ValueError(f"{path}: {len(missing)} single bytes have no rank")
    return vocabulary


class PerfectHash:
    """Minimal perfect hash of fixed keys: as many slots as keys, one probe per lookup.

    Keys fall into buckets; each bucket, largest first, gets the first seed that sends all
    its keys to free slots. Buckets of one key take any free slot directly.
    """

    def __init__(self, keys: list[bytes]):
        self._keys, n = keys, len(keys)
        self._seeds = [0] * n
        self._slots = [-1] * n
        buckets = defaultdict(list)
        for index, key in enumerate(keys):
            buckets[xxhash.xxh3_64_intdigest(key) % n].append(index)
        free = set(range(n))
        for bucket, members in sorted(buckets.items(), key=lambda item: -len(item[1])):
            if len(members) == 1:
                slot = free.pop()
                self._seeds[bucket] = -slot - 1
                self._slots[slot] = members[0]
                continue
            seed = 1
            while True:
                slots = {xxhash.xxh3_64_intdigest(keys[i], seed) % n for i in members}
                if len(slots) == len(members) and slots <= free:
                    break
                seed += 1
            free -= slots
            self._seeds[bucket] = seed
            for i in members:
                self._slots[xxhash.xxh3_64_intdigest(keys[i], seed) % n] = i

    def find(self, key: bytes) -> int:
        """The key's index, or -1 if it is none of the keys."""
        n = len(self._keys)
        if not n:
            return -1
        seed = self._seeds[xxhash.xxh3_64_intdigest(key) % n]
        slot = -seed - 1 if seed < 0 else xxhash.xxh3_64_intdigest(key, seed) % n
        index = self._slots[slot]
        return index if index >= 0 and self._keys[index] == key else -1


def merge_bytes(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of a piece: always joins the neighbouring parts whose union has the lowest rank."""
    size = len(piece)
    ends = list(range(1, size + 1))  # of the part that begins at each byte
    before = list(range(-1, size - 1))  # where the part before it begins
    rank_of, push, pop = ranks.get, heapq.heappush, heapq.heappop
    # Rank of each part joined with the next one; a heap entry is outdated if it differs.
    joined = [rank_of(piece[left : left + 2], -1) for left in range(size - 1)] + [-1]
    heap = [rank * size + left for left, rank in enumerate(joined) if rank >= 0]
    heapq.heapify(heap)
    while heap:
        rank, left = divmod(pop(heap), size)
        if joined[left] != rank:
            continue
        middle = ends[left]
        end = ends[left] = ends[middle]
        joined[middle] = joined[left] = -1
        if end < size:
            before[end] = left
            rank = joined[left] = rank_of(piece[left : ends[end]], -1)
            if rank >= 0:
                push(heap, rank * size + left)
        other = before[left]
        if other >= 0:
            rank = joined[other] = rank_of(piece[other:end], -1)
            if rank >= 0:
                push(heap, rank * size + other)
    ids, at = [], 0
    while at < size:
        ids.append(ranks[piece[at : ends[at]]])
        at = ends[at]
    return ids


#: The last vocabulary's encoder, by the vocabulary's digest: a worker's later tasks use it again.
_encoders: dict[str, CachedEncoder] = {}


def _encoder(name: str, whole_tokens: PerfectHash, tokens: list[bytes], pattern: str) -> CachedEncoder:
    if name in _encoders:
        return _encoders[name]
    ranks = {token: rank for rank, token in enumerate(tokens)}

    def pack(piece: str) -> bytes:
        token = piece.encode()
        whole = whole_tokens.find(token)
        return array("i", [whole] if whole >= 0 else merge_bytes(token, ranks)).tobytes()

    _encoders.clear()
    _encoders[name] = CachedEncoder(pack, regex.compile(pattern).findall, CACHED_PIECES)
    return _encoders[name]


def encode_texts(
    docs: DataFrame, rank_file: str, text_col: str = "text", out: str = "ids", decoded: str | None = None
) -> DataFrame:
    """``docs`` with each text's token ids as an array column ``out`` (last).

    With ``decoded``, a column of that name follows: the bytes that the ids stand for.
    """
    tokens, pattern = read_vocabulary(rank_file), exact_pattern()
    name = hashlib.sha256(b"".join(base64.b64encode(token) + b"\n" for token in tokens)).hexdigest()
    vocabulary = docs.sparkSession.sparkContext.broadcast((PerfectHash(tokens), tokens))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole_tokens, tokens = vocabulary.value
        encoder = _encoder(name, whole_tokens, tokens, pattern)
        for batch in batches:
            packed = [encoder(text) for text in batch.column(1).to_pylist()]
            offsets = np.cumsum([0, *map(len, packed)]) // 4
            ids = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()),
                pa.array(np.frombuffer(b"".join(packed), dtype="<i4")),
            )
            columns = {"row": batch.column(0), out: ids}
            if decoded:
                columns[decoded] = _bytes_of(ids, tokens)
            yield pa.record_batch(columns)

    return _with_columns(docs, text_or_empty(text_col), encode, {out: "array<int>"} | ({decoded: "binary"} if decoded else {}))


def _bytes_of(lists: pa.ListArray, tokens: list[bytes]) -> pa.Array:
    """The bytes that each list of ids stands for."""
    token = tokens.__getitem__
    return pa.array([b"".join(map(token, ids.values.to_numpy().tolist())) for ids in lists], pa.binary())


def decode_ids(
    docs: DataFrame, rank_file: str, ids_col: str = "ids", out: str = "decoded"
) -> DataFrame:
    """``docs`` with the bytes that each array of ids stands for as a column ``out`` (last)."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(rank_file))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"row": batch.column(0), out: _bytes_of(batch.column(1), vocabulary.value)})

    ids = F.coalesce(F.col(ids_col), F.array().cast("array<int>"))
    return _with_columns(docs, ids, decode, {out: "binary"})


def _with_columns(docs: DataFrame, argument, function, kinds: dict[str, str]) -> DataFrame:
    """``function`` gets (row, argument) and returns row and the new columns; others pass through."""
    kept = [name for name in docs.columns if name not in kinds]
    rows = docs.select(F.struct(*kept).alias("row"), argument.alias("argument"))
    row_type = rows.schema["row"].dataType.simpleString()
    results = {f"result_{i}": kind for i, kind in enumerate(kinds.values())}

    def renamed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in function(batches):
            yield batch.rename_columns(["row", *results])

    schema = ", ".join(f"{name} {kind}" for name, kind in {"row": row_type, **results}.items())
    result = map_texts(rows, renamed, schema)
    return result.select("row.*", *[F.col(name).alias(out) for name, out in zip(results, kinds, strict=True)])

"""Ranked lexical search: whole documents scored for items, by pipelined term partitioning.

The terms of the items are dealt to owners by how common they are. Bundles of items visit the
owners one after another, the one of the rarest terms first, and carry a sparse score for
each document that they have met. At each stage the scores are cogrouped with the owner's
postings, shard by shard of the documents, and what its terms add is added. Scores are
integers, so the order of the additions doesn't matter.

A bundle drops a document on its way once the terms still to come can't lift it to the
scores that the item's best documents have already. That changes no result.

Defined cases: null and empty texts have no terms; items without terms, and those whose terms
are in no document, find nothing; an id that several items share stands for one item with the
terms of all; repeated documents rank one by one, and those without an id after others of the
same score; an empty table gives an empty table; other columns are ignored.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from clickflow.llm.common import map_texts, stored, text_or_empty, words_of

#: Items of a bundle, and documents of a shard: their scores take 8 bytes each in a task.
ITEMS_AT_ONCE, SHARD = 1000, 1024
#: Up to which share of all additions each owner's terms reach: the first has few and rare ones.
OWNERS = (1 / 64, 1 / 16, 1 / 4, 1)

#: Capitals become small letters, and everything in ASCII that isn't part of a term a space.
_TO_TERMS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()
_SCORES = "shard int, item int, doc bigint, score bigint, best boolean, id bigint"


def terms_of(text: bytes) -> list[bytes]:
    """Terms of a text in UTF-8, as ``words_of`` finds them."""
    return text.translate(_TO_TERMS).split()


class Bundle:
    """Items with numbers for their terms, and what the documents say about these."""

    def __init__(self, items: list[Row]):
        self.ids = [row["item"] for row in items]
        self.terms = {term.encode(): i for i, term in enumerate(sorted({t for row in items for t in row["terms"]}))}
        self.members: list[list[int]] = [[] for _ in self.terms]
        for i, row in enumerate(items):
            for term in row["terms"]:
                self.members[self.terms[term.encode()]].append(i)

    def weigh(self, documents: int, length: int, frequencies: dict[int, int]) -> None:
        """Weights of the terms from the documents that hold them, and an owner for each."""
        self.documents, self.length = documents, length
        self.weights, self.owners = np.zeros(len(self.terms), np.int64), np.full(len(self.terms), -1)
        for term, count in frequencies.items():
            self.weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * count + 1)))
        additions = {term: count * len(self.members[term]) for term, count in frequencies.items()}
        done, total = 0, sum(additions.values())
        for term in sorted(frequencies, key=lambda term: (frequencies[term], term)):
            done += additions[term]
            self.owners[term] = next(i for i, share in enumerate(OWNERS) if done <= share * total)

    def still_to_come(self, owner: int) -> np.ndarray:
        """What the terms of later owners add to a document of each item at most."""
        most = np.zeros(len(self.ids), np.int64)
        for term in np.flatnonzero(self.owners > owner):
            most[self.members[term]] += self.weights[term] * 10**6
        return most


def _postings(docs: DataFrame, terms: dict[bytes, int], doc_id: str, text_col: str) -> DataFrame:
    """Each document's length, and how often it holds each of ``terms``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, numbers, counts = [], [], []
            for text in batch.column(2).cast(pa.binary()).to_pylist():
                found = terms_of(text)
                own = [(terms[t], n) for t, n in Counter(found).items() if t in terms]
                lengths.append(len(found))
                numbers.append([t for t, _ in own])
                counts.append([n for _, n in own])
            arrays = [pa.array(lengths, pa.int64()), pa.array(numbers, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))]
            yield pa.record_batch([batch.column(0), batch.column(1), *arrays], names=["doc", "id", "length", "terms", "counts"])

    rows = docs.select(
        F.monotonically_increasing_id().alias("doc"), F.col(doc_id).cast("long").alias("id"), text_or_empty(text_col)
    )
    return map_texts(rows, count, "doc bigint, id bigint, length bigint, terms array<int>, counts array<bigint>")


def _owned(postings: DataFrame, bundle: Bundle, owner: int) -> DataFrame:
    """What each of the owner's terms adds to each document: (shard, doc, id, terms, parts)."""

    def parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(4)
            per_row = lists.value_lengths().to_numpy()
            terms, counts = lists.flatten().to_numpy(), batch.column(5).flatten().to_numpy()
            own = bundle.owners[terms] == owner
            size = 10 + 90 * batch.column(3).to_numpy() * bundle.documents // bundle.length
            size = np.repeat(size, per_row)[own]
            terms, counts = terms[own], counts[own]
            added = bundle.weights[terms] * (10**9 * counts // (1000 * counts + 8 * size))
            ends = np.concatenate([[0], np.cumsum(own)])[np.concatenate([[0], np.cumsum(per_row)])]
            offsets = pa.array(ends, pa.int32())
            arrays = [pa.ListArray.from_arrays(offsets, pa.array(a)) for a in (terms, added)]
            yield pa.record_batch([*batch.columns[:3], *arrays], names=["shard", "doc", "id", "terms", "parts"])

    columns = postings.select("shard", "doc", "id", "length", "terms", "counts")
    return columns.mapInArrow(parts, "shard int, doc bigint, id bigint, terms array<int>, parts array<bigint>")


def _visit(bundle: Bundle, owner: int, least: np.ndarray, k: int):
    """Adds the owner's parts to the scores of one shard; marks each item's ``k`` best documents."""
    to_come = bundle.still_to_come(owner)

    def visit(scores: pa.Table, postings: pa.Table) -> pa.Table:
        postings = postings.combine_chunks().sort_by([("id", "ascending"), ("doc", "ascending")])
        docs, order = postings["doc"].to_numpy(), np.argsort(postings["doc"].to_numpy())
        totals = np.zeros((len(docs), len(bundle.ids)), np.int64)
        if scores.num_rows:
            rows = order[np.searchsorted(docs, scores["doc"].to_numpy(), sorter=order)]
            totals[rows, scores["item"].to_numpy()] = scores["score"].to_numpy()
        lists = postings["terms"].combine_chunks()
        rows = np.repeat(np.arange(len(docs)), lists.value_lengths().to_numpy())
        terms, parts = lists.flatten().to_numpy(), postings["parts"].combine_chunks().flatten().to_numpy()
        by_term = np.argsort(terms, kind="stable")
        for own in np.split(by_term, np.flatnonzero(np.diff(terms[by_term])) + 1):
            if len(own):  # a document holds a term once in its list
                totals[rows[own][:, None], bundle.members[terms[own[0]]]] += parts[own][:, None]

        kept = (totals > 0) & (totals + to_come >= least)
        best = np.zeros_like(kept)
        for item in np.flatnonzero(kept.any(axis=0)):
            rows = np.flatnonzero(kept[:, item])
            best[rows[np.argsort(-totals[rows, item], kind="stable")[:k]], item] = True
        if not to_come.any():
            kept = best
        rows, items = np.nonzero(kept)
        is_best = pa.array(best[rows, items])
        ids = postings["id"].combine_chunks().take(pa.array(rows))
        shard = postings["shard"].combine_chunks().take(pa.array(np.zeros(len(rows), np.int64)))
        return pa.table(
            {
                "shard": shard,
                "item": pa.array(items.astype(np.int32)),
                "doc": pa.array(docs[rows]),
                "score": pa.array(totals[rows, items]),
                "best": is_best,
                "id": ids,
            }
        )

    return visit


def _best(scores: DataFrame, k: int) -> DataFrame:
    """Each item's ``k`` best documents over all shards, with their ``rank``."""
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("id"), "doc")
    return scores.where("best").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _search(docs: DataFrame, bundle: Bundle, k: int, doc_id: str, text_col: str) -> DataFrame:
    """(item, rank, id, score) of the best documents for a bundle's items, by their numbers."""
    postings = stored(_postings(docs, bundle.terms, doc_id, text_col), "postings")
    totals = postings.agg(F.count("doc").alias("rows"), F.count_if(F.col("length") > 0).alias("n"), F.sum("length").alias("length")).first()
    frequencies = postings.select(F.explode("terms").alias("term")).groupBy("term").count()
    bundle.weigh(totals["n"], totals["length"] or 1, {row["term"]: row["count"] for row in frequencies.collect()})
    shards = -(-totals["rows"] // SHARD) or 1
    postings = postings.withColumn("shard", F.pmod(F.xxhash64("doc"), F.lit(shards)).cast("int"))

    scores = docs.sparkSession.createDataFrame([], _SCORES)
    least = np.zeros(len(bundle.ids), np.int64)
    for owner in range(len(OWNERS)):
        owned = _owned(postings, bundle, owner).groupBy("shard")
        visited = scores.groupBy("shard").cogroup(owned).applyInArrow(_visit(bundle, owner, least, k), _SCORES)
        scores = stored(visited, f"scores-{owner}")
        for row in _best(scores, k).where(F.col("rank") == k).collect():
            least[row["item"]] = row["score"]
    return _best(scores, k)


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 10,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """Each item's ``k`` best documents with a score above 0: (item, rank, id, score)."""
    terms = items.select(F.col(item_id).alias("item"), F.explode(words_of(text_or_empty(text_col))).alias("term"))
    own = stored(terms.distinct().groupBy("item").agg(F.collect_set("term").alias("terms")), "item-terms")
    bundles = -(-own.count() // ITEMS_AT_ONCE)
    found = []
    for number in range(bundles):
        bundle = Bundle(own.where(F.pmod(F.xxhash64("item"), F.lit(bundles)) == number).collect())
        names = docs.sparkSession.createDataFrame(list(enumerate(bundle.ids)), f"number int, item {own.schema['item'].dataType.simpleString()}")
        best = _search(docs, bundle, k, doc_id, text_col).withColumnRenamed("item", "number")
        found.append(best.join(F.broadcast(names), "number").select("item", "rank", "id", "score"))
    empty = own.select("item", F.lit(0).alias("rank"), F.lit(0).cast("long").alias("id"), F.lit(0).cast("long").alias("score")).limit(0)
    return reduce(DataFrame.unionByName, found) if found else empty

"""Benchmark passages in documents, by a prefix-filtered join of word shingles.

An item's windows are its runs of so many words; an item of fewer words is one window. A
document holds a window if the same words follow each other there. Each window is a set of
shingles, ordered by how rare they are in the documents. As the whole set must be there, the
rarest one, its prefix, is enough to find every place. A place counts if the window fits
into the document around that shingle, and if its words are the window's, compared exactly.

Windows go to the documents in blocks of a fixed size, so that what each executor gets is
bounded however many items there are; each block reads the documents twice.

Defined cases: null and empty texts have no words; items without words are never found;
items without an id mark words but aren't listed; an id that several items share is listed
once; repeated documents get equal results; an empty table of items finds nothing, one of
documents gives an empty table; other columns of the documents are kept.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.common import row_key, stored, text_or_empty, words_of

#: Words of a window and of the shingles in it.
WINDOW, SHINGLE = 10, 5
#: Windows that executors get at once; they take about 150 bytes each.
WINDOWS_AT_ONCE = 200_000


def _shingles(words: str, sizes: list[int]) -> Column:
    """Hashes of the shingles of each size that begin at ``at``; null where words are missing."""

    def shingle(size: int) -> Column:
        parts = [F.get(words, F.col("at") + i) for i in range(size)]
        return F.when(F.col("at") + size <= F.size(words), F.xxhash64(F.lit(size), *parts))

    return F.explode(F.array(*[shingle(size) for size in sizes]))


def _positions(rows: DataFrame, words: str) -> DataFrame:
    """A row for each word, with its place ``at``."""
    # The outer form, as the other one counts the words first, for which it splits the text twice.
    return rows.select("*", F.posexplode_outer(words).alias("at", "word")).drop("word")


def _windows(items: DataFrame, item_id: str, text_col: str, size: int) -> DataFrame:
    """Each window of each item (item, window), its words joined by spaces."""
    words = items.select(F.col(item_id).alias("item"), words_of(text_or_empty(text_col)).alias("words"))
    last = F.greatest(F.size("words") - size, F.lit(0))
    starts = words.where(F.size("words") > 0).withColumn("start", F.explode(F.sequence(F.lit(0), last)))
    window = F.array_join(F.slice("words", F.col("start") + 1, F.lit(size)), " ")
    return starts.select("item", window.alias("window")).distinct()


def _places(docs: DataFrame, windows: DataFrame, shingle: int, name: str) -> DataFrame:
    """Where documents (key, words) hold one of ``windows``: (key, start, end, window)."""
    parts = windows.select("window", F.split("window", " ").alias("parts"))
    sized = parts.withColumn("size", F.least(F.size("parts"), F.lit(shingle)))
    sizes = sorted(row["size"] for row in sized.select("size").distinct().collect())
    if not sizes:
        return docs.select("key", F.lit(0).alias("start"), F.lit(0).alias("end"), F.lit("").alias("window")).limit(0)
    own = reduce(
        DataFrame.unionByName,
        [
            _positions(sized.where(F.col("size") == size), "parts")
            .select("window", "at", F.size("parts").alias("length"), _shingles("parts", [size]).alias("shingle"))
            .where("shingle is not null")
            for size in sizes
        ],
    )
    own = stored(own, f"{name}-shingles")
    inside = _positions(docs, "words").select("*", _shingles("words", sizes).alias("shingle"))

    wanted = F.broadcast(own.select("shingle").distinct())
    counts = inside.select("shingle").join(wanted, "shingle").groupBy("shingle").count()
    rarest = F.min(F.struct("count", "at", "length", "shingle"))
    prefixes = own.join(counts, "shingle", "left").groupBy("window")
    prefixes = prefixes.agg(rarest.alias("rarest"), F.every(F.col("count").isNotNull()).alias("possible"))
    prefixes = prefixes.where("possible").select(
        "window", "rarest.shingle", F.col("rarest.at").alias("before"), F.col("rarest.length").alias("length")
    )
    prefixes = stored(prefixes, f"{name}-prefixes")

    start = F.col("at") - F.col("before")
    fits = (start >= 0) & (start + F.col("length") <= F.size("words"))
    equal = F.array_join(F.slice("words", start + 1, F.col("length")), " ") == F.col("window")
    found = inside.join(F.broadcast(prefixes), "shingle").where(F.when(fits, equal))
    return found.select("key", start.alias("start"), (start + F.col("length")).alias("end"), "window")


def find_items(
    docs: DataFrame,
    items: DataFrame,
    window: int = WINDOW,
    shingle: int = SHINGLE,
    doc_id: str = "doc_id",
    item_id: str = "item_id",
    text_col: str = "text",
) -> DataFrame:
    """``docs`` with three more columns: ``n_words``, ``places`` and ``items``.

    ``places`` are the (start, end) of all windows found, as numbers of words, in order; they
    may overlap. ``items`` are the ids of the items they come from, in order as strings.
    """
    windows = stored(_windows(items, item_id, text_col, window), "item-windows")
    distinct = windows.select("window").distinct()
    blocks = max(1, -(-distinct.count() // WINDOWS_AT_ONCE))
    texts = docs.select(row_key(doc_id, text_col).alias("key"), words_of(text_or_empty(text_col)).alias("words"))
    found = [
        _places(texts, distinct.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block), shingle, f"block-{block}")
        for block in range(blocks)
    ]
    found = stored(reduce(DataFrame.unionByName, found).distinct(), "item-places")

    places = found.groupBy("key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("places"))
    listed = found.select("key", "window").distinct().join(windows, "window").groupBy("key")
    listed = listed.agg(F.array_sort(F.collect_set(F.col("item").cast("string"))).alias("items"))
    results = places.join(listed, "key").select("key", F.struct("places", "items").alias("found"))

    kept = [name for name in docs.columns if name not in ("n_words", "places", "items")]
    rows = docs.select(
        F.struct(*kept).alias("row"),
        row_key(doc_id, text_col).alias("key"),
        F.size(words_of(text_or_empty(text_col))).alias("n_words"),
    )
    none = F.array().cast(results.schema["found"].dataType["places"].dataType)
    return rows.join(results, "key", "left").select(
        "row.*",
        "n_words",
        F.coalesce("found.places", none).alias("places"),
        F.coalesce("found.items", F.array().cast("array<string>")).alias("items"),
    )


def words_covered(places: Column) -> Column:
    """Words in at least one of ``places``, which are in order."""
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("words"))

    def step(done: Column, place: Column) -> Column:
        more = F.greatest(place["end"] - F.greatest(place["start"], done["end"]), F.lit(0))
        return F.struct(F.greatest(done["end"], place["end"]).alias("end"), (done["words"] + more).alias("words"))

    return F.aggregate(places, start, step, lambda done: done["words"])

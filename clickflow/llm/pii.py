"""Personal data in texts, and terms that give away whom a text is about.

Addresses and numbers are found by pattern. They are the protected entities: words that
stand in several different texts with the same entity, and seldom without it, reveal it
as well as the entity itself does. Such terms are found from co-occurrence counts over the
whole corpus and generalised wherever they occur. Everything runs on built-in functions.

Defined cases: a null text is the empty text; copies of a text count once as evidence;
repeated rows get equal results; an empty table gives an empty table; other columns pass
through.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickflow.llm.common import row_key, stored, text_or_empty
from clickflow.llm.spans import SPAN, matches, no_spans, replaced, spans_of

#: Texts in which a term must stand with an entity, none equal to another.
LEAST_CONTEXTS = 3
#: Least probability of the entity, given the term; and least bits that the term adds.
LEAST_SHARE, LEAST_BITS = 0.5, 3.0

_TERM = r"[\p{L}]++"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Whether the check digit of a card number is right."""
    values = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    doubled = F.transform(
        values, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d)
    )
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + d) % 10 == 0


def _card(match: Column) -> Column:
    digits = _digits(match)
    return F.when(F.char_length(digits).between(14, 19), passes_luhn(digits)).otherwise(F.lit(False))


def _address(match: Column) -> Column:
    parts = F.transform(F.split(match, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
    return F.forall(parts, lambda p: (F.char_length(p) <= 3) & (F.coalesce(p.try_cast("int"), F.lit(999)) <= 255))


# A match can begin only where its run of characters does, or where the last match ended.
# Saying so, and never giving characters back, keeps the search linear in long runs.
KNOWN = {
    "email": (
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
    ),
    "ip": (r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _address),
    "card": (r"[0-9](?:[\x20-]?[0-9])++", _card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda m: F.char_length(_digits(m)).between(10, 15),
    ),
}


def find_entities(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(row, text, entities): every row of ``docs`` and the spans of its addresses and numbers."""
    text = text_or_empty(text_col)
    found = docs.select(
        F.struct("*").alias("row"),
        text.alias("text"),
        *[matches(text, pattern).alias(kind) for kind, (pattern, _) in KNOWN.items()],
    )
    spans = [
        F.when(
            F.size(kind) > 0, spans_of(F.col("text"), F.col(kind), pattern, kind, rank, keep)
        ).otherwise(no_spans())
        for rank, (kind, (pattern, keep)) in enumerate(KNOWN.items())
    ]
    return found.select("row", "text", F.concat(*spans).alias("entities"))


def revealing_terms(found: DataFrame) -> DataFrame:
    """The terms that disclose an entity, as (term), from the result of ``find_entities``."""

    def value(span: Column) -> Column:
        return F.xxhash64(F.lower(F.substring("text", span["start"] + 1, span["end"] - span["start"])))

    def terms_of(text: Column) -> Column:
        return F.array_distinct(matches(text, _TERM))

    text_hash = F.xxhash64("text").alias("text_hash")
    # Words within an address don't count as standing with it.
    outside = replaced(F.col("text"), F.col("entities"), lambda kind: F.lit(" "))
    holding = found.where(F.size("entities") > 0).select(
        text_hash,
        F.array_distinct(F.transform("entities", value)).alias("values"),
        terms_of(outside).alias("terms"),
    )
    holding = stored(holding.dropDuplicates(["text_hash"]), "texts-with-entities")

    # An entity in fewer texts can't have a term that stands with it in enough of them.
    entities = holding.select(F.explode("values").alias("entity")).groupBy("entity")
    entities = entities.agg(F.count("*").alias("texts")).where(F.col("texts") >= LEAST_CONTEXTS)
    entities = stored(entities, "entities")
    together = holding.select("terms", F.explode("values").alias("entity")).join(entities, "entity")
    together = together.select("entity", "texts", F.explode("terms").alias("term"))
    together = together.groupBy("entity", "texts", "term").agg(F.count("*").alias("together"))
    together = together.where(F.col("together") >= LEAST_CONTEXTS)
    among = holding.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("among"))
    # Texts without entities can only lower a term's share.
    together = together.join(among, "term").where(F.col("together") >= LEAST_SHARE * F.col("among"))
    together = stored(together, "entity-terms")

    others = found.where(F.size("entities") == 0).select(text_hash, F.explode(terms_of(F.col("text"))).alias("term"))
    others = others.join(together.select("term").distinct(), "term", "left_semi").distinct()
    others = others.groupBy("term").agg(F.count("*").alias("others"))
    share = F.col("together") / (F.col("among") + F.coalesce("others", F.lit(0)))
    bits = F.log2(share * found.select(text_hash).distinct().count() / F.col("texts"))
    telling = together.join(others, "term", "left").where((share >= LEAST_SHARE) & (bits >= LEAST_BITS))
    return telling.select("term").distinct()


def find_personal_data(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", out: str = "personal"
) -> DataFrame:
    """``docs`` with an array of spans as the last column.

    Kinds are those of ``KNOWN``, then ``term`` for revealing terms outside of them.
    """
    # Stored, so that the patterns run once over each text, however often it is read.
    found = stored(find_entities(docs, text_col).select("row", "entities"), "entity-places")
    found = found.withColumn("text", text_or_empty(f"row.{text_col}"))
    terms = stored(revealing_terms(found), "revealing-terms")
    key = row_key(f"row.{id_col}", "text").alias("doc")
    words = F.explode(F.array_distinct(matches(F.col("text"), _TERM))).alias("term")
    used = found.select(key, words).join(terms, "term").groupBy("doc")
    used = stored(used.agg(F.array_join(F.collect_set("term"), "|").alias("terms")), "used-terms")

    rows = found.select("*", key).join(used, "doc", "left")
    pattern = F.concat(F.lit(r"(?<![\p{L}])(?:"), F.col("terms"), F.lit(r")(?![\p{L}])"))
    rows = rows.withColumn("pattern", pattern)
    rows = rows.withColumn("used", F.regexp_extract_all("text", F.col("pattern"), F.lit(0)))
    spans = spans_of(
        F.col("text"), F.col("used"), F.col("pattern"), "term", len(KNOWN), lambda m: F.lit(True)
    )
    spans = F.when(F.col("terms").isNotNull(), spans).otherwise(no_spans())
    apart = F.filter(
        spans,
        lambda s: ~F.exists("entities", lambda e: (e["start"] < s["end"]) & (s["start"] < e["end"])),
    )
    every = F.array_sort(F.concat("entities", apart)).cast(f"array<{SPAN}>")
    kept = [F.col("row").getField(name).alias(name) for name in docs.columns if name != out]
    return rows.select(*kept, every.alias(out))


def generalise_personal_data(
    docs: DataFrame, text_col: str = "text", id_col: str = "doc_id"
) -> DataFrame:
    """``docs`` with the kind of each piece of personal data in its place, such as ``[email]``."""
    found = find_personal_data(docs, text_col, id_col, out="__personal")
    text = replaced(text_or_empty(text_col), F.col("__personal"), lambda kind: F.concat(F.lit("["), kind, F.lit("]")))
    changed = F.when(F.size("__personal") > 0, text).otherwise(F.col(text_col))
    return found.withColumn(text_col, changed).select(*docs.columns)

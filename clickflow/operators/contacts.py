"""Terms, such as names, that disclose an e-mail address or phone number by standing near it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EMAIL = r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+"
PHONE = r"(?<![0-9A-Za-z+])[+0]([ ()./-]{0,2}[0-9]){8,14}(?![0-9A-Za-z]|:[0-9])"
#: Terms before and after an address that count as near; texts in which both must stand.
NEAR, LEAST_TEXTS = 5, 3
#: Least share of a term's texts that hold the address; an address in more texts than this is public.
LEAST_SHARE, PUBLIC_SHARE = 0.5, 0.1


def _in_order(text):
    """Addresses, between \\x01 and \\x02, and terms of a text, as they follow each other."""
    text = F.translate(text, "\x01\x02", "\n\n")
    mails = F.regexp_extract_all(text, F.lit(f"({EMAIL})"), 1)
    # Numbers are looked for between the mail addresses, which part them like a line break.
    between = F.transform(F.split(text, EMAIL, -1), lambda part: F.regexp_replace(part, PHONE, "\x01$0\x02"))
    marked = F.zip_with(between, mails, lambda part, mail: F.concat(part, F.coalesce(F.concat(F.lit("\x01"), mail, F.lit("\x02")), F.lit(""))))
    return F.regexp_extract_all(F.array_join(marked, ""), F.lit("(\x01[^\x02]*\x02|[\\p{L}\\p{M}]+)"), 1)


def revealing_terms(texts: DataFrame, text_col: str = "text") -> DataFrame:
    """Pairs of a term and an address that it reveals, with the texts that link them and all of the term's.

    A text links an address with the ``NEAR`` terms before and after each place where it
    stands. Copies of a text count once.
    """
    distinct = texts.select(F.col(text_col).alias("text")).where(F.col("text").isNotNull()).distinct()
    parts = distinct.select(F.sha2("text", 256).alias("id"), F.posexplode(_in_order(F.col("text"))).alias("at", "part"))
    is_address = F.col("part").startswith("\x01")
    before = F.count_if(~is_address).over(Window.partitionBy("id").orderBy("at").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.select("id", "part", is_address.alias("is_address"), before.alias("nth"))

    inside = F.regexp_replace("part", "[\x01\x02]", "")
    address = F.when(inside.contains("@"), F.lower(inside)).otherwise(F.regexp_replace(inside, "[^+0-9]", ""))
    addresses = parts.where("is_address").select("id", "nth", address.alias("address"))
    terms = parts.where("not is_address").select("id", "nth", F.lower("part").alias("term"))

    public = PUBLIC_SHARE * distinct.count()
    private = addresses.select("id", "address").distinct().groupBy("address").count().where(F.col("count") <= public)
    near = addresses.join(private, "address").select(
        "id", "address", F.explode(F.sequence(F.col("nth") - NEAR, F.col("nth") + NEAR - 1)).alias("nth")
    )
    shared = near.join(terms, ["id", "nth"]).select("id", "term", "address").distinct().groupBy("term", "address")
    shared = shared.agg(F.count(F.lit(1)).alias("shared_texts")).where(F.col("shared_texts") >= LEAST_TEXTS)
    every = terms.select("id", "term").distinct().groupBy("term").agg(F.count(F.lit(1)).alias("term_texts"))
    found = shared.join(every, "term").where(F.col("shared_texts") >= LEAST_SHARE * F.col("term_texts"))
    return found.select("term", "address", "shared_texts", "term_texts")

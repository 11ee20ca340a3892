"""Data-quality checks on the lookup and on how snapshots match it, and the
keyword re-check of searches against stored descriptions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions import listing_columns as lc
from estatelens.operators.joins import DEFAULT_BROADCAST_BYTES, broadcast_if_small, measured_bytes


def unmatched_postcodes(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per outcode: snapshot rows, and rows whose full postcode is null or
    absent from the lookup (exact match), i.e. the rows staging drops."""
    known = broadcast_if_small(lookup.select(F.col("Postcode").alias("__pc")).distinct())
    rows = raw.select("Outcode", lc.full_postcode().alias("__postcode"))
    flagged = rows.join(known, rows["__postcode"] == known["__pc"], "left")
    return flagged.groupBy("Outcode").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("__pc").isNull(), F.lit(1))).alias("n_unmatched"),
    )


def normal_postcode(col: str = "Postcode"):
    """Postcode with surrounding white space removed and letters upper-cased."""
    return F.upper(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))


def lookup_key_conflicts(lookup: DataFrame) -> DataFrame:
    """Postcodes held by two or more lookup rows once case and surrounding
    spaces are ignored, with how many spellings and boroughs they carry."""
    return (
        lookup.select(normal_postcode().alias("postcode_key"), "Postcode", "Borough")
        .groupBy("postcode_key")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("Postcode").alias("n_spellings"),
            F.countDistinct("Borough").alias("n_boroughs"),
        )
        .where(F.col("n_rows") >= 2)
    )


# Characters of a keyword's first word that are looked up among a text's pieces.
PIECE_CHARS = 3
PIECE = f"[^ ]{{1,{PIECE_CHARS}}}"
# Up to so many keywords are looked for in each text one by one, which is then faster.
FEW_KEYWORDS = 100


def text_pieces(text: Column) -> Column:
    """The distinct pieces of one to ``PIECE_CHARS`` characters that stand
    anywhere in the words of ``text``. Repeated words are read once."""
    words = F.array_join(F.array_distinct(F.split(text, " ")), " ")
    longest = F.array_distinct(F.regexp_extract_all(words, F.lit(f"(?=({PIECE}))"), F.lit(1)))
    return F.array_distinct(F.flatten(F.transform(
        longest, lambda piece: F.array(*[F.left(piece, F.lit(n)) for n in range(1, PIECE_CHARS + 1)])
    )))


def keyword_listing_search(searches: DataFrame, raw: DataFrame, block_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """For each search with a non-blank keyword: how many distinct properties
    have a stored description containing it, ignoring case.

    A keyword can only stand in a text that holds the keyword's first
    characters, so each description's short pieces are joined with the
    keywords' beginnings, and the whole keyword is compared where they meet.
    A few keywords are simply looked for one by one.
    Descriptions stay where they are read; the distinct keywords are broadcast,
    in as many blocks as keep each near ``block_bytes``. Only (keyword, id)
    hits are shuffled, de-duplicated map-side.
    """
    kw = searches.select(
        "search_id", F.regexp_replace(F.col("keywords"), r"^\s+|\s+$", "").alias("keyword")
    ).where(F.col("keyword").isNotNull() & (F.length("keyword") > 0))
    terms = kw.select(F.lower("keyword").alias("__term")).distinct()
    docs = raw.where(F.col("Description").isNotNull()).select("id", F.lower("Description").alias("__text"))
    n_blocks = measured_bytes(terms) // block_bytes + 1
    hits = []
    for block in range(n_blocks):
        part = terms.where(F.pmod(F.xxhash64("__term"), F.lit(n_blocks)) == block)
        few = [r[0] for r in part.limit(FEW_KEYWORDS + 1).collect()]
        if len(few) <= FEW_KEYWORDS:
            found = F.filter(F.array(*map(F.lit, few)).cast("array<string>"), lambda term: F.contains("__text", term))
            hits.append(docs.select(F.explode(found).alias("__term"), "id").distinct())
            continue
        pieces = docs.select("id", "__text", F.explode(text_pieces(F.col("__text"))).alias("__piece"))
        starts = F.broadcast(part.withColumn("__start", F.regexp_extract("__term", f"^{PIECE}", 0)))
        met = (F.col("__piece") == F.col("__start")) & F.contains("__text", "__term")
        hits.append(pieces.join(starts, met).select("__term", "id").distinct())
    counts = reduce(DataFrame.union, hits).groupBy("__term").agg(F.count(F.lit(1)).alias("n_listings"))
    out = kw.join(counts, F.lower(kw["keyword"]) == counts["__term"], "left")
    return out.select("search_id", "keyword", F.coalesce("n_listings", F.lit(0)).cast("bigint").alias("n_listings"))

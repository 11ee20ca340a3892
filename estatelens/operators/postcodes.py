"""Finding the lookup postcode that an unknown listing postcode was probably meant to be."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions import listing_columns as lc
from estatelens.operators.joins import broadcast_if_small
from estatelens.operators.quality import normal_postcode


def with_one_left_out(text: str | Column) -> Column:
    """``text`` and every string that leaves out one of its characters.

    Two strings that are equal, or become equal when one character is inserted,
    deleted or replaced, have at least one of these in common.
    """
    c = F.col(text) if isinstance(text, str) else text
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(c)),
        lambda at: F.concat(F.substring(c, F.lit(1), at - 1), F.substring(c, at + 1, F.length(c))),
    )
    return F.array_distinct(F.when(F.length(c) > 0, F.concat(F.array(c), shorter)).otherwise(F.array(c)))


def near_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pairs of texts at most one edit apart: ``left_text``, ``right_text`` and ``edits``.

    ``left`` and ``right`` have one column of distinct texts each. They meet by
    equality of what ``with_one_left_out`` gives, so no text is compared with all
    others. Only texts that differ in one character share such a string, which
    bounds how many can meet there.
    """
    one = left.toDF("left_text").withColumn("shared", F.explode(with_one_left_out("left_text")))
    other = right.toDF("right_text").withColumn("shared", F.explode(with_one_left_out("right_text")))
    met = one.join(broadcast_if_small(other), "shared").select("left_text", "right_text").distinct()
    return met.withColumn("edits", F.levenshtein("left_text", "right_text")).where(F.col("edits") <= 1)


def match_unknown_postcodes(raw: DataFrame, lookup: DataFrame) -> DataFrame:
    """For each listing postcode that the lookup lacks, the lookup postcodes nearest to it.

    Outer white space and case don't count. A candidate equals the postcode or
    is one edit away; if there are equal ones, only they count. Returns
    ``Postcode``, ``n_rows`` of the snapshots, ``edits`` (null without a candidate),
    ``n_candidates``, ``matched_postcode`` if there is exactly one, and the
    ``Borough`` if all lookup rows of the candidates that state one agree.
    """
    known = broadcast_if_small(lookup.select("Postcode").distinct())
    counts = raw.select(lc.full_postcode().alias("Postcode")).where("Postcode is not null").groupBy("Postcode").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    unknown = counts.join(known, "Postcode", "left_anti").withColumn("left_text", normal_postcode())
    places = lookup.where("Postcode is not null").groupBy(normal_postcode().alias("right_text")).agg(
        F.min("Borough").alias("lowest"), F.max("Borough").alias("highest")
    )
    pairs = near_pairs(unknown.select("left_text").distinct(), places.select("right_text"))
    # Per number of edits, then the row with the fewest: no postcode has more than two.
    best = (
        pairs.join(broadcast_if_small(places), "right_text")
        .groupBy("left_text", "edits")
        .agg(
            F.count(F.lit(1)).alias("n_candidates"),
            F.min("right_text").alias("candidate"),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
        .groupBy("left_text")
        .agg(F.min(F.struct("edits", "n_candidates", "candidate", "lowest", "highest")).alias("b"))
    )
    return unknown.join(best, "left_text", "left").select(
        "Postcode",
        "n_rows",
        F.col("b.edits").cast("int").alias("edits"),
        F.coalesce("b.n_candidates", F.lit(0)).cast("bigint").alias("n_candidates"),
        F.when(F.col("b.n_candidates") == 1, F.col("b.candidate")).alias("matched_postcode"),
        F.when(F.col("b.lowest") == F.col("b.highest"), F.col("b.lowest")).alias("Borough"),
    )

"""Price levels and reductions over time, from how single homes change."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions import listing_columns as lc


def opening_prices(raw: DataFrame) -> DataFrame:
    """Per id, its earliest listing date and the highest price on it: ``id, listed, price``."""
    first = F.min(F.struct(lc.date_listed().alias("listed"), (-F.col("Price")).alias("lowered")))
    rows = raw.where(lc.date_listed().isNotNull() & (F.col("Price") > 0))
    return rows.groupBy("id").agg(first.alias("f")).select("id", "f.listed", (-F.col("f.lowered")).alias("price"))


def repeat_listing_pairs(raw: DataFrame, groups: DataFrame) -> DataFrame:
    """How opening prices moved between listings of one home in different months.

    ``groups`` names the home (``group_id``) of each ``id``. Per pair of months:
    ``earlier``, ``later``, ``n_pairs`` and ``log_change``, the sum of the log ratios.

    Only neighbouring listings of a home in different months form a pair, so
    each month's first and last listing are all that counts. However many
    listings a home has, it comes down to two a month before they are ordered.
    """
    listing = F.struct("listed", "id", "price")
    monthly = (
        opening_prices(raw)
        .join(groups.select("id", "group_id"), "id")
        .groupBy("group_id", F.trunc("listed", "month").alias("month"))
        .agg(F.min(listing).alias("first"), F.max(listing).alias("last"))
    )
    before = Window.partitionBy("group_id").orderBy("month")
    return (
        monthly.select(
            F.lag("month").over(before).alias("earlier"),
            F.col("month").alias("later"),
            F.log(F.col("first.price") / F.lag("last.price").over(before)).alias("change"),
        )
        .where("earlier is not null")
        .groupBy("earlier", "later")
        .agg(F.count(F.lit(1)).alias("n_pairs"), F.sum("change").alias("log_change"))
    )


def fit_index(pairs: list[tuple[dt.date, dt.date, int, float]]) -> list[tuple[dt.date, int, float | None]]:
    """Month, pairs that end in it, and the index: 100 in the first month, null where no chain of pairs leads there.

    Least squares: the log levels of the months whose differences come nearest to the pairs' log ratios.
    """
    months = sorted({m for pair in pairs for m in pair[:2]})
    at = {month: i for i, month in enumerate(months)}
    ties, pull, ending = np.zeros((len(months), len(months))), np.zeros(len(months)), [0] * len(months)
    for earlier, later, count, change in pairs:
        a, b = at[earlier], at[later]
        ties[[a, b], [a, b]] += count
        ties[[a, b], [b, a]] -= count
        pull[b] += change
        pull[a] -= change
        ending[b] += count
    linked, reached = np.zeros(len(months), bool), np.arange(len(months)) == 0
    while (reached & ~linked).any():
        linked = reached
        reached = linked | (ties[linked] != 0).any(axis=0)
    free = np.flatnonzero(linked)[1:]
    level = np.zeros(len(months))
    level[free] = np.linalg.solve(ties[np.ix_(free, free)], pull[free])
    return [(m, ending[i], float(100 * np.exp(level[i])) if linked[i] else None) for m, i in at.items()]


def repeat_listing_price_index(raw: DataFrame, groups: DataFrame) -> DataFrame:
    """Monthly index of opening prices from homes listed more than once: ``month, n_pairs, price_index``.

    The driver solves for one level a month, from at most one row for each pair of months."""
    pairs = [tuple(r) for r in repeat_listing_pairs(raw, groups).collect()]
    return raw.sparkSession.createDataFrame(fit_index(pairs) if pairs else [], "month date, n_pairs bigint, price_index double")


def time_to_first_reduction(raw: DataFrame) -> DataFrame:
    """The share of homes that still ask their first price after each number of days.

    A product-limit estimate: homes not reduced so far count as long as they
    were watched, which is until the newest snapshot. Returns ``days``,
    ``n_at_risk``, ``n_reduced`` and ``share_unreduced`` for each number of days after
    which some home was reduced.
    """
    newest = raw.agg(F.max("ingest_date")).first()[0]
    daily = raw.select("id", lc.date_listed().alias("day"), "Price").where("day is not null").groupBy("id", "day").agg(
        F.max("Price").alias("highest"), F.min("Price").alias("lowest")
    )
    since = Window.partitionBy("id").orderBy("day")
    below = F.col("lowest") < F.first("highest").over(since)
    homes = (
        daily.select("id", "day", F.when(below, F.col("day")).alias("lowered"))
        .groupBy("id")
        .agg(F.min("day").alias("start"), F.min("lowered").alias("reduced"))
        .select(F.datediff(F.coalesce("reduced", F.lit(newest)), "start").alias("days"), F.col("reduced").isNotNull().cast("int").alias("r"))
        .where("days >= 0")
    )
    # One row for each number of days, so at most as many as the calendar has.
    per_day = homes.groupBy("days").agg(F.count(F.lit(1)).alias("n"), F.sum("r").alias("n_reduced"))
    later = Window.orderBy(F.col("days").desc())
    at_risk = per_day.withColumn("n_at_risk", F.sum("n").over(later)).where("n_reduced > 0")
    share = F.product(1 - F.col("n_reduced") / F.col("n_at_risk")).over(Window.orderBy("days"))
    return at_risk.select("days", "n_at_risk", "n_reduced", share.alias("share_unreduced"))

"""Dashboard reports over the two marts and the staged listings.

Every report is one aggregation with partial (map-side) aggregation, so a
borough, agent or station holding a large share of the rows is pre-combined
in each map task before the shuffle. Means are returned unrounded.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.operators.joins import broadcast_if_small

# Features the price-to-features report breaks prices down by.
FEATURE_DIMENSIONS = (
    "Lease_Length_Bands",
    "Size_Sqm_Bands",
    "Service_Charge_Bands",
    "Tenure_Type",
    "Property_Type",
)


def _price_measures() -> list:
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("Price").alias("mean_price"),
        F.avg("Price_per_Bedroom").alias("mean_price_per_bedroom"),
    ]


def filter_report(
    mart: DataFrame,
    start: dt.date | str | None = None,
    end: dt.date | str | None = None,
    boroughs: Sequence[str] | None = None,
) -> DataFrame:
    """The dashboard's shared filters: listing dates in [start, end] (each
    bound optional, inclusive) and a set of boroughs. A null date or borough
    never passes a filter that is given; an absent filter keeps every row.
    On a mart partitioned by ``Date_Listed`` the date bounds prune partitions."""
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col("Date_Listed") >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col("Date_Listed") <= F.lit(end).cast("date"))
    if boroughs is not None:
        cond = cond & F.col("Borough").isin(list(boroughs))
    return mart.where(cond)


def busiest_boroughs(mart: DataFrame, n: int = 3) -> list[str]:
    """The ``n`` boroughs with the most rows, ties by name (code-point order).
    Aggregated on the executors; only ``n`` names reach the driver."""
    top = (
        mart.where(F.col("Borough").isNotNull())
        .groupBy("Borough")
        .count()
        .orderBy(F.col("count").desc(), F.col("Borough").asc())
        .limit(n)
    )
    return [r["Borough"] for r in top.collect()]


def price_by_feature(mart: DataFrame, dimensions: Sequence[str] = FEATURE_DIMENSIONS) -> DataFrame:
    """Mean price and price per bedroom for every value of every feature.

    One scan: each row is fanned out to one (dimension, value) pair per
    feature and all features are aggregated together."""
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value"))
                      for d in dimensions])
    fanned = mart.select("Price", "Price_per_Bedroom", F.inline(pairs))
    return fanned.groupBy("dimension", "value").agg(*_price_measures())


def price_by_station(stations: DataFrame) -> DataFrame:
    return stations.groupBy("Nearest_station").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.avg("Price").alias("mean_price"),
        F.avg("Price_per_Bedroom").alias("mean_price_per_bedroom"),
        F.avg("Distance_From_Nearest_Station").alias("mean_distance"),
        F.avg("Total_Distance_From_Three_Nearest_Stations").alias("mean_total_distance"),
    )


def market_summary(mart: DataFrame) -> DataFrame:
    """Exactly one row, also over an empty mart (counts 0, the rest null)."""
    return mart.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id").alias("n_listings"),
        F.avg("Price").alias("mean_price"),
        F.min("Price").alias("min_price"),
        F.max("Price").alias("max_price"),
        F.avg("Price_per_Bedroom").alias("mean_price_per_bedroom"),
    )


def leasehold_report(mart: DataFrame) -> DataFrame:
    return (
        mart.where(F.col("Tenure_Type") == F.lit("Leasehold"))
        .groupBy("Lease_Length_Bands", "Service_Charge_Bands")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg("Price").alias("mean_price"),
            F.avg("Service_Charge").alias("mean_service_charge"),
        )
    )


def price_by_borough(mart: DataFrame) -> DataFrame:
    return mart.groupBy("Borough").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id").alias("n_listings"),
        F.avg("Price").alias("mean_price"),
        F.avg("Price_per_Bedroom").alias("mean_price_per_bedroom"),
    )


def price_by_zone(staged_with_zone: DataFrame) -> DataFrame:
    """Over staged listings carrying the ``Zone`` of their matched postcode."""
    return staged_with_zone.groupBy("Zone").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("id").alias("n_listings"),
        F.avg("Price").alias("mean_price"),
        F.avg("Price_per_Bedroom").alias("mean_price_per_bedroom"),
    )


def price_by_borough_and_type(mart: DataFrame) -> DataFrame:
    return mart.groupBy("Borough", "Property_Type").agg(*_price_measures())


def daily_listing_trend(mart: DataFrame) -> DataFrame:
    return (
        mart.where(F.col("Date_Listed").isNotNull())
        .groupBy("Date_Listed")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.countDistinct("id").alias("n_listings"),
            F.avg("Price").alias("mean_price"),
        )
    )


def listings_by_day_and_borough(mart: DataFrame) -> DataFrame:
    return (
        mart.where(F.col("Date_Listed").isNotNull() & F.col("Borough").isNotNull())
        .groupBy("Date_Listed", "Borough")
        .agg(F.countDistinct("id").alias("n_listings"), F.avg("Price").alias("mean_price"))
    )


def price_per_sqm_by_borough(mart: DataFrame) -> DataFrame:
    return (
        mart.where(F.col("Size_Sqm") > 0)
        .groupBy("Borough")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.avg(F.col("Price") / F.col("Size_Sqm")).alias("mean_price_per_sqm"),
        )
    )


def price_by_distance_band(stations: DataFrame, band_miles: float = 0.25) -> DataFrame:
    band = (F.floor(F.col("Distance_From_Nearest_Station") / F.lit(band_miles)) * F.lit(band_miles))
    return (
        stations.select(band.cast("double").alias("band_start"), "Price", "Price_per_Bedroom")
        .groupBy("band_start")
        .agg(
            F.count(F.lit(1)).alias("n_listings"),
            F.avg("Price").alias("mean_price"),
            F.avg("Price_per_Bedroom").alias("mean_price_per_bedroom"),
        )
    )


def top_agents_by_borough(mart: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` agents with most distinct properties per borough.

    Distinct (borough, agent, id) triples are formed first (partial
    aggregation), then counted; the ranking window only sees one row per
    (borough, agent), so a large borough never puts its listings in one task.
    """
    counts = (
        mart.where(F.col("Borough").isNotNull() & F.col("Estate_Agent").isNotNull())
        .select("Borough", "Estate_Agent", "id")
        .distinct()
        .groupBy("Borough", "Estate_Agent")
        .agg(F.count(F.lit(1)).alias("n_listings"))
    )
    w = Window.partitionBy("Borough").orderBy(F.col("n_listings").desc(), F.col("Estate_Agent").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("Borough", "rank", "Estate_Agent", "n_listings")


def station_distance_price_slope(stations: DataFrame) -> DataFrame:
    """Least-squares price ~ distance per station, for stations with at
    least two distinct distances. ``regr_slope``/``regr_intercept`` are
    streaming (mergeable) aggregates, so they pre-aggregate map-side."""
    x, y = F.col("Distance_From_Nearest_Station"), F.col("Price").cast("double")
    agg = stations.groupBy("Nearest_station").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.countDistinct("Distance_From_Nearest_Station").alias("__nx"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
    )
    return agg.where(F.col("__nx") >= 2).select("Nearest_station", "n_listings", "slope", "intercept")


def lower_median_by_group(df: DataFrame, group: str, value: str) -> DataFrame:
    """Exact lower median (the ceil(n/2)-th smallest value) per group.

    Values are first counted per (group, value), which pre-aggregates on the
    map side; the running count then runs over distinct values only, so a
    group with a large share of the rows costs no more than its number of
    distinct values.
    """
    counts = df.groupBy(group, value).agg(F.count(F.lit(1)).alias("__c"))
    w = Window.partitionBy(group).orderBy(value)
    running = counts.select(
        group, value,
        F.sum("__c").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("__cum"),
        F.sum("__c").over(Window.partitionBy(group)).alias("__n"),
    )
    return (
        running.where(F.col("__cum") >= F.ceil(F.col("__n") / 2))
        .groupBy(group)
        .agg(F.min(value).alias("median"))
    )


def price_outliers(latest: DataFrame, factor: int = 10) -> DataFrame:
    """Latest listings priced more than ``factor`` times below or above their
    borough's lower median price."""
    priced = latest.where(F.col("Borough").isNotNull()).select("id", "Borough", "Price")
    med = lower_median_by_group(priced, "Borough", "Price").withColumnRenamed("median", "median_price")
    joined = priced.join(broadcast_if_small(med), "Borough")
    direction = (
        F.when(F.col("Price") < F.col("median_price") / factor, F.lit("low"))
        .when(F.col("Price") > F.col("median_price") * factor, F.lit("high"))
    )
    return (
        joined.select("id", "Borough", "Price", "median_price", direction.alias("direction"))
        .where(F.col("direction").isNotNull())
    )


def approx_distinct_listings_by_borough(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct ids per borough (relative standard
    deviation ``rsd``); sketches merge map-side, so the cost does not grow
    with repeats or with a borough's share of rows."""
    return staged.groupBy("Borough").agg(F.approx_count_distinct("id", rsd).alias("n_listings_approx"))


def approx_price_quantiles_by_borough(latest: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """10th, 50th and 90th percentile of latest prices per borough from a
    mergeable quantile sketch (relative rank error about 1/accuracy)."""
    q = F.percentile_approx("Price", [0.1, 0.5, 0.9], accuracy)
    return (
        latest.where(F.col("Borough").isNotNull())
        .groupBy("Borough")
        .agg(q.alias("__q"))
        .select("Borough", F.col("__q")[0].alias("p10"), F.col("__q")[1].alias("p50"),
                F.col("__q")[2].alias("p90"))
    )


def reductions_by_borough(history: DataFrame, latest: DataFrame) -> DataFrame:
    """Re-listed properties per borough (borough of the latest listing), how
    many ended lower, and the mean change from first to latest price."""
    joined = history.select("id", "change_pct").join(latest.select("id", "Borough"), "id")
    return joined.groupBy("Borough").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count(F.when(F.col("change_pct") < 0, F.lit(1))).alias("n_reduced"),
        F.avg("change_pct").alias("mean_change_pct"),
    )


def reductions_by_agent(history: DataFrame, latest_with_agent: DataFrame) -> DataFrame:
    """Re-listed properties per estate agent (agent of the latest listing),
    how many ended lower, and the mean change from first to latest price."""
    joined = history.select("id", "change_pct").join(
        latest_with_agent.select("id", "Estate_Agent").where(F.col("Estate_Agent").isNotNull()), "id"
    )
    return joined.groupBy("Estate_Agent").agg(
        F.count(F.lit(1)).alias("n_listings"),
        F.count(F.when(F.col("change_pct") < 0, F.lit(1))).alias("n_reduced"),
        F.avg("change_pct").alias("mean_change_pct"),
    )


def price_per_sqm_trend(mart: DataFrame) -> DataFrame:
    """Mean price per square metre (the mean of the homes' own ratios) for each
    listing month and borough, over rows with a date and a floor area."""
    size = F.col("Size_Sqm")
    sized = mart.where(F.col("Date_Listed").isNotNull() & (size > 0) & (size < float("inf")))
    return sized.groupBy(F.trunc("Date_Listed", "month").alias("Listing_Month"), "Borough").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.col("Price") / size).alias("mean_price_per_sqm")
    )


def dashboard_pages(features: DataFrame, stations: DataFrame) -> DataFrame:
    """The dashboard's three pages over filtered mart rows: one ``summary``
    row; a row per nearest station; and, for leaseholds, a row per lease-length
    band and per service-charge band."""
    nothing = F.lit(None).cast("string")
    summary = features.agg(*_price_measures()).select(nothing.alias("dimension"), nothing.alias("value"), "*")
    leaseholds = features.where(F.col("Tenure_Type") == "Leasehold")
    pages = {
        "summary": summary,
        "stations": price_by_feature(stations, ("Nearest_station",)),
        "leaseholds": price_by_feature(leaseholds, ("Lease_Length_Bands", "Service_Charge_Bands")),
    }
    named = [rows.select(F.lit(page).alias("page"), "*") for page, rows in pages.items()]
    return reduce(DataFrame.unionByName, named)

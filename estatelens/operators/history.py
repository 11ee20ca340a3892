"""Reports over the accumulated snapshot history (raw listings): versions
of a property, time on market, late data, stored copies and day sizes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens import schemas


def price_reduction_history(raw: DataFrame) -> DataFrame:
    """Properties listed in at least two versions, a version being a distinct
    (Date, Price) pair: first date with its highest price, latest date with
    its lowest price, and the percentage change between them.

    Versions are de-duplicated first (map-side), then one aggregate per id
    picks both ends with ``min``/``max`` over (date, -price) structs, so no
    window or sort of an id's history is needed.
    """
    versions = (
        raw.where(F.col("Date").isNotNull())
        .select("id", F.col("Date").try_cast("date").alias("d"), "Price")
        .where(F.col("d").isNotNull())
        .distinct()
    )
    ends = versions.groupBy("id").agg(
        F.count(F.lit(1)).cast("int").alias("n_versions"),
        F.min(F.struct("d", (-F.col("Price")).alias("np"))).alias("first"),
        F.max(F.struct("d", (-F.col("Price")).alias("np"))).alias("latest"),
    )
    first_price = -F.col("first.np")
    latest_price = -F.col("latest.np")
    return ends.where(F.col("n_versions") >= 2).select(
        "id",
        "n_versions",
        F.col("first.d").alias("first_date"),
        first_price.alias("first_price"),
        F.col("latest.d").alias("latest_date"),
        latest_price.alias("latest_price"),
        F.try_divide((latest_price - first_price) * F.lit(100.0), first_price).alias("change_pct"),
    )


def days_on_market(raw: DataFrame) -> DataFrame:
    """Per property: earliest listing date, last snapshot day, the days
    between (may be negative) and the number of days it was seen."""
    agg = raw.groupBy("id").agg(
        F.min(F.col("Date").try_cast("date")).alias("first_listed"),
        F.max("ingest_date").alias("last_seen"),
        F.countDistinct("ingest_date").cast("int").alias("n_days_seen"),
    )
    return agg.select(
        "id",
        "first_listed",
        "last_seen",
        F.datediff("last_seen", "first_listed").alias("days_listed"),
        "n_days_seen",
    )


def late_observations(raw: DataFrame, lag_days: int = 14) -> DataFrame:
    """Per ingest day: rows, undated rows, rows whose listing date lies more
    than ``lag_days`` before the day, and the largest such lag."""
    lag = F.datediff("ingest_date", F.col("Date").try_cast("date"))
    return raw.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(F.col("Date").isNull(), F.lit(1))).alias("n_undated"),
        F.count(F.when(lag > lag_days, F.lit(1))).alias("n_late"),
        F.max(lag).alias("max_lag_days"),
    )


def distinct_snapshot_rows(raw: DataFrame) -> DataFrame:
    """One row per distinct stored row (all 25 columns, null equal to null)
    with the number of copies. A hash aggregate over all columns: repeated
    rows are combined map-side, and no key needs to fit in one task."""
    cols = schemas.RAW_SNAPSHOT_SCHEMA.fieldNames()
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).select(*cols, "copies")


def snapshot_row_counts(raw: DataFrame) -> DataFrame:
    """Rows and distinct listings of each stored daily snapshot."""
    return raw.groupBy("ingest_date").agg(
        F.count(F.lit(1)).alias("n_rows"), F.countDistinct("id").alias("n_listings")
    )


def listing_versions(raw: DataFrame) -> DataFrame:
    """Every version of a property, a version being a distinct (listing
    date, price) pair: the first and last ingest day it was seen and in how
    many snapshot rows. The change log behind price reductions."""
    return (
        raw.select("id", F.col("Date").try_cast("date").alias("Date_Listed"), "Price", "ingest_date")
        .groupBy("id", "Date_Listed", "Price")
        .agg(
            F.min("ingest_date").alias("first_seen"),
            F.max("ingest_date").alias("last_seen"),
            F.count(F.lit(1)).alias("n_snapshots"),
        )
    )


def stale_listings(raw: DataFrame, newest_day, min_days_unseen: int = 14) -> DataFrame:
    """Properties whose last snapshot lies more than ``min_days_unseen`` days
    before ``newest_day`` (likely sold or withdrawn): the last day seen, the
    days since, and the lowest price stored on that last day."""
    last = raw.groupBy("id").agg(F.max(F.struct("ingest_date", (-F.col("Price")).alias("np"))).alias("__l"))
    unseen = F.datediff(F.lit(newest_day), F.col("__l.ingest_date"))
    return last.select(
        "id",
        F.col("__l.ingest_date").alias("last_seen"),
        unseen.alias("days_unseen"),
        (-F.col("__l.np")).alias("last_price"),
    ).where(F.col("days_unseen") > min_days_unseen)


def reached_stages(stages: dict[str, DataFrame]) -> DataFrame:
    """One row per ``id`` in any of the tables, with a boolean column per stage:
    whether its table holds the id. Each table is reduced to its ids before
    the one shuffle they share."""
    marked = [rows.select("id", F.lit(name).alias("stage")) for name, rows in stages.items()]
    return (
        reduce(DataFrame.union, marked)
        .where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(*(F.max(F.col("stage") == name).alias(name) for name in stages))
    )

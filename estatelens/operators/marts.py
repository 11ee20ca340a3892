"""The two marts: price against banded features, and price against the
nearest station of each property's latest listing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.functions import listing_columns as lc
from estatelens.operators.joins import broadcast_if_small
from estatelens.sources.workspace import cut_lineage

# Properties a station needs among latest listings to appear in the station mart.
MIN_STATION_SUPPORT = 5
# Bedroom count from which a row is taken to be a whole building, not a home.
MAX_BEDROOMS_EXCLUSIVE = 12


def filter_single_dwellings(stg: DataFrame) -> DataFrame:
    """Keep homes: fewer than 12 bedrooms and a type other than
    ``Block of Apartments``. A null in either drops the row; ``N/A`` stays."""
    return stg.where(
        (F.col("Bedrooms") < MAX_BEDROOMS_EXCLUSIVE)
        & (F.col("Property_Type") != F.lit("Block of Apartments"))
    )


def add_feature_bands(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        lc.lease_length_band().alias("Lease_Length_Bands"),
        lc.size_band().alias("Size_Sqm_Bands"),
        lc.service_charge_band().alias("Service_Charge_Bands"),
    )


def price_to_features(stg: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The price-to-features mart: every staged home, every version kept,
    with its lease, size and service-charge bands (16 columns + ``keep``).
    A narrow projection and filter: no shuffle."""
    homes = filter_single_dwellings(stg)
    return add_feature_bands(homes).select(*schemas.PRICE_TO_FEATURES_COLUMNS, *keep)


def with_nearest_station(stg: DataFrame) -> DataFrame:
    """Adds ``Nearest_station`` and ``Distance_From_Nearest_Station`` chosen
    from the three listed stations (see ``listing_columns.nearest_slot``).

    Column names resolve case-insensitively, so the raw ``Nearest_Station``
    (slot 1) is dropped to leave the chosen ``Nearest_station`` unambiguous.
    """
    slot = lc.nearest_slot()
    chosen = stg.select(
        "*",
        lc.nearest_station_name(slot).alias("__nearest_name"),
        lc.nearest_station_distance(slot).alias("__nearest_distance"),
    ).drop(lc.NAME_1, lc.NAME_2, lc.NAME_3)
    return chosen.withColumnsRenamed(
        {"__nearest_name": "Nearest_station", "__nearest_distance": "Distance_From_Nearest_Station"}
    )


def latest_order() -> list[Column]:
    """Newest Date_Listed first, nulls last; ties by Price, Price_per_Bedroom,
    Postcode, Borough and the three distances in slot order, ascending with
    nulls last; then the remaining carried columns so the choice is total."""
    asc = [
        "Price",
        "Price_per_Bedroom",
        "Postcode",
        "Borough",
        lc.DIST_1,
        lc.DIST_2,
        lc.DIST_3,
        lc.NAME_1,
        lc.NAME_2,
        lc.NAME_3,
    ]
    return [F.col("Date_Listed").desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in asc]


LATEST_LISTING_COLUMNS = [
    "id",
    "Date_Listed",
    "Price",
    "Price_per_Bedroom",
    "Postcode",
    "Borough",
    lc.DIST_1,
    lc.DIST_2,
    lc.DIST_3,
    "Nearest_station",
    "Distance_From_Nearest_Station",
]


def latest_listing(stg: DataFrame, keep: tuple[str, ...] = (), tie_break: tuple[str, ...] = ()) -> DataFrame:
    """One row per id: its newest staged listing with the nearest station.

    A rank-1 filter over a window partitioned by id. Spark plans it with a
    partial top-1 (``WindowGroupLimit``) before the shuffle, so an id seen on
    many days sends one row per map task, not all its versions. ``tie_break``
    names kept columns that order rows still tied (ascending, nulls last).
    """
    w = Window.partitionBy("id").orderBy(*latest_order(), *[F.col(c).asc_nulls_last() for c in tie_break])
    ranked = stg.select(
        "id", "Date_Listed", "Price", "Price_per_Bedroom", "Postcode", "Borough",
        lc.DIST_1, lc.DIST_2, lc.DIST_3, lc.NAME_1, lc.NAME_2, lc.NAME_3, *keep,
    ).withColumn("__rank", F.row_number().over(w))
    latest = ranked.where(F.col("__rank") == 1)
    return with_nearest_station(latest).select(*LATEST_LISTING_COLUMNS, *keep)


def station_support(latest: DataFrame, min_count: int = MIN_STATION_SUPPORT) -> DataFrame:
    """Latest listings per chosen nearest station (null is a group of its own),
    keeping stations with at least ``min_count``. A partial/final hash
    aggregate: a station holding a large share of listings is pre-counted in
    every map task, so no task sees its rows."""
    return (
        latest.groupBy("Nearest_station")
        .agg(F.count(F.lit(1)).alias("n_listings"))
        .where(F.col("n_listings") >= min_count)
    )


def keep_supported_stations(latest: DataFrame, support: DataFrame) -> DataFrame:
    """Semi-join on the station name; a null station never matches. The
    support table has one row per station and is broadcast after its size
    is checked."""
    side = broadcast_if_small(support.select("Nearest_station").where(F.col("Nearest_station").isNotNull()))
    return latest.join(side, "Nearest_station", "left_semi")


def filter_complete_distances(df: DataFrame) -> DataFrame:
    return df.where(F.col(lc.DIST_1).isNotNull() & F.col(lc.DIST_2).isNotNull() & F.col(lc.DIST_3).isNotNull())


def stations_from_latest(latest: DataFrame, min_count: int = MIN_STATION_SUPPORT) -> DataFrame:
    """The station mart from latest listings: support is counted over all
    latest rows first; only then are incomplete rows dropped, so an id whose
    latest version lacks a distance is absent even if an older one was
    complete."""
    supported = keep_supported_stations(latest, station_support(latest, min_count))
    return filter_complete_distances(supported).select(
        "id", "Date_Listed", "Price", "Price_per_Bedroom", "Postcode", "Borough",
        "Nearest_station", "Distance_From_Nearest_Station",
        lc.total_station_distance().alias("Total_Distance_From_Three_Nearest_Stations"),
    )


def price_to_stations(stg: DataFrame, min_count: int = MIN_STATION_SUPPORT) -> DataFrame:
    """The price-to-stations mart (9 columns), one row per supported id.
    Latest listings are materialised once, since both the support count and
    the semi-join read them."""
    return stations_from_latest(cut_lineage(latest_listing(stg)), min_count)

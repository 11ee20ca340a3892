"""The daily job over a stored lake, and where each listing got to in it.

A lake folder holds ``snapshots`` (the history, by ``ingest_date``),
``quarantine`` (rejected days) and the two marts ``price_to_features`` and
``price_to_stations`` (by ``Date_Listed``).
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.operators import history, marts, staging
from estatelens.operators import incremental as inc
from estatelens.operators import pages as P
from estatelens.plans import extraction, warehouse
from estatelens.plans.incremental import MartTarget, publish_postcode_lookup
from estatelens.sources import sinks
from estatelens.sources.tables import Tables, read_raw_listings
from estatelens.sources.workspace import cut_lineage


def lake_marts(spark: SparkSession, lake_dir: str) -> tuple[MartTarget, MartTarget]:
    """The features mart and the stations mart of a lake."""
    return (
        MartTarget(spark, f"{lake_dir}/price_to_features", schemas.PRICE_TO_FEATURES_SCHEMA),
        MartTarget(spark, f"{lake_dir}/price_to_stations", schemas.PRICE_TO_STATIONS_SCHEMA),
    )


STAGED_LOOKUP_VIEW = "SELECT Postcode, Borough, Zone, Outcode FROM {database}.postcode_lookup"
STAGED_LISTINGS_VIEW = """
SELECT r.id, r.Property_Link, r.Address, r.Outcode, r.Outcode || ' ' || r.Incode AS Postcode, r.Price,
       try_cast(CASE WHEN r.Bedrooms > 0 THEN round(r.Price / r.Bedrooms, 0) ELSE r.Price END AS BIGINT) AS Price_per_Bedroom,
       r.Listing_Type, try_cast(r.Date AS DATE) AS Date_Listed, r.Property_Type, r.Size_Sqm, r.Bedrooms, r.Bathrooms,
       r.Ground_Rent, r.Service_Charge, r.Tenure_Type, r.Lease_Length_Years, r.Estate_Agent, r.Nearest_Station,
       r.Distance_From_Nearest_Station_Miles, r.Second_Nearest_Station, r.Distance_From_Second_Nearest_Station_Miles,
       r.Third_Nearest_Station, r.Distance_From_Third_Nearest_Station_Miles, r.Description, l.Borough
FROM {database}.raw_listings r JOIN {database}.stg_postcode_lookup l ON l.Postcode = r.Outcode || ' ' || r.Incode
"""


def name_lake_tables(spark: SparkSession, lake_dir: str, database: str) -> None:
    """Make the lake queryable by name in ``database``, next to its ``postcode_lookup``:
    the tables ``raw_listings``, ``price_to_features`` and ``price_to_stations``, and both
    staging results as views. Doing so again only adds days stored since."""
    for name, folder, schema, day in (
        ("raw_listings", "snapshots", schemas.RAW_SNAPSHOT_SCHEMA, "ingest_date"),
        ("price_to_features", "price_to_features", schemas.PRICE_TO_FEATURES_SCHEMA, "Date_Listed"),
        ("price_to_stations", "price_to_stations", schemas.PRICE_TO_STATIONS_SCHEMA, "Date_Listed"),
    ):
        sinks.name_stored_table(spark, f"{database}.{name}", f"{lake_dir}/{folder}", schema, day)
    for name, query in (("stg_postcode_lookup", STAGED_LOOKUP_VIEW), ("stg_listings", STAGED_LISTINGS_VIEW)):
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {query.format(database=database)}")


def named_table_sizes(spark: SparkSession, database: str) -> DataFrame:
    """What each name of the lake stands for and how many rows and listings it gives: ``name, kind, n_rows, n_listings``."""
    counts = []
    for name, kind in (("raw_listings", "table"), ("postcode_lookup", "table"), ("price_to_features", "table"),
                       ("price_to_stations", "table"), ("stg_postcode_lookup", "view"), ("stg_listings", "view")):
        rows = spark.table(f"{database}.{name}")
        listings = F.countDistinct("id") if "id" in rows.columns else F.lit(None).cast("bigint")
        counts.append(rows.agg(F.count(F.lit(1)).alias("n_rows"), listings.alias("n_listings")).select(
            F.lit(name).alias("name"), F.lit(kind).alias("kind"), "n_rows", "n_listings"))
    return reduce(DataFrame.union, counts)


def days_to_load(history: DataFrame, mart: MartTarget) -> list[dt.date]:
    """Days of the history that the mart's log doesn't list."""
    stored = {r[0] for r in history.select("ingest_date").distinct().collect()}
    if mart.last_loaded_day() is None:
        return sorted(stored)
    return sorted(stored - {r[0] for r in mart.loaded_days().select("ingest_date").distinct().collect()})


def run_daily_update(spark: SparkSession, tables_dir: str, lake_dir: str, database: str | None = None) -> DataFrame:
    """Ingest the listing pages in ``tables_dir`` into the lake, publish the
    postcode lookup and bring both marts up to date; returns the features mart.
    With a ``database``, all of these are then queryable by name there.

    Accepted days replace their own days of the history, rejected ones go to
    quarantine. Each mart then takes the rows of the history whose id and
    listing date it doesn't hold yet, and never changes those it has. For the
    features mart only days accepted now or not yet logged there can hold such
    rows, so only those are read; the stations mart depends on all history. Days
    are logged after their rows are stored, so a stopped run simply starts
    again, and a repeated one adds nothing.
    """
    ingested = extraction.ingest_listing_pages(spark, tables_dir, lake_dir)
    days = [r[0] for r in ingested.where("batch_accepted").select("ingest_date").distinct().collect()]
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        publish_postcode_lookup(spark, tables_dir, f"{database}.postcode_lookup")
    else:
        publish_postcode_lookup(spark, tables_dir)
    lookup = Tables(spark, tables_dir).postcode_lookup()
    history = read_raw_listings(spark, f"{lake_dir}/snapshots")
    features, stations = lake_marts(spark, lake_dir)
    new = sorted({*days, *days_to_load(history, features)})
    fresh = staging.stage_listings(history.where(F.col("ingest_date").isin(new)), lookup)
    staged = staging.stage_listings(history, lookup)
    for mart, rows, read in ((features, marts.price_to_features(fresh), new), (stations, marts.price_to_stations(staged), days)):
        mart.append(inc.exclude_loaded_rows(rows, mart.keys() if mart.exists() else None), read)
    if database:
        name_lake_tables(spark, lake_dir, database)
    return features.rows()


def trace_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every listing id, which stages it reached from search result to
    marts, so that silently lost listings can be found. Pages are parsed once."""
    t = Tables(spark, tables_dir)
    rows = P.validation_errors(P.listing_rows(P.parse_listing_pages(t.listing_pages())))
    pages = cut_lineage(rows.select("id", "fetch_date", "not_found", "errors"), "traced-pages")
    found = P.with_batch_acceptance(pages.where(~F.col("not_found")))
    staged = warehouse.staged(spark, tables_dir)
    return history.reached_stages({
        "discovered": extraction.discover_listing_links(spark, tables_dir).select(F.col("listing_id").alias("id")),
        "fetched": pages,
        "valid": found.where(F.size("errors") == 0),
        "accepted": found.where("batch_accepted"),
        "stored": t.raw_listings(),
        "staged": staged,
        "in_features": marts.price_to_features(staged),
        "in_stations": marts.price_to_stations(staged),
    })

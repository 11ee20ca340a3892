"""Extraction jobs over a tables folder: listing pages to typed fields,
validation and daily ingestion; search-result pages to page plans, links,
coverage and the next fetch's work list.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.functions import page_fields as PF
from estatelens.functions.json_paths import json_fields
from estatelens.operators import pages as P
from estatelens.operators.joins import broadcast_if_small
from estatelens.sources import sinks
from estatelens.sources.tables import Tables
from estatelens.sources.workspace import cut_lineage, new_work_dir

log = logging.getLogger(__name__)

STATION_COLUMNS = [
    "Nearest_Station",
    "Distance_From_Nearest_Station_Miles",
    "Second_Nearest_Station",
    "Distance_From_Second_Nearest_Station_Miles",
    "Third_Nearest_Station",
    "Distance_From_Third_Nearest_Station_Miles",
]


def found_listing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of every distinct found listing page (not-found pages left out)."""
    pages = P.drop_not_found_pages(Tables(spark, tables_dir).listing_pages())
    return P.listing_rows(P.parse_listing_pages(pages))


def listing_identity_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Id, link, address parts, agent and tenure of each found listing page."""
    return found_listing_rows(spark, tables_dir).select(
        "fetch_id", "id", "Property_Link", "Address", "Outcode", "Incode", "Estate_Agent", "Tenure_Type"
    )


def listing_price_and_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Asking price, listing type and listing date (relative dates resolved
    against the fetch date) of each found listing page."""
    return found_listing_rows(spark, tables_dir).select("fetch_id", "fetch_date", "Price", "Listing_Type", "Date")


def listing_station_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three nearest stations of each found listing page, in page order."""
    return found_listing_rows(spark, tables_dir).select("fetch_id", *STATION_COLUMNS)


def listing_rooms_and_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bedrooms, bathrooms, floor area in square metres and property type of
    each found listing page."""
    return found_listing_rows(spark, tables_dir).select(
        "fetch_id", "Bedrooms", "Bathrooms", "Size_Sqm", "Property_Type"
    )


def listing_costs_and_lease(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annual ground rent, annual service charge and remaining lease years of
    each found listing page."""
    return found_listing_rows(spark, tables_dir).select(
        "fetch_id", "Ground_Rent", "Service_Charge", "Lease_Length_Years"
    )


def listing_description(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The description text of each found listing page, markup removed and
    entities decoded."""
    return found_listing_rows(spark, tables_dir).select("fetch_id", "Description")


def extract_page_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The embedded ``propertyData`` of every stored page (not-found pages
    included) as a VARIANT, for exploring keys the typed columns drop."""
    parsed = P.parse_listing_pages(Tables(spark, tables_dir).listing_pages())
    return P.one_per_fetch(parsed.select("fetch_id", F.col("v").alias("property_data")))


def page_model_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every field of the pages' embedded JSON with its types, the number of
    pages that have it and the days it was seen, to notice when the site
    changes its pages."""
    parsed = P.parse_listing_pages(Tables(spark, tables_dir).listing_pages()).where(F.col("v").isNotNull())
    fields = P.one_per_fetch(parsed.select("fetch_id", "fetch_date", json_fields("model").alias("fields")))
    return (
        fields.select("fetch_date", F.inline("fields"))
        .groupBy("path", "json_type")
        .agg(
            F.count(F.lit(1)).alias("n_pages"),
            F.min("fetch_date").alias("first_day"),
            F.max("fetch_date").alias("last_day"),
        )
    )


def validated_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.validation_errors(found_listing_rows(spark, tables_dir))


def listing_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which required parts (model, id, price) failed on each found page."""
    return validated_rows(spark, tables_dir).select(
        "fetch_id", "fetch_date", "errors", (F.size("errors") == 0).alias("valid")
    )


INGESTED_COLUMNS = ["fetch_id", *schemas.RAW_LISTING_COLUMNS, "ingest_date", "batch_accepted"]


def ingest_pages(rows_with_errors: DataFrame, snapshot_path: str, quarantine_path: str) -> DataFrame:
    """Validate each day's batch all or nothing and store it.

    Accepted days are written as Parquet snapshots partitioned by
    ``ingest_date`` (replacing only those days); each rejected day's whole
    batch goes to the quarantine area as CSV. Returns every row with its
    ``errors`` and ``batch_accepted``. The typed rows are materialised once,
    so the decisions, both writes and the report share one parse of the pages.
    """
    rows = cut_lineage(rows_with_errors.withColumnRenamed("fetch_date", "ingest_date"))
    return store_batches(rows, snapshot_path, quarantine_path)


def store_batches(rows: DataFrame, snapshot_path: str, quarantine_path: str) -> DataFrame:
    """``ingest_pages`` for rows that are stored already and named by ``ingest_date``."""
    checked = P.with_batch_acceptance(rows, "ingest_date")
    accepted = checked.where(F.col("batch_accepted"))
    sinks.write_daily_snapshot(accepted.select(*schemas.RAW_SNAPSHOT_SCHEMA.fieldNames()), snapshot_path)
    rejected = checked.where(~F.col("batch_accepted")).select(
        "fetch_id", *schemas.RAW_LISTING_COLUMNS, F.array_join("errors", ";").alias("errors"), "ingest_date"
    )
    sinks.quarantine_batch(rejected, quarantine_path)
    written = accepted.groupBy("ingest_date").count().orderBy("ingest_date")
    for r in written.collect():
        log.info("stored %d listing rows for %s", r["count"], r["ingest_date"])
    return checked


def ingest_listing_pages(spark: SparkSession, tables_dir: str, lake_dir: str | None = None) -> DataFrame:
    """Stored listing pages to validated daily snapshots: accepted days are
    stored in ``lake_dir/snapshots``, rejected days in ``lake_dir/quarantine``,
    each replacing only its own day; returns every typed row with its day's
    decision. Without ``lake_dir`` a new folder in the working storage is used."""
    lake = lake_dir or new_work_dir(spark, "ingest")
    rows = ingest_pages(validated_rows(spark, tables_dir), f"{lake}/snapshots", f"{lake}/quarantine")
    return rows.select(*INGESTED_COLUMNS)


def batch_quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fetch day: pages, not-found pages, invalid pages and the decision.
    Runs the ingestion, so rejected days are quarantined as a side effect."""
    parsed = P.parse_listing_pages(Tables(spark, tables_dir).listing_pages())
    rows = cut_lineage(P.validation_errors(P.listing_rows(parsed)).withColumnRenamed("fetch_date", "ingest_date"))
    root = new_work_dir(spark, "ingest")
    store_batches(rows.where(~F.col("not_found")), f"{root}/snapshots", f"{root}/quarantine")
    invalid = ~F.col("not_found") & (F.size("errors") > 0)
    counts = rows.groupBy(F.col("ingest_date").alias("fetch_date")).agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count(F.when(F.col("not_found"), F.lit(1))).alias("n_not_found"),
        F.count(F.when(invalid, F.lit(1))).alias("n_invalid"),
    )
    return counts.withColumn("accepted", F.col("n_invalid") == 0)


def parsed_result_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.parse_result_pages(Tables(spark, tables_dir).result_pages())


def plan_search_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every result page to fetch for each search, from its stored first page."""
    t = Tables(spark, tables_dir)
    searches = t.searches()
    rejected = new_work_dir(spark, "rejected-searches")
    P.invalid_age_searches(searches).write.parquet(rejected)
    log.warning("searches with an invalid age filter are listed in %s", rejected)
    counts = P.first_page_counts(P.parse_result_pages(t.result_pages()))
    return P.plan_result_pages(searches, counts)


def discover_listing_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing links of every stored result page, featured first cards dropped."""
    versions = P.latest_page_versions(parsed_result_pages(spark, tables_dir))
    return P.extract_listing_links(versions)


def search_page_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per search: expected, stored and missing result pages, and links found."""
    t = Tables(spark, tables_dir)
    versions = cut_lineage(P.latest_page_versions(P.parse_result_pages(t.result_pages())))
    counts = versions.where(F.col("page_no") == 0).select("search_id", "result_count")
    s = t.searches().select("search_id", "max_pages").join(counts, "search_id", "left")
    s = s.withColumn("expected_pages", P.expected_pages(F.col("result_count"), F.col("max_pages")))
    stored = versions.groupBy("search_id").agg(F.count(F.lit(1)).alias("stored_pages"))
    expected_stored = (
        versions.join(s.select("search_id", "expected_pages"), "search_id")
        .where(F.col("page_no") < F.col("expected_pages"))
        .groupBy("search_id")
        .agg(F.countDistinct("page_no").alias("__present"))
    )
    links = P.extract_listing_links(versions).groupBy("search_id").agg(F.count(F.lit(1)).alias("n_links"))
    out = s.join(stored, "search_id", "left").join(expected_stored, "search_id", "left").join(links, "search_id", "left")
    return out.select(
        "search_id",
        "result_count",
        "expected_pages",
        F.coalesce("stored_pages", F.lit(0)).cast("int").alias("stored_pages"),
        (F.col("expected_pages") - F.coalesce("__present", F.lit(0))).cast("int").alias("missing_pages"),
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
    )


def links_to_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing ids found by searches that are neither stored as snapshots nor
    among stored listing pages, with their smallest URL and link count.

    The found ids are few next to the history, so they are broadcast (after a
    size check) into semi-joins against the snapshot and page id columns:
    the large tables are scanned by one column and never shuffled."""
    t = Tables(spark, tables_dir)
    links = cut_lineage(discover_listing_links(spark, tables_dir).where(F.col("listing_id").isNotNull()))
    wanted = broadcast_if_small(links.select(F.col("listing_id").alias("id")).distinct())
    in_snapshots = t.raw_listings().select("id").join(wanted, "id", "left_semi")
    in_pages = t.listing_pages().select(PF.listing_id("url").alias("id")).join(wanted, "id", "left_semi")
    known = in_snapshots.union(in_pages).distinct()
    fresh = links.join(known.withColumnRenamed("id", "listing_id"), "listing_id", "left_anti")
    return fresh.groupBy("listing_id").agg(
        F.min("url").alias("url"), F.count(F.lit(1)).alias("n_links")
    )

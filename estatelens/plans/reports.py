"""Report jobs over a tables folder: the dashboard's breakdowns of the two
marts, and reports over the snapshot history and the postcode lookup.

Each job takes ``(spark, tables_dir)``. The ``*_SQL`` constants state the
same results in DuckDB SQL over views named like the tables.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.operators import history, marts, quality, reports
from estatelens.operators import incremental as incremental_ops
from estatelens.plans.warehouse import (
    LATEST_LISTING_SQL,
    STAGED_LISTINGS_SQL,
    PRICE_TO_FEATURES_SQL,
    PRICE_TO_STATIONS_SQL,
    price_to_features_rows,
    price_to_stations_rows,
    staged,
)
from estatelens.sources import sinks
from estatelens.sources.tables import Tables
from estatelens.sources.workspace import cut_lineage

# The dashboard's default date range.
REPORT_START = dt.date(2025, 3, 1)
REPORT_END = dt.date(2025, 5, 31)


def _with(name: str, sql: str) -> str:
    return f"WITH {name} AS ({sql})"


FILTER_REPORT_SQL = f"""
{_with('mart', PRICE_TO_FEATURES_SQL)},
top AS (SELECT Borough FROM mart WHERE Borough IS NOT NULL GROUP BY Borough
        ORDER BY count(*) DESC, Borough ASC LIMIT 3)
SELECT * FROM mart
WHERE Date_Listed BETWEEN DATE '2025-03-01' AND DATE '2025-05-31'
  AND Borough IN (SELECT Borough FROM top)
"""


def filter_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mart rows listed between 1 March and 31 May 2025 in the three
    boroughs with most rows, as the dashboard's shared filters select them."""
    mart = price_to_features_rows(spark, tables_dir)
    boroughs = reports.busiest_boroughs(mart, 3)
    return reports.filter_report(mart, REPORT_START, REPORT_END, boroughs)


# Reports that need nothing but a stored mart, by the mart's schema.
STORED_MART_REPORTS = {
    **dict.fromkeys(
        ("filter_report", "price_by_feature", "market_summary", "leasehold_report", "price_by_borough",
         "daily_listing_trend", "price_per_sqm_by_borough", "top_agents_by_borough",
         "price_by_borough_and_type", "listings_by_day_and_borough"),
        schemas.PRICE_TO_FEATURES_SCHEMA,
    ),
    **dict.fromkeys(
        ("price_by_station", "price_by_distance_band", "station_distance_price_slope"),
        schemas.PRICE_TO_STATIONS_SCHEMA,
    ),
}


def stored_mart_report(
    spark: SparkSession, name: str, mart_dir: str, start: dt.date | str | None = None,
    end: dt.date | str | None = None, boroughs: Sequence[str] | None = None,
) -> DataFrame:
    """Report ``name`` over the date-partitioned mart stored in ``mart_dir``,
    for listing dates in [start, end] and the given boroughs. Only the
    partitions of those dates are read."""
    mart = sinks.read_partitioned_mart(spark, mart_dir, STORED_MART_REPORTS[name])
    chosen = reports.filter_report(mart, start, end, boroughs)
    return chosen if name == "filter_report" else getattr(reports, name)(chosen)


PRICE_BY_FEATURE_SQL = f"""
{_with('mart', PRICE_TO_FEATURES_SQL)}
""" + "\nUNION ALL\n".join(
    f"SELECT '{d}' AS dimension, CAST({d} AS VARCHAR) AS value, count(*) AS n_rows, "
    f"avg(Price) AS mean_price, avg(Price_per_Bedroom) AS mean_price_per_bedroom "
    f"FROM mart GROUP BY {d}"
    for d in reports.FEATURE_DIMENSIONS
)


def price_by_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price and price per bedroom for every value of each banded or
    categorical feature (lease, size and service-charge bands, tenure, type)."""
    return reports.price_by_feature(price_to_features_rows(spark, tables_dir))


PRICE_BY_STATION_SQL = f"""
{_with('m', PRICE_TO_STATIONS_SQL)}
SELECT Nearest_station, count(*) AS n_listings, avg(Price) AS mean_price,
       avg(Price_per_Bedroom) AS mean_price_per_bedroom,
       avg(Distance_From_Nearest_Station) AS mean_distance,
       avg(Total_Distance_From_Three_Nearest_Stations) AS mean_total_distance
FROM m GROUP BY Nearest_station
"""


def price_by_station(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price, price per bedroom and distances for each supported nearest
    station of the price-to-stations mart."""
    return reports.price_by_station(price_to_stations_rows(spark, tables_dir))


MARKET_SUMMARY_SQL = f"""
{_with('mart', PRICE_TO_FEATURES_SQL)}
SELECT count(*) AS n_rows, count(DISTINCT id) AS n_listings, avg(Price) AS mean_price,
       min(Price) AS min_price, max(Price) AS max_price,
       avg(Price_per_Bedroom) AS mean_price_per_bedroom
FROM mart
"""


def market_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row of headline figures for the price-to-features mart: rows,
    properties, mean, lowest and highest price, mean price per bedroom."""
    return reports.market_summary(price_to_features_rows(spark, tables_dir))


LEASEHOLD_REPORT_SQL = f"""
{_with('mart', PRICE_TO_FEATURES_SQL)}
SELECT Lease_Length_Bands, Service_Charge_Bands, count(*) AS n_rows, avg(Price) AS mean_price,
       avg(Service_Charge) AS mean_service_charge
FROM mart WHERE Tenure_Type = 'Leasehold'
GROUP BY Lease_Length_Bands, Service_Charge_Bands
"""


def leasehold_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Leasehold homes: mean price and mean service charge for every pair of
    lease-length band and service-charge band."""
    return reports.leasehold_report(price_to_features_rows(spark, tables_dir))


PRICE_BY_BOROUGH_SQL = f"""
{_with('mart', PRICE_TO_FEATURES_SQL)}
SELECT Borough, count(*) AS n_rows, count(DISTINCT id) AS n_listings, avg(Price) AS mean_price,
       avg(Price_per_Bedroom) AS mean_price_per_bedroom
FROM mart GROUP BY Borough
"""


def price_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, distinct properties, mean price and mean price per bedroom in
    each borough of the price-to-features mart."""
    return reports.price_by_borough(price_to_features_rows(spark, tables_dir))


DAILY_LISTING_TREND_SQL = f"""
{_with('mart', PRICE_TO_FEATURES_SQL)}
SELECT Date_Listed, count(*) AS n_rows, count(DISTINCT id) AS n_listings, avg(Price) AS mean_price
FROM mart WHERE Date_Listed IS NOT NULL GROUP BY Date_Listed
"""


def daily_listing_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings and mean asking price per listing date of the price-to-features
    mart: the time series behind the dashboard's date filter."""
    return reports.daily_listing_trend(price_to_features_rows(spark, tables_dir))


PRICE_PER_SQM_BY_BOROUGH_SQL = f"""
{_with('mart', PRICE_TO_FEATURES_SQL)}
SELECT Borough, count(*) AS n_rows, avg(Price / Size_Sqm) AS mean_price_per_sqm
FROM mart WHERE Size_Sqm > 0 GROUP BY Borough
"""


def price_per_sqm_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean asking price per square metre in each borough, over mart rows
    that state a floor area."""
    return reports.price_per_sqm_by_borough(price_to_features_rows(spark, tables_dir))


PRICE_BY_DISTANCE_BAND_SQL = f"""
{_with('m', PRICE_TO_STATIONS_SQL)}
SELECT floor(Distance_From_Nearest_Station / 0.25) * 0.25 AS band_start, count(*) AS n_listings,
       avg(Price) AS mean_price, avg(Price_per_Bedroom) AS mean_price_per_bedroom
FROM m GROUP BY 1
"""


def price_by_distance_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price and price per bedroom by distance to the nearest station in
    quarter-mile bands, over the price-to-stations mart."""
    return reports.price_by_distance_band(price_to_stations_rows(spark, tables_dir))


TOP_AGENTS_BY_BOROUGH_SQL = f"""
{_with('mart', PRICE_TO_FEATURES_SQL)},
c AS (SELECT Borough, Estate_Agent, count(DISTINCT id) AS n_listings FROM mart
      WHERE Borough IS NOT NULL AND Estate_Agent IS NOT NULL GROUP BY Borough, Estate_Agent),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY Borough ORDER BY n_listings DESC, Estate_Agent ASC)
                     AS INTEGER) AS rank FROM c)
SELECT Borough, rank, Estate_Agent, n_listings FROM r WHERE rank <= 3
"""


def top_agents_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three estate agents with the most distinct properties in each borough."""
    return reports.top_agents_by_borough(price_to_features_rows(spark, tables_dir))


PRICE_BY_ZONE_SQL = f"""
WITH stg AS (
  SELECT r.id, r.Price,
         CASE WHEN r.Bedrooms > 0 THEN CAST(round(r.Price / r.Bedrooms) AS BIGINT) ELSE r.Price END
           AS Price_per_Bedroom,
         l.Zone
  FROM raw_listings r JOIN postcode_lookup l ON l.Postcode = r.Outcode || ' ' || r.Incode)
SELECT Zone, count(*) AS n_rows, count(DISTINCT id) AS n_listings, avg(Price) AS mean_price,
       avg(Price_per_Bedroom) AS mean_price_per_bedroom
FROM stg GROUP BY Zone
"""


def price_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price and price per bedroom by transport zone of the postcode."""
    return reports.price_by_zone(staged(spark, tables_dir, lookup_columns=("Borough", "Zone")))


PRICE_BY_BOROUGH_AND_TYPE_SQL = f"""
{_with('mart', PRICE_TO_FEATURES_SQL)}
SELECT Borough, Property_Type, count(*) AS n_rows, avg(Price) AS mean_price,
       avg(Price_per_Bedroom) AS mean_price_per_bedroom
FROM mart GROUP BY Borough, Property_Type
"""


def price_by_borough_and_type(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean price and price per bedroom for each borough and property type."""
    return reports.price_by_borough_and_type(price_to_features_rows(spark, tables_dir))


LISTINGS_BY_DAY_AND_BOROUGH_SQL = f"""
{_with('mart', PRICE_TO_FEATURES_SQL)}
SELECT Date_Listed, Borough, count(DISTINCT id) AS n_listings, avg(Price) AS mean_price
FROM mart WHERE Date_Listed IS NOT NULL AND Borough IS NOT NULL GROUP BY Date_Listed, Borough
"""


def listings_by_day_and_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct properties and mean price per listing date and borough: the
    supply series behind the dashboard's date and borough filters."""
    return reports.listings_by_day_and_borough(price_to_features_rows(spark, tables_dir))


STATION_DISTANCE_PRICE_SLOPE_SQL = f"""
{_with('m', PRICE_TO_STATIONS_SQL)}
SELECT Nearest_station, count(*) AS n_listings,
       regr_slope(CAST(Price AS DOUBLE), Distance_From_Nearest_Station) AS slope,
       regr_intercept(CAST(Price AS DOUBLE), Distance_From_Nearest_Station) AS intercept
FROM m GROUP BY Nearest_station HAVING count(DISTINCT Distance_From_Nearest_Station) >= 2
"""


def station_distance_price_slope(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-squares line of asking price against distance for each supported
    station with at least two distinct distances."""
    return reports.station_distance_price_slope(price_to_stations_rows(spark, tables_dir))


PRICE_OUTLIERS_SQL = f"""
{_with('latest', LATEST_LISTING_SQL)},
b AS (SELECT id, Borough, Price FROM latest WHERE Borough IS NOT NULL),
r AS (SELECT Borough, Price, row_number() OVER (PARTITION BY Borough ORDER BY Price) AS rn,
             count(*) OVER (PARTITION BY Borough) AS n FROM b),
med AS (SELECT Borough, Price AS median_price FROM r WHERE rn = CAST(ceil(n / 2.0) AS BIGINT))
SELECT b.id, b.Borough, b.Price, med.median_price,
       CASE WHEN b.Price < med.median_price / 10.0 THEN 'low' ELSE 'high' END AS direction
FROM b JOIN med USING (Borough)
WHERE b.Price < med.median_price / 10.0 OR b.Price > med.median_price * 10
"""


def latest_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.latest_listing(staged(spark, tables_dir))


def price_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties whose latest price is over ten times below or above their
    borough's median."""
    return reports.price_outliers(cut_lineage(latest_rows(spark, tables_dir)))


def approx_distinct_listings_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based count of distinct properties per borough."""
    return reports.approx_distinct_listings_by_borough(staged(spark, tables_dir))


def approx_price_quantiles_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sketch-based 10th, 50th and 90th percentile of latest prices per borough."""
    return reports.approx_price_quantiles_by_borough(latest_rows(spark, tables_dir))


PRICE_REDUCTION_HISTORY_SQL = """
WITH v AS (SELECT DISTINCT id, CAST(Date AS DATE) AS d, Price FROM raw_listings WHERE Date IS NOT NULL),
e AS (SELECT id, count(*) AS n, min(d) AS first_date, max(d) AS latest_date FROM v GROUP BY id),
f AS (SELECT v.id, max(v.Price) AS first_price FROM v JOIN e ON v.id = e.id AND v.d = e.first_date GROUP BY v.id),
l AS (SELECT v.id, min(v.Price) AS latest_price FROM v JOIN e ON v.id = e.id AND v.d = e.latest_date GROUP BY v.id)
SELECT e.id, CAST(e.n AS INTEGER) AS n_versions, e.first_date, f.first_price, e.latest_date, l.latest_price,
       100.0 * (l.latest_price - f.first_price) / f.first_price AS change_pct
FROM e JOIN f USING (id) JOIN l USING (id) WHERE e.n >= 2
"""


def price_reduction_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties listed in two or more (date, price) versions: first and
    latest price and date, and the percentage change."""
    return history.price_reduction_history(Tables(spark, tables_dir).raw_listings())


REDUCTIONS_BY_BOROUGH_SQL = f"""
WITH h AS ({PRICE_REDUCTION_HISTORY_SQL}),
latest AS ({LATEST_LISTING_SQL})
SELECT latest.Borough, count(*) AS n_listings, count(*) FILTER (WHERE h.change_pct < 0) AS n_reduced,
       avg(h.change_pct) AS mean_change_pct
FROM h JOIN latest USING (id) GROUP BY latest.Borough
"""


def reductions_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Re-listed properties per borough, how many were reduced, and the mean change."""
    hist = history.price_reduction_history(Tables(spark, tables_dir).raw_listings())
    return reports.reductions_by_borough(hist, latest_rows(spark, tables_dir))


DAYS_ON_MARKET_SQL = """
SELECT id, min(TRY_CAST(Date AS DATE)) AS first_listed, max(ingest_date) AS last_seen,
       CAST(datediff('day', min(TRY_CAST(Date AS DATE)), max(ingest_date)) AS INTEGER) AS days_listed,
       CAST(count(DISTINCT ingest_date) AS INTEGER) AS n_days_seen
FROM raw_listings GROUP BY id
"""


def days_on_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per property: first listing date, last snapshot day, days between them and
    the number of days it was seen."""
    return history.days_on_market(Tables(spark, tables_dir).raw_listings())


LATE_OBSERVATIONS_SQL = """
SELECT ingest_date, count(*) AS n_rows, count(*) FILTER (WHERE Date IS NULL) AS n_undated,
       count(*) FILTER (WHERE datediff('day', TRY_CAST(Date AS DATE), ingest_date) > 14) AS n_late,
       CAST(max(datediff('day', TRY_CAST(Date AS DATE), ingest_date)) AS INTEGER) AS max_lag_days
FROM raw_listings GROUP BY ingest_date
"""


def late_observations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per ingest day: rows, undated rows and rows listed more than 14 days
    before the day they were captured, with the largest lag; watches late data."""
    return history.late_observations(Tables(spark, tables_dir).raw_listings())


DISTINCT_SNAPSHOT_ROWS_SQL = """
SELECT *, count(*) AS copies FROM raw_listings GROUP BY ALL
"""


def distinct_snapshot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshot rows stored more than once collapsed to one, with the number of
    copies (the copies sum to the stored row count)."""
    return history.distinct_snapshot_rows(Tables(spark, tables_dir).raw_listings())


SNAPSHOT_ROW_COUNTS_SQL = """
SELECT ingest_date, count(*) AS n_rows, count(DISTINCT id) AS n_listings
FROM raw_listings GROUP BY ingest_date
"""


def snapshot_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows written and distinct properties of each stored daily snapshot."""
    return history.snapshot_row_counts(Tables(spark, tables_dir).raw_listings())


UNMATCHED_POSTCODES_SQL = """
SELECT Outcode, count(*) AS n_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM postcode_lookup l
                                          WHERE l.Postcode = r.Outcode || ' ' || r.Incode)) AS n_unmatched
FROM raw_listings r GROUP BY Outcode
"""


def unmatched_postcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outcode: snapshot rows, and rows whose postcode is missing from the
    lookup and so drop out of staging."""
    t = Tables(spark, tables_dir)
    return quality.unmatched_postcodes(t.raw_listings(), t.postcode_lookup())


LOOKUP_KEY_CONFLICTS_SQL = r"""
SELECT upper(regexp_replace(Postcode, '^\s+|\s+$', '', 'g')) AS postcode_key, count(*) AS n_rows,
       count(DISTINCT Postcode) AS n_spellings, count(DISTINCT Borough) AS n_boroughs
FROM postcode_lookup GROUP BY 1 HAVING count(*) >= 2
"""


def lookup_key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Postcodes held by several lookup rows once case and surrounding spaces
    are ignored, with their spellings and disagreeing boroughs."""
    return quality.lookup_key_conflicts(Tables(spark, tables_dir).postcode_lookup())


KEYWORD_LISTING_SEARCH_SQL = r"""
WITH s AS (SELECT search_id, regexp_replace(keywords, '^\s+|\s+$', '', 'g') AS keyword FROM searches),
k AS (SELECT * FROM s WHERE keyword IS NOT NULL AND length(keyword) > 0)
SELECT k.search_id, k.keyword,
       (SELECT count(DISTINCT r.id) FROM raw_listings r
        WHERE contains(lower(r.Description), lower(k.keyword))) AS n_listings
FROM k
"""


def keyword_listing_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many stored properties mention each search's keyword."""
    t = Tables(spark, tables_dir)
    return quality.keyword_listing_search(t.searches(), t.raw_listings())



LISTING_VERSIONS_SQL = """
SELECT id, TRY_CAST(Date AS DATE) AS Date_Listed, Price, min(ingest_date) AS first_seen,
       max(ingest_date) AS last_seen, count(*) AS n_snapshots
FROM raw_listings GROUP BY 1, 2, 3
"""


def listing_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (listing date, price) version of each property with the first
    and last snapshot day it appeared on."""
    return history.listing_versions(Tables(spark, tables_dir).raw_listings())


def station_support_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many latest listings choose each station, as a step series over
    ingest days: ``n_listings`` holds from ``from_day`` until ``to_day``
    (exclusive; null while current). Shows when stations cross the
    five-listing threshold of the station mart."""
    latest = incremental_ops.latest_by_day(staged(spark, tables_dir, keep=("ingest_date",)))
    steps = incremental_ops.support_steps(latest)
    return steps.select(
        F.col("station").alias("Nearest_station"), "from_day", "to_day",
        F.col("support").cast("bigint").alias("n_listings"),
    )


# Days without a snapshot after which a property counts as stale.
STALE_AFTER_DAYS = 14

STALE_LISTINGS_SQL = """
WITH newest AS (SELECT max(ingest_date) AS d FROM raw_listings),
last AS (SELECT id, max(ingest_date) AS last_seen FROM raw_listings GROUP BY id)
SELECT l.id, l.last_seen, CAST(datediff('day', l.last_seen, n.d) AS INTEGER) AS days_unseen,
       (SELECT min(r.Price) FROM raw_listings r WHERE r.id = l.id AND r.ingest_date = l.last_seen) AS last_price
FROM last l, newest n
WHERE datediff('day', l.last_seen, n.d) > 14
"""


def stale_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties not seen in any snapshot for more than 14 days before the
    newest snapshot day (likely sold or withdrawn), with the last day seen
    and the price stored then. Only the newest day reaches the driver."""
    raw = Tables(spark, tables_dir).raw_listings()
    newest = raw.agg(F.max("ingest_date")).first()[0]
    return history.stale_listings(raw, newest, STALE_AFTER_DAYS)


AGENT_REDUCTION_RATES_SQL = f"""
WITH h AS ({PRICE_REDUCTION_HISTORY_SQL}),
stg AS ({STAGED_LISTINGS_SQL}),
ranked AS (
  SELECT id, Estate_Agent, row_number() OVER (
    PARTITION BY id
    ORDER BY Date_Listed DESC NULLS LAST, Price ASC NULLS LAST, Price_per_Bedroom ASC NULLS LAST,
             Postcode ASC NULLS LAST, Borough ASC NULLS LAST,
             Distance_From_Nearest_Station_Miles ASC NULLS LAST,
             Distance_From_Second_Nearest_Station_Miles ASC NULLS LAST,
             Distance_From_Third_Nearest_Station_Miles ASC NULLS LAST,
             Nearest_Station ASC NULLS LAST, Second_Nearest_Station ASC NULLS LAST,
             Third_Nearest_Station ASC NULLS LAST, Estate_Agent ASC NULLS LAST) AS rn
  FROM stg
)
SELECT a.Estate_Agent, count(*) AS n_listings, count(*) FILTER (WHERE h.change_pct < 0) AS n_reduced,
       avg(h.change_pct) AS mean_change_pct
FROM h JOIN ranked a ON a.id = h.id AND a.rn = 1
WHERE a.Estate_Agent IS NOT NULL
GROUP BY a.Estate_Agent
"""


def agent_reduction_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per estate agent of each property's latest listing (rows tied as
    latest are ordered by agent name): re-listed properties, how many were
    reduced, and the mean change from first to latest price; compares
    agents' pricing."""
    hist = history.price_reduction_history(Tables(spark, tables_dir).raw_listings())
    latest = marts.latest_listing(staged(spark, tables_dir), keep=("Estate_Agent",), tie_break=("Estate_Agent",))
    return reports.reductions_by_agent(hist, latest)


LISTING_PRICE_PER_SQM_TREND_SQL = f"""
{_with('mart', PRICE_TO_FEATURES_SQL)}
SELECT CAST(date_trunc('month', Date_Listed) AS DATE) AS Listing_Month, Borough, count(*) AS n_rows,
       avg(Price / Size_Sqm) AS mean_price_per_sqm
FROM mart WHERE Date_Listed IS NOT NULL AND Size_Sqm > 0 AND isfinite(Size_Sqm)
GROUP BY ALL
"""


def listing_price_per_sqm_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean asking price per square metre by listing month and borough."""
    return reports.price_per_sqm_trend(price_to_features_rows(spark, tables_dir))


def stored_dashboard(
    spark: SparkSession, features_dir: str, stations_dir: str, start: dt.date | str = REPORT_START,
    end: dt.date | str = REPORT_END, boroughs: Sequence[str] | None = None,
) -> DataFrame:
    """The dashboard's summary, stations and leaseholds pages, answered from
    the two stored marts. Only the partitions of the asked listing dates are
    read. Without ``boroughs``, the three with most homes in that time."""
    features = sinks.read_partitioned_mart(spark, features_dir, schemas.PRICE_TO_FEATURES_SCHEMA)
    stations = sinks.read_partitioned_mart(spark, stations_dir, schemas.PRICE_TO_STATIONS_SCHEMA)
    if boroughs is None:
        boroughs = reports.busiest_boroughs(reports.filter_report(features, start, end), 3)
    return reports.dashboard_pages(
        reports.filter_report(features, start, end, boroughs), reports.filter_report(stations, start, end, boroughs)
    )

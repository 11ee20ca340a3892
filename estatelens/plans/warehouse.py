"""Warehouse jobs over a tables folder: staging, the two marts, latest
listings and station support.

Each job takes ``(spark, tables_dir)`` and returns a DataFrame. Jobs that
publish a mart write it below the session's checkpoint folder and return the
stored rows. The ``*_SQL`` constants state the same results in DuckDB SQL
over views named like the tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens import schemas
from estatelens.operators import marts, staging
from estatelens.sources import sinks
from estatelens.sources.tables import Tables
from estatelens.sources.workspace import new_work_dir

STAGED_LISTINGS_SQL = """
SELECT r.id, r.Property_Link, r.Address, r.Outcode,
       r.Outcode || ' ' || r.Incode AS Postcode,
       r.Price,
       CASE WHEN r.Bedrooms > 0 THEN CAST(round(r.Price / r.Bedrooms) AS BIGINT) ELSE r.Price END
         AS Price_per_Bedroom,
       r.Listing_Type, TRY_CAST(r.Date AS DATE) AS Date_Listed, r.Property_Type, r.Size_Sqm,
       r.Bedrooms, r.Bathrooms, r.Ground_Rent, r.Service_Charge, r.Tenure_Type,
       r.Lease_Length_Years, r.Estate_Agent, r.Nearest_Station,
       r.Distance_From_Nearest_Station_Miles, r.Second_Nearest_Station,
       r.Distance_From_Second_Nearest_Station_Miles, r.Third_Nearest_Station,
       r.Distance_From_Third_Nearest_Station_Miles, r.Description, l.Borough
FROM raw_listings r
JOIN postcode_lookup l ON l.Postcode = r.Outcode || ' ' || r.Incode
"""

PRICE_TO_FEATURES_SQL = f"""
WITH stg AS ({STAGED_LISTINGS_SQL}),
t AS (
  SELECT *,
         CAST(floor(Lease_Length_Years / 20) * 20 AS BIGINT) AS lease_lo,
         CAST(floor(Size_Sqm / 20) * 20 AS BIGINT) AS size_lo,
         CAST(floor(Service_Charge / 1000) * 1000 AS BIGINT) AS charge_lo
  FROM stg
  WHERE Bedrooms < 12 AND Property_Type <> 'Block of Apartments'
)
SELECT id, Borough, Date_Listed, Price, Price_per_Bedroom, Tenure_Type, Property_Type,
       Estate_Agent, Bedrooms, Bathrooms, Lease_Length_Years, Size_Sqm, Service_Charge,
       CASE WHEN lease_lo < 240 THEN CAST(lease_lo + 1 AS VARCHAR) || ' - ' || CAST(lease_lo + 20 AS VARCHAR)
            WHEN lease_lo > 240 THEN '240+' END AS Lease_Length_Bands,
       CASE WHEN size_lo <= 300 THEN CAST(size_lo + 1 AS VARCHAR) || ' - ' || CAST(size_lo + 20 AS VARCHAR)
            END AS Size_Sqm_Bands,
       CASE WHEN Service_Charge = 0 THEN '0'
            WHEN charge_lo < 12000 THEN CAST(charge_lo + 1 AS VARCHAR) || ' - ' || CAST(charge_lo + 1000 AS VARCHAR)
            WHEN charge_lo > 12000 THEN '12000+' END AS Service_Charge_Bands
FROM t
"""

LATEST_LISTING_SQL = f"""
WITH stg AS ({STAGED_LISTINGS_SQL}),
s AS (
  SELECT *,
    CASE WHEN Distance_From_Nearest_Station_Miles <= Distance_From_Second_Nearest_Station_Miles
              AND Distance_From_Nearest_Station_Miles < Distance_From_Third_Nearest_Station_Miles THEN 1
         WHEN Distance_From_Second_Nearest_Station_Miles < Distance_From_Nearest_Station_Miles
              AND Distance_From_Second_Nearest_Station_Miles < Distance_From_Third_Nearest_Station_Miles THEN 2
         ELSE 3 END AS slot
  FROM stg
),
r AS (
  SELECT *, row_number() OVER (
    PARTITION BY id
    ORDER BY Date_Listed DESC NULLS LAST, Price ASC NULLS LAST, Price_per_Bedroom ASC NULLS LAST,
             Postcode ASC NULLS LAST, Borough ASC NULLS LAST,
             Distance_From_Nearest_Station_Miles ASC NULLS LAST,
             Distance_From_Second_Nearest_Station_Miles ASC NULLS LAST,
             Distance_From_Third_Nearest_Station_Miles ASC NULLS LAST,
             Nearest_Station ASC NULLS LAST, Second_Nearest_Station ASC NULLS LAST,
             Third_Nearest_Station ASC NULLS LAST) AS rn
  FROM s
)
SELECT id, Date_Listed, Price, Price_per_Bedroom, Postcode, Borough,
       Distance_From_Nearest_Station_Miles, Distance_From_Second_Nearest_Station_Miles,
       Distance_From_Third_Nearest_Station_Miles,
       CASE slot WHEN 1 THEN Nearest_Station WHEN 2 THEN Second_Nearest_Station
                 ELSE Third_Nearest_Station END AS Nearest_station,
       CASE slot WHEN 1 THEN Distance_From_Nearest_Station_Miles
                 WHEN 2 THEN Distance_From_Second_Nearest_Station_Miles
                 ELSE Distance_From_Third_Nearest_Station_Miles END AS Distance_From_Nearest_Station
FROM r WHERE rn = 1
"""

STATION_SUPPORT_SQL = f"""
WITH latest AS ({LATEST_LISTING_SQL})
SELECT Nearest_station, count(*) AS n_listings
FROM latest GROUP BY Nearest_station HAVING count(*) >= 5
"""

PRICE_TO_STATIONS_SQL = f"""
WITH latest AS ({LATEST_LISTING_SQL}),
support AS (SELECT Nearest_station FROM latest GROUP BY Nearest_station HAVING count(*) >= 5)
SELECT id, Date_Listed, Price, Price_per_Bedroom, Postcode, Borough, Nearest_station,
       Distance_From_Nearest_Station,
       round(Distance_From_Nearest_Station_Miles + Distance_From_Second_Nearest_Station_Miles
             + Distance_From_Third_Nearest_Station_Miles, 2) AS Total_Distance_From_Three_Nearest_Stations
FROM latest
WHERE Nearest_station IN (SELECT Nearest_station FROM support)
  AND Distance_From_Nearest_Station_Miles IS NOT NULL
  AND Distance_From_Second_Nearest_Station_Miles IS NOT NULL
  AND Distance_From_Third_Nearest_Station_Miles IS NOT NULL
"""


def register_input_tables(spark: SparkSession, tables_dir: str, prefix: str = "") -> list[str]:
    """Expose the stored snapshots and the postcode lookup to SQL as named
    tables with declared schemas (``raw_listings`` and ``postcode_lookup``,
    after ``prefix``); an existing name is left as it is. Returns the names."""
    t = Tables(spark, tables_dir)
    raw_name, lookup_name = f"{prefix}raw_listings", f"{prefix}postcode_lookup"
    sinks.register_external_table(spark, raw_name, t.path("raw_listings"), schemas.RAW_SNAPSHOT_SCHEMA)
    sinks.register_external_table(spark, lookup_name, t.path("postcode_lookup"), schemas.POSTCODE_LOOKUP_SCHEMA)
    return [raw_name, lookup_name]


def staged(spark: SparkSession, tables_dir: str, keep: tuple[str, ...] = (),
           lookup_columns: tuple[str, ...] = ("Borough",)) -> DataFrame:
    t = Tables(spark, tables_dir)
    return staging.stage_listings(t.raw_listings(), t.postcode_lookup(), keep, lookup_columns)


def stage_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage every stored snapshot: full postcode, price per bedroom, listing
    date and the borough of the postcode; published as the views
    ``stg_postcode_lookup`` and ``stg_listings``."""
    t = Tables(spark, tables_dir)
    raw, lookup = t.raw_listings(), t.postcode_lookup()
    out = staging.stage_listings(raw, lookup)
    sinks.register_staging_views(staging.stage_postcode_lookup(lookup), out)
    return out


def price_to_features_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.price_to_features(staged(spark, tables_dir))


def build_price_to_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the price-to-features mart and store it partitioned by
    ``Date_Listed``; returns the stored rows."""
    path = new_work_dir(spark, "price_to_features")
    sinks.write_partitioned_mart(price_to_features_rows(spark, tables_dir), path)
    return sinks.read_partitioned_mart(spark, path, schemas.PRICE_TO_FEATURES_SCHEMA)


def latest_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest staged listing of every property with its nearest station."""
    return marts.latest_listing(staged(spark, tables_dir))


def station_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest listings per chosen nearest station, for stations with at least five."""
    return marts.station_support(marts.latest_listing(staged(spark, tables_dir)))


def price_to_stations_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station mart rows over all stored snapshots."""
    return marts.price_to_stations(staged(spark, tables_dir))


def build_price_to_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the price-to-stations mart and store it partitioned by
    ``Date_Listed``; returns the stored rows."""
    path = new_work_dir(spark, "price_to_stations")
    sinks.write_partitioned_mart(price_to_stations_rows(spark, tables_dir), path)
    return sinks.read_partitioned_mart(spark, path, schemas.PRICE_TO_STATIONS_SCHEMA)

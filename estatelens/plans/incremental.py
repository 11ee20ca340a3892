"""Incremental mart loads and the published lookup copy.

A mart target is a Parquet folder partitioned by ``Date_Listed`` plus a
small load log (``_load_log``, ignored by Parquet readers) recording the
ingest days already loaded. A load appends only unseen ``(id, Date_Listed)``
keys, reading just the target's key columns, and logs its days after the
append commits; a stopped run resumes at the first day not in the log, and
re-running a logged day appends nothing.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens import schemas
from estatelens.operators import incremental as inc
from estatelens.operators import marts, staging
from estatelens.plans.warehouse import STAGED_LISTINGS_SQL
from estatelens.sources import sinks
from estatelens.sources.tables import Tables
from estatelens.sources.workspace import cut_lineage, new_work_dir

log = logging.getLogger(__name__)

LOAD_LOG_SCHEMA = T.StructType(
    [T.StructField("ingest_date", T.DateType()), T.StructField("loaded_at", T.TimestampType())]
)

LOADED_PRICE_TO_FEATURES_SQL = f"""
WITH stg AS ({STAGED_LISTINGS_SQL.replace('l.Borough', 'l.Borough, r.ingest_date', 1)}),
f AS (
  SELECT *,
         CAST(floor(Lease_Length_Years / 20) * 20 AS BIGINT) AS lease_lo,
         CAST(floor(Size_Sqm / 20) * 20 AS BIGINT) AS size_lo,
         CAST(floor(Service_Charge / 1000) * 1000 AS BIGINT) AS charge_lo
  FROM stg WHERE Bedrooms < 12 AND Property_Type <> 'Block of Apartments'
),
first_day AS (SELECT id, Date_Listed, min(ingest_date) AS d0 FROM f GROUP BY id, Date_Listed)
SELECT f.id, f.Borough, f.Date_Listed, f.Price, f.Price_per_Bedroom, f.Tenure_Type, f.Property_Type,
       f.Estate_Agent, f.Bedrooms, f.Bathrooms, f.Lease_Length_Years, f.Size_Sqm, f.Service_Charge,
       CASE WHEN lease_lo < 240 THEN CAST(lease_lo + 1 AS VARCHAR) || ' - ' || CAST(lease_lo + 20 AS VARCHAR)
            WHEN lease_lo > 240 THEN '240+' END AS Lease_Length_Bands,
       CASE WHEN size_lo <= 300 THEN CAST(size_lo + 1 AS VARCHAR) || ' - ' || CAST(size_lo + 20 AS VARCHAR)
            END AS Size_Sqm_Bands,
       CASE WHEN Service_Charge = 0 THEN '0'
            WHEN charge_lo < 12000 THEN CAST(charge_lo + 1 AS VARCHAR) || ' - ' || CAST(charge_lo + 1000 AS VARCHAR)
            WHEN charge_lo > 12000 THEN '12000+' END AS Service_Charge_Bands
FROM f JOIN first_day d
  ON f.id = d.id AND f.Date_Listed IS NOT DISTINCT FROM d.Date_Listed AND f.ingest_date = d.d0
"""

PUBLISHED_LOOKUP_SQL = """
SELECT Postcode, In_Use, Borough, Zone, Postcode_area, Outcode FROM postcode_lookup
"""


class MartTarget:
    """A date-partitioned mart folder with its load log."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema

    @property
    def log_path(self) -> str:
        return f"{self.path}/_load_log"

    def rows(self) -> DataFrame:
        return sinks.read_partitioned_mart(self.spark, self.path, self.schema)

    def keys(self) -> DataFrame:
        """Only the load keys: ``id`` and the ``Date_Listed`` partition value."""
        return self.rows().select(*inc.KEYS)

    def keys_for(self, candidates: DataFrame) -> DataFrame:
        """Load keys of only the ``Date_Listed`` partitions the candidates
        touch, so a daily load reads a few partitions of the target, not all
        of them. Only the distinct listing dates reach the driver."""
        dates = [r[0] for r in candidates.select("Date_Listed").distinct().collect()]
        known = [d for d in dates if d is not None]
        cond = F.col("Date_Listed").isin(known) if known else F.lit(False)
        if len(known) < len(dates):
            cond = cond | F.col("Date_Listed").isNull()
        return self.keys().where(cond)

    def loaded_days(self) -> DataFrame:
        return self.spark.read.schema(LOAD_LOG_SCHEMA).parquet(self.log_path)

    def last_loaded_day(self) -> dt.date | None:
        """The newest logged ingest day; None before the first load."""
        try:
            return self.loaded_days().agg(F.max("ingest_date")).first()[0]
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e):
                return None
            raise

    def exists(self) -> bool:
        """Whether anything was appended, be it logged or not: a load that
        stopped between the two left rows that the next one must know of."""
        try:
            self.spark.read.parquet(self.path)
        except AnalysisException as e:
            if "PATH_NOT_FOUND" in str(e) or "UNABLE_TO_INFER_SCHEMA" in str(e):
                return False
            raise
        return True

    def append(self, rows: DataFrame, days: list[dt.date]) -> None:
        """Append rows, then log the days (an empty append still leaves a
        readable target with its schema)."""
        sinks.write_partitioned_mart(rows, self.path, mode="append")
        stamp = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        self.spark.createDataFrame([(d, stamp) for d in days], LOAD_LOG_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(self.log_path)


def append_incremental(target: MartTarget, candidates: DataFrame, days: list[dt.date]) -> None:
    """Append the candidates whose ``(id, Date_Listed)`` key the target does
    not hold yet (a null date matching a null), then log ``days`` as loaded.
    Reads only the key columns of the partitions the candidates touch;
    repeated candidates of one new key are all appended."""
    keys = target.keys_for(candidates) if target.exists() else None
    target.append(inc.exclude_loaded_rows(candidates, keys), days)


def _pending_days(days_source: DataFrame, after: dt.date | None) -> list[dt.date]:
    """Ingest days present in ``days_source`` after ``after``, ascending. Only
    the ``ingest_date`` column is read (a partition column of stored
    snapshots), and only one row per day reaches the driver."""
    days = days_source.select("ingest_date").distinct()
    if after is not None:
        days = days.where(F.col("ingest_date") > F.lit(after))
    return sorted(r[0] for r in days.collect())


def staged_with_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return staging.stage_listings(t.raw_listings(), t.postcode_lookup(), keep=("ingest_date",))


def load_features(target: MartTarget, staged: DataFrame, day_by_day: bool = False,
                  days_source: DataFrame | None = None) -> None:
    """Load every ingest day not yet in the target's log, in ascending order.

    ``day_by_day`` runs one append per day (the daily schedule); otherwise
    the pending days are caught up in one job with the same result. The
    days are listed from ``days_source`` (the raw snapshots) when given."""
    features = marts.price_to_features(staged, keep=("ingest_date",))
    last = target.last_loaded_day()
    days = _pending_days(staged if days_source is None else days_source, last)
    if not days:
        return
    keys = target.keys() if target.exists() else None
    if day_by_day:
        for d in days:
            append_incremental(target, inc.features_day(features, None, d), [d])
    else:
        target.append(inc.features_catch_up(features, keys, days[0], days[-1]), days)


def load_stations(target: MartTarget, staged: DataFrame, day_by_day: bool = False,
                  days_source: DataFrame | None = None) -> None:
    """Load every pending ingest day into the station mart (see ``load_features``)."""
    last = target.last_loaded_day()
    days = _pending_days(staged if days_source is None else days_source, last)
    if not days:
        return
    keys = target.keys() if target.exists() else None
    if day_by_day:
        for d in days:
            append_incremental(target, cut_lineage(inc.stations_day(staged, None, d)), [d])
    else:
        target.append(inc.stations_catch_up(staged, keys, days[0], days[-1]), days)


def load_price_to_features_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every ingest day of the snapshots, in order, into a new
    price-to-features target; returns the target after the last day."""
    target = MartTarget(spark, new_work_dir(spark, "price_to_features_daily"), schemas.PRICE_TO_FEATURES_SCHEMA)
    raw = Tables(spark, tables_dir).raw_listings()
    load_features(target, staged_with_day(spark, tables_dir), days_source=raw)
    return target.rows()


def load_price_to_stations_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replay every ingest day of the snapshots, in order, into a new
    price-to-stations target; returns the target after the last day."""
    target = MartTarget(spark, new_work_dir(spark, "price_to_stations_daily"), schemas.PRICE_TO_STATIONS_SCHEMA)
    raw = Tables(spark, tables_dir).raw_listings()
    load_stations(target, staged_with_day(spark, tables_dir), days_source=raw)
    return target.rows()


PUBLISHED_LOOKUP_TABLE = "postcode_lookup_published"


def publish_postcode_lookup(spark: SparkSession, tables_dir: str, table: str = PUBLISHED_LOOKUP_TABLE) -> DataFrame:
    """Publish the lookup as CSV with a header and expose it as the named
    ``table`` with a declared schema.

    Each publication is a new folder; the table is then pointed at it, so
    readers switch from the previous copy to the new one in one step and no
    earlier copy is deleted. Returns the rows read back through the table.
    """
    path = new_work_dir(spark, "published_postcode_lookup")
    sinks.publish_lookup(Tables(spark, tables_dir).postcode_lookup(), path)
    sinks.register_external_table(
        spark, table, path, schemas.POSTCODE_LOOKUP_SCHEMA, "csv",
        {"header": "true", "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
         "ignoreTrailingWhiteSpace": "false", "nullValue": sinks.CSV_NULL},
    )
    sinks.point_table_at(spark, table, path)
    return spark.table(table).select(*schemas.POSTCODE_LOOKUP_SCHEMA.fieldNames())

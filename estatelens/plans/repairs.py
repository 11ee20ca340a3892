"""Repairs of a stored lake: rejected days get their valid listings back, and
the station mart loses rows that newer listings have replaced."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens import schemas
from estatelens.operators.joins import broadcast_if_small
from estatelens.sources import sinks
from estatelens.sources.tables import read_raw_listings
from estatelens.sources.workspace import cut_lineage

QUARANTINE_SCHEMA = T.StructType(
    [T.StructField("fetch_id", T.LongType()), *schemas.RAW_LISTING_SCHEMA.fields,
     T.StructField("errors", T.StringType()), T.StructField("ingest_date", T.DateType())]
)


def _stored_days(spark: SparkSession, snapshots: str) -> DataFrame:
    try:
        return read_raw_listings(spark, snapshots).select("ingest_date").distinct()
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e):
            return spark.createDataFrame([], "ingest_date date")
        raise


def recover_quarantined_days(spark: SparkSession, lake_dir: str) -> DataFrame:
    """Store the valid listings of quarantined days as those days' snapshots, and return them.

    A listing is valid with an id and a price. Only days without a snapshot get
    one, so accepted days stay as they are and a repeated run changes nothing.
    The quarantine keeps its rows, the invalid ones among them.
    """
    rows = sinks.read_quarantine(spark, f"{lake_dir}/quarantine", QUARANTINE_SCHEMA)
    valid = rows.where(F.col("id").isNotNull() & F.col("Price").isNotNull()).select(*schemas.RAW_SNAPSHOT_SCHEMA.fieldNames())
    snapshots = f"{lake_dir}/snapshots"
    stored = cut_lineage(_stored_days(spark, snapshots), "stored-days")
    sinks.write_daily_snapshot(valid.join(broadcast_if_small(stored), "ingest_date", "left_anti"), snapshots)
    return valid


def mart_differences(stored: DataFrame, rebuilt: DataFrame, day: str) -> DataFrame:
    """Per ``day`` whose rows differ: ``n_removed`` stored rows that ``rebuilt`` lacks, ``n_added`` of its
    rows that weren't stored, and ``n_rows``, all it has. Copies of a row are matched one to one."""
    sides = stored.withColumn("__side", F.lit(-1)).unionByName(rebuilt.withColumn("__side", F.lit(1)))
    surplus = sides.groupBy(*stored.columns).agg(F.sum("__side").alias("__more"), F.count_if(F.col("__side") == 1).alias("__new"))
    return (
        surplus.groupBy(day)
        .agg(
            F.sum(F.greatest(-F.col("__more"), F.lit(0))).alias("n_removed"),
            F.sum(F.greatest("__more", F.lit(0))).alias("n_added"),
            F.sum("__new").alias("n_rows"),
        )
        .where("n_removed + n_added > 0")
    )


def refresh_station_mart(spark: SparkSession, mart_path: str, rebuilt: DataFrame) -> DataFrame:
    """Make the stored price-to-stations mart equal to ``rebuilt`` and return what changed per listing date.

    Only dates that differ are written anew, each as a whole, so a stopped
    run, started again, does the rest. Dates that have no rows left become empty.
    """
    rebuilt = cut_lineage(rebuilt, "rebuilt-stations")
    stored = sinks.read_partitioned_mart(spark, mart_path, schemas.PRICE_TO_STATIONS_SCHEMA)
    changes = cut_lineage(mart_differences(stored, rebuilt, "Date_Listed"), "mart-changes")
    days = F.broadcast(changes.select(F.col("Date_Listed").alias("__day")))  # no more than the calendar has
    fresh = rebuilt.join(days, F.col("Date_Listed").eqNullSafe(F.col("__day")), "left_semi")
    sinks.replace_mart_days(fresh, mart_path)
    for (day,) in changes.where("n_rows = 0").select("Date_Listed").collect():
        sinks.empty_mart_day(rebuilt, mart_path, day)
    return changes

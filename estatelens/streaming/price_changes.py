"""Announcing price changes as snapshots arrive.

For every home, the lowest price of each of its listing dates is stored, batch
by batch. When rows arrive, the changes between neighbouring dates of their homes
are worked out anew, and those that differ from before are announced: a new change,
a corrected one, or one that a late row withdraws. So the announcements end at the
same changes in whatever order and batches the rows come.

Prices and announcements of a batch are stored in folders of their own. A stopped stream
goes on from its checkpoint, and a batch that runs again replaces what it wrote.

Spark calls Python functions with state home by home, at milliseconds each. So rows are
gathered by Spark itself, and Python compares only homes with more than one price stored.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.functions import listing_columns as lc
from estatelens.sources.workspace import new_work_dir
from estatelens.streaming.jobs import run_to_end, start, table_stream

# Executors get these functions with the task, and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Days count from 1970-01-01. A withdrawn change has no prices.
ANNOUNCED = "array<struct<day: int, old_price: long, new_price: long, seen: int>>"
PRICES = "id long, day int, Price long, seen int, batch_id long"
STORED = "id long, changed_on date, old_price long, new_price long, first_seen date, batch_id long"

Sighting = tuple[int, int, int]
Versions = dict[int, tuple[int, int]]


def add_sightings(versions: Versions, rows: Iterable[Sighting]) -> Versions:
    """``versions`` (day: lowest price and the first day it was seen) after some more rows of day, price and day seen."""
    known = dict(versions)
    for day, price, seen in rows:
        known[day] = min(known.get(day, (price, seen)), (price, seen))
    return known


def price_changes(versions: Versions) -> dict[int, tuple[int, int, int]]:
    """Days whose price differs from that of the day before them: old price, new price, first seen."""
    days = sorted(versions)
    return {
        day: (versions[before][0], *versions[day])
        for before, day in zip(days, days[1:])
        if versions[before][0] != versions[day][0]
    }


def to_announce(earlier: list[Sighting], arrived: list[Sighting]) -> list[tuple[int, int | None, int | None, int | None]]:
    """A home's changes that are new or other than before ``arrived``, and without prices those that no longer hold."""
    before = add_sightings({}, earlier)
    old, new = price_changes(before), price_changes(add_sightings(before, arrived))
    return [(day, *change) for day, change in new.items() if old.get(day) != change] + [
        (day, None, None, None) for day in old if day not in new
    ]


def announcements(snapshots: DataFrame) -> DataFrame:
    """What ``announcement_writer`` needs of a stream of snapshot rows. Rows without a listing date are ignored."""
    return snapshots.select(
        "id", F.unix_date(lc.date_listed()).alias("day"), "Price", F.unix_date("ingest_date").alias("seen")
    ).where(F.col("day").isNotNull() & F.col("Price").isNotNull() & F.col("seen").isNotNull())


def announcement_writer(folder: str) -> Callable[[DataFrame, int], None]:
    """Stores each batch's announcements in ``folder``, and the prices that later batches
    are compared with in ``folder/_prices``, which Parquet readers of ``folder`` ignore."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        lowest = batch.groupBy("id", "day").agg(F.min(F.struct("Price", "seen")).alias("v"))
        lowest.select("id", "day", "v.*").write.mode("overwrite").parquet(f"{folder}/_prices/batch_id={batch_id}")
        stored = batch.sparkSession.read.schema(PRICES).parquet(f"{folder}/_prices")
        arrived = stored.where(F.col("batch_id") == batch_id)
        earlier = stored.where(F.col("batch_id") < batch_id).join(arrived.select("id"), "id", "left_semi")
        sighting = F.struct("day", "Price", "seen")
        homes = earlier.union(arrived.select(earlier.columns)).groupBy("id").agg(
            F.collect_list(F.when(F.col("batch_id") < batch_id, sighting)).alias("earlier"),
            F.collect_list(F.when(F.col("batch_id") == batch_id, sighting)).alias("arrived"),
        ).where(F.size("earlier") + F.size("arrived") > 1)
        changes = F.udf(to_announce, ANNOUNCED, useArrow=False)("earlier", "arrived")
        homes.select("id", F.inline(changes)).select(
            "id", F.date_from_unix_date("day").alias("changed_on"), "old_price", "new_price",
            F.date_from_unix_date("seen").alias("first_seen"),
        ).write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")

    return handle


def start_price_alerts(spark: SparkSession, tables_dir: str, folder: str, checkpoint: str,
                       processing_time: str = "1 minute", max_files_per_trigger: int = 64):
    """Long-running announcements for snapshot files that arrive in ``tables_dir``, stored below ``folder``."""
    stream = table_stream(spark, tables_dir, "raw_listings", schemas.RAW_SNAPSHOT_SCHEMA, max_files_per_trigger)
    return start(announcements(stream), announcement_writer(folder), checkpoint, processing_time, output_mode="update")


def current_price_changes(spark: SparkSession, folder: str) -> DataFrame:
    """What the announcements in ``folder`` come to: the last word on each home and date, without withdrawn changes."""
    stored = spark.read.schema(STORED).parquet(folder)
    last = stored.groupBy("id", "changed_on").agg(
        F.max(F.struct("batch_id", "old_price", "new_price", "first_seen")).alias("c")
    )
    change = F.try_divide((F.col("c.new_price") - F.col("c.old_price")) * F.lit(100.0), F.col("c.old_price"))
    return last.where("c.new_price is not null").select(
        "id", "changed_on", "c.old_price", "c.new_price", change.alias("change_pct"), "c.first_seen"
    )


def stream_price_changes(spark: SparkSession, tables_dir: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Every change of a home's asking price, after the snapshot table has run through as a stream."""
    root = new_work_dir(spark, "price_changes")
    stream = table_stream(spark, tables_dir, "raw_listings", schemas.RAW_SNAPSHOT_SCHEMA, max_files_per_trigger)
    spark.createDataFrame([], STORED).drop("batch_id").write.parquet(f"{root}/announced/batch_id=-1")
    run_to_end(announcements(stream), announcement_writer(f"{root}/announced"), f"{root}/checkpoint", output_mode="update")
    return current_price_changes(spark, f"{root}/announced")

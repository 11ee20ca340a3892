"""Structured Streaming versions of ingestion, the per-day fetch counts and
the price-to-features load.

Each job reads its input folder as a file stream, processes micro-batches
with ``foreachBatch`` and keeps its progress in a checkpoint location, so a
stopped job resumes where it left off. Every batch write is idempotent: a
batch first removes what the sink already holds, by key, reading only the
sink partitions (days) that the batch touches. A batch re-run after a
failure therefore adds nothing twice, late arrivals land in their own day,
and no state grows without bound in executor memory.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from estatelens import schemas
from estatelens.functions import page_fields as PF
from estatelens.operators import incremental as inc
from estatelens.operators import marts, pages, staging
from estatelens.sources import sinks
from estatelens.sources.tables import read_postcode_lookup, table_path
from estatelens.sources.workspace import new_work_dir

INGESTED_STREAM_SCHEMA = T.StructType(
    [T.StructField("fetch_id", T.LongType())]
    + list(schemas.RAW_LISTING_SCHEMA.fields)
    + [T.StructField("ingest_date", T.DateType()), T.StructField("valid", T.BooleanType())]
)
SEEN_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType()),
        T.StructField("listing_id", T.LongType()),
        T.StructField("fetch_date", T.DateType()),
    ]
)
DAY_COUNTS_SCHEMA = T.StructType(
    [
        T.StructField("n_fetches", T.LongType()),
        T.StructField("n_listings", T.LongType()),
        T.StructField("fetch_date", T.DateType()),
    ]
)


def table_stream(spark: SparkSession, tables_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int = 64) -> DataFrame:
    """A table's Parquet files in ``tables_dir`` read as a stream: the file
    ``<name>.parquet`` or the files of a folder ``<name>.parquet/``, oldest
    first, at most ``max_files_per_trigger`` per micro-batch."""
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def start(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
          processing_time: str | None = None, output_mode: str = "append") -> StreamingQuery:
    """Start ``handler`` on every micro-batch of ``stream``: every
    ``processing_time`` (such as ``"1 minute"``), or once over everything
    available now when it is None."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str,
               output_mode: str = "append") -> None:
    """Process everything available now, batch by batch, then stop."""
    start(stream, handler, checkpoint, output_mode=output_mode).awaitTermination()


def ensure_table(spark: SparkSession, path: str, schema: T.StructType, partition: str) -> None:
    """Create an empty partitioned Parquet table at ``path`` unless one is there."""
    if not _is_dir(spark, path):
        spark.createDataFrame([], schema).write.partitionBy(partition).parquet(path)


def start_listing_ingestion(spark: SparkSession, pages_dir: str, snapshots: str, checkpoint: str,
                            processing_time: str = "1 minute", max_files_per_trigger: int = 64) -> StreamingQuery:
    """Long-running ingestion: listing-page files arriving in ``pages_dir``
    (a folder holding ``listing_pages.parquet``) become typed rows in
    ``snapshots``, partitioned by ingest day; resumes from ``checkpoint``."""
    ensure_table(spark, snapshots, INGESTED_STREAM_SCHEMA, "ingest_date")
    stream = table_stream(spark, pages_dir, "listing_pages", schemas.LISTING_PAGES_SCHEMA, max_files_per_trigger)
    return start(stream, ingest_batch_writer(spark, snapshots), checkpoint, processing_time)


def start_fetch_counts(spark: SparkSession, pages_dir: str, seen: str, counts: str, checkpoint: str,
                       processing_time: str = "1 minute", max_files_per_trigger: int = 64) -> StreamingQuery:
    """Long-running per-day fetch and listing counts kept in ``counts``."""
    ensure_table(spark, seen, SEEN_SCHEMA, "fetch_date")
    ensure_table(spark, counts, DAY_COUNTS_SCHEMA, "fetch_date")
    stream = table_stream(spark, pages_dir, "listing_pages", schemas.LISTING_PAGES_SCHEMA, max_files_per_trigger)
    return start(stream, seen_per_day_writer(spark, seen, counts), checkpoint, processing_time)


def start_features_feed(spark: SparkSession, tables_dir: str, candidates: str, checkpoint: str,
                        processing_time: str = "1 minute", max_files_per_trigger: int = 64) -> StreamingQuery:
    """Long-running feed of price-to-features rows from snapshot files arriving
    in ``tables_dir`` (with its postcode lookup) into the folder ``candidates``.
    ``settle_features`` moves the rows of finished days on to the mart."""
    lookup = read_postcode_lookup(spark, table_path(tables_dir, "postcode_lookup"))
    stream = table_stream(spark, tables_dir, "raw_listings", schemas.RAW_SNAPSHOT_SCHEMA, max_files_per_trigger)
    return start(stream, features_batch_writer(spark, lookup, candidates), checkpoint, processing_time)


def _days_in(batch: DataFrame, day: str) -> list:
    return [r[0] for r in batch.select(day).distinct().collect()]


def _stored(spark: SparkSession, path: str, schema: T.StructType, day: str, days: list) -> DataFrame:
    """Sink rows of the given days only (partition pruning)."""
    return spark.read.schema(schema).parquet(path).where(F.col(day).isin(days))


def ingest_batch_writer(spark: SparkSession, sink: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        found = pages.drop_not_found_pages(batch)
        rows = pages.validation_errors(pages.listing_rows(pages.parse_listing_pages(found)))
        typed = rows.select(
            "fetch_id", *schemas.RAW_LISTING_COLUMNS,
            F.col("fetch_date").alias("ingest_date"), (F.size("errors") == 0).alias("valid"),
        ).persist()
        days = _days_in(typed, "ingest_date")
        if days:
            have = _stored(spark, sink, INGESTED_STREAM_SCHEMA, "ingest_date", days).select("fetch_id")
            fresh = typed.join(have, "fetch_id", "left_anti")
            (fresh.write.mode("append").partitionBy("ingest_date").parquet(sink))
        typed.unpersist()

    return handle


def stream_ingest_listing_pages(spark: SparkSession, tables_dir: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Listing pages arriving as a stream become typed listing rows stored
    by ingest day, one row per fetch, with its validity. Returns the stored
    rows once everything available has been processed."""
    root = new_work_dir(spark, "stream_ingest")
    sink = f"{root}/snapshots"
    spark.createDataFrame([], INGESTED_STREAM_SCHEMA).write.partitionBy("ingest_date").parquet(sink)
    stream = table_stream(spark, tables_dir, "listing_pages", schemas.LISTING_PAGES_SCHEMA, max_files_per_trigger)
    run_to_end(stream, ingest_batch_writer(spark, sink), f"{root}/checkpoint")
    return spark.read.schema(INGESTED_STREAM_SCHEMA).parquet(sink).select(*INGESTED_STREAM_SCHEMA.fieldNames())


def seen_per_day_writer(spark: SparkSession, seen_path: str, counts_path: str) -> Callable[[DataFrame, int], None]:
    def handle(batch: DataFrame, batch_id: int) -> None:
        found = pages.drop_not_found_pages(batch).select(
            "fetch_id", PF.listing_id("url").alias("listing_id"), "fetch_date"
        ).dropDuplicates(["fetch_id"]).persist()
        days = _days_in(found, "fetch_date")
        if days:
            have = _stored(spark, seen_path, SEEN_SCHEMA, "fetch_date", days).select("fetch_id")
            found.join(have, "fetch_id", "left_anti").write.mode("append").partitionBy("fetch_date").parquet(
                seen_path
            )
            counts = _stored(spark, seen_path, SEEN_SCHEMA, "fetch_date", days).groupBy("fetch_date").agg(
                F.countDistinct("fetch_id").alias("n_fetches"),
                F.countDistinct("listing_id").alias("n_listings"),
            )
            (
                counts.select(*DAY_COUNTS_SCHEMA.fieldNames())
                .write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("fetch_date")
                .parquet(counts_path)
            )
        found.unpersist()

    return handle


def stream_listings_seen_per_day(spark: SparkSession, tables_dir: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Running per-day counts of fetches and distinct listings in the page
    stream; a late page updates its own day's counts."""
    root = new_work_dir(spark, "stream_seen")
    seen, counts = f"{root}/seen", f"{root}/counts"
    spark.createDataFrame([], SEEN_SCHEMA).write.partitionBy("fetch_date").parquet(seen)
    spark.createDataFrame([], DAY_COUNTS_SCHEMA).write.partitionBy("fetch_date").parquet(counts)
    stream = table_stream(spark, tables_dir, "listing_pages", schemas.LISTING_PAGES_SCHEMA, max_files_per_trigger)
    run_to_end(stream, seen_per_day_writer(spark, seen, counts), f"{root}/checkpoint")
    return spark.read.schema(DAY_COUNTS_SCHEMA).parquet(counts).select("fetch_date", "n_fetches", "n_listings")


def features_batch_writer(spark: SparkSession, lookup: DataFrame, candidates: str) -> Callable[[DataFrame, int], None]:
    """Store each batch's mart rows with their ingest day, in a folder of its
    own: a batch that runs again replaces what it wrote."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        staged = staging.stage_listings(batch, lookup, keep=("ingest_date",))
        features = marts.price_to_features(staged, keep=("ingest_date",))
        features.write.mode("overwrite").parquet(f"{candidates}/batch_id={batch_id}")

    return handle


def settle_features(spark: SparkSession, candidates: str, mart: str, last_day: dt.date | None = None) -> None:
    """Append to ``mart`` the stored candidates of keys it does not hold yet,
    each key with its rows of its earliest ingest day.

    Call it when no more rows of ``last_day`` or before are expected (of any
    day when it is None): rows may arrive in any order and number of batches
    until then, and the mart gets the same rows."""
    schema = T.StructType([*schemas.PRICE_TO_FEATURES_SCHEMA.fields, T.StructField("ingest_date", T.DateType())])
    stored = spark.read.schema(schema).parquet(candidates)
    keys = sinks.read_partitioned_mart(spark, mart, schemas.PRICE_TO_FEATURES_SCHEMA).select(*inc.KEYS)
    sinks.write_partitioned_mart(inc.features_catch_up(stored, keys, None, last_day), mart, mode="append")


def stream_load_price_to_features(spark: SparkSession, tables_dir: str, max_files_per_trigger: int = 64) -> DataFrame:
    """Feed the price-to-features mart from the snapshot table read as a
    stream: batches gather candidates, and at the end of the run each
    (id, Date_Listed) key is appended with the rows of its earliest day."""
    root = new_work_dir(spark, "stream_features")
    mart, candidates = f"{root}/price_to_features", f"{root}/candidates"
    spark.createDataFrame([], schemas.PRICE_TO_FEATURES_SCHEMA).write.partitionBy("Date_Listed").parquet(mart)
    lookup = read_postcode_lookup(spark, table_path(tables_dir, "postcode_lookup"))
    stream = table_stream(spark, tables_dir, "raw_listings", schemas.RAW_SNAPSHOT_SCHEMA, max_files_per_trigger)
    run_to_end(stream, features_batch_writer(spark, lookup, candidates), f"{root}/checkpoint")
    if _is_dir(spark, candidates):
        settle_features(spark, candidates, mart)
    return sinks.read_partitioned_mart(spark, mart, schemas.PRICE_TO_FEATURES_SCHEMA)

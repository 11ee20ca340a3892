"""Streaming jobs reach the same final result as their batch counterparts,
and a re-run over the same input adds nothing."""

from __future__ import annotations

import os
import tempfile

import duckdb
from conftest import normalize, sf_dir

from estatelens import schemas
from estatelens.plans import extraction as X
from estatelens.streaming import jobs as S


def test_stream_ingest_equals_batch_ingest(spark):
    d = sf_dir("odd")
    got = normalize(S.stream_ingest_listing_pages(spark, d).collect())
    batch = X.ingest_listing_pages(spark, d).drop("batch_accepted")
    valid = X.listing_validation_report(spark, d).select("fetch_id", "valid")
    want = normalize(batch.join(valid, "fetch_id").select(*S.INGESTED_STREAM_SCHEMA.fieldNames()).collect())
    assert got == want


def test_stream_seen_per_day_counts(spark):
    d = sf_dir("odd")
    got = normalize(S.stream_listings_seen_per_day(spark, d).collect())
    con = duckdb.connect()
    want = normalize(con.execute(
        f"""SELECT fetch_date, count(DISTINCT fetch_id),
                   count(DISTINCT TRY_CAST(regexp_extract(url, '[0-9]{{7,15}}') AS BIGINT))
            FROM '{d}/listing_pages.parquet' WHERE NOT contains(html, '"status":404') GROUP BY 1"""
    ).fetchall())
    assert got == want


def test_rerunning_a_batch_adds_nothing(spark):
    d = sf_dir("odd")
    sink = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "snapshots")
    spark.createDataFrame([], S.INGESTED_STREAM_SCHEMA).write.partitionBy("ingest_date").parquet(sink)
    pages = spark.read.schema(schemas.LISTING_PAGES_SCHEMA).parquet(f"{d}/listing_pages.parquet")
    handle = S.ingest_batch_writer(spark, sink)
    handle(pages, 0)
    first = spark.read.schema(S.INGESTED_STREAM_SCHEMA).parquet(sink).count()
    handle(pages, 0)
    handle(pages.limit(40), 1)
    assert spark.read.schema(S.INGESTED_STREAM_SCHEMA).parquet(sink).count() == first


def _split_tables(spark, src: str, parts: int) -> str:
    """A tables folder whose raw_listings and listing_pages are folders of
    several files, written oldest ingest days first so that the stream
    meets them in that order, one file per micro-batch."""
    import time

    from pyspark.sql import functions as F

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    spark.read.parquet(f"{src}/postcode_lookup.parquet").write.parquet(f"{out}/postcode_lookup.parquet")
    for name, day in (("raw_listings", "ingest_date"), ("listing_pages", "fetch_date")):
        df = spark.read.parquet(f"{src}/{name}.parquet")
        days = sorted(r[0] for r in df.select(day).distinct().collect())
        step = max(1, len(days) // parts)
        for i in range(0, len(days), step):
            chunk = df.where(F.col(day).isin(days[i:i + step]))
            chunk.coalesce(1).write.mode("append").parquet(f"{out}/{name}.parquet")
            time.sleep(1.1)
    return out


def test_streams_over_many_batches_match_batch_results(spark):
    from conftest import assert_same_rows

    from estatelens.plans import incremental

    d = sf_dir("odd")
    split = _split_tables(spark, d, 5)
    assert_same_rows(S.stream_load_price_to_features(spark, split, max_files_per_trigger=1),
                     incremental.LOADED_PRICE_TO_FEATURES_SQL, d)
    got = normalize(S.stream_listings_seen_per_day(spark, split, max_files_per_trigger=1).collect())
    assert got == normalize(S.stream_listings_seen_per_day(spark, d).collect())
    got = normalize(S.stream_ingest_listing_pages(spark, split, max_files_per_trigger=1).collect())
    assert got == normalize(S.stream_ingest_listing_pages(spark, d).collect())


def test_long_running_feed_resumes_from_its_checkpoint(spark):
    from conftest import assert_same_rows

    from estatelens.plans import incremental
    from estatelens.sources import sinks

    d = sf_dir("odd")
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    mart, checkpoint = f"{root}/mart", f"{root}/checkpoint"
    S.ensure_table(spark, mart, schemas.PRICE_TO_FEATURES_SCHEMA, "Date_Listed")
    query = S.start_features_feed(spark, d, f"{root}/candidates", checkpoint, processing_time="1 second")
    query.processAllAvailable()
    query.stop()
    S.settle_features(spark, f"{root}/candidates", mart)
    first = sinks.read_partitioned_mart(spark, mart, schemas.PRICE_TO_FEATURES_SCHEMA).count()
    query = S.start_features_feed(spark, d, f"{root}/candidates", checkpoint, processing_time="1 second")
    query.processAllAvailable()
    query.stop()
    S.settle_features(spark, f"{root}/candidates", mart)
    stored = sinks.read_partitioned_mart(spark, mart, schemas.PRICE_TO_FEATURES_SCHEMA)
    assert stored.count() == first
    assert_same_rows(stored, incremental.LOADED_PRICE_TO_FEATURES_SQL, d)


def test_features_stream_keeps_all_rows_of_a_day_in_any_number_and_order_of_batches(spark):
    import os
    import shutil
    import time

    from conftest import normalize

    d = sf_dir("odd")
    raw = spark.read.parquet(f"{d}/raw_listings.parquet")
    want = normalize(S.stream_load_price_to_features(spark, d).collect())
    split = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    shutil.copy(f"{d}/postcode_lookup.parquet", f"{split}/postcode_lookup.parquet")
    # The same days in both files, the later half of the days first.
    raw.repartition(3).sortWithinPartitions("ingest_date", ascending=False).write.parquet(f"{split}/raw_listings.parquet")
    for number, name in enumerate(sorted(os.listdir(f"{split}/raw_listings.parquet"), reverse=True)):
        os.utime(f"{split}/raw_listings.parquet/{name}", (time.time() - 1000 + number,) * 2)
    for files in (1, 64):
        assert normalize(S.stream_load_price_to_features(spark, split, max_files_per_trigger=files).collect()) == want

"""Writers: daily snapshots, quarantine, the published lookup copy and
named tables; each checked by writing to a new folder and reading back."""

from __future__ import annotations

import os
import tempfile

from conftest import normalize, sf_dir
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens import schemas
from estatelens.plans import extraction as X
from estatelens.plans import incremental as I
from estatelens.sources import sinks
from estatelens.sources.tables import read_postcode_lookup, read_raw_listings


def scratch(name):
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), name)


def test_rewriting_a_day_leaves_other_days(spark):
    raw = read_raw_listings(spark, f"{sf_dir('odd')}/raw_listings.parquet")
    days = sorted(r[0] for r in raw.select("ingest_date").distinct().collect())[:2]
    path = scratch("snapshots")
    sinks.write_daily_snapshot(raw.where(F.col("ingest_date").isin(days)), path)
    day2 = raw.where(F.col("ingest_date") == days[1]).limit(1)
    sinks.write_daily_snapshot(day2, path)
    back = read_raw_listings(spark, path)
    assert back.where(F.col("ingest_date") == days[0]).count() == raw.where(F.col("ingest_date") == days[0]).count()
    assert back.where(F.col("ingest_date") == days[1]).count() == 1


def test_published_lookup_round_trips_exactly(spark):
    # Made-up lookup rows with spaces, empty text, quotes, commas, a newline and accents.
    rows = [
        (" N1 1AA ", "Yes", "Camden ", "1", "N", "N1"),
        ("n1 1ab", "", None, None, "N", "N1"),
        ('E1 "6AN"', "No", "Tower, Hamlets", "2\n", "E", "E1"),
        ("SE1 9ZZ", "Yes", "Southwarké", "3", "SE", "SE1"),
    ]
    df = spark.createDataFrame(rows, schemas.POSTCODE_LOOKUP_SCHEMA)
    path = scratch("lookup")
    sinks.publish_lookup(df, path)
    back = read_postcode_lookup(spark, path, fmt="csv")
    assert normalize(back.collect()) == normalize(rows)


def test_publishing_twice_equals_once(spark):
    d = sf_dir("odd")
    first = normalize(I.publish_postcode_lookup(spark, d).collect())
    second = normalize(I.publish_postcode_lookup(spark, d).collect())
    assert first == second
    assert len(second) == spark.read.parquet(f"{d}/postcode_lookup.parquet").count()


def test_named_table_over_partitioned_folder(spark):
    raw = read_raw_listings(spark, f"{sf_dir('odd')}/raw_listings.parquet").limit(50)
    path = scratch("named")
    sinks.write_daily_snapshot(raw, path)
    sinks.register_external_table(spark, "raw_listings_named_test", path, schemas.RAW_SNAPSHOT_SCHEMA,
                                  partition_by=("ingest_date",))
    sinks.register_external_table(spark, "raw_listings_named_test", path, schemas.RAW_SNAPSHOT_SCHEMA,
                                  partition_by=("ingest_date",))
    assert spark.table("raw_listings_named_test").count() == 50


def test_ingestion_stores_accepted_days_and_quarantines_the_rest(spark):
    d = sf_dir("odd")
    root = scratch("ingest")
    checked = X.ingest_pages(X.validated_rows(spark, d), f"{root}/snapshots", f"{root}/quarantine")
    accepted_days = {r[0] for r in checked.where("batch_accepted").select("ingest_date").distinct().collect()}
    rejected_days = {r[0] for r in checked.where("NOT batch_accepted").select("ingest_date").distinct().collect()}
    assert rejected_days, "the odd tables hold invalid pages"
    stored = read_raw_listings(spark, f"{root}/snapshots")
    assert {r[0] for r in stored.select("ingest_date").distinct().collect()} == accepted_days
    assert stored.count() == checked.where("batch_accepted").count()
    q_schema = T.StructType(
        [T.StructField("fetch_id", T.LongType())]
        + list(schemas.RAW_LISTING_SCHEMA.fields)
        + [T.StructField("errors", T.StringType()), T.StructField("ingest_date", T.DateType())]
    )
    quarantined = sinks.read_quarantine(spark, f"{root}/quarantine", q_schema)
    assert {r[0] for r in quarantined.select("ingest_date").distinct().collect()} == rejected_days
    assert quarantined.count() == checked.where("NOT batch_accepted").count()
    want = checked.where("NOT batch_accepted").select("fetch_id", "Address", "Description")
    got = quarantined.select("fetch_id", "Address", "Description")
    g, w = normalize(got.collect()), normalize(want.collect())
    assert g == w, [(a, b) for a, b in zip(g, w) if a != b][:3]


def test_batch_summary_counts(spark):
    d = sf_dir("odd")
    out = {r["fetch_date"]: r for r in X.batch_quarantine_summary(spark, d).collect()}
    pages = spark.read.parquet(f"{d}/listing_pages.parquet").dropDuplicates(["fetch_id"])
    for r in pages.groupBy("fetch_date").count().collect():
        assert out[r["fetch_date"]]["n_pages"] == r["count"]
    assert all(row["accepted"] == (row["n_invalid"] == 0) for row in out.values())
    assert any(not row["accepted"] for row in out.values())


def test_staging_publishes_named_views(spark):
    from estatelens.plans import warehouse

    staged = warehouse.stage_listings(spark, sf_dir("odd"))
    assert spark.table("stg_listings").count() == staged.count()
    assert spark.table("stg_postcode_lookup").columns == ["Postcode", "Borough", "Zone", "Outcode"]


def test_input_tables_are_exposed_by_name(spark):
    from estatelens.plans import warehouse

    d = sf_dir("odd")
    names = warehouse.register_input_tables(spark, d, prefix="odd_")
    assert names == ["odd_raw_listings", "odd_postcode_lookup"]
    warehouse.register_input_tables(spark, d, prefix="odd_")
    n_raw = spark.sql("SELECT count(*) FROM odd_raw_listings").first()[0]
    assert n_raw == spark.read.parquet(f"{d}/raw_listings.parquet").count()
    assert spark.table("odd_postcode_lookup").columns == schemas.POSTCODE_LOOKUP_SCHEMA.fieldNames()

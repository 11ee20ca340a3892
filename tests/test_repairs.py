"""Repairs of a stored lake, and its tables by name."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from collections import Counter

from conftest import normalize, sf_dir
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.plans import daily, extraction, incremental, repairs, warehouse
from estatelens.sources import sinks
from estatelens.sources.tables import Tables, read_raw_listings


def lake() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "lake")


def test_valid_rows_of_rejected_days_come_back(spark):
    folder = lake()
    rows = extraction.ingest_listing_pages(spark, sf_dir("odd"), folder)
    accepted = normalize(read_raw_listings(spark, f"{folder}/snapshots").collect())
    names = schemas.RAW_SNAPSHOT_SCHEMA.fieldNames()
    valid = normalize(rows.where("id is not null and Price is not null").select(names).collect())
    got = normalize(repairs.recover_quarantined_days(spark, folder).collect())
    assert got and Counter(got) == Counter(valid) - Counter(accepted)
    assert normalize(read_raw_listings(spark, f"{folder}/snapshots").collect()) == valid
    assert normalize(repairs.recover_quarantined_days(spark, folder).collect()) == got
    assert normalize(read_raw_listings(spark, f"{folder}/snapshots").collect()) == valid


def test_quarantined_text_comes_back_as_it_was(spark):
    # Made up: text that delimited files have trouble with.
    texts = ["", None, " a ", 'q"uote', '"', "\\", 'end\\"', "a\r\nb\n", "\n", "\r", ",", "é\U0001f600", "\\N", "null", "#x", "a\\"]
    day = dt.date(2025, 1, 1)
    rows = spark.createDataFrame([(n, n, text, 5, day) for n, text in enumerate(texts)], "fetch_id long, id long, Description string, Price long, ingest_date date")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in repairs.QUARANTINE_SCHEMA if f.name not in rows.columns]
    folder = lake()
    sinks.quarantine_batch(rows.select("*", *missing).select(repairs.QUARANTINE_SCHEMA.fieldNames()), f"{folder}/quarantine")
    got = {r["id"]: r["Description"] for r in repairs.recover_quarantined_days(spark, folder).collect()}
    assert got == dict(enumerate(texts))
    stored = {r["id"]: r["Description"] for r in read_raw_listings(spark, f"{folder}/snapshots").collect()}
    assert stored == got


def test_station_mart_becomes_the_rebuilt_one(spark):
    folder = lake()
    tables = sf_dir("odd")
    _, stations = daily.lake_marts(spark, folder)
    incremental.load_stations(stations, incremental.staged_with_day(spark, tables), days_source=Tables(spark, tables).raw_listings())
    rebuilt = warehouse.price_to_stations_rows(spark, tables)
    before, after = Counter(normalize(stations.rows().collect())), Counter(normalize(rebuilt.collect()))
    got = {r["Date_Listed"]: tuple(r)[1:] for r in repairs.refresh_station_mart(spark, stations.path, rebuilt).collect()}
    at = schemas.PRICE_TO_STATIONS_COLUMNS.index("Date_Listed")
    want = {}
    for day in {row[at] for row in before | after}:
        old, new = (Counter({r: n for r, n in side.items() if r[at] == day}) for side in (before, after))
        if old != new:
            want[day] = ((old - new).total(), (new - old).total(), new.total())
    assert got == want and any(n[2] == 0 for n in want.values())
    assert Counter(normalize(stations.rows().collect())) == after
    assert repairs.refresh_station_mart(spark, stations.path, rebuilt).count() == 0


def test_lake_is_queryable_by_name_and_follows_daily_runs(spark):
    folder, tables, database = lake(), sf_dir("odd"), f"lake_{os.getpid()}"
    raw = Tables(spark, tables).raw_listings()
    sinks.write_daily_snapshot(raw.where("ingest_date < '2025-03-01'"), f"{folder}/snapshots")
    features = daily.run_daily_update(spark, tables, folder, database)
    table = lambda name: spark.table(f"{database}.{name}")

    def agree():
        history = read_raw_listings(spark, f"{folder}/snapshots")
        assert table("raw_listings").count() == history.count()
        assert table("price_to_features").count() == features.count()
        lookup = Tables(spark, tables).postcode_lookup()
        assert normalize(table("stg_listings").collect()) == normalize(warehouse.staging.stage_listings(history, lookup).collect())
        return {r["name"]: tuple(r)[1:] for r in daily.named_table_sizes(spark, database).collect()}

    first = agree()
    assert first["postcode_lookup"] == ("table", Tables(spark, tables).postcode_lookup().count(), None)
    assert first["stg_listings"][0] == "view" and len(first) == 6
    daily.name_lake_tables(spark, folder, database)
    assert agree() == first
    sinks.write_daily_snapshot(raw.where("ingest_date = '2025-03-05'"), f"{folder}/snapshots")
    features = daily.run_daily_update(spark, tables, folder, database)
    assert agree()["raw_listings"][1] > first["raw_listings"][1]


def test_daily_features_step_reads_only_days_not_loaded(spark):
    folder, tables = lake(), sf_dir("odd")
    raw = Tables(spark, tables).raw_listings()
    sinks.write_daily_snapshot(raw.where("ingest_date < '2025-03-01'"), f"{folder}/snapshots")
    history = read_raw_listings(spark, f"{folder}/snapshots")
    features, _ = daily.lake_marts(spark, folder)
    days = {r[0] for r in history.select("ingest_date").distinct().collect()}
    assert set(daily.days_to_load(history, features)) == days
    daily.run_daily_update(spark, tables, folder)
    history = read_raw_listings(spark, f"{folder}/snapshots")
    assert daily.days_to_load(history, features) == []
    sinks.write_daily_snapshot(raw.where("ingest_date = '2025-03-05'"), f"{folder}/snapshots")
    assert daily.days_to_load(read_raw_listings(spark, f"{folder}/snapshots"), features) == [dt.date(2025, 3, 5)]

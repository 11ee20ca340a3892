"""The daily update, the stored dashboard, listing traces, the page-model
inventory and price effects, each against a plain reading of its inputs."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import Counter

import numpy as np
import pytest
from conftest import sf_dir

from estatelens.functions.json_paths import field_types
from estatelens.operators import effects, marts
from estatelens.plans import daily, extraction, incremental, modeling, reports, warehouse
from estatelens.sources import sinks
from estatelens.sources.tables import Tables
from estatelens.sources.workspace import new_work_dir


@pytest.fixture(scope="module")
def lake(spark):
    """History and marts as stored before the day's pages arrive."""
    tables = sf_dir("odd")
    path = new_work_dir(spark, "lake")
    raw = Tables(spark, tables).raw_listings()
    sinks.write_daily_snapshot(raw, f"{path}/snapshots")
    features, stations = daily.lake_marts(spark, path)
    staged = incremental.staged_with_day(spark, tables)
    incremental.load_features(features, staged, days_source=raw)
    incremental.load_stations(stations, staged, days_source=raw)
    return path


def test_dashboard_pages_match_plain_sums(spark, lake):
    features, stations = daily.lake_marts(spark, lake)
    first, last = dt.date(2025, 3, 1), dt.date(2025, 5, 31)
    within = lambda r: r["Date_Listed"] is not None and first <= r["Date_Listed"] <= last and r["Borough"] is not None
    f, s = ([r for r in mart.rows().collect() if within(r)] for mart in (features, stations))
    sizes = Counter(r["Borough"] for r in f)
    chosen = sorted(sizes, key=lambda b: (-sizes[b], b))[:3]
    f, s = ([r for r in rows if r["Borough"] in chosen] for rows in (f, s))
    groups = {("summary", None, None): f}
    for page, names, rows in (
        ("stations", ["Nearest_station"], s),
        ("leaseholds", ["Lease_Length_Bands", "Service_Charge_Bands"], [r for r in f if r["Tenure_Type"] == "Leasehold"]),
    ):
        for name in names:
            for r in rows:
                groups.setdefault((page, name, r[name]), []).append(r)
    got = {tuple(r)[:3]: r for r in reports.stored_dashboard(spark, features.path, stations.path).collect()}
    assert got.keys() == groups.keys()
    for key, rows in groups.items():
        assert got[key]["n_rows"] == len(rows)
        assert math.isclose(got[key]["mean_price"], sum(r["Price"] for r in rows) / len(rows))


def test_dashboard_reads_only_the_dates_asked_for(spark, lake):
    features, stations = daily.lake_marts(spark, lake)
    out = reports.stored_dashboard(spark, features.path, stations.path, "2025-04-01", "2025-04-02", ["Nowhere"])
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(Date_Listed") == plan.count("FileScan") > 0
    assert [tuple(r) for r in out.collect()] == [("summary", None, None, 0, None, None)]


def test_daily_update_appends_unseen_keys_once(spark, lake):
    tables = sf_dir("odd")
    before = Counter(daily.lake_marts(spark, lake)[0].rows().collect())
    history = {r["ingest_date"] for r in Tables(spark, tables).raw_listings().select("ingest_date").distinct().collect()}
    after = Counter(daily.run_daily_update(spark, tables, lake).collect())
    ingested = extraction.ingest_listing_pages(spark, tables).where("batch_accepted")
    new_days = [r[0] for r in ingested.select("ingest_date").distinct().collect()]
    raw = Tables(spark, tables).raw_listings()
    kept = raw.where(~raw["ingest_date"].isin(new_days)).unionByName(ingested.select(*raw.columns))
    folder = new_work_dir(spark, "expected")
    kept.write.parquet(f"{folder}/raw_listings.parquet")
    Tables(spark, tables).postcode_lookup().write.parquet(f"{folder}/postcode_lookup.parquet")
    keys = {(r["id"], r["Date_Listed"]) for r in before}
    fresh = [r for r in warehouse.price_to_features_rows(spark, folder).collect() if (r["id"], r["Date_Listed"]) not in keys]
    assert after == before + Counter(fresh)
    stored = spark.read.parquet(f"{lake}/snapshots").select("ingest_date").distinct().collect()
    assert {r[0] for r in stored} == history | set(new_days)
    stations = Counter(daily.lake_marts(spark, lake)[1].rows().collect())
    assert Counter(daily.run_daily_update(spark, tables, lake).collect()) == after
    assert Counter(daily.lake_marts(spark, lake)[1].rows().collect()) == stations


def test_traces_match_each_stage(spark):
    tables = sf_dir("odd")
    ids = lambda rows, name="id": {r[0] for r in rows.select(name).collect()} - {None}
    want = {
        "discovered": ids(extraction.discover_listing_links(spark, tables), "listing_id"),
        "accepted": ids(extraction.ingest_listing_pages(spark, tables).where("batch_accepted")),
        "stored": ids(Tables(spark, tables).raw_listings()),
        "staged": ids(warehouse.staged(spark, tables)),
        "in_features": ids(warehouse.price_to_features_rows(spark, tables)),
        "in_stations": ids(warehouse.price_to_stations_rows(spark, tables)),
    }
    rows = daily.trace_listings(spark, tables).collect()
    assert len(rows) == len({r["id"] for r in rows})
    for stage, expected in want.items():
        assert {r["id"] for r in rows if r[stage]} == expected
    assert all(r["fetched"] >= r["valid"] >= r["accepted"] and r["stored"] >= r["staged"] for r in rows)


def test_field_types_of_nested_values():
    assert field_types('{"a":[{"b":1}],"c":null,"":{"d":true}}') == {
        ("", "object"), ("a", "array"), ("a.[]", "object"), ("a.[].b", "number"), ("c", "null"), (".d", "boolean"),
    }


def test_page_inventory_counts_pages(spark):
    tables = sf_dir("odd")
    models = extraction.extract_page_model(spark, tables).selectExpr("fetch_id", "to_json(property_data) j").collect()
    days = {r["fetch_id"]: r["fetch_date"] for r in Tables(spark, tables).listing_pages().select("fetch_id", "fetch_date").collect()}
    seen: dict = {}
    for r in models:
        if r["j"] is not None:
            for field in field_types(r["j"]):
                seen.setdefault(field, []).append(days[r["fetch_id"]])
    got = {(r[0], r[1]): tuple(r)[2:] for r in extraction.page_model_inventory(spark, tables).collect()}
    assert got == {field: (len(x), min(x), max(x)) for field, x in seen.items()}
    assert json.loads('"x"') == "x" and ("", "object") in got


def test_price_effects_match_least_squares_with_borough_columns(spark):
    tables = sf_dir("sf0.01")
    rows = effects.factor_rows(marts.filter_single_dwellings(warehouse.staged(spark, tables))).toPandas()
    boroughs = sorted(rows["Borough"].unique())
    x = np.column_stack([rows[list(effects.FACTORS)].to_numpy(float), *((rows["Borough"] == b).to_numpy(float) for b in boroughs)])
    y = np.log(rows["Price"].to_numpy(float))
    slopes, *_ = np.linalg.lstsq(x, y, rcond=None)
    variance = ((y - x @ slopes) ** 2).sum() / (len(y) - x.shape[1])
    errors = np.sqrt(variance * np.diag(np.linalg.inv(x.T @ x)))
    got = modeling.price_factor_effects(spark, tables).collect()
    assert [r["factor"] for r in got] == list(effects.FACTORS) and {r["n_rows"] for r in got} == {len(y)}
    assert np.allclose([r["coefficient"] for r in got], slopes[:6], rtol=1e-6)
    assert np.allclose([r["std_error"] for r in got], errors[:6], rtol=1e-6)


def test_price_effects_without_unique_slopes_are_null(spark):
    schema = "Borough string, Price bigint, " + ", ".join(f"{x} double" for x in effects.FACTORS)
    same = [("A", 100 + i, float(i), float(i), 1.0, 2.0, 3.0, 4.0) for i in range(20)]
    for rows in (same, []):
        got = effects.price_factor_effects(spark.createDataFrame(rows, schema)).collect()
        assert [tuple(r)[1:] for r in got] == [(len(rows), None, None)] * 6

"""Hot keys and the shuffle fallback of size-checked broadcasts.

Rows here are built for the test: one id, one station and one postcode
each hold a third of all rows."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import normalize, sf_dir

from estatelens import schemas
from estatelens.operators import joins, marts, staging
from estatelens.operators import reports as report_ops
from estatelens.plans import extraction, reports, warehouse


THRESHOLDS = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    """No broadcast anywhere: neither the size-checked hint nor Spark's own."""
    monkeypatch.setattr(joins, "DEFAULT_BROADCAST_BYTES", 0)
    before = {k: spark.conf.get(k, None) for k in THRESHOLDS}
    for k in THRESHOLDS:
        spark.conf.set(k, "-1")
    yield
    for k, v in before.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


FALLBACK_JOBS = [
    warehouse.stage_listings, warehouse.price_to_stations_rows, reports.price_outliers,
    reports.unmatched_postcodes, extraction.links_to_fetch, extraction.listing_validation_report,
]


@pytest.fixture(scope="module")
def broadcast_results(spark):
    return {job.__name__: normalize(job(spark, sf_dir("odd")).collect()) for job in FALLBACK_JOBS}


@pytest.mark.parametrize("job", FALLBACK_JOBS, ids=[j.__name__ for j in FALLBACK_JOBS])
def test_shuffle_fallback_gives_the_same_rows(spark, broadcast_results, no_broadcast, job):
    shuffled = job(spark, sf_dir("odd"))
    assert normalize(shuffled.collect()) == broadcast_results[job.__name__]


def hot_rows(n: int = 3000):
    rows = []
    base = {c: None for c in schemas.RAW_SNAPSHOT_SCHEMA.fieldNames()}
    for i in range(n):
        hot = i % 3 == 0
        r = dict(base)
        r.update(
            id=1 if hot else 1000 + i, Property_Link=f"https://homes.example/properties/{1000 + i}",
            Outcode="HOT" if hot else f"O{i % 50}", Incode="1AA", Price=100_000 + i,
            Date=(dt.date(2025, 1, 1) + dt.timedelta(days=i % 90)).isoformat(), Bedrooms=float(i % 5),
            Property_Type="Flat", Nearest_Station="Hot Junction" if hot else f"S{i % 40}",
            Distance_From_Nearest_Station_Miles=0.1, Second_Nearest_Station="Far",
            Distance_From_Second_Nearest_Station_Miles=0.5, Third_Nearest_Station="Farther",
            Distance_From_Third_Nearest_Station_Miles=0.9, ingest_date=dt.date(2025, 4, 1 + i % 20),
        )
        rows.append(tuple(r[c] for c in schemas.RAW_SNAPSHOT_SCHEMA.fieldNames()))
    return rows


def test_hot_id_station_and_postcode(spark):
    check_hot_rows(spark)


def test_hot_id_station_and_postcode_without_broadcast(spark, no_broadcast):
    check_hot_rows(spark)


def check_hot_rows(spark):
    rows = hot_rows()
    raw = spark.createDataFrame(rows, schemas.RAW_SNAPSHOT_SCHEMA).repartition(8)
    lookup_rows = [("HOT 1AA", "Yes", "Hotborough", "1", "H", "HOT")] + [
        (f"O{i} 1AA", "Yes", f"B{i % 7}", "2", "O", f"O{i}") for i in range(50)
    ]
    lookup = spark.createDataFrame(lookup_rows, schemas.POSTCODE_LOOKUP_SCHEMA)
    stg = staging.stage_listings(raw, lookup)
    assert stg.count() == len(rows)
    latest = {r["id"]: r for r in marts.latest_listing(stg).collect()}
    hot = [r for r in rows if r[0] == 1]
    newest = max(hot, key=lambda r: (r[7], -r[5]))
    assert (str(latest[1]["Date_Listed"]), latest[1]["Price"]) == (newest[7], newest[5])
    support = {r["Nearest_station"]: r["n_listings"] for r in marts.station_support(marts.latest_listing(stg)).collect()}
    expected = {}
    for i, r in latest.items():
        expected[r["Nearest_station"]] = expected.get(r["Nearest_station"], 0) + 1
    assert support == {k: v for k, v in expected.items() if v >= 5}
    by_borough = {r["Borough"]: r["n_rows"] for r in report_ops.price_by_borough(marts.price_to_features(stg)).collect()}
    assert by_borough["Hotborough"] == sum(1 for r in rows if r[3] == "HOT" and r[10] < 12)

"""Dashboard reports over a few rows whose results are worked out by hand:
a null group, a repeated row and values on the edge of a band. All rows are
made up for the test."""

from __future__ import annotations

import datetime as dt

import pytest
from conftest import normalize

from estatelens import schemas
from estatelens.plans import extraction
from estatelens.operators import reports

MAY, JUNE = dt.date(2025, 5, 31), dt.date(2025, 6, 1)


def feature_row(id, borough, day, price, per_bedroom, tenure, kind, agent, size, charge):
    return (id, borough, day, price, per_bedroom, tenure, kind, agent, 2.0, 1.0, 90.0, size, charge, "L", "S", "C")


FEATURES = [
    feature_row(1, "A", MAY, 100, 50, "Leasehold", "Flat", "X", 10.0, 8.0),
    feature_row(1, "A", MAY, 100, 50, "Leasehold", "Flat", "X", 10.0, 8.0),
    feature_row(2, "A", JUNE, 400, 100, "Freehold", None, "Y", 0.0, None),
    feature_row(3, None, None, 600, 300, "Leasehold", "Flat", None, None, None),
]
STATIONS = [
    (1, MAY, 100, 50, "P", "A", "N", 0.25, 1.0),
    (1, MAY, 100, 50, "P", "A", "N", 0.25, 1.0),
    (2, JUNE, 400, 100, "P", "A", "N", 0.5, 4.0),
    (3, None, 600, 300, "P", None, None, 0.2, 3.0),
]
EXPECTED = {
    "market_summary": [(4, 3, 300.0, 100, 600, 125.0)],
    "leasehold_report": [("L", "C", 3, 800 / 3, 8.0)],
    "price_by_borough": [("A", 3, 2, 200.0, 200 / 3), (None, 1, 1, 600.0, 300.0)],
    "daily_listing_trend": [(MAY, 2, 1, 100.0), (JUNE, 1, 1, 400.0)],
    "price_per_sqm_by_borough": [("A", 2, 10.0)],
    "top_agents_by_borough": [("A", 1, "X", 1), ("A", 2, "Y", 1)],
    "price_by_borough_and_type": [("A", "Flat", 2, 100.0, 50.0), ("A", None, 1, 400.0, 100.0), (None, "Flat", 1, 600.0, 300.0)],
    "listings_by_day_and_borough": [(MAY, "A", 1, 100.0), (JUNE, "A", 1, 400.0)],
    "price_by_feature": [
        ("Lease_Length_Bands", "L", 4, 300.0, 125.0), ("Size_Sqm_Bands", "S", 4, 300.0, 125.0),
        ("Service_Charge_Bands", "C", 4, 300.0, 125.0), ("Tenure_Type", "Leasehold", 3, 800 / 3, 400 / 3),
        ("Tenure_Type", "Freehold", 1, 400.0, 100.0), ("Property_Type", "Flat", 3, 800 / 3, 400 / 3),
        ("Property_Type", None, 1, 400.0, 100.0),
    ],
    "price_by_station": [("N", 3, 200.0, 200 / 3, 1 / 3, 2.0), (None, 1, 600.0, 300.0, 0.2, 3.0)],
    "price_by_distance_band": [(0.0, 1, 600.0, 300.0), (0.25, 2, 100.0, 50.0), (0.5, 1, 400.0, 100.0)],
    "station_distance_price_slope": [("N", 3, 1200.0, -200.0)],
}
ON_STATIONS = ("price_by_station", "price_by_distance_band", "station_distance_price_slope")


@pytest.mark.parametrize("name", EXPECTED)
def test_report(spark, name):
    if name in ON_STATIONS:
        mart = spark.createDataFrame(STATIONS, schemas.PRICE_TO_STATIONS_SCHEMA)
    else:
        mart = spark.createDataFrame(FEATURES, schemas.PRICE_TO_FEATURES_SCHEMA)
    assert normalize(getattr(reports, name)(mart).collect()) == normalize(EXPECTED[name])


def test_shared_filters(spark):
    mart = spark.createDataFrame(FEATURES, schemas.PRICE_TO_FEATURES_SCHEMA)
    assert [r["id"] for r in reports.filter_report(mart, MAY, MAY, ["A"]).collect()] == [1, 1]
    assert reports.filter_report(mart).count() == 4
    assert reports.busiest_boroughs(mart) == ["A"]


def test_ingestion_replaces_only_its_own_days(spark, tmp_path):
    def ingest(name, fetches):
        model = '{"propertyData": {"prices": {"primaryPrice": "£%d"}}}'
        rows = [(i, "https://homes.example/properties/1234567", day, None,
                 f"<script>PAGE_MODEL = {model % price}</script>") for i, day, price in fetches]
        folder = str(tmp_path / name)
        spark.createDataFrame(rows, schemas.LISTING_PAGES_SCHEMA).write.parquet(f"{folder}/listing_pages.parquet")
        extraction.ingest_listing_pages(spark, folder, str(tmp_path / "lake"))

    ingest("first", [(1, MAY, 100), (2, JUNE, 200)])
    ingest("second", [(3, JUNE, 300)])
    stored = spark.read.parquet(str(tmp_path / "lake" / "snapshots")).select("ingest_date", "Price").collect()
    assert sorted(tuple(r) for r in stored) == [(MAY, 100), (JUNE, 300)]

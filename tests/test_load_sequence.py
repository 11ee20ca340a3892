"""The incremental load sequence on hand-built days, for both marts, loaded
day by day and caught up in one pass."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import types as T

from estatelens import schemas
from estatelens.plans import incremental as I

D1, D5, D6, D9 = dt.date(2025, 3, 1), dt.date(2025, 3, 5), dt.date(2025, 3, 6), dt.date(2025, 3, 9)


def day(n: int) -> dt.date:
    return dt.date(2025, 4, n)


def row(ingest: int, i: int, date, price: int, station: str = "A") -> dict:
    return {
        "id": i, "Date_Listed": date, "Price": price, "Price_per_Bedroom": price, "Postcode": "N1 1AA",
        "Borough": "Camden", "Bedrooms": 1.0, "Property_Type": "Flat",
        "Nearest_Station": station, "Distance_From_Nearest_Station_Miles": 0.1,
        "Second_Nearest_Station": "B", "Distance_From_Second_Nearest_Station_Miles": 0.5,
        "Third_Nearest_Station": "C", "Distance_From_Third_Nearest_Station_Miles": 0.9,
        "ingest_date": day(ingest),
    }


DAYS = [
    # day 1: two ids, one of them stored twice (the same key twice)
    [row(1, 1, D1, 100), row(1, 1, D1, 100), row(1, 2, D1, 100)],
    # day 2: the same observations again
    [row(2, 1, D1, 100), row(2, 2, D1, 100)],
    # day 3: a loaded key with a new, lower price
    [row(3, 1, D1, 90)],
    # day 4: two more ids at station A (four in all)
    [row(4, 3, D1, 100), row(4, 4, D1, 100)],
    # day 5: a fifth id: station A reaches five properties
    [row(5, 5, D5, 100)],
    # day 6: a later version of id 1
    [row(6, 1, D6, 80)],
    # day 7: a property without a listing date
    [row(7, 6, None, 70)],
    # day 8: the undated property again, and a new dated one
    [row(8, 6, None, 60), row(8, 7, D9, 100)],
]

EXPECTED_FEATURES = sorted([
    (1, D1, 100), (1, D1, 100), (2, D1, 100), (3, D1, 100), (4, D1, 100), (5, D5, 100), (1, D6, 80),
    (6, None, 70), (7, D9, 100),
], key=str)
EXPECTED_STATIONS = sorted([
    (1, D1, 90), (2, D1, 100), (3, D1, 100), (4, D1, 100), (5, D5, 100), (1, D6, 80), (6, None, 70),
    (7, D9, 100),
], key=str)


def staged(spark, days):
    fields = schemas.STAGED_LISTING_FIELDS + [("ingest_date", T.DateType())]
    schema = T.StructType([T.StructField(n, t) for n, t in fields])
    rows = [tuple(r.get(n) for n, _ in fields) for d in days for r in d]
    return spark.createDataFrame(rows, schema)


def target(spark, schema):
    return I.MartTarget(spark, os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "t"), schema)


def keyed(df):
    return sorted(((r["id"], r["Date_Listed"], r["Price"]) for r in df.collect()), key=str)


@pytest.mark.parametrize("day_by_day", [True, False])
def test_features_load_sequence(spark, day_by_day):
    t = target(spark, schemas.PRICE_TO_FEATURES_SCHEMA)
    I.load_features(t, staged(spark, DAYS[:2]), day_by_day=day_by_day)
    assert keyed(t.rows()) == sorted([(1, D1, 100), (1, D1, 100), (2, D1, 100)], key=str)
    I.load_features(t, staged(spark, DAYS), day_by_day=day_by_day)
    assert keyed(t.rows()) == EXPECTED_FEATURES
    I.load_features(t, staged(spark, DAYS), day_by_day=day_by_day)
    assert keyed(t.rows()) == EXPECTED_FEATURES


@pytest.mark.parametrize("day_by_day", [True, False])
def test_stations_load_sequence(spark, day_by_day):
    t = target(spark, schemas.PRICE_TO_STATIONS_SCHEMA)
    I.load_stations(t, staged(spark, DAYS[:4]), day_by_day=day_by_day)
    assert t.rows().count() == 0
    I.load_stations(t, staged(spark, DAYS), day_by_day=day_by_day)
    got = keyed(t.rows())
    assert got == EXPECTED_STATIONS
    partitions = {r["Date_Listed"] for r in t.rows().collect()}
    assert D1 in partitions and None in partitions

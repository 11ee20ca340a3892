"""Edge cases of the listing rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens import schemas
from estatelens.functions import listing_columns as lc
from estatelens.operators import marts, staging


def one_col(spark, values, type_="double", name="x"):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(name, T.DataType.fromDDL(type_))]))


def test_lease_bands(spark):
    df = one_col(spark, [19.0, 20.0, 239.0, 240.0, 259.0, 260.0, 999.0, None], name="Lease_Length_Years")
    got = [r[0] for r in df.select(lc.lease_length_band()).collect()]
    assert got == ["1 - 20", "21 - 40", "221 - 240", None, None, "240+", "240+", None]


def test_size_bands(spark):
    df = one_col(spark, [0.0, 300.0, 319.9, 320.0, None], name="Size_Sqm")
    got = [r[0] for r in df.select(lc.size_band()).collect()]
    assert got == ["1 - 20", "301 - 320", "301 - 320", None, None]


def test_service_charge_bands(spark):
    df = one_col(spark, [0.0, 0.5, 1000.0, 11999.0, 12000.0, 12999.0, 13000.0, None], name="Service_Charge")
    got = [r[0] for r in df.select(lc.service_charge_band()).collect()]
    assert got == ["0", "1 - 1000", "1001 - 2000", "11001 - 12000", None, None, "12000+", None]


def test_price_per_bedroom(spark):
    schema = "Price bigint, Bedrooms double"
    df = spark.createDataFrame([(500001, 2.0), (300000, 0.0), (300000, None), (100, -1.0)], schema)
    assert [r[0] for r in df.select(lc.price_per_bedroom()).collect()] == [250001, 300000, 300000, 100]


def test_full_postcode_keeps_null(spark):
    df = spark.createDataFrame([("N1", "1AA"), ("N1", None), (None, "1AA")], "Outcode string, Incode string")
    assert [r[0] for r in df.select(lc.full_postcode()).collect()] == ["N1 1AA", None, None]


def _stations(spark, rows):
    schema = f"{lc.DIST_1} double, {lc.DIST_2} double, {lc.DIST_3} double"
    return spark.createDataFrame(rows, schema).select(lc.nearest_slot().alias("slot"))


def test_nearest_slot_minimum_and_ties(spark):
    rows = [
        (0.1, 0.2, 0.3), (0.2, 0.1, 0.3), (0.3, 0.2, 0.1),
        (0.1, 0.1, 0.3), (0.1, 0.2, 0.1), (0.2, 0.1, 0.1), (0.1, 0.1, 0.1),
        (None, 0.1, 0.9), (0.1, 0.2, None),
    ]
    assert [r[0] for r in _stations(spark, rows).collect()] == [1, 2, 3, 1, 3, 3, 3, 3, 3]


def staged_rows(spark, rows):
    """Staged listings from (id, date, price, station, d1, d2, d3) tuples."""
    base = {c: None for c in schemas.STAGED_LISTING_COLUMNS}
    out = []
    for i, date, price, station, d1, d2, d3 in rows:
        r = dict(base)
        r.update(id=i, Date_Listed=date, Price=price, Price_per_Bedroom=price, Postcode="N1 1AA",
                 Borough="Camden", Nearest_Station=station, Second_Nearest_Station="Far",
                 Third_Nearest_Station=station, Bedrooms=1.0, Property_Type="Flat")
        r[lc.DIST_1], r[lc.DIST_2], r[lc.DIST_3] = d1, d2, d3
        out.append(tuple(r[c] for c in schemas.STAGED_LISTING_COLUMNS))
    schema = T.StructType([T.StructField(n, t) for n, t in schemas.STAGED_LISTING_FIELDS])
    return spark.createDataFrame(out, schema)


D = dt.date(2025, 3, 1)


def test_support_needs_five_properties(spark):
    four = staged_rows(spark, [(i, D, 100, "A", 0.1, 0.5, 0.9) for i in range(4)])
    assert marts.price_to_stations(four).count() == 0
    five = staged_rows(spark, [(i, D, 100, "A", 0.1, 0.5, 0.9) for i in range(5)])
    assert marts.price_to_stations(five).count() == 5
    versions = staged_rows(spark, [(1, D + dt.timedelta(days=i), 100, "A", 0.1, 0.5, 0.9) for i in range(5)])
    assert marts.price_to_stations(versions).count() == 0


def test_support_counts_rows_dropped_later(spark):
    # Four complete ids plus one whose slot-1 distance is missing: slot 3
    # is chosen (same station), it counts toward support, then drops out.
    rows = [(i, D, 100, "A", 0.1, 0.5, 0.9) for i in range(4)] + [(9, D, 100, "A", None, 0.5, 0.9)]
    out = marts.price_to_stations(staged_rows(spark, rows))
    assert sorted(r["id"] for r in out.collect()) == [0, 1, 2, 3]


def test_incomplete_latest_version_removes_property(spark):
    rows = [(i, D, 100, "A", 0.1, 0.5, 0.9) for i in range(5)]
    rows.append((0, D + dt.timedelta(days=1), 90, "A", 0.1, None, 0.9))
    out = marts.price_to_stations(staged_rows(spark, rows))
    assert sorted(r["id"] for r in out.collect()) == [1, 2, 3, 4]


def test_latest_ties_break_on_price_and_null_dates_rank_last(spark):
    rows = [(1, D, 200, "A", 0.1, 0.5, 0.9), (1, D, 150, "A", 0.1, 0.5, 0.9), (1, None, 10, "A", 0.1, 0.5, 0.9)]
    latest = marts.latest_listing(staged_rows(spark, rows)).collect()
    assert [(r["Date_Listed"], r["Price"]) for r in latest] == [(D, 150)]


def test_latest_ignores_input_order(spark):
    rows = [(i % 7, D + dt.timedelta(days=i % 5), 1000 - i, "A", 0.1 * (i % 3), 0.5, 0.9) for i in range(40)]
    a = marts.latest_listing(staged_rows(spark, rows)).collect()
    b = marts.latest_listing(staged_rows(spark, list(reversed(rows))).repartition(5)).collect()
    assert sorted(a) == sorted(b)


def test_single_dwelling_filter(spark):
    schema = "Bedrooms double, Property_Type string"
    df = spark.createDataFrame(
        [(11.0, "Flat"), (12.0, "Flat"), (None, "Flat"), (1.0, "N/A"), (1.0, "Block of Apartments"), (1.0, None)],
        schema,
    )
    got = marts.filter_single_dwellings(df).collect()
    assert [(r[0], r[1]) for r in got] == [(11.0, "Flat"), (1.0, "N/A")]


def test_borough_join_rules(spark):
    raw_schema = schemas.RAW_SNAPSHOT_SCHEMA
    base = {c: None for c in raw_schema.fieldNames()}

    def raw(i, out, inc):
        r = dict(base, id=i, Property_Link="x", Price=1, Outcode=out, Incode=inc, ingest_date=D)
        return tuple(r[c] for c in raw_schema.fieldNames())

    raws = spark.createDataFrame(
        [raw(1, "N1", "1AA"), raw(2, "N1", "1aa"), raw(3, "N1", None), raw(4, "N2", "2BB"), raw(5, "N9", "9ZZ")],
        raw_schema,
    )
    lookup = spark.createDataFrame(
        [("N1 1AA", "Yes", "Camden", "1", "N", "N1"), ("N2 2BB", "No", "Hackney", "2", "N", "N2"),
         ("N2 2BB", "Yes", "Islington", "2", "N", "N2")],
        schemas.POSTCODE_LOOKUP_SCHEMA,
    )
    got = staging.stage_listings(raws, lookup).select("id", "Borough").collect()
    assert sorted((r[0], r[1]) for r in got) == [(1, "Camden"), (4, "Hackney"), (4, "Islington")]


def test_enforce_schema_reports_violations(spark):
    df = spark.createDataFrame([("1", "5", "x"), (None, "abc", "y")], "id string, Price string, Address string")
    out = schemas.enforce_schema(df).select("id", "Price", "_errors").collect()
    assert out[0]["id"] == 1 and out[0]["Price"] == 5 and "Outcode" in out[0]["_errors"]
    assert {"id", "Price"} <= set(out[1]["_errors"]) and "Address" not in out[1]["_errors"]


def test_date_listed_parses_iso_only(spark):
    df = spark.createDataFrame([("2025-02-05",), (None,), ("05/02/2025",)], "Date string")
    assert [r[0] for r in df.select(lc.date_listed()).collect()] == [dt.date(2025, 2, 5), None, None]


def test_floor_bucket_is_whole_number(spark):
    df = one_col(spark, [20.0, 39.99, -0.5])
    assert [r[0] for r in df.select(lc.floor_bucket("x", 20)).collect()] == [20, 20, -20]
    assert df.select(lc.floor_bucket("x", 20)).schema[0].dataType == T.LongType()


def test_total_distance_rounds_to_two_places(spark):
    df = spark.createDataFrame([(0.111, 0.222, 0.333)], f"{lc.DIST_1} double, {lc.DIST_2} double, {lc.DIST_3} double")
    assert df.select(lc.total_station_distance()).first()[0] == 0.67
    assert df.select(F.lit(1)).count() == 1

"""Page text and loads that once ended a job or changed its result."""

from __future__ import annotations

import tempfile

import pytest
from conftest import normalize, sf_dir
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.functions import page_fields as PF
from estatelens.functions.html import parse_listing_page, parse_result_page
from estatelens.functions.json_paths import json_fields
from estatelens.plans import incremental
from estatelens.sources import sinks
from estatelens.sources.tables import read_postcode_lookup


@pytest.mark.parametrize(
    "member",
    ['{"a": 1e999}', '{"a": "\\ud83d"}', '{"a": 0.12345678901234567890123}', "[1, 2]", "null", '{"a": {"b": []}}'],
)
def test_model_is_the_pages_own_text(spark, member):
    # Invented pages.
    page = f'<script>PAGE_MODEL = {{"x": 1, "propertyData": {member}, "y": "}}"}}</script>'
    assert parse_listing_page(page)[1] == member
    row = spark.createDataFrame([(member,)], "m string").select(PF.parse_model("m").isNotNull()).first()
    assert row[0]


@pytest.mark.parametrize("text", ['{"propertyData": 1} x', '{"propertyData": NaN}', '{"propertyData": 1,}', '{"propertyData"', "[]", '{"b": 1}'])
def test_other_model_text_is_no_model(text):
    assert parse_listing_page(f"<script>PAGE_MODEL = {text}</script>")[1] is None


def test_last_of_repeated_names_counts(spark):
    found = parse_listing_page('<script>PAGE_MODEL = {"propertyData": {"a": 1, "a": 2}}</script>')[1]
    assert spark.createDataFrame([(found,)], "m string").select(PF.vget(PF.parse_model("m"), "$.a", "int")).first()[0] == 2


def test_numbers_in_text(spark):
    def lease(value):
        model = f'{{"tenure": {{"yearsRemainingOnLease": {value}}}}}'
        return spark.createDataFrame([(model,)], "m string").select(PF.lease_length(PF.parse_model("m"))).first()[0]

    assert [lease(x) for x in ('"99d"', '"NaN"', '"Infinity"', '"x"', '"0"', "0", "null")] == [None] * 7
    assert [lease(x) for x in ('"99"', "99", '" 99.5 "', "9.9e1")] == [99.0, 99.0, 99.5, 99.0]
    prices = spark.createDataFrame([("£1,000",), ("£1,000\n",)], "t string").select(PF.parse_price(F.col("t"))).collect()
    assert [r[0] for r in prices] == [1000, None]


def test_numbers_keep_their_digits_where_names_repeat(spark):
    # Made up: repeated names inside and outside the model, a long decimal and a number beyond any double.
    inner = '{"a": 0.12345678901234567890123, "b": [1e999, 7, "x", null], "c": 1, "c": {"d": 2, "d": 3.50}}'
    found = parse_listing_page(f'<script>PAGE_MODEL = {{"propertyData": {inner}, "y": {{"z": 1, "z": 2}}}}</script>')[1]
    assert found == '{"a": 0.12345678901234567890123, "b": [1e999, 7, "x", null], "c": {"d": 3.50}}'
    kinds = spark.createDataFrame([(found,)], "m string").select(json_fields("m").alias("f"), PF.parse_model("m").isNotNull()).first()
    assert kinds[1] and {(f["path"], f["json_type"]) for f in kinds["f"]} == {
        ("", "object"), ("a", "number"), ("b", "array"), ("b.[]", "number"), ("b.[]", "string"), ("b.[]", "null"),
        ("c", "object"), ("c.d", "number"),
    }


@pytest.mark.parametrize("value,want", [('"NaN"', None), ('"2d"', None), ('"Infinity"', None), ('"2"', 2.0), ("2.5", 2.5), ("true", None)])
def test_rooms_sizes_and_distances_are_numbers_or_null(spark, value, want):
    model = (f'{{"bedrooms": {value}, "bathrooms": {value}, "sizings": [{{"unit": "sqm", "minimumSize": {value}}}], '
             f'"nearestStations": [{{"name": "S", "distance": {value}}}]}}')
    v = PF.parse_model("m")
    fields = [PF.bedrooms(v), PF.bathrooms(v), PF.size_sqm(v), PF.station_slot(v, 0)[1]]
    assert list(spark.createDataFrame([(model,)], "m string").select(*fields).first()) == [want] * 4


def test_cards_in_cards_and_first_links():
    card, link = '<div class="result-card is-list">', 'class="card-price-link card-sale-price"'
    html = f'{card}<div><a {link}></a></div><a {link} href="/a"></a></div>{card}{card}<a {link} href="/b"></a></div></div>{card}</div>'
    assert parse_result_page(html)[1] == [None, "/b", "/b", None]


def test_published_lookup_keeps_every_text(spark):
    rows = [("A 1", "Yes", None, "", "\\N", '"'), ("", None, "\\N", " x ", "a,b", ""), ("\u0001", "\u0001\u0002", "\u0002", None, "\u0001\u0001", " ")]
    lookup = spark.createDataFrame(rows, schemas.POSTCODE_LOOKUP_SCHEMA)
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/lookup"
    sinks.publish_lookup(lookup, path)
    assert normalize(read_postcode_lookup(spark, path, "csv").collect()) == normalize(rows)


@pytest.mark.parametrize("day_by_day", [False, True])
def test_load_stopped_before_its_log_entry_adds_nothing_twice(spark, day_by_day):
    raw_rows = incremental.staged_with_day(spark, sf_dir("odd"))
    days = sorted(r[0] for r in raw_rows.select("ingest_date").distinct().collect())[:3]
    staged = raw_rows.where(F.col("ingest_date").isin(days))
    for load, schema in (
        (incremental.load_features, schemas.PRICE_TO_FEATURES_SCHEMA),
        (incremental.load_stations, schemas.PRICE_TO_STATIONS_SCHEMA),
    ):
        root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
        whole = incremental.MartTarget(spark, f"{root}/whole", schema)
        load(whole, staged)
        stopped = incremental.MartTarget(spark, f"{root}/stopped", schema)
        sinks.write_partitioned_mart(whole.rows(), stopped.path, mode="append")
        load(stopped, staged, day_by_day=day_by_day)
        assert normalize(stopped.rows().collect()) == normalize(whole.rows().collect())

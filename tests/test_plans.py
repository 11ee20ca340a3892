"""Physical plan checks: filters reach the Parquet scan, stored marts are
pruned by date partition, the latest-listing window gets a partial top-1
before its shuffle, no Python runs outside the HTML pass, and no query
plans a cartesian product or a nested-loop join."""

from __future__ import annotations

import contextlib
import io
import os
import re
import tempfile

import pytest
from conftest import sf_dir

from estatelens.plans import extraction, reports, warehouse
from estatelens.sources import sinks


def plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


JVM_ONLY = [
    warehouse.stage_listings, warehouse.latest_listing, warehouse.station_support,
    warehouse.price_to_features_rows, warehouse.price_to_stations_rows,
    reports.price_by_feature, reports.price_by_borough, reports.top_agents_by_borough,
    reports.price_outliers, reports.price_reduction_history, reports.reductions_by_borough,
    reports.days_on_market, reports.unmatched_postcodes, reports.distinct_snapshot_rows,
    reports.approx_price_quantiles_by_borough, reports.station_distance_price_slope,
    reports.listing_versions, reports.station_support_history, reports.stale_listings,
    reports.agent_reduction_rates, reports.keyword_listing_search,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_and_no_nested_loops(spark, job):
    text = plan(job(spark, sf_dir("sf0.01")))
    for op in ("ArrowEvalPython", "BatchEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert op not in text, op


PAGE_JOBS = [
    extraction.listing_identity_fields, extraction.listing_price_and_date, extraction.listing_station_fields,
    extraction.listing_rooms_and_size, extraction.listing_costs_and_lease, extraction.listing_description,
    extraction.extract_page_model, extraction.listing_validation_report,
]


@pytest.mark.parametrize("job", PAGE_JOBS, ids=[j.__name__ for j in PAGE_JOBS])
def test_pages_are_read_and_parsed_once(spark, job):
    text = plan(job(spark, sf_dir("sf0.01")))
    assert len(re.findall(r"ReadSchema: .*html", text)) == 1
    assert text.count("BatchEvalPython (") == 1
    assert "ArrowEvalPython" not in text and "Join" not in text
    # Only parsed columns are shuffled.
    assert all("html" not in line for line in re.findall(r"Exchange\n(?:.*\n)?Input.*", text))


def test_mart_filters_reach_the_scan(spark):
    text = plan(warehouse.price_to_features_rows(spark, sf_dir("sf0.01")))
    assert "LessThan(Bedrooms,12.0)" in text
    assert "IsNotNull(Incode)" in text
    assert "Description" not in text.split("ReadSchema")[1].split("\n")[0]


def test_lookup_is_broadcast(spark):
    text = plan(warehouse.stage_listings(spark, sf_dir("sf0.01")))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_latest_listing_limits_before_the_shuffle(spark):
    text = plan(warehouse.latest_listing(spark, sf_dir("sf0.01")))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_report_dates_prune_stored_partitions(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "mart")
    sinks.write_partitioned_mart(warehouse.price_to_features_rows(spark, sf_dir("sf0.01")), path)
    text = plan(reports.stored_mart_report(spark, "price_by_borough", path, "2025-03-01", "2025-05-31", ["A"]))
    pruning = re.search(r"PartitionFilters: \[(.*)\]", text).group(1)
    assert re.search(r"Date_Listed#\d+ >= 2025-03-01", pruning)
    assert re.search(r"Date_Listed#\d+ <= 2025-05-31", pruning)
    assert "EqualTo(Borough,A)" in text

"""Every query whose result SQL can state is compared with DuckDB over the
same tables: the sf0.01 tables and the small tables with nulls, repeated
rows and repeated keys."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, sf_dir

from estatelens.plans import incremental, reports, warehouse
from estatelens.streaming import jobs as streaming

CASES = [
    ("stage_listings", warehouse.stage_listings, warehouse.STAGED_LISTINGS_SQL),
    ("build_price_to_features", warehouse.build_price_to_features, warehouse.PRICE_TO_FEATURES_SQL),
    ("build_price_to_stations", warehouse.build_price_to_stations, warehouse.PRICE_TO_STATIONS_SQL),
    ("latest_listing", warehouse.latest_listing, warehouse.LATEST_LISTING_SQL),
    ("station_support", warehouse.station_support, warehouse.STATION_SUPPORT_SQL),
    ("load_price_to_features_daily", incremental.load_price_to_features_daily,
     incremental.LOADED_PRICE_TO_FEATURES_SQL),
    ("stream_load_price_to_features", streaming.stream_load_price_to_features,
     incremental.LOADED_PRICE_TO_FEATURES_SQL),
    ("publish_postcode_lookup", incremental.publish_postcode_lookup, incremental.PUBLISHED_LOOKUP_SQL),
] + [
    (name, getattr(reports, name), getattr(reports, name.upper() + "_SQL"))
    for name in (
        "filter_report", "price_by_feature", "price_by_station", "market_summary", "leasehold_report",
        "price_by_borough", "daily_listing_trend", "price_per_sqm_by_borough", "price_by_distance_band",
        "top_agents_by_borough", "price_by_zone", "price_by_borough_and_type",
        "listings_by_day_and_borough", "station_distance_price_slope", "price_outliers",
        "price_reduction_history", "reductions_by_borough", "days_on_market", "late_observations",
        "distinct_snapshot_rows", "snapshot_row_counts", "unmatched_postcodes", "lookup_key_conflicts",
        "keyword_listing_search", "listing_versions", "stale_listings", "agent_reduction_rates",
        "listing_price_per_sqm_trend",
    )
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb_sql(spark, tables, name, job, sql):
    d = sf_dir(tables)
    assert_same_rows(job(spark, d), sql, d, rel=1e-6)


@pytest.mark.parametrize("n_keywords,block_bytes", [(10, 1 << 20), (10_000, 1 << 20), (10_000, 100_000)])
def test_keyword_search_counts_like_plain_python(spark, n_keywords, block_bytes):
    import random

    import pyarrow.parquet as pq

    from estatelens import schemas
    from estatelens.operators import quality
    from estatelens.sources.tables import Tables

    d = sf_dir("odd")
    raw_rows = pq.read_table(f"{d}/raw_listings.parquet", columns=["id", "Description"]).to_pylist()
    texts = [r["Description"] for r in raw_rows if r["Description"]]
    rng = random.Random(7)
    # Made-up search keywords: pieces of stored descriptions, some upper-cased,
    # padded or with the special characters searches may carry.
    words = set()
    while len(words) < n_keywords:
        t = rng.choice(texts)
        i = rng.randrange(len(t))
        w = t[i:i + rng.randint(1, 30)]
        words.add(rng.choice([w, w.upper(), f"  {w} ", w + "^", "*" + w]))
    searches = spark.createDataFrame(
        [(n, None, "L", "", None, w, None) for n, w in enumerate(sorted(words))], schemas.SEARCHES_SCHEMA
    )
    raw = Tables(spark, d).raw_listings()
    found = quality.keyword_listing_search(searches, raw, block_bytes).collect()
    assert len(found) == len({w for w in words if w.strip()})
    for _, keyword, n in rng.sample(found, min(len(found), 300)):
        k = keyword.strip().lower()
        assert n == len({r["id"] for r in raw_rows if r["Description"] and k in r["Description"].lower()})

"""Property identity groups against union-find, the price model's held-out
accuracy, and the error bounds of the sketch-based reports."""

from __future__ import annotations

import math
import re

import pyarrow.parquet as pq
import pytest
from conftest import duck, sf_dir
from pyspark.sql import functions as F

from estatelens.operators import identity, model
from estatelens.plans import identity as identity_plans
from estatelens.plans import modeling
from estatelens.plans import reports as R
from estatelens.plans.warehouse import LATEST_LISTING_SQL, STAGED_LISTINGS_SQL


def union_find_groups(raw_rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    keys = {}
    for r in raw_rows:
        find(r["id"])
        if r["Outcode"] is not None and r["Incode"] is not None and r["Address"] is not None:
            k = ("a", r["Outcode"] + " " + r["Incode"], re.sub(r"\s+", " ", r["Address"].lower()).strip())
            keys.setdefault(k, []).append(r["id"])
        if r["Description"] is not None and len(r["Description"]) >= 200:
            keys.setdefault(("d", r["Description"]), []).append(r["id"])
    for ids in keys.values():
        for i in ids[1:]:
            ra, rb = find(ids[0]), find(i)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), []).append(x)
    return {x: (min(c), len(c)) for c in comps.values() for x in c}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_identity_groups_match_union_find(spark, tables):
    d = sf_dir(tables)
    want = union_find_groups(pq.read_table(f"{d}/raw_listings.parquet").to_pylist())
    got = {r["id"]: (r["group_id"], r["group_size"]) for r in identity_plans.property_identity_groups(spark, d).collect()}
    assert got == want


def test_components_follow_long_chains(spark):
    n = 300
    edges = spark.createDataFrame([(i, i + 1) for i in range(n - 1)] + [(1000, 1001)], "src long, dst long")
    nodes = spark.createDataFrame([(i,) for i in list(range(n)) + [1000, 1001, 2000]], "id long")
    comps = {r["id"]: r["component"] for r in identity.connected_components(nodes, edges).collect()}
    assert all(comps[i] == 0 for i in range(n))
    assert comps[1001] == 1000 and comps[2000] == 2000


def test_price_model_beats_the_mean_on_held_out_listings(spark):
    listings = modeling.current_listings(spark, sf_dir("sf0.01")).where(F.col("Price") > 0).cache()
    held_out = F.abs(F.xxhash64("id")) % 5 == 0
    fitted = model.fit_price_model(listings.where(~held_out))
    test = model.estimate_prices(fitted, listings.where(held_out)).collect()
    logs = [(math.log(r["Price"]), math.log(max(r["estimated_price"], 1))) for r in test]
    mean = sum(a for a, _ in logs) / len(logs)
    sse = sum((a - b) ** 2 for a, b in logs)
    sst = sum((a - mean) ** 2 for a, _ in logs)
    assert len(logs) > 100 and 1 - sse / sst > 0.2


def test_price_estimates_cover_every_current_listing(spark):
    d = sf_dir("odd")
    out = modeling.price_estimate_model(spark, d)
    n_latest = duck(d).execute(f"SELECT count(*) FROM ({LATEST_LISTING_SQL})").fetchone()[0]
    assert out.count() == n_latest
    assert out.where(F.col("estimated_price").isNull() | (F.col("estimated_price") <= 0)).count() == 0


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, tables):
    d = sf_dir(tables)
    exact = dict(duck(d).execute(f"SELECT Borough, count(DISTINCT id) FROM ({STAGED_LISTINGS_SQL}) GROUP BY 1").fetchall())
    got = {r[0]: r[1] for r in R.approx_distinct_listings_by_borough(spark, d).collect()}
    assert set(got) == set(exact)
    for b, n in exact.items():
        assert abs(got[b] - n) <= math.ceil(0.05 * n)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_approx_quantiles_hold_a_near_rank(spark, tables):
    d = sf_dir(tables)
    prices = {}
    for b, p in duck(d).execute(f"SELECT Borough, Price FROM ({LATEST_LISTING_SQL}) WHERE Borough IS NOT NULL").fetchall():
        prices.setdefault(b, []).append(p)
    got = {r["Borough"]: r for r in R.approx_price_quantiles_by_borough(spark, d).collect()}
    assert set(got) == set(prices)
    for b, ps in prices.items():
        ps.sort()
        n = len(ps)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            v = got[b][col]
            ranks = [i + 1 for i, p in enumerate(ps) if p == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= math.ceil(0.01 * n)
        assert got[b]["p10"] <= got[b]["p50"] <= got[b]["p90"]

"""Listing and result page extraction: the HTML pass, the JSON field rules,
and the field queries against an independent plain-Python reading of the
stored pages."""

from __future__ import annotations

import datetime as dt
import html as htmllib
import json
import math
import re

import pyarrow.parquet as pq
import pytest
from conftest import sf_dir
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.functions.html import listing_page_parts, parse_listing_page, parse_result_page, result_page_parts
from estatelens.operators import pages as P
from estatelens.plans import extraction as X

FETCH = dt.date(2024, 3, 1)


# ---------------------------------------------------------------- HTML pass

def test_description_text_is_decoded_and_untrimmed():
    # Page snippets below are made up for the tests.
    page = '<html><div class="dsc-body x7Qm">a<b>b</b>&amp;<br>c </div></html>'
    assert parse_listing_page(page)[0] == "ab&c "


def test_description_missing_or_empty():
    assert parse_listing_page("<div class='other'>x</div>")[0] is None
    assert parse_listing_page('<div class="dsc-body x7Qm"></div>')[0] == ""
    assert parse_listing_page('<div class="x7Qm dsc-body">x</div>')[0] is None


def test_description_keeps_nested_divs_and_stops_at_its_end():
    page = '<div class="dsc-body x7Qm"><div>one<p>two</div>three</div><div>after</div>'
    assert parse_listing_page(page)[0] == "onetwothree"


def model_page(model_text: str, desc: str = "d") -> str:
    # A made-up listing page in the site's markup, for the test.
    return (
        f'<html><script>var x = 1;</script><div class="dsc-body x7Qm">{desc}</div>'
        f"<script>\n  window.PAGE_MODEL = {model_text}\n</script></html>"
    )


def test_model_requires_exactly_one_object():
    ok = parse_listing_page(model_page('{"propertyData": {"a": 1}}'))[1]
    assert json.loads(ok) == {"a": 1}
    assert parse_listing_page(model_page('{"propertyData": {"a": 1}} trailing'))[1] is None
    assert parse_listing_page(model_page('{"propertyData": {"a": 1}'))[1] is None
    assert parse_listing_page(model_page('{"propertyData": NaN}'))[1] is None
    assert parse_listing_page(model_page('{"other": 1}'))[1] is None
    assert parse_listing_page("<html><p>no script</p></html>")[1] is None


@pytest.mark.parametrize("parts", [listing_page_parts, result_page_parts])
def test_pages_reach_python_a_few_at_a_time(spark, parts):
    plan = spark.range(1).select(parts(F.repeat(F.lit("<p>"), F.col("id").cast("int"))))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "Arrow" not in plan


def test_result_page_cards_and_count():
    # A made-up search-result page: three linked cards and one without a link.
    card = '<div class="result-card is-list"><a class="card-price-link card-sale-price" href="/properties/{}">x</a></div>'
    page = (
        '<span class="results-header-count">1,024</span>'
        + card.format("1000001") + card.format("1000002") + card.format("1000002")
        + '<div class="result-card is-list"><a class="other" href="/x">y</a></div>'
    )
    count, links = parse_result_page(page)
    assert count == "1,024"
    assert links == ["/properties/1000001", "/properties/1000002", "/properties/1000002", None]


# ----------------------------------------------------------- field rules

def listing_pages_df(spark, models: list[str | None], urls: list[str] | None = None):
    rows = []
    for i, m in enumerate(models):
        url = (urls or [])[i] if urls else f"https://homes.example/properties/{1000000 + i}#/x"
        body = model_page(m) if m is not None else "<html>nothing</html>"
        rows.append((i, url, FETCH, dt.datetime(2024, 3, 1, 12), body))
    return spark.createDataFrame(rows, schemas.LISTING_PAGES_SCHEMA)


def rows_for(spark, props: list[dict], urls=None):
    models = [json.dumps({"propertyData": p}) for p in props]
    df = listing_pages_df(spark, models, urls)
    return sorted(P.listing_rows(P.parse_listing_pages(df)).collect(), key=lambda r: r["fetch_id"])


def test_bedrooms_null_is_zero_missing_is_null(spark):
    r = rows_for(spark, [{"bedrooms": None, "bathrooms": None}, {}, {"bedrooms": 3, "bathrooms": 2}])
    assert [(x["Bedrooms"], x["Bathrooms"]) for x in r] == [(0.0, None), (None, None), (3.0, 2.0)]


def test_lease_zero_and_quoted(spark):
    props = [{"tenure": {"yearsRemainingOnLease": v}} for v in (0, "0", None, "99", 125, "n/a")]
    assert [x["Lease_Length_Years"] for x in rows_for(spark, props)] == [None, None, None, 99.0, 125.0, None]


def test_living_costs_keep_zero(spark):
    props = [{"livingCosts": {"annualGroundRent": 0, "annualServiceCharge": None}}, {"livingCosts": None}]
    assert [(x["Ground_Rent"], x["Service_Charge"]) for x in rows_for(spark, props)] == [(0.0, None), (None, None)]


def test_size_takes_last_sqm(spark):
    props = [
        {"sizings": [{"unit": "sqm", "minimumSize": 50}, {"unit": "sqft", "minimumSize": 600},
                     {"unit": "sqm", "minimumSize": 55}]},
        {"sizings": [{"unit": "sqft", "minimumSize": 600}]},
    ]
    assert [x["Size_Sqm"] for x in rows_for(spark, props)] == [55.0, None]


def test_property_type_rules(spark):
    props = [
        {"infoReelItems": [{"type": "PROPERTY_TYPE", "primaryText": "Flat"},
                           {"type": "property_type", "primaryText": "House"}]},
        {"infoReelItems": [{"type": "BEDROOMS", "primaryText": "2"}]},
        {"infoReelItems": [{"type": "PROPERTY_TYPE", "primaryText": None}]},
        {"infoReelItems": [{"title": "no type"}, {"type": "PROPERTY_TYPE", "primaryText": "Flat"}]},
        {"infoReelItems": [{"type": "PROPERTY_TYPE"}]},
        {},
    ]
    assert [x["Property_Type"] for x in rows_for(spark, props)] == ["Flat", "N/A", None, "N/A", "N/A", "N/A"]


def test_station_slots(spark):
    props = [
        {"nearestStations": [{"name": "A", "distance": 0.123}, {"name": "B", "distance": 1.5}]},
        {"nearestStations": [{"name": "A", "distance": None}, {"name": "B"}, {"name": "C", "distance": 2},
                             {"name": "D", "distance": 0.1}]},
    ]
    r = rows_for(spark, props)
    assert (r[0]["Nearest_Station"], r[0]["Distance_From_Nearest_Station_Miles"]) == ("A", 0.12)
    assert (r[0]["Third_Nearest_Station"], r[0]["Distance_From_Third_Nearest_Station_Miles"]) == (None, None)
    assert (r[1]["Nearest_Station"], r[1]["Distance_From_Nearest_Station_Miles"]) == (None, None)
    assert (r[1]["Second_Nearest_Station"], r[1]["Distance_From_Second_Nearest_Station_Miles"]) == ("B", None)
    assert r[1]["Third_Nearest_Station"] == "C"


def test_price_and_dates(spark):
    reasons = ["Added today", "Reduced yesterday", "Added on 5/2/2024", "Added on 31/02/2024", "Added Today",
               None, "Reduced on 05/02/2024"]
    prices = ["£1,250,000", "POA", "£12.5", "450000", None, "£", "£1,000"]
    props = [{"prices": {"primaryPrice": p}, "listingHistory": {"listingUpdateReason": r}}
             for p, r in zip(prices, reasons)]
    props[5] = {"prices": {"primaryPrice": "£"}}
    r = rows_for(spark, props)
    assert [x["Price"] for x in r] == [1250000, None, None, 450000, None, None, 1000]
    assert [x["Listing_Type"] for x in r] == ["Added", "Reduced", "Added", "Added", "Added", None, "Reduced"]
    assert [x["Date"] for x in r] == ["2024-03-01", "2024-02-29", "2024-02-05", None, None, None, "2024-02-05"]


def test_listing_id_from_url(spark):
    urls = ["https://homes.example/p/1234567#x", "https://homes.example/p/1234567890123456",
            "https://homes.example/p/123456", "https://homes.example/p/12a1234567"]
    r = rows_for(spark, [{}] * 4, urls)
    assert [x["id"] for x in r] == [1234567, 123456789012345, None, 1234567]


def test_validation_and_day_decisions(spark):
    df = listing_pages_df(spark, [json.dumps({"propertyData": {"prices": {"primaryPrice": "£1"}}}), None])
    rows = P.validation_errors(P.listing_rows(P.parse_listing_pages(df)))
    got = sorted((r["fetch_id"], r["errors"]) for r in rows.collect())
    assert got == [(0, []), (1, ["model", "Price"])]
    decision = P.with_batch_acceptance(rows).select("batch_accepted").distinct().collect()
    assert [r[0] for r in decision] == [False]


def test_search_urls_are_form_encoded(spark):
    searches = spark.createDataFrame(
        [(1, FETCH, "A^1,b c", "", None, "x*y~z é", None), (2, FETCH, "L", "flat", "2", None, None),
         (3, FETCH, "L", "flat", "14", None, 1)],
        schemas.SEARCHES_SCHEMA,
    )
    counts = spark.createDataFrame([(1, 49), (2, 10), (3, 1024)], "search_id bigint, result_count bigint")
    plan = sorted(P.plan_result_pages(searches, counts).collect())
    assert [(r["search_id"], r["page_no"], r["index"]) for r in plan] == [(1, 0, 0), (1, 1, 48), (3, 0, 0)]
    assert plan[1]["url"] == (
        "https://homes.example/property-for-sale/find.html?locationIdentifier=A%5E1%2Cb+c&index=48"
        "&propertyTypes=&maxDaysSinceAdded=1&numberOfPropertiesPerPage=48&keywords=x%2Ay~z+%C3%A9"
    )
    first = sorted((r["search_id"], r["url"]) for r in P.build_search_urls(searches).collect())
    assert [f[0] for f in first] == [1, 3] and "&index=0&" in first[0][1]
    assert [r["search_id"] for r in P.invalid_age_searches(searches).collect()] == [2]


# ------------------------------------------- brute force over stored pages

SCRIPT = re.compile(r"<script[^>]*>(.*?)</script\s*>", re.S | re.I)
DIV_OPEN = re.compile(r'<div class="dsc-body x7Qm">')
DIV_TOKEN = re.compile(r"<div\b[^>]*?(/?)>|</div\s*>", re.I)


def ref_model(page: str):
    for m in SCRIPT.finditer(page):
        text = m.group(1)
        if "PAGE_MODEL = " in text:
            body = text.split("PAGE_MODEL = ", 1)[1].strip()
            try:
                obj = json.loads(body, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
            except ValueError:
                return None
            if isinstance(obj, dict) and "propertyData" in obj and obj["propertyData"] is not None:
                return obj["propertyData"]
            return None
    return None


def ref_description(page: str):
    m = DIV_OPEN.search(page)
    if m is None:
        return None
    depth, pos = 1, m.end()
    for t in DIV_TOKEN.finditer(page, pos):
        if t.group(0).startswith("</"):
            depth -= 1
        elif not t.group(1):
            depth += 1
        if depth == 0:
            inner = page[pos:t.start()]
            break
    else:
        inner = page[pos:]
    inner = re.sub(r"<script\b.*?</script\s*>", "", inner, flags=re.S | re.I)
    return htmllib.unescape(re.sub(r"<[^>]+>", "", inner))


def _get(d, *path):
    for p in path:
        if not isinstance(d, dict) or p not in d:
            return None
        d = d[p]
    return d


def _num(x):
    if isinstance(x, bool) or x is None:
        return None
    if isinstance(x, (int, float)):
        return float(x)
    try:
        return float(x)
    except (TypeError, ValueError):
        return None


def ref_fields(url: str, fetch_date: dt.date, page: str) -> dict:
    v = ref_model(page)
    m = re.search(r"[0-9]{7,15}", url)
    out = {"id": int(m.group(0)) if m else None, "Description": ref_description(page)}
    reason = _get(v, "listingHistory", "listingUpdateReason")
    price = _get(v, "prices", "primaryPrice")
    cleaned = None if price is None else str(price).replace("£", "").replace(",", "")
    out["Price"] = int(cleaned) if cleaned and re.fullmatch(r"[0-9]+", cleaned) else None
    out["Listing_Type"] = None if reason is None else reason.split(" ")[0]
    date = None
    if reason is not None:
        w = reason.split(" ")[-1]
        if w == "today":
            date = fetch_date
        elif w == "yesterday":
            date = fetch_date - dt.timedelta(days=1)
        elif re.fullmatch(r"[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}", w):
            d, mo, y = (int(p) for p in w.split("/"))
            try:
                date = dt.date(y, mo, d)
            except ValueError:
                date = None
    out["Date"] = None if date is None else date.isoformat()
    out["Address"] = _get(v, "address", "displayAddress")
    out["Estate_Agent"] = _get(v, "customer", "companyName")
    beds = _get(v, "bedrooms")
    out["Bedrooms"] = None if v is None else (0.0 if isinstance(v, dict) and "bedrooms" in v and beds is None else _num(beds))
    lease = _num(_get(v, "tenure", "yearsRemainingOnLease"))
    out["Lease_Length_Years"] = None if lease in (None, 0.0) else lease
    out["Service_Charge"] = _num(_get(v, "livingCosts", "annualServiceCharge"))
    sizes = [s for s in (_get(v, "sizings") or []) if isinstance(s, dict) and s.get("unit") == "sqm"]
    out["Size_Sqm"] = _num(sizes[-1].get("minimumSize")) if sizes else None
    stations = _get(v, "nearestStations") or []
    st = stations[0] if stations and isinstance(stations[0], dict) else None
    if st is None or ("distance" in st and st["distance"] is None):
        out["Nearest_Station"], out["Distance_From_Nearest_Station_Miles"] = None, None
    else:
        out["Nearest_Station"] = st.get("name")
        d = _num(st.get("distance"))
        out["Distance_From_Nearest_Station_Miles"] = None if d is None else round(d, 2)
    if v is None:
        ptype = None
    else:
        items = _get(v, "infoReelItems")
        if not isinstance(items, list) or any(not isinstance(_get(i, "type"), str) for i in items):
            ptype = "N/A"
        else:
            hits = [i for i in items if i["type"].lower() == "property_type"]
            ptype = "N/A" if not hits or "primaryText" not in hits[0] else hits[0]["primaryText"]
    out["Property_Type"] = ptype
    return out


CHECKED = ["id", "Price", "Listing_Type", "Date", "Address", "Estate_Agent", "Bedrooms", "Lease_Length_Years",
           "Service_Charge", "Size_Sqm", "Nearest_Station", "Distance_From_Nearest_Station_Miles",
           "Property_Type", "Description"]


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, abs_tol=0.0100001)
    return a == b


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_fields_match_plain_python_reading(spark, tables):
    d = sf_dir(tables)
    stored = pq.read_table(f"{d}/listing_pages.parquet").to_pylist()
    want = {}
    for p in stored:
        if '"status":404' not in p["html"]:
            want[p["fetch_id"]] = ref_fields(p["url"], p["fetch_date"], p["html"])
    got = {r["fetch_id"]: r.asDict() for r in X.found_listing_rows(spark, d).collect()}
    assert set(got) == set(want)
    bad = [(f, c, got[f][c], want[f][c]) for f in want for c in CHECKED if not _same(got[f][c], want[f][c])]
    assert not bad, bad[:10]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_validation_report_matches_plain_python(spark, tables):
    d = sf_dir(tables)
    stored = pq.read_table(f"{d}/listing_pages.parquet").to_pylist()
    want = {}
    for p in stored:
        if '"status":404' in p["html"]:
            continue
        f = ref_fields(p["url"], p["fetch_date"], p["html"])
        errs = (["model"] if ref_model(p["html"]) is None else []) + (["id"] if f["id"] is None else []) + (
            ["Price"] if f["Price"] is None else [])
        want[p["fetch_id"]] = (p["fetch_date"], errs, not errs)
    got = {r["fetch_id"]: (r["fetch_date"], r["errors"], r["valid"]) for r in X.listing_validation_report(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_links_and_coverage(spark, tables):
    d = sf_dir(tables)
    stored = pq.read_table(f"{d}/result_pages.parquet").to_pylist()
    latest = {}
    for p in stored:
        k = (p["search_id"], p["page_no"])
        if k not in latest or p["fetched_at"] > latest[k]["fetched_at"]:
            latest[k] = p
    want = []
    for (sid, page_no), p in latest.items():
        cards = re.split(r'<div class="result-card is-list"', p["html"])[1:]
        for pos, c in enumerate(cards):
            m = re.search(r'<a class="card-price-link card-sale-price" href="([^"]*)"', c)
            if pos >= 1 and m:
                url = "https://homes.example" + htmllib.unescape(m.group(1))
                lid = re.search(r"[0-9]{7,15}", url)
                want.append((sid, page_no, pos, url, int(lid.group(0)) if lid else None))
    got = [tuple(r) for r in X.discover_listing_links(spark, d).collect()]
    assert sorted(got) == sorted(want)
    cov = {r["search_id"]: r for r in X.search_page_coverage(spark, d).collect()}
    for sid, r in cov.items():
        assert r["n_links"] == sum(1 for w in want if w[0] == sid)
        assert r["stored_pages"] == len({k[1] for k in latest if k[0] == sid})


# ------------------------------------------- search pages, brute force

def _latest_pages(d):
    latest = {}
    for p in pq.read_table(f"{d}/result_pages.parquet").to_pylist():
        k = (p["search_id"], p["page_no"])
        if k not in latest or p["fetched_at"] > latest[k]["fetched_at"]:
            latest[k] = p
    return latest


def _count(page_html):
    m = re.search(r'<span class="results-header-count">([^<]*)</span>', page_html)
    if m is None:
        return None
    text = m.group(1).replace(",", "").strip()
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None


def _form(v: str) -> str:
    from urllib.parse import quote_plus
    return quote_plus(v, safe="~")


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_plan_search_pages_brute_force(spark, tables):
    d = sf_dir(tables)
    latest = _latest_pages(d)
    want = []
    for s in pq.read_table(f"{d}/searches.parquet").to_pylist():
        age = s["max_days_since_added"]
        if age not in (None, "", "1", "3", "7", "14"):
            continue
        page0 = latest.get((s["search_id"], 0))
        n = _count(page0["html"]) if page0 else None
        if not n or n <= 0:
            continue
        pages = 1 if s["max_pages"] == 1 else math.ceil(n / 48)
        for page_no in range(pages):
            url = ("https://homes.example/property-for-sale/find.html?"
                   f"locationIdentifier={_form(s['location'])}&index={48 * page_no}"
                   f"&propertyTypes={_form(s['property_types'])}&maxDaysSinceAdded={_form(age if age is not None else '1')}"
                   f"&numberOfPropertiesPerPage=48&keywords={_form(s['keywords'] or '')}")
            want.append((s["search_id"], page_no, 48 * page_no, url))
    got = [tuple(r) for r in X.plan_search_pages(spark, d).collect()]
    assert sorted(got) == sorted(want)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_search_page_coverage_brute_force(spark, tables):
    d = sf_dir(tables)
    latest = _latest_pages(d)
    got = {r["search_id"]: tuple(r) for r in X.search_page_coverage(spark, d).collect()}
    for s in pq.read_table(f"{d}/searches.parquet").to_pylist():
        sid = s["search_id"]
        page0 = latest.get((sid, 0))
        n = _count(page0["html"]) if page0 else None
        expected = 0 if not n or n <= 0 else math.ceil(n / 48)
        if s["max_pages"] == 1:
            expected = min(expected, 1)
        stored = {k[1] for k in latest if k[0] == sid}
        missing = sum(1 for p in range(expected) if p not in stored)
        assert got[sid][:5] == (sid, n, expected, len(stored), missing)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_links_to_fetch_brute_force(spark, tables):
    d = sf_dir(tables)
    links = [tuple(r) for r in X.discover_listing_links(spark, d).collect()]
    known = {r["id"] for r in pq.read_table(f"{d}/raw_listings.parquet", columns=["id"]).to_pylist()}
    for p in pq.read_table(f"{d}/listing_pages.parquet", columns=["url"]).to_pylist():
        m = re.search(r"[0-9]{7,15}", p["url"])
        if m:
            known.add(int(m.group(0)))
    want = {}
    for _, _, _, url, lid in links:
        if lid is None or lid in known:
            continue
        u, n = want.get(lid, (url, 0))
        want[lid] = (min(u, url), n + 1)
    got = {r["listing_id"]: (r["url"], r["n_links"]) for r in X.links_to_fetch(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_batch_summary_brute_force(spark, tables):
    d = sf_dir(tables)
    seen, want = set(), {}
    for p in pq.read_table(f"{d}/listing_pages.parquet").to_pylist():
        if p["fetch_id"] in seen:
            continue
        seen.add(p["fetch_id"])
        row = want.setdefault(p["fetch_date"], [0, 0, 0])
        row[0] += 1
        if '"status":404' in p["html"]:
            row[1] += 1
            continue
        f = ref_fields(p["url"], p["fetch_date"], p["html"])
        if ref_model(p["html"]) is None or f["id"] is None or f["Price"] is None:
            row[2] += 1
    got = {r["fetch_date"]: tuple(r)[1:] for r in X.batch_quarantine_summary(spark, d).collect()}
    assert got == {k: (a, b, c, c == 0) for k, (a, b, c) in want.items()}

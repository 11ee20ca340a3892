"""Round trip: stored listings rendered as listing pages (made up here,
in the site's markup) and ingested again give back the same 24 columns."""

from __future__ import annotations

import datetime as dt
import html as htmllib
import json

import pyarrow.parquet as pq
import pytest
from conftest import normalize, sf_dir

from estatelens import schemas
from estatelens.operators import pages as P

DIST = [
    ("Nearest_Station", "Distance_From_Nearest_Station_Miles"),
    ("Second_Nearest_Station", "Distance_From_Second_Nearest_Station_Miles"),
    ("Third_Nearest_Station", "Distance_From_Third_Nearest_Station_Miles"),
]


def representable(r: dict) -> bool:
    """Rows a page can carry unchanged: a listing type and a date that read
    back from one update reason, and a link whose id is the listing's."""
    if r["Listing_Type"] is None and r["Date"] is not None:
        return False
    if r["Listing_Type"] is not None and (" " in r["Listing_Type"] or r["Listing_Type"] in ("today", "yesterday")):
        return False
    return str(r["id"]) in r["Property_Link"]


def render(r: dict) -> str:
    data: dict = {"address": {}, "prices": {"primaryPrice": f"£{r['Price']:,}"}}
    for key, col in (("displayAddress", "Address"), ("outcode", "Outcode"), ("incode", "Incode")):
        if r[col] is not None:
            data["address"][key] = r[col]
    if r["Listing_Type"] is not None:
        reason = r["Listing_Type"]
        if r["Date"] is not None:
            d = dt.date.fromisoformat(r["Date"])
            reason += f" on {d.day}/{d.month}/{d.year}"
        data["listingHistory"] = {"listingUpdateReason": reason}
    if r["Estate_Agent"] is not None:
        data["customer"] = {"companyName": r["Estate_Agent"]}
    data["tenure"] = {"tenureType": r["Tenure_Type"]}
    if r["Lease_Length_Years"] is not None:
        data["tenure"]["yearsRemainingOnLease"] = r["Lease_Length_Years"]
    data["livingCosts"] = {}
    for key, col in (("annualGroundRent", "Ground_Rent"), ("annualServiceCharge", "Service_Charge")):
        if r[col] is not None:
            data["livingCosts"][key] = r[col]
    for key, col in (("bedrooms", "Bedrooms"), ("bathrooms", "Bathrooms")):
        if r[col] is not None:
            data[key] = r[col]
    data["sizings"] = [{"unit": "sqft", "minimumSize": 1.0}]
    if r["Size_Sqm"] is not None:
        data["sizings"].append({"unit": "sqm", "minimumSize": r["Size_Sqm"]})
    items = [{"type": "BEDROOMS", "primaryText": "x"}]
    if r["Property_Type"] != "N/A":
        items.append({"type": "PROPERTY_TYPE", "primaryText": r["Property_Type"]})
    data["infoReelItems"] = items
    stations = []
    for name_col, dist_col in DIST:
        name, dist = r[name_col], r[dist_col]
        if dist is None and name is None:
            stations.append({"name": "hidden", "distance": None})
        elif dist is None:
            stations.append({"name": name})
        else:
            stations.append({"name": name, "distance": dist})
    data["nearestStations"] = stations
    desc = "" if r["Description"] is None else (
        f'<div class="dsc-body x7Qm">{htmllib.escape(r["Description"], quote=False)}</div>'
    )
    model = json.dumps({"propertyData": data}, ensure_ascii=bool(r["id"] % 2))
    return (
        "<!DOCTYPE html><html><head><script>window.cfg = {};</script></head><body>"
        f"<h1>{htmllib.escape(r['Address'] or '')}</h1>{desc}"
        f"<script>\n    window.PAGE_MODEL = {model}\n</script></body></html>"
    )


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_pages_round_trip_to_listings(spark, tables):
    raw = [r for r in pq.read_table(f"{sf_dir(tables)}/raw_listings.parquet").to_pylist() if representable(r)]
    pages = [(i, r["Property_Link"], r["ingest_date"], dt.datetime(2025, 1, 1), render(r)) for i, r in enumerate(raw)]
    df = spark.createDataFrame(pages, schemas.LISTING_PAGES_SCHEMA)
    rows = P.validation_errors(P.listing_rows(P.parse_listing_pages(df)))
    got = rows.select("fetch_id", *schemas.RAW_LISTING_COLUMNS, "errors").collect()
    assert all(r["errors"] == [] for r in got)
    want = [(i, *[r[c] for c in schemas.RAW_LISTING_COLUMNS]) for i, r in enumerate(raw)]
    assert normalize([tuple(r)[:-1] for r in got]) == normalize(want)

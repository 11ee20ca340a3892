"""Staging: from raw snapshots and the postcode lookup to staged listings.

A staged listing is one raw observation whose full postcode is found in the
lookup, with the borough of that postcode. Listings whose postcode is null or
unknown drop out here (see ``unmatched_postcodes`` in ``operators.quality``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.functions import listing_columns as lc
from estatelens.operators.joins import broadcast_if_small


def stage_postcode_lookup(lookup: DataFrame) -> DataFrame:
    """The staged lookup: Postcode, Borough, Zone, Outcode. No ``In_Use``
    filter and no de-duplication: a postcode listed twice matches twice."""
    return lookup.select("Postcode", "Borough", "Zone", "Outcode")


def project_staged_listing(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Raw rows to the 25 staged columns before the borough is added.

    ``Incode`` becomes the full ``Postcode``, ``Price_per_Bedroom`` follows
    ``Price`` and ``Date`` becomes the date ``Date_Listed``. ``keep`` names
    extra raw columns (such as ``ingest_date``) carried at the end.
    """
    cols = []
    for name in schemas.STAGED_LISTING_COLUMNS[:-1]:
        if name == "Postcode":
            cols.append(lc.full_postcode().alias("Postcode"))
        elif name == "Price_per_Bedroom":
            cols.append(lc.price_per_bedroom().alias(name))
        elif name == "Date_Listed":
            cols.append(lc.date_listed().alias(name))
        else:
            cols.append(F.col(name))
    return raw.select(*cols, *[F.col(k) for k in keep])


def enrich_with_borough(
    listings: DataFrame, staged_lookup: DataFrame, lookup_columns: Sequence[str] = ("Borough",)
) -> DataFrame:
    """Inner join on the exact full postcode, adding ``lookup_columns`` at the end.

    The lookup is a fixed reference table of one city, so after its size is
    checked it is broadcast: the listing side is never shuffled, and a
    postcode holding a large share of all listings cannot skew a join task.
    """
    side = broadcast_if_small(staged_lookup.select("Postcode", *lookup_columns))
    return listings.join(side, "Postcode", "inner").select(
        *listings.columns, *[F.col(c) for c in lookup_columns]
    )


def stage_listings(
    raw: DataFrame,
    lookup: DataFrame,
    keep: Sequence[str] = (),
    lookup_columns: Sequence[str] = ("Borough",),
) -> DataFrame:
    """Staged listings: the 26 staged columns (plus ``keep`` and any extra
    lookup columns after ``Borough``). Repeated raw rows stay repeated."""
    # A null half gives a null postcode, which never matches; saying so lets
    # the scan skip those rows.
    matchable = raw.where(F.col("Outcode").isNotNull() & F.col("Incode").isNotNull())
    staged = project_staged_listing(matchable, keep)
    out = enrich_with_borough(staged, stage_postcode_lookup(lookup), lookup_columns)
    ordered = schemas.STAGED_LISTING_COLUMNS + [c for c in lookup_columns if c != "Borough"] + list(keep)
    return out.select(*ordered)

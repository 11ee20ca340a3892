"""Typed listing fields from a listing page's URL, fetch date and model.

The model (the page's ``propertyData`` JSON) is parsed once into a VARIANT
and read by path with ``try_variant_get``, which keeps JSON null and a
missing member apart (``is_variant_null`` is true only for a present null).
All expressions are built in, so they run in whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Listing ids are the first run of 7 to 15 digits in the page URL.
LISTING_ID_PATTERN = "[0-9]{7,15}"


def _c(x: str | Column) -> Column:
    return F.col(x) if isinstance(x, str) else x


def listing_id(url: str | Column) -> Column:
    """First run of 7-15 digits in the URL (first 15 of a longer run), or null."""
    return F.regexp_substr(_c(url), F.lit(LISTING_ID_PATTERN)).try_cast("bigint")


def parse_model(model_json: str | Column) -> Column:
    """The model text as a VARIANT (null when absent or unparsable)."""
    return F.try_parse_json(_c(model_json))


def has_model(v: str | Column) -> Column:
    """True when the page carries a model object (not absent, not JSON null)."""
    c = _c(v)
    return c.isNotNull() & ~F.is_variant_null(c)


def vget(v: str | Column, path: str, type_: str) -> Column:
    return F.try_variant_get(_c(v), path, type_)


def vtext(v: str | Column, path: str) -> Column:
    return vget(v, path, "string")


#: A decimal number as text, spaces around it allowed.
NUMBER_TEXT = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"


def number(v: str | Column, path: str) -> Column:
    """A number, plain or quoted; any other text is null, also where a cast would take it."""
    return F.when(vtext(v, path).rlike(NUMBER_TEXT), vget(v, path, "double"))


def parse_price(text: Column) -> Column:
    """Asking price text such as ``£450,000`` to whole pounds: every ``£`` and
    ``,`` removed, then only ASCII digits are accepted (``POA`` is null)."""
    cleaned = F.regexp_replace(text, "[£,]", "")
    return F.when(cleaned.rlike(r"^[0-9]+\z"), cleaned.try_cast("bigint"))


def price(v: str | Column) -> Column:
    return parse_price(vtext(v, "$.prices.primaryPrice"))


def listing_update_reason(v: str | Column) -> Column:
    return vtext(v, "$.listingHistory.listingUpdateReason")


def listing_type(v: str | Column) -> Column:
    """First space-separated word of the listing update reason."""
    return F.substring_index(listing_update_reason(v), " ", 1)


def listing_date(v: str | Column, fetch_date: str | Column) -> Column:
    """Listing date as ``yyyy-MM-dd`` text from the last word of the update
    reason: ``today`` is the fetch date, ``yesterday`` the day before (both
    case-sensitive), else a real ``d/M/yyyy`` calendar date; otherwise null."""
    word = F.substring_index(listing_update_reason(v), " ", -1)
    fd = _c(fetch_date)
    parsed = F.when(
        word.rlike("^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"), F.try_to_date(word, "d/M/yyyy")
    )
    day = (
        F.when(word == "today", fd)
        .when(word == "yesterday", F.date_sub(fd, 1))
        .otherwise(parsed)
    )
    return F.date_format(day, "yyyy-MM-dd")


def station_slot(v: str | Column, i: int) -> tuple[Column, Column]:
    """(name, distance) of ``nearestStations[i]``: distance rounded to 2
    places; a JSON-null distance blanks both, a missing one keeps the name."""
    base = f"$.nearestStations[{i}]"
    dist_v = vget(v, f"{base}.distance", "variant")
    null_dist = F.coalesce(F.is_variant_null(dist_v), F.lit(False))
    name = F.when(~null_dist, vtext(v, f"{base}.name"))
    dist = F.when(~null_dist, F.round(number(v, f"{base}.distance"), 2))
    return name, dist


def bedrooms(v: str | Column) -> Column:
    """JSON null counts as 0 bedrooms; a missing member is null."""
    raw = vget(v, "$.bedrooms", "variant")
    return F.when(F.is_variant_null(raw), F.lit(0.0)).otherwise(number(v, "$.bedrooms"))


def bathrooms(v: str | Column) -> Column:
    return number(v, "$.bathrooms")


def size_sqm(v: str | Column) -> Column:
    """``minimumSize`` of the last ``sizings`` entry whose unit is exactly
    ``sqm``; no conversion from other units."""
    sizes = vget(v, "$.sizings", "array<variant>")
    sqm = F.filter(sizes, lambda s: F.try_variant_get(s, "$.unit", "string") == F.lit("sqm"))
    last = F.try_element_at(sqm, F.lit(-1))
    return number(last, "$.minimumSize")


def property_type(v: str | Column) -> Column:
    """``primaryText`` of the first info item whose type is ``property_type``
    in any case. ``N/A`` when the items are missing, any item lacks a text
    type, nothing matches, or the match has no ``primaryText``; a JSON-null
    ``primaryText`` gives null."""
    items = vget(v, "$.infoReelItems", "array<variant>")

    def type_of(item: Column) -> Column:
        return F.try_variant_get(item, "$.type", "variant")

    def is_text(x: Column) -> Column:
        return F.coalesce(F.schema_of_variant(x) == F.lit("STRING"), F.lit(False))

    untyped = F.exists(items, lambda it: ~is_text(type_of(it)))
    matches = F.filter(
        items, lambda it: F.lower(F.try_variant_get(it, "$.type", "string")) == F.lit("property_type")
    )
    first = F.try_element_at(matches, F.lit(1))
    text_v = F.try_variant_get(first, "$.primaryText", "variant")
    return (
        F.when(_c(v).isNull() | F.is_variant_null(_c(v)), F.lit(None).cast("string"))
        .when(items.isNull() | untyped | first.isNull() | text_v.isNull(), F.lit("N/A"))
        .otherwise(F.try_variant_get(first, "$.primaryText", "string"))
    )


def lease_length(v: str | Column) -> Column:
    """Remaining lease years; a quoted number counts as its value; null, 0,
    ``"0"`` and text that is not a number give null."""
    return F.nullif(number(v, "$.tenure.yearsRemainingOnLease"), F.lit(0.0))


def ground_rent(v: str | Column) -> Column:
    return number(v, "$.livingCosts.annualGroundRent")


def service_charge(v: str | Column) -> Column:
    return number(v, "$.livingCosts.annualServiceCharge")


def raw_listing_fields(url: str, fetch_date: str, v: str, description: str) -> list[Column]:
    """The 24 raw listing columns, named and typed as stored."""
    s = [station_slot(v, i) for i in range(3)]
    return [
        listing_id(url).alias("id"),
        F.col(url).alias("Property_Link"),
        vtext(v, "$.address.displayAddress").alias("Address"),
        vtext(v, "$.address.outcode").alias("Outcode"),
        vtext(v, "$.address.incode").alias("Incode"),
        price(v).alias("Price"),
        listing_type(v).alias("Listing_Type"),
        listing_date(v, fetch_date).alias("Date"),
        property_type(v).alias("Property_Type"),
        size_sqm(v).alias("Size_Sqm"),
        bedrooms(v).alias("Bedrooms"),
        bathrooms(v).alias("Bathrooms"),
        ground_rent(v).alias("Ground_Rent"),
        service_charge(v).alias("Service_Charge"),
        vtext(v, "$.tenure.tenureType").alias("Tenure_Type"),
        lease_length(v).alias("Lease_Length_Years"),
        vtext(v, "$.customer.companyName").alias("Estate_Agent"),
        s[0][0].alias("Nearest_Station"),
        s[0][1].alias("Distance_From_Nearest_Station_Miles"),
        s[1][0].alias("Second_Nearest_Station"),
        s[1][1].alias("Distance_From_Second_Nearest_Station_Miles"),
        s[2][0].alias("Third_Nearest_Station"),
        s[2][1].alias("Distance_From_Third_Nearest_Station_Miles"),
        F.col(description).alias("Description"),
    ]

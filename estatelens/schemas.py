"""Declared schemas of every table the jobs read or write, and batch validation.

All readers pass one of these schemas explicitly, so no job depends on schema
inference and an empty target folder still reads as an empty table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

S, L, D, DT = T.StringType(), T.LongType(), T.DoubleType(), T.DateType()

# The 24 columns of one raw listing snapshot row, in storage order.
RAW_LISTING_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", L),
    ("Property_Link", S),
    ("Address", S),
    ("Outcode", S),
    ("Incode", S),
    ("Price", L),
    ("Listing_Type", S),
    ("Date", S),
    ("Property_Type", S),
    ("Size_Sqm", D),
    ("Bedrooms", D),
    ("Bathrooms", D),
    ("Ground_Rent", D),
    ("Service_Charge", D),
    ("Tenure_Type", S),
    ("Lease_Length_Years", D),
    ("Estate_Agent", S),
    ("Nearest_Station", S),
    ("Distance_From_Nearest_Station_Miles", D),
    ("Second_Nearest_Station", S),
    ("Distance_From_Second_Nearest_Station_Miles", D),
    ("Third_Nearest_Station", S),
    ("Distance_From_Third_Nearest_Station_Miles", D),
    ("Description", S),
]
RAW_LISTING_COLUMNS = [n for n, _ in RAW_LISTING_FIELDS]
# Columns that must be present for a row to be accepted.
RAW_REQUIRED_COLUMNS = ("id", "Price")


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_LISTING_SCHEMA = _struct(RAW_LISTING_FIELDS)
# A stored snapshot row: the 24 columns plus the day it was taken.
RAW_SNAPSHOT_SCHEMA = _struct(RAW_LISTING_FIELDS + [("ingest_date", DT)])

POSTCODE_LOOKUP_SCHEMA = _struct(
    [(n, S) for n in ("Postcode", "In_Use", "Borough", "Zone", "Postcode_area", "Outcode")]
)

SEARCHES_SCHEMA = _struct(
    [
        ("search_id", L),
        ("run_date", DT),
        ("location", S),
        ("property_types", S),
        ("max_days_since_added", S),
        ("keywords", S),
        ("max_pages", T.IntegerType()),
    ]
)

RESULT_PAGES_SCHEMA = _struct(
    [("search_id", L), ("page_no", T.IntegerType()), ("fetched_at", T.TimestampType()), ("html", S)]
)

LISTING_PAGES_SCHEMA = _struct(
    [("fetch_id", L), ("url", S), ("fetch_date", DT), ("fetched_at", T.TimestampType()), ("html", S)]
)

# Staged listing: raw columns with Postcode for Incode, Price_per_Bedroom after
# Price, Date_Listed for Date, and the Borough of the matched postcode last.
STAGED_LISTING_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", L),
    ("Property_Link", S),
    ("Address", S),
    ("Outcode", S),
    ("Postcode", S),
    ("Price", L),
    ("Price_per_Bedroom", L),
    ("Listing_Type", S),
    ("Date_Listed", DT),
] + RAW_LISTING_FIELDS[8:] + [("Borough", S)]
STAGED_LISTING_COLUMNS = [n for n, _ in STAGED_LISTING_FIELDS]

PRICE_TO_FEATURES_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", L),
    ("Borough", S),
    ("Date_Listed", DT),
    ("Price", L),
    ("Price_per_Bedroom", L),
    ("Tenure_Type", S),
    ("Property_Type", S),
    ("Estate_Agent", S),
    ("Bedrooms", D),
    ("Bathrooms", D),
    ("Lease_Length_Years", D),
    ("Size_Sqm", D),
    ("Service_Charge", D),
    ("Lease_Length_Bands", S),
    ("Size_Sqm_Bands", S),
    ("Service_Charge_Bands", S),
]
PRICE_TO_FEATURES_COLUMNS = [n for n, _ in PRICE_TO_FEATURES_FIELDS]
PRICE_TO_FEATURES_SCHEMA = _struct(PRICE_TO_FEATURES_FIELDS)

PRICE_TO_STATIONS_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", L),
    ("Date_Listed", DT),
    ("Price", L),
    ("Price_per_Bedroom", L),
    ("Postcode", S),
    ("Borough", S),
    ("Nearest_station", S),
    ("Distance_From_Nearest_Station", D),
    ("Total_Distance_From_Three_Nearest_Stations", D),
]
PRICE_TO_STATIONS_COLUMNS = [n for n, _ in PRICE_TO_STATIONS_FIELDS]
PRICE_TO_STATIONS_SCHEMA = _struct(PRICE_TO_STATIONS_FIELDS)

# Keys that identify a loaded mart row for incremental appends.
MART_LOAD_KEYS = ("id", "Date_Listed")


def enforce_schema(
    df: DataFrame,
    schema: T.StructType = RAW_LISTING_SCHEMA,
    required: tuple[str, ...] = RAW_REQUIRED_COLUMNS,
    errors_col: str = "_errors",
) -> DataFrame:
    """Cast every column to its declared type and record what failed.

    A column violates when it is missing from ``df``, when a non-null value
    does not cast (``try_cast`` gives null), or when a required column is null.
    The result holds the typed columns in schema order plus ``errors_col``, an
    array of the names of violating columns (empty when the row is clean).
    Rows are never dropped: the caller decides between accepting the clean
    rows and rejecting the whole batch.
    """
    present = set(df.columns)
    typed: list[Column] = []
    checks: list[Column] = []
    for field in schema.fields:
        name = field.name
        if name not in present:
            typed.append(F.lit(None).cast(field.dataType).alias(name))
            checks.append(F.lit(name))
            continue
        src = F.col(name)
        cast = src if df.schema[name].dataType == field.dataType else src.try_cast(field.dataType)
        typed.append(cast.alias(name))
        bad = src.isNotNull() & cast.isNull()
        if name in required:
            bad = bad | src.isNull()
        checks.append(F.when(bad, F.lit(name)))
    others = [F.col(c) for c in df.columns if c not in schema.fieldNames()]
    return df.select(*typed, *others, F.array_compact(F.array(*checks)).alias(errors_col))

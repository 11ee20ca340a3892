"""Column expressions over staged listings: postcode, price per bedroom,
listing date, the banded features of the price-to-features mart and the
nearest-station choice of the price-to-stations mart.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three listed stations of a listing, in page order: distance and name columns.
DIST_1 = "Distance_From_Nearest_Station_Miles"
DIST_2 = "Distance_From_Second_Nearest_Station_Miles"
DIST_3 = "Distance_From_Third_Nearest_Station_Miles"
NAME_1, NAME_2, NAME_3 = "Nearest_Station", "Second_Nearest_Station", "Third_Nearest_Station"


def full_postcode(outcode: str | Column = "Outcode", incode: str | Column = "Incode") -> Column:
    """``outcode incode`` with one space; null when either half is null.

    ``concat`` (not ``concat_ws``) keeps the null; no trimming or case folding,
    so a lower-case or padded incode simply fails to match the lookup.
    """
    return F.concat(F.col(outcode) if isinstance(outcode, str) else outcode, F.lit(" "),
                    F.col(incode) if isinstance(incode, str) else incode)


def price_per_bedroom(price: str = "Price", bedrooms: str = "Bedrooms") -> Column:
    """Price over bedrooms rounded half away from zero; the price itself when
    bedrooms is zero, negative or null (null if the ratio is not a number
    that fits a long, rather than failing the whole job)."""
    p, b = F.col(price), F.col(bedrooms)
    return F.when(b > 0, F.round(p / b, 0)).otherwise(p).try_cast("bigint")


def date_listed(date_text: str = "Date") -> Column:
    """The ISO ``yyyy-MM-dd`` listing date as a date; null when absent or not a date."""
    return F.col(date_text).try_cast("date")


def floor_bucket(x: str | Column, width: int) -> Column:
    """``floor(x / width) * width`` as a whole number."""
    c = F.col(x) if isinstance(x, str) else x
    return (F.floor(c / F.lit(width)) * F.lit(width)).cast("bigint")


def _range_label(lo: Column, width: int) -> Column:
    return F.concat((lo + 1).cast("string"), F.lit(" - "), (lo + width).cast("string"))


def lease_length_band(years: str = "Lease_Length_Years") -> Column:
    """20-year lease bands: ``1 - 20`` holds [0, 20), ``21 - 40`` holds [20, 40) ...;
    [260, ...) is ``240+`` and [240, 260) has no band (null), as in the
    dashboard's published bands."""
    lo = floor_bucket(years, 20)
    return F.when(lo < 240, _range_label(lo, 20)).when(lo > 240, F.lit("240+"))


def size_band(sqm: str = "Size_Sqm") -> Column:
    """20 m2 size bands up to ``301 - 320``; 320 m2 and above has no band (null)."""
    lo = floor_bucket(sqm, 20)
    return F.when(lo <= 300, _range_label(lo, 20))


def service_charge_band(charge: str = "Service_Charge") -> Column:
    """``0`` for no charge, then 1000-pound bands; [12000, 13000) has no band
    (null) and 13000 and above is ``12000+``."""
    c = F.col(charge)
    lo = floor_bucket(charge, 1000)
    return (
        F.when(c == 0, F.lit("0"))
        .when(lo < 12000, _range_label(lo, 1000))
        .when(lo > 12000, F.lit("12000+"))
    )


def nearest_slot(d1: str = DIST_1, d2: str = DIST_2, d3: str = DIST_3) -> Column:
    """Which of the three listed stations counts as nearest: 1, 2 or 3.

    Slot 1 when d1 <= d2 and d1 < d3, slot 2 when d2 < d1 and d2 < d3, else 3.
    Ties therefore go to slot 3, then 1, then 2, and any null distance makes a
    comparison unknown, which falls through to slot 3.
    """
    a, b, c = F.col(d1), F.col(d2), F.col(d3)
    return F.when((a <= b) & (a < c), F.lit(1)).when((b < a) & (b < c), F.lit(2)).otherwise(F.lit(3))


def nearest_station_name(slot: Column) -> Column:
    return F.when(slot == 1, F.col(NAME_1)).when(slot == 2, F.col(NAME_2)).otherwise(F.col(NAME_3))


def nearest_station_distance(slot: Column) -> Column:
    return F.when(slot == 1, F.col(DIST_1)).when(slot == 2, F.col(DIST_2)).otherwise(F.col(DIST_3))


def total_station_distance() -> Column:
    """Sum of the three station distances rounded half away from zero to 2 places."""
    return F.round(F.col(DIST_1) + F.col(DIST_2) + F.col(DIST_3), 2)


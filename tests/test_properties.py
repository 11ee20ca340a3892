"""Property tests: the column rules agree with plain-Python statements of
the same rules on generated values, including ties, nulls and band edges."""

from __future__ import annotations

import math

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from estatelens.functions import listing_columns as lc

SETTINGS = settings(max_examples=15, deadline=None)
distance = st.one_of(st.none(), st.sampled_from([0.1, 0.25, 0.5, 1.0]), st.floats(0, 5, allow_nan=False))
amount = st.one_of(st.none(), st.sampled_from([0.0, 19.99, 20.0, 239.9, 240.0, 259.9, 260.0, 300.0, 319.9,
                                               320.0, 999.0, 11999.0, 12000.0, 12999.0, 13000.0]),
                   st.floats(0, 20000, allow_nan=False))


def slot(a, b, c):
    def lt(x, y):
        return x is not None and y is not None and x < y

    def le(x, y):
        return x is not None and y is not None and x <= y

    if le(a, b) and lt(a, c):
        return 1
    if lt(b, a) and lt(b, c):
        return 2
    return 3


@SETTINGS
@given(st.lists(st.tuples(distance, distance, distance), min_size=1, max_size=40))
def test_nearest_slot(spark, rows):
    schema = f"{lc.DIST_1} double, {lc.DIST_2} double, {lc.DIST_3} double"
    got = [r[0] for r in spark.createDataFrame(rows, schema).select(lc.nearest_slot()).collect()]
    assert got == [slot(*r) for r in rows]
    for (a, b, c), s in zip(rows, got):
        if None not in (a, b, c):
            assert (a, b, c)[s - 1] == min(a, b, c)


def band(x, width, top_exclusive, overflow):
    if x is None:
        return None
    lo = math.floor(x / width) * width
    if lo < top_exclusive:
        return f"{lo + 1} - {lo + width}"
    if overflow is not None and lo > top_exclusive:
        return overflow
    return None


@SETTINGS
@given(st.lists(amount, min_size=1, max_size=40))
def test_bands(spark, values):
    df = spark.createDataFrame([(v, v, v) for v in values],
                               "Lease_Length_Years double, Size_Sqm double, Service_Charge double")
    got = df.select(lc.lease_length_band(), lc.size_band(), lc.service_charge_band()).collect()
    for v, (lease, size, charge) in zip(values, got):
        assert lease == band(v, 20, 240, "240+")
        assert size == band(v, 20, 301, None)
        assert charge == ("0" if v == 0 else band(v, 1000, 12000, "12000+"))


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 20_000_000), st.one_of(st.none(), st.integers(-1, 40).map(float),
                                                                  st.floats(0.5, 9.5, allow_nan=False))),
                min_size=1, max_size=40))
def test_price_per_bedroom(spark, rows):
    schema = T.StructType([T.StructField("Price", T.LongType()), T.StructField("Bedrooms", T.DoubleType())])
    got = [r[0] for r in spark.createDataFrame(rows, schema).select(lc.price_per_bedroom()).collect()]
    for (price, beds), g in zip(rows, got):
        if beds is not None and beds > 0:
            q = price / beds
            assert g in (math.floor(q + 0.5), round(q))
        else:
            assert g == price

"""Incremental maintenance of the two marts, one ingest day at a time.

A mart row is identified by its load key ``(id, Date_Listed)``, a null
date matching a null. A daily load appends the day's candidates whose key
is not yet in the target and never updates or deletes.

Besides the single-day load, each mart has a *catch-up* form that computes
in one pass what loading a run of days one after another would append:

* price-to-features candidates depend only on their own raw row, so a key
  is appended, with every candidate row of that key, on the first ingest
  day that yields it;
* price-to-stations candidates depend on all history (each property's
  latest listing and each station's support), so the catch-up follows how
  each property's latest listing changes from day to day, and how each
  station's support changes, and appends a key on the first day its
  property's latest listing carries it while the station is supported.

Both avoid rescanning history once per day, and shuffle only per-key,
per-(id, day) or per-(station, day) rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.functions import listing_columns as lc
from estatelens.operators import marts
from estatelens.operators.joins import broadcast_if_small, null_safe_anti_join
from estatelens.sources.workspace import cut_lineage

KEYS = list(schemas.MART_LOAD_KEYS)
FAR_FUTURE = dt.date(9999, 12, 31)


def _joined_spans(steps: DataFrame) -> DataFrame:
    """Steps of a station that follow each other without a gap, as one span each."""
    by_day = Window.partitionBy("station").orderBy("from_day")
    new = F.coalesce(F.lag("to_day").over(by_day) != F.col("from_day"), F.lit(True))
    return (
        steps.withColumn("__new", new.cast("int"))
        .withColumn("__span", F.sum("__new").over(by_day))
        .groupBy("station", "__span")
        .agg(F.min("from_day").alias("from_day"), F.max(F.coalesce("to_day", F.lit(FAR_FUTURE))).alias("to_day"))
        .drop("__span")
    )


def exclude_loaded_rows(candidates: DataFrame, target_keys: DataFrame | None) -> DataFrame:
    """Candidates whose load key is not in the target (reads only its keys)."""
    if target_keys is None:
        return candidates
    return null_safe_anti_join(candidates, target_keys.select(*KEYS), KEYS)


def features_catch_up(
    features_with_day: DataFrame,
    target_keys: DataFrame | None = None,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
) -> DataFrame:
    """Rows that loading days ``first_day`` .. ``last_day`` one at a time would
    append to the price-to-features mart. ``features_with_day`` holds mart
    rows carrying the ``ingest_date`` of their raw row.

    Each key's rows are ranked by day, and those of its first day are kept.
    Spark drops later days in each map task already, before the one shuffle.
    """
    rows = features_with_day
    if last_day is not None:
        rows = rows.where(F.col("ingest_date") <= F.lit(last_day))
    by_day = Window.partitionBy(*KEYS).orderBy("ingest_date")
    kept = rows.withColumn("__rank", F.rank().over(by_day)).where(F.col("__rank") == 1)
    if first_day is not None:
        kept = kept.where(F.col("ingest_date") >= F.lit(first_day))
    return exclude_loaded_rows(kept.select(*schemas.PRICE_TO_FEATURES_COLUMNS), target_keys)


def features_day(
    features_with_day: DataFrame, target_keys: DataFrame | None, day: dt.date
) -> DataFrame:
    """The rows one daily load appends: the day's candidates whose key is new.

    Only the day's own raw rows can carry a new key when the target holds
    every earlier day, so this reads one ``ingest_date`` partition."""
    day_rows = features_with_day.where(F.col("ingest_date") == F.lit(day))
    return exclude_loaded_rows(day_rows.select(*schemas.PRICE_TO_FEATURES_COLUMNS), target_keys)


def stations_day(staged_with_day: DataFrame, target_keys: DataFrame | None, day: dt.date) -> DataFrame:
    """The rows one daily load appends to the station mart: the mart as of
    ``day`` (all history up to it), minus keys already loaded."""
    history = staged_with_day.where(F.col("ingest_date") <= F.lit(day))
    return exclude_loaded_rows(marts.price_to_stations(history), target_keys)


# Fields that order listings in ``marts.latest_order`` and make up the row.
_ORDER_FIELDS = [
    ("Price", False),
    ("Price_per_Bedroom", False),
    ("Postcode", False),
    ("Borough", False),
    (lc.DIST_1, False),
    (lc.DIST_2, False),
    (lc.DIST_3, False),
    (lc.NAME_1, False),
    (lc.NAME_2, False),
    (lc.NAME_3, False),
]


def _order_struct() -> Column:
    """A struct whose ``min`` is the latest listing under ``marts.latest_order``:
    newest date first, then the other fields ascending, nulls last."""
    fields = [
        F.col("Date_Listed").isNull().alias("k0"),
        (-F.datediff(F.col("Date_Listed"), F.lit(dt.date(1970, 1, 1)))).alias("k1"),
    ]
    for i, (name, _) in enumerate(_ORDER_FIELDS):
        fields.append(F.col(name).isNull().alias(f"n{i}"))
        fields.append(F.col(name).alias(name))
    fields.append(F.col("Date_Listed").alias("Date_Listed"))
    return F.struct(*fields)


def _unpack(best: str) -> list[Column]:
    names = ["Date_Listed"] + [n for n, _ in _ORDER_FIELDS]
    return [F.col(f"{best}.{n}").alias(n) for n in names]


def latest_by_day(staged_with_day: DataFrame) -> DataFrame:
    """Each property's latest listing as of every ingest day on which it
    changed: ``id, ingest_date, __next_day`` (the next such day, null when
    none) and the latest row with its chosen nearest station.

    The best row per (id, day) is a map-side-combined ``min`` over an order
    struct; a running ``min`` per id then carries it forward. Only one row
    per (id, day) reaches the window, so a property seen on many days is
    never a large partition.
    """
    day_best = staged_with_day.groupBy("id", "ingest_date").agg(F.min(_order_struct()).alias("__b"))
    by_id = Window.partitionBy("id").orderBy("ingest_date")
    running = day_best.select(
        "id",
        "ingest_date",
        F.min("__b").over(by_id.rowsBetween(Window.unboundedPreceding, 0)).alias("__b"),
        F.lead("ingest_date").over(by_id).alias("__next_day"),
    )
    return marts.with_nearest_station(running.select("id", "ingest_date", "__next_day", *_unpack("__b")))


def support_steps(latest: DataFrame) -> DataFrame:
    """Station support as a step series: ``station, from_day, to_day,
    support`` where ``support`` latest listings choose the station from
    ``from_day`` until ``to_day`` (exclusive; null while current).

    Each change of a property's chosen station is a +1/-1 event; events are
    summed per (station, day) and accumulated per station, so the window
    sees one row per station and event day however busy the station is.
    """
    by_id = Window.partitionBy("id").orderBy("ingest_date")
    prev_station = F.lag("Nearest_station").over(by_id)
    had_prev = F.lag("id").over(by_id).isNotNull()
    events = latest.select(
        F.col("ingest_date").alias("day"),
        F.array(
            F.struct(F.col("Nearest_station").alias("station"), F.lit(1).alias("delta")),
            F.struct(prev_station.alias("station"), F.when(had_prev, F.lit(-1)).otherwise(F.lit(0)).alias("delta")),
        ).alias("__e"),
    ).select("day", F.inline("__e")).where(F.col("station").isNotNull())
    per_day = events.groupBy("station", "day").agg(F.sum("delta").alias("delta"))
    by_station = Window.partitionBy("station").orderBy("day")
    return per_day.select(
        "station",
        F.col("day").alias("from_day"),
        F.lead("day").over(by_station).alias("to_day"),
        F.sum("delta").over(by_station.rowsBetween(Window.unboundedPreceding, 0)).alias("support"),
    )


def stations_catch_up(
    staged_with_day: DataFrame,
    target_keys: DataFrame | None = None,
    first_day: dt.date | None = None,
    last_day: dt.date | None = None,
    min_count: int = marts.MIN_STATION_SUPPORT,
) -> DataFrame:
    """Rows that loading days ``first_day`` .. ``last_day`` one at a time would
    append to the price-to-stations mart, from staged rows carrying their
    ``ingest_date``.

    1. ``latest_by_day``: each property's latest listing as of each day.
    2. ``support_steps``: each station's support as of each day.
    3. Each (id, latest listing, days valid) interval meets the supported
       steps of its station (broadcast after a size check); its first
       supported day is when that listing would be appended. Per key the
       earliest wins.
    """
    rows = staged_with_day
    if last_day is not None:
        rows = rows.where(F.col("ingest_date") <= F.lit(last_day))
    # Read twice below (support steps and intervals): materialise it once.
    latest = cut_lineage(latest_by_day(rows))
    steps = _joined_spans(support_steps(latest).where(F.col("support") >= min_count))

    intervals = marts.filter_complete_distances(latest).where(F.col("Nearest_station").isNotNull())
    side = broadcast_if_small(steps)
    end = F.coalesce(intervals["__next_day"], F.lit(FAR_FUTURE))
    cond = (
        (intervals["Nearest_station"] == side["station"])
        & (side["from_day"] < end)
        & (F.coalesce(side["to_day"], F.lit(FAR_FUTURE)) > intervals["ingest_date"])
    )
    met = intervals.join(side, cond, "inner").select(
        F.greatest(intervals["ingest_date"], side["from_day"]).alias("__load_day"),
        *[intervals[c] for c in latest.columns if c not in ("ingest_date", "__next_day")],
    )
    payload = [c for c in met.columns if c not in ("__load_day", "id", "Date_Listed")]
    first = met.groupBy(*KEYS).agg(
        F.min(F.struct("__load_day", *payload)).alias("__f")
    )
    if first_day is not None:
        first = first.where(F.col("__f.__load_day") >= F.lit(first_day))
    flat = first.select(*KEYS, *[F.col(f"__f.{c}").alias(c) for c in payload])
    out = flat.select(
        *[c for c in schemas.PRICE_TO_STATIONS_COLUMNS[:-1]],
        lc.total_station_distance().alias("Total_Distance_From_Three_Nearest_Stations"),
    )
    return exclude_loaded_rows(out, target_keys)

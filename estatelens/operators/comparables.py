"""The most similar homes of the same borough for every home."""

from __future__ import annotations

import sys
from functools import reduce

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.operators.joins import broadcast_if_small
from estatelens.sources.workspace import cut_lineage

# Executors get these functions with the task, and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

TRAITS = ["Property_Type", "Bedrooms", "Bathrooms", "Size_Sqm"]
#: Square metres that count as much as one room.
SIZE_STEP = 10.0
#: What a trait adds to the difference if either home doesn't state it.
UNKNOWN = 2.0
#: Width in square metres of the first search, and how much wider each next one is.
FIRST_WIDTH, WIDER = 10.0, 8
#: Differences that are held in memory at once.
MATRIX_CELLS = 1 << 21

FOUND = "traits string, done boolean, near array<struct<difference:double,id:bigint,Price:bigint>>"


def current_homes(features: DataFrame) -> DataFrame:
    """Each home's newest row of the price-to-features mart."""
    order = [F.col("Date_Listed").desc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in ("Price", "Borough", "Property_Type", "Bedrooms", "Bathrooms", "Size_Sqm")
    ]
    ranked = features.withColumn("__rank", F.row_number().over(Window.partitionBy("id").orderBy(*order)))
    return ranked.where("__rank = 1").select("id", "Date_Listed", "Price", "Borough", *TRAITS)


def _differences(homes: pd.DataFrame, others: pd.DataFrame) -> np.ndarray:
    """Of each of ``homes`` to each of ``others``, in millionths."""
    total = np.zeros((len(homes), len(others)))
    for name, step in (("Bedrooms", 1.0), ("Bathrooms", 1.0), ("Size_Sqm", SIZE_STEP)):
        gap = np.abs(homes[name].to_numpy(float)[:, None] - others[name].to_numpy(float)[None, :]) / step
        total += np.where(np.isnan(gap), UNKNOWN, gap)
    kinds = pd.concat([homes["Property_Type"], others["Property_Type"]]).factorize()[0]
    one, other = kinds[: len(homes), None], kinds[None, len(homes) :]
    total += np.where((one < 0) | (other < 0), UNKNOWN, one != other)
    return np.rint(total * 1e6).astype(np.int64)


def nearest(homes: pd.DataFrame, others: pd.DataFrame, count: int, reach: float) -> pd.DataFrame:
    """The ``count`` of ``others`` nearest to each of ``homes``, the newest and then the smallest id first among equals.

    The search is ``done`` if they are all nearer than ``reach``: homes that
    are not among ``others`` are at least that far away.
    """
    others = others.sort_values(["Date_Listed", "id"], ascending=[False, True], na_position="last", ignore_index=True)
    number, price = others["id"].tolist(), others["Price"].tolist()
    full, count, rows = count, min(count, len(others)), []
    step = max(1, MATRIX_CELLS // max(1, len(others)))
    for start in range(0, len(homes), step):
        part = homes.iloc[start : start + step]
        # Differences and places in one number, so that equal differences keep their order.
        keys = _differences(part, others) * len(others) + np.arange(len(others))
        if count < len(others):
            keys = np.partition(keys, count - 1, axis=1)[:, :count]
        gaps, places = np.divmod(np.sort(keys, axis=1), max(1, len(others)))
        for traits, gap, place in zip(part["traits"], (gaps / 1e6).tolist(), places.tolist()):
            done = reach == np.inf or len(gap) == full and gap[-1] < reach
            rows.append((traits, done, [{"difference": g, "id": number[p], "Price": price[p]} for g, p in zip(gap, place)]))
    return pd.DataFrame(rows, columns=["traits", "done", "near"])


def _first(homes: DataFrame, count: int, *by: str) -> DataFrame:
    """The ``count`` newest homes of each group; Spark drops the others before it shuffles."""
    order = Window.partitionBy(*by).orderBy(F.col("Date_Listed").desc_nulls_last(), "id")
    return homes.withColumn("__rank", F.row_number().over(order)).where(F.col("__rank") <= count)


def comparable_homes(current: DataFrame, count: int = 5) -> DataFrame:
    """For every home, the ``count`` others of its borough with the smallest difference.

    The difference adds up the distances in rooms, bathrooms and size, and 1
    for another type of home. Returns ``id``, ``rank``, ``comparable_id``,
    ``difference`` and ``comparable_price``.

    Homes that agree in all traits have the same neighbours, so each
    combination of traits is searched for once, and offers only its newest
    ``count + 1`` homes. A search looks at sizes nearby; whoever could still
    have nearer homes beyond is searched for again, more widely. However many
    homes a borough has, a task meets the combinations of one range of sizes.
    """
    borough_traits = ["Borough", *TRAITS]
    finite = lambda c: F.when(F.abs(F.col(c)) < float("inf"), F.col(c) + F.lit(0.0)).alias(c)
    homes = cut_lineage(
        current.where("Borough is not null")
        .select("id", "Date_Listed", "Price", "Borough", "Property_Type", *(finite(c) for c in TRAITS[1:]))
        .withColumn("traits", F.to_json(F.struct(*borough_traits))),
        "current-homes",
    )
    offered = cut_lineage(_first(homes, count + 1, "traits"), "offered-homes")
    wanted = offered.where("__rank = 1").select("traits", *borough_traits)
    sizeless = _first(offered.drop("__rank").where("Size_Sqm is null"), count + 1, "Borough", *TRAITS[:3])
    smallest, largest = homes.agg(F.min("Size_Sqm"), F.max("Size_Sqm")).first()

    def search(homes_: DataFrame, others: DataFrame, reach: float) -> DataFrame:
        """Within each ``Borough`` and ``cell``."""
        asks = homes_.withColumn("asks", F.lit(True)).unionByName(others.withColumn("asks", F.lit(False)), allowMissingColumns=True)

        def of_cell(rows: pd.DataFrame) -> pd.DataFrame:
            return nearest(rows[rows["asks"]], rows[~rows["asks"]], count + 1, reach)

        return asks.groupBy("Borough", "cell").applyInPandas(of_cell, FOUND)

    columns = ["id", "Date_Listed", "Price", *borough_traits]
    # Size is the same distance from an unstated one, whatever it is.
    anywhere = _first(offered.drop("__rank"), count + 1, "Borough", *TRAITS[:3]).select(*columns)
    nowhere = F.lit(0).cast("bigint")
    unsized = search(
        wanted.where("Size_Sqm is null").withColumn("cell", nowhere), anywhere.withColumn("cell", nowhere), np.inf
    )
    found = [cut_lineage(unsized, "comparables")]
    left, width = wanted.where("Size_Sqm is not null"), FIRST_WIDTH
    while smallest is not None:
        final = width > largest - smallest
        cell = F.floor(F.col("Size_Sqm") / width)
        asked = left.withColumn("cell", cell)
        cells = cut_lineage(asked.select("Borough", "cell").distinct(), "cells")
        near = offered.where("Size_Sqm is not null").select(*columns, F.explode(F.sequence(cell - 1, cell + 1)).alias("cell"))
        others = near.join(broadcast_if_small(cells), ["Borough", "cell"], "left_semi").unionByName(
            sizeless.select(*columns).join(broadcast_if_small(cells), "Borough")
        )
        round_ = cut_lineage(search(asked, others, np.inf if final else width / SIZE_STEP), "comparables")
        found.append(round_.where("done"))
        if final:
            break
        left = cut_lineage(left.join(round_.where("not done").select("traits"), "traits", "left_semi"), "open-searches")
        if left.isEmpty():
            break
        width *= WIDER
    near = reduce(DataFrame.unionByName, found).select("traits", "near")
    mine = F.slice(F.filter("near", lambda x: x["id"] != F.col("id")), 1, count)
    return (
        homes.select("id", "traits")
        .join(broadcast_if_small(near), "traits")
        .select("id", F.posexplode(mine).alias("place", "other"))
        .select(
            "id",
            (F.col("place") + 1).alias("rank"),
            F.col("other.id").alias("comparable_id"),
            F.col("other.difference").alias("difference"),
            F.col("other.Price").alias("comparable_price"),
        )
    )

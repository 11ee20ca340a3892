"""Days from which snapshots changed lastingly."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Executors get these functions with the task, and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Fewest days between two breaks.
LEAST_DAYS = 7
BREAKS = "series string, day date, mean_before double, mean_after double"


def daily_series(raw: DataFrame) -> DataFrame:
    """Per ingest day, the rows (series ``n_rows``) and each column's share of nulls: ``series, day, value``."""
    columns = [c for c in raw.columns if c != "ingest_date"]
    share = [(F.count_if(F.col(c).isNull()) / F.count(F.lit(1))).alias(c) for c in columns]
    per_day = raw.groupBy(F.col("ingest_date").alias("day")).agg(F.count(F.lit(1)).cast("double").alias("n_rows"), *share)
    return per_day.unpivot("day", ["n_rows", *columns], "series", "value")


def find_breaks(values: np.ndarray, least: int = LEAST_DAYS) -> list[int]:
    """Where to cut a series into runs of ``least`` values or more, each as even as possible.

    The cuts make the squared distances from the runs' means, and a price for
    each cut, smallest. The price follows from how much neighbours differ, so
    ordinary ups and downs aren't worth a cut. Of equally good choices, the
    one with the fewest and then the earliest cuts is taken.
    """
    count = len(values)
    noise = np.mean(np.diff(values) ** 2) / 2 if count > 1 else 0.0
    if not noise or count < 2 * least:
        return []
    price = 6 * noise * np.log(count)
    values = values - values.mean()
    sums, squares = np.r_[0, values.cumsum()], np.r_[0, (values**2).cumsum()]
    # From the back: the lowest cost of the values from each place on, its number of cuts, and the first of them.
    cost, cuts, after = np.full(count + 1, np.inf), np.zeros(count + 1, np.int64), np.full(count + 1, count)
    for start in range(count - least, -1, -1):
        ends = np.r_[np.arange(start + least, count - least + 1), count].astype(np.int64)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + np.where(ends < count, price + cost[ends], 0)
        number = np.where(ends < count, cuts[ends] + 1, 0)
        equal = np.flatnonzero(total <= total.min() + 1e-9 * price)
        best = equal[np.lexsort((ends[equal], number[equal]))[0]]
        cost[start], cuts[start], after[start] = total[best], number[best], ends[best]
    found, at = [], after[0]
    while at < count:
        found.append(int(at))
        at = after[at]
    return found


def _series_breaks(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("day", ignore_index=True)
    values = rows["value"].to_numpy(float)
    cuts = find_breaks(values)
    means = [float(run.mean()) for run in np.split(values, cuts)]
    return pd.DataFrame(
        {"series": rows["series"].iloc[0], "day": rows["day"].iloc[cuts], "mean_before": means[:-1], "mean_after": means[1:]}
    )


def snapshot_day_breaks(raw: DataFrame) -> DataFrame:
    """Days from which the number of rows or a column's share of nulls is lastingly different.

    Returns ``series``, ``day`` and the means of the runs of days on either side.
    A series has one value a day, however many rows the days have.
    """
    return daily_series(raw).groupBy("series").applyInPandas(_series_breaks, BREAKS)

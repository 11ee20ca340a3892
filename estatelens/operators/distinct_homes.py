"""Distinct homes of any period and boroughs, counted from small stored summaries.

A summary holds a sketch of the ids listed on one day in one borough. Sketches
unite without counting an id twice, so any set of days and boroughs can be
answered, and storing the same homes again changes no answer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Base-2 logarithm of a sketch's registers. With 2^14, the standard error of a count is 0.8%.
SKETCH_SIZE = 14
SUMMARY_SCHEMA = T.StructType().add("Date_Listed", "date").add("Borough", "string").add("homes", "binary")


def daily_summaries(features: DataFrame) -> DataFrame:
    """A sketch of the ids per listing date and borough, both known."""
    return (
        features.where(F.col("Date_Listed").isNotNull() & F.col("Borough").isNotNull())
        .groupBy("Date_Listed", "Borough")
        .agg(F.hll_sketch_agg("id", SKETCH_SIZE).alias("homes"))
    )


def add_summaries(features: DataFrame, path: str) -> None:
    """Store the summaries of some mart rows beside those that ``path`` holds.

    Earlier days are neither read nor changed. Homes that come late for a
    day get a further summary of that day, and both count together."""
    daily_summaries(features).write.mode("append").parquet(path)


def read_summaries(spark, path: str) -> DataFrame:
    return spark.read.schema(SUMMARY_SCHEMA).parquet(path)


def homes_listed(summaries: DataFrame, first_day: dt.date, last_day: dt.date, boroughs: Sequence[str] | None = None) -> int:
    """About how many distinct homes were listed from ``first_day`` to ``last_day``, in ``boroughs`` or in all."""
    asked = summaries.where(F.col("Date_Listed").between(F.lit(first_day), F.lit(last_day)))
    if boroughs is not None:
        asked = asked.where(F.col("Borough").isin(list(boroughs)))
    return asked.agg(F.hll_sketch_estimate(F.hll_union_agg("homes"))).first()[0] or 0


def homes_per_period(summaries: DataFrame) -> DataFrame:
    """Distinct homes for every period of whole months, per borough and, with a null borough, for all together.

    Periods start and end in months that have summaries. Days are united into
    months first; only the list of months, as long as the calendar, reaches the driver.
    """
    month = F.trunc("Date_Listed", "month")
    monthly = summaries.groupBy(month.alias("month"), "Borough").agg(F.hll_union_agg("homes").alias("homes"))
    everywhere = monthly.groupBy("month").agg(F.hll_union_agg("homes").alias("homes"))
    months = sorted(r[0] for r in summaries.select(month).distinct().collect())
    listed = F.array(*map(F.lit, months)).cast("array<date>")
    return (
        monthly.unionByName(everywhere.withColumn("Borough", F.lit(None).cast("string")))
        .withColumn("period_start", F.explode(F.filter(listed, lambda m: m <= F.col("month"))))
        .withColumn("last_month", F.explode(F.filter(listed, lambda m: m >= F.col("month"))))
        .groupBy("period_start", F.last_day("last_month").alias("period_end"), "Borough")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("homes")).alias("n_listings_approx"))
    )

"""Price estimation job over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import effects, marts, model
from estatelens.plans.warehouse import staged
from estatelens.sources.workspace import cut_lineage

LISTING_FEATURES = ("Size_Sqm", "Bedrooms", "Bathrooms", "Lease_Length_Years", "Service_Charge", "Tenure_Type")


def current_listings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every property's latest staged listing with the model's inputs."""
    return marts.latest_listing(staged(spark, tables_dir), keep=LISTING_FEATURES)


def price_estimate_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the price model on every property's latest listing and estimate
    each one's price: ``id, Borough, Date_Listed, Price, estimated_price,
    estimate_ratio`` (asking price over estimate)."""
    listings = cut_lineage(current_listings(spark, tables_dir))
    fitted = model.fit_price_model(listings)
    est = model.estimate_prices(fitted, listings)
    out = listings.select("id", "Borough", "Date_Listed").join(est, "id")
    return out.select(
        "id", "Borough", "Date_Listed", "Price", "estimated_price",
        F.try_divide(F.col("Price").cast("double"), F.col("estimated_price")).alias("estimate_ratio"),
    )


def price_factor_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How size, rooms, lease, service charge and station distance each move
    the asking price when the others and the borough are held equal: the slope
    of log price and its standard error."""
    homes = marts.filter_single_dwellings(staged(spark, tables_dir))
    return effects.price_factor_effects(effects.factor_rows(homes))

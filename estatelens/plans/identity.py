"""Property identity job over a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import identity
from estatelens.sources.tables import Tables


def property_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing ids grouped into properties by shared postcode and address or
    an identical long description, transitively."""
    return identity.property_identity_groups(Tables(spark, tables_dir).raw_listings())

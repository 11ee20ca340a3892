"""Readers for the input tables, always with a declared schema.

A *tables folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a single file or a folder of files, partitioned or not). Jobs in ``plans``
take such a folder; everything else takes DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from estatelens import schemas
from estatelens.sources import sinks


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet with a declared schema (also for an empty target folder)."""
    return spark.read.schema(schema).parquet(path)


def read_raw_listings(spark: SparkSession, path: str) -> DataFrame:
    """All stored daily snapshots as one table: the 24 raw columns and ``ingest_date``.

    ``path`` may be one file or a folder partitioned by ``ingest_date``; a
    quarantine area is a different folder, so rejected batches never appear.
    """
    return read_parquet(spark, path, schemas.RAW_SNAPSHOT_SCHEMA).select(
        *schemas.RAW_SNAPSHOT_SCHEMA.fieldNames()
    )


def read_postcode_lookup(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """The postcode lookup: six strings. ``fmt='csv'`` reads a published copy
    (one header row, columns bound by position, values untrimmed)."""
    if fmt == "csv":
        return (
            spark.read.schema(schemas.POSTCODE_LOOKUP_SCHEMA)
            .option("header", True)
            .option("multiLine", True)
            .option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("nullValue", sinks.CSV_NULL)
            .csv(path)
        )
    return read_parquet(spark, path, schemas.POSTCODE_LOOKUP_SCHEMA)


def read_listing_pages(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.LISTING_PAGES_SCHEMA)


def read_result_pages(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.RESULT_PAGES_SCHEMA)


def read_searches(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, schemas.SEARCHES_SCHEMA)


class Tables:
    """The input tables of one tables folder, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def path(self, name: str) -> str:
        return table_path(self.dir, name)

    def raw_listings(self) -> DataFrame:
        return read_raw_listings(self.spark, self.path("raw_listings"))

    def postcode_lookup(self) -> DataFrame:
        return read_postcode_lookup(self.spark, self.path("postcode_lookup"))

    def listing_pages(self) -> DataFrame:
        return read_listing_pages(self.spark, self.path("listing_pages"))

    def result_pages(self) -> DataFrame:
        return read_result_pages(self.spark, self.path("result_pages"))

    def searches(self) -> DataFrame:
        return read_searches(self.spark, self.path("searches"))

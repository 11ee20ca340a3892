"""Writers: daily snapshots, quarantine, date-partitioned marts, the
published lookup copy, and named tables over stored folders.

Plain Parquet has no transactions: each writer assumes it is the only
writer of its target. Spark's output committer makes a failed job leave no
visible rows, and every load here is idempotent, so a rerun repairs a stop.
"""

from __future__ import annotations

import datetime as dt
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens import schemas

# How the published lookup copy writes a null, so that null and the empty
# string stay distinct in delimited text: control characters that no
# readable text consists of.
CSV_NULL = "\u0001\u0002\u0001"

# Upper bound on rows per written file, so a hot partition value still
# produces files of bounded size.
MAX_RECORDS_PER_FILE = 2_000_000


def _rebalanced(df: DataFrame, column: str) -> DataFrame:
    """Group rows of each partition value into few tasks before writing.

    ``rebalance`` lets adaptive execution split a value holding a large share
    of the rows into several tasks and merge small ones, instead of sending
    each value to exactly one task as ``repartition(column)`` would.
    """
    return df.hint("rebalance", column)


def write_daily_snapshot(raw: DataFrame, path: str) -> None:
    """Store accepted snapshot rows partitioned by ``ingest_date``. Only the
    days present in ``raw`` are replaced; a same-day rerun replaces that day."""
    (
        _rebalanced(raw.select(*schemas.RAW_SNAPSHOT_SCHEMA.fieldNames()), "ingest_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("ingest_date")
        .parquet(path)
    )


def quarantine_batch(rows: DataFrame, path: str) -> None:
    """Store whole rejected day batches as CSV with a header, partitioned by
    ``ingest_date``, values untrimmed; rewriting a day replaces only that day."""
    (
        _rebalanced(rows, "ingest_date")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("nullValue", CSV_NULL)
        .partitionBy("ingest_date")
        .csv(path)
    )


def read_quarantine(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("multiLine", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", CSV_NULL)
        .csv(path)
    )


def write_partitioned_mart(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store a mart partitioned by the day of ``Date_Listed`` (null dates go
    to Spark's default partition and read back as null)."""
    (
        _rebalanced(df, "Date_Listed")
        .write.mode(mode)
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("Date_Listed")
        .parquet(path)
    )


def replace_mart_days(df: DataFrame, path: str) -> None:
    """Store ``df`` in place of all rows that the mart has for its listing dates."""
    (
        _rebalanced(df, "Date_Listed")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
        .partitionBy("Date_Listed")
        .parquet(path)
    )


def empty_mart_day(like: DataFrame, path: str, day: dt.date | None) -> None:
    """Leave no rows of one listing date in a mart with the columns of ``like``."""
    name = "__HIVE_DEFAULT_PARTITION__" if day is None else day.isoformat()
    like.drop("Date_Listed").limit(0).write.mode("overwrite").parquet(f"{path}/Date_Listed={name}")


def read_partitioned_mart(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a mart in its declared column order; an empty target reads as empty."""
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def publish_lookup(lookup: DataFrame, path: str) -> None:
    """Write a copy of the lookup to the new folder ``path``: comma-delimited
    text with one header row. White space is kept; empty strings are written
    quoted and nulls as ``CSV_NULL``, so both read back as they were. A text
    that is ``CSV_NULL`` itself would come back as null, so it ends the job."""
    taken = F.raise_error(F.lit("a text of the lookup is the mark for null")).cast("string")
    (
        lookup.select(*(F.when(F.col(c) == CSV_NULL, taken).otherwise(F.col(c)).alias(c) for c in schemas.POSTCODE_LOOKUP_SCHEMA.fieldNames()))
        .write.mode("errorifexists")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", '""')
        .option("nullValue", CSV_NULL)
        .csv(path)
    )


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: T.StructType,
    fmt: str = "parquet",
    options: dict[str, str] | None = None,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Expose a stored folder as a named table with a declared schema; does
    nothing when the name already exists. Partitioned tables are repaired so
    that partitions already on disk are visible."""
    def literal(v: str) -> str:
        return "'" + v.replace("\\", "\\\\").replace("'", "\\'") + "'"

    opts = ", ".join(f"{literal(k)} {literal(v)}" for k, v in (options or {}).items())
    parts = f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING {fmt} "
        f"{'OPTIONS (' + opts + ')' if opts else ''} {parts} LOCATION '{path}'"
    )
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {name}")


def name_stored_table(spark: SparkSession, name: str, path: str, schema: T.StructType, partition_by: str) -> None:
    """Expose a partitioned Parquet folder as the table ``name``, with all partitions it has by now.

    A name that already stands for another folder is left alone, with an error."""
    register_external_table(spark, name, path, schema, partition_by=(partition_by,))
    named = spark.sql(f"DESCRIBE FORMATTED {name}").where("col_name = 'Location'").first()["data_type"]
    if urlparse(named).path.rstrip("/") != urlparse(path).path.rstrip("/"):
        raise ValueError(f"{name} already names {named}")
    spark.catalog.refreshTable(name)


def point_table_at(spark: SparkSession, name: str, path: str) -> None:
    """Make the named table read the folder ``path`` from now on (the
    previous folder is left as it is)."""
    spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
    spark.catalog.refreshTable(name)


def register_staging_views(staged_lookup: DataFrame, staged: DataFrame,
                           lookup_name: str = "stg_postcode_lookup",
                           listings_name: str = "stg_listings") -> None:
    """Publish the staged lookup and staged listings as named, unmaterialised views."""
    staged_lookup.createOrReplaceTempView(lookup_name)
    staged.createOrReplaceTempView(listings_name)

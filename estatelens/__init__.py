"""estatelens: property-listing analytics on Spark.

Turns stored listing pages and search-result pages into typed daily listing
snapshots, validates and quarantines daily batches, enriches listings with a
postcode lookup, maintains incremental date-partitioned marts that relate
asking price to a home's features and to its nearest station, and builds the
reports read from those marts.

Layout:
  schemas      declared StructTypes and batch validation
  functions    Column expressions (fields, bands, stations, URL encoding) and
               the one Python stage, the HTML pass
  sources      table readers and sinks (snapshots, quarantine, marts, lookup)
  operators    DataFrame -> DataFrame building blocks
  plans        end-to-end jobs over a folder of tables
  streaming    Structured Streaming versions of the ingestion and load jobs

``python -m estatelens --list`` names every job; ``python -m estatelens JOB
TABLES_DIR OUTPUT_DIR`` runs one and stores its rows as Parquet.
"""

__version__ = "0.1.0"

"""Run one job from the command line and store its result as Parquet.

    spark-submit --py-files estatelens.zip estatelens/__main__.py JOB TABLES_DIR OUTPUT_DIR
    python -m estatelens JOB TABLES_DIR OUTPUT_DIR      (local session)

``JOB`` is a job name from ``python -m estatelens --list``; ``TABLES_DIR``
holds the input tables; ``OUTPUT_DIR`` must not exist yet.

With ``--stored-mart``, ``TABLES_DIR`` is a stored mart that a dashboard
report reads, from ``--start`` to ``--end`` if given. With ``--lake DIR``,
``ingest_listing_pages`` stores its daily snapshots in ``DIR``.
``recover_quarantined_days`` takes such a folder as its ``TABLES_DIR``.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from estatelens.plans import daily, extraction, identity, incremental, market, modeling, repairs, reports, warehouse
from estatelens.streaming import jobs as streaming
from estatelens.streaming import price_changes


JOB_MODULES = {
    warehouse: ("stage_listings", "build_price_to_features", "build_price_to_stations", "latest_listing",
                "station_support"),
    incremental: ("load_price_to_features_daily", "load_price_to_stations_daily", "publish_postcode_lookup"),
    extraction: ("listing_identity_fields", "listing_price_and_date", "listing_station_fields",
                 "listing_rooms_and_size", "listing_costs_and_lease", "listing_description",
                 "extract_page_model", "page_model_inventory", "listing_validation_report", "batch_quarantine_summary",
                 "ingest_listing_pages", "plan_search_pages", "discover_listing_links",
                 "search_page_coverage", "links_to_fetch"),
    reports: ("filter_report", "price_by_feature", "price_by_station", "market_summary", "leasehold_report",
              "price_by_borough", "daily_listing_trend", "price_per_sqm_by_borough", "price_by_distance_band",
              "top_agents_by_borough", "price_by_zone", "price_by_borough_and_type",
              "listings_by_day_and_borough", "station_distance_price_slope", "price_outliers",
              "approx_distinct_listings_by_borough", "approx_price_quantiles_by_borough",
              "price_reduction_history", "reductions_by_borough", "days_on_market", "late_observations",
              "distinct_snapshot_rows", "snapshot_row_counts", "unmatched_postcodes", "lookup_key_conflicts",
              "keyword_listing_search", "listing_versions", "station_support_history", "stale_listings",
              "agent_reduction_rates", "listing_price_per_sqm_trend"),
    identity: ("property_identity_groups",),
    modeling: ("price_estimate_model", "price_factor_effects"),
    market: ("match_unknown_postcodes", "homes_in_any_period", "comparable_homes", "repeat_listing_price_index",
             "time_to_first_reduction", "search_descriptions", "snapshot_day_breaks",
             "column_dependencies"),
    daily: ("run_daily_update", "trace_listings"),
    repairs: ("recover_quarantined_days",),
    streaming: ("stream_ingest_listing_pages", "stream_listings_seen_per_day", "stream_load_price_to_features"),
    price_changes: ("stream_price_changes",),
}


def jobs() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every job taking ``(spark, tables_dir)``, by name."""
    return {name: getattr(module, name) for module, names in JOB_MODULES.items() for name in names}


def run(spark: SparkSession, job: str, tables_dir: str, output_dir: str, **options: str) -> int:
    """Run ``job`` over ``tables_dir`` and write its rows to ``output_dir``."""
    return store(spark, jobs()[job](spark, tables_dir, **options), output_dir)


def store(spark: SparkSession, df: DataFrame, output_dir: str) -> int:
    df.write.mode("errorifexists").parquet(output_dir)
    return spark.read.parquet(output_dir).count()


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="estatelens", description="Run one estatelens job.")
    parser.add_argument("job", nargs="?")
    parser.add_argument("tables_dir", nargs="?")
    parser.add_argument("output_dir", nargs="?")
    parser.add_argument("--list", action="store_true", help="list the job names")
    parser.add_argument("--stored-mart", action="store_true", help="TABLES_DIR is a stored mart")
    parser.add_argument("--start", help="first listing date of a report on a stored mart")
    parser.add_argument("--end", help="last listing date of a report on a stored mart")
    parser.add_argument("--lake", help="lake folder of ingest_listing_pages and run_daily_update")
    args = parser.parse_args(argv)
    if args.list:
        print("\n".join(sorted(jobs())))
        return 0
    if not (args.job and args.tables_dir and args.output_dir):
        parser.error("JOB, TABLES_DIR and OUTPUT_DIR are required")
    if args.job not in jobs():
        parser.error(f"unknown job {args.job!r}; see --list")
    if args.stored_mart and args.job not in reports.STORED_MART_REPORTS:
        parser.error(f"{args.job} does not run on a stored mart")
    if (args.start or args.end) and not args.stored_mart:
        parser.error("--start and --end need --stored-mart")
    if args.lake and args.job not in ("ingest_listing_pages", "run_daily_update"):
        parser.error("--lake is for ingest_listing_pages and run_daily_update")
    if args.job == "run_daily_update" and not args.lake:
        parser.error("run_daily_update needs --lake")
    spark = SparkSession.builder.appName(f"estatelens-{args.job}").getOrCreate()
    if args.stored_mart:
        report = reports.stored_mart_report(spark, args.job, args.tables_dir, args.start, args.end)
        n = store(spark, report, args.output_dir)
    else:
        n = run(spark, args.job, args.tables_dir, args.output_dir, **({"lake_dir": args.lake} if args.lake else {}))
    print(f"{args.job}: {n} rows written to {args.output_dir}")
    return 0


if __name__ == "__main__":
    sys.exit(main())

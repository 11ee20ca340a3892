"""The command-line runner lists every job and stores a job's rows."""

from __future__ import annotations

import os
import tempfile

from conftest import sf_dir

from estatelens import __main__ as cli


def test_lists_the_jobs():
    names = set(cli.jobs())
    assert {"stage_listings", "build_price_to_stations", "ingest_listing_pages", "price_by_feature",
            "load_price_to_features_daily", "stream_ingest_listing_pages", "property_identity_groups",
            "price_estimate_model", "listing_versions"} <= names
    assert "staged" not in names and "table_stream" not in names


def test_runs_a_job_into_a_new_folder(spark):
    out = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "result")
    n = cli.run(spark, "price_by_borough", sf_dir("odd"), out)
    assert n > 0 and spark.read.parquet(out).columns[0] == "Borough"

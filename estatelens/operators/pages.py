"""Page-table operators: from stored search-result pages and listing pages
to search plans, listing links and typed listing rows.

Pages are parsed where they are read (one Python pass per page); only the
small extracted parts are ever shuffled, never the HTML.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.functions import html as H
from estatelens.functions import page_fields as PF
from estatelens.functions.urls import form_encode
from estatelens.operators.joins import broadcast_if_small

SITE_ROOT = "https://homes.example"
SEARCH_PATH = "/property-for-sale/find.html?"
RESULTS_PER_PAGE = 48
NOT_FOUND_MARKER = '"status":404'
# Allowed values of a search's "added within N days" filter ('' = any time).
ALLOWED_AGES = ("", "1", "3", "7", "14")
DEFAULT_AGE = "1"


def is_not_found(html: str = "html") -> Column:
    """A page the site served as not found: its body holds ``"status":404``
    exactly (the spaced form ``"status": 404`` is not a match)."""
    return F.instr(F.col(html), NOT_FOUND_MARKER) > 0


def drop_not_found_pages(pages: DataFrame) -> DataFrame:
    return pages.where(~is_not_found())


def parse_listing_pages(pages: DataFrame) -> DataFrame:
    """Every stored page parsed in the tasks that read it: ``fetch_id, url,
    fetch_date, not_found, Description, model, v`` where ``model`` is the page's
    ``propertyData`` as it stands there and ``v`` the same as a VARIANT (both
    null without a model)."""
    parsed = pages.select(
        "fetch_id", "url", "fetch_date", is_not_found().alias("not_found"),
        H.listing_page_parts("html").alias("__parts"),
    )
    return parsed.select(
        "fetch_id", "url", "fetch_date", "not_found",
        F.col("__parts.description").alias("Description"),
        F.col("__parts.model").alias("model"),
        PF.parse_model(F.col("__parts.model")).alias("v"),
    )


def one_per_fetch(rows: DataFrame) -> DataFrame:
    """One row per ``fetch_id``; copies stored under one id are equal. Copies
    are dropped in each map task first, then by a shuffle of the parsed
    columns that the caller goes on to use."""
    return rows.dropDuplicates(["fetch_id"])


def listing_rows(parsed: DataFrame) -> DataFrame:
    """One row per ``fetch_id``: the 24 raw columns, ``fetch_date``,
    ``not_found`` and ``has_model``."""
    return one_per_fetch(parsed.select(
        "fetch_id",
        *PF.raw_listing_fields("url", "fetch_date", "v", "Description"),
        "fetch_date",
        "not_found",
        PF.has_model("v").alias("has_model"),
    ))


def validation_errors(rows: DataFrame) -> DataFrame:
    """Adds ``errors``: ``model`` when the page has no model, then the raw
    columns that fail the stored schema (``id`` or ``Price`` null, or a value
    that does not cast), in that order, each once."""
    checked = schemas.enforce_schema(
        rows, schemas.RAW_LISTING_SCHEMA, schemas.RAW_REQUIRED_COLUMNS, "__schema_errors"
    )
    errors = F.concat(
        F.array_compact(F.array(F.when(~F.col("has_model"), F.lit("model")))),
        F.col("__schema_errors"),
    )
    return checked.withColumn("errors", errors).drop("__schema_errors")


def day_acceptance(rows: DataFrame, day: str = "fetch_date") -> DataFrame:
    """Per day: how many rows are invalid, and whether the batch is accepted
    (no invalid row). A partial/final aggregate, one small row per day."""
    return rows.groupBy(day).agg(
        F.count(F.when(F.size("errors") > 0, F.lit(1))).alias("n_invalid"),
    ).withColumn("accepted", F.col("n_invalid") == 0)


def with_batch_acceptance(rows: DataFrame, day: str = "fetch_date") -> DataFrame:
    """Adds ``batch_accepted`` to every row: all-or-nothing per day. The per-day
    decisions (one row per day) are broadcast back after a size check."""
    decisions = broadcast_if_small(day_acceptance(rows, day).select(day, F.col("accepted").alias("batch_accepted")))
    return rows.join(decisions, day, "inner")


def result_count(count_text: Column) -> Column:
    """Result-count text without commas as a whole number; null if absent or
    not an integer."""
    return F.regexp_replace(count_text, ",", "").try_cast("bigint")


def parse_result_pages(result_pages: DataFrame) -> DataFrame:
    """``search_id, page_no, fetched_at, result_count, links`` per stored
    page; ``links`` has one slot per result card (null when it has no link)."""
    parsed = result_pages.select(
        "search_id", "page_no", "fetched_at", H.result_page_parts("html").alias("__p")
    )
    return parsed.select(
        "search_id", "page_no", "fetched_at",
        result_count(F.col("__p.count_text")).alias("result_count"),
        F.col("__p.links").alias("links"),
    )


def latest_page_versions(parsed_pages: DataFrame) -> DataFrame:
    """One parsed row per (search_id, page_no): the latest ``fetched_at``
    (ties broken by the larger extracted content, so the choice is stable)."""
    best = F.max(F.struct("fetched_at", "result_count", "links")).alias("__b")
    return parsed_pages.groupBy("search_id", "page_no").agg(best).select(
        "search_id", "page_no",
        F.col("__b.fetched_at").alias("fetched_at"),
        F.col("__b.result_count").alias("result_count"),
        F.col("__b.links").alias("links"),
    )


def extract_listing_links(page_versions: DataFrame, skip: int = 1, site_root: str = SITE_ROOT) -> DataFrame:
    """``search_id, page_no, pos, url, listing_id``: every card after the first
    ``skip`` (featured) cards of each page that has a link; repeats kept."""
    cards = page_versions.select("search_id", "page_no", F.posexplode("links").alias("pos", "href"))
    url = F.concat(F.lit(site_root), F.col("href"))
    return cards.where((F.col("pos") >= skip) & F.col("href").isNotNull()).select(
        "search_id", "page_no", F.col("pos").cast("int").alias("pos"), url.alias("url"),
        PF.listing_id(url).alias("listing_id"),
    )


def first_page_counts(parsed_pages: DataFrame) -> DataFrame:
    """``search_id, result_count`` from each search's latest stored page 0."""
    return latest_page_versions(parsed_pages.where(F.col("page_no") == 0)).select("search_id", "result_count")


def valid_age(age: Column) -> Column:
    return age.isNull() | age.isin(*ALLOWED_AGES)


def all_pages(result_count: Column, page_size: int = RESULTS_PER_PAGE) -> Column:
    """Pages that hold ``result_count`` results; 0 without a positive count."""
    return F.when(result_count > 0, F.ceil(result_count / F.lit(page_size))).otherwise(F.lit(0)).cast("int")


def is_sample(max_pages: Column) -> Column:
    """A sample run (``max_pages`` 1) reads only the first page."""
    return F.coalesce(max_pages == 1, F.lit(False))


def expected_pages(result_count: Column, max_pages: Column, page_size: int = RESULTS_PER_PAGE) -> Column:
    """Pages a search should have: all of them, or only the first for a
    sample run."""
    pages = all_pages(result_count, page_size)
    return F.when(is_sample(max_pages), F.least(pages, F.lit(1))).otherwise(pages)


def search_url(searches_cols: dict[str, Column], index: Column,
               site_root: str = SITE_ROOT, page_size: int = RESULTS_PER_PAGE) -> Column:
    """The search URL: parameters in a fixed order, each form-encoded."""
    def param(name: str, value: Column) -> list[Column]:
        return [F.lit(f"{name}="), form_encode(value)]

    parts = (
        [F.lit(site_root + SEARCH_PATH)]
        + param("locationIdentifier", searches_cols["location"]) + [F.lit("&")]
        + param("index", index.cast("string")) + [F.lit("&")]
        + param("propertyTypes", searches_cols["property_types"]) + [F.lit("&")]
        + param("maxDaysSinceAdded", searches_cols["age"]) + [F.lit("&")]
        + param("numberOfPropertiesPerPage", F.lit(str(page_size))) + [F.lit("&")]
        + param("keywords", searches_cols["keywords"])
    )
    return F.concat(*parts)


def build_search_urls(searches: DataFrame, page_size: int = RESULTS_PER_PAGE) -> DataFrame:
    """Searches with a valid age filter, each with ``url``: the URL of its
    first result page. Searches with another age are left out (see
    ``invalid_age_searches``)."""
    valid = searches.where(valid_age(F.col("max_days_since_added")))
    cols = {
        "location": F.col("location"),
        "property_types": F.col("property_types"),
        "age": F.coalesce(F.col("max_days_since_added"), F.lit(DEFAULT_AGE)),
        "keywords": F.coalesce(F.col("keywords"), F.lit("")),
    }
    return valid.withColumn("url", search_url(cols, F.lit(0), page_size=page_size))


def plan_result_pages(searches: DataFrame, counts: DataFrame, page_size: int = RESULTS_PER_PAGE) -> DataFrame:
    """``search_id, page_no, index, url`` for every page of every valid search:
    pages 0 .. ceil(count / page size) - 1, only page 0 for a sample run
    (``max_pages`` 1), none without a positive count."""
    s = searches.where(valid_age(F.col("max_days_since_added"))).join(counts, "search_id", "inner")
    n = all_pages(F.col("result_count"), page_size)
    pages = limit_result_pages(s.where(n > 0).select(
        "*", F.explode(F.sequence(F.lit(0), n - 1)).alias("page_no")
    ))
    index = (F.col("page_no") * F.lit(page_size)).cast("int")
    cols = {
        "location": F.col("location"),
        "property_types": F.col("property_types"),
        "age": F.coalesce(F.col("max_days_since_added"), F.lit(DEFAULT_AGE)),
        "keywords": F.coalesce(F.col("keywords"), F.lit("")),
    }
    return pages.select(
        "search_id", F.col("page_no").cast("int").alias("page_no"), index.alias("index"),
        search_url(cols, index, page_size=page_size).alias("url"),
    )


def invalid_age_searches(searches: DataFrame) -> DataFrame:
    """Searches rejected because their age filter is not an allowed value."""
    return searches.where(~valid_age(F.col("max_days_since_added")))


def limit_result_pages(pages: DataFrame) -> DataFrame:
    """Result pages of searches, without those after the first of a sample run."""
    return pages.where((F.col("page_no") == 0) | ~is_sample(F.col("max_pages")))

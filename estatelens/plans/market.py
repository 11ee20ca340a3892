"""Market analyses over a tables folder: comparable homes, price levels,
reductions, supply, and what the snapshots and their postcodes get wrong.

The ``*_SQL`` constants state the same results in DuckDB SQL over views
named like the tables; the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import (
    comparables,
    day_breaks,
    dependencies,
    distinct_homes,
    identity,
    postcodes,
    price_index,
    text_search,
)
from estatelens.plans.warehouse import PRICE_TO_FEATURES_SQL, price_to_features_rows
from estatelens.sources.tables import Tables
from estatelens.sources.workspace import new_work_dir

MATCH_UNKNOWN_POSTCODES_SQL = r"""
WITH unknown AS (
  SELECT Outcode || ' ' || Incode AS Postcode, count(*) AS n_rows FROM raw_listings
  WHERE Outcode || ' ' || Incode NOT IN (SELECT Postcode FROM postcode_lookup WHERE Postcode IS NOT NULL)
  GROUP BY 1
),
places AS (
  SELECT upper(regexp_replace(Postcode, '^\s+|\s+$', '', 'g')) AS candidate, min(Borough) AS lo, max(Borough) AS hi
  FROM postcode_lookup WHERE Postcode IS NOT NULL GROUP BY 1
),
pairs AS (
  SELECT u.Postcode, p.*, levenshtein(upper(regexp_replace(u.Postcode, '^\s+|\s+$', '', 'g')), candidate) AS edits
  FROM unknown u JOIN places p ON levenshtein(upper(regexp_replace(u.Postcode, '^\s+|\s+$', '', 'g')), candidate) <= 1
),
best AS (
  SELECT Postcode, min(edits) AS edits, count(*) AS n, min(candidate) AS candidate, min(lo) AS lo, max(hi) AS hi
  FROM (SELECT *, min(edits) OVER (PARTITION BY Postcode) AS fewest FROM pairs) WHERE edits = fewest GROUP BY 1
)
SELECT u.Postcode, u.n_rows, CAST(b.edits AS INTEGER) AS edits, coalesce(b.n, 0) AS n_candidates,
       CASE WHEN b.n = 1 THEN b.candidate END AS matched_postcode, CASE WHEN b.lo = b.hi THEN b.lo END AS Borough
FROM unknown u LEFT JOIN best b USING (Postcode)
"""

STREAM_PRICE_CHANGES_SQL = """
WITH daily AS (
  SELECT id, TRY_CAST(Date AS DATE) AS changed_on, min(Price) AS new_price,
         min(struct_pack(p := Price, d := ingest_date)).d AS first_seen
  FROM raw_listings WHERE TRY_CAST(Date AS DATE) IS NOT NULL GROUP BY 1, 2
),
steps AS (SELECT *, lag(new_price) OVER (PARTITION BY id ORDER BY changed_on) AS old_price FROM daily)
SELECT id, changed_on, old_price, new_price,
       CASE WHEN old_price <> 0 THEN 100.0 * (new_price - old_price) / old_price END AS change_pct, first_seen
FROM steps WHERE old_price <> new_price
"""

COMPARABLE_HOMES_SQL = f"""
WITH f AS ({PRICE_TO_FEATURES_SQL}),
homes AS (
  SELECT id, Date_Listed, Price, Borough, Property_Type, Bedrooms AS b, Bathrooms AS t, Size_Sqm AS s FROM f
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY Date_Listed DESC NULLS LAST, Price NULLS LAST, Borough NULLS LAST,
    Property_Type NULLS LAST, Bedrooms NULLS LAST, Bathrooms NULLS LAST, Size_Sqm NULLS LAST) = 1
),
pairs AS (
  SELECT a.id, o.id AS comparable_id, o.Price AS comparable_price, o.Date_Listed,
         round(CASE WHEN isfinite(a.b - o.b) THEN abs(a.b - o.b) ELSE 2 END
             + CASE WHEN isfinite(a.t - o.t) THEN abs(a.t - o.t) ELSE 2 END
             + CASE WHEN isfinite(a.s - o.s) THEN abs(a.s - o.s) / 10 ELSE 2 END
             + CASE WHEN a.Property_Type = o.Property_Type THEN 0 ELSE 1 END, 6) AS difference
  FROM homes a JOIN homes o ON a.Borough = o.Borough AND a.id <> o.id
)
SELECT id, CAST(row_number() OVER nearest AS INTEGER) AS rank, comparable_id, difference, comparable_price FROM pairs
WINDOW nearest AS (PARTITION BY id ORDER BY difference, Date_Listed DESC NULLS LAST, comparable_id)
QUALIFY rank <= 5
"""

TIME_TO_FIRST_REDUCTION_SQL = """
WITH daily AS (
  SELECT id, TRY_CAST(Date AS DATE) AS day, max(Price) AS hi, min(Price) AS lo FROM raw_listings
  WHERE TRY_CAST(Date AS DATE) IS NOT NULL GROUP BY 1, 2
),
opened AS (SELECT id, min(day) AS start, arg_min(hi, day) AS price FROM daily GROUP BY id),
homes AS (
  SELECT o.id, o.start, min(d.day) FILTER (WHERE d.lo < o.price) AS reduced FROM opened o JOIN daily d USING (id) GROUP BY 1, 2
),
times AS (
  SELECT datediff('day', start, coalesce(reduced, (SELECT max(ingest_date) FROM raw_listings))) AS days,
         reduced IS NOT NULL AS r FROM homes
),
steps AS (
  SELECT CAST(days AS INTEGER) AS days, CAST(sum(count(*)) OVER (ORDER BY days DESC) AS BIGINT) AS n_at_risk,
         count(*) FILTER (WHERE r) AS n_reduced
  FROM times WHERE days >= 0 GROUP BY days
)
SELECT days, n_at_risk, n_reduced, product(1 - n_reduced / n_at_risk) OVER (ORDER BY days) AS share_unreduced
FROM steps WHERE n_reduced > 0
"""

SEARCH_DESCRIPTIONS_SQL = r"""
WITH texts AS (
  SELECT id, regexp_extract_all(lower(Description), '[\p{L}\p{M}\p{Nd}]+') AS w FROM raw_listings WHERE Description IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY ingest_date DESC, Description) = 1
),
sizes AS (SELECT count(*) AS total, avg(len(w)) AS mean FROM texts WHERE len(w) > 0),
found AS (SELECT id, l, word, count(*) AS f FROM (SELECT id, len(w) AS l, unnest(w) AS word FROM texts) GROUP BY ALL),
spread AS (SELECT word, count(*) AS n FROM found GROUP BY word),
terms AS (
  SELECT DISTINCT search_id, unnest(regexp_extract_all(lower(keywords), '[\p{L}\p{M}\p{Nd}]+')) AS word FROM searches
),
scores AS (
  SELECT search_id, id, round(sum(ln(1 + (total - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * l / mean))), 6) AS score
  FROM terms JOIN found USING (word) JOIN spread USING (word), sizes GROUP BY 1, 2
)
SELECT search_id, CAST(row_number() OVER (PARTITION BY search_id ORDER BY score DESC, id) AS INTEGER) AS rank, id, score
FROM scores QUALIFY rank <= 10
"""


def match_unknown_postcodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup postcode that each listing postcode missing there was probably meant to be, and its borough."""
    t = Tables(spark, tables_dir)
    return postcodes.match_unknown_postcodes(t.raw_listings(), t.postcode_lookup())


def homes_in_any_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    """About how many distinct homes were listed in every period of whole months, per borough and in all.

    Stores a small summary for each listing date and borough, and answers from those."""
    folder = new_work_dir(spark, "home-summaries")
    distinct_homes.add_summaries(price_to_features_rows(spark, tables_dir), folder)
    return distinct_homes.homes_per_period(distinct_homes.read_summaries(spark, folder))


def comparable_homes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar homes in its borough for every current home, with their prices."""
    return comparables.comparable_homes(comparables.current_homes(price_to_features_rows(spark, tables_dir)))


def repeat_listing_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly index of opening asking prices from homes put on the market more than once."""
    raw = Tables(spark, tables_dir).raw_listings()
    return price_index.repeat_listing_price_index(raw, identity.property_identity_groups(raw))


def time_to_first_reduction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of homes that still ask their first price after each number of days."""
    return price_index.time_to_first_reduction(Tables(spark, tables_dir).raw_listings())


def search_descriptions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten listings whose descriptions match each search's keywords best."""
    t = Tables(spark, tables_dir)
    return text_search.search_descriptions(t.searches(), t.raw_listings())


def snapshot_day_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from which snapshot size or a column's share of nulls changed lastingly."""
    return day_breaks.snapshot_day_breaks(Tables(spark, tables_dir).raw_listings())


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of the snapshots determine others, and how many rows break each rule."""
    return dependencies.column_dependencies(Tables(spark, tables_dir).raw_listings().drop("ingest_date"))

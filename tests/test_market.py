"""Market analyses against SQL or plain Python versions of themselves."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from conftest import assert_same_rows, duck, normalize, sf_dir
from pyspark.sql import functions as F

from estatelens.operators import comparables, day_breaks, dependencies, distinct_homes, postcodes, price_index
from estatelens.plans import identity, market
from estatelens.plans.warehouse import PRICE_TO_FEATURES_SQL
from estatelens.streaming import price_changes

CASES = [
    (market.match_unknown_postcodes, market.MATCH_UNKNOWN_POSTCODES_SQL),
    (price_changes.stream_price_changes, market.STREAM_PRICE_CHANGES_SQL),
    (market.comparable_homes, market.COMPARABLE_HOMES_SQL),
    (market.time_to_first_reduction, market.TIME_TO_FIRST_REDUCTION_SQL),
    (market.search_descriptions, market.SEARCH_DESCRIPTIONS_SQL),
]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_matches_duckdb_sql(spark, tables, job, sql):
    assert_same_rows(job(spark, sf_dir(tables)), sql, sf_dir(tables), rel=1e-6)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_near_pairs_are_all_pairs_within_one_edit(spark):
    rng = random.Random(2)
    texts = [sorted({"".join(rng.choice("Aé1 ") for _ in range(rng.randint(0, 5))) for _ in range(120)}) for _ in range(2)]
    frames = [spark.createDataFrame([(t,) for t in side], "text string") for side in texts]
    got = {tuple(r) for r in postcodes.near_pairs(*frames).collect()}
    assert got == {(a, b, edits(a, b)) for a in texts[0] for b in texts[1] if edits(a, b) <= 1}


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_distinct_homes_are_near_the_exact_counts(spark, tables):
    con = duck(sf_dir(tables))
    con.execute(f"CREATE TABLE f AS SELECT id, Date_Listed, Borough FROM ({PRICE_TO_FEATURES_SQL}) WHERE Date_Listed IS NOT NULL AND Borough IS NOT NULL")
    exact = {tuple(r[:3]): r[3] for r in con.execute("""
        WITH m AS (SELECT DISTINCT date_trunc('month', Date_Listed)::DATE AS m FROM f),
        p AS (SELECT a.m AS first, last_day(b.m) AS last FROM m a JOIN m b ON a.m <= b.m)
        SELECT first, last, Borough, count(DISTINCT id) FROM p JOIN f ON Date_Listed BETWEEN first AND last
        GROUP BY GROUPING SETS ((first, last, Borough), (first, last))""").fetchall()}
    got = {tuple(r[:3]): r[3] for r in market.homes_in_any_period(spark, sf_dir(tables)).collect()}
    assert got.keys() == exact.keys()
    assert all(abs(got[k] - n) <= math.ceil(0.05 * n) for k, n in exact.items())


def test_summaries_answer_any_days_and_ignore_repeated_homes(spark):
    # Made up: 30,000 homes over 40 days in three boroughs, each listed on two days.
    day = F.date_add(F.lit(dt.date(2025, 1, 1)), (F.col("id") % 40).cast("int"))
    borough = F.element_at(F.array(F.lit("A"), F.lit("B"), F.lit("C")), (F.col("id") % 3 + 1).cast("int"))
    homes = spark.range(30_000).select("id", day.alias("Date_Listed"), borough.alias("Borough"))
    homes = homes.union(homes.withColumn("Date_Listed", F.date_add("Date_Listed", 5)))
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for part in (homes.where("id < 20000"), homes.where("id >= 15000"), homes.where("Borough = 'B'")):
        distinct_homes.add_summaries(part, folder)
    summaries = distinct_homes.read_summaries(spark, folder)
    for first, last, names in ((3, 17, None), (0, 60, ["A", "C"]), (10, 10, ["B"]), (50, 60, None)):
        days = [dt.date(2025, 1, 1) + dt.timedelta(days=d) for d in (first, last)]
        asked = homes.where(F.col("Date_Listed").between(*map(F.lit, days)))
        exact = (asked if names is None else asked.where(F.col("Borough").isin(names))).select("id").distinct().count()
        assert abs(distinct_homes.homes_listed(summaries, *days, names) - exact) <= math.ceil(0.05 * exact)


@pytest.mark.parametrize("spread", [3, 3000])
def test_comparable_homes_are_the_nearest_of_all(spark, spread):
    rng = random.Random(spread)
    pick = lambda *x: rng.choice(x)
    # Made up: many equal homes, few sizes or scattered ones, and traits that are unknown or not numbers.
    rows = [
        (i, pick(None, *(dt.date(2025, 1, d) for d in range(1, 6))), i * 10, pick("A", "A", "A", "B", None), pick("Flat", "House", None),
         pick(1.0, 2.0, None), pick(1.0, float("nan"), None, 3.5), pick(None, float("inf"), float(rng.randint(20, 20 + spread)), 50.0))
        for i in range(400)
    ] + [(1000 + i, None, 5, "C", "Flat", 1.0, 1.0, 30.0 * i) for i in range(3)] + [(2000, None, 5, "D", "Flat", 1.0, 1.0, None)]
    schema = "id long, Date_Listed date, Price long, Borough string, Property_Type string, Bedrooms double, Bathrooms double, Size_Sqm double"
    got = comparables.comparable_homes(spark.createDataFrame(rows, schema).repartition(3)).collect()

    def gap(x, y, step=1.0):
        return abs(x - y) / step if x is not None and y is not None and math.isfinite(x) and math.isfinite(y) else 2.0

    def kind(x, y):
        return 2.0 if x is None or y is None else float(x != y)

    want = []
    for a in rows:
        others = []
        for b in rows:
            if a[3] is not None and a[3] == b[3] and a[0] != b[0]:
                total = round(gap(a[5], b[5]) + gap(a[6], b[6]) + gap(a[7], b[7], 10.0) + kind(a[4], b[4]), 6)
                others.append((total, b[1] is None, -b[1].toordinal() if b[1] else 0, b[0], b[2]))
        want += [(a[0], n, o[3], o[0], o[4]) for n, o in enumerate(sorted(others)[:5], 1)]
    assert normalize(got) == normalize(want)


def plain_index(rows, group):
    """Pairs one by one, and least squares over them as they stand."""
    listings = {}
    for number, day, price in rows:
        if day is not None and price > 0:
            listings.setdefault(number, []).append((day, -price))
    by_home = defaultdict(list)
    for number, seen in listings.items():
        by_home[group[number]].append((min(seen)[0], number, -min(seen)[1]))
    pairs = []
    for home in by_home.values():
        home.sort()
        for (a, _, p), (b, _, q) in zip(home, home[1:]):
            if (a.year, a.month) != (b.year, b.month):
                pairs.append((a.replace(day=1), b.replace(day=1), math.log(q / p)))
    months = sorted({m for p in pairs for m in p[:2]})
    if not months:
        return []
    linked = {months[0]}
    for _ in months:
        linked |= {m for p in pairs if linked & set(p[:2]) for m in p[:2]}
    used = [p for p in pairs if p[0] in linked]
    design = np.zeros((len(used) + 1, len(months)))
    design[-1, 0] = 1
    for i, (a, b, _) in enumerate(used):
        design[i, months.index(a)], design[i, months.index(b)] = -1, 1
    level = np.linalg.lstsq(design, np.array([p[2] for p in used] + [0.0]), rcond=None)[0]
    return [(m, sum(p[1] == m for p in pairs), 100 * math.exp(x) if m in linked else None) for m, x in zip(months, level)]


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_price_index_of_stored_listings(spark, tables):
    d = sf_dir(tables)
    rows = duck(d).execute("SELECT id, TRY_CAST(Date AS DATE), Price FROM raw_listings").fetchall()
    group = {r["id"]: r["group_id"] for r in identity.property_identity_groups(spark, d).collect()}
    assert normalize(market.repeat_listing_price_index(spark, d).collect()) == normalize(plain_index(rows, group))


def test_price_index_of_months_that_nothing_links(spark):
    # Made up: two months linked by two homes, and two others linked only with each other.
    rows = [(1, "2025-01-05", 100), (2, "2025-03-01", 110), (3, "2025-01-09", 200), (4, "2025-03-30", 180), (4, "2025-03-30", 190),
            (5, "2025-02-01", 100), (6, "2025-04-01", 300), (7, "2025-04-02", 5), (8, None, 7), (9, "2025-01-01", 0)]
    group = {1: 1, 2: 1, 3: 3, 4: 3, 5: 5, 6: 5, 7: 5, 8: 1, 9: 1}
    raw = spark.createDataFrame([(*r, dt.date(2025, 5, 1)) for r in rows], "id long, Date string, Price long, ingest_date date")
    groups = spark.createDataFrame(list(group.items()), "id long, group_id long")
    want = plain_index([(i, dt.date.fromisoformat(d) if d else None, p) for i, d, p in rows], group)
    assert [w[2] is None for w in want] == [False, True, False, True]
    assert normalize(price_index.repeat_listing_price_index(raw, groups).collect()) == normalize(want)
    assert price_index.repeat_listing_price_index(raw.limit(0), groups).count() == 0


def cost_of(values, cuts):
    return sum(float(((run - run.mean()) ** 2).sum()) for run in np.split(values, cuts))


def test_breaks_are_the_cheapest_of_all_choices():
    rng = np.random.default_rng(4)
    for count in (0, 1, 5, 13, 14, 22, 30):
        for _ in range(12):
            values = rng.normal(size=count) * rng.choice([0.1, 1]) + np.repeat(rng.integers(0, 4, 4), 8)[:count]
            noise = np.mean(np.diff(values) ** 2) / 2 if count > 1 else 0
            choices = []
            for k in range(4):
                for cuts in combinations(range(7, count - 6), k):
                    if all(b - a >= 7 for a, b in zip((0, *cuts), (*cuts, count))):
                        choices.append((round(cost_of(values, list(cuts)) + k * 6 * noise * math.log(count), 9) if count else 0, k, cuts))
            assert day_breaks.find_breaks(values) == list(min(choices)[2] if choices else [])
    assert day_breaks.find_breaks(np.full(50, 1 / 3)) == []


def test_a_lasting_change_is_found_and_a_single_day_is_not(spark):
    # Made up: from day 20 on every second row lacks its agent; day 40 alone has many more rows.
    rows = [(n, None if d >= 20 and n % 2 else "agent", dt.date(2025, 1, 1) + dt.timedelta(days=d))
            for d in range(60) for n in range(200 if d == 40 else 20 + d % 2)]
    raw = spark.createDataFrame(rows, "id long, Estate_Agent string, ingest_date date")
    (found,) = day_breaks.snapshot_day_breaks(raw).collect()
    assert (found["series"], found["day"], found["mean_before"]) == ("Estate_Agent", dt.date(2025, 1, 21), 0.0)
    assert 0.45 < found["mean_after"] < 0.5


def test_price_changes_do_not_depend_on_order_or_batches(spark):
    from estatelens import schemas

    d = sf_dir("odd")
    whole = normalize(price_changes.stream_price_changes(spark, d).collect())
    raw = spark.read.schema(schemas.RAW_SNAPSHOT_SCHEMA).parquet(f"{d}/raw_listings.parquet")
    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw.repartition(3, F.xxhash64("Price", "ingest_date")).write.parquet(f"{out}/raw_listings.parquet")
    assert normalize(price_changes.stream_price_changes(spark, out, max_files_per_trigger=1).collect()) == whole


def test_late_rows_correct_and_withdraw_changes():
    versions = price_changes.add_sightings({}, [(10, 500, 11), (20, 450, 21)])
    assert price_changes.price_changes(versions) == {20: (500, 450, 21)}
    late = price_changes.add_sightings(versions, [(10, 450, 30), (20, 450, 5), (20, 470, 1)])
    assert price_changes.price_changes(late) == {}
    assert late[20] == (450, 5)


def test_a_stopped_stream_goes_on_without_repeating(spark):
    from estatelens import schemas
    from estatelens.streaming.jobs import run_to_end, table_stream

    out = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    raw = spark.read.schema(schemas.RAW_SNAPSHOT_SCHEMA).parquet(f"{sf_dir('odd')}/raw_listings.parquet")
    for part in (F.col("ingest_date") < F.lit(dt.date(2025, 4, 1)), F.col("ingest_date") >= F.lit(dt.date(2025, 4, 1))):
        raw.where(part).coalesce(1).write.mode("append").parquet(f"{out}/raw_listings.parquet")
        stream = table_stream(spark, out, "raw_listings", schemas.RAW_SNAPSHOT_SCHEMA)
        run_to_end(price_changes.announcements(stream), price_changes.announcement_writer(f"{out}/told"), f"{out}/progress", "update")
    assert_same_rows(price_changes.current_price_changes(spark, f"{out}/told"), market.STREAM_PRICE_CHANGES_SQL, sf_dir("odd"), rel=1e-6)
    told = spark.read.parquet(f"{out}/told")
    assert told.select("batch_id").distinct().count() == 2
    first = told.where("batch_id = 0").select("id", "changed_on", "old_price", "new_price", "first_seen")
    assert first.intersect(told.where("batch_id = 1").select(first.columns)).count() == 0


def test_each_batch_announces_what_it_changes_even_if_it_runs_again(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    write = price_changes.announcement_writer(folder)
    day = lambda n: dt.date(2025, 3, n)

    def told(batch_id, *sightings):
        rows = [(home, day(listed).isoformat(), price, day(seen)) for home, listed, price, seen in sightings]
        arrived = price_changes.announcements(spark.createDataFrame(rows, "id long, Date string, Price long, ingest_date date"))
        assert "Pandas" not in arrived._jdf.queryExecution().executedPlan().toString()  # which would call Python for each home
        write(arrived, batch_id)
        return sorted(map(tuple, spark.read.parquet(f"{folder}/batch_id={batch_id}").collect()), key=str)

    assert told(0, (1, 1, 500, 2), (2, 1, 300, 2), (2, 5, 280, 6)) == [(2, day(5), 300, 280, day(6))]
    for _ in range(2):
        assert told(1, (1, 9, 450, 10), (2, 5, 280, 7)) == [(1, day(9), 500, 450, day(10))]
    assert told(2, (1, 4, 450, 11)) == [(1, day(4), 500, 450, day(11)), (1, day(9), None, None, None)]


def plain_dependencies(names, rows, most_columns, most_broken, least_compared):
    """Every set of columns and every other column, one by one."""
    found = {}
    for size in range(most_columns + 1):
        for left in combinations(range(len(names)), size):
            groups = defaultdict(list)
            for row in rows:
                groups[tuple(row[x] for x in left)].append(row)
            compared = sum(len(g) for g in groups.values() if len(set(g)) > 1)
            for right in set(range(len(names))) - set(left):
                broken = sum(len(g) - max(Counter(row[right] for row in g).values()) for g in groups.values())
                smaller = any(r == right and set(x) < set(left) for x, r in found)
                if broken <= most_broken * len(rows) and not smaller:
                    found[left, right] = len(groups), compared, broken
    return {
        (tuple(names[x] for x in left), names[right], *counts)
        for (left, right), counts in found.items()
        if counts[1] >= least_compared * len(rows)
    }


@pytest.mark.parametrize("most_broken", [0.0, 0.03])
def test_column_dependencies_are_those_of_trying_all(spark, most_broken):
    rng = random.Random(5)
    rows = []
    for number in range(400):
        a, b, c = rng.randint(0, 5), rng.choice(["x", "y", None]), rng.randint(0, 3)
        both = None if b is None else f"{a % 3}{b}"
        rows.append((a, b, c, a // 2 if rng.random() > 0.02 else 9, both, "same", number // 2 if rng.random() < 0.9 else None))
    rows += rows[:50]
    names = ["a", "b", "c", "half of a", "a.b", "same", "number"]
    table = spark.createDataFrame(rows, "a int, b string, c int, `half of a` int, `a.b` string, same string, number int")
    got = {(tuple(r[0]), *r[1:]) for r in dependencies.column_dependencies(table, most_broken=most_broken).collect()}
    assert got == plain_dependencies(names, rows, 2, most_broken, 0.5)
    assert {(x[0], x[1]) for x in got} >= {((), "same"), (("a", "b"), "a.b")}
    assert ((("a",), "half of a") in {x[:2] for x in got}) == (most_broken > 0)


def test_column_dependencies_shuffle_rows_only_for_rules_that_may_hold(spark, monkeypatch):
    counted, count = [], dependencies._broken
    monkeypatch.setattr(dependencies, "_broken", lambda cells, rules: counted.extend(rules) or count(cells, rules))
    rng = random.Random(3)
    rows = [(a := rng.randint(0, 40), a % 7, *(rng.randint(0, 9) for _ in range(6))) for _ in range(3000)]
    found = dependencies.column_dependencies(spark.createDataFrame(rows, ", ".join(f"c{x} int" for x in range(8)))).collect()
    assert [(r["determinant"], r["dependent"]) for r in found] == [(["c0"], "c1")]
    assert len(counted) == 1


def test_column_dependencies_of_few_rows(spark):
    none = spark.createDataFrame([], "a int, b int")
    assert dependencies.column_dependencies(none).count() == 0
    assert dependencies.column_dependencies(spark.createDataFrame([(1, 2)] * 3, "a int, b int")).count() == 0

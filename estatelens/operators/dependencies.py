"""Which columns of a table determine others, as far as its rows show."""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.sources.workspace import cut_lineage, session_setting

# Executors get these functions with the task, and need no copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Rules are tried on the rows of one value in so many first; those broken too often there need no look at the rest.
FIRST_LOOK = 8
#: Bytes that one job shuffles, or those of one set of columns if they are more. Spark frees them before the next.
SHUFFLED_BYTES = 1 << 30
#: Bytes of a row that stands for one set of columns.
ROW_BYTES = 48
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: A column with more values than this is looked at by whole values, others by single rows.
MANY = 1000
Rule = tuple[tuple[int, ...], int]
FOUND = "determinant array<string>, dependent string, n_values long, n_compared long, n_broken long"


def _digest(*values: Column | str) -> Column:
    """128 bits that stand for some values; nulls have one of their own."""
    return F.struct(*(F.xxhash64(F.lit(seed), *values).alias(name) for seed, name in enumerate("ab")))


def _cell(numbers: list[int]) -> Column:
    """The cell whose number stands at place ``at`` of ``numbers``."""
    return F.get("cells", F.get(F.split(F.lit(",".join(map(str, numbers))), ",").cast("array<int>"), F.col("at")))


def _for_each(cells: DataFrame, lefts: list[tuple[int, ...]], *more: Column) -> DataFrame:
    """Each row once for every set of columns, as ``at``, with a digest of its values in that set."""
    every = cells.select("*", F.explode(F.sequence(F.lit(0), F.lit(len(lefts) - 1))).alias("at"))
    return every.select("at", _digest(*map(_cell, map(list, zip(*lefts)))).alias("key"), "n", *more)


def _in_parts(items: list, rows: int, row_bytes: int) -> Iterator[list]:
    """The items in lists that each shuffle about ``SHUFFLED_BYTES``, if every item shuffles all rows."""
    size = max(1, SHUFFLED_BYTES // (rows * row_bytes + 1))
    return (items[at : at + size] for at in range(0, len(items), size))


def _compared(cells: DataFrame, lefts: list[tuple[int, ...]]) -> dict[tuple[int, ...], tuple[int, int]]:
    """For each set of columns, its distinct values and the rows that share theirs with a different row."""
    groups = _for_each(cells, lefts).groupBy("at", "key").agg(F.count("*").alias("different"), F.sum("n").alias("n"))
    counts = groups.groupBy("at").agg(F.count("*"), F.sum(F.when(F.col("different") > 1, F.col("n")).otherwise(0)))
    return {lefts[at]: (values, compared) for at, values, compared in counts.collect()}


def _broken(cells: DataFrame, rules: list[Rule]) -> dict[Rule, int]:
    """For each rule, the fewest rows without which it would hold."""
    lefts, rights = map(list, zip(*rules))
    pairs = _for_each(cells, lefts, _cell(rights).alias("value")).groupBy("at", "key", "value").agg(F.sum("n").alias("n"))
    groups = pairs.groupBy("at", "key").agg((F.sum("n") - F.max("n")).alias("n"))
    return {rules[at]: n for at, n in groups.groupBy("at").agg(F.sum("n")).collect()}


def _broken_here(key: np.ndarray, value: np.ndarray, n: np.ndarray) -> int:
    """The fewest of these rows without which each key has one value; ``n`` counts copies of a row."""
    width = int(value.max()) + 1
    pairs, at = np.unique(key * width + value, return_inverse=True)
    sums = np.bincount(at, n)
    keys = pairs // width
    return int(n.sum() - np.maximum.reduceat(sums, np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])).sum())


def _sorted_by(left: tuple[int, ...], values: dict[int, int]) -> int:
    """The column of a determinant that has the most ``values``."""
    return max(left, key=lambda x: values.get(x, 0), default=0)


def _surely_broken(cells: DataFrame, rules: list[Rule], values: dict[int, int], enough: float, share: int) -> dict[Rule, int]:
    """For each rule, a number of rows that break it at least, among one in ``share``; counting stops above ``enough``.

    Rows are looked at in batches, and what is broken within each adds up. So that
    rows with equal values meet in a batch, they come sorted by the column of the
    determinant that has the most ``values``. Nothing but these rows is shuffled,
    however many rules there are.
    """
    lefts: dict[int, dict[tuple[int, ...], list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
    for number, (left, right) in enumerate(rules):
        lefts[_sorted_by(left, values)][left].append((number, right))
    lefts = {by: dict(own) for by, own in lefts.items()}
    count, width = len(rules), len(cells.first()["cells"])

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        broken = np.zeros(count, np.int64)
        for batch in batches:
            for by, rows in batch.groupby("by"):
                codes = [pd.factorize(rows[f"c{x}"])[0].astype(np.int64) for x in range(width)]
                n = rows["n"].to_numpy()
                for left, rights in lefts[by].items():
                    rights = [(number, right) for number, right in rights if broken[number] <= enough]
                    key = np.zeros(len(rows), np.int64)
                    for x in left if rights else ():
                        key = np.unique(key * (codes[x].max() + 1) + codes[x], return_inverse=True)[1]
                    some = np.flatnonzero(np.bincount(key)[key] > 1)
                    for number, right in rights if len(some) else ():
                        broken[number] += _broken_here(key[some], codes[right][some], n[some])
        yield pd.DataFrame({"at": np.arange(count), "n": broken})

    by = F.explode(F.array(*map(F.lit, lefts))).alias("by")
    mine = F.get("cells", F.col("by"))
    rows = cells.select(by, "cells", "n").where(
        F.when(F.col("by").isin([x for x in lefts if values.get(x, 0) > MANY]), F.pmod(F.xxhash64(mine), F.lit(share)))
        .otherwise(F.pmod(F.xxhash64("cells"), F.lit(share))) == 0
    )
    rows = rows.select("by", *(F.col("cells")[x]["a"].alias(f"c{x}") for x in range(width)), "n", F.xxhash64("cells").alias("mixed"))
    own = F.get(F.array(*(f"c{x}" for x in range(width))), F.col("by"))
    sorted_ = rows.repartitionByRange("by", own, "mixed").sortWithinPartitions("by", own, "mixed").drop("mixed")
    found = sorted_.mapInPandas(look, "at long, n long").groupBy("at").agg(F.sum("n"))
    return {rules[at]: n for at, n in found.collect()}


def column_dependencies(
    rows: DataFrame, most_columns: int = 2, most_broken: float = 0.01, least_compared: float = 0.5
) -> DataFrame:
    """Find the columns whose values follow from those of others.

    Returns a row for each rule: the columns of ``determinant`` (none if the
    dependent column hardly changes), ``dependent``, the distinct ``n_values`` of the
    determinant, ``n_compared`` (rows that share theirs with a row that differs
    somewhere) and ``n_broken``, the fewest rows without which the rule would hold.

    Sets of up to ``most_columns`` columns are tried, small ones first. A rule counts
    if at most the share ``most_broken`` of all rows breaks it, and if at least
    ``least_compared`` of them are compared: what is nearly unique determines
    everything, which says nothing. Sets that hold a smaller determinant, or one
    compared too rarely, can't give a new rule and aren't tried. A null is a value like
    any other. Equal rows are counted first and looked at once; only counts for each
    rule leave the executors. Most rules are dismissed by looks at sorted rows, which shuffle
    little; what holds or nearly does is counted exactly, a few rules at once.
    """
    names = rows.columns
    cells = cut_lineage(
        rows.select(F.array(*(_digest(F.col(f"`{x}`")) for x in names)).alias("cells"))
        .groupBy("cells")
        .agg(F.count("*").alias("n")),
        "distinct-rows",
    )
    with session_setting(rows.sparkSession, FREE_SHUFFLES, "true"):
        found = _search(cells, names, most_columns, most_broken, least_compared)
    return rows.sparkSession.createDataFrame(found, FOUND)


def _search(cells: DataFrame, names: list[str], most_columns: int, most_broken: float, least_compared: float) -> list[tuple]:
    """The rows of ``column_dependencies``, from the distinct rows and how often each occurs."""
    n_distinct, total = cells.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    rare: list[set[int]] = []
    known: dict[int, list[set[int]]] = {right: [] for right in range(len(names))}
    values: dict[int, int] = {}
    found = []
    for size in range(min(most_columns, len(names) - 1) + 1 if total else 0):
        lefts = [x for x in combinations(range(len(names)), size) if not any(map(set(x).issuperset, rare))]
        if not lefts:
            break
        rules = [
            (left, right)
            for left in lefts
            for right in range(len(names))
            if right not in left and not any(map(set(left).issuperset, known[right]))
        ]
        if size == 1:
            counts = {}
            for part in _in_parts(lefts, n_distinct, ROW_BYTES):
                counts |= _compared(cells, part)
            values = {left[0]: n for left, (n, _) in counts.items()}
        for share in (FIRST_LOOK, 1):
            sorted_by = sorted({_sorted_by(left, values) for left, _ in rules})
            for part in _in_parts(sorted_by, n_distinct // share, 8 * len(names) + 24):
                own = [rule for rule in rules if _sorted_by(rule[0], values) in part]
                seen = _surely_broken(cells, own, values, most_broken * total, share)
                rules = [rule for rule in rules if seen.get(rule, 0) <= most_broken * total]
        if size == 0:
            counts = {(): (1, total if n_distinct > 1 else 0)}
        elif size > 1:
            counts = {}
            for part in _in_parts(sorted({left for left, _ in rules}), n_distinct, ROW_BYTES):
                counts |= _compared(cells, part)
        rare += [set(x) for x, (_, compared) in counts.items() if compared < least_compared * total]
        rules = [rule for rule in rules if set(rule[0]) not in rare]
        broken_by = {}
        for part in _in_parts(rules, n_distinct, ROW_BYTES):
            broken_by |= _broken(cells, part)
        for (left, right), broken in sorted(broken_by.items()):
            if broken <= most_broken * total:
                known[right].append(set(left))
                found.append(([names[x] for x in left], names[right], *counts[left], broken))
    return found

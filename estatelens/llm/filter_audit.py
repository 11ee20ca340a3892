"""How document filters act together: what each removes in every order of applying them."""

from __future__ import annotations

from itertools import permutations
from math import factorial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.sources.workspace import cut_lineage

#: White space that separates words.
SPACE = r"[\x20\x09-\x0D]+"
COUNTS = ("n", "good", "toxic")


def text_failures(text: Column) -> dict[str, Column]:
    """What the filters that look at the text alone reject.

    A: under 200 words. B: under half of the words are distinct. C: over 2% of
    the characters are A to Z. D: has a character that markup and code use.
    """
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 2 * F.length(text),
        "D": F.regexp_like(text, F.lit("[#$%&*|]")),
    }


def _mask(failures: dict[str, Column]) -> Column:
    """A bit for each failure, the first filter's lowest."""
    return sum((F.when(failed, 1 << bit).otherwise(0) for bit, failed in enumerate(failures.values())), F.lit(0))


def failure_counts(docs: DataFrame, labels: DataFrame, part: str) -> DataFrame:
    """Documents per value of ``part`` and combination of failed filters: ``part``, ``mask`` and ``COUNTS``.

    The last filter rejects every text that an earlier document has. All
    documents are first counted as such; then the first document of each text,
    found without bringing copies together, moves to where it belongs.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    failures = text_failures(text)
    copied = 1 << len(failures)
    labelled = labels.groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic")
    )
    judged = docs.select(
        "doc_id",
        # Ids that are null match no label; this deals their rows out.
        F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id()).otherwise(0).alias("spread"),
        F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        _mask(failures).alias("mask"),
        F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
    )
    rows = cut_lineage(
        judged.join(labelled.withColumn("spread", F.lit(0).cast("bigint")), ["doc_id", "spread"], "left").select(
            "doc_id", "part", "mask", "digest", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("good", "toxic"))
        ),
        "judged-documents",
    )
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "part", "mask", "good", "toxic")
    first = rows.groupBy("digest").agg(F.min(place).alias("first")).select("first.*")
    count = lambda df, mask, n: (
        df.groupBy("part", mask.alias("mask")).agg(*(F.sum(F.lit(n) * value).alias(c) for c, value in zip(COUNTS, (F.lit(1), F.col("good"), F.col("toxic")))))
    )
    firsts = cut_lineage(count(first, F.col("mask"), 1), "first-documents")
    moved = firsts.union(firsts.select("part", F.col("mask") + copied, *(-F.col(c) for c in COUNTS)))
    return count(rows, F.col("mask") + copied, 1).union(moved).groupBy("part", "mask").agg(*(F.sum(c).alias(c) for c in COUNTS))


def removal_intervals(filters: str) -> np.ndarray:
    """Where each combination of failures is removed: rows of mask, step, filter, first rank and end.

    Orders are ranked as sorted words, so all orders with a common beginning
    are neighbours. A document goes at the step where its first failed filter
    stands; the filters up to there are such a beginning.
    """
    size = len(filters)
    orders = ["".join(order) for order in permutations(filters)]
    rows = []
    for step in range(size):
        width = factorial(size - step - 1)
        for start in range(0, len(orders), width):
            before, at = orders[start][:step], filters.index(orders[start][step])
            passed = sum(1 << filters.index(x) for x in before)
            rows += [(mask, step, at, start, start + width) for mask in range(1 << size) if mask >> at & 1 and not mask & passed]
    return np.array(rows)


def audit_part(counts: pd.DataFrame, filters: str) -> pd.DataFrame:
    """The report for one part, from its documents per combination of failures."""
    orders = ["".join(order) for order in permutations(filters)]
    size = len(filters)
    found = np.zeros((1 << size, len(COUNTS)), np.int64)
    np.add.at(found, counts["mask"].to_numpy(), counts[list(COUNTS)].to_numpy(np.int64))
    mask, step, at, start, end = removal_intervals(filters).T
    change = np.zeros((len(orders) + 1, size, len(COUNTS)), np.int64)
    np.add.at(change, (start, step), found[mask])
    np.add.at(change, (end, step), -found[mask])
    removed = change.cumsum(axis=0)[:-1]
    letter = np.array([[filters.index(x) for x in order] for order in orders])
    failing = np.array([found[np.arange(1 << size) >> f & 1 == 1, 0].sum() for f in range(size)])
    gone = removed[:, :, 0]
    total = np.bincount(letter.ravel(), gone.ravel(), size).astype(np.int64)
    return pd.DataFrame(
        {
            "filter_order": np.repeat(orders, size),
            "step": np.tile(np.arange(1, size + 1), len(orders)),
            "kept": (found[:, 0].sum() - gone.cumsum(axis=1)).ravel(),
            "removed": gone.ravel(),
            "redundant": (failing[letter] - gone).ravel(),
            "unique_fails": found[1 << letter, 0].ravel(),
            "good_lost": removed[:, :, 1].ravel(),
            "toxic_lost": removed[:, :, 2].ravel(),
            "shapley": total[letter].ravel(),
        }
    )


REPORT = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, "
    "unique_fails long, good_lost long, toxic_lost long, shapley long"
)


def audit_filters(docs: DataFrame, labels: DataFrame, part: str = "source") -> DataFrame:
    """What five filters remove from each part of the documents, for all 120 orders of applying them.

    The filters are those of ``text_failures`` and E, which rejects a text that a
    document with a smaller id has, removed or not. One row per value of the
    column ``part``, order (``filter_order``) and ``step`` from 1, at which the
    filter of that place is applied: documents ``kept`` afterwards and ``removed``
    here, ``redundant`` (rejected, but already gone), ``unique_fails`` (rejected
    by this filter alone), ``good_lost`` and ``toxic_lost`` (removed here, with that
    label), and ``shapley``, all that the filter removes over all orders.

    A null part counts as an empty one, a null text as empty, and a null id as the
    largest. Of rows that repeat an id and its text, one counts as the first and
    the others as copies. If a document has several labels, the highest count.
    No documents, no rows. Each part comes down to 32 counts before it is reported on.
    """
    filters = "ABCDE"

    def report(counts: pd.DataFrame) -> pd.DataFrame:
        out = audit_part(counts, filters)
        out.insert(0, "part", counts["part"].iloc[0])
        return out

    return failure_counts(docs, labels, part).groupBy("part").applyInPandas(report, REPORT)

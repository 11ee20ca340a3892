"""Fill-in-the-middle training texts: a text is cut in three, and its middle comes last."""

from __future__ import annotations

import re
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SENTINELS = ("<P>", "<S>", "<M>")
#: Links of a lane that one link of the lane above passes over.
FAN = 16


class SkipList:
    """The units of a text, reachable by number.

    The lowest lane has a link for each unit. A link of every higher lane
    passes over ``FAN`` links of the lane below. Each link carries how many
    units and how many code points it passes over, so a search that goes down
    from the top finds the code point where any unit starts in a few steps a lane.
    """

    def __init__(self, widths: np.ndarray) -> None:
        units = np.broadcast_to(np.int64(1), len(widths))
        self.lanes = [(units, widths)]
        while len(units) > FAN:
            starts = np.arange(0, len(units), FAN)
            units, widths = (np.add.reduceat(x, starts, dtype=np.int64) for x in (units, widths))
            self.lanes.append((units, widths))

    def offset(self, rank: int) -> int:
        """The code points before unit number ``rank``, which may be the number of units."""
        at = passed = 0
        for units, widths in reversed(self.lanes):
            at *= FAN
            while at < len(units) and units[at] <= rank:
                rank -= int(units[at])
                passed += int(widths[at])
                at += 1
        return passed


def unit_widths(text: str, unit: str | None) -> np.ndarray:
    """Code points of each unit, from left to right; ``unit`` is a pattern that takes the whole text, None a code point."""
    if unit is None:
        return np.ones(len(text), np.uint8)
    return np.array([len(m.group()) for m in re.finditer(unit, text)], np.int64)


def _cuts(unit: str | None):
    def cuts(texts: pd.Series, one: pd.Series, other: pd.Series) -> pd.DataFrame:
        rows = []
        for text, a, b in zip(texts.tolist(), one.tolist(), other.tolist()):
            widths = unit_widths(text, unit)
            if int(widths.sum(dtype=np.int64)) != len(text):
                raise ValueError(f"the units {unit!r} leave out some of a text")
            units, count = SkipList(widths), len(widths)
            first, second = sorted((a % (count + 1), b % (count + 1)))
            rows.append((count, units.offset(first), units.offset(second)))
        return pd.DataFrame(rows, columns=["n", "first", "second"])

    # Else a later filter on the results would cut every text a second time.
    return F.pandas_udf(cuts, "n long, first long, second long").asNondeterministic()


def _check_sentinels(sentinels: tuple[str, str, str]) -> None:
    for one, other in product(sentinels, repeat=2):
        ends = range(1, min(len(one), len(other)) + (one != other))
        if not one or one != other and one in other or any(one.endswith(other[:n]) for n in ends):
            raise ValueError("sentinels must not be empty, hold each other or run into each other")


def fill_in_middle(
    docs: DataFrame,
    seed: int = 1,
    plain_percent: int = 10,
    suffix_first_percent: int = 20,
    unit: str | None = None,
    sentinels: tuple[str, str, str] = SENTINELS,
) -> DataFrame:
    """Cut each text in three at two random places and put the middle last.

    All columns stay, and these are added, in place of columns of these names:
    ``n`` (units of the text), ``form``, ``prefix_chars``, ``middle_chars`` (code
    points) and ``output``. With P, S and M for the sentinels, form ``psm`` is
    P prefix S suffix M middle, ``spm`` is S suffix P prefix M middle, and
    ``plain`` the text as it is, without lengths. ``plain_percent`` of the texts stay
    plain, as do empty ones and those that hold a sentinel; of the others,
    ``suffix_first_percent`` get form ``spm``. ``restored_text`` undoes it.

    The places depend on ``seed`` and ``doc_id`` alone, so repeated rows are cut
    alike, and rows without an id draw the same numbers. A null text counts as
    empty. Only the places are found in Python; texts are put together by Spark.
    No rows in, no rows out.
    """
    _check_sentinels(sentinels)
    prefix_mark, suffix_mark, middle_mark = map(F.lit, sentinels)
    own = docs.drop("n", "form", "prefix_chars", "middle_chars", "output")
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))).cast("binary"), 256)
    draw = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint") for i in range(4)]
    plain = (text == "") | (draw[2] % 100 >= 100 - plain_percent)
    for mark in sentinels:
        plain = plain | F.contains(text, F.lit(mark))
    form = F.when(plain, "plain").when(draw[3] % 100 < suffix_first_percent, "spm").otherwise("psm")
    first, second = F.col("_cut.first"), F.col("_cut.second")
    prefix = F.substring(text, F.lit(1), first)
    middle = F.substring(text, first + 1, second - first)
    suffix = F.substring(text, second + 1, F.length(text))
    return (
        own.withColumn("_cut", _cuts(unit)(text, draw[0], draw[1]))
        .withColumn("_form", form)
        .select(
            *(F.col(f"`{x}`") for x in own.columns),
            F.col("_cut.n").alias("n"),
            F.col("_form").alias("form"),
            F.when(F.col("_form") != "plain", first).alias("prefix_chars"),
            F.when(F.col("_form") != "plain", second - first).alias("middle_chars"),
            F.when(F.col("_form") == "psm", F.concat(prefix_mark, prefix, suffix_mark, suffix, middle_mark, middle))
            .when(F.col("_form") == "spm", F.concat(suffix_mark, suffix, prefix_mark, prefix, middle_mark, middle))
            .otherwise(text)
            .alias("output"),
        )
    )


def restored_text(output: str, form: str, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The text that ``fill_in_middle`` made the column ``output`` from, given the column ``form``."""
    prefix_mark, suffix_mark, middle_mark = sentinels
    between = lambda start, end: F.substring_index(F.substring_index(output, end, 1), start, -1)
    middle = F.substring_index(output, middle_mark, -1)
    return (
        F.when(F.col(form) == "psm", F.concat(between(prefix_mark, suffix_mark), middle, between(suffix_mark, middle_mark)))
        .when(F.col(form) == "spm", F.concat(between(prefix_mark, middle_mark), middle, between(suffix_mark, prefix_mark)))
        .otherwise(F.col(output))
    )

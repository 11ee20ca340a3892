"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.joins import broadcast_if_small
from estatelens.sources.workspace import cut_lineage

#: Up to this size a list of ids goes to every executor; beyond it, documents are shuffled to meet it.
LIST_BYTES = 16 << 20


def without_ids(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents whose ``doc_id`` isn't listed in ``dropped``; those without an id stay."""
    listed = cut_lineage(dropped.select("doc_id").where("doc_id is not null").distinct(), "dropped")
    return docs.join(broadcast_if_small(listed, LIST_BYTES), "doc_id", "left_anti").select(docs.columns)


def in_steps(texts: list[str | None], characters: int = 1 << 20) -> Iterator[slice]:
    """Slices of a batch that hold about so many characters each, or one text."""
    start = size = 0
    for at, text in enumerate(texts):
        size += len(text or "")
        if size >= characters:
            yield slice(start, at + 1)
            start, size = at + 1, 0
    if start < len(texts):
        yield slice(start, len(texts))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of a graph: ``node`` and ``component``, its smallest node.

    ``edges`` has two bigint columns. Each round every node takes the
    neighbour (or itself) that comes first in a hashed order, and the edges
    move to the nodes taken. The graph shrinks by a constant share a round,
    whatever its shape, so the loop ends after a logarithmic number of rounds.
    Nodes without an edge to another node are not listed.
    """
    a, b = edges.columns
    tidy = lambda df, x, y: (
        df.where(F.col(x) != F.col(y))
        .select(F.least(x, y).alias("a"), F.greatest(x, y).alias("b"))
        .distinct()
    )
    left = cut_lineage(tidy(edges, a, b), "edges")
    steps = []
    while not left.isEmpty():
        salt = F.lit(len(steps))
        order = lambda c, salt=salt: F.struct(F.xxhash64(salt, c).alias("h"), F.col(c).alias("id"))
        near = left.select("a", "b").union(left.select("b", "a"))
        taken = cut_lineage(
            near.groupBy(F.col("a").alias("node"))
            .agg(F.min(order("b")).alias("m"))
            .select("node", F.least("m", order("node")).getField("id").alias("next")),
            "taken",
        )
        steps.append(taken)
        moved = left.join(taken.select(F.col("node").alias("a"), F.col("next").alias("x")), "a").join(
            taken.select(F.col("node").alias("b"), F.col("next").alias("y")), "b"
        )
        left = cut_lineage(tidy(moved, "x", "y"), "edges")
    if not steps:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = steps[0].select("node", F.col("next").alias("root"))
    for taken in steps[1:]:
        labels = labels.join(taken.withColumnRenamed("node", "root"), "root", "left").select(
            "node", F.coalesce("next", "root").alias("root")
        )
    labels = cut_lineage(labels, "labels")
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")


def bucket_blocks(entries: DataFrame, rows: int) -> DataFrame:
    """Deal the members of each bucket into blocks of bounded size.

    ``entries`` has ``bucket`` and ``id``. Buckets of one member are dropped.
    A bucket of more than ``rows`` members is dealt into parts of about that
    many, and every two parts meet in a block (``first``, ``second``); parts
    also meet themselves. A hot bucket thus becomes many tasks, and every
    pair of its members still meets in exactly one block.
    """
    counts = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / rows)
    return (
        entries.join(counts, "bucket")
        .withColumn("part", F.pmod(F.xxhash64("id"), parts))
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("bigint"), parts - 1)))
        .select(
            "bucket",
            "id",
            "part",
            F.least("part", "other").alias("first"),
            F.greatest("part", "other").alias("second"),
        )
    )


BLOCK = ["bucket", "first", "second"]


def by_block(df: DataFrame) -> DataFrame:
    """Bring the rows of each block together, in order."""
    return df.repartition(*BLOCK).sortWithinPartitions(*BLOCK)


def whole_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The blocks of a sorted stream, one frame each, however batches cut it."""
    rest: list[pd.DataFrame] = []
    for batch in batches:
        if batch.empty:
            continue
        keys = batch[BLOCK].to_numpy()
        cuts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
        bounds = [0, *cuts.tolist(), len(batch)]
        if rest and (rest[-1][BLOCK].to_numpy()[-1] != keys[0]).any():
            yield pd.concat(rest, ignore_index=True)
            rest = []
        for start, end in zip(bounds, bounds[1:]):
            rest.append(batch.iloc[start:end])
            if end < len(batch):
                yield pd.concat(rest, ignore_index=True) if len(rest) > 1 else rest[0]
                rest = []
    if rest:
        yield pd.concat(rest, ignore_index=True)


class Forest:
    """Groups of positions, joined one link at a time; keeps the links that joined two groups."""

    def __init__(self, size: int) -> None:
        self.group = np.arange(size)
        self.links: list[tuple[int, int]] = []

    def join(self, one: int, others: np.ndarray) -> None:
        """Link position ``one`` with each of ``others``."""
        mine = self.group[one]
        new = others[self.group[others] != mine]
        if len(new):
            groups, at = np.unique(self.group[new], return_index=True)
            self.links += [(one, int(x)) for x in new[at]]
            self.group[np.isin(self.group, groups)] = mine

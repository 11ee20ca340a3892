"""Near-duplicate vectors by random-hyperplane hashing and exact cosines."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.support import BLOCK, Forest, bucket_blocks, by_block, connected_components, whole_blocks
from estatelens.sources.workspace import cut_lineage

#: Vectors that may be compared in one task at once.
BLOCK_ROWS = 4096
#: Vectors of a block that are held against all others in one step.
STEP_ROWS = 256
#: A bucket's name has room for the sides of so many planes, and for so many tables.
MOST_PLANES, MOST_TABLES = 30, (1 << 12) - 1


@lru_cache(maxsize=8)
def _planes(size: int, count: int) -> np.ndarray:
    return np.random.default_rng(size).standard_normal((size, count))


def sign_buckets(vectors: np.ndarray, tables: int, bits: int) -> np.ndarray:
    """For each vector and table, the bucket named by the sides of ``bits`` planes it lies on."""
    sides = vectors @ _planes(vectors.shape[1], tables * bits) > 0
    return sides.reshape(len(vectors), tables, bits) @ (1 << np.arange(bits))


def _hashed(vectors: DataFrame, tables: int, bits: int) -> DataFrame:
    """Distinct vectors with their buckets, numbers and coordinates as bytes."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for size, same in batch.groupby(batch["embedding"].map(len)):
                values = np.stack(same["embedding"].to_list()).astype("<f8")
                unit = values / np.abs(values).max(axis=1, keepdims=True)  # no overflow in squares
                unit /= np.linalg.norm(unit, axis=1, keepdims=True)
                buckets = sign_buckets(unit, tables, bits).astype("<i4")
                for id_, copies, u, b in zip(same["id"], same["copies"], unit, buckets):
                    rows.append((id_, copies, size, u.tobytes(), b.tobytes(), b.tolist()))
            yield pd.DataFrame(rows, columns=["id", "copies", "size", "unit", "signs", "buckets"])

    return vectors.mapInPandas(
        of_batches, "id long, copies long, size int, unit binary, signs binary, buckets array<int>"
    )


def _compare(block: pd.DataFrame, tables: int, least_cosine: float) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """For each row of a block, the vectors linked in it; and the links that join two groups.

    A pair that meets in several tables counts in the first of them alone.
    """
    part, first, second = (block[x].to_numpy() for x in ("part", "first", "second"))
    unit = np.frombuffer(b"".join(block["unit"]), "<f8").reshape(len(block), -1)
    signs = np.frombuffer(b"".join(block["signs"]), "<i4").reshape(len(block), tables)
    copies, table = block["copies"].to_numpy(), int(block["table"].iloc[0])
    linked, forest = np.zeros(len(block), np.int64), Forest(len(block))
    ones, others = np.flatnonzero(part == first), np.flatnonzero(part == second)
    alone = bool(first[0] == second[0])
    for at in range(0, len(ones), STEP_ROWS):
        mine = ones[at : at + STEP_ROWS]
        theirs = others[at:] if alone else others
        i, j = np.nonzero(unit[mine] @ unit[theirs].T >= least_cosine)
        i, j = mine[i], theirs[j]
        fresh = (i < j) if alone else np.ones(len(i), bool)
        for earlier in range(table):
            fresh &= signs[i, earlier] != signs[j, earlier]
        i, j = i[fresh], j[fresh]
        np.add.at(linked, i, copies[j])
        np.add.at(linked, j, copies[i])
        cuts = np.flatnonzero(np.diff(i)) + 1
        for a, b in zip(np.split(i, cuts), np.split(j, cuts)):
            if len(a):
                forest.join(int(a[0]), b)
    return linked, forest.links


def choose_planes(vectors: int, least_cosine: float, missed: float) -> tuple[int, int]:
    """How many tables to use, and planes in each.

    There are about half as many buckets as vectors, so that what shares one by
    chance doesn't grow with the table. Then as many tables follow as find a pair at
    ``least_cosine`` in one of them but for the chance ``missed``.
    """
    same_side = 1 - math.acos(least_cosine) / math.pi
    bits = min(max(vectors.bit_length() - 2, 4), MOST_PLANES)
    while (tables := math.ceil(math.log(missed) / math.log1p(-min(same_side**bits, 0.999)))) > MOST_TABLES:
        bits -= 1
    return tables, bits


def embedding_groups(embeddings: DataFrame, least_cosine: float = 0.95, missed: float = 0.002) -> DataFrame:
    """Link vectors whose cosine is ``least_cosine`` (above 0) or more, and group them transitively.

    Vectors that lie on the same side of some random planes, in any of several
    sets of planes, are compared by their exact cosine in double precision. A
    pair at ``least_cosine`` is missed with the chance ``missed``, closer pairs more
    rarely. Equal vectors are compared once for all of them.

    Returns ``vec_id``, ``n_links`` (other vectors linked directly),
    ``component_id`` (the group's smallest vec_id) and ``kept`` (whether it is
    the row's own). Null, empty and zero vectors and those with a null or
    non-finite component link with nothing, nor do vectors of different
    sizes. Repeated rows count as vectors of their own; rows without an id
    link with nothing. No rows in, no rows out; other columns are ignored.
    """
    values = embeddings.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    sound = (
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    keyed = values.withColumn("key", F.when(sound, F.sha2(F.array_join(F.col("embedding"), ","), 256)))
    keyed = cut_lineage(keyed, "vectors")
    classes = (
        keyed.where("key is not null")
        .groupBy("key")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
    )
    members = classes.select("key", "id", "copies")
    tables, bits = choose_planes(classes.count(), least_cosine, missed)
    hashed = cut_lineage(_hashed(classes.select("id", "copies", "embedding"), tables, bits), "hashed")
    entries = hashed.select("id", "size", F.posexplode("buckets").alias("table", "value")).select(
        F.shiftleft(F.col("size").cast("bigint"), 42)
        .bitwiseOR(F.shiftleft(F.col("table").cast("bigint"), MOST_PLANES))
        .bitwiseOR(F.col("value").cast("bigint"))
        .alias("bucket"),
        "id",
    )
    blocks = (
        bucket_blocks(entries, BLOCK_ROWS)
        .join(hashed.select("id", "copies", "unit", "signs"), "id")
        .withColumn("table", F.shiftright("bucket", MOST_PLANES).bitwiseAND(F.lit(MOST_TABLES)).cast("int"))
    )

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for block in whole_blocks(batches):
            linked, links = _compare(block, tables, least_cosine)
            ids, some = block["id"].to_numpy(), np.flatnonzero(linked)
            if len(some):
                none = pd.array([pd.NA] * len(some), "Int64")
                yield pd.DataFrame({"id": ids[some], "near": none, "linked": linked[some]})
            if links:
                a, b = np.array(links).T
                yield pd.DataFrame({"id": ids[a], "near": pd.array(ids[b], "Int64"), "linked": 0})

    found = cut_lineage(by_block(blocks).mapInPandas(compare, "id long, near long, linked long"), "links")
    groups = connected_components(found.where("near is not null").select("id", "near"))
    counts = found.groupBy("id").agg(F.sum("linked").alias("linked"))
    named = (
        members.join(counts, "id", "left")
        .join(groups.withColumnRenamed("node", "id"), "id", "left")
        .select("key", (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n"), F.coalesce("component", "id").alias("c"))
    )
    component = F.coalesce("c", "vec_id")
    return keyed.select("vec_id", "key").join(named, "key", "left").select(
        "vec_id",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("vec_id") == component, F.lit(True)).alias("kept"),
    )

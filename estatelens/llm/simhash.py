"""Near-duplicate documents by SimHash fingerprints and BK-trees."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.support import (
    BLOCK,
    LIST_BYTES,
    Forest,
    bucket_blocks,
    by_block,
    connected_components,
    whole_blocks,
)
from estatelens.operators.joins import broadcast_if_small
from estatelens.sources.workspace import cut_lineage

#: Fingerprints that may be compared in one task at once.
BLOCK_ROWS = 8192


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text, as a signed number.

    Words are runs without ASCII white space, A-Z in lower case. A bit is
    set if it is set in over half the hashes (XXH64, seed 42) of the word
    shingles, repeats included. A shorter text is one shingle; a text
    without words gives 0.
    """
    from xxhash import xxh64_intdigest

    words = b" ".join(text.encode("utf-8", "surrogatepass").lower().split())
    if not words:
        return 0
    gaps = np.flatnonzero(np.frombuffer(words, np.uint8) == 32)
    starts = np.concatenate([[0], gaps + 1])
    ends = np.concatenate([gaps, [len(words)]])
    count = max(1, len(starts) - shingle_words + 1)
    starts, ends = starts[:count], ends[-count:]
    ones = np.zeros(64, np.int64)
    for at in range(0, count, 1 << 16):  # long texts go through in steps of bounded memory
        spans = zip(starts[at : at + (1 << 16)].tolist(), ends[at : at + (1 << 16)].tolist())
        hashes = np.array([xxh64_intdigest(words[a:b], 42) for a, b in spans], "<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > count, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``code``, the fingerprint of the text (null text: 0)."""

    def of_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            codes = [fingerprint(text or "", shingle_words) for text in batch["text"].tolist()]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "code": np.array(codes, np.int64)})

    return (
        docs.select(F.col("doc_id").cast("string"), "text")
        .mapInPandas(of_batches, "doc_id string, code long")
        .select(F.col("doc_id").cast(docs.schema["doc_id"].dataType), "code")
    )


def tree_links(codes: np.ndarray, members: np.ndarray, queries: np.ndarray, radius: int, forest: Forest) -> None:
    """Link members with the queries within ``radius`` bits, through a BK-tree.

    A node is its first member; the rest are its children, keyed by their
    distance to it. All queries go down the tree together: by the triangle
    inequality, those at distance d from the node need only the edges from
    d - radius to d + radius.
    """
    todo = [(members, queries)]
    while todo:
        members, queries = todo.pop()
        node, rest = members[0], members[1:]
        near = np.bitwise_count(codes[queries] ^ codes[node]).astype(np.int64)
        forest.join(int(node), queries[near <= radius])
        if not len(rest):
            continue
        edges = np.bitwise_count(codes[rest] ^ codes[node]).astype(np.int64)
        for edge in np.unique(edges).tolist():
            follow = queries[np.abs(near - edge) <= radius]
            if len(follow):
                todo.append((rest[edges == edge], follow))


def _shared_bits(code: Column, radius: int) -> Column:
    """Buckets that any two codes within ``radius`` bits share at least one of.

    The 64 bits fall into radius + 2 segments, of which two at least are
    equal in such codes; so each pair of segments gives a bucket.
    """
    count = radius + 2
    edges = [64 * i // count for i in range(count + 1)]
    part = [
        F.shiftrightunsigned(code, low).bitwiseAND(F.lit((1 << (high - low)) - 1)) for low, high in zip(edges, edges[1:])
    ]
    return F.array(
        *(F.xxhash64(F.lit(number), part[i], part[j]) for number, (i, j) in enumerate(combinations(range(count), 2)))
    )


def near_codes(codes: DataFrame, radius: int) -> DataFrame:
    """Links that connect all distinct codes within ``radius`` bits of each other.

    Codes are dealt into buckets by shared segments. Each block of a bucket
    gets the BK-tree of one part of it and searches it with the other, and
    reports only the links that join two groups, never all pairs.
    """
    entries = codes.select(F.explode(_shared_bits(F.col("code"), radius)).alias("bucket"), F.col("code").alias("id"))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = []
        for block in whole_blocks(batches):
            values = block["id"].to_numpy()
            part, first, second = (block[x].to_numpy() for x in ("part", "first", "second"))
            forest = Forest(len(values))
            members, queries = np.flatnonzero(part == first), np.flatnonzero(part == second)
            if len(members) and len(queries):
                tree_links(values.view(np.uint64), members, queries, radius, forest)
            found += [(values[i], values[j]) for i, j in forest.links]
        yield pd.DataFrame(found, columns=["a", "b"], dtype=np.int64)

    return by_block(bucket_blocks(entries, BLOCK_ROWS)).select(*BLOCK, "part", "id").mapInPandas(links, "a long, b long")


def simhash_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Group documents whose fingerprints differ in ``max_bits`` bits or fewer, transitively.

    Returns ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``,
    the smallest doc_id of the group. Equal fingerprints are linked through
    one row, so large groups of copies cost nothing extra. Null, empty and
    blank texts all have fingerprint zero and are linked like others.
    Repeated rows stay; a null id joins its group without naming it. No rows
    in, no rows out; other columns are ignored.
    """
    prints = cut_lineage(fingerprints(docs, shingle_words), "fingerprints")
    codes = prints.groupBy("code").agg(F.min("doc_id").alias("smallest"))
    groups = connected_components(near_codes(codes.select("code"), max_bits))
    named = cut_lineage(
        codes.join(groups.withColumnRenamed("node", "code"), "code", "left").select(
            "code", "smallest", F.coalesce("component", "code").alias("component")
        ),
        "groups",
    )
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    return prints.join(named.join(smallest, "component").select("code", "component_id"), "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Keep exactly one row of each group that ``simhash_groups`` finds: the one with the smallest doc_id.

    Rows count by themselves, so copies go also if they share an id or have
    none. A row without an id is kept only if its whole group has none.
    """
    rows = cut_lineage(docs.withColumn("_row", F.monotonically_increasing_id()), "rows")
    groups = simhash_groups(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words, max_bits)
    members = cut_lineage(
        groups.select(F.col("doc_id").alias("_row"), "component_id").join(rows.select("_row", "doc_id"), "_row"), "members"
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    kept = members.groupBy("component_id").agg(first.alias("first")).select("first._row")
    dropped = cut_lineage(members.join(kept, "_row", "left_anti").select("_row"), "dropped")
    return rows.join(broadcast_if_small(dropped, LIST_BYTES), "_row", "left_anti").select(docs.columns)

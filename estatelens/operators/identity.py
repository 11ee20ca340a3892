"""Grouping listing ids that describe the same property.

Two ids are linked when some row of each shares (a) a full postcode and a
normalised address, or (b) an identical description of at least 200
characters. Groups are the connected components of these links.

Links are formed as *stars*: every id of a shared key points at the key's
smallest id, so a key held by n ids yields n - 1 edges, never n^2 pairs.
Components are then found by minimum-label propagation with pointer
jumping, one checkpointed round at a time; labels only decrease, and the
number of rounds grows with the logarithm of the path lengths in a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions import listing_columns as lc
from estatelens.sources.workspace import cut_lineage

# Shortest description treated as identifying a property.
MIN_DESCRIPTION_CHARS = 200


def normal_address(col: str = "Address"):
    """Lower-cased, trimmed, with every run of white space made one space."""
    return F.trim(F.regexp_replace(F.lower(F.col(col)), r"\s+", " "))


def identity_keys(raw: DataFrame, min_description_chars: int = MIN_DESCRIPTION_CHARS) -> DataFrame:
    """Distinct ``(kind, key, id)`` rows. Descriptions are keyed by their
    SHA-256 digest, so only 64 characters per key are shuffled, whatever the
    text's length."""
    postcode = lc.full_postcode()
    address = raw.select(
        F.lit("address").alias("kind"),
        F.concat_ws("\u0000", postcode, normal_address()).alias("key"),
        "id",
    ).where(postcode.isNotNull() & F.col("Address").isNotNull())
    text = raw.where(F.length("Description") >= min_description_chars).select(
        F.lit("description").alias("kind"), F.sha2(F.col("Description"), 256).alias("key"), "id"
    )
    return address.union(text).distinct()


def star_edges(keys: DataFrame) -> DataFrame:
    """``(src, dst)``: each id of a key linked to the key's smallest id. The
    smallest id per key is a map-side-combined aggregate; joining it back is
    a join whose small side has one row per key."""
    rep = keys.groupBy("kind", "key").agg(F.min("id").alias("rep"))
    return (
        keys.join(rep, ["kind", "key"])
        .where(F.col("id") != F.col("rep"))
        .select(F.col("id").alias("src"), F.col("rep").alias("dst"))
        .distinct()
    )


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` with ``component`` the smallest id connected to
    ``id``. ``nodes`` has ``id``; ``edges`` has ``src, dst`` (undirected)."""
    both = cut_lineage(
        edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .distinct()
    )
    first = both.groupBy("src").agg(F.min("dst").alias("m"))
    labels = cut_lineage(
        nodes.select("id").distinct().join(first, nodes["id"] == first["src"], "left")
        .select("id", F.least(F.col("id"), F.coalesce(F.col("m"), F.col("id"))).alias("label"))
    )
    changed = True
    while changed:
        neighbour = both.join(labels, both["src"] == labels["id"]).select(
            both["dst"].alias("id"), labels["label"], F.lit(None).cast("bigint").alias("old")
        )
        own = labels.select("id", "label", F.col("label").alias("old"))
        merged = own.union(neighbour).groupBy("id").agg(F.min("label").alias("label"), F.max("old").alias("old"))
        parent = merged.select(F.col("id").alias("pid"), F.col("label").alias("plabel"))
        jumped = merged.join(parent, merged["label"] == parent["pid"], "left").select(
            "id", F.least(F.col("label"), F.coalesce(F.col("plabel"), F.col("label"))).alias("label"), "old"
        )
        stored = cut_lineage(jumped)
        changed = not stored.where(F.col("label") != F.col("old")).isEmpty()
        labels = stored.select("id", "label")
    return labels.withColumnRenamed("label", "component")


def property_identity_groups(raw: DataFrame) -> DataFrame:
    """``(id, group_id, group_size)`` for every distinct id of the snapshots."""
    nodes = raw.select("id").distinct()
    comps = connected_components(nodes, star_edges(identity_keys(raw)))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comps.join(sizes, "component").select(
        "id", F.col("component").alias("group_id"), "group_size"
    )

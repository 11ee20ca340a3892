"""Sharding on a consistent-hash ring with virtual nodes and bounded loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CELL_BITS = 14


def _cell(*of: str | Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(*of), 64 - CELL_BITS).cast("int")


def _visits(cells: DataFrame, shards: int, virtual_nodes: int) -> DataFrame:
    """One row: the virtual nodes in clockwise order, twice round the ring,
    each with the number of keys that have set out by then (``upto``)."""
    spark = cells.sparkSession
    shard, replica = (F.col("id") % shards).cast("int"), F.floor(F.col("id") / shards)
    nodes = spark.range(shards * virtual_nodes).select(shard.alias("shard"), _cell(F.lit("node"), shard, replica).alias("cell"))
    first = nodes.join(cells, "cell").select(F.lit(0).alias("lap"), "cell", "shard", "upto", "total")
    second = first.select(F.lit(1).alias("lap"), "cell", "shard", F.col("total").alias("upto"), "total")
    return (
        first.union(second)
        .groupBy()
        .agg(F.sort_array(F.collect_list(F.struct("lap", "cell", "shard", "upto"))).alias("visits"), F.max("total").alias("total"))
        .where("total > 0")
    )


def _spans(visits: DataFrame, shards: int) -> DataFrame:
    """Let the queue of keys pass the nodes: each takes what its shard has room for.

    Keys queue in ring order, so the keys that a node takes are a span of
    ranks. Shards have room for all keys together, so nobody is left after
    the second lap.
    """
    room = F.transform(
        F.sequence(F.lit(0), F.lit(shards - 1)),
        lambda s: F.floor(F.col("total") / shards) + F.when(s < F.col("total") % shards, 1).otherwise(0),
    )
    start = F.struct(
        F.lit(0).cast("bigint").alias("placed"),
        room.cast("array<bigint>").alias("room"),
        F.array().cast("array<struct<shard:int,start:bigint,end:bigint,left:bigint>>").alias("spans"),
    )

    def visit(state: Column, node: Column) -> Column:
        left = F.get(state["room"], node["shard"])
        take = F.least(node["upto"] - state["placed"], left)
        span = F.struct(
            node["shard"].alias("shard"),
            state["placed"].alias("start"),
            (state["placed"] + take).alias("end"),
            left.alias("left"),
        )
        return F.struct(
            (state["placed"] + take).alias("placed"),
            F.transform(state["room"], lambda x, s: F.when(s == node["shard"], x - take).otherwise(x)).alias("room"),
            F.when(take > 0, F.concat(state["spans"], F.array(span))).otherwise(state["spans"]).alias("spans"),
        )

    spans = visits.select("total", F.explode(F.aggregate("visits", start, visit, lambda s: s["spans"])).alias("s"))
    size = F.floor(F.col("total") / shards) + F.when(F.col("s.shard") < F.col("total") % shards, 1).otherwise(0)
    return spans.select("total", "s.shard", "s.start", "s.end", (size - F.col("s.left")).alias("slot"))


def assign_shards(docs: DataFrame, shards: int, virtual_nodes: int = 64) -> DataFrame:
    """Deal documents into ``shards`` whose row counts differ by one at most.

    A document's id gives its place on the ring, and the next virtual node
    clockwise names its shard. A full shard passes its surplus on clockwise,
    so balance holds whatever the hash does, and most documents stay with
    the shard their id names when rows come or go.

    Only counts a ring cell (2^14 of them) and spans a node (at most two for
    each virtual node) are gathered, however many documents there are;
    documents are ranked within their cells.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text and 16 more),
    ``text_crc32``, ``law`` (``rows``), ``shard``, ``slot`` (place in the shard,
    from 0) and ``grown_shard`` (null: with another number of shards, other
    documents overflow). A null text counts as empty. Repeated rows are
    placed one by one. Rows without an id share one ring cell. No rows in, no
    rows out; other columns are ignored.
    """
    spark = docs.sparkSession
    counts = docs.select(_cell("doc_id").alias("cell")).groupBy("cell").count()
    ring = Window.orderBy("cell")
    cells = (
        spark.range(1 << CELL_BITS)
        .select(F.col("id").cast("int").alias("cell"))
        .join(counts, "cell", "left")
        .select(
            "cell",
            F.coalesce("count", F.lit(0)).alias("count"),
            F.sum(F.coalesce("count", F.lit(0))).over(ring).alias("upto"),
            F.sum(F.coalesce("count", F.lit(0))).over(Window.partitionBy()).alias("total"),
        )
    )
    # Spans cut at every 4096th of the ranks, so a document finds its span by an equality.
    stride = F.floor(F.col("total") / 4096) + 1
    lookup = (
        _spans(_visits(cells, shards, virtual_nodes), shards)
        .withColumn("stride", stride)
        .withColumn("step", F.explode(F.sequence(F.floor(F.col("start") / F.col("stride")), F.floor((F.col("end") - 1) / F.col("stride")))))
        .groupBy("step")
        .agg(F.collect_list(F.struct("shard", "start", "end", "slot")).alias("spans"))
    )
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id",
        _cell("doc_id").alias("cell"),
        (F.octet_length(text) + 16).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    inner = Window.partitionBy("cell").orderBy(F.xxhash64("doc_id"), "doc_id", "size", "text_crc32")
    ranked = (
        rows.withColumn("nth", F.row_number().over(inner))
        .join(F.broadcast(cells.select("cell", (F.col("upto") - F.col("count")).alias("before"), stride.alias("stride"))), "cell")
        .withColumn("rank", F.col("before") + F.col("nth") - 1)
        .withColumn("step", F.floor(F.col("rank") / F.col("stride")))
    )
    mine = F.get(F.filter("spans", lambda s: (s["start"] <= F.col("rank")) & (F.col("rank") < s["end"])), F.lit(0))
    return (
        ranked.join(F.broadcast(lookup), "step")
        .withColumn("mine", mine)
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("rows").alias("law"),
            F.col("mine.shard").alias("shard"),
            (F.col("mine.slot") + F.col("rank") - F.col("mine.start")).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )

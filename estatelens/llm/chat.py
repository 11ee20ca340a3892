"""Chat transcripts as training texts, once from each participant's side."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.sources.workspace import cut_lineage

END = "<|end|>\n"


def _plain(text: Column) -> Column:
    """Text that can't be read as a marker."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def _numbered(messages: DataFrame) -> DataFrame:
    """The messages of each dialogue with their ``number`` in it, from 0, and its ``length``.

    All messages are sorted as one table and counted by piece of it, so a huge
    dialogue is spread over many tasks.
    """
    order = ["conv_id", "turn", "role", "beginning", "digest", "tie"]
    stored = cut_lineage(
        messages.select("conv_id", "turn", "role", "text")
        .withColumn("beginning", F.substring("text", 1, 64))
        .withColumn("digest", F.xxhash64("text"))
        .withColumn("tie", F.monotonically_increasing_id())
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("conv_id", "role", "text", F.monotonically_increasing_id().alias("at")),
        "messages",
    ).withColumn("piece", F.shiftright("at", 33))
    dialogue = Window.partitionBy("conv_id")
    before = F.sum("n").over(dialogue.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1))
    pieces = (
        stored.groupBy("conv_id", "piece")
        .agg(F.min("at").alias("first"), F.count("*").alias("n"))
        .select("conv_id", "piece", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), F.sum("n").over(dialogue).alias("length"))
    )
    return stored.join(pieces, ["conv_id", "piece"]).select(
        "conv_id", "role", "text", (F.col("at") + F.col("shift")).alias("number"), "length"
    )


def rotate_perspectives(
    messages: DataFrame, context_roles: tuple[str, ...] = ("system",), part_messages: int = 64, lead_in: int = 4
) -> DataFrame:
    """Render every dialogue once for each participant, with that speaker as the assistant.

    ``messages`` has ``conv_id``, ``turn``, ``role`` (who speaks) and ``text``.
    The chosen speaker's messages become ``assistant`` messages, those of
    others ``user`` messages with the speaker's name, and those of
    ``context_roles``, who are no participants, stay what they are. A message
    reads ``<|header|>``, line break, text, ``<|end|>``, line break.

    Long dialogues come in parts of ``part_messages`` messages, so that none
    has to fit into one row. Each later part begins with what the reader of its
    first message needs: the messages of ``context_roles`` from the first part and
    the last ``lead_in`` messages of the part before. Returns ``conv_id``, ``speaker``, ``part`` (from 0),
    ``text``, and ``trained``: start and length, in characters, of what the speaker
    says in it, end markers included, which is what a model should learn; what
    an earlier part held already is left out.

    Messages are ordered by turn, then by role and the beginning of the text;
    those without a turn come first. Equal messages all count. A message
    without a role is an unnamed user's, and a null text is empty. Dialogues
    without a participant give no rows. A message without a conv_id is a
    dialogue of its own. Other columns are ignored.
    """
    takes_part = F.col("role").isNotNull() & ~F.col("role").isin(*context_roles)
    part = F.floor(F.col("number") / part_messages)
    last = F.floor((F.col("length") - 1) / part_messages)
    leads_in = (F.col("number") % part_messages >= part_messages - lead_in) & (part < last)
    is_context = F.col("role").isin(*context_roles) & (part == 0) & (last > 0)
    later = F.when(is_context, F.sequence(F.lit(1).cast("bigint"), last)).when(leads_in, F.array(part + 1))
    held_by = F.concat(F.array(part), F.coalesce(later, F.array().cast("array<bigint>")))
    message = F.struct("number", "role", "text", (part == F.col("part")).alias("new"))
    named = messages.where("conv_id is not null")
    parts = (
        _numbered(named)
        .withColumn("part", F.explode(held_by))
        .groupBy("conv_id", "part")
        .agg(F.sort_array(F.collect_list(message)).alias("messages"))
    )
    speakers = named.where(takes_part).select("conv_id", F.col("role").alias("speaker")).distinct()
    alone = (
        messages.where(F.col("conv_id").isNull() & takes_part)
        .withColumn("number", F.lit(0).cast("bigint"))
        .withColumn("part", part)
        .select("conv_id", "part", F.array(message).alias("messages"), F.col("role").alias("speaker"))
    )
    own = lambda m: F.coalesce(m["role"] == F.col("speaker"), F.lit(False))

    def header(m: Column) -> Column:
        name = F.when(m["role"].isNull(), "user").otherwise(F.concat(F.lit("user name="), _plain(m["role"])))
        kind = F.when(own(m), "assistant").when(m["role"].isin(*context_roles), m["role"]).otherwise(name)
        return F.concat(F.lit("<|"), kind, F.lit("|>\n"))

    pieces = F.transform(
        "messages",
        lambda m: F.struct(header(m).alias("head"), F.concat(_plain(m["text"]), F.lit(END)).alias("body"), (own(m) & m["new"]).alias("learnt")),
    )
    spans = F.aggregate(
        "pieces",
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda s, p: F.struct(
            (s["at"] + F.length(p["head"]) + F.length(p["body"])).alias("at"),
            F.when(
                p["learnt"],
                F.concat(
                    s["spans"],
                    F.array(F.struct((s["at"] + F.length(p["head"])).alias("start"), F.length(p["body"]).alias("length"))),
                ),
            )
            .otherwise(s["spans"])
            .alias("spans"),
        ),
        lambda s: s["spans"],
    )
    return (
        parts.join(speakers, "conv_id")
        .union(alone)
        .select("conv_id", "speaker", "part", pieces.alias("pieces"))
        .select(
            "conv_id",
            "speaker",
            "part",
            F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"),
            spans.alias("trained"),
        )
    )

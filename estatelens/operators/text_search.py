"""Ranked search of listing descriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.operators.joins import broadcast_if_small
from estatelens.sources.workspace import cut_lineage

#: How soon further occurrences of a word stop counting, and how much the length of a text counts.
SATURATION, LENGTH_WEIGHT = 1.2, 0.75


def words(text: str | Column) -> Column:
    """The words of a text in lower case: runs of letters, combining marks and decimal digits."""
    c = F.col(text) if isinstance(text, str) else text
    return F.regexp_extract_all(F.lower(c), F.lit(r"[\p{L}\p{M}\p{Nd}]+"), F.lit(0))


def latest_descriptions(raw: DataFrame) -> DataFrame:
    """Each listing's newest description; of several on one day, the first in code-point order."""
    order = Window.partitionBy("id").orderBy(F.col("ingest_date").desc(), "Description")
    ranked = raw.where("Description is not null").select("id", "Description", F.row_number().over(order).alias("__rank"))
    return ranked.where("__rank = 1").drop("__rank")


def postings(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """An index of the ``wanted`` words (column ``word``): ``word``, ``id``, ``n_words`` of the text, ``times`` in it.

    ``texts`` has ``id`` and ``Description``. What other words a text has is one
    row with a null word, so the index also knows every text with a word.
    """
    listed = broadcast_if_small(wanted.withColumn("found", F.col("word")))
    return (
        texts.select("id", words("Description").alias("all"))
        .select("id", F.size("all").alias("n_words"), F.explode("all").alias("word"))
        .join(listed, "word", "left")
        .groupBy("id", "n_words", F.col("found").alias("word"))
        .agg(F.count(F.lit(1)).alias("times"))
    )


def search_descriptions(searches: DataFrame, raw: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` listings for the keywords of each search: ``search_id, rank, id, score``.

    Texts are ranked by BM25: a word counts more the fewer texts have it, the
    more often it occurs, and the shorter the text. Searches without a match
    are absent. Searches for the same words are answered once.
    """
    asked = searches.select("search_id", F.array_sort(F.array_distinct(words("keywords"))).alias("asked")).where(F.size("asked") > 0)
    terms = asked.select("asked").distinct().withColumn("word", F.explode("asked"))
    index = cut_lineage(postings(latest_descriptions(raw), terms.select("word").distinct()), "postings")
    total, mean = index.select("id", "n_words").distinct().agg(F.count(F.lit(1)), F.avg("n_words")).first()
    hits = index.where("word is not null")
    spread = hits.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    rarity = F.log(1 + (F.lit(total) - F.col("n") + 0.5) / (F.col("n") + 0.5))
    length = 1 - LENGTH_WEIGHT + LENGTH_WEIGHT * F.col("n_words") / F.lit(mean)
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * length)
    scores = (
        hits.join(broadcast_if_small(terms.join(spread, "word")), "word")
        .groupBy("asked", "id")
        .agg(F.round(F.sum(weight), 6).alias("score"))
    )
    order = Window.partitionBy("asked").orderBy(F.col("score").desc(), "id")
    ranked = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    return asked.join(ranked, "asked").select("search_id", "rank", "id", "score")

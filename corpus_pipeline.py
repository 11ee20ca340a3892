"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and decides on all
of them; ``run`` writes what it returns and reads it back for the next.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.decontamination import find_contamination
from estatelens.llm.languages import UNKNOWN
from estatelens.llm.packing import pack_documents
from estatelens.llm.queries import with_languages, word_tokenizer
from estatelens.llm.repeats import remove_repeats
from estatelens.llm.simhash import keep_one_per_group
from estatelens.llm.support import LIST_BYTES
from estatelens.operators.joins import broadcast_if_small
from estatelens.sources.workspace import cut_lineage


def _boxed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns ``used``, and the others in one, where no result can take their names."""
    others = [F.col(f"`{x}`") for x in docs.columns if x not in used]
    return docs.select(*used, F.struct(F.lit(0).alias("_"), *others).alias("_others"))


def _unboxed(boxed: DataFrame, columns: list[str], used: tuple[str, ...], **changed: Column) -> DataFrame:
    own = {x: F.col(x) if x in used else F.col("_others").getField(x) for x in columns} | {x: c for x, c in changed.items() if x in columns}
    return boxed.select(*(column.alias(name) for name, column in own.items()))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, and those for which no language is likelier than all others together.

    Null and empty texts go, as they have no letter. Repeated rows are judged
    alike, all columns stay as they are, and no rows give no rows.
    """
    used = ("doc_id", "text", "lang")
    known = with_languages(_boxed(docs, *used)).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5))
    return _unboxed(known, docs.columns, used)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group with nearly the same fingerprint, whether or not they have ids of their own."""
    return keep_one_per_group(docs, shingle_words=4, max_bits=4)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 100 bytes or more that stand in an earlier document too.

    Characters that a cut runs through go as well, and so do documents of
    which nothing is left. Where texts are cut, ``n_chars`` follows, if there
    is such a column; all others stay as they are. Null and empty texts stay.
    Rows that share id and text count as one document and don't cut each other.
    No rows give no rows.
    """
    used = ("doc_id", "text")
    cut = remove_repeats(_boxed(docs, *used), length=100)
    rest = F.replace(F.make_valid_utf8(F.col("kept").cast("string")), F.lit("�"), F.lit(""))
    changed = F.coalesce(F.col("n_removed") > 0, F.lit(False))
    shorter = {"text": F.when(changed, rest).otherwise(F.col("text"))}
    if "n_chars" in docs.columns:
        before = F.col("_others.n_chars")
        shorter["n_chars"] = F.when(changed, F.length(rest)).otherwise(before).cast(docs.schema["n_chars"].dataType)
    return _unboxed(cut.where(~changed | (F.octet_length("kept") > 0)), docs.columns, used, **shorter)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten words in a row of a benchmark item.

    Texts are told apart by a digest, so that documents without an id, or with
    one that others have too, are judged by their own text. Null and empty texts
    stay, repeated rows stay or go together, and no rows give no rows.
    """
    digest = F.md5(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    found = find_contamination(docs.select(digest.alias("doc_id"), "text"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    listed = cut_lineage(found.where("contaminated").select(F.col("doc_id").alias("_digest")).distinct(), "contaminated")
    return docs.join(broadcast_if_small(listed, LIST_BYTES), digest == F.col("_digest"), "left_anti")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document's tokens a place in sequences of 2048.

    A null or empty text is one end token. Repeated rows are packed one by one,
    other columns are left out, and no rows give no rows.
    """
    return pack_documents(docs, word_tokenizer(), capacity=2048, end_id=0)


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("repeated passage removal", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs

"""The corpus jobs over the standard tables. Each takes the session and the folder of the tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.chat import rotate_perspectives
from estatelens.llm.decontamination import find_contamination
from estatelens.llm.embeddings import embedding_groups
from estatelens.llm.filter_audit import audit_filters
from estatelens.llm.html_text import extract_text
from estatelens.llm.infilling import fill_in_middle, restored_text
from estatelens.llm.languages import identify_languages, train_language_model
from estatelens.llm.packing import pack_documents
from estatelens.llm.repeats import remove_repeats
from estatelens.llm.sharding import assign_shards
from estatelens.llm.simhash import simhash_groups
from estatelens.llm.url_filters import judge_urls
from estatelens.llm.web_archives import read_archives, write_archives
from estatelens.sources.workspace import new_work_dir

#: Verdict, host and start of the path. A rule holds for subdomains too; the longest that fits wins.
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def word_tokenizer() -> str:
    """The vocabulary file for packing, in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the words that lie in ten-word passages of benchmark items, and which items those are."""
    found = find_contamination(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        "n_items",
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        "contaminated",
    )


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether the URL of each page is allowed or blocked, and by which rule."""
    return judge_urls(_table(spark, sf_dir, "pages"), URL_RULES)


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents with nearly the same SimHash fingerprint."""
    return simhash_groups(_table(spark, sf_dir, "documents"), shingle_words=4, max_bits=4)


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The visible text of each web page."""
    return extract_text(_table(spark, sf_dir, "pages"))


def near_duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of vectors with a cosine of 0.95 or more."""
    return embedding_groups(_table(spark, sf_dir, "embeddings"), least_cosine=0.95)


def chat_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each conversation as a training text for each of its participants."""
    return rotate_perspectives(_table(spark, sf_dir, "conversations"))


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A place for each document in one of 40 shards of equal row counts."""
    return assign_shards(_table(spark, sf_dir, "documents"), shards=40)


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A place for each document's tokens in sequences of 2048."""
    return pack_documents(_table(spark, sf_dir, "documents"), word_tokenizer(), capacity=2048, end_id=0)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many bytes repeat earlier text of 100 bytes or more, and a digest of the rest."""
    cut = remove_repeats(_table(spark, sf_dir, "documents").select("doc_id", "text"), length=100)
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def held_out() -> Column:
    """A quarter of the documents, by id, that the language model never learns from; so are those without an id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(True))


def with_languages(docs: DataFrame) -> DataFrame:
    """Documents with the language that a model learnt from three quarters of them finds."""
    return identify_languages(docs, train_language_model(docs.where(~held_out())))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, as found in its text."""
    found = with_languages(_table(spark, sf_dir, "documents"))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The pages as they come back from web archives that they were written to."""
    pages, folder = _table(spark, sf_dir, "pages"), new_work_dir(spark, "archives")
    write_archives(pages, folder)
    key = pages.schema["page_id"].dataType
    return read_archives(spark, folder, with_data=False).where("last").select(
        F.col("record_id").cast(key).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(key).alias("refers_to"),
    )


def infilling_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document cut for fill-in-the-middle training, with digests of the result and of the text rebuilt from it."""
    cut = fill_in_middle(_table(spark, sf_dir, "documents").select("doc_id", "text"), seed=1)
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return cut.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        digest(F.col("output")).alias("output_sha256"),
        digest(restored_text("output", "form")).alias("restored_sha256"),
    )


def filter_interactions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What five quality filters remove from each source, in every order of applying them."""
    return audit_filters(_table(spark, sf_dir, "documents"), _table(spark, sf_dir, "labels"), part="source")

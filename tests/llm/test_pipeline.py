"""Stages of the corpus pipeline, on small invented rows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(3)
    texts = [" ".join(str(rng.randrange(10**6)) for _ in range(40)) for _ in range(4)]
    rows = [(5, texts[0]), (5, texts[0]), (4, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[2]), (7, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(4, texts[0]), (None, texts[1]), (7, texts[2]), (7, texts[3])], key=str)
    assert corpus_pipeline.drop_near_duplicates(spark, docs.limit(0), "").count() == 0


@pytest.fixture(scope="module")
def docs(spark):
    """Invented documents with null ids and texts, shared ids, repeated rows and columns named like results."""
    rng = random.Random(8)
    say = lambda words, n: " ".join(rng.choice(words) for _ in range(n))
    rows = [(i, say(["the", "house", "and", "garden", "with"], 60), "en") for i in range(80)]
    rows += [(100 + i, say(["das", "haus", "und", "der", "garten"], 60), "de") for i in range(80)]
    passage = " ".join(str(n) for n in range(1000, 1040))
    rows += [(300, f"first {passage} one", "en"), (301, f"second {passage} zwölf", "en"), (302, passage, "en")]
    rows += [(400, None, None), (401, "", None), (402, "12 34", None), (None, f"no id {say(['item', 'words'], 4)}", "en")]
    rows += [(5, "shares its id with another text", "en"), rows[0]]
    names = ["score", "lang_pred", "kept", "n_bytes", "n_removed", "n_spans", "start", "check"]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)
    return frame.select("*", *(F.lit(f"own {x}").alias(x) for x in names))


def texts_of(frame):
    return sorted((r["text"] or "" for r in frame.collect()))


def own_columns_stay(before, after):
    assert after.columns == before.columns
    for name in before.columns[3:]:
        assert {r[0] for r in after.select(name).distinct().collect()} <= {f"own {name}"}


def test_texts_without_a_language_go(spark, docs):
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    own_columns_stay(docs, kept)
    left = texts_of(kept)
    assert len(left) >= 160 and not {"", "12 34"} & set(left)
    assert corpus_pipeline.keep_known_languages(spark, docs.limit(0), "").count() == 0


def test_repeated_passages_go_and_their_documents_stay(spark, docs):
    frame = docs.where("doc_id >= 300 or doc_id is null").withColumn("n_chars", F.length("text"))
    cut = corpus_pipeline.cut_repeated_passages(spark, frame, "")
    assert cut.columns == frame.columns
    own_columns_stay(docs.where("doc_id >= 300"), cut.drop("n_chars"))
    left = {r["doc_id"]: r for r in cut.collect()}
    assert len(left[300]["text"]) > 200 and left[301]["text"] == "secondzwölf" and 302 not in left
    assert left[400]["text"] is None and left[401]["text"] == ""
    assert all(r["n_chars"] == len(r["text"]) for r in left.values() if r["text"] is not None)
    assert "n_chars" not in corpus_pipeline.cut_repeated_passages(spark, docs.limit(0), "").columns


def test_contaminated_texts_go_whatever_their_ids(spark, docs, tmp_path):
    item = " ".join(f"question{n}" for n in range(12))
    leaks = spark.createDataFrame([(5, f"a {item}"), (None, f"b {item} c"), (None, "clean"), (5, "clean too")], "doc_id long, text string")
    spark.createDataFrame([("i1", item)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    frame = docs.unionByName(leaks, allowMissingColumns=True)
    kept = corpus_pipeline.drop_contaminated(spark, frame, str(tmp_path))
    assert kept.columns == docs.columns
    assert texts_of(kept) == sorted([*texts_of(docs), "clean", "clean too"])
    assert corpus_pipeline.drop_contaminated(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_every_document_is_packed(spark, docs):
    packed = corpus_pipeline.pack_sequences(spark, docs, "")
    assert packed.where("piece = 0").count() == docs.count()
    assert corpus_pipeline.pack_sequences(spark, docs.limit(0), "").count() == 0

"""The stages from documents to sequences on tables with odd rows."""

import random

import corpus_pipeline
import pytest

COLUMNS = "doc_id long, text string, quality string, secrets string, path string, key string"


def _table(spark, folder, rows):
    rows = [(doc_id, text, f"q{k}", f"s{k}", "p", "k") for k, (doc_id, text) in enumerate(rows)]
    path = f"{folder}/documents.parquet"
    spark.createDataFrame(rows, COLUMNS).repartition(3).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture()
def texts():
    rng = random.Random(7)
    return [" ".join(rng.choices([f"w{k}" for k in range(500)], k=80)) for _ in range(5)]


def test_copies_are_dropped_row_by_row(spark, scratch, texts):
    a, b, c, d, e = texts
    near = d + " more"
    rows = [(1, a), (1, b), (2, a), (3, c), (3, c), (None, d), (None, near), (None, e), (4, None), (5, "")]
    docs = _table(spark, scratch, rows)
    once = corpus_pipeline.drop_exact_copies(spark, docs, scratch)
    assert once.columns == docs.columns
    kept = sorted((r.doc_id or 0, r.text or "") for r in once.collect())
    assert kept == sorted([(1, b), (2, a), (3, c), (0, d), (0, near), (0, e), (5, "")])
    left = [r.text for r in corpus_pipeline.drop_near_copies(spark, docs, scratch).collect()]
    assert sorted(t for t in left if t and t not in (d, near)) == sorted([a, b, c, e])
    assert (d in left) + (near in left) == 1
    assert left.count(None) + left.count("") == 2


def test_rows_that_are_not_from_files_are_told_apart(spark, scratch, texts):
    docs = spark.createDataFrame([(1, texts[0]), (1, texts[0]), (1, texts[1])], "doc_id long, text string")
    found = corpus_pipeline.drop_exact_copies(spark, docs, scratch).collect()
    assert sorted(r.text for r in found) == sorted(texts[:2])


def test_columns_of_any_name_pass_through(spark, scratch, texts):
    # The credential is made up for this test.
    docs = _table(spark, scratch, [(1, texts[0]), (2, "password = hunter22hunter")])
    hidden = {r.doc_id: r for r in corpus_pipeline.hide_secrets(spark, docs, scratch).collect()}
    assert (hidden[1].secrets, hidden[1].text) == ("s0", texts[0])
    assert (hidden[2].secrets, hidden[2].text) == ("s1", "[secret]")
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.keep_good_text(spark, docs, scratch).columns == docs.columns


def test_an_empty_table_gives_no_sequences(spark, scratch):
    _table(spark, scratch, [])
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    assert corpus_pipeline.run(spark, scratch).isEmpty()

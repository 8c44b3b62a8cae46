from quarry.llm.classifier import document_quality, keep_good_documents, score_documents
from tests.conftest import data_dir, data_root


def test_held_out_documents_are_told_apart(spark):
    folder = data_dir("sf0.01")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    rows = document_quality(spark, folder).collect()
    assert len(rows) == spark.read.parquet(f"{folder}/documents.parquet").count()
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    judged = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    good = [p for q, p in judged if q == 1]
    bad = [1 - p for q, p in judged if q == 0]
    assert len(bad) > 10 and sum(good) / len(good) > 0.97 and sum(bad) / len(bad) > 0.85


def test_odd_rows(spark):
    rows = document_quality(spark, f"{data_root()}/odd").collect()
    assert len(rows) == 1000 and all(r.score is not None for r in rows)
    # Invented texts without any label, and a table without rows.
    docs = spark.createDataFrame([(1, None, 3), (None, "", 4), (2, "words here", 5)], "doc_id long, text string, score int")
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {r.score for r in score_documents(docs, none).collect()} == {0.5}
    assert score_documents(docs.limit(0), none).count() == 0
    assert keep_good_documents(docs, none).columns == docs.columns

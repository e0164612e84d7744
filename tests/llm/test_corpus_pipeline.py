"""The pipeline's stages on the small and the odd tables."""

import pytest

import corpus_pipeline
from stratum.llm import queries


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
def test_stages_keep_columns_and_never_add_rows(spark, data_root, tables):
    folder = f"{data_root}/{tables}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.columns == columns, name
        assert docs.count() <= count
        count = docs.count()
    assert 0 < count
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_stages_keep_input_columns_named_like_their_own(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").selectExpr("*", "doc_id toxicity", "doc_id leaks", "doc_id offending")
    for _, stage in corpus_pipeline.STAGES[:4]:
        docs = stage(spark, docs, f"{data_root}/sf0.001").checkpoint()
    assert docs.where("doc_id = toxicity and doc_id = leaks and doc_id = offending").count() == docs.count() > 0


QUERIES = ["near_duplicate_groups", "token_file_digest", "token_counts", "personal_data", "document_languages", "document_quality", "document_toxicity", "unrepeated_texts"]


@pytest.mark.parametrize("name", QUERIES)
def test_queries_return_a_row_for_every_odd_document(spark, data_root, name):
    folder = f"{data_root}/odd"
    expected = sorted((row.doc_id for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id").collect()), key=str)
    assert sorted((row.doc_id for row in getattr(queries, name)(spark, folder).collect()), key=str) == expected

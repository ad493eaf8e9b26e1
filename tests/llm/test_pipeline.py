import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellarml.llm.common import read
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder(spark, odd_docs, tmp_path_factory):
    """The smallest tables, with odd rows among the documents."""
    path = str(tmp_path_factory.mktemp("corpus"))
    for name in ("labels", "benchmark"):
        os.symlink(os.path.join(data_dir("sf0.001"), f"{name}.parquet"), f"{path}/{name}.parquet")
    docs = read(spark, data_dir("sf0.001"), "documents")
    odd = odd_docs.selectExpr("-doc_id - 100 as doc_id", "text", "lang", "source", "length(text) as n_chars")
    docs.unionByName(odd).write.parquet(f"{path}/documents.parquet")
    return path


def test_stages_keep_columns_and_only_drop_rows(spark, folder):
    docs = read(spark, folder, "documents").cache()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns
        assert 0.5 * docs.count() < kept.count() <= docs.count(), name
        assert kept.exceptAll(docs).count() == 0
        docs = kept


def test_whole_run(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    assert len(rows) == len({r.doc_id for r in rows}) > 50
    assert all(r.ids[-1] == 2 for r in rows)


def test_documents_stay_when_nothing_can_be_learned(spark, tmp_path):
    docs = read(spark, data_dir("sf0.001"), "documents").withColumn("lang", F.lit(None).cast("string"))
    read(spark, data_dir("sf0.001"), "labels").where("false").write.parquet(f"{tmp_path}/labels.parquet")
    for stage in (corpus_pipeline.keep_known_languages, corpus_pipeline.keep_good_quality):
        assert stage(spark, docs, str(tmp_path)).count() == docs.count()


def test_empty_documents(spark, folder):
    docs = read(spark, folder, "documents").where("false")
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
        assert docs.count() == 0

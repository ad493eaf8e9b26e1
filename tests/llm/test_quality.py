import numpy as np

from cellarml.llm.common import read, split_remainder
from cellarml.llm.quality import FEATURES, document_quality, fit_additive, fit_quality, quality_score


def test_tables_learn_single_and_paired_effects():
    rng = np.random.default_rng(3)
    x = rng.random((6000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.3)).astype(float)
    model = fit_additive(x[:4000], y[:4000])
    assert (0, 1) in model.pairs
    assert ((model.score(x[4000:]) > 0.5) == y[4000:]).mean() > 0.95


def test_scores_tell_good_documents_that_were_held_out(spark, sf):
    labels = read(spark, sf, "labels").where("quality is not null").select("doc_id", "quality").distinct()
    rows = document_quality(spark, sf).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = rows.score[rows.quality == 1].to_numpy(), rows.score[rows.quality == 0].to_numpy()
    ranked = (good[:, None] > bad).mean() + (good[:, None] == bad).mean() / 2
    assert len(good) and len(bad) and ranked > 0.9
    assert ((rows.score >= 0.7) == (rows.predicted == 1)).all()


def test_odd_rows_and_missing_labels(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(4, 1), (4, 1), (7, 0), (8, 0), (8, 1), (None, 1), (6, None)], "doc_id long, quality int")
    for docs, marks in ((odd_docs, labels), (no_docs, labels), (odd_docs, labels.where("false"))):
        model = fit_quality(docs, marks)
        scores = [r[0] for r in odd_docs.select(quality_score("text", model)).collect()]
        assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    assert len(model.cuts) == len(FEATURES) and set(scores) == {0.5}
    assert no_docs.select(quality_score("text", model)).count() == 0


def test_held_out_rows_teach_nothing(odd_docs):
    held = {r.doc_id for r in odd_docs.where(split_remainder("doc_id", 4) == 2).collect()}
    import zlib

    assert held == {r.doc_id for r in odd_docs.collect() if zlib.crc32(str(r.doc_id if r.doc_id is not None else "").encode()) % 4 == 2}

"""Language and quality models: accuracy on documents they never saw, and odd rows."""

from __future__ import annotations

import os

import numpy as np

from changeflow.llm import jobs, language, quality


def test_languages_of_unseen_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = jobs.table(spark, folder, "documents").select("doc_id", "lang")
    found = jobs.languages(spark, folder).where("held_out").join(truth, "doc_id").toPandas()
    assert len(found) > 100 and (found.lang == found.lang_pred).mean() > 0.95
    assert found.score.between(0, 1).all()


def test_quality_of_unseen_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = jobs.table(spark, folder, "labels").select("doc_id", "quality")
    found = jobs.quality_scores(spark, folder).where("held_out").join(labels, "doc_id").toPandas()
    assert len(found) > 500 and (found.quality == found.predicted).mean() > 0.95
    assert found.score.between(0, 1).all()


def test_texts_without_letters_have_no_language(documents):
    network = language.train(["the house and the garden"] * 20 + ["das haus und der garten"] * 20,
                             ["en"] * 20 + ["de"] * 20)
    docs = documents([(1, None), (2, ""), (3, "12 + 7 = 19"), (4, "the garden"), (5, "und das haus " * 5000),
                      (5, "DAS HAUS")])
    found = [(r.doc_id, r.lang_pred) for r in language.predict_languages(docs, network).collect()]
    assert sorted(found) == [(1, "und"), (2, "und"), (3, "und"), (4, "en"), (5, "de"), (5, "de")]
    kept = language.keep_recognised(docs, network, 0.4)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [4, 5, 5]


def test_models_without_anything_to_learn_from(spark, documents):
    docs = documents([(1, "a text"), (2, None)])
    nothing = language.learn_languages(docs.selectExpr("text", "cast(null as string) as lang"))
    assert {r.lang_pred for r in language.predict_languages(docs, nothing).collect()} == {"und"}
    assert [r.doc_id for r in language.keep_recognised(docs, nothing, 0.4).collect()] == [1]
    forest = quality.learn_quality(docs, spark.createDataFrame([], "doc_id bigint, quality int"))
    assert [r.score for r in quality.score_quality(docs, forest).collect()] == [0.5, 0.5]
    assert quality.score_quality(documents([]), forest).count() == 0


def test_trees_learn_a_rule_of_two_columns():
    rng = np.random.default_rng(1)
    rows = rng.random((3000, 5))
    labels = ((rows[:, 1] > 0.5) ^ (rows[:, 3] > 0.3)).astype(float)
    forest = quality.grow(rows[:2000], labels[:2000], trees=40)
    assert ((forest.scores(rows[2000:]) > 0.5) == labels[2000:]).mean() > 0.95

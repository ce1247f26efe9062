"""Classifiers: accuracy on documents they have not learned from, and defined results for odd rows."""

from __future__ import annotations

from tidepool.llm.language import document_languages, identify_languages, with_known_language
from tidepool.llm.quality import document_quality, score_quality
from tidepool.session import read_table


def test_language_of_held_out_documents(spark, sf001):
    known = read_table(spark, sf001, "documents").where("lang is not null and text rlike '[a-z]{3}'").select("doc_id", "lang")
    rows = document_languages(spark, sf001).join(known, "doc_id").where("held_out").toPandas()
    assert len(rows) > 100 and (rows.lang == rows.lang_pred).mean() > 0.97


def test_language_of_odd_rows(odd_docs, no_docs):
    rows = {r.doc_id: r for r in identify_languages(odd_docs).where("doc_id <> 8").collect()}
    assert {k for k, r in rows.items() if r.lang_pred == "und"} == {3, 4, 5, 6}
    assert all(0 <= r.score <= 1 for r in rows.values())
    assert with_known_language(odd_docs, 0.0).count() == 7
    assert identify_languages(no_docs).count() == 0


def test_quality_of_held_out_documents(spark, sf001):
    rows = document_quality(spark, sf001).join(read_table(spark, sf001, "labels").select("doc_id", "quality"), "doc_id")
    rows = rows.where("held_out").toPandas()
    assert len(rows) > 50 and (rows.quality == rows.predicted).mean() > 0.9


def test_quality_of_odd_rows(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(1, 1), (2, 0), (4, None), (None, 1), (6, 0), (6, 0), (7, 5)], "doc_id long, quality int")
    rows = score_quality(odd_docs, labels).collect()
    assert len(rows) == 10 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    assert score_quality(no_docs, labels).count() == 0
    assert score_quality(odd_docs, labels.limit(0)).count() == 10

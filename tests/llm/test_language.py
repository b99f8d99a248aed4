from __future__ import annotations

import os

from pyspark.sql import functions as F

from clickmart.llm.language import identify, language_report, train


def test_held_out_accuracy(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "documents.parquet")).select("doc_id", "lang")
    found = language_report(spark, folder).where("held_out").join(labels, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("double"))).first()[0] > 0.98


def test_mixed_and_odd_texts(make_docs):
    english = "the weather in the north was cold and they went there with the others "
    french = "le temps dans le nord est froid et nous sommes partis avec les autres "
    model = train(make_docs([(1, english * 5, "en"), (2, french * 5, "fr"), (3, None, "de"), (4, "x", None)]))
    rows = [(1, english * 3), (2, french * 3), (3, english * 9 + french * 9), (4, None), (5, ""), (6, "12 !?"), (7, english * 5000), (None, "the"), (1, "é")]
    got = {(r.doc_id, (r.text or "")[:5]): r for r in identify(make_docs(rows), model).collect()}
    assert len(got) == len(rows)
    assert [got[k].language for k in [(1, "the w"), (2, "le te"), (7, "the w"), (4, ""), (5, ""), (6, "12 !?")]] == ["en", "fr", "en", "und", "und", "und"]
    assert set(got[3, "the w"].languages) == {"en", "fr"} and list(got[1, "the w"].languages) == ["en"]
    assert 0.4 < got[3, "the w"].languages["fr"] < 0.6
    signs = [(1, "12 €"), (2, "—"), (3, "😀"), (4, "\u00a0"), (5, "№ 5 é"), (6, "слово")]
    assert [r.doc_id for r in identify(make_docs(signs), model).collect() if r.language != "und"] == [5, 6]
    untrained = train(make_docs([]))
    assert identify(make_docs([]), untrained).collect() == []
    assert identify(make_docs([(1, "a")]), untrained).first().language == "und"

"""The quality machine tells made-up junk from made-up prose, and scores odd texts too."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from clickmart.llm.quality import FEATURES, RANK, Machine, quality_report, score_quality, train


def texts(n, seed):
    draw = random.Random(seed)
    rows = []
    for i in range(n):
        words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(draw.randint(20, 80))]
        good = i % 4 > 0
        rows.append((i, " ".join(words) + "." if good else " ".join(f"{w.upper()}!!#" for w in words), int(good)))
    return rows


def test_tells_junk_it_has_not_seen(spark, make_docs):
    rows = texts(400, 1)
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(9999, 1), (0, None), (None, 1)], "doc_id long, quality int")
    machine = train(make_docs([r[:2] for r in rows]), labels, "quality")
    new = texts(200, 2)
    scores = {r.doc_id: r.score for r in score_quality(make_docs([r[:2] for r in new]), machine).collect()}
    assert sum((scores[i] >= 0.5) == (y == 1) for i, _, y in new) >= 195


def test_sum_of_squares_equals_all_pairs():
    draw = np.random.default_rng(1)
    machine = Machine(0.3, draw.normal(size=FEATURES), draw.normal(size=(FEATURES, RANK)))
    feature, value = draw.integers(0, FEATURES, 12), draw.normal(size=12)
    pairs = sum(machine.vectors[a] @ machine.vectors[b] * x * y
                for i, (a, x) in enumerate(zip(feature, value)) for b, y in list(zip(feature, value))[:i])
    got, _ = machine.sums(np.ones(12, dtype=int), feature, value, 3)
    assert np.allclose(got, [0.3, 0.3 + machine.weights[feature] @ value + pairs, 0.3])


def test_odd_texts_and_metadata(spark, make_docs):
    rows = [(1, None), (2, ""), (3, " \n "), (4, "a" * 3_000_000), (5, "word " * 500_000), (None, "x"), (6, "same"), (6, "same"), (7, "é漢🎈")]
    labels = spark.createDataFrame([(1, 1), (2, 0), (2, 0), (6, 1)], "doc_id long, quality int")
    metadata = (F.col("lang"), F.length("text"))
    docs = make_docs(rows).withColumn("score", F.lit("own")).withColumn("_id", F.lit("own"))
    machine = train(docs, labels, "quality", metadata)
    scored = score_quality(docs, machine, metadata).collect()
    assert len(scored) == len(rows) and all(0 <= r.score <= 1 for r in scored)
    assert len({r.score for r in scored if r.doc_id == 6}) == 1


def test_without_rows_or_labels(spark, make_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    machine = train(make_docs([(1, "a")]), none, "quality")
    assert score_quality(make_docs([]), machine).collect() == []
    assert [r.score for r in score_quality(make_docs([(1, "a b")]), machine).collect()] == [0.5]


def test_report_on_held_out_documents(spark, data_root):
    found = quality_report(spark, f"{data_root}/sf0.1")
    labels = spark.read.parquet(f"{data_root}/sf0.1/labels.parquet").where("quality is not null")
    judged = found.where("held_out").join(labels, "doc_id").select("quality", "predicted").collect()
    for quality in (0, 1):
        own = [r.predicted == quality for r in judged if r.quality == quality]
        assert len(own) > 50 and sum(own) / len(own) > 0.9

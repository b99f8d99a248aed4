from __future__ import annotations

import os
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, make_docs, scratch_dir):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    body = lambda k: " ".join(f"word{k}x{n}" for n in range(60))
    rows = [(k, body(k), "en", "a", 1) for k in range(40)]
    rows += [(100, body(3), "en", "a", 1), (101, body(4) + " more", "en", "b", 1), (102, "12 !", None, "a", 1), (103, body(50) + " " + passage, "en", "a", 1)]
    rows += [(104, None, None, None, None), (105, "", None, "b", 1), (None, body(60), None, None, None), (5, body(5), "en", "a", 1)]
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    docs = make_docs(rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, scratch_dir).checkpoint()
        assert docs.columns == columns
    assert Counter(r.doc_id for r in docs.collect()) == Counter([*range(40), None])
    mixed = corpus_pipeline.mix_sources(spark, docs, scratch_dir)
    assert mixed.agg(F.max("copy")).first()[0] <= 3


def test_only_the_found_text_of_a_repeated_or_missing_id_goes(spark, make_docs, scratch_dir):
    passage = "one two three four five six seven eight nine ten eleven twelve"
    body = lambda k: " ".join(f"word{k}x{n}" for n in range(60))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    left = lambda found: Counter((r.doc_id, r.text) for r in found.collect())

    clean = [(7, body(1)), (None, body(2)), (None, body(3)), (None, None)]
    held = [(7, f"{body(4)} {passage}"), (None, f"{body(5)} {passage}")]
    assert left(corpus_pipeline.drop_contaminated(spark, make_docs(clean + held), scratch_dir)) == Counter(clean)

    copies = [(8, body(1) + " more"), (8, body(6)), (None, body(6) + " more"), (7, body(6) + " again")]
    found = left(corpus_pipeline.drop_near_copies(spark, make_docs(clean + copies), scratch_dir))
    assert found == Counter([*clean, (7, body(6) + " again")])
    # Of near copies that share an id or have none, one stays.
    for doc_id in (9, None):
        found = left(corpus_pipeline.drop_near_copies(spark, make_docs([(doc_id, body(1)), (doc_id, body(1) + " more")]), scratch_dir))
        assert found.total() == 1


def test_columns_of_any_name_come_through(spark, make_docs, scratch_dir):
    body = lambda k: " ".join(f"word{k}x{n}" for n in range(60))
    names = ["language", "copy", "_text_hash", "row", "id", "hash", "digest", "copies", "a.b"]
    docs = make_docs([(k, body(k), "en", "a", 1) for k in range(20)])
    docs = docs.select("*", *[F.concat(F.lit(f"{n} "), "doc_id").alias(n) for n in names])
    docs.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    drawn = corpus_pipeline.run(spark, scratch_dir)
    assert drawn.columns == [*docs.columns, "copy_2"]
    rows = {r[:-1] for r in map(tuple, drawn.collect())}
    assert rows and rows <= set(map(tuple, docs.collect()))


def test_documents_without_any_label_stay(spark, make_docs, scratch_dir):
    docs = make_docs([(1, "the weather"), (2, "слово"), (3, "12 !"), (4, None), (5, ""), (6, "12 €")])
    kept = corpus_pipeline.keep_known_languages(spark, docs, scratch_dir)
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, None), (2, None)]


def test_empty_documents(spark, make_docs, scratch_dir):
    spark.createDataFrame([], "item_id long, text string").write.parquet(os.path.join(scratch_dir, "benchmark.parquet"))
    make_docs([]).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    assert corpus_pipeline.run(spark, scratch_dir).collect() == []

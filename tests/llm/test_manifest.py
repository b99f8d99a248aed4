"""The manifest equals a tree built the plain way, and its proofs tell altered rows."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from clickmart.llm.manifest import FIELDS, build_manifest, fold, row_digest


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def leaf(row):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def plain_root(nodes):
    while len(nodes) > 1:
        nodes = [digest(*nodes[k : k + 3]) for k in range(0, len(nodes), 3)]
    return nodes[0]


def plain(rows):
    """``{id: (leaf, subroot)}`` and the root, of rows ``doc_id, source, lang, n_chars, text``."""
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    found, subroots = {}, []
    for source in sorted(sources, key=lambda s: (s is not None, (s or "").encode())):
        inside = sorted(sources[source], key=lambda r: r[0])
        subroots.append(plain_root([leaf(r) for r in inside]))
        found |= {r[0]: (leaf(r), subroots[-1]) for r in inside}
    return found, plain_root(subroots)


def build(spark, rows, **options):
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    docs = docs.withColumn("root", F.lit(1)).withColumn("tree", F.lit(2))  # names that the operator uses itself
    manifest = build_manifest(docs, **options)
    return manifest.withColumn("folded", fold(F.col("leaf"), F.col("proof"))).collect()


def test_equals_a_plain_tree(spark):
    rows = [(i * 37 - 5000, "big", None, i, f"text {i}\n") for i in range(2200)]
    rows += [(10**15 + i, "é" if i % 2 else "z", "en", None, None) for i in range(9)]
    rows += [(-(10**17), None, "", 0, ""), (7, "", "de", 1, "ä"), (2**62, None, "x", 3, "-")]
    found, root = plain(rows)
    got = build(spark, rows)
    assert {r.doc_id: (r.leaf, r.subroot) for r in got} == found and len(got) == len(rows)
    assert {(r.root, r.folded) for r in got} == {(root, root)}


def test_altered_rows_do_not_fold_to_the_root(spark):
    rows = [(i, "s", "en", 4, "a\nb") for i in range(50)]
    copy = row_digest(*[F.when(F.col("doc_id") == 7, "ab").otherwise(F.col("text")) if c == "text" else F.col(c) for c in FIELDS])
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string")
    checked = build_manifest(docs, carry=copy).where(fold(F.col("carried"), F.col("proof")) != F.col("root"))
    assert [r.doc_id for r in checked.collect()] == [7]


def test_repeated_and_missing_ids(spark):
    rows = [(1, "s", "en", 1, "a")] * 3 + [(2, "s", "en", 1, "b"), (2, "s", "en", 1, "c"), (None, "s", "en", 1, "d")]
    got = build(spark, rows)
    root = plain_root([leaf(rows[0]), min(leaf(rows[3]), leaf(rows[4])), leaf(rows[5])])
    assert len(got) == 6 and {r.root for r in got} == {root}
    assert sorted(r.doc_id or 0 for r in got if r.folded == root) == [0, 1, 1, 1, 2]


def test_one_row_and_none(spark):
    row = (5, "s", None, None, "text")
    (got,) = build(spark, [row])
    assert got.root == got.subroot == got.leaf == leaf(row) and got.proof == []
    assert build(spark, []) == []

from __future__ import annotations

from pyspark.sql import types as T
import pytest

DOCS = T.StructType([
    T.StructField("doc_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])


@pytest.fixture
def make_docs(spark):
    """Documents from ``(doc_id, text)`` pairs or longer tuples; what is missing is null."""

    def make(rows):
        return spark.createDataFrame([tuple(r) + (None,) * (5 - len(r)) for r in rows], DOCS)

    return make

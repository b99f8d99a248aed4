"""Stored tables: a failed build leaves the earlier version, and new tables replace nothing."""

from __future__ import annotations

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from clickmart.sources import tables as T


def numbers(frame):
    return sorted(r[0] for r in frame.collect())


def test_failed_build_leaves_the_earlier_version(spark):
    db = T.run_database(spark, "versions")
    assert numbers(T.replace_table(spark.range(3), "t", db)) == [0, 1, 2]
    for _ in range(2):
        broken = spark.range(5).select(F.when(F.col("id") == 4, F.raise_error(F.lit("stopped"))).otherwise(F.col("id")).alias("id"))
        with pytest.raises(Exception, match="stopped"):
            T.replace_table(broken, "t", db)
        assert numbers(spark.table(f"{db}.t")) == [0, 1, 2]
    for n in (4, 5, 6):
        assert numbers(T.replace_table(spark.range(n), "t", db)) == list(range(n))


def test_a_table_may_be_rebuilt_from_itself(spark):
    db = T.run_database(spark, "versions")
    stored = T.replace_table(spark.range(3), "t", db)
    for _ in range(3):
        stored = T.replace_table(stored.select((F.col("id") + 1).alias("id")), "t", db)
    assert numbers(stored) == [3, 4, 5]


def test_new_table_replaces_nothing(spark):
    db = T.run_database(spark, "versions")
    assert numbers(T.create_table_as(spark.range(2), "t", db)) == [0, 1]
    with pytest.raises(AnalysisException):
        T.create_table_as(spark.range(9), "t", db)
    assert numbers(spark.table(f"{db}.t")) == [0, 1]


def test_gathered_partitions_grow_in_number_not_in_size(spark):
    rows = spark.range(4000).selectExpr("id % 2000 AS id")
    gathered = T.gather(rows, ["id"], rows=100)
    assert gathered.rdd.getNumPartitions() == 40
    assert gathered.selectExpr("id", "spark_partition_id() AS p").distinct().count() == 2000

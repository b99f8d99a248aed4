"""Estimates from summaries of bounded size stay within their tolerance."""

from __future__ import annotations

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from clickmart.operators import approx
from clickmart.plans import jobs

# Exact figures for the days of a log.
ROLLING = """
WITH active AS (SELECT DISTINCT user_id, CAST(event_timestamp AS DATE) AS day FROM events WHERE user_id IS NOT NULL AND event_timestamp IS NOT NULL),
days AS (SELECT DISTINCT day AS last FROM active)
SELECT last,
       count(DISTINCT user_id) FILTER (last - day < 7),
       count(DISTINCT user_id),
       count(DISTINCT user_id) FILTER (last - day < 7 AND user_id IN (
           SELECT b.user_id FROM active b WHERE days.last - b.day BETWEEN 7 AND 13)),
       count(DISTINCT user_id) FILTER (last - day < 14)
FROM days JOIN active ON day BETWEEN last - 27 AND last
GROUP BY last
"""


def check_rolling(got, events):
    exact = {r[0]: r[1:] for r in duckdb.sql(ROLLING.replace("FROM events", f"FROM {events}")).fetchall()}
    assert {r.day for r in got} == exact.keys() and len(got) == len(exact)
    for r in got:
        week, month, returning, fortnight = exact[r.day]
        assert abs(r.users_7d - week) <= max(1, 0.02 * week) and abs(r.users_28d - month) <= max(1, 0.02 * month)
        assert abs(r.returning_7d - returning) <= max(1, 0.02 * fortnight)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rolling_users_of_a_log(spark, data_root, folder):
    data_dir = os.path.join(data_root, folder)
    check_rolling(jobs.rolling_active_users_job(spark, data_dir).collect(), f"read_parquet('{data_dir}/event_log.parquet')")


def test_rolling_users_beyond_the_sketch_and_added_later(spark, scratch_dir):
    day = F.date_add(F.lit("2026-03-01").cast("date"), (F.col("id") % 5 * 4).cast("int"))
    events = spark.range(1_500_000).select(F.pmod(F.xxhash64("id"), F.lit(400_000)).alias("user_id"), day.cast("timestamp_ntz").alias("event_timestamp"))
    events.write.parquet(f"{scratch_dir}/events")
    # Summaries of two loads; the second repeats part of the first.
    summaries = approx.day_summaries(events.where("user_id % 3 < 2")).unionByName(approx.day_summaries(events.where("user_id % 3 > 0")))
    assert summaries.agg(F.max(F.octet_length("users"))).first()[0] < 1_100_000
    check_rolling(approx.rolling_active_users(summaries).collect(), f"read_parquet('{scratch_dir}/events/*.parquet')")


def test_frequent_products_among_very_many(spark):
    common = spark.range(300_000).select((F.col("id") % 3).alias("product"))
    rare = spark.range(700_000).select((F.col("id") + 100).alias("product"))
    url = F.concat(F.lit("shop.example/product/"), "product").alias("url")
    found = approx.approx_top_products(common.unionByName(rare).select(F.lit("click").alias("event_type"), url))
    clicks = {r.product: r.clicks for r in found.collect()}
    assert clicks.keys() == {0, 1, 2} and all(abs(n - 100_000) <= 1000 for n in clicks.values())

"""Estimated reports for dashboards over very large logs.

Distinct counts use HyperLogLog sketches (``hll_sketch_agg``) with 2^16
buckets: a relative standard error near 0.4%, a fifth of the 2% tolerance,
and exact counting while a group is small. Sketches are compact binary
buffers that merge map-side, so no set of ids is shuffled, and they can be
stored and unioned later for incremental dashboards. Quantiles use Spark's mergeable quantile summaries.
Everything that can be exact cheaply (row and session counts) stays exact.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart import DEFAULT_HOST
from clickmart.functions.expressions import MICROS_PER_SECOND
from clickmart.operators.marts import conversion_totals
from clickmart.operators.reports import product_number
from clickmart.operators.sessions import session_facts, session_spans

# Log2 of the sketch's bucket count.
SKETCH_LG_K = 16
TRACKED_PRODUCTS = 65_536
# Rank accuracy of the quantile summaries: 1 / 10,000 of the count.
QUANTILE_ACCURACY = 10_000


def estimated_distinct(col: str) -> F.Column:
    """Estimated number of distinct non-null values of ``col``."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(col, SKETCH_LG_K))


def approx_conversion_rate(events: DataFrame) -> DataFrame:
    """The conversion mart with the distinct first-row users estimated."""
    per_session = session_facts(events).select(
        "inflow_type",
        "user_id",
        F.col("purchases").alias("purchase_count"),
        F.col("successes").alias("success_count"),
    )
    return conversion_totals(per_session, ["inflow_type"], users=estimated_distinct("user_id"))


def approx_session_duration_quantiles(events: DataFrame) -> DataFrame:
    """Estimated median and 90th percentile session span per (device, browser)."""
    spans = session_spans(events, "session").where(F.col("span_micros").isNotNull())
    seconds = F.col("span_micros").cast("double") / F.lit(float(MICROS_PER_SECOND))
    q = F.percentile_approx(seconds, [0.5, 0.9], QUANTILE_ACCURACY)
    per_env = spans.groupBy("device", "browser").agg(F.count(F.lit(1)).cast("long").alias("spans"), q.alias("_q"))
    return per_env.select("device", "browser", "spans", F.col("_q")[0].alias("p50_sec"), F.col("_q")[1].alias("p90_sec"))


def approx_daily_unique_users(events: DataFrame) -> DataFrame:
    """Exact rows and estimated distinct users and sessions per calendar day."""
    timed = events.where(F.col("event_timestamp").isNotNull())
    return timed.groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("events"),
        estimated_distinct("user_id").cast("long").alias("users"),
        estimated_distinct("session").cast("long").alias("sessions"),
    )


def approx_top_products(events: DataFrame, share: float = 0.01, host: str = DEFAULT_HOST) -> DataFrame:
    """Products drawing at least ``share`` of all product clicks, with estimated clicks.

    One summary of frequent values counts them all. It tracks TRACKED_PRODUCTS at most,
    however many product numbers occur, and is off by less than 0.01% of all clicks.
    """
    clicks = events.where(F.col("event_type") == "click").select(product_number(F.col("url"), host).alias("product"))
    most = math.ceil(1 / share) + 1  # no more products can reach the share
    found = clicks.where("product IS NOT NULL").agg(
        F.call_function("approx_top_k", F.col("product"), F.lit(most), F.lit(TRACKED_PRODUCTS)).alias("found"),
        F.count(F.lit(1)).alias("total"),
    )
    products = found.select("total", F.inline("found"))
    return products.where(F.col("count") >= F.lit(share) * F.col("total")).select(F.col("item").alias("product"), F.col("count").alias("clicks"))


def day_summaries(events: DataFrame) -> DataFrame:
    """``day, users``: a sketch of each day's active users. It holds up to 2^16 of them as
    they are and never more, so a day's size has a bound."""
    active = events.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull())
    return active.groupBy(F.to_date("event_timestamp").alias("day")).agg(F.theta_sketch_agg("user_id", SKETCH_LG_K).alias("users"))


def rolling_active_users(summaries: DataFrame) -> DataFrame:
    """Active users of the 7 and 28 days that end with each day, and those of the 7 days who
    were active in the 7 days before too, all estimated from ``day_summaries``.

    A day may have several summaries, as from late rows or a repeated load: they are united.
    """
    days = summaries.select("day").distinct()
    # Each summary takes part in the 28 days that begin with its own.
    reach = summaries.select("users", F.posexplode(F.sequence("day", F.date_add("day", 27))).alias("age", "day"))

    def united(least: int, below: int) -> Column:
        return F.theta_union_agg(F.when((F.col("age") >= least) & (F.col("age") < below), F.col("users")), SKETCH_LG_K)

    windows = reach.join(F.broadcast(days), "day").groupBy("day").agg(
        united(0, 7).alias("week"), united(7, 14).alias("before"), united(0, 28).alias("month")
    )
    return windows.select(
        "day",
        F.theta_sketch_estimate("week").alias("users_7d"),
        F.theta_sketch_estimate("month").alias("users_28d"),
        F.coalesce(F.theta_sketch_estimate(F.theta_intersection("week", "before")), F.lit(0)).cast("long").alias("returning_7d"),
    )

"""Per-session building blocks of the marts.

Every function takes an event DataFrame (raw or staging) and the name of its
session key column (``session`` in the raw table, ``session_id`` in staging).
Aggregations are plain ``groupBy().agg()`` with map-side partial aggregation,
so a session or user holding a large share of the rows is combined inside
each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.functions.expressions import elapsed_micros, is_event
from clickmart.sources.tables import ensure_checkpoint_dir

ORGANIC = "organic"
AD = "ad"


def with_session(events: DataFrame, key: str) -> DataFrame:
    """Rows that belong to a session (the key is not NULL)."""
    return events.where(F.col(key).isNotNull())


def first_event_order():
    """Ordering of a session's rows: earliest time first, NULL times last,
    ties broken by the lower load sequence number."""
    return F.struct(
        F.col("event_timestamp").isNull().alias("no_time"),
        F.col("event_timestamp").alias("time"),
        F.col("seq").alias("seq"),
    )


def inflow_type(first_event_type) -> F.Column:
    """'organic' when a session starts on the home page ('main'), else 'ad'."""
    return F.when(is_event(first_event_type, "main"), F.lit(ORGANIC)).otherwise(F.lit(AD))


def session_entry(events: DataFrame, key: str = "session") -> DataFrame:
    """First event of every session, its user and its entry channel.

    One aggregate per session with ``min_by`` replaces a top-1 window: it is
    combined map-side, so a very large session never has to be sorted whole.
    """
    first = F.min_by(
        F.struct(
            F.col("user_id").cast("long").alias("user_id"),
            F.col("event_type").alias("event_type"),
            F.col("event_timestamp").alias("time"),
            F.col("seq").cast("long").alias("seq"),
        ),
        first_event_order(),
    )
    per_session = with_session(events, key).groupBy(key).agg(first.alias("_first"))
    return per_session.select(
        key,
        F.col("_first.user_id").alias("user_id"),
        F.col("_first.event_type").alias("first_event_type"),
        F.col("_first.time").alias("first_time"),
        F.col("_first.seq").alias("first_seq"),
        inflow_type(F.col("_first.event_type")).alias("inflow_type"),
    )


def session_outcome_counts(events: DataFrame, key: str = "session") -> DataFrame:
    """Per session: all rows, and rows of each purchase and payment-outcome type."""
    return with_session(events, key).groupBy(key).agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_event("event_type", "purchase")).alias("purchase_count"),
        F.count_if(is_event("event_type", "success")).alias("success_count"),
        F.count_if(is_event("event_type", "cancel")).alias("cancel_count"),
        F.count_if(is_event("event_type", "fail")).alias("fail_count"),
    )


def session_spans(events: DataFrame, key: str = "session") -> DataFrame:
    """First and last time and elapsed microseconds per (device, browser, session)."""
    spans = with_session(events, key).groupBy("device", "browser", key).agg(
        F.min("event_timestamp").alias("first_time"),
        F.max("event_timestamp").alias("last_time"),
        F.count(F.lit(1)).alias("events"),
    )
    return spans.withColumn("span_micros", elapsed_micros(F.col("first_time"), F.col("last_time")))


def user_session_summary(events: DataFrame, key: str = "session") -> DataFrame:
    """Per (user, session): the session's full size and success flag, and the
    user's own rows and success rows in it.

    Rows are first combined per (session, user); the session totals are an
    aggregation of those rows, combined map-side, and joined back on the
    session. Both are written out before the join: its sides are then plain
    exchanges, the only kind that adaptive execution splits where very many
    users share one session.
    """
    ensure_checkpoint_dir(events.sparkSession)
    per_user = with_session(events, key).groupBy(
        F.col("user_id").cast("long").alias("user_id"), key
    ).agg(
        F.count(F.lit(1)).alias("user_events"),
        F.count_if(is_event("event_type", "success")).alias("user_success_events"),
    ).checkpoint()
    totals = per_user.groupBy(key).agg(
        F.sum("user_events").alias("_session_events"),
        F.max("user_success_events").alias("_session_success"),
    ).checkpoint()
    return per_user.join(totals, key).select(
        "user_id",
        key,
        F.col("_session_events").cast("long").alias("session_events"),
        F.when(F.col("_session_success") > 0, F.lit(1)).otherwise(F.lit(0)).alias("has_success"),
        F.col("user_success_events").cast("long"),
        F.col("user_events").cast("long"),
    )


def environment_event_counts(events: DataFrame, key: str = "session") -> DataFrame:
    """Rows per (device, os, browser, event_type), types compared exactly."""
    return with_session(events, key).groupBy("device", "os", "browser", "event_type").agg(
        F.count(F.lit(1)).alias("events")
    )


def session_facts(events: DataFrame, key: str = "session") -> DataFrame:
    """One row per session with everything the channel reports need.

    The first row (earliest time, NULL times last, lower ``seq`` first) gives
    the session's user, device, event type, time and entry channel; counts of
    each funnel type, the row count and the first and last non-null time come
    from the same aggregation, so the events are shuffled once.
    """
    first = F.min_by(
        F.struct(
            F.col("user_id").cast("long").alias("user_id"),
            F.col("device").alias("device"),
            F.col("event_type").alias("event_type"),
            F.col("event_timestamp").alias("time"),
            F.col("seq").cast("long").alias("seq"),
        ),
        first_event_order(),
    )
    per_session = with_session(events, key).groupBy(key).agg(
        first.alias("_first"),
        F.count(F.lit(1)).alias("events"),
        F.count_if(is_event("event_type", "click")).alias("clicks"),
        F.count_if(is_event("event_type", "purchase")).alias("purchases"),
        F.count_if(is_event("event_type", "success")).alias("successes"),
        F.count_if(is_event("event_type", "cancel")).alias("cancels"),
        F.count_if(is_event("event_type", "fail")).alias("fails"),
        F.min("event_timestamp").alias("min_time"),
        F.max("event_timestamp").alias("max_time"),
    )
    return per_session.select(
        key,
        F.col("_first.user_id").alias("user_id"),
        F.col("_first.device").alias("first_device"),
        F.col("_first.event_type").alias("first_event_type"),
        F.col("_first.time").alias("first_time"),
        F.col("_first.seq").alias("first_seq"),
        inflow_type(F.col("_first.event_type")).alias("inflow_type"),
        "events",
        "clicks",
        "purchases",
        "successes",
        "cancels",
        "fails",
        "min_time",
        "max_time",
        elapsed_micros(F.col("min_time"), F.col("max_time")).alias("span_micros"),
    )

"""The four reporting marts, computed from the staging table.

They keep the shop's established definitions: the activity mart credits a
shared session's full size to each of its users, conversion rates are events
per 100 sessions (they can exceed 100), the failure-rate mart lists only
environments that had a failure, and durations are unweighted means of
session spans. All rates and means are rounded exactly (half away from zero).

Each mart is worked out from sums over its sessions. The functions that give these sums
take a ``weight`` column: with 1 for a session as it is and -1 for the same session as it
was, they give the change that late rows make, and a mart can follow without reading all
events again. ``by`` keeps the sums of several loads apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickmart.functions.expressions import MICROS_PER_SECOND, is_event, percent, round2
from clickmart.operators.sessions import session_spans, user_session_summary

ENVIRONMENT = ["device", "os", "browser"]


def user_totals(summary: DataFrame, weight: Column | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """The sums behind ``user_pattern``, per user, from ``user_session_summary``."""
    weight = F.lit(1) if weight is None else weight
    return summary.groupBy(*by, "user_id").agg(
        F.sum(weight).alias("session_count"),
        F.sum(F.col("has_success") * weight).alias("total_success_session"),
        F.sum(F.col("session_events") * weight).alias("total_user_event"),
        F.sum(F.col("user_success_events") * weight).alias("total_success_event"),
    )


def user_pattern(staging: DataFrame, key: str = "session_id") -> DataFrame:
    """Per user: sessions, sessions with a success, events in those sessions
    (full size of each), own success events and mean events per session."""
    return user_pattern_of(user_totals(user_session_summary(staging, key)))


def user_pattern_of(totals: DataFrame) -> DataFrame:
    """``user_pattern`` from its sums."""
    return totals.select(
        "user_id",
        F.col("session_count").cast("long"),
        F.col("total_success_session").cast("long"),
        F.col("total_user_event").cast("long"),
        F.col("total_success_event").cast("long"),
        round2(F.col("total_user_event"), F.col("session_count")).alias("avg_event_count"),
    )


def session_conversion(staging: DataFrame, key: str = "session_id") -> DataFrame:
    """Per session: entry channel, first user, purchase and success rows.

    A single aggregation by session yields both the first event (``min_by``)
    and the outcome counts, so the events are shuffled once.
    """
    first = F.min_by(
        F.struct(F.col("user_id").cast("long").alias("user_id"), F.col("event_type").alias("event_type")),
        F.struct(
            F.col("event_timestamp").isNull(), F.col("event_timestamp"), F.col("seq")
        ),
    )
    per_session = staging.where(F.col(key).isNotNull()).groupBy(key).agg(
        first.alias("_first"),
        F.count_if(is_event("event_type", "purchase")).alias("purchase_count"),
        F.count_if(is_event("event_type", "success")).alias("success_count"),
    )
    return per_session.select(
        key,
        F.when(is_event(F.col("_first.event_type"), "main"), F.lit("organic")).otherwise(F.lit("ad")).alias("inflow_type"),
        F.col("_first.user_id").alias("user_id"),
        "purchase_count",
        "success_count",
    )


def conversion_totals(per_session: DataFrame, group_cols: list[str], users: F.Column | None = None) -> DataFrame:
    """Users, sessions, purchase and success events and both per 100 sessions.

    ``users`` is the distinct-user aggregate (exact by default); pass
    ``F.lit(None)`` to leave the column out of the work.
    """
    if users is None:
        users = F.count_distinct("user_id")
    totals = per_session.groupBy(*group_cols).agg(
        users.alias("user_count"),
        F.count(F.lit(1)).alias("session_count"),
        F.sum("purchase_count").alias("purchase_count"),
        F.sum("success_count").alias("success_count"),
    )
    return _conversion_columns(totals, group_cols)


def _conversion_columns(totals: DataFrame, group_cols: list[str]) -> DataFrame:
    return totals.select(
        *group_cols,
        F.col("user_count").cast("long"),
        F.col("session_count").cast("long"),
        F.col("purchase_count").cast("long"),
        percent(F.col("purchase_count"), F.col("session_count")).alias("purchase_rate"),
        F.col("success_count").cast("long"),
        percent(F.col("success_count"), F.col("session_count")).alias("success_rate"),
    )


def conversion_rate(staging: DataFrame, key: str = "session_id") -> DataFrame:
    """Per entry channel ('organic' home-page entries, 'ad' advert entries)."""
    return conversion_totals(session_conversion(staging, key), ["inflow_type"])


def channel_user_totals(per_session: DataFrame, weight: Column | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """The sums behind ``conversion_rate``, per channel and user, from ``session_conversion``:
    a user counts for a channel as long as a session is left there."""
    weight = F.lit(1) if weight is None else weight
    return per_session.groupBy(*by, "inflow_type", "user_id").agg(
        F.sum(weight).alias("session_count"),
        F.sum(F.col("purchase_count") * weight).alias("purchase_count"),
        F.sum(F.col("success_count") * weight).alias("success_count"),
    )


def conversion_rate_of(totals: DataFrame) -> DataFrame:
    """``conversion_rate`` from its sums."""
    channels = totals.where("session_count > 0").groupBy("inflow_type").agg(
        F.count("user_id").alias("user_count"),
        *[F.sum(c).alias(c) for c in ("session_count", "purchase_count", "success_count")],
    )
    return _conversion_columns(channels, ["inflow_type"])


def environment_totals(staging: DataFrame, key: str = "session_id", by: tuple[str, ...] = ()) -> DataFrame:
    """'purchase' and 'fail' rows per environment, from one filtered scan."""
    relevant = staging.where(F.col(key).isNotNull() & F.col("event_type").isin("purchase", "fail"))
    return relevant.groupBy(*by, *ENVIRONMENT).agg(
        F.count_if(is_event("event_type", "purchase")).alias("purchases"),
        F.count_if(is_event("event_type", "fail")).alias("fails"),
    )


def error_rate(staging: DataFrame, include_zero: bool = False, key: str = "session_id") -> DataFrame:
    """Failures per 100 purchase events per (device, os, browser).

    Environments with a failure are listed; their purchase count is NULL when
    they had no purchase or a key is NULL (NULL keys match no purchases).
    ``include_zero`` adds environments with purchases but no failure at 0.00.
    Sorted by rate descending with NULL rates first.
    """
    return error_rate_of(environment_totals(staging, key), include_zero)


def error_rate_of(counts: DataFrame, include_zero: bool = False) -> DataFrame:
    """``error_rate`` from its sums."""
    keys_known = F.col("device").isNotNull() & F.col("os").isNotNull() & F.col("browser").isNotNull()
    purchases = F.when(keys_known & (F.col("purchases") > 0), F.col("purchases"))
    keep = F.col("fails") > 0
    if include_zero:
        keep = keep | (keys_known & (F.col("purchases") > 0))
    mart = counts.where(keep).select(
        *ENVIRONMENT,
        purchases.cast("long").alias("purchase_count"),
        F.col("fails").cast("long").alias("error_count"),
    )
    mart = mart.withColumn("error_rate", percent(F.col("error_count"), F.col("purchase_count")))
    return sort_by_error_rate(mart)


def sort_by_error_rate(mart: DataFrame) -> DataFrame:
    return mart.orderBy(
        F.desc_nulls_first("error_rate"), *[F.asc_nulls_last(c) for c in ENVIRONMENT]
    )


def span_totals(spans: DataFrame, weight: Column | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """The sums behind ``avg_session_duration``, from ``session_spans``: microseconds and
    number of spans per (device, browser)."""
    weight = F.lit(1) if weight is None else weight
    return spans.groupBy(*by, "device", "browser").agg(
        F.sum((F.col("span_micros") * weight).cast("decimal(38,0)")).alias("micros"),
        F.sum(F.when(F.col("span_micros").isNotNull(), weight).otherwise(0)).alias("spans"),
    )


def avg_session_duration(staging: DataFrame, key: str = "session_id") -> DataFrame:
    """Mean session span in seconds per (device, browser), lowest first.

    A span is last minus first time within (device, browser, session); the
    mean skips NULL spans and is summed exactly in microseconds.
    """
    return avg_session_duration_of(span_totals(session_spans(staging, key)))


def avg_session_duration_of(totals: DataFrame) -> DataFrame:
    """``avg_session_duration`` from its sums."""
    mart = totals.select(
        "device",
        "browser",
        round2(F.col("micros"), F.col("spans") * F.lit(MICROS_PER_SECOND)).alias("avg_session_duration_sec"),
    )
    return mart.orderBy(
        F.asc_nulls_last("avg_session_duration_sec"), F.asc_nulls_last("device"), F.asc_nulls_last("browser")
    )

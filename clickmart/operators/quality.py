"""Data-quality reports: defects in the feed and the raw event table.

These find the conditions that bend the marts — shared sessions, users
under several names, rows loaded or delivered twice, sessions that change
environment or cross a month — and count rows breaking basic rules. Each is
one or two grouped aggregations; the arrays they return hold only the
members of one defective group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart import DEFAULT_HOST
from clickmart.operators.sessions import with_session
from clickmart.sources.tables import gather

EVENT_TYPES = ["main", "main_product", "product", "click", "purchase", "success", "cancel", "fail"]
RAW_VALUE_COLUMNS = [
    "user_id", "user_name", "user_agent", "device", "os", "browser",
    "ip", "url", "session", "event_type", "event_timestamp",
]
FEED_COLUMNS = ["id", "user", "user_agent", "ip", "url", "session", "event_type", "timestamp"]


def _rows() -> F.Column:
    return F.count(F.lit(1)).cast("long")


def shared_sessions(events: DataFrame) -> DataFrame:
    """Sessions whose rows carry two or more distinct user ids."""
    per_session = with_session(events, "session").groupBy("session").agg(
        F.count_distinct("user_id").cast("long").alias("user_count"),
        _rows().alias("events"),
        F.array_sort(F.collect_set(F.col("user_id").cast("long"))).alias("user_ids"),
    )
    return per_session.where(F.col("user_count") >= 2)


def users_with_several_names(events: DataFrame) -> DataFrame:
    """User ids seen under two or more distinct names (compared exactly)."""
    per_user = events.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").cast("long").alias("user_id")).agg(
        F.count_distinct("user_name").cast("long").alias("name_count"),
        F.array_sort(F.collect_set("user_name")).alias("names"),
        _rows().alias("events"),
    )
    return per_user.where(F.col("name_count") >= 2).select("user_id", "name_count", "names", "events")


def reloaded_events(events: DataFrame) -> DataFrame:
    """Groups of rows equal in every column but ``seq`` (NULL equals NULL).

    The group key is the eleven values themselves; grouping treats NULLs as
    equal, so no null-safe join is needed.
    """
    groups = events.groupBy(*RAW_VALUE_COLUMNS).agg(
        F.min("seq").cast("long").alias("first_seq"),
        _rows().alias("copies"),
        F.array_sort(F.collect_list(F.col("seq").cast("long"))).alias("_seqs"),
    )
    return groups.where(F.col("copies") >= 2).select(
        "first_seq", "copies", F.slice("_seqs", 2, F.col("copies").cast("int") - 1).alias("extra_seqs")
    )


def duplicate_deliveries(feed: DataFrame) -> DataFrame:
    """Feed rows delivered more than once, with their number of copies.

    Few rows are copies, so counting them before they are gathered would only fill memory.
    """
    groups = gather(feed, FEED_COLUMNS).groupBy(*FEED_COLUMNS).agg(_rows().alias("copies"))
    return groups.where(F.col("copies") >= 2)


def validate_event_log(events: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Rows breaking each of eight basic rules; every rule gets a row.

    Seven rules are row-local and are counted in one pass; ``reloaded``
    counts, per group of equal rows, every row but the lowest-``seq`` one.
    """
    ts = F.col("event_timestamp")
    url = F.col("url")
    on_site = (url == F.lit(host)) | url.startswith(host + "/")
    checks = {
        "null_user_id": F.col("user_id").isNull(),
        "null_session": F.col("session").isNull(),
        "null_timestamp": ts.isNull(),
        "unknown_event_type": F.col("event_type").isNull() | ~F.col("event_type").isin(*EVENT_TYPES),
        "off_site_url": url.isNull() | ~on_site,
        "null_environment": F.col("device").isNull() | F.col("os").isNull() | F.col("browser").isNull(),
        "after_march": ts.isNotNull() & (ts >= F.lit("2026-04-01 00:00:00").cast("timestamp_ntz")),
    }
    row_local = events.agg(*[F.count_if(F.coalesce(c, F.lit(False))).cast("long").alias(n) for n, c in checks.items()])
    reloaded = events.groupBy(*RAW_VALUE_COLUMNS).agg(_rows().alias("n")).agg(
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("reloaded")
    )
    stacked_local = row_local.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("check"), F.col(n).alias("bad_rows")) for n in checks])).alias("c")
    ).select("c.*")
    stacked_reloaded = reloaded.select(F.lit("reloaded").alias("check"), F.col("reloaded").alias("bad_rows"))
    return stacked_local.unionByName(stacked_reloaded)


def session_user_agent_changes(events: DataFrame) -> DataFrame:
    """Sessions whose rows carry two or more (device, os, browser) combinations."""
    env = F.struct("device", "os", "browser")
    per_session = with_session(events, "session").groupBy("session").agg(
        F.count_distinct(env).cast("long").alias("environments"), _rows().alias("events")
    )
    return per_session.where(F.col("environments") >= 2)


def sessions_crossing_month(events: DataFrame) -> DataFrame:
    """Sessions whose first and last non-null times fall in different months."""
    per_session = with_session(events, "session").groupBy("session").agg(
        F.min("event_timestamp").alias("first_time"),
        F.max("event_timestamp").alias("last_time"),
        _rows().alias("events"),
    )
    first_month = F.date_trunc("month", F.col("first_time"))
    last_month = F.date_trunc("month", F.col("last_time"))
    return per_session.where(first_month != last_month)

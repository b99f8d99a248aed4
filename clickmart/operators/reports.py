"""Operational reports over the raw event table.

Each report takes the raw event log (``session`` is the session string) and
returns one DataFrame. Channel reports start from ``session_facts``: one
aggregation by session, after which every further grouping works on a table
with one row per session. Rates are exact and rounded half away from zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickmart import DEFAULT_HOST
from clickmart.functions.expressions import MICROS_PER_SECOND, elapsed_micros, is_event, page_type, percent, round2
from clickmart.operators.keys import with_next_row
from clickmart.operators.marts import conversion_totals
from clickmart.operators.sessions import AD, ORGANIC, session_facts, user_session_summary, with_session

ENVIRONMENT = ["device", "os", "browser"]


def _count(col: str | None = None) -> F.Column:
    return (F.count(F.lit(1)) if col is None else F.count(col)).cast("long")


def _channel_counts(facts: DataFrame) -> DataFrame:
    """Session facts in the shape ``conversion_totals`` aggregates."""
    return facts.select(
        "inflow_type",
        "user_id",
        F.col("first_time"),
        F.col("purchases").alias("purchase_count"),
        F.col("successes").alias("success_count"),
    )


def _without_users(totals: DataFrame, keys: list[str]) -> DataFrame:
    return totals.select(
        *keys, "session_count", "purchase_count", "purchase_rate", "success_count", "success_rate"
    )


def funnel_step_counts(events: DataFrame) -> DataFrame:
    """Per entry channel: sessions reaching a click, a purchase and a success."""
    facts = session_facts(events)
    totals = facts.groupBy("inflow_type").agg(
        _count().alias("sessions"),
        F.count_if(F.col("clicks") > 0).cast("long").alias("click_sessions"),
        F.count_if(F.col("purchases") > 0).cast("long").alias("purchase_sessions"),
        F.count_if(F.col("successes") > 0).cast("long").alias("success_sessions"),
    )
    return totals.select(
        "*",
        percent(F.col("purchase_sessions"), F.col("sessions")).alias("purchase_share"),
        percent(F.col("success_sessions"), F.col("sessions")).alias("success_share"),
    )


def conversion_rate_daily(events: DataFrame) -> DataFrame:
    """The conversion mart per calendar day on which each session starts."""
    per_session = _channel_counts(session_facts(events)).withColumn("start_day", F.to_date("first_time"))
    totals = conversion_totals(per_session, ["start_day", "inflow_type"], users=F.lit(None))
    return _without_users(totals, ["start_day", "inflow_type"])


def conversion_by_start_hour(events: DataFrame) -> DataFrame:
    """The conversion mart per hour of day in which each session starts."""
    per_session = _channel_counts(session_facts(events)).withColumn(
        "start_hour", F.hour("first_time").cast("int")
    )
    totals = conversion_totals(per_session, ["start_hour", "inflow_type"], users=F.lit(None))
    return _without_users(totals, ["start_hour", "inflow_type"])


def hourly_traffic(events: DataFrame) -> DataFrame:
    """Rows, distinct sessions and distinct users per hour of day (NULL hour kept)."""
    return events.groupBy(F.hour("event_timestamp").cast("int").alias("hour")).agg(
        _count().alias("events"),
        F.count_distinct("session").cast("long").alias("sessions"),
        F.count_distinct("user_id").cast("long").alias("users"),
    )


def daily_active_users(events: DataFrame) -> DataFrame:
    """Distinct users and sessions and all rows per calendar day."""
    timed = events.where(F.col("event_timestamp").isNotNull())
    return timed.groupBy(F.to_date("event_timestamp").alias("day")).agg(
        F.count_distinct("user_id").cast("long").alias("users"),
        F.count_distinct("session").cast("long").alias("sessions"),
        _count().alias("events"),
    )


def product_number(url: F.Column, host: str = DEFAULT_HOST) -> F.Column:
    """The product number of an exact ``host/product/<digits>`` URL, else NULL."""
    pattern = "^" + host.replace(".", "\\.") + "/product/([0-9]+)\\z"
    return F.when(url.rlike(pattern), F.regexp_extract(url, pattern, 1).try_cast("long"))


def _product_rows(events: DataFrame, types: list[str], host: str) -> DataFrame:
    return events.where(F.col("event_type").isin(*types)).select(
        product_number(F.col("url"), host).alias("product"), "event_type"
    ).where(F.col("product").isNotNull())


def product_click_purchase(events: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Per product: clicks, purchases and purchases per 100 clicks."""
    counts = _product_rows(events, ["click", "purchase"], host).groupBy("product").agg(
        F.count_if(is_event("event_type", "click")).cast("long").alias("clicks"),
        F.count_if(is_event("event_type", "purchase")).cast("long").alias("purchases"),
    )
    return counts.select("*", percent(F.col("purchases"), F.col("clicks")).alias("purchase_per_100_clicks"))


def _ranked(df: DataFrame, order: list[F.Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` plans a per-partition top-k and a merge of at most
    ``k`` rows per partition, so the full table is never sorted or gathered;
    the rank is then a window over those ``k`` rows only.
    """
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products_by_purchase(events: DataFrame, k: int = 10, host: str = DEFAULT_HOST) -> DataFrame:
    """The ``k`` products with the most purchase events, ties by smaller number."""
    counts = _product_rows(events, ["purchase"], host).groupBy("product").agg(_count().alias("purchases"))
    ranked = _ranked(counts, [F.desc("purchases"), F.asc("product")], k)
    return ranked.select("rank", "product", "purchases")


def payment_outcome_mix(events: DataFrame) -> DataFrame:
    """Per environment: purchase rows, each outcome and the success rate."""
    types = ["purchase", "success", "cancel", "fail"]
    relevant = with_session(events, "session").where(F.col("event_type").isin(*types))
    counts = relevant.groupBy(*ENVIRONMENT).agg(
        *[F.count_if(is_event("event_type", t)).cast("long").alias(a) for t, a in
          zip(types, ["purchases", "successes", "cancels", "fails"])]
    )
    return counts.select("*", percent(F.col("successes"), F.col("purchases")).alias("success_rate"))


def _failure_rate_by(events: DataFrame, key: F.Column) -> DataFrame:
    timed = with_session(events, "session").where(
        F.col("event_timestamp").isNotNull() & F.col("event_type").isin("purchase", "fail")
    )
    counts = timed.groupBy(key).agg(
        F.count_if(is_event("event_type", "purchase")).cast("long").alias("purchase_count"),
        F.count_if(is_event("event_type", "fail")).cast("long").alias("error_count"),
    )
    return counts.select("*", percent(F.col("error_count"), F.col("purchase_count")).alias("error_rate"))


def hourly_error_rate(events: DataFrame) -> DataFrame:
    """Failures per 100 purchase events by hour of day."""
    return _failure_rate_by(events, F.hour("event_timestamp").cast("int").alias("hour"))


def error_rate_daily(events: DataFrame) -> DataFrame:
    """Failures per 100 purchase events per calendar day."""
    return _failure_rate_by(events, F.to_date("event_timestamp").alias("day"))


def session_duration_by_channel(events: DataFrame) -> DataFrame:
    """Per entry channel: sessions, mean span in seconds and mean rows per session."""
    facts = session_facts(events)
    totals = facts.groupBy("inflow_type").agg(
        _count().alias("sessions"),
        F.sum(F.col("span_micros").cast("decimal(38,0)")).alias("_micros"),
        F.count("span_micros").alias("_spans"),
        F.sum("events").alias("_events"),
    )
    return totals.select(
        "inflow_type",
        "sessions",
        round2(F.col("_micros"), F.col("_spans") * F.lit(MICROS_PER_SECOND)).alias("avg_duration_sec"),
        round2(F.col("_events"), F.col("sessions")).alias("avg_events"),
    )


def payment_outcome_by_channel(events: DataFrame) -> DataFrame:
    """Per entry channel: purchase rows, each outcome and the cancellation rate."""
    totals = session_facts(events).groupBy("inflow_type").agg(
        *[F.sum(c).cast("long").alias(c) for c in ["purchases", "successes", "cancels", "fails"]]
    )
    return totals.select("*", percent(F.col("cancels"), F.col("purchases")).alias("cancel_rate"))


def device_mix_by_channel(events: DataFrame) -> DataFrame:
    """Sessions per (entry channel, device of the first row) and their share of the channel."""
    counts = session_facts(events).groupBy("inflow_type", F.col("first_device").alias("device")).agg(
        _count().alias("sessions")
    )
    # One row per (channel, device): the window covers a handful of rows.
    channel_total = F.sum("sessions").over(Window.partitionBy("inflow_type"))
    return counts.select("*", percent(F.col("sessions"), channel_total).alias("share"))


def channel_user_overlap(events: DataFrame) -> DataFrame:
    """Users who entered only organically, only by advert, or both; all three rows."""
    facts = session_facts(events).where(F.col("user_id").isNotNull())
    per_user = facts.groupBy("user_id").agg(
        F.max(F.col("inflow_type") == F.lit(ORGANIC)).alias("organic"),
        F.max(F.col("inflow_type") == F.lit(AD)).alias("ad"),
    )
    segment = (
        F.when(F.col("organic") & F.col("ad"), F.lit("both"))
        .when(F.col("organic"), F.lit("organic_only"))
        .otherwise(F.lit("ad_only"))
    )
    counts = per_user.groupBy(segment.alias("segment")).agg(_count().alias("users"))
    spark = events.sparkSession
    segments = spark.createDataFrame([("organic_only",), ("ad_only",), ("both",)], "segment string")
    return segments.join(F.broadcast(counts), "segment", "left").select(
        "segment", F.coalesce(F.col("users"), F.lit(0)).cast("long").alias("users")
    )


def page_type_traffic(events: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Rows, distinct sessions and distinct users per page type."""
    return with_session(events, "session").groupBy(page_type("url", host).alias("page_type")).agg(
        _count().alias("events"),
        F.count_distinct("session").cast("long").alias("sessions"),
        F.count_distinct("user_id").cast("long").alias("users"),
    )


def user_activity_correlation(events: DataFrame) -> DataFrame:
    """Pearson correlation across users of sessions and of events with success events.

    The per-user rows are the activity mart's (a shared session credits its
    full size to each user). A correlation is NULL for fewer than two users
    or when a side does not vary.
    """
    summary = user_session_summary(events, "session").where(F.col("user_id").isNotNull())
    users = summary.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("double").alias("s"),
        F.sum("session_events").cast("double").alias("e"),
        F.sum("user_success_events").cast("double").alias("k"),
    )

    def corr(x: str, y: str) -> F.Column:
        varies = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y)) & (F.count(F.lit(1)) >= 2)
        return F.when(varies, F.corr(x, y))

    return users.agg(
        _count().alias("users"),
        corr("s", "k").alias("corr_sessions_success"),
        corr("e", "k").alias("corr_events_success"),
    )


def repeat_buyers(events: DataFrame) -> DataFrame:
    """Users whose successful payments fall in at least two sessions."""
    wins = events.where(
        F.col("user_id").isNotNull() & F.col("session").isNotNull() & is_event("event_type", "success")
    )
    per_user = wins.groupBy(F.col("user_id").cast("long").alias("user_id")).agg(
        F.count_distinct("session").cast("long").alias("success_sessions"),
        _count().alias("success_events"),
        F.min("event_timestamp").alias("first_success"),
        F.max("event_timestamp").alias("last_success"),
    )
    return per_user.where(F.col("success_sessions") >= 2)


def user_first_last_seen(events: DataFrame) -> DataFrame:
    """Per user: first and last time, active days, sessions and rows."""
    return events.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").cast("long").alias("user_id")).agg(
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
        F.count_distinct(F.to_date("event_timestamp")).cast("long").alias("active_days"),
        F.count_distinct("session").cast("long").alias("sessions"),
        _count().alias("events"),
    )


def session_count_histogram(events: DataFrame) -> DataFrame:
    """How many sessions have each number of rows, and their share of all sessions."""
    sizes = with_session(events, "session").groupBy("session").agg(_count().alias("session_events"))
    hist = sizes.groupBy("session_events").agg(_count().alias("sessions"))
    # One row per distinct size: the global window covers a small table.
    total = F.sum("sessions").over(Window.partitionBy())
    return hist.select("*", percent(F.col("sessions"), total).alias("share"))


def daily_new_user_retention(events: DataFrame, days: int = 7) -> DataFrame:
    """Per first-visit day: new users and those seen again 1 to ``days`` days later.

    Rows are reduced to distinct (user, day) pairs first, so the per-user
    window sees at most one row per active day.
    """
    active = events.where(F.col("user_id").isNotNull() & F.col("event_timestamp").isNotNull()).select(
        F.col("user_id").cast("long").alias("user_id"), F.to_date("event_timestamp").alias("day")
    ).distinct()
    with_cohort = active.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    gap = F.datediff("day", "cohort_day")
    per_user = with_cohort.groupBy("user_id", "cohort_day").agg(
        F.max((gap >= 1) & (gap <= days)).alias("returned")
    )
    cohorts = per_user.groupBy("cohort_day").agg(
        _count().alias("new_users"), F.count_if("returned").cast("long").alias("returned_7d")
    )
    return cohorts.select("*", percent(F.col("returned_7d"), F.col("new_users")).alias("returned_share"))


def purchase_to_outcome_time(events: DataFrame) -> DataFrame:
    """Seconds from a purchase to the payment outcome that directly follows it.

    The next row of each session is found without sorting any session in a
    single task (see ``with_next_row``), so one very large session is spread
    over many tasks.
    """
    timed = with_session(events, "session").where(F.col("event_timestamp").isNotNull()).select(
        "session", "event_timestamp", "seq", "event_type"
    )
    ordered = with_next_row(timed, "session", ["event_timestamp", "seq"], ["event_type", "event_timestamp"])
    paired = ordered.select(
        "event_type",
        "event_timestamp",
        F.col("next_event_type").alias("next_type"),
        F.col("next_event_timestamp").alias("next_time"),
    ).where(is_event("event_type", "purchase") & F.col("next_type").isin("success", "cancel", "fail"))
    micros = elapsed_micros(F.col("event_timestamp"), F.col("next_time"))
    per_outcome = paired.groupBy(F.col("next_type").alias("outcome")).agg(
        _count().alias("pairs"),
        F.sum(micros.cast("decimal(38,0)")).alias("_micros"),
        F.max(micros).alias("_max"),
    )
    return per_outcome.select(
        "outcome",
        "pairs",
        round2(F.col("_micros"), F.col("pairs") * F.lit(MICROS_PER_SECOND)).alias("avg_sec"),
        (F.col("_max").cast("decimal(38,0)") / F.lit(MICROS_PER_SECOND)).cast("decimal(20,6)").alias("max_sec"),
    )


def user_conversion_share(events: DataFrame) -> DataFrame:
    """Per user: sessions, sessions the user's own rows convert, and their share."""
    rows = events.where(F.col("user_id").isNotNull() & F.col("session").isNotNull())
    per_session = rows.groupBy(F.col("user_id").cast("long").alias("user_id"), "session").agg(
        _count().alias("rows"), F.max(is_event("event_type", "success")).alias("converted")
    )
    per_user = per_session.groupBy("user_id").agg(
        _count().alias("sessions"),
        F.count_if("converted").cast("long").alias("converted_sessions"),
        F.sum("rows").cast("long").alias("own_events"),
    )
    return per_user.select(
        "user_id",
        "sessions",
        "converted_sessions",
        percent(F.col("converted_sessions"), F.col("sessions")).alias("conversion_share"),
        "own_events",
    )


def top_users_by_events(events: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` users with the most rows, ties by smaller id."""
    per_user = events.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").cast("long").alias("user_id")).agg(
        _count().alias("events"),
        F.count_distinct("session").cast("long").alias("sessions"),
        F.count_if(is_event("event_type", "success")).cast("long").alias("successes"),
    )
    ranked = _ranked(per_user, [F.desc("events"), F.asc("user_id")], k)
    return ranked.select("rank", "user_id", "events", "sessions", "successes")

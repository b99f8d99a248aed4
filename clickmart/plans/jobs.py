"""Jobs over the input tables: one function per report or load.

Every job takes a ``SparkSession`` and the folder holding the input tables
(``<dir>/<name>.parquet``) and returns a DataFrame. Loads write into tables
of a fresh database made for the run, so each run starts from empty
targets and never touches earlier results.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.functions.user_agent import parse_headers
from clickmart.operators import approx, arrival, identity, journeys, quality, reports, sessions, staging, visits
from clickmart.plans import daily, releases, warehouse
from clickmart.sources import csv_load, feed, jdbc
from clickmart.sources import tables as T
from clickmart.sources.tables import run_database
from clickmart.streaming import activity
from clickmart.streaming import feed as streams

EVENT_LOG = "event_log"
EVENT_FEED = "event_feed"
SHOP_USERS = "shop_users"
CSV_BATCHES = "csv_batches"
FEED_DELIVERIES = "feed_deliveries"
DAY_SUMMARIES = "day_summaries"


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.read_input(spark, data_dir, EVENT_LOG)


# --- loads -----------------------------------------------------------------


def enrich_user_agents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device, OS, browser and summary of every distinct header of the user pool."""
    users = T.read_input(spark, data_dir, SHOP_USERS)
    return parse_headers(users.select("user_agent").distinct(), "user_agent")


def ingest_event_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the whole feed into an empty raw table and return the table."""
    db = run_database(spark, "ingest")
    return feed.ingest_event_feed(T.read_input(spark, data_dir, EVENT_FEED), f"{db}.raw_event_log")


def ingest_event_feed_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed twice into an empty raw table; the second merge adds nothing."""
    db = run_database(spark, "merge")
    source = T.read_input(spark, data_dir, EVENT_FEED)
    feed.ingest_event_feed_dedup(source, f"{db}.raw_event_log")
    return feed.ingest_event_feed_dedup(source, f"{db}.raw_event_log")


def load_csv_batches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV batches into an empty raw table, quarantining bad records."""
    db = run_database(spark, "csvload")
    records = T.read_input(spark, data_dir, CSV_BATCHES)
    return csv_load.load_csv_batches(records, f"{db}.raw_event_log", f"{db}.quarantine")


def quarantine_csv_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_load.quarantine_records(T.read_input(spark, data_dir, CSV_BATCHES))


def csv_file_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_load.file_inventory(T.read_input(spark, data_dir, CSV_BATCHES))


def csv_load_rerun_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the CSV load twice into one empty table; both copies are kept."""
    db = run_database(spark, "csvrerun")
    records = T.read_input(spark, data_dir, CSV_BATCHES)
    csv_load.load_csv_batches(records, f"{db}.raw_event_log", f"{db}.quarantine")
    return csv_load.load_csv_batches(records, f"{db}.raw_event_log", f"{db}.quarantine")


def export_events_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw table as CSV load files and read them back."""
    path = T.shared_dir(spark, f"exports/events-{uuid.uuid4().hex[:12]}")
    csv_load.write_events_csv(_log(spark, data_dir), path)
    return csv_load.read_events_csv(spark, path)


def export_events_jdbc_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw table to a fresh embedded database and read it back."""
    settings = jdbc.ConnectionSettings.embedded(f"events_{uuid.uuid4().hex[:12]}")
    jdbc.write_events(_log(spark, data_dir), settings, "raw_event_log", batch_size=10_000)
    return jdbc.read_events(spark, settings, "raw_event_log")


# --- warehouse building blocks ----------------------------------------------


def session_entry_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_entry(_log(spark, data_dir), "session")


def session_outcome_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = sessions.session_outcome_counts(_log(spark, data_dir), "session")
    return counts.select(
        "session", *[F.col(c).cast("long").alias(c) for c in
                     ["events", "purchase_count", "success_count", "cancel_count", "fail_count"]]
    )


def session_spans_job(spark: SparkSession, data_dir: str) -> DataFrame:
    spans = sessions.session_spans(_log(spark, data_dir), "session")
    return spans.select(
        "device",
        "browser",
        "session",
        "first_time",
        "last_time",
        (F.col("span_micros").cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(20,6)").alias("span_sec"),
        F.col("events").cast("long"),
    )


def environment_event_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = sessions.environment_event_counts(_log(spark, data_dir), "session")
    return counts.withColumn("events", F.col("events").cast("long"))


def user_session_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    summary = sessions.user_session_summary(_log(spark, data_dir), "session")
    return summary.select(
        "user_id", "session", "session_events", F.col("has_success").cast("int"), "user_success_events", "user_events"
    )


# --- reports ------------------------------------------------------------------


def _report(fn):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return fn(_log(spark, data_dir))

    job.__name__ = f"{fn.__name__}_job"
    job.__doc__ = fn.__doc__
    return job


shared_sessions_job = _report(quality.shared_sessions)
users_with_several_names_job = _report(quality.users_with_several_names)
reloaded_events_job = _report(quality.reloaded_events)
validate_event_log_job = _report(quality.validate_event_log)
session_user_agent_changes_job = _report(quality.session_user_agent_changes)
sessions_crossing_month_job = _report(quality.sessions_crossing_month)
funnel_step_counts_job = _report(reports.funnel_step_counts)
conversion_rate_daily_job = _report(reports.conversion_rate_daily)
conversion_by_start_hour_job = _report(reports.conversion_by_start_hour)
hourly_traffic_job = _report(reports.hourly_traffic)
daily_active_users_job = _report(reports.daily_active_users)
product_click_purchase_job = _report(reports.product_click_purchase)
top_products_by_purchase_job = _report(reports.top_products_by_purchase)
payment_outcome_mix_job = _report(reports.payment_outcome_mix)
hourly_error_rate_job = _report(reports.hourly_error_rate)
error_rate_daily_job = _report(reports.error_rate_daily)
session_duration_by_channel_job = _report(reports.session_duration_by_channel)
payment_outcome_by_channel_job = _report(reports.payment_outcome_by_channel)
device_mix_by_channel_job = _report(reports.device_mix_by_channel)
channel_user_overlap_job = _report(reports.channel_user_overlap)
page_type_traffic_job = _report(reports.page_type_traffic)
user_activity_correlation_job = _report(reports.user_activity_correlation)
repeat_buyers_job = _report(reports.repeat_buyers)
user_first_last_seen_job = _report(reports.user_first_last_seen)
session_count_histogram_job = _report(reports.session_count_histogram)
daily_new_user_retention_job = _report(reports.daily_new_user_retention)
purchase_to_outcome_time_job = _report(reports.purchase_to_outcome_time)
user_conversion_share_job = _report(reports.user_conversion_share)
top_users_by_events_job = _report(reports.top_users_by_events)
user_identity_groups_job = _report(identity.user_identity_groups)
page_transitions_job = _report(journeys.page_transitions)
user_name_history_job = _report(journeys.user_name_history)
products_viewed_together_job = _report(journeys.products_viewed_together)
sales_credit_by_channel_job = _report(visits.sales_credit_by_channel)
approx_conversion_rate_job = _report(approx.approx_conversion_rate)
approx_session_duration_quantiles_job = _report(approx.approx_session_duration_quantiles)
approx_daily_unique_users_job = _report(approx.approx_daily_unique_users)
approx_top_products_job = _report(approx.approx_top_products)


def rolling_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary of each day's users, then answer from the summaries alone."""
    name = f"{run_database(spark, 'rolling')}.{DAY_SUMMARIES}"
    approx.day_summaries(_log(spark, data_dir)).write.mode("append").saveAsTable(name)
    return approx.rolling_active_users(spark.table(name))


def build_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the order table."""
    return T.replace_table(journeys.build_orders(_log(spark, data_dir)), T.ORDERS, run_database(spark, "orders"))


def restore_lost_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the sessions of events that lost theirs, and store the raw table with them."""
    db = run_database(spark, "restored")
    found = T.replace_table(visits.find_lost_sessions(_log(spark, data_dir)), "lost_sessions", db)
    T.replace_table(visits.restore_sessions(_log(spark, data_dir), found), "raw_event_log", db)
    return found


def repair_repeated_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the warehouse as it is, then without events that were loaded again."""
    db = run_database(spark, "repaired")
    releases.build_release(_log(spark, data_dir), db)
    return releases.repair_repeated_loads(spark, db)


def feed_arrival_lateness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed rows arriving beyond each lateness threshold, in storage order."""
    return arrival.feed_arrival_lateness(T.read_input(spark, data_dir, EVENT_FEED))


def upsert_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key the raw table's sessions, then extend the keys with the feed's sessions.

    The raw table gives the session key table as first built; the feed is
    the next load, whose new sessions are added after the largest key while
    every existing key stays as it was.
    """
    db = run_database(spark, "upsert")
    keys = T.replace_table(staging.build_sessions(_log(spark, data_dir)), "sessions", db)
    arriving = T.read_input(spark, data_dir, EVENT_FEED)
    return T.create_table_as(staging.upsert_sessions(keys, arriving), "sessions_extended", db)


def duplicate_deliveries_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_deliveries(T.read_input(spark, data_dir, EVENT_FEED))


def daily_feed_to_marts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed into an empty raw table, then rebuild every derived table."""
    db = run_database(spark, "daily")
    raw_name = f"{db}.raw_event_log"
    raw = feed.ingest_event_feed(T.read_input(spark, data_dir, EVENT_FEED), raw_name)
    raw_count = raw.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit("raw_event_log").alias("table_name"), "row_count"
    )
    return raw_count.unionByName(warehouse.build_warehouse(raw, database=db))


def run_daily_loads_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take in the delivered events day by day, starting with empty tables."""
    return daily.run_daily_loads(T.read_input(spark, data_dir, FEED_DELIVERIES), run_database(spark, "daily"))


# --- streams -------------------------------------------------------------------


def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return streams.read_table_stream(spark, data_dir, EVENT_FEED, streams.FEED_SCHEMA)


def _stream_scope(spark: SparkSession, purpose: str) -> tuple[str, str]:
    """A fresh database and checkpoint folder for one run of a stream."""
    db = run_database(spark, purpose)
    return db, T.shared_dir(spark, f"streams/{db}")


def stream_ingest_event_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed into an empty raw table until it is drained."""
    db, checkpoint = _stream_scope(spark, "stream_ingest")
    return streams.stream_ingest_event_feed(_feed_stream(spark, data_dir), f"{db}.raw_event_log", checkpoint)


def stream_dedup_event_feed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed through the deduplicator into a fresh output folder."""
    db, checkpoint = _stream_scope(spark, "stream_dedup")
    output = T.shared_dir(spark, f"streams/{db}-output")
    return streams.stream_dedup_event_feed(_feed_stream(spark, data_dir), output, checkpoint + "/query")


def stream_hourly_event_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db, checkpoint = _stream_scope(spark, "stream_hourly")
    return streams.stream_hourly_event_counts(_feed_stream(spark, data_dir), f"{db}.hourly_event_counts", checkpoint)


def stream_payment_failure_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db, checkpoint = _stream_scope(spark, "stream_failures")
    return streams.stream_payment_failure_windows(
        _feed_stream(spark, data_dir), f"{db}.payment_failure_windows", checkpoint
    )


def stream_session_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db, checkpoint = _stream_scope(spark, "stream_sessions")
    log = T.shared_dir(spark, f"streams/{db}-changes")
    return activity.stream_session_activity(_feed_stream(spark, data_dir), "session_activity", log, checkpoint, db)


def stream_conversion_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The conversion mart maintained over the raw table read as a stream."""
    db, checkpoint = _stream_scope(spark, "stream_conversion")
    stream = streams.read_table_stream(spark, data_dir, EVENT_LOG, feed.RAW_SCHEMA)
    return streams.stream_conversion_rate(
        stream, f"{db}.session_conversion_changes", f"{db}.mart_conversion_rate", checkpoint
    )

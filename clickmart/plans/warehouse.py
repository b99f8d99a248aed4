"""Warehouse jobs: raw event table to dimensions, staging and marts.

Each job takes a ``SparkSession`` and the folder holding the input tables,
stores what it builds as catalog tables in a database made for the run, and
returns the stored result. ``build_warehouse`` takes the database to rebuild. Staging is written once and read back, so the
marts share one materialised, lineage-free input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart import DEFAULT_HOST
from clickmart.operators import marts, staging
from clickmart.sources import tables as T

RAW = "event_log"


def raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.read_input(spark, data_dir, RAW)


def store_sessions_and_staging(
    raw: DataFrame, host: str = DEFAULT_HOST, database: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """Build and store the session keys, then the staging table that uses them."""
    sessions = T.replace_table(staging.build_sessions(raw), T.SESSIONS, database)
    stage = T.replace_table(staging.build_staging(raw, sessions, host), T.STAGING, database)
    return sessions, stage


def build_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the user dimension."""
    return T.replace_table(staging.build_users(raw_events(spark, data_dir)), T.USERS, T.run_database(spark, "users"))


def build_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the session keys and the staging table that uses them; return the keys.

    Keys shift when sessions are added, so the two are always rebuilt together.
    """
    sessions, _ = store_sessions_and_staging(raw_events(spark, data_dir), database=T.run_database(spark, "sessions"))
    return sessions


def build_staging_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the session keys and the staging table; return staging."""
    _, stage = store_sessions_and_staging(raw_events(spark, data_dir), database=T.run_database(spark, "staging"))
    return stage


def classify_page_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Page type of every distinct URL of the raw events."""
    return staging.classify_pages(raw_events(spark, data_dir), DEFAULT_HOST)


def user_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the user-activity mart.

    A standalone mart groups by the session string itself: staging holds
    exactly the rows with a session and one key per string, so the result is
    the one built from staging, without rebuilding sessions and staging.
    """
    mart = marts.user_pattern(raw_events(spark, data_dir), key="session")
    return T.replace_table(mart, T.MART_USER_PATTERN, T.run_database(spark, "mart"))


def conversion_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store and return the entry-channel conversion mart."""
    mart = marts.conversion_rate(raw_events(spark, data_dir), key="session")
    return T.replace_table(mart, T.MART_CONVERSION_RATE, T.run_database(spark, "mart"))


def error_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the payment-failure mart; return it sorted, highest rate first."""
    mart = marts.error_rate(raw_events(spark, data_dir), key="session")
    stored = T.replace_table(mart, T.MART_ERROR_RATE, T.run_database(spark, "mart"))
    return marts.sort_by_error_rate(stored)


def error_rate_with_zero_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure-rate mart with failure-free environments at a zero rate."""
    return marts.error_rate(raw_events(spark, data_dir), include_zero=True, key="session")


def avg_session_duration_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the session-duration mart; return it sorted, shortest first."""
    mart = marts.avg_session_duration(raw_events(spark, data_dir), key="session")
    stored = T.replace_table(mart, T.MART_AVG_SESSION_DURATION, T.run_database(spark, "mart"))
    return stored.orderBy(
        F.asc_nulls_last("avg_session_duration_sec"), F.asc_nulls_last("device"), F.asc_nulls_last("browser")
    )


def build_warehouse(raw: DataFrame, host: str = DEFAULT_HOST, database: str | None = None) -> DataFrame:
    """Rebuild all seven derived tables; return one row per table with its size.

    Order: users, sessions, staging (stored once and read back), then the four
    marts from the stored staging table. Every table is replaced, so running
    the job twice gives the same tables.
    """
    built = [(T.USERS, T.replace_table(staging.build_users(raw), T.USERS, database))]
    sessions, stage = store_sessions_and_staging(raw, host, database)
    built += [(T.SESSIONS, sessions), (T.STAGING, stage)]
    built += [
        (T.MART_USER_PATTERN, T.replace_table(marts.user_pattern(stage), T.MART_USER_PATTERN, database)),
        (T.MART_CONVERSION_RATE, T.replace_table(marts.conversion_rate(stage), T.MART_CONVERSION_RATE, database)),
        (T.MART_ERROR_RATE, T.replace_table(marts.error_rate(stage), T.MART_ERROR_RATE, database)),
        (T.MART_AVG_SESSION_DURATION, T.replace_table(marts.avg_session_duration(stage), T.MART_AVG_SESSION_DURATION, database)),
    ]
    counts = None
    for name, table in built:
        row = table.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        counts = row if counts is None else counts.unionByName(row)
    return counts


def build_warehouse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the warehouse from the raw event table."""
    return build_warehouse(raw_events(spark, data_dir), database=T.run_database(spark, "warehouse"))

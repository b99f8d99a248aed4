"""Dimensions and the staging fact table derived from the raw event table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart import DEFAULT_HOST
from clickmart.functions.expressions import calendar_parts, page_type
from clickmart.operators.keys import dense_number

STAGING_COLUMNS = [
    "seq", "user_id", "device", "os", "browser", "page_type", "session_id",
    "event_type", "event_timestamp", "month", "day", "hour",
]


def build_users(raw: DataFrame) -> DataFrame:
    """Every distinct (user_id, user_name) pair; NULL is a value of its own and
    an id seen under two names gives two rows."""
    return raw.select(F.col("user_id").cast("long"), "user_name").distinct()


def build_sessions(raw: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Dense key 1..N for every distinct session string, in binary string
    order; a NULL session, if present, gets N."""
    distinct = raw.select("session").distinct()
    keyed = dense_number(
        distinct, [F.asc_nulls_last("session")], id_col="session_id", num_partitions=num_partitions
    )
    return keyed.select("session_id", "session")


def classify_pages(raw: DataFrame, host: str = DEFAULT_HOST) -> DataFrame:
    """Page type of every distinct URL of the events (NULL included)."""
    return raw.select("url").distinct().select("url", page_type("url", host).alias("page_type"))


def build_staging(raw: DataFrame, sessions: DataFrame, host: str = DEFAULT_HOST, keep: tuple[str, ...] = ()) -> DataFrame:
    """Events with a session, the session string swapped for its key, plus page
    type and calendar parts; name, header, address and URL are dropped.
    ``keep`` names further columns of ``raw`` to keep.

    The join is many-to-one on the session string. The sessions table grows
    with the events, so it is not broadcast; a session holding a large share
    of the events is split by adaptive skew-join handling.
    """
    events = raw.where(F.col("session").isNotNull())
    joined = events.join(sessions.where(F.col("session").isNotNull()), "session", "inner")
    return joined.select(
        F.col("seq").cast("long"),
        F.col("user_id").cast("long"),
        "device",
        "os",
        "browser",
        page_type("url", host).alias("page_type"),
        F.col("session_id").cast("long"),
        "event_type",
        "event_timestamp",
        *calendar_parts("event_timestamp"),
        *keep,
    )


def upsert_sessions(existing: DataFrame, events: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Extend a session key table with the sessions of newly loaded events.

    Keys already given out never change. Session strings not yet in the
    table get the next free keys after the table's largest key.
    """
    top = existing.agg(F.max("session_id")).first()[0]
    added = new_sessions(existing, events, 1 if top is None else int(top) + 1, num_partitions)
    return existing.select("session_id", "session").unionByName(added)


def new_sessions(
    existing: DataFrame, events: DataFrame, start: int, num_partitions: int | None = None, load: str | None = None
) -> DataFrame:
    """Keys from ``start`` on for the sessions of ``events`` that have none in ``existing``
    (compared exactly, NULL equal to NULL), in binary string order with NULL last.

    ``load`` names a column of ``events`` that numbers their loads. Sessions then keep the
    number of their first load, and those of earlier loads get the lower keys."""
    loads = [load] if load else []
    arriving = events.groupBy("session").agg(F.min(load).alias(load)) if load else events.select("session").distinct()
    known = existing.select(F.col("session").alias("_known"))
    new = arriving.join(known, arriving["session"].eqNullSafe(known["_known"]), "left_anti")
    order = [*map(F.col, loads), F.asc_nulls_last("session")]
    keyed = dense_number(new, order, id_col="session_id", start=start, num_partitions=num_partitions)
    return keyed.select("session_id", "session", *loads)

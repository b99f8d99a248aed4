"""Session activity kept up to date while events arrive, and the log of its changes.

What a micro-batch changes in the sessions goes to an append-only log. The newest change of
each session is its summary, and compaction keeps just those. A second log holds the users
seen in each session, one row per user, so a session shared by very many users never has to
fit into one row. Each micro-batch continues from what the logs hold of those before it.
"""

from __future__ import annotations

import uuid
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.functions.expressions import MICROS_PER_SECOND, is_event
from clickmart.sources import tables as T
from clickmart.streaming.feed import run_available

_CHANGES = (
    "batch_day date, session string, events long, first_time timestamp_ntz, last_time timestamp_ntz, "
    "users long, purchases long, successes long"
)
_USERS = "session string, id long, day date"
_COUNTS = ["events", "users", "purchases", "successes"]


def _users_path(log_path: str) -> str:
    return f"{log_path}_users"


def _log(spark: SparkSession, path: str, columns: str) -> DataFrame:
    """The log at ``path``, with the micro-batch of each row as ``batch``."""
    return spark.read.schema(f"{columns}, batch long").parquet(path)


def _append(rows: DataFrame, written: DataFrame | None, path: str, key: list[str], batch_id: int) -> None:
    """Append the rows of a micro-batch to the log at ``path``, except those that are in
    ``written`` already."""
    if written is not None:
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in key]
        rows = rows.alias("new").join(written.alias("old"), same, "left_anti")
    rows.withColumn("batch", F.lit(batch_id).cast("long")).write.mode("append").partitionBy("batch").parquet(path)


def _add_batch(rows: DataFrame, batch_id: int, log_path: str, repeated: bool) -> None:
    """Log the users that are new to their sessions, then what changes in the sessions. What
    a stopped attempt at a ``repeated`` micro-batch has written stays as it is."""
    spark, users_path = rows.sparkSession, _users_path(log_path)
    before, same = F.col("batch") < batch_id, F.col("batch") == batch_id
    # Written out, so that Spark knows how few sessions a micro-batch touches and leaves the
    # rows of the logs where they are.
    path = T.shared_dir(spark, f"activity/{uuid.uuid4().hex}")
    rows.groupBy("session", "day").agg(
        F.count(F.lit(1)).alias("events"), F.min("time").alias("first_time"), F.max("time").alias("last_time"),
        F.count_if("purchase").alias("purchases"), F.count_if("success").alias("successes"),
    ).write.parquet(path)
    own = spark.read.parquet(path)
    touched = own.select("session")

    log = _log(spark, users_path, _USERS)
    seen = log.where(before).join(touched, "session", "left_semi")
    users = rows.where(F.col("id").isNotNull()).groupBy("session", "id").agg(F.min("day").alias("day"))
    new = users.join(seen, ["session", "id"], "left_anti")
    _append(new, log.where(same) if repeated else None, users_path, ["session", "id"], batch_id)

    added = _log(spark, users_path, _USERS).where(same).groupBy("session", "day").agg(F.count("id").alias("users"))
    log = _log(spark, log_path, _CHANGES)
    # No count ever falls, so the largest ones are the newest.
    earlier = log.where(before).join(touched, "session", "left_semi").groupBy("session").agg(
        F.min("first_time").alias("first_time"), *[F.max(c).alias(c) for c in ("last_time", *_COUNTS)]
    )
    parts = [own.withColumn("part", F.lit("own")), added.withColumn("part", F.lit("users")), earlier.withColumn("part", F.lit("earlier"))]
    # Parts of the same day are added up together.
    upto = Window.partitionBy("session").orderBy(F.col("part") != "earlier", F.asc_nulls_first("day"))
    changes = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), parts).select(
        "part", F.col("day").alias("batch_day"), "session",
        F.min("first_time").over(upto).alias("first_time"), F.max("last_time").over(upto).alias("last_time"),
        *[F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in _COUNTS],
    )
    changes = changes.where("part = 'own'").drop("part")
    _append(changes, log.where(same) if repeated else None, log_path, ["session", "batch_day"], batch_id)


def stream_activity_changes(stream: DataFrame, log_path: str, checkpoint: str, day: Column | None = None) -> DataFrame:
    """Append what each micro-batch of feed rows changes to the log at ``log_path``; returns
    the log: ``batch_day, session, events, first_time, last_time, users, purchases, successes``.

    ``day`` is the day on which a row was received. Rows must arrive in the order of days; a
    micro-batch may hold several, and each gives a change of its own. A micro-batch that is
    repeated after a stop writes only what is missing, so no change is lost or repeated.
    """
    spark = stream.sparkSession
    micros = F.round(F.col("timestamp") * MICROS_PER_SECOND).cast("long")
    rows = stream.where(F.col("session").isNotNull()).select(
        "session",
        (F.lit(None) if day is None else day).cast("date").alias("day"),
        F.col("id").cast("long").alias("id"),
        F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")).alias("time"),
        is_event("event_type", "purchase").alias("purchase"),
        is_event("event_type", "success").alias("success"),
    )
    last = -1
    for path, columns in ((log_path, _CHANGES), (_users_path(log_path), _USERS)):
        spark.createDataFrame([], f"{columns}, batch long").write.mode("ignore").partitionBy("batch").parquet(path)
        last = max(last, _log(spark, path, columns).agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0])
    run_available(rows, checkpoint, lambda batch, batch_id: _add_batch(batch, batch_id, log_path, batch_id <= last))
    return _log(spark, log_path, _CHANGES).drop("batch")


def compacted(changes: DataFrame) -> DataFrame:
    """The newest change of each session. Every change adds events, so it has the most."""
    columns = [c for c in changes.columns if c != "session"]
    newest = changes.groupBy("session").agg(F.max_by(F.struct(*columns), "events").alias("newest"))
    return newest.select("session", "newest.*").select(*changes.columns)


def stream_session_activity(stream: DataFrame, table_name: str, log_path: str, checkpoint: str, database: str | None = None) -> DataFrame:
    """The per-session summary as a table with one row per session, brought up to date with
    all that has arrived."""
    changes = stream_activity_changes(stream, log_path, checkpoint)
    return T.replace_table(compacted(changes).drop("batch_day"), table_name, database)

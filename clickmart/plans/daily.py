"""The daily run: append each day's newly received events and bring every table up to date.

Nothing is rebuilt. A day's rows touch few sessions, and only those are worked out again: as
they are after the load and as they were before it. The difference is added to the sums
behind the marts, so late rows that reopen a session or move it to another channel count.

Each load has a number, and its rows stand in partitions of that number. The marts change as
a whole and are written to two tables in turn. Last comes a row in the load log, and readers
see a load only from then on. So a run that stops half-way leaves everything as it was;
what it wrote is never read, and its numbers are not used again.

Where several days wait, as after an outage, their events, keys and changes are worked out
in one pass for all of them. The marts still follow day by day.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickmart import DEFAULT_HOST
from clickmart.operators import marts, sessions, staging
from clickmart.operators.keys import dense_number
from clickmart.sources import tables as T
from clickmart.sources.feed import FEED_COLUMNS, RAW_SCHEMA, feed_to_raw

RAW = "raw_event_log"
LOADS = "daily_loads"
CHANGES = "mart_changes"
TOTALS = "mart_totals"

# Sums behind the marts: their key columns, the measures, and the mart they give.
SUMS = {
    T.MART_USER_PATTERN: (
        ["user_id"],
        ["session_count", "total_success_session", "total_user_event", "total_success_event"],
        marts.user_pattern_of,
    ),
    T.MART_CONVERSION_RATE: (
        ["inflow_type", "user_id"],
        ["session_count", "purchase_count", "success_count"],
        marts.conversion_rate_of,
    ),
    T.MART_ERROR_RATE: (marts.ENVIRONMENT, ["purchases", "fails"], marts.error_rate_of),
    T.MART_AVG_SESSION_DURATION: (["device", "browser"], ["micros", "spans"], marts.avg_session_duration_of),
}
_KEYS = ["mart", "user_id", "inflow_type", *marts.ENVIRONMENT]
_MEASURES = [f"n_{k}" for k in range(4)]
_SUM_COLUMNS = ", ".join(f"{c} {'bigint' if c == 'user_id' else 'string'}" for c in _KEYS) + "".join(f", {c} decimal(38,0)" for c in _MEASURES)

# Tables with a partition for each load.
_APPENDED = {
    RAW: ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields),
    T.USERS: "user_id bigint, user_name string",
    T.SESSIONS: "session_id bigint, session string",
    T.STAGING: "seq bigint, user_id bigint, device string, os string, browser string, page_type string, session_id bigint,"
    " event_type string, event_timestamp timestamp_ntz, month int, day int, hour int",
    CHANGES: _SUM_COLUMNS,
}
_LOG = (
    "load_no bigint, load_day date, loaded_rows bigint, new_sessions bigint, reopened_sessions bigint,"
    " organic_success_rate decimal(20,2), ad_success_rate decimal(20,2), last_seq bigint, last_session_id bigint"
)


def create_tables(spark: SparkSession, database: str) -> None:
    """Create the tables of the daily run where they don't exist yet."""
    for name, columns in _APPENDED.items():
        spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{name} ({columns}, load_no bigint) USING parquet PARTITIONED BY (load_no)")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {database}.{LOADS} ({_LOG}) USING parquet")


def _log(spark: SparkSession, database: str) -> list:
    """The finished loads in order, one row a day."""
    return sorted(spark.table(f"{database}.{LOADS}").collect(), key=lambda r: r.load_no)


def _turn(name: str, finished: int) -> str:
    """Which of its two tables holds ``name`` after so many loads."""
    return f"{name}_{finished % 2}"


def current(spark: SparkSession, database: str, name: str) -> DataFrame:
    """A table of the daily run as of the last finished load."""
    done = _log(spark, database)
    if name in _APPENDED:
        return _of_loads(spark, database, name, [r.load_no for r in done]).drop("load_no")
    return spark.table(f"{database}.{_turn(name, len(done))}")


def _of_loads(spark: SparkSession, database: str, name: str, loads: list[int]) -> DataFrame:
    return spark.table(f"{database}.{name}").where(F.col("load_no").isin(loads))


def _append(rows: DataFrame, database: str, name: str) -> None:
    """Add rows to the partitions of their loads, in files of a good size."""
    columns = rows.sparkSession.table(f"{database}.{name}").columns
    rows.select(*columns).hint("rebalance", "load_no").write.mode("append").insertInto(f"{database}.{name}")


def _at_once(*steps) -> None:
    """Run independent writes side by side: a small day leaves most of a cluster idle."""
    with ThreadPoolExecutor(len(steps)) as pool:
        for done in [pool.submit(step) for step in steps]:
            done.result()


def _packed(sums: DataFrame, mart: str) -> DataFrame:
    """The sums of one mart in the layout that all of them share."""
    keys, measures, _ = SUMS[mart]
    own = [(F.col(c) if c in keys else F.lit(None)).cast("long" if c == "user_id" else "string").alias(c) for c in _KEYS[1:]]
    numbers = [(F.col(measures[k]) if k < len(measures) else F.lit(0)).cast("decimal(38,0)").alias(c) for k, c in enumerate(_MEASURES)]
    return sums.select("load_no", F.lit(mart).alias("mart"), *own, *numbers)


def _mart_of(totals: DataFrame, mart: str) -> DataFrame:
    keys, measures, build = SUMS[mart]
    own = totals.where(F.col("mart") == mart)
    return build(own.select(*keys, *[F.col(c).alias(m) for c, m in zip(_MEASURES, measures)]))


def mart_changes(earlier: DataFrame, arrived: DataFrame) -> DataFrame:
    """What each load of ``arrived`` changes in the sums behind the marts.

    Both are staging rows with their ``load_no``. ``earlier`` has all finished loads' rows of
    sessions that occur in ``arrived``.
    """
    # A session has a state after each load that touched it, which counts from that load on
    # until the next one. Of the finished loads only the last state matters.
    last = earlier.groupBy("session_id").agg(F.max("load_no").alias("load_no"))
    touched = last.unionByName(arrived.select("session_id", "load_no").distinct())
    until = F.lead("load_no").over(Window.partitionBy("session_id").orderBy("load_no"))
    states = touched.select("session_id", F.struct("session_id", "load_no", until.alias("until")).alias("state"))
    rows = earlier.unionByName(arrived).join(states, "session_id").where(F.col("load_no") <= F.col("state.load_no"))
    rows = rows.drop("load_no").checkpoint()

    def signed(per_state: DataFrame) -> DataFrame:
        begins = F.struct(F.col("state.load_no").alias("load_no"), F.lit(1).alias("weight"))
        ends = F.struct(F.col("state.until").alias("load_no"), F.lit(-1).alias("weight"))
        return per_state.select("*", F.inline(F.array(begins, ends))).where(F.col("load_no").isNotNull())

    weight, by = F.col("weight"), ("load_no",)
    parts = [
        _packed(marts.user_totals(signed(sessions.user_session_summary(rows, "state")), weight, by), T.MART_USER_PATTERN),
        _packed(marts.channel_user_totals(signed(marts.session_conversion(rows, "state")), weight, by), T.MART_CONVERSION_RATE),
        _packed(marts.environment_totals(arrived, by=by), T.MART_ERROR_RATE),
        _packed(marts.span_totals(signed(sessions.session_spans(rows, "state")), weight, by), T.MART_AVG_SESSION_DURATION),
    ]
    changes = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    return changes.join(F.broadcast(arrived.select("load_no").distinct()), "load_no", "left_semi")


def _store_days(deliveries: DataFrame, days: list[dt.date], database: str, tz: str, host: str) -> list[tuple]:
    """Write the events of new days, their users, session keys, staging rows and changes to
    the marts; returns the start of each load's log row."""
    spark = deliveries.sparkSession
    done = _log(spark, database)
    finished = [r.load_no for r in done]
    last_seq, last_session = (done[-1].last_seq, done[-1].last_session_id) if done else (0, 0)
    # Unfinished runs have used numbers too, and always wrote raw rows first.
    first = (spark.table(f"{database}.{RAW}").agg(F.max("load_no")).first()[0] or 0) + 1
    loads = {day: first + k for k, day in enumerate(days)}

    numbers = F.broadcast(spark.createDataFrame([*loads.items()], "day date, load_no bigint"))
    rows = deliveries.join(numbers, F.to_date("received_at") == F.col("day"))
    rows = dense_number(rows.select(*FEED_COLUMNS, "received_at", "delivery_no", "load_no"), [F.col("received_at"), F.col("delivery_no")], id_col="seq", start=last_seq + 1)
    _append(feed_to_raw(rows, tz, keep=("load_no",)), database, RAW)
    raw = _of_loads(spark, database, RAW, [*loads.values()])

    def add_users() -> None:
        arriving = raw.groupBy("user_id", "user_name").agg(F.min("load_no").alias("load_no"))
        known = _of_loads(spark, database, T.USERS, finished)
        same = arriving["user_id"].eqNullSafe(known["user_id"]) & arriving["user_name"].eqNullSafe(known["user_name"])
        _append(arriving.join(known, same, "left_anti"), database, T.USERS)

    def add_sessions() -> None:
        known = _of_loads(spark, database, T.SESSIONS, finished)
        _append(staging.new_sessions(known, raw, last_session + 1, load="load_no"), database, T.SESSIONS)

    _at_once(add_users, add_sessions)
    keys = _of_loads(spark, database, T.SESSIONS, [*finished, *loads.values()])
    _append(staging.build_staging(raw, keys.drop("load_no"), host, keep=("load_no",)), database, T.STAGING)

    arrived = _of_loads(spark, database, T.STAGING, [*loads.values()])
    reopened = arrived.where(F.col("session_id") <= last_session).select("session_id").distinct()
    earlier = _of_loads(spark, database, T.STAGING, finished).join(reopened, "session_id", "left_semi")
    _append(mart_changes(earlier, arrived), database, CHANGES)

    added = _of_loads(spark, database, T.SESSIONS, [*loads.values()]).groupBy("load_no").agg(F.count("session").alias("new"), F.max("session_id").alias("last_session"))
    stored = raw.groupBy("load_no").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("session").alias("sessions"), F.max("seq").alias("last_seq"))
    found = {r.load_no: r for r in stored.join(added, "load_no", "left").collect()}  # one row a day
    starts = []
    for day, load_no in loads.items():
        r = found[load_no]
        last_session = r.last_session or last_session
        starts.append((load_no, day, r.rows, r.new or 0, r.sessions - (r.new or 0), r.last_seq, last_session))
    return starts


def _finish_load(spark: SparkSession, database: str, start: tuple, finished: int) -> None:
    """Bring the marts up to date with one load and enter it into the log."""
    load_no, day, loaded, new, reopened, last_seq, last_session = start
    totals = _of_loads(spark, database, CHANGES, [load_no]).drop("load_no")
    if finished:
        totals = totals.unionByName(spark.table(f"{database}.{_turn(TOTALS, finished)}"))
    totals = totals.groupBy(*_KEYS).agg(*[F.sum(c).cast("decimal(38,0)").alias(c) for c in _MEASURES])
    totals = T.overwrite_table(totals, _turn(TOTALS, finished + 1), database)
    _at_once(*[lambda mart=mart: T.overwrite_table(_mart_of(totals, mart), _turn(mart, finished + 1), database) for mart in SUMS])
    channels = spark.table(f"{database}.{_turn(T.MART_CONVERSION_RATE, finished + 1)}").collect()
    rates = {r.inflow_type: r.success_rate for r in channels}
    row = (load_no, day, loaded, new, reopened, rates.get("organic"), rates.get("ad"), last_seq, last_session)
    spark.createDataFrame([row], _LOG).coalesce(1).write.mode("append").insertInto(f"{database}.{LOADS}")


def run_daily_loads(deliveries: DataFrame, database: str, tz: str = "UTC", host: str = DEFAULT_HOST) -> DataFrame:
    """Load every day of ``deliveries`` that isn't loaded yet, earliest first; returns one row
    per load: its day, rows, new and reopened sessions, and each channel's success rate.

    A day that is loaded already changes nothing, so each run can be given all deliveries.
    """
    spark = deliveries.sparkSession
    T.ensure_checkpoint_dir(spark)
    create_tables(spark, database)
    done = {r.load_day for r in _log(spark, database)}
    received = {r[0] for r in deliveries.select(F.to_date("received_at")).distinct().collect()}
    days = sorted(received - done)
    if days:
        for k, start in enumerate(_store_days(deliveries, days, database, tz, host)):
            _finish_load(spark, database, start, len(done) + k)
    return spark.table(f"{database}.{LOADS}").select(
        "load_day", "loaded_rows", "new_sessions", "reopened_sessions", "organic_success_rate", "ad_success_rate"
    )

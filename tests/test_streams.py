"""Streaming loads and summaries: after all files have arrived, across a stop
and a restart, the result equals the batch computation over the same rows."""

from __future__ import annotations

import glob
import os
import uuid

import pytest
from pyspark.sql import functions as F

from clickmart.operators import marts
from clickmart.plans import jobs
from clickmart.sources import csv_load, feed
from clickmart.sources import tables as T
from clickmart.streaming import activity
from clickmart.streaming import feed as streams
from compare import assert_same_rows

PARTS = 4


def _db(spark) -> str:
    name = f"s_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def _land(df, folder: str, part: int) -> None:
    """Write one slice of ``df`` as an arriving file."""
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{part}"))


def _slices(df):
    """Slices by row hash: every file mixes times, so later files bring rows
    that are late for windows and sessions already seen."""
    ranked = df.withColumn("_slice", F.abs(F.xxhash64(*df.columns)) % PARTS)
    return [ranked.where(F.col("_slice") == i).drop("_slice") for i in range(PARTS)]


@pytest.fixture
def feed_rows(spark, data_root):
    return T.read_input(spark, os.path.join(data_root, "odd"), "event_feed")


def _two_runs(spark, scratch_dir, source, schema, run):
    """Land half the slices, run, land the rest, run again from the same checkpoint."""
    landing = os.path.join(scratch_dir, "landing")
    checkpoint = os.path.join(scratch_dir, "checkpoint")
    slices = _slices(source)
    for i in range(PARTS // 2):
        _land(slices[i], landing, i)

    def stream():
        return streams.read_parquet_stream(spark, landing, schema, recursive=True, files_per_batch=1)

    run(stream(), checkpoint)
    for i in range(PARTS // 2, PARTS):
        _land(slices[i], landing, i)
    return run(stream(), checkpoint)


def test_stream_ingest_survives_restart(spark, scratch_dir, feed_rows):
    table = f"{_db(spark)}.raw"
    result = _two_runs(
        spark, scratch_dir, feed_rows, streams.FEED_SCHEMA,
        lambda s, c: streams.stream_ingest_event_feed(s, table, c),
    )
    n = feed_rows.count()
    assert tuple(result.agg(F.count(F.lit(1)), F.count_distinct("seq"), F.min("seq"), F.max("seq")).first()) == (n, n, 1, n)
    batch = feed.feed_to_raw(feed_rows).select(*feed.LOAD_COLUMNS)
    assert_same_rows(result.select(*feed.LOAD_COLUMNS).collect(), batch.collect(), "stream ingest")
    # Every row of a later micro-batch is numbered above every row of an earlier one.
    log = spark.table(f"{table}_stream_batches").orderBy("batch_id").collect()
    assert [r.first_seq for r in log] == sorted(r.first_seq for r in log)
    assert sum(r.row_count for r in log) == n


def test_replayed_batch_is_written_once(spark, feed_rows):
    table = f"{_db(spark)}.raw"
    rows = feed_rows.select(*feed.FEED_COLUMNS)
    for _ in range(2):
        streams.append_numbered_batch(rows, "stream", 0, table, lambda numbered: feed.append_feed(numbered, table))
    assert spark.table(table).count() == feed_rows.count()


def test_half_written_batch_is_completed(spark, feed_rows):
    table = f"{_db(spark)}.raw"
    rows = feed_rows.select(*feed.FEED_COLUMNS)

    def half(numbered):
        feed.append_feed(numbered.where("seq % 2 = 0"), table)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        streams.append_numbered_batch(rows, "stream", 0, table, half)
    assert 0 < spark.table(table).count() < rows.count()
    streams.append_numbered_batch(rows, "stream", 0, table, lambda numbered: feed.append_feed(numbered, table))
    assert_same_rows(spark.table(table).select(*feed.LOAD_COLUMNS).collect(), feed.feed_to_raw(rows).select(*feed.LOAD_COLUMNS).collect(), "repaired")


def test_csv_folder_over_stops_and_resent_files(spark, scratch_dir, data_root, monkeypatch):
    files = T.read_input(spark, os.path.join(data_root, "sf0.001"), "csv_files").orderBy("file_name").collect()
    folder, db = os.path.join(scratch_dir, "landing"), _db(spark)
    target = f"{db}.raw", f"{db}.quarantine", os.path.join(scratch_dir, "checkpoint")

    def arrive(some, suffix=""):
        for row in some:
            path = os.path.join(folder, row.file_name + suffix)
            os.makedirs(os.path.dirname(path), exist_ok=True)
            with open(path, "w", newline="") as out:
                out.write(row.content)

    arrive(files[:4])
    streams.stream_csv_folder(spark, folder, *target, files_per_batch=2)
    # The next run stops after it has written a batch but before the stream notes it.
    append = streams.append_numbered_batch

    def stop(*args, **options):
        append(*args, **options)
        raise InterruptedError

    arrive(files[4:])
    arrive(files[:1], "-again")
    monkeypatch.setattr(streams, "append_numbered_batch", stop)
    with pytest.raises(Exception, match="InterruptedError"):
        streams.stream_csv_folder(spark, folder, *target, files_per_batch=3)
    monkeypatch.undo()
    loaded = streams.stream_csv_folder(spark, folder, *target, files_per_batch=3)
    again = streams.stream_csv_folder(spark, folder, *target)
    n = loaded.count()
    assert tuple(again.agg(F.count(F.lit(1)), F.count_distinct("seq"), F.min("seq"), F.max("seq")).first()) == (n, n, 1, n)
    batch = csv_load.load_csv_files(spark, folder, f"{db}.batch", f"{db}.batch_quarantine")
    assert_same_rows(loaded.select(*feed.LOAD_COLUMNS).collect(), batch.select(*feed.LOAD_COLUMNS).collect(), "csv folder")
    columns = csv_load.QUARANTINE_COLUMNS
    assert_same_rows(spark.table(f"{db}.quarantine").select(*columns).collect(), spark.table(f"{db}.batch_quarantine").select(*columns).collect(), "quarantine")


def test_two_streams_into_one_table_lose_nothing(spark, scratch_dir, feed_rows):
    table = f"{_db(spark)}.raw"
    landing = os.path.join(scratch_dir, "landing")
    _land(feed_rows.limit(50), landing, 0)
    for name in ("first", "second"):
        arriving = streams.read_parquet_stream(spark, landing, streams.FEED_SCHEMA, recursive=True)
        loaded = streams.stream_ingest_event_feed(arriving, table, os.path.join(scratch_dir, name))
    assert tuple(loaded.agg(F.count(F.lit(1)), F.count_distinct("seq"), F.max("seq")).first()) == (100, 100, 100)


def test_stream_dedup(spark, scratch_dir, feed_rows):
    output = os.path.join(scratch_dir, "output")
    # Every row arrives twice, in different files, far apart.
    doubled = feed_rows.unionByName(feed_rows)
    result = _two_runs(
        spark, scratch_dir, doubled, streams.FEED_SCHEMA,
        lambda s, c: streams.stream_dedup_event_feed(s, output, c),
    )
    assert_same_rows(result.collect(), feed_rows.distinct().collect(), "stream dedup")


def test_stream_hourly_counts_include_late_rows(spark, scratch_dir, feed_rows):
    table = f"{_db(spark)}.hourly"
    result = _two_runs(
        spark, scratch_dir, feed_rows, streams.FEED_SCHEMA,
        lambda s, c: streams.stream_hourly_event_counts(s, table, c),
    )
    timed = feed_rows.where(F.col("timestamp").isNotNull())
    hour = F.date_trunc("hour", F.timestamp_seconds("timestamp")).cast("timestamp_ntz")
    batch = timed.groupBy(hour.alias("window_start"), "event_type").agg(F.count(F.lit(1)).alias("events"))
    assert_same_rows(result.collect(), batch.collect(), "hourly counts")


def test_stream_failure_windows(spark, scratch_dir, feed_rows):
    table = f"{_db(spark)}.failures"
    result = _two_runs(
        spark, scratch_dir, feed_rows, streams.FEED_SCHEMA,
        lambda s, c: streams.stream_payment_failure_windows(s, table, c),
    )
    relevant = feed_rows.where(F.col("timestamp").isNotNull() & F.col("event_type").isin("purchase", "fail"))
    window = F.timestamp_seconds(F.floor(F.col("timestamp") / 600) * 600).cast("timestamp_ntz")
    batch = relevant.groupBy(window.alias("window_start")).agg(
        F.count_if(F.col("event_type") == "purchase").cast("long").alias("purchases"),
        F.count_if(F.col("event_type") == "fail").cast("long").alias("fails"),
    )
    got = result.select("window_start", "purchases", "fails").collect()
    assert_same_rows(got, batch.collect(), "failure windows")


def _activity(rows):
    t = F.timestamp_seconds("timestamp").cast("timestamp_ntz")
    return rows.where(F.col("session").isNotNull()).groupBy("session").agg(
        F.count(F.lit(1)).alias("events"), F.min(t), F.max(t), F.count_distinct("id"),
        F.count_if(F.col("event_type") == "purchase"), F.count_if(F.col("event_type") == "success"),
    )


def test_stream_session_activity(spark, scratch_dir, feed_rows):
    db = _db(spark)
    result = _two_runs(
        spark, scratch_dir, feed_rows, streams.FEED_SCHEMA,
        lambda s, c: activity.stream_session_activity(s, "activity", os.path.join(scratch_dir, "log"), c, db),
    )
    assert_same_rows(result.collect(), _activity(feed_rows).collect(), "session activity")


def test_session_changes_of_several_days(spark, scratch_dir, feed_rows):
    # The days on which rows are received are made up: two arrive in one micro-batch.
    received = feed_rows.withColumn("day", F.date_add(F.lit("2026-03-01").cast("date"), F.pmod(F.xxhash64("ip", "timestamp"), F.lit(3)).cast("int")))
    landing, log = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "log")
    for days in ("day < '2026-03-03'", "day = '2026-03-03'"):
        received.where(days).write.mode("append").parquet(landing)
        stream = spark.readStream.schema(received.schema).parquet(landing)
        changes = activity.stream_activity_changes(stream, log, os.path.join(scratch_dir, "checkpoint"), F.col("day"))
    want = []
    for day in [r.day for r in received.select("day").distinct().collect()]:
        touched = received.where(F.col("day") == day).select("session").distinct()
        sofar = _activity(received.where(F.col("day") <= day).join(touched, "session", "left_semi"))
        want += [(day, *r) for r in sofar.collect()]
    assert_same_rows(changes.collect(), want, "changes")
    assert_same_rows(activity.compacted(changes).drop("batch_day").collect(), _activity(feed_rows).collect(), "compacted")


def test_session_changes_of_a_repeated_batch(spark, scratch_dir):
    # Made up for the test: many sessions with two users each.
    rows = spark.range(40_000).selectExpr(
        "id", "'u' AS user", "'a' AS user_agent", "'1.1.1.1' AS ip", "'/' AS url", "concat('s', id % 20000) AS session",
        "if(id < 20000, 'purchase', 'success') AS event_type", "double(id) AS timestamp",
    )
    landing, log, checkpoint = (os.path.join(scratch_dir, name) for name in ("landing", "log", "checkpoint"))
    rows.write.parquet(landing)

    def run():
        return activity.stream_activity_changes(spark.readStream.schema(streams.FEED_SCHEMA).parquet(landing), log, checkpoint)

    run()
    # As if the run had stopped before it wrote all changes.
    for name in ("0", ".0.crc"):
        os.remove(os.path.join(checkpoint, "commits", name))
    os.remove(next(glob.iglob(os.path.join(log, "batch=0", "*.parquet"))))
    changes = run()
    assert_same_rows(changes.drop("batch_day").collect(), _activity(rows).collect(), "repeated batch")


def test_stream_conversion_equals_batch_mart(spark, scratch_dir, data_root):
    raw = T.read_input(spark, os.path.join(data_root, "odd"), "event_log")
    db = _db(spark)
    result = _two_runs(
        spark, scratch_dir, raw, feed.RAW_SCHEMA,
        lambda s, c: streams.stream_conversion_rate(s, f"{db}.changes", f"{db}.mart", c),
    )
    assert_same_rows(result.collect(), marts.conversion_rate(raw, key="session").collect(), "stream conversion")


def test_stream_csv_files_equal_batch_load(spark, scratch_dir, data_root):
    records = T.read_input(spark, os.path.join(data_root, "odd"), "csv_batches")
    db = _db(spark)
    result = _two_runs(
        spark, scratch_dir, records, streams.RECORD_SCHEMA,
        lambda s, c: streams.stream_load_csv_files(s, f"{db}.raw", f"{db}.quarantine", c),
    )
    n = result.count()
    assert tuple(result.agg(F.count_distinct("seq"), F.min("seq"), F.max("seq")).first()) == (n, 1, n)
    batch = csv_load.valid_rows(records)
    assert_same_rows(result.select(*feed.LOAD_COLUMNS).collect(), batch.collect(), "stream csv load")
    rejected = spark.table(f"{db}.quarantine").select(*csv_load.QUARANTINE_COLUMNS)
    assert_same_rows(rejected.collect(), csv_load.quarantine_records(records).collect(), "stream quarantine")


def _in_folder(df, data_dir: str, name: str) -> None:
    """Store ``df`` as an input table of several files."""
    df.repartition(3).write.parquet(os.path.join(data_dir, f"{name}.parquet"))


def test_conversion_of_a_table_in_several_files(spark, scratch_dir, data_root):
    raw = T.read_input(spark, os.path.join(data_root, "odd"), "event_log")
    _in_folder(raw, scratch_dir, "event_log")
    result = jobs.stream_conversion_rate_job(spark, scratch_dir)
    assert_same_rows(result.collect(), marts.conversion_rate(raw, key="session").collect(), "conversion")


def test_hourly_counts_of_a_table_in_several_files(spark, scratch_dir, feed_rows):
    _in_folder(feed_rows, scratch_dir, "event_feed")
    result = jobs.stream_hourly_event_counts_job(spark, scratch_dir)
    assert result.agg(F.sum("events")).first()[0] == feed_rows.where("timestamp is not null").count()


def test_ingest_of_a_feed_in_several_files(spark, scratch_dir, feed_rows):
    _in_folder(feed_rows, scratch_dir, "event_feed")
    result = jobs.stream_ingest_event_feed_job(spark, scratch_dir).select(*feed.LOAD_COLUMNS)
    assert_same_rows(result.collect(), feed.feed_to_raw(feed_rows).select(*feed.LOAD_COLUMNS).collect(), "ingest")


def test_failure_windows_of_a_feed_in_several_files(spark, scratch_dir, feed_rows):
    _in_folder(feed_rows, scratch_dir, "event_feed")
    result = jobs.stream_payment_failure_windows_job(spark, scratch_dir)
    fails = feed_rows.where("timestamp is not null and event_type = 'fail'").count()
    assert result.agg(F.sum("fails")).first()[0] == fails > 0

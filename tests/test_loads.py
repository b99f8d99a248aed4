"""Loads and exports: every row arrives once, numbers continue, round trips
are exact, and malformed input is set aside."""

from __future__ import annotations

import datetime as dt
import os
import uuid

import duckdb
import pytest
from pyspark.sql import functions as F

from clickmart.functions.user_agent import parse_headers
from clickmart.sources import csv_load, feed
from clickmart.sources import tables as T
from compare import assert_same_rows


def _db(spark) -> str:
    name = f"t_{uuid.uuid4().hex[:10]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


@pytest.fixture(params=["sf0.001", "odd"])
def data_dir(request, data_root):
    return os.path.join(data_root, request.param)


def test_feed_ingest_keeps_every_row_and_numbers_them(spark, data_dir):
    source = T.read_input(spark, data_dir, "event_feed")
    table = f"{_db(spark)}.raw"
    loaded = feed.ingest_event_feed(source, table)
    n = source.count()
    stats = loaded.agg(F.count(F.lit(1)), F.count_distinct("seq"), F.min("seq"), F.max("seq")).first()
    assert tuple(stats) == (n, n, 1, n)
    # Copied columns and the converted time, compared row for row with the feed.
    got = loaded.select("user_id", "user_name", "ip", "url", "session", "event_type", "event_timestamp").collect()
    con = duckdb.connect()
    want = con.execute(
        f"""SELECT id, "user", ip, url, session, event_type,
                   CAST(make_timestamp(CAST(round("timestamp" * 1000000) AS BIGINT)) AS TIMESTAMP)
            FROM read_parquet('{data_dir}/event_feed.parquet')"""
    ).fetchall()
    assert_same_rows(got, want, "feed ingest")
    # A second load continues the numbers after the largest one.
    again = feed.ingest_event_feed(source, table)
    assert again.agg(F.min("seq"), F.max("seq"), F.count_distinct("seq")).first() == (1, 2 * n, 2 * n)


def test_feed_ingest_in_another_zone_shifts_wall_clock(spark):
    # Made-up feed row: one event at 2026-03-01 00:00:00 UTC.
    row = spark.createDataFrame(
        [(1, "a", None, "1.2.3.4", "shop.example", "s", "main", 1772323200.0)],
        "id long, user string, user_agent string, ip string, url string, session string, event_type string, timestamp double",
    )
    loaded = feed.ingest_event_feed(row, f"{_db(spark)}.raw", tz="Asia/Seoul").first()
    assert loaded.event_timestamp == dt.datetime(2026, 3, 1, 9, 0, 0)
    assert (loaded.device, loaded.os, loaded.browser) == ("desktop", "Other", "Other")


def test_feed_merge_stores_each_row_once(spark, data_dir):
    source = T.read_input(spark, data_dir, "event_feed")
    table = f"{_db(spark)}.raw"
    first = feed.ingest_event_feed_dedup(source, table).count()
    assert first == source.distinct().count()
    assert feed.ingest_event_feed_dedup(source, table).count() == first
    seqs = spark.table(table).agg(F.min("seq"), F.max("seq"), F.count_distinct("seq")).first()
    assert tuple(seqs) == (1, first, first)


def test_feed_merge_knows_plain_and_broken_off_loads(spark, data_root):
    source = T.read_input(spark, os.path.join(data_root, "sf0.001"), "event_feed").distinct()
    n = source.count()
    table = f"{_db(spark)}.raw"
    feed.ingest_event_feed(source, table)
    assert feed.ingest_event_feed_dedup(source, table).count() == n
    # A load that stopped after its keys were written has loaded nothing.
    other = f"{_db(spark)}.raw"
    feed.ingest_event_feed(source.limit(0), other)
    orphans = source.select(F.lit(5).cast("long").alias("seq"), feed.feed_row_key(source).alias("row_key"))
    orphans.write.mode("append").insertInto(feed.feed_keys_table(other))
    assert tuple(feed.ingest_event_feed_dedup(source, other).agg(F.count(F.lit(1)), F.min("seq")).first()) == (n, 6)


# Made-up load file, odd on purpose: CRLF and LF ends, a blank line, a quoted line
# break, text after a closing quote, quotes in a plain field, a quote never closed.
LOAD_FILE = (
    '1,a,x,d,o,b,ip,url,s,main,2026-03-01 00:00:00\r\n'
    '\n'
    '2,"two\r\nlines",x,d,o,b,ip,url,s,main,\n'
    '3,"a"b,x,d,o,b,ip,url,s,main,\r\n'
    '4,a"b",x,d,o,b,ip,url,s,main,\n'
    '5,"open,x,d,o,b,ip,url,s,main,\n6,a,x,d,o,b,ip,url,s,main,\n'
)


def test_real_csv_files_load_with_quarantine(spark, scratch_dir):
    for name, content in [("a.csv", LOAD_FILE), ("b.csv", "7,end,x,d,o,b,ip,url,s,main,"), ("c.csv", "")]:
        with open(os.path.join(scratch_dir, name), "w", newline="") as file:
            file.write(content)
    db = _db(spark)
    loaded = csv_load.load_csv_files(spark, scratch_dir, f"{db}.raw", f"{db}.quarantine")
    assert sorted((r.user_id, r.user_name) for r in loaded.collect()) == [(1, "a"), (2, "two\r\nlines"), (4, 'a"b"'), (7, "end")]
    rejected = spark.table(f"{db}.quarantine").orderBy("line_no").collect()
    assert [(os.path.basename(r.file_name), r.line_no, r.line[:3]) for r in rejected] == [("a.csv", 2, ""), ("a.csv", 4, '3,"'), ("a.csv", 6, '5,"')]


def test_csv_load_splits_valid_and_rejected(spark, data_dir):
    records = T.read_input(spark, data_dir, "csv_batches")
    db = _db(spark)
    loaded = csv_load.load_csv_batches(records, f"{db}.raw", f"{db}.quarantine")
    rejected = spark.table(f"{db}.quarantine").count()
    assert loaded.count() + rejected == records.count()
    n = loaded.count()
    again = csv_load.load_csv_batches(records, f"{db}.raw", f"{db}.quarantine")
    assert tuple(again.agg(F.count_distinct("seq"), F.min("seq"), F.max("seq")).first()) == (2 * n, 1, 2 * n)
    first_run = again.where(F.col("seq") <= n).select(*feed.LOAD_COLUMNS)
    second_run = again.where(F.col("seq") > n).select(*feed.LOAD_COLUMNS)
    assert_same_rows(first_run.collect(), second_run.collect(), "second load repeats the first")


# Made-up load records, odd on purpose: quoted commas and quotes, a line
# break inside a field, outer spaces, too few and too many fields, impossible
# and fractional times, out-of-range and signed ids.
RECORDS = [
    ('1,"Kim, Ann",PC / Windows 10 / Chrome 1.0.0,desktop,Windows,Chrome,1.1.1.1,shop.example,s1,main,2026-03-01 10:00:00', True),
    ('2,"say ""hi""",x,desktop,Windows,Chrome,ip,shop.example,s1,click,2026-03-01 10:00:00.5', True),
    ('3,"two\nlines",x,mobile,iOS,Mobile Safari,ip,url,s2,main,', True),
    ('4," padded ",,,,,,,,,2026-03-31 23:59:59.123456', True),
    ('+5,name,x,d,o,b,ip,url,s,main,2026-03-01 00:00:00', True),
    ('6,name,x,d,o,b,ip,url,s,main', False),
    ('7,name,x,d,o,b,ip,url,s,main,2026-03-01 00:00:00,extra', False),
    ('u8,name,x,d,o,b,ip,url,s,main,2026-03-01 00:00:00', False),
    ('9,name,x,d,o,b,ip,url,s,main,2026-02-30 00:00:00', False),
    ('10,name,x,d,o,b,ip,url,s,main,2026-03-01 25:61:00', False),
    ('99999999999999999999,name,x,d,o,b,ip,url,s,main,2026-03-01 00:00:00', False),
    ('11,"unclosed,x,d,o,b,ip,url,s,main,2026-03-01 00:00:00', False),
    ('12,name,x,d,o,b,ip,url,s,main,2026-03-01 00:00:00.1234567', False),
    ('13,a"b,x,d,o,b,ip,url,s,main,', True),
    ('"14\n",name,x,d,o,b,ip,url,s,main,', False),
]


def test_csv_records_made_up(spark):
    rows = [("f.csv", i + 1, line) for i, (line, _) in enumerate(RECORDS)]
    records = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    parsed = {r.line_no: r for r in csv_load.parse_records(records).collect()}
    for i, (_, valid) in enumerate(RECORDS):
        assert parsed[i + 1]["_valid"] is valid, RECORDS[i][0]
    assert parsed[1].user_name == "Kim, Ann"
    assert parsed[2].user_name == 'say "hi"'
    assert parsed[2].event_timestamp == dt.datetime(2026, 3, 1, 10, 0, 0, 500000)
    assert parsed[3].user_name == "two\nlines" and parsed[3].event_timestamp is None
    assert parsed[4].user_name == " padded " and parsed[4].user_agent is None
    assert parsed[5].user_id == 5
    inventory = csv_load.file_inventory(records).first()
    assert (inventory.records, inventory.loaded, inventory.rejected) == (15, 6, 9)


def test_csv_export_round_trip(spark, data_dir, scratch_dir):
    source = T.read_input(spark, data_dir, "event_log")
    path = os.path.join(scratch_dir, "export")
    csv_load.write_events_csv(source, path)
    back = csv_load.read_events_csv(spark, path)
    assert_same_rows(back.collect(), source.select(*feed.LOAD_COLUMNS).collect(), "csv round trip")


def test_csv_export_quotes_odd_text(spark, scratch_dir):
    # Made-up row with text that needs quoting.
    row = spark.createDataFrame(
        [(1, 7, 'a,"b"', " x", "y\r\nz\r", "", None, "ip", "url", "s", "main", dt.datetime(2026, 3, 1, 1, 2, 3, 4))],
        feed.RAW_SCHEMA,
    )
    line = csv_load.to_csv_lines(row).first().value
    assert line == '7,"a,""b"""," x","y\r\nz\r","",,ip,url,s,main,2026-03-01 01:02:03.000004'
    path = os.path.join(scratch_dir, "odd")
    csv_load.write_events_csv(row, path)
    assert_same_rows(csv_load.read_events_csv(spark, path).collect(), row.select(*feed.LOAD_COLUMNS).collect())


def test_csv_files_load_into_the_raw_table(spark, data_root, scratch_dir):
    source = T.read_input(spark, os.path.join(data_root, "odd"), "event_log")
    path = os.path.join(scratch_dir, "files")
    csv_load.write_events_csv(source, path)
    table = f"{_db(spark)}.raw"
    loaded = csv_load.load_csv_files(spark, path, table, f"{table}_quarantine")
    # A record without a user id is malformed.
    rejected = source.where("user_id IS NULL").count()
    assert spark.table(f"{table}_quarantine").count() == rejected
    source = source.where("user_id IS NOT NULL")
    n = source.count()
    assert tuple(loaded.agg(F.count_distinct("seq"), F.min("seq"), F.max("seq")).first()) == (n, 1, n)
    assert_same_rows(loaded.select(*feed.LOAD_COLUMNS).collect(), source.select(*feed.LOAD_COLUMNS).collect())


def test_feed_ingest_can_keep_the_header(spark, data_root):
    source = T.read_input(spark, os.path.join(data_root, "sf0.001"), "event_feed")
    loaded = feed.ingest_event_feed(source, f"{_db(spark)}.raw", keep_header=True)
    assert_same_rows(loaded.select("user_agent").collect(), source.select("user_agent").collect())


def test_crawlers_count_as_desktop(spark):
    # Made-up headers of crawlers that name a phone and its browser.
    phone = "Mozilla/5.0 (Linux; Android 6.0.1; Nexus 5X) AppleWebKit/537.36 Chrome/99.0.4844.84 Mobile Safari/537.36"
    headers = [f"{phone} (compatible; Googlebot/2.1; +http://bot.example)", "Mozilla/5.0 (iPhone; CPU iPhone OS 15_0) (compatible; my-spider)", phone]
    parsed = parse_headers(spark.createDataFrame([(h,) for h in headers], "user_agent string")).collect()
    assert [(r.device, r.os, r.browser) for r in parsed] == [("desktop", "Other", "Other")] * 2 + [("mobile", "Android", "Chrome Mobile")]
    assert parsed[0].summary.startswith("Spider / Android 6.0.1")


def test_common_headers_are_not_gathered_in_one_task(spark):
    # Made up for the test: many rows, all with the same header.
    texts = [F.lit("x").alias(c) for c in feed.FEED_COLUMNS[1:-1]]
    rows = spark.range(0, 300_000, 1, 3).select("id", *texts, F.lit(0.5).alias("timestamp"))
    assert feed.feed_to_raw(rows).rdd.getNumPartitions() == 3


def test_headers_are_sent_to_the_rows_whatever_their_size(spark, data_root, monkeypatch):
    source = T.read_input(spark, os.path.join(data_root, "sf0.001"), "event_feed")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        few = feed.feed_to_raw(source)
        assert few.rdd.getNumPartitions() == source.rdd.getNumPartitions()
        monkeypatch.setattr(feed, "SENT_HEADERS", 0)
        assert_same_rows(few.collect(), feed.feed_to_raw(source).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_merge_without_news_leaves_the_rows_alone(spark, data_dir, monkeypatch):
    source = T.read_input(spark, data_dir, "event_feed")
    table = f"{_db(spark)}.raw"
    n = feed.ingest_event_feed_dedup(source.limit(20), table).count()
    assert n == source.limit(20).distinct().count()
    assert feed.ingest_event_feed_dedup(source, table).count() == source.distinct().count()
    monkeypatch.setattr(feed, "number_rows", None)  # nothing is left to number
    assert feed.ingest_event_feed_dedup(source, table).count() == source.distinct().count()

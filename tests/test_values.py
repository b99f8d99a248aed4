"""Results worked out by hand on small made-up inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clickmart.functions.expressions import elapsed_micros, percent
from clickmart.operators import reports, sessions, staging
from clickmart.plans import warehouse
from clickmart.sources import feed
from clickmart.sources import tables as T

HOST = "shop.example"


def _time(hour: int, minute: int = 0, micro: int = 0) -> dt.datetime:
    return dt.datetime(2026, 3, 8, hour, minute, 0, micro)


# Made-up log: session a (users 1 and 2) enters by the home page and ends in a
# success, session b (user 1) by an advert and in a failure.
LOG = [
    (1, 1, "ann", "x", "desktop", "Linux", "Firefox", "ip", HOST, "a", "main", _time(1, 50)),
    (2, 1, "ann", "x", "desktop", "Linux", "Firefox", "ip", f"{HOST}/product/7", "a", "purchase", _time(2, 10)),
    (3, 2, "bob", "x", "desktop", "Linux", "Firefox", "ip", f"{HOST}/payments", "a", "success", _time(2, 30)),
    (4, 1, "ann", "x", "mobile", "iOS", "Safari", "ip", f"{HOST}/product", "b", "product", _time(5)),
    (5, 1, "ann", "x", "mobile", "iOS", "Safari", "ip", f"{HOST}/product/7\n", "b", "purchase", _time(5, 0, 5)),
    (6, 1, "ann", "x", "mobile", "iOS", "Safari", "ip", None, "b", "fail", None),
    (7, 3, None, "x", "mobile", "iOS", "Safari", "ip", HOST, None, "main", _time(6)),
]


@pytest.fixture
def log(spark):
    return spark.createDataFrame(LOG, feed.RAW_SCHEMA)


@pytest.fixture(params=["UTC", "America/New_York"])
def zone(spark, request):
    """The clocks of New York skip the hour from 2 to 3 on the day of the log."""
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield request.param
    spark.conf.set("spark.sql.session.timeZone", before)


def test_rates_round_once(spark):
    counts = spark.createDataFrame([(666_701, 2_000_003), (1, 3), (1, 200), (5, 0), (7, 2)], "n long, d long")
    got = [r[0] for r in counts.select(percent(F.col("n"), F.col("d"))).collect()]
    assert got == [Decimal("33.33"), Decimal("33.33"), Decimal("0.50"), None, Decimal("350.00")]


def test_spans_ignore_the_session_zone(spark, zone):
    times = spark.sql("SELECT timestamp_ntz'2026-03-08 01:50:00' AS a, timestamp_ntz'2026-03-08 02:30:00.000005' AS b")
    assert times.select(elapsed_micros(F.col("a"), F.col("b"))).first()[0] == 2_400_000_005


def test_staging_values(log):
    rows = {r.seq: r for r in staging.build_staging(log, staging.build_sessions(log), HOST).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    assert [rows[k].session_id for k in sorted(rows)] == [1, 1, 1, 2, 2, 2]
    assert [rows[k].page_type for k in (1, 2, 3, 4, 6)] == ["main", "product_7", "payments", "product_main", "payments"]
    assert (rows[3].month, rows[3].day, rows[3].hour) == (3, 8, 2)
    assert (rows[6].month, rows[6].day, rows[6].hour) == (None, None, None)


def test_warehouse_tables(spark, log):
    db = T.run_database(spark, "values")
    for _ in range(2):  # the second run replaces the tables of the first
        counts = {r.table_name: r.row_count for r in warehouse.build_warehouse(log, HOST, db).collect()}
    assert counts == {
        "users": 3, "sessions": 3, "staging_event_log": 6, "mart_user_pattern": 2,
        "mart_conversion_rate": 2, "mart_error_rate": 1, "mart_avg_session_duration": 2,
    }
    marts = {name: sorted(map(tuple, spark.table(f"{db}.{name}").collect())) for name in counts if name.startswith("mart")}
    assert marts["mart_user_pattern"] == [(1, 2, 1, 6, 0, Decimal("3.00")), (2, 1, 1, 3, 1, Decimal("3.00"))]
    hundred, none = Decimal("100.00"), Decimal("0.00")
    assert marts["mart_conversion_rate"] == [("ad", 1, 1, 1, hundred, 0, none), ("organic", 1, 1, 1, hundred, 1, hundred)]
    assert marts["mart_error_rate"] == [("mobile", "iOS", "Safari", 1, 1, hundred)]
    assert marts["mart_avg_session_duration"] == [("desktop", "Firefox", Decimal("2400.00")), ("mobile", "Safari", none)]


def test_product_urls_end_with_the_number(log):
    assert [tuple(r)[:3] for r in reports.product_click_purchase(log, HOST).collect()] == [(7, 0, 1)]


def test_session_shared_by_most_users(spark):
    # Made-up log: 2000 users share one session, each also has one of its own.
    rows = [(k, s, "success" if k == 5 else "click") for k in range(2000) for s in ("shared", f"own{k}")]
    events = spark.createDataFrame(rows, "user_id long, session string, event_type string")
    got = sessions.user_session_summary(events).where("session = 'shared'").groupBy("session_events", "has_success").count().collect()
    assert [tuple(r) for r in got] == [(2000, 1, 2000)]

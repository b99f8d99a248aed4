"""Every query that has a SQL statement returns the same rows as that
statement run by DuckDB over the same tables: the regular tables and a copy
with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import duckdb
import pytest

from clickmart.plans import jobs, warehouse
from clickmart.sql_definitions import sql_by_query
from compare import assert_same_rows

TABLES = ["event_log", "event_feed", "csv_batches", "shop_users", "feed_deliveries"]

JOBS = {
    "build_users": warehouse.build_users_job,
    "build_sessions": warehouse.build_sessions_job,
    "classify_page": warehouse.classify_page_job,
    "user_pattern": warehouse.user_pattern_job,
    "conversion_rate": warehouse.conversion_rate_job,
    "error_rate": warehouse.error_rate_job,
    "error_rate_with_zero": warehouse.error_rate_with_zero_job,
    "avg_session_duration": warehouse.avg_session_duration_job,
}
for _name in sql_by_query():
    if _name not in JOBS:
        JOBS[_name] = getattr(jobs, f"{_name}_job")


def _duckdb_rows(data_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(sql_by_query()))
def test_matches_sql(spark, data_root, folder, name):
    data_dir = os.path.join(data_root, folder)
    actual = JOBS[name](spark, data_dir).collect()
    expected = _duckdb_rows(data_dir, sql_by_query()[name])
    assert_same_rows(actual, expected, f"{name} on {folder}")

"""Reading the input tables and storing the derived layers.

Derived layers (users, sessions, staging, marts) are catalog tables written
as Parquet. Writing a layer and reading it back also cuts the lineage, so a
lost executor only recomputes from the stored layer.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Derived tables of the warehouse, in build order.
USERS = "users"
SESSIONS = "sessions"
STAGING = "staging_event_log"
ORDERS = "orders"
MART_USER_PATTERN = "mart_user_pattern"
MART_CONVERSION_RATE = "mart_conversion_rate"
MART_ERROR_RATE = "mart_error_rate"
MART_AVG_SESSION_DURATION = "mart_avg_session_duration"


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(data_dir, f"{name}.parquet"))


def run_database(spark: SparkSession, purpose: str) -> str:
    """Create and return a database of its own for one run of a job.

    A session without a lasting catalog would find the folders of an earlier
    session's tables in its way; a fresh database never does.
    """
    name = f"{purpose}_{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE {name}")
    return name


def qualified(name: str, database: str | None = None) -> str:
    return f"{database}.{name}" if database else name


def replace_table(df: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Full refresh: store ``df`` under ``name`` and return the stored table.

    ``name`` is a view on one of two tables. The new version is written to the other one,
    and the view is switched only once it is complete. So a build that fails leaves the
    earlier version readable, and ``df`` may read from it.
    """
    spark = df.sparkSession
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    full = qualified(name, database)
    shown = spark.sql(f"SHOW TBLPROPERTIES {full} ('version')").first().value if spark.catalog.tableExists(full) else "0"
    version = "0" if shown == "1" else "1"
    overwrite_table(df, f"{name}__{version}", database)
    spark.sql(f"CREATE OR REPLACE VIEW {full} TBLPROPERTIES ('version' = '{version}') AS SELECT * FROM {full}__{version}")
    return spark.table(full)


def overwrite_table(df: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Store ``df`` as table ``name`` in place of an earlier one, which is gone at once."""
    spark = df.sparkSession
    full = qualified(name, database)
    df.write.mode("overwrite").format("parquet").saveAsTable(full)
    return spark.table(full)


def create_table_as(df: DataFrame, name: str, database: str | None = None) -> DataFrame:
    """Store ``df`` as a new table; fails when the table already exists."""
    spark = df.sparkSession
    full = qualified(name, database)
    df.write.mode("errorifexists").format("parquet").saveAsTable(full)
    return spark.table(full)


def shared_dir(spark: SparkSession, purpose: str) -> str:
    """A folder on the cluster's shared storage for intermediate files.

    Uses the session's checkpoint folder (``spark.checkpoint.dir``); where that
    is unset it falls back to a folder below the SQL warehouse, which on a
    cluster is shared storage as well.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_clickmart")
    return base.rstrip("/") + "/" + purpose


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the session's shared checkpoint folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark, "checkpoints"))


def spread(df: DataFrame) -> DataFrame:
    """Rows of ``df`` over at least as many partitions as the cluster has cores.

    A few large input files give few scan tasks; CPU-heavy row work (header
    parsing, record splitting) then leaves cores idle. Such input is spread
    round-robin, which Spark makes repeatable (rows are sorted before they
    are dealt out), so a recomputed task sees the same rows in the same
    order. Input that already has enough partitions is left as it is.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores)


def gather(df: DataFrame, columns: list[str], rows: int = 250_000) -> DataFrame:
    """Rows of ``df`` that are equal in ``columns`` in one partition, with about ``rows`` rows
    in each. Their number grows with the input, and so a task's memory doesn't."""
    spark = df.sparkSession
    return df.repartition(max(spark.sparkContext.defaultParallelism, df.count() // rows), *columns)

"""Loading the producer's event feed into the raw event table.

The feed carries one row per delivered event with the browser header and an
epoch time. Loading parses each distinct header once, converts the time to
wall-clock time, renames the columns to the raw schema, numbers the rows
after the table's largest ``seq`` and appends them in one write.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.functions.expressions import epoch_to_wall_clock
from clickmart.functions.user_agent import parse_headers
from clickmart.operators.keys import number_rows
from clickmart.sources import tables

RAW_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("user_id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("device", T.StringType()),
        T.StructField("os", T.StringType()),
        T.StructField("browser", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("session", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
    ]
)
RAW_COLUMNS = [f.name for f in RAW_SCHEMA.fields]
LOAD_COLUMNS = RAW_COLUMNS[1:]
SENT_HEADERS = 50_000  # about 40 MB
FEED_COLUMNS = ["id", "user", "user_agent", "ip", "url", "session", "event_type", "timestamp"]


def create_raw_table(spark: SparkSession, name: str) -> DataFrame:
    """Create the empty raw event table unless it exists; return it."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in RAW_SCHEMA.fields)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet")
    return spark.table(name)


def feed_keys_table(name: str) -> str:
    """Companion of raw table ``name``: the digest of every loaded feed row, by ``seq``."""
    return f"{name}_feed_keys"


def stream_log_table(name: str) -> str:
    """Companion of raw table ``name``: the numbers each streamed batch has reserved."""
    return f"{name}_stream_batches"


def next_seq(spark: SparkSession, name: str) -> int:
    """The first free load number of raw table ``name``: above every stored row and
    above every number that an unfinished load has taken."""
    tops = []
    for table, last in [(name, "seq"), (feed_keys_table(name), "seq"), (stream_log_table(name), "first_seq + row_count - 1")]:
        if spark.catalog.tableExists(table):
            spark.catalog.refreshTable(table)
            tops.append(spark.table(table).agg(F.max(F.expr(last))).first()[0])
    return max((int(t) for t in tops if t is not None), default=0) + 1


def join_parsed_headers(df: DataFrame, header_col: str = "user_agent") -> DataFrame:
    """Add ``device``, ``os``, ``browser`` and ``summary`` for every row.

    Each distinct header is parsed once. The parsed table is written out and, up to
    ``SENT_HEADERS``, sent to the rows. These then stay where they are instead of being
    gathered by header, where common ones fill a task.
    """
    path = tables.shared_dir(df.sparkSession, f"headers/{uuid.uuid4().hex}")
    parse_headers(df.select(header_col).distinct(), header_col).write.parquet(path)
    parsed = df.sparkSession.read.parquet(path)
    sent = F.broadcast(parsed) if parsed.count() <= SENT_HEADERS else parsed
    return df.join(sent, df[header_col].eqNullSafe(parsed[header_col]), "left").drop(parsed[header_col])


def feed_to_raw(feed: DataFrame, tz: str = "UTC", keep_header: bool = False, keep: tuple[str, ...] = ()) -> DataFrame:
    """Feed rows in the raw layout; text is copied unchanged and the header is
    replaced by its parsed summary (kept as it is with ``keep_header``).
    A ``seq`` column of the feed is kept, and so are those that ``keep`` names."""
    enriched = join_parsed_headers(feed, "user_agent")
    seq = [F.col("seq")] if "seq" in feed.columns else []
    agent = F.col("user_agent") if keep_header else F.col("summary")
    return enriched.select(
        *seq,
        F.col("id").cast("long").alias("user_id"),
        F.col("user").alias("user_name"),
        agent.alias("user_agent"),
        "device",
        "os",
        "browser",
        "ip",
        "url",
        "session",
        "event_type",
        epoch_to_wall_clock(F.col("timestamp").cast("double"), tz).alias("event_timestamp"),
        *keep,
    )


def ingest_event_feed(feed: DataFrame, table_name: str, tz: str = "UTC", keep_header: bool = False) -> DataFrame:
    """Load every feed row (repeated deliveries included) into the raw table.

    Rows are numbered before the header join, in the feed's storage order,
    so a recomputed task gives every row the same ``seq``.
    """
    spark = feed.sparkSession
    create_raw_table(spark, table_name)
    append_feed(number_rows(feed.select(*FEED_COLUMNS), start=next_seq(spark, table_name), stable=True), table_name, tz, keep_header)
    return spark.table(table_name)


def append_feed(numbered: DataFrame, table_name: str, tz: str = "UTC", keep_header: bool = False) -> None:
    """Append numbered feed rows to the raw table, after their keys.

    A key counts only once a raw row with its ``seq`` exists. So a load that stops
    between the two writes leaves keys behind that mean nothing, and their numbers
    are not given out again.
    """
    keys = feed_keys_table(table_name)
    numbered.sparkSession.sql(f"CREATE TABLE IF NOT EXISTS {keys} (seq bigint, row_key string) USING parquet")
    numbered.select("seq", feed_row_key(numbered).alias("row_key")).write.mode("append").insertInto(keys)
    feed_to_raw(numbered, tz, keep_header).select(*RAW_COLUMNS).write.mode("append").insertInto(table_name)


def feed_row_key(df: DataFrame) -> F.Column:
    """A 256-bit digest of all eight feed columns; NULLs and exact text and
    doubles are encoded, so equal rows and only equal rows share a key."""
    return F.sha2(F.to_json(F.struct(*[F.col(c) for c in FEED_COLUMNS])), 256)


def ingest_event_feed_dedup(feed: DataFrame, table_name: str, tz: str = "UTC") -> DataFrame:
    """Merge the feed into the raw table, storing each distinct feed row once.

    The raw table keeps the parsed summary, not the header, so it cannot say
    which feed rows it already holds. Every feed load, this one included, stores
    the keys of its rows in a companion table; new rows are those whose key is
    neither there nor earlier in the input.
    """
    spark = feed.sparkSession
    target = create_raw_table(spark, table_name)
    start = next_seq(spark, table_name)
    rows = feed.select(*FEED_COLUMNS)
    if spark.catalog.tableExists(feed_keys_table(table_name)):
        # Only keys are compared, at half their length as text. Where few are new, Spark
        # then sends those to the rows and leaves the rows where they are.
        loaded = spark.table(feed_keys_table(table_name)).select("seq", F.unhex("row_key").alias("row_key"))
        loaded = loaded.join(target.select("seq"), "seq", "left_semi")
        key = F.unhex(feed_row_key(rows)).alias("row_key")
        path = tables.shared_dir(spark, f"new_keys/{uuid.uuid4().hex}")
        rows.select(key).join(loaded, "row_key", "left_anti").distinct().write.parquet(path)
        new_keys = spark.read.parquet(path)
        if new_keys.isEmpty():
            return spark.table(table_name)
        rows = rows.select("*", key).join(new_keys, "row_key", "left_semi").drop("row_key")
    gathered = tables.gather(rows, FEED_COLUMNS)
    once = gathered.withColumn("row_key", feed_row_key(gathered)).dropDuplicates([*FEED_COLUMNS, "row_key"])
    # number_rows fixes the rows before it numbers them.
    append_feed(number_rows(once.drop("row_key"), start=start), table_name, tz)
    return spark.table(table_name)

"""Structured Streaming loads and live summaries of the event feed.

Every query here keeps its progress in a checkpoint folder, so it can be
stopped and restarted: the file source records which files each micro-batch
read, and a restarted query resumes after the last committed micro-batch.
Sinks are written so that a micro-batch replayed after a failure changes
nothing twice:

* numbered appends to the raw table log their intent (stream, batch id, first
  ``seq``, row count) before writing; a replayed batch gives its rows the same
  numbers again and writes those that are missing;
* deduplicated rows go to the file sink, which commits each batch once;
* small complete results (counts per hour or per ten minutes) are rewritten
  whole each batch;
* what a batch changes in the sessions behind the conversion mart is appended to a
  log keyed by session and batch id; the latest row per session counts.

Late rows are never dropped: the hourly and ten-minute counts keep their
(small) state without a watermark, so a row arriving days late still counts
in its own window.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clickmart.functions.expressions import epoch_to_wall_clock, is_event, percent
from clickmart.operators.keys import dense_number, number_rows
from clickmart.sources import feed as feed_load
from clickmart.sources.csv_lines import csv_lines, line_records
from clickmart.sources.csv_load import LOAD_COLUMNS, QUARANTINE_COLUMNS, parse_records
from clickmart.sources.tables import ensure_checkpoint_dir

FEED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user", T.StringType()),
        T.StructField("user_agent", T.StringType()),
        T.StructField("ip", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("session", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("timestamp", T.DoubleType()),
    ]
)
RECORD_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("line", T.StringType()),
    ]
)


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_pattern: str = "*.parquet",
    files_per_batch: int | None = None,
    recursive: bool = False,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Parquet files arriving in ``folder`` (those matching ``file_pattern``;
    in subfolders too when ``recursive``) as a stream.

    Every micro-batch has a fixed cost, so limit many small files by ``bytes_per_batch``
    rather than by ``files_per_batch``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", file_pattern)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", str(bytes_per_batch))
    return reader.parquet(folder)


def read_table_stream(spark: SparkSession, data_dir: str, name: str, schema: T.StructType) -> DataFrame:
    """The input table ``<data_dir>/<name>.parquet`` as a stream, stored as one file or as a
    folder of files."""
    # As a pattern: Spark takes a plain path of a stream for a folder.
    return spark.readStream.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}[.]parquet")


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started here keep their state in RocksDB, so that it may outgrow the memory."""
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def run_available(stream: DataFrame, checkpoint: str, sink: Callable[[DataFrame, int], None]) -> None:
    """Process everything available now through ``sink`` and stop."""
    query = (
        stream.writeStream.foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def fresh_table(spark: SparkSession, name: str) -> DataFrame:
    """``name`` as written by a stream: micro-batches write through the
    query's own session, so this session's cached file listing is refreshed."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _log_table(spark: SparkSession, name: str) -> str:
    log = feed_load.stream_log_table(name)
    spark.sql(f"CREATE TABLE IF NOT EXISTS {log} (stream string, batch_id bigint, first_seq bigint, row_count bigint) USING parquet")
    return log


def append_numbered_batch(
    rows: DataFrame,
    stream: str,
    batch_id: int,
    table_name: str,
    write: Callable[[DataFrame], None] | None = None,
    order: list[str] | None = None,
) -> None:
    """Append one micro-batch of ``stream``, numbered after the table's largest
    ``seq``, exactly once even when the batch is replayed.

    ``stream`` is the stream's checkpoint folder: batch ids start at 0 in each, so
    several streams into one table are told apart by it. A replay must number its
    rows the same way: by ``order``, columns that tell all rows apart, or without it
    because ``rows`` recompute row for row, as a scan of the batch's files does.
    ``write`` appends the numbered rows; without it they are in the raw layout already.
    """
    spark = rows.sparkSession
    target = feed_load.create_raw_table(spark, table_name)
    log = _log_table(spark, table_name)
    intent = spark.table(log).where((F.col("stream") == stream) & (F.col("batch_id") == batch_id)).collect()
    if intent:
        first, count = intent[0]["first_seq"], intent[0]["row_count"]
    else:
        first, count = feed_load.next_seq(spark, table_name), rows.count()
        planned = spark.createDataFrame([(stream, batch_id, first, count)], spark.table(log).schema)
        planned.write.mode("append").insertInto(log)
    numbered = dense_number(rows, [F.col(c) for c in order], id_col="seq", start=first) if order else number_rows(rows, start=first, stable=True)
    if intent:
        # The stopped attempt may have written all of the batch, some of it or nothing.
        present = target.where(F.col("seq").between(first, first + count - 1)).select("seq")
        numbered = numbered.join(present, "seq", "left_anti").checkpoint()
        if numbered.isEmpty():
            return
    if write is not None:
        write(numbered)
    else:
        numbered.select(*feed_load.RAW_COLUMNS).write.mode("append").insertInto(table_name)


def stream_ingest_event_feed(stream: DataFrame, table_name: str, checkpoint: str, tz: str = "UTC") -> DataFrame:
    """Load the feed stream into the raw table; every row once, later batches numbered higher."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        append_numbered_batch(
            batch.select(*feed_load.FEED_COLUMNS), checkpoint, batch_id, table_name,
            lambda numbered: feed_load.append_feed(numbered, table_name, tz),
        )

    run_available(stream, checkpoint, sink)
    return fresh_table(stream.sparkSession, table_name)


def stream_load_csv_files(stream: DataFrame, table_name: str, quarantine_table: str, checkpoint: str) -> DataFrame:
    """Load arriving load-record files: valid records into the raw table,
    malformed ones into the quarantine (rewritten per batch, so a replay
    does not repeat them)."""
    return _load_records(stream, lambda batch: batch, table_name, quarantine_table, checkpoint)


def stream_csv_folder(
    spark: SparkSession, folder: str, table_name: str, quarantine_table: str, checkpoint: str, files_per_batch: int | None = None
) -> DataFrame:
    """Load the CSV files that have arrived in ``folder`` since the last run.

    Records may span lines and are found as in ``load_csv_files``. Each file is loaded once,
    under whatever name it comes; the checkpoint folder remembers the names. Files must
    appear whole, as by a move into the folder.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(files_per_batch))
    return _load_records(csv_lines(reader, folder), line_records, table_name, quarantine_table, checkpoint)


def _load_records(
    stream: DataFrame, records: Callable[[DataFrame], DataFrame], table_name: str, quarantine_table: str, checkpoint: str
) -> DataFrame:
    """Load the ``records`` of each micro-batch. Records are told apart by file and number,
    which also fixes their ``seq``."""
    spark = stream.sparkSession
    columns = "file_name string, line_no bigint, line string, batch string"
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quarantine_table} ({columns}) USING parquet PARTITIONED BY (batch)")
    own = hashlib.sha256(checkpoint.encode()).hexdigest()[:16]  # batch ids start at 0 in every stream

    def sink(batch: DataFrame, batch_id: int) -> None:
        ensure_checkpoint_dir(batch.sparkSession)
        parsed = parse_records(records(batch)).checkpoint()
        rejected = parsed.where(~F.col("_valid")).select(*QUARANTINE_COLUMNS, F.lit(f"{own}-{batch_id}").alias("batch"))
        with_dynamic_overwrite(batch.sparkSession, lambda: rejected.write.mode("overwrite").insertInto(quarantine_table))
        valid = parsed.where(F.col("_valid")).select("file_name", "line_no", *LOAD_COLUMNS)
        append_numbered_batch(valid, checkpoint, batch_id, table_name, order=["file_name", "line_no"])

    run_available(stream, checkpoint, sink)
    fresh_table(spark, quarantine_table)
    return fresh_table(spark, table_name)


def with_dynamic_overwrite(spark: SparkSession, write: Callable[[], None]) -> None:
    """Run ``write`` with overwrite limited to the partitions it writes."""
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key)
    spark.conf.set(key, "dynamic")
    try:
        write()
    finally:
        spark.conf.set(key, before)


def stream_dedup_event_feed(stream: DataFrame, output_path: str, checkpoint: str) -> DataFrame:
    """Pass each distinct feed row on once, however far apart its copies arrive.

    The state keeps one 32-byte digest of the eight columns per distinct row;
    the file sink commits each micro-batch exactly once.
    """
    spark = stream.sparkSession
    key = F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in feed_load.FEED_COLUMNS])), 256))
    distinct_rows = stream.withColumn("_row_key", key).dropDuplicates(["_row_key"]).drop("_row_key")
    sink = distinct_rows.writeStream.format("parquet").option("path", output_path).option("checkpointLocation", checkpoint)
    with state_on_disk(spark):
        sink.outputMode("append").trigger(availableNow=True).start().awaitTermination()
    return spark.read.schema(FEED_SCHEMA).parquet(output_path)


def _event_time() -> F.Column:
    return epoch_to_wall_clock(F.col("timestamp"))


def _window_start(seconds: int) -> F.Column:
    """Begin of the event-time window of this length, as UTC wall-clock time."""
    return epoch_to_wall_clock((F.floor(F.col("timestamp") / F.lit(seconds)) * F.lit(seconds)).cast("double"))


def _rewrite_complete(result: DataFrame, table_name: str, checkpoint: str) -> DataFrame:
    """Run a complete-mode aggregation, rewriting ``table_name`` with the whole
    result after every micro-batch."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").format("parquet").saveAsTable(table_name)

    query = (
        result.writeStream.foreachBatch(sink)
        .outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return fresh_table(result.sparkSession, table_name)


def stream_hourly_event_counts(stream: DataFrame, table_name: str, checkpoint: str) -> DataFrame:
    """Feed rows per event-time hour and event type, late rows included."""
    timed = stream.where(F.col("timestamp").isNotNull())
    counts = timed.groupBy(_window_start(3600).alias("window_start"), "event_type").agg(F.count(F.lit(1)).alias("events"))
    return _rewrite_complete(counts, table_name, checkpoint)


def stream_payment_failure_windows(stream: DataFrame, table_name: str, checkpoint: str, minutes: int = 10) -> DataFrame:
    """Purchases and failures per ``minutes``-long event-time window."""
    relevant = stream.where(F.col("timestamp").isNotNull() & F.col("event_type").isin("purchase", "fail"))
    counts = relevant.groupBy(_window_start(minutes * 60).alias("window_start")).agg(
        F.count_if(is_event("event_type", "purchase")).alias("purchases"),
        F.count_if(is_event("event_type", "fail")).alias("fails"),
    )
    return _rewrite_complete(counts, table_name, checkpoint).select(
        "window_start",
        F.col("purchases").cast("long"),
        F.col("fails").cast("long"),
        percent(F.col("fails"), F.col("purchases")).alias("fail_rate"),
    )


def _append_changes(updated: DataFrame, log_name: str, checkpoint: str, after_batch=None) -> None:
    """Run an update-mode aggregation, appending each batch's changed rows
    with the batch id to the change log ``log_name``."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").format("parquet").saveAsTable(
            log_name
        )
        if after_batch is not None:
            after_batch(batch.sparkSession)

    with state_on_disk(updated.sparkSession):
        query = updated.writeStream.foreachBatch(sink).outputMode("update").option("checkpointLocation", checkpoint)
        query.trigger(availableNow=True).start().awaitTermination()


def latest_per_key(log: DataFrame, key: str) -> DataFrame:
    """The newest row of every key in a change log (a replayed batch wrote
    identical rows, so either copy is the same)."""
    columns = [c for c in log.columns if c not in (key, "batch_id")]
    newest = log.groupBy(key).agg(F.max_by(F.struct(*columns), "batch_id").alias("_row"))
    return newest.select(key, "_row.*")


def stream_conversion_rate(stream: DataFrame, log_name: str, mart_name: str, checkpoint: str) -> DataFrame:
    """The channel conversion mart kept current while raw rows stream in.

    Per-session state holds the session's first row so far (earliest time,
    NULL times last, lower ``seq`` first) and its outcome counts; a late row
    that becomes the first row moves the session to its channel. After each
    batch the channel totals are recomputed from the current session rows.
    """
    from clickmart.operators.marts import conversion_totals
    from clickmart.operators.sessions import inflow_type

    first = F.min_by(
        F.struct(F.col("user_id").cast("long").alias("user_id"), F.col("event_type").alias("event_type")),
        F.struct(F.col("event_timestamp").isNull(), F.col("event_timestamp"), F.col("seq")),
    )
    sessions = stream.where(F.col("session").isNotNull()).groupBy("session").agg(
        first.alias("_first"),
        F.count_if(is_event("event_type", "purchase")).alias("purchase_count"),
        F.count_if(is_event("event_type", "success")).alias("success_count"),
    )

    def refresh_mart(spark: SparkSession) -> None:
        current = latest_per_key(fresh_table(spark, log_name), "session").select(
            inflow_type(F.col("_first.event_type")).alias("inflow_type"),
            F.col("_first.user_id").alias("user_id"),
            "purchase_count",
            "success_count",
        )
        conversion_totals(current, ["inflow_type"]).write.mode("overwrite").format("parquet").saveAsTable(mart_name)

    _append_changes(sessions, log_name, checkpoint, after_batch=refresh_mart)
    fresh_table(stream.sparkSession, log_name)
    return fresh_table(stream.sparkSession, mart_name)

"""Headerless CSV load files: record parsing, validation, loading, export.

A load record holds the eleven raw columns after ``seq``. Fields are comma
separated; a field opened by a double quote runs to its closing quote, two
quotes inside it stand for one, and quoted text keeps commas, line breaks
and outer spaces. An empty unquoted field is NULL.

Records are split with Java regular expressions evaluated inside Spark
(possessive quantifiers, so long fields cannot blow the regex stack), which
keeps parsing in generated code and needs no Python per row. A record is
valid when it has exactly eleven fields, the first is a whole number within
64-bit range and the last is empty or a real ``yyyy-MM-dd HH:mm:ss[.ffffff]``
time; malformed records are set aside instead of failing the load.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.operators.keys import number_rows
from clickmart.sources.csv_lines import csv_lines, line_records
from clickmart.sources.feed import LOAD_COLUMNS, RAW_COLUMNS, create_raw_table, next_seq
from clickmart.sources.tables import ensure_checkpoint_dir, spread

FIELD_COUNT = len(LOAD_COLUMNS)
QUOTED = r'"[^"]*+(?:""[^"]*+)*+"'
PLAIN = r'(?!")[^,]*+'
FIELD = f"(?:{QUOTED}|{PLAIN})"
# Applied to "," + record, so every field, the first included, follows a comma
# and no match is empty.
WELL_FORMED = f"^(?:,{FIELD})++\\z"
NEXT_FIELD = f",({FIELD})"
WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
TIME_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"

QUARANTINE_COLUMNS = ["file_name", "line_no", "line"]


def _unquote(field: Column) -> Column:
    """Field text: quotes removed and doubled quotes halved; empty unquoted is NULL."""
    quoted = field.startswith('"')
    body = F.substring(field, F.lit(2), F.length(field) - F.lit(2))
    return (
        F.when(quoted, F.regexp_replace(body, '""', '"'))
        .when(field == F.lit(""), F.lit(None).cast("string"))
        .otherwise(field)
    )


def split_record(line: Column) -> Column:
    """The record's fields as an array of raw (still quoted) texts, or NULL
    when the record is not a sequence of well-formed fields."""
    padded = F.concat(F.lit(","), line)
    return F.when(padded.rlike(WELL_FORMED), F.regexp_extract_all(padded, F.lit(NEXT_FIELD), 1))


def parse_records(records: DataFrame, line_col: str = "line") -> DataFrame:
    """Add ``_valid`` and the eleven typed load columns to every record.

    The record is split once and every field unquoted in one ``transform``
    over the array, so the regular expressions run once per record.
    """
    fields = F.transform(split_record(F.col(line_col)), _unquote)
    parsed = records.withColumn("_fields", fields)
    texts = [F.get(F.col("_fields"), i) for i in range(FIELD_COUNT)]
    user_id, time = texts[0], texts[-1]
    typed_id = F.when(user_id.rlike(WHOLE_NUMBER), user_id.try_cast("long"))
    typed_time = F.when(time.rlike(TIME_TEXT), time.try_cast("timestamp_ntz"))
    valid = (
        F.coalesce(F.size("_fields") == F.lit(FIELD_COUNT), F.lit(False))
        & typed_id.isNotNull()
        & (time.isNull() | typed_time.isNotNull())
    )
    columns = [typed_id.alias("user_id")]
    columns += [t.alias(name) for t, name in zip(texts[1:-1], LOAD_COLUMNS[1:-1])]
    columns.append(typed_time.alias("event_timestamp"))
    return parsed.select("*", valid.alias("_valid"), *columns).drop("_fields")


def valid_rows(records: DataFrame) -> DataFrame:
    """The load rows of the valid records, columns in raw order without ``seq``."""
    return parse_records(records).where(F.col("_valid")).select(*LOAD_COLUMNS)


def quarantine_records(records: DataFrame) -> DataFrame:
    """The records a load rejects, as they were delivered."""
    return parse_records(records).where(~F.col("_valid")).select(*QUARANTINE_COLUMNS)


def file_inventory(records: DataFrame) -> DataFrame:
    """Per load file: records, records loaded and records rejected."""
    per_file = parse_records(records).groupBy("file_name").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count_if("_valid").cast("long").alias("loaded"),
    )
    return per_file.select("file_name", "records", "loaded", (F.col("records") - F.col("loaded")).alias("rejected"))


def load_csv_batches(records: DataFrame, table_name: str, quarantine_table: str) -> DataFrame:
    """Append the valid records to the raw table and the rest to the quarantine.

    Valid rows are numbered after the table's largest ``seq`` and written in
    one append. The parsed records are written out first, so each is parsed
    once and a recomputed task numbers its rows the same way.
    """
    spark = records.sparkSession
    create_raw_table(spark, table_name)
    ensure_checkpoint_dir(spark)
    parsed = parse_records(spread(records)).checkpoint()
    rows = parsed.where(F.col("_valid")).select(*LOAD_COLUMNS)
    numbered = number_rows(rows, start=next_seq(spark, table_name), stable=True)
    numbered.select(*RAW_COLUMNS).write.mode("append").format("parquet").saveAsTable(table_name)
    parsed.where(~F.col("_valid")).select(*QUARANTINE_COLUMNS).write.mode("append").format(
        "parquet"
    ).saveAsTable(quarantine_table)
    return spark.table(table_name)


def _quote(text: Column) -> Column:
    """CSV field text: NULL is empty; quoted when it holds a comma, quote,
    line break or outer space, with inner quotes doubled."""
    needs_quotes = text.rlike(r'[,"\r\n]|^\s|\s$') | (text == F.lit(""))
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(text.isNull(), F.lit("")).when(needs_quotes, quoted).otherwise(text)


def time_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus a six-digit fraction when it is not zero."""
    fraction = F.date_format(ts, "SSSSSS")
    return F.concat(
        F.date_format(ts, "yyyy-MM-dd HH:mm:ss"),
        F.when(fraction != F.lit("000000"), F.concat(F.lit("."), fraction)).otherwise(F.lit("")),
    )


def to_csv_lines(events: DataFrame) -> DataFrame:
    """One ``value`` per raw row: the record text of the eleven columns after ``seq``."""
    texts = [F.col(c).cast("string") for c in LOAD_COLUMNS[:-1]]
    texts.append(time_text(F.col("event_timestamp")))
    return events.select(F.concat_ws(",", *[_quote(t) for t in texts]).alias("value"))


def write_events_csv(events: DataFrame, path: str) -> None:
    """Write the raw rows as a folder of headerless CSV load files."""
    to_csv_lines(events).write.mode("errorifexists").text(path)


# What the reader returns for a quoted empty field, so that it stays apart
# from an empty unquoted field (NULL); control characters cannot occur in it.
EMPTY_MARK = "\u0000\u0001empty\u0001\u0000"


def read_events_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read load files back into typed load rows.

    Records may span lines inside quotes, so the files are read by Spark's
    CSV reader in multi-line mode (each file is one split) and every field
    is taken as text before it is typed. A quoted empty field is read as the
    empty string and an empty unquoted field as NULL.
    """
    schema = ", ".join(f"`{c}` string" for c in LOAD_COLUMNS)
    text = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("multiLine", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("emptyValue", EMPTY_MARK)
        .option("lineSep", "\n")  # else guessed from the first record, which may hold carriage returns
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )

    def field(name: str) -> Column:
        c = F.col(name)
        return F.when(c == F.lit(EMPTY_MARK), F.lit("")).otherwise(c)

    return text.select(
        field("user_id").cast("long").alias("user_id"),
        *[field(c).alias(c) for c in LOAD_COLUMNS[1:-1]],
        field("event_timestamp").cast("timestamp_ntz").alias("event_timestamp"),
    )


def load_csv_files(spark: SparkSession, path: str, table_name: str, quarantine_table: str) -> DataFrame:
    """Append the CSV load files under ``path`` to the raw table; malformed records go
    to the quarantine with their file's name instead of failing the load. Large files are
    read by many tasks, also where records span lines."""
    ensure_checkpoint_dir(spark)
    return load_csv_batches(line_records(csv_lines(spark.read, path)), table_name, quarantine_table)

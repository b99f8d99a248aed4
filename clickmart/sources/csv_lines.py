"""Find the records of CSV files that many tasks read at once.

A quoted field may hold line breaks, so whether a line break ends a record depends on all
text before it. Reading a file from its start would tie it to one task. Instead each line
says what it would do in either case: begun outside quotes, does it end inside, and begun
inside? Such answers combine: those of a stretch of lines give the answer of the stretch.
So every chunk of a file is worked out on its own, one row per chunk then tells how each
really begins, and only records that span lines are put together from their lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LONGEST = 64_000_000  # characters; of a longer record only the first chunks are kept
_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"[^,]*+|(?!")[^,]*+)'
_CLOSED = rf"^(?:,{_FIELD})++\z"


def csv_lines(reader, path: str) -> DataFrame:
    """Lines of the files under ``path``, with where they stand. ``reader`` is ``spark.read``
    or ``spark.readStream``; Spark splits large files over tasks."""
    lines = reader.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
    # Spark gives the path as a URL, but leaves a plus sign as it is.
    name = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return lines.select("value", name.alias("file_name"), "_metadata.file_size", F.col("_metadata.file_block_start").alias("chunk"))


def _open_after(line: Column) -> Column:
    """Whether a line that begins outside quotes ends inside a quoted field."""
    return F.contains(line, F.lit('"')) & ~F.concat(F.lit(","), line).rlike(_CLOSED)


def _with_begin(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """Add ``turned`` and ``fixed``, which together say how a row begins (see ``_begins_open``).

    ``open_out`` and ``open_in`` say whether a row ends inside quotes if it begins outside or
    inside. Where they agree, the state is fixed from there on. Where they are true and
    false, the row turns the state round."""
    before = Window.partitionBy(*group).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    turns = F.when(F.col("open_out") & ~F.col("open_in"), 1).otherwise(0)
    rows = rows.withColumn("turned", F.coalesce(F.sum(turns).over(before), F.lit(0)) % 2 == 1)
    fixed = F.when(F.col("open_out") == F.col("open_in"), F.col("open_out") != F.col("turned"))
    return rows.withColumn("fixed", F.last(fixed, ignorenulls=True).over(before))


def _begins_open(start: bool) -> Column:
    """Whether a row begins inside quotes, if its group begins so (``start``) or not."""
    return F.coalesce("fixed", F.lit(start)) != F.col("turned")


def line_records(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, line``: the records of the files whose ``lines`` these are.

    A record ends at LF or CRLF outside quotes, and ``line_no`` counts records from 1. A
    field opened by a quote runs to its closing quote, or to the end of the file where that
    is missing. Such a record can be as long as the file: beyond LONGEST characters its
    further chunks are left out, which leaves it as malformed as it was.
    """
    chunk = ["file_name", "chunk"]
    value = F.col("value")
    lines = lines.withColumn("at", F.monotonically_increasing_id())
    # A line that begins inside quotes reads like one that opens them itself.
    lines = lines.withColumn("open_out", _open_after(value)).withColumn("open_in", _open_after(F.concat(F.lit('"'), value)))
    lines = _with_begin(lines, chunk, "at")
    upto = Window.partitionBy(*chunk).orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    for name, start in (("out", False), ("in", True)):
        begins = _begins_open(start)
        lines = lines.withColumn(f"records_{name}", F.sum(F.when(begins, 0).otherwise(1)).over(upto))
        lines = lines.withColumn(f"end_{name}", F.when(begins, F.col("open_in")).otherwise(F.col("open_out")))
    lines = lines.drop("open_out", "open_in", "turned", "fixed").checkpoint()

    chunks = lines.groupBy(*chunk).agg(
        F.max_by("end_out", "at").alias("open_out"),
        F.max_by("end_in", "at").alias("open_in"),
        F.max("records_out").alias("records_out"),
        F.max("records_in").alias("records_in"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
        F.first("file_size").alias("file_size"),
    )
    chunks = _with_begin(chunks, ["file_name"], "chunk")
    begins = _begins_open(False)
    records = F.when(begins, F.col("records_in")).otherwise(F.col("records_out"))
    whole = Window.partitionBy("file_name")
    earlier = whole.orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunks = chunks.select(
        *chunk,
        begins.alias("inside"),
        F.coalesce(F.sum(records).over(earlier), F.lit(0)).alias("before"),
        # The last record of a file without a last line end, where a final CR belongs to it.
        F.when(F.sum("bytes").over(whole) > F.max("file_size").over(whole), F.sum(records).over(whole)).alias("unended"),
    )

    def real(name: str) -> Column:
        return F.when(F.col("inside"), F.col(f"{name}_in")).otherwise(F.col(f"{name}_out"))

    placed = lines.join(chunks, chunk).select(
        *chunk, "at", "value", "unended", (F.col("before") + real("records")).alias("line_no"), real("end").alias("open")
    )
    # A record of one line begins where the line before has ended one.
    joined = Window.partitionBy(*chunk).orderBy("at")
    inside = F.lag("open").over(joined)
    placed = placed.join(chunks.select(*chunk, "inside"), chunk).withColumn("alone", ~F.col("open") & ~F.coalesce(inside, "inside"))
    record = ["file_name", "line_no"]
    single = placed.where("alone").select(*record, "value", "unended")

    def together(order: str) -> Column:
        return F.array_join(F.transform(F.array_sort(F.collect_list(F.struct(order, "value"))), lambda x: x["value"]), "\n").alias("value")

    parts = placed.where(~F.col("alone")).groupBy(*record, "chunk").agg(together("at"), F.first("unended").alias("unended"))
    length = F.sum(F.length("value")).over(Window.partitionBy(*record).orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1))
    parts = parts.withColumn("earlier", length).where(F.coalesce("earlier", F.lit(0)) <= LONGEST)
    spanning = parts.groupBy(*record).agg(together("chunk"), F.first("unended").alias("unended"))
    cut = F.when(F.col("line_no").eqNullSafe(F.col("unended")), F.col("value")).otherwise(F.regexp_replace("value", r"\r\z", ""))
    return single.unionByName(spanning).select("file_name", F.col("line_no").cast("long").alias("line_no"), cut.alias("line"))

"""Dense, ordered row numbers without a single-partition window.

``row_number() over (order by k)`` plans an exchange to one partition, which
cannot hold a large table. Here the rows are range-partitioned on the order
key instead, each range is numbered locally, and a broadcast table with one
offset per range (its size is bounded by the partition count) turns the local
numbers into global ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.sources.tables import ensure_checkpoint_dir


def _partition_count(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def dense_number(
    df: DataFrame,
    order_by: list[Column],
    id_col: str = "id",
    start: int = 1,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col`` numbering the rows ``start, start+1, ...`` in ``order_by`` order.

    ``order_by`` must order the rows totally (add a unique tie-breaker) for the
    numbering to be deterministic. Equal keys always land in one range, so ties
    never straddle two ranges. The range-partitioned rows are checkpointed to
    the session's shared checkpoint folder so that the partition each row
    belongs to is fixed before counting and numbering read it.
    """
    ensure_checkpoint_dir(df.sparkSession)
    n = _partition_count(df, num_partitions)
    ranged = (
        df.repartitionByRange(n, *order_by)
        .withColumn("_range", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_range").orderBy(*order_by))
    )
    # One row per range; a window over it is a single small partition.
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    return (
        local.join(F.broadcast(offsets), "_range")
        .withColumn(id_col, (F.col("_offset") + F.col("_local") + F.lit(start - 1)).cast("long"))
        .drop("_range", "_local", "_offset")
    )


def number_rows(df: DataFrame, start: int = 1, id_col: str = "seq", stable: bool = False) -> DataFrame:
    """Add ``id_col`` taking every value ``start .. start + N - 1`` exactly once.

    The order is the rows' storage order (partition by partition), which is
    what a bulk load promises; it needs no sort and no shuffle of the rows.
    Each partition's size is counted once and a broadcast table of one
    offset per partition (bounded by the partition count) shifts the local
    row index. Unless ``stable`` says the input already recomputes row for
    row (a plain file scan does), it is checkpointed first so that a lost
    executor cannot renumber it.
    """
    spark = df.sparkSession
    if not stable:
        ensure_checkpoint_dir(spark)
        df = df.checkpoint(eager=True)
    tagged = df.withColumn("_part", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    # monotonically_increasing_id puts the partition index in the upper 31 bits.
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + local + F.lit(start)).cast("long"))
        .drop("_part", "_mid", "_offset")
    )


def with_next_row(
    df: DataFrame,
    key: str,
    order: list[str],
    values: list[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``next_<v>`` for every column ``v`` in ``values``: its value on the
    next row of the same ``key`` in ``order`` (NULL on a key's last row).

    ``order`` must order each key's rows totally. Rows are range-partitioned
    on (key, order), so a key holding a large share of the rows is spread
    over several partitions in order instead of landing in one task. Within
    each (partition, key) piece the next row is a window ``lead``. Only the
    first key of a partition can continue a key from an earlier partition, so
    the last row of a piece looks up the first row of the next non-empty
    partition in a table with one row per partition, which is broadcast.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = _partition_count(df, num_partitions)
    sort_cols = [key, *order]
    # The checkpoint pins each row's partition number, which both uses below
    # must agree on.
    ranged = df.repartitionByRange(n, *sort_cols).withColumn("_piece", F.spark_partition_id()).checkpoint(eager=True)
    in_piece = Window.partitionBy("_piece", key).orderBy(*order)
    led = ranged.select("*", *[F.lead(v).over(in_piece).alias(f"next_{v}") for v in values],
                        F.lead(F.lit(True)).over(in_piece).alias("_has_next"))
    firsts = ranged.groupBy("_piece").agg(
        F.min_by(F.struct(F.col(key).alias("_key"), *values), F.struct(*sort_cols)).alias("_first")
    )
    # At most n rows (one per partition), so the single-partition window and
    # the broadcast are bounded by the partition count, not by the data.
    following = firsts.select("_piece", F.lead("_first").over(Window.orderBy("_piece")).alias("_carry"))
    joined = led.join(F.broadcast(following), "_piece", "left")
    carried = F.col("_has_next").isNull() & F.col("_carry._key").eqNullSafe(F.col(key))
    filled = [
        F.when(F.col("_has_next").isNotNull(), F.col(f"next_{v}")).when(carried, F.col(f"_carry.{v}")).alias(f"next_{v}")
        for v in values
    ]
    return joined.select(*df.columns, *filled)


def running_totals(df: DataFrame, order_by: list[Column], values: dict[str, Column], num_partitions: int | None = None) -> DataFrame:
    """Add for each of ``values`` its total over all rows up to and including this one.

    ``order_by`` must order the rows totally. As in ``dense_number``, each range of rows is
    added up on its own, and a table with one row per range holds what came before.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(_partition_count(df, num_partitions), *order_by).withColumn("_range", F.spark_partition_id()).checkpoint()
    upto = Window.partitionBy("_range").orderBy(*order_by).rowsBetween(Window.unboundedPreceding, 0)
    sums = ranged.groupBy("_range").agg(*[F.sum(v).alias(f"_{name}") for name, v in values.items()])
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_range", *[F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)).alias(f"_{name}") for name in values])
    totals = [(F.sum(v).over(upto) + F.col(f"_{name}")).alias(name) for name, v in values.items()]
    return ranged.join(F.broadcast(offsets), "_range").select(*df.columns, *totals)

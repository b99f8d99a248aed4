"""A Merkle manifest: one digest for a dataset, and for each row the proof that it belongs.

Rows are the leaves of one tree per source, in id order, and the sources' roots are the
leaves of the tree above. A node is the digest of up to three nodes below. Whoever knows
the root can check any row with its proof alone, the siblings on the way up.

Leaves aren't sorted to learn their places:

1. Each source's ids are merged into bitmaps of 32,768 ids. They are stored as Parquet,
   which packs their empty stretches.
2. A directory holds the number of ids before each bitmap. It adds up over three levels
   of 65,536 entries or so, so no task sees all bitmaps of a large source.
3. A leaf's place is the directory's number plus its rank within the bitmap.
4. Leaves go by place into slot arrays of 3^6 nodes. One array is worked out at once, so
   six levels take one shuffle. The same arrays, read from the top down, give the proofs.
"""

from __future__ import annotations

import hashlib
import uuid

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.operators.keys import dense_number
from clickmart.sources.tables import ensure_checkpoint_dir, shared_dir

WIDTH = 3
DEPTH = 6
SLOTS = WIDTH**DEPTH
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_BITMAP = 15  # bits of an id that a bitmap covers
_DIGIT = 16  # bits of an id that a level of the directory covers
_STEP = "struct<left: binary, right: binary>"


def row_digest(*values: Column) -> Column:
    """Hex digest of a row: each value as its length in bytes, a colon and its text, or as
    ``-`` where it is null. So no two different rows are written alike."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def fold(digest: Column, proof: Column) -> Column:
    """The root that follows from a row's digest and its proof."""
    text = lambda x: F.lower(F.hex(x))
    return F.aggregate(proof, digest, lambda d, step: F.sha2(F.concat(text(step["left"]), d, text(step["right"])), 256))


def proof_digest(proof: Column) -> Column:
    """Digest of all siblings, level by level from the leaf to the root."""
    return F.sha2(F.lower(F.concat_ws("", F.transform(proof, lambda s: F.hex(F.concat(s["left"], s["right"]))))), 256)


def _bitmaps(ids: DataFrame) -> DataFrame:
    """``tree, bucket, bits``: which ids each tree has, merged from all tasks."""
    spark = ids.sparkSession
    path = shared_dir(spark, f"manifest-{uuid.uuid4().hex}")
    merged = ids.groupBy("tree", F.shiftright("id", _BITMAP).alias("bucket")).agg(
        F.bitmap_construct_agg(F.col("id").bitwiseAND((1 << _BITMAP) - 1)).alias("bits")
    )
    merged.write.parquet(path)
    return spark.read.schema(merged.schema).parquet(path)


def _directory(bitmaps: DataFrame) -> DataFrame:
    """``tree, bucket, before, size``: leaves of the tree before a bitmap, and in all."""
    levels = [bitmaps.select("tree", "bucket", F.bitmap_count("bits").alias("n"))]
    for _ in range(2):
        parent = F.shiftright("bucket", _DIGIT).alias("bucket")
        levels.append(levels[-1].groupBy("tree", parent).agg(F.sum("n").alias("n")))
    whole = Window.partitionBy("tree")

    def before(group) -> Column:
        return F.coalesce(F.sum("n").over(group.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    known = levels.pop().select("tree", "bucket", before(whole).alias("before"), F.sum("n").over(whole).alias("size"))
    while levels:
        level = levels.pop().withColumn("parent", F.shiftright("bucket", _DIGIT))
        level = level.withColumn("own", before(Window.partitionBy("tree", "parent")))
        known = known.withColumnRenamed("bucket", "parent")
        known = level.join(known, ["tree", "parent"]).select("tree", "bucket", (F.col("before") + F.col("own")).alias("before"), "size")
    return known


def _rank(bits: Column, position: Column) -> Column:
    """How many bits are set below a position."""
    byte = F.shiftright(position, 3).cast("int")
    last = F.conv(F.hex(F.substring(bits, byte + 1, F.lit(1))), 16, 10).cast("int")
    below = F.call_function("shiftleft", F.lit(1), position.bitwiseAND(7).cast("int")) - 1
    return F.bitmap_count(F.substring(bits, F.lit(1), byte)) + F.bit_count(last.bitwiseAND(below))


def _levels(nodes: list[bytes], whole: bool) -> list[list[bytes]]:
    """The nodes of a slot array level by level: up to its tree's root if it holds the
    ``whole`` tree, else DEPTH levels."""
    levels = [nodes]
    while len(levels[-1]) > 1 if whole else len(levels) <= DEPTH:
        below = levels[-1]
        runs = (b"".join(below[k : k + WIDTH]).hex().encode() for k in range(0, len(below), WIDTH))
        levels.append([hashlib.sha256(run).digest() for run in runs])
    return levels


def _tops(batches):
    for batch in batches:
        nodes, whole = batch.column("nodes").to_pylist(), batch.column("whole").to_pylist()
        digests = [_levels(*x)[-1][0] for x in zip(nodes, whole, strict=True)]
        yield pa.RecordBatch.from_arrays([batch.column("tree"), batch.column("block"), pa.array(digests, pa.binary()), batch.column("size")], names=["tree", "at", "digest", "size"])


def _proofs(batches):
    """For each slot of an array: the siblings within the array, then those above it."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k].as_py() for name in ("tree", "block", "nodes", "whole", "above", "subroot")}
            levels = _levels(row["nodes"], row["whole"])
            above = [(s["left"], s["right"]) for s in row["above"]]
            left, right = [], []
            for slot in range(len(row["nodes"])):
                for level in levels[:-1]:
                    run = slot - slot % WIDTH
                    left.append(b"".join(level[run:slot]))
                    right.append(b"".join(level[slot + 1 : run + WIDTH]))
                    slot //= WIDTH
                for a, b in above:
                    left.append(a)
                    right.append(b)
            n, steps = len(row["nodes"]), len(levels) - 1 + len(above)
            proof = pa.ListArray.from_arrays(
                pa.array(range(0, n * steps + 1, steps) if steps else [0] * (n + 1), pa.int32()),
                pa.StructArray.from_arrays([pa.array(left, pa.binary()), pa.array(right, pa.binary())], names=["left", "right"]),
            )
            first = row["block"] * SLOTS
            yield pa.RecordBatch.from_arrays(
                [pa.array([row["tree"]] * n, pa.string()), pa.array(range(first, first + n), pa.int64()), proof, pa.array([row["subroot"]] * n, pa.binary())],
                names=["tree", "at", "above", "subroot"],
            )


def _grow(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """From the leaves ``tree, at, digest, size`` of trees to their roots, in the same
    columns, with the slot arrays on the way."""
    arrays = []
    while not arrays or (nodes.agg(F.max("size")).first()[0] or 0) > 1:
        slots = F.array_sort(F.collect_list(F.struct("at", "digest")))
        blocks = nodes.groupBy("tree", F.floor(F.col("at") / SLOTS).alias("block")).agg(
            F.transform(slots, lambda s: s["digest"]).alias("nodes"), F.max("size").alias("_size")
        )
        blocks = blocks.select(
            "tree", "block", "nodes", (F.col("_size") <= SLOTS).alias("whole"), F.ceil(F.col("_size") / SLOTS).alias("size")
        ).checkpoint()
        arrays.append(blocks)
        nodes = blocks.mapInArrow(_tops, "tree string, at long, digest binary, size long").checkpoint()
    return nodes, arrays


def _descend(above: DataFrame, arrays: list[DataFrame]) -> DataFrame:
    """From the proofs of roots (``tree, at, above, subroot``) to those of the leaves."""
    for blocks in reversed(arrays):
        joined = blocks.join(above.withColumnRenamed("at", "block"), ["tree", "block"])
        above = joined.mapInArrow(_proofs, f"tree string, at long, above array<{_STEP}>, subroot binary")
    return above


def build_manifest(
    docs: DataFrame, fields: tuple[str, ...] = FIELDS, id_col: str = "doc_id", group_col: str = "source", carry: Column | None = None
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``leaf``, ``subroot``, ``root`` (hex digests),
    ``proof`` (array of ``left, right``: the siblings' digests on either side, from the leaf
    up) and ``carried``, the value of ``carry``.

    ``fields`` are the columns that a leaf covers; others have no influence. The null source
    is a source of its own, the first one. A null id counts as the largest. Rows that share
    source and id share a leaf: it holds the smallest of their digests, and those that
    differ from it don't fold to the root. An empty table has no root and no rows.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    # The null source is empty and others have a mark in front: so they sort, null first.
    tree = F.coalesce(F.concat(F.lit("/"), F.col(group_col)), F.lit(""))
    number = F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1))
    bitmaps = _bitmaps(docs.select(tree.alias("tree"), number.alias("id")))
    places = bitmaps.join(_directory(bitmaps), ["tree", "bucket"])
    rows = docs.select(
        tree.alias("tree"),
        F.shiftright(number, _BITMAP).alias("bucket"),
        number.bitwiseAND((1 << _BITMAP) - 1).alias("position"),
        F.col(id_col).alias("doc_id"),
        F.unhex(row_digest(*[F.col(c) for c in fields])).alias("leaf"),
        (F.lit(None).cast("string") if carry is None else carry).alias("carried"),
    )
    at = F.col("before") + _rank(F.col("bits"), F.col("position"))
    rows = rows.join(places, ["tree", "bucket"]).select("tree", at.alias("at"), "size", "doc_id", "leaf", "carried").checkpoint()

    leaves = rows.groupBy("tree", "at").agg(F.min("leaf").alias("digest"), F.max("size").alias("size"))
    subroots, arrays = _grow(leaves)
    # Trees become the leaves of the one above them, in the order of their sources.
    ordered = dense_number(subroots.select("tree", "digest"), [F.col("tree")], id_col="at", start=0).checkpoint()
    roots, upper = _grow(ordered.select(F.lit("").alias("tree"), "at", "digest", F.lit(ordered.count()).cast("long").alias("size")))
    root = roots.first()

    start = roots.select("tree", "at", F.array().cast(f"array<{_STEP}>").alias("above"), F.lit(None).cast("binary").alias("subroot"))
    of_source = _descend(start, upper).select("at", "above").join(ordered, "at")
    of_source = of_source.select("tree", F.lit(0).cast("long").alias("at"), "above", F.col("digest").alias("subroot"))
    proofs = _descend(of_source, arrays)
    return rows.join(proofs, ["tree", "at"]).select(
        "doc_id",
        F.lower(F.hex("leaf")).alias("leaf"),
        F.lower(F.hex("subroot")).alias("subroot"),
        F.lit(root and root["digest"].hex()).cast("string").alias("root"),
        F.col("above").alias("proof"),
        "carried",
    )

"""Mine hard negatives: vectors of another label that score nearly as high as a positive.

Similarity is the inner product, for which no distance tree works as such. One more
component gives all candidates the same norm. They then lie on a sphere, where a higher
inner product means a smaller angle, and a cover tree over the angles bounds it: every
point below a node is within the node's covering radius of the node's centre.

1. Candidates are sorted by label and planted as cover trees of a few thousand points.
   Each level covers its points with balls of half the radius. A node whose points lie
   too far apart for that stays a leaf, as bounds would cost more than scores.
2. Anchors go in blocks to groups of trees, so no task holds more than one block and one
   group, and neither grows with the data.
3. In a tree, the node with the highest bound comes first. An anchor skips nodes that
   can't reach into its window of scores or above what it has found. Scores are
   computed exactly in leaves.

The search runs twice: for each anchor's best vectors of its own label, and then for the
best of other labels within the windows that those scores open.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickmart.operators.keys import number_rows
from clickmart.sources.tables import ensure_checkpoint_dir

LARGEST = 1 << 27  # of a scaled component; keeps scores of up to 512 components within 64 bits
TREE_POINTS = 4096
LEAF_POINTS = 64
GROUP_TREES = 16
BLOCK_ANCHORS = 8192
_AT_ONCE = 256  # points of a leaf scored together
_NONE = -(1 << 62)  # below any score
_SLACK = 1e-6  # radians; covers rounding in angles

_TREES = ("ids", "labels", "points", "nodes")
_NODE = np.dtype([("start", "i4"), ("end", "i4"), ("child", "i4"), ("children", "i4"), ("radius", "f8")])


def cover_tree(unit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(order, nodes)`` over points on the unit sphere.

    In this order each node's points are a range that begins with its centre. ``radius`` is
    the largest angle between the centre and a point of the node.
    """
    order = np.arange(len(unit))
    nodes = [(0, len(unit), 0, 0, _angles(unit, unit[0]).max())]
    at = 0
    while at < len(nodes):
        start, end, _, _, radius = nodes[at]
        balls = _cover(unit[order[start:end]], radius / 2) if end - start > LEAF_POINTS and radius > _SLACK else None
        if balls:
            nodes[at] = (start, end, len(nodes), len(balls), radius)
            order[start:end] = order[start:end][np.concatenate([members for members, _ in balls])]
            for members, widest in balls:
                nodes.append((start, start + len(members), 0, 0, widest))
                start += len(members)
        at += 1
    return order, np.array(nodes, dtype=_NODE)


def _angles(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(points @ centre, -1, 1))


def _cover(unit: np.ndarray, radius: float) -> list[tuple[np.ndarray, float]] | None:
    """Balls of ``radius`` around points that no earlier ball covers, centres first; None
    where that takes too many balls to be of use."""
    balls, rest = [], np.arange(len(unit))
    while len(rest):
        if len(balls) * LEAF_POINTS > 2 * len(unit):
            return None
        angles = _angles(unit[rest], unit[rest[0]])
        angles[0] = 0
        near = angles <= radius
        balls.append((rest[near], float(angles[near].max())))
        rest = rest[~near]
    return balls


def _plant(batches):
    """Cover trees over the rows of a task, in the order they come."""
    for batch in batches:
        for at in range(0, batch.num_rows, TREE_POINTS):
            part = batch.slice(at, TREE_POINTS)
            ids, labels = (part.column(k).to_numpy() for k in (0, 1))
            points = _matrix(part.column(2), len(ids))
            norms = np.linalg.norm(points, axis=1)
            top = max(norms.max(), 1.0)
            unit = np.column_stack((points, np.sqrt(np.maximum(top**2 - norms**2, 0)))) / top
            order, nodes = cover_tree(unit)
            tree = ids[order], labels[order], points[order].astype(np.int32), nodes
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]) for x in tree], names=_TREES)


def _matrix(vectors: pa.Array, rows: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1).astype(np.float64)


class _Search:
    """The best ``size`` vectors in each window of scores of each anchor of a block."""

    def __init__(self, anchors: pa.Array, same_label: bool, size: int):
        rows = len(anchors)
        self.key, self.ids, self.labels = (anchors.field(n).to_numpy(zero_copy_only=False) for n in ("key", "id", "label"))
        self.vectors = _matrix(anchors.field("vector"), rows)
        self.norms = np.maximum(np.linalg.norm(self.vectors, axis=1), 1e-9)
        self.same_label, self.size = same_label, size
        # Every anchor has the same number of windows; those it lacks are empty.
        opened = anchors.field("windows")
        counts = np.diff(opened.offsets.to_numpy())
        self.low = np.full((rows, max(counts.max(), 1)), 1 << 62)
        self.high = np.full(self.low.shape, _NONE)
        at = np.repeat(np.arange(rows), counts), np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        self.name = np.zeros(self.low.shape, dtype=np.int64)
        flat = opened.flatten()
        for name in ("name", "low", "high"):
            getattr(self, name)[at] = flat.field(name).to_numpy(zero_copy_only=False)
        self.scores = np.full((*self.low.shape, size), _NONE)
        self.found = np.full(self.scores.shape, 1 << 62)

    def floor(self, rows: np.ndarray) -> np.ndarray:
        """The least score that still counts in each window."""
        return np.maximum(self.low[rows], self.scores[rows, :, -1])

    def visit(self, tree: dict) -> None:
        ids, labels = (np.frombuffer(tree[n], dtype=np.int64) for n in ("ids", "labels"))
        points = np.frombuffer(tree["points"], dtype=np.int32).reshape(len(ids), -1).astype(np.float64)
        nodes = np.frombuffer(tree["nodes"], dtype=_NODE)
        top = max(np.linalg.norm(points, axis=1).max(), 1.0)
        everyone = np.arange(len(self.ids))
        if self.same_label:
            everyone = everyone[np.isin(self.labels, labels)]
        waiting = [(0.0, 0, everyone, np.full(len(everyone), np.inf), np.full(len(everyone), -np.inf))]
        while waiting:
            _, at, rows, most, least = heappop(waiting)
            rows = rows[((most[:, None] >= self.floor(rows)) & (least[:, None] <= self.high[rows])).any(axis=1)]
            if not len(rows):
                continue
            start, end, child, children, _ = nodes[at]
            if not children:
                for first in range(start, end, _AT_ONCE):
                    span = slice(first, min(first + _AT_ONCE, end))
                    self.verify(rows, ids[span], labels[span], points[span])
                continue
            below = nodes[child : child + children]
            scale = self.norms[rows] * top
            angles = np.arccos(np.clip(self.vectors[rows] @ points[below["start"]].T / scale[:, None], -1, 1))
            most = np.cos(np.maximum(angles - below["radius"] - _SLACK, 0)) * scale[:, None] + 1
            least = np.cos(np.minimum(angles + below["radius"] + _SLACK, np.pi)) * scale[:, None] - 1
            for k in range(children):
                heappush(waiting, (-float(most[:, k].max()), int(child) + k, rows, most[:, k], least[:, k]))

    def verify(self, rows: np.ndarray, ids: np.ndarray, labels: np.ndarray, points: np.ndarray) -> None:
        """Score points exactly and keep the best of each window."""
        vectors = self.vectors[rows]
        if np.abs(vectors).max(initial=0) * np.abs(points).max(initial=0) * max(points.shape[1], 1) < 1 << 53:
            scores = (vectors @ points.T).astype(np.int64)
        else:
            scores = vectors.astype(np.int64) @ points.astype(np.int64).T
        counts = ((self.labels[rows][:, None] == labels) == self.same_label) & (self.ids[rows][:, None] != ids)
        floor = self.floor(rows)
        for w in range(self.low.shape[1]):
            row, point = np.nonzero(counts & (scores >= floor[:, w, None]) & (scores <= self.high[rows, w][:, None]))
            if len(row):
                self._keep(w, rows[row], scores[row, point], ids[point])

    def _keep(self, w: int, rows: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        own = np.unique(rows)
        rows = np.concatenate((np.repeat(own, self.size), rows))
        scores = np.concatenate((self.scores[own, w].ravel(), scores))
        ids = np.concatenate((self.found[own, w].ravel(), ids))
        order = np.lexsort((ids, -scores, rows))
        rows = rows[order]
        best = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < self.size]
        self.scores[own, w] = scores[best].reshape(-1, self.size)
        self.found[own, w] = ids[best].reshape(-1, self.size)

    def result(self) -> pa.Table:
        row, w, place = np.nonzero(self.scores > _NONE)
        columns = self.key[row], self.name[row, w], self.found[row, w, place], self.scores[row, w, place]
        return pa.table(dict(zip(("key", "window", "found", "score"), map(pa.array, columns), strict=True)))


def _best(anchors: DataFrame, trees: DataFrame, groups: int, same_label: bool, size: int) -> DataFrame:
    """``key, window, found, score, place``: the ``size`` best vectors of each window.

    ``anchors`` has ``key, id, label, vector`` and ``windows``. Blocks and groups of trees
    have bounded sizes, and each pair of them is one task's work.
    """
    blocks = -(-anchors.count() // BLOCK_ANCHORS) or 1
    packed = anchors.groupBy(F.pmod("key", F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("key", "id", "label", "vector", "windows")).alias("anchors")
    )
    packed = packed.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    grown = trees.withColumn("part", (F.col("seq") % groups).cast("int"))
    grown = grown.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))

    def search(asked: pa.Table, planted: pa.Table) -> pa.Table:
        if not asked.num_rows or not planted.num_rows:
            return _NOTHING
        job = _Search(asked.column("anchors").combine_chunks().flatten(), same_label, size)
        for tree in planted.to_pylist():
            job.visit(tree)
        return job.result()

    pairs = packed.groupBy("block", "part").cogroup(grown.groupBy("block", "part"))
    found = pairs.applyInArrow(search, "key long, window long, found long, score long")
    best = Window.partitionBy("key", "window").orderBy(F.desc("score"), "found")
    return found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= size)


_NOTHING = pa.schema([(n, pa.int64()) for n in ("key", "window", "found", "score")]).empty_table()


def mine_negatives(
    vectors: DataFrame,
    anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    most_percent: int = 100,
    scale: int = 256,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``anchor`` says which rows are anchors. Each component becomes ``floor(scale * x)``, and
    scores are exact inner products of these whole numbers. An anchor's positives are its
    ``positives`` best rows of the same label. For each, the ``negatives`` best rows of
    other labels follow whose score is ``least_percent`` to ``most_percent`` of the
    positive's. Ties go to the smaller id. Where there are fewer, all come.

    Rows take no part if id, label or vector is null, or if a component is null, not finite
    or above LARGEST once scaled. Short vectors count as ended by zeros. Ids should be
    unique: rows that share an anchor's id are neither its positives nor its negatives, and
    an anchor row that is repeated gives its result once.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    fits = F.forall(vector_col, lambda x: F.coalesce(F.abs(x.cast("double")) * scale < LARGEST, F.lit(False)))
    rows = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(fits, F.lit(False))).select(
        F.col(id_col).cast("long").alias("id"),
        F.col(label_col).cast("long").alias("label"),
        F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("vector"),
        F.coalesce(anchor, F.lit(False)).alias("anchor"),
    )
    width = max(rows.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0), F.lit(width) - F.size("vector"))))

    spot = F.xxhash64("id")
    trees = rows.select("id", "label", "vector").repartitionByRange("label", spot).sortWithinPartitions("label", spot)
    trees = number_rows(trees.mapInArrow(_plant, " binary, ".join(_TREES) + " binary"), start=0).checkpoint()
    planted = trees.count()
    tasks = vectors.sparkSession.sparkContext.defaultParallelism
    groups = max(min(planted, 2 * tasks), -(-planted // GROUP_TREES), 1)

    anchors = rows.where("anchor").select(F.xxhash64("id", "label", "vector").alias("key"), "id", "label", "vector").distinct().checkpoint()

    def window(name: Column, low: Column, high: Column) -> Column:
        return F.struct(name.cast("long").alias("name"), low.cast("long").alias("low"), high.cast("long").alias("high"))

    everything = F.array(window(F.lit(0), F.lit(_NONE + 1), F.lit(-_NONE)))
    near = _best(anchors.withColumn("windows", everything), trees, groups, True, positives).checkpoint()
    # Bounds in whole numbers: least * positive <= 100 * negative <= most * positive.
    low = F.ceil(F.col("score").cast("decimal(38,0)") * least_percent / 100)
    high = F.floor(F.col("score").cast("decimal(38,0)") * most_percent / 100)
    opened = near.groupBy("key").agg(F.collect_list(window(F.col("found"), low, high)).alias("windows"))
    far = _best(anchors.join(opened, "key"), trees, groups, False, negatives)

    named = anchors.select("key", F.col("id").alias("anchor_id"))
    positive = near.select("key", F.col("found").alias("window"), F.col("score").alias("positive_score"))
    return far.join(positive, ["key", "window"]).join(named, "key").select(
        "anchor_id",
        F.col("window").alias("positive_id"),
        F.col("place").cast("int").alias("rank"),
        F.col("found").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )

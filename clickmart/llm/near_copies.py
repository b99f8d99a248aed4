"""Join texts whose shingle sets are nearly equal, and group them by their links.

Every set is put in one order, from rare shingles to common ones. Two sets above the
threshold then share at least one of their first shingles, so only these prefixes are
compared. A text whose prefix holds common shingles would get many candidates. It takes a
longer prefix instead, and a partner has to share more shingles of it: k more shingles in
the prefix allow to ask for k + 1 shared ones. Each text takes the length with the least
estimated cost of reading the lists and checking candidates. A text can't know its partners'
sizes when it lists its prefix. Once two texts meet, their sizes tell how much they must have
in common, and only the shorter prefixes that follow from this are compared.

Groups are wanted, not pairs, so large groups of near copies aren't paired up in full:
first each text is checked against its neighbours in size and a few partners shared by
all similar texts, which joins most groups; then only candidates in different groups are
paired, all of them.

Rarity comes from one fixed-size table of counts over all texts, shingles being hashed to
its cells. Texts with equal sets are one node from the start. Nodes and shingles are
64-bit hashes; links are checked on the texts' whole sets.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clickmart.llm.word_hashes import blocks, hash_words, window_hashes
from clickmart.operators.identity import connected_groups
from clickmart.sources.tables import ensure_checkpoint_dir, read_input

CELLS = 1 << 18  # of the table of counts: 1 MB at any corpus size
MARKS = 1 << 22  # of the bitmap of texts to check: 512 kB
PIECE = 1 << 15  # bits that Spark's bitmap functions put in one row
HUBS = 4  # partners that the texts of a large group share in the first pass
MOST_SHARED = 3  # the longest prefixes ask for so many shared shingles
CHECK_COST = 50  # of checking a candidate, in entries read


def shingle_sets(texts: pa.Array, width: int):
    """The set of each text as a sorted array of hashes. A text shorter than ``width``
    words is one shingle, one without words has none."""
    for _, data, offsets in blocks(texts):
        starts, _, words = hash_words(data, lower=True)
        cuts = np.searchsorted(starts, offsets)
        windows = window_hashes(words, width)
        for a, b in zip(cuts[:-1], cuts[1:], strict=True):
            if b - a >= width:
                yield np.unique(windows[a : b - width + 1])
            else:
                yield window_hashes(words[a:b], b - a, seed=int(b - a)) if b > a else np.zeros(0, np.uint64)


def _node(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63)


def _loads(docs: DataFrame, width: int) -> np.ndarray:
    """How many shingles of all texts fall in each cell."""

    def count(batches):
        loads = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            for shingles in shingle_sets(batch.column(0), width):
                np.add.at(loads, (shingles % np.uint64(CELLS)).astype(np.int64), 1)
        cells = np.flatnonzero(loads)
        yield pa.RecordBatch.from_arrays([pa.array(cells), pa.array(loads[cells])], names=["cell", "n"])

    sums = docs.select("text").mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    loads = np.zeros(CELLS, dtype=np.int64)
    loads[sums["cell"].to_numpy()] = sums["n"].to_numpy()
    return loads


def _marks(ids: DataFrame) -> np.ndarray:
    """A bitmap of the ``doc_id`` of all rows, modulo MARKS; a null counts as 0."""
    place = F.pmod(F.coalesce("doc_id", F.lit(0)), F.lit(MARKS)) + 1
    pieces = ids.groupBy(F.bitmap_bucket_number(place).alias("piece")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    marks = np.zeros((MARKS // PIECE, PIECE // 8), dtype=np.uint8)
    for r in pieces.collect():
        marks[r.piece - 1] = np.frombuffer(r.bits, np.uint8)
    return marks.reshape(-1)


def prefix(shingles: np.ndarray, loads: np.ndarray, usual: float, percent: int) -> tuple[np.ndarray, int]:
    """``(prefix, shared)``: the first shingles of a set, and how many of them a partner
    with a prefix of at least that kind has to share."""
    n = len(shingles)
    load = loads[(shingles % np.uint64(len(loads))).astype(np.int64)]
    order = np.lexsort((shingles, load))
    overlap = -(-n * percent // 100)  # least number of shingles shared with any partner
    usual_overlap = -(-2 * n * percent // (100 + percent))  # with one of the same size; it sets the cost
    read = np.cumsum(np.maximum(load[order] - usual, 0) + 1)
    costs = {}
    for shared in range(1, min(MOST_SHARED, overlap) + 1):
        entries = read[n - usual_overlap + shared - 1]
        costs[shared] = entries + CHECK_COST * entries / shared
    shared = min(costs, key=costs.get)
    return shingles[order[: n - overlap + shared]], shared


def group_near_copies(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest
    id that links reach. Texts link when their common shingles are ``percent`` of all in both.

    Words are split at white space, A to Z lower-cased. Null texts and texts without words
    have no shingles and no links. A null id is never the smallest unless all are null.
    """
    return find_near_copies(docs, width, percent, id_col, text_col).select("doc_id", "n_shingles", "component_id")


def find_near_copies(
    docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The rows of ``group_near_copies`` with ``text_hash`` (Spark's ``xxhash64``), which tells
    texts with the same id apart, and ``kept``: true for one text of each group, that of the
    smallest id, and for texts without shingles. Rows equal in id and text are kept alike."""
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    loads = _loads(docs, width)
    usual = float(np.median(loads))

    def describe(batches):
        for batch in batches:
            sets = [(len(s), _node(s)) for s in shingle_sets(batch.column(1), width)]
            found = [pa.array([s[k] for s in sets], pa.int64()) for k in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *found], names=["doc_id", "text_hash", "n", "node"])

    hashed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    nodes = hashed.mapInArrow(describe, "doc_id long, text_hash long, n long, node long").checkpoint()

    def list_prefixes(batches):
        seen = set()
        for batch in batches:
            columns = ([], [], [], [], [])
            for s in shingle_sets(batch.column(0), width):
                if len(s) and (node := _node(s)) not in seen:
                    seen.add(node)
                    first, shared = prefix(s, loads, usual, percent)
                    for column, x in zip(columns, (first.view(np.int64), node, len(s), shared, np.arange(len(first))), strict=True):
                        column.append(np.full(len(first), x) if np.isscalar(x) else x)
            if columns[0]:
                shingle, node, n, shared, place = [np.concatenate(c) for c in columns]
                packed = (place << 34) + (n << 2) + shared
                yield pa.RecordBatch.from_arrays([pa.array(shingle), pa.array(node), pa.array(packed)], names=["shingle", "node", "packed"])

    # Place in the prefix, size and shared count travel as one number. Copies within a task
    # are listed once, so a text that many rows have adds one entry per task to a list.
    entries = docs.select("text").mapInArrow(list_prefixes, "shingle long, node long, packed long")
    entries = entries.repartition("shingle").groupBy("shingle", "node").agg(F.first("packed").alias("packed"))
    of_list = Window.partitionBy("shingle")
    lists = (
        entries.withColumn("n_nodes", F.count(F.lit(1)).over(of_list))
        .where(F.col("n_nodes") > 1)
        .select(
            "shingle",
            "node",
            F.shiftright("packed", 2).bitwiseAND((1 << 32) - 1).alias("n"),
            F.col("packed").bitwiseAND(3).cast("int").alias("shared"),
            F.shiftright("packed", 34).cast("int").alias("place"),
        )
        .checkpoint()
    )

    pairs = _few_pairs(lists, percent).checkpoint()
    links = _check(docs, nodes, pairs, width, percent)
    groups = _groups(links)

    # What may still link: nodes of one list that are in different groups.
    placed = lists.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    open_lists = placed.groupBy("shingle").agg(F.min("group").alias("a"), F.max("group").alias("b")).where("a != b").select("shingle")
    placed = placed.join(open_lists, "shingle").checkpoint()
    other = placed.select("shingle", *[F.col(a).alias(b) for a, b in (_PARTNER | {"place": "place2", "group": "group2"}).items()])
    apart = (F.col("node") < F.col("other")) & (F.col("group") != F.col("group2"))
    rest = placed.join(other, "shingle").where(apart & _sizes_allow(percent) & _in_short_prefixes(percent))
    # All lists that two such nodes share are open, so this counts all they share.
    rest = rest.groupBy("node", "other").agg(F.count(F.lit(1)).alias("common"), F.min(F.least("shared", "shared2")).alias("least"))
    rest = rest.where("common >= least").select("node", "other").join(pairs, ["node", "other"], "left_anti").checkpoint()
    more = _check(docs, nodes, rest, width, percent)
    if more.limit(1).count():
        groups = _groups(links.union(more))

    placed = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")).checkpoint()
    text = F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "text_hash")
    smallest = placed.where("n > 0").groupBy("group").agg(F.min("doc_id").alias("component_id"), F.min(text).alias("first")).checkpoint()
    return placed.join(smallest, "group", "left").select(
        "doc_id",
        "text_hash",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"),
        ((F.col("n") == 0) | text.eqNullSafe(F.col("first"))).alias("kept"),
    )


def _sizes_allow(percent: int):
    """Sets whose sizes differ too much can't reach the threshold."""
    return F.least("n", "m") * 100 >= F.greatest("n", "m") * percent


_PARTNER = {"node": "other", "n": "m", "shared": "shared2"}


def _overlap(percent: int):
    """How many common shingles sets of n and m shingles need to reach the threshold."""
    return F.ceil((F.col("n") + F.col("m")) * percent / (100 + percent))


def _in_short_prefixes(percent: int):
    """Whether a shingle is among the first n - overlap + k of one set and the first
    m - overlap + k of the other. Sets above the threshold have k or more such shingles in
    common; k is the smaller of the two texts' shared counts, so both have listed that many."""
    spare = F.least("shared", "shared2") - _overlap(percent)
    return (F.col("place") < F.col("n") + spare) & (F.col("place2") < F.col("m") + spare)


def _least_common(percent: int):
    """How many shingles two whole listed prefixes must share, by the same rule: the largest
    k for which both are long enough."""
    extra = [F.col(shared) - F.ceil(F.col(n) * percent / 100) for n, shared in (("n", "shared"), ("m", "shared2"))]
    return F.greatest(F.lit(1), F.least(*extra) + _overlap(percent))


def _few_pairs(lists: DataFrame, percent: int) -> DataFrame:
    """Two partners for each text of a list: the next smaller text, and one that the whole
    list shares. This is the text with the fewest rarer shingles before the list's own. Among
    edited copies of one text it is the least edited, so the most like all others. Real links
    share many lists, and these name the same few partners: ties are settled alike in all
    lists of one of HUBS kinds."""
    of_list = Window.partitionBy("shingle")
    near = F.struct(*[F.lag(a).over(of_list.orderBy("n", "node")).alias(b) for a, b in _PARTNER.items()])
    hub = F.struct(*[F.min_by(a, "draw").over(of_list).alias(b) for a, b in _PARTNER.items()])
    few = lists.withColumn("draw", F.struct("place", F.xxhash64("node", F.pmod("shingle", F.lit(HUBS))))).select(*_PARTNER, near.alias("near"), hub.alias("hub"))
    few = few.select(*_PARTNER, F.inline(F.array_distinct(F.array("near", "hub")))).where("other != node").where(_sizes_allow(percent))
    few = few.select(F.least("node", "other").alias("node"), F.greatest("node", "other").alias("other"), _least_common(percent).alias("least"))
    pairs = few.groupBy("node", "other").agg(F.count(F.lit(1)).alias("common"), F.min("least").alias("least"))
    return pairs.where(F.col("common") * 2 * HUBS >= F.col("least")).select("node", "other")


def _groups(links: DataFrame) -> DataFrame:
    """``node, group`` of all linked nodes. A link joins its ends through its first node."""
    edges = links.select(F.col("node").alias("session"), F.explode(F.array("node", "other")).alias("user_id")).distinct()
    return connected_groups(edges).select(F.col("user_id").alias("node"), F.col("group_id").alias("group")).checkpoint()


def _check(docs: DataFrame, nodes: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose whole sets reach the threshold."""
    asked = pairs.select(F.explode(F.array("node", "other")).alias("node")).distinct()
    # One text stands for all with the same set: that of the smallest id.
    chosen = nodes.join(asked, "node").groupBy("node").agg(F.min("doc_id").alias("doc_id")).checkpoint()

    # Most texts aren't asked for. A bitmap of fixed size keeps nearly all of them from
    # being hashed and sent; the join settles the rest.
    marks = _marks(chosen)

    def with_node(batches):
        marked = np.unpackbits(marks, bitorder="little").astype(bool)
        for batch in batches:
            batch = batch.filter(pa.array(marked[batch.column(0).fill_null(0).to_numpy() % MARKS]))
            of = [_node(s) for s in shingle_sets(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(of, pa.int64()), batch.column(1)], names=["doc_id", "node", "text"])

    texts = docs.mapInArrow(with_node, "doc_id long, node long, text string")
    same = (texts["node"] == chosen["node"]) & texts["doc_id"].eqNullSafe(chosen["doc_id"])
    texts = texts.join(chosen, same, "left_semi").select("node", "text").checkpoint()
    both = pairs.join(texts.withColumnRenamed("text", "text_a"), "node").join(
        texts.select(F.col("node").alias("other"), F.col("text").alias("text_b")), "other"
    )

    def verify(batches):
        for batch in batches:
            linked = []
            for a, b in zip(shingle_sets(batch.column(2), width), shingle_sets(batch.column(3), width), strict=True):
                common = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(common * 100 >= (len(a) + len(b) - common) * percent)
            yield batch.select([0, 1]).filter(pa.array(linked, pa.bool_()))

    return both.select("node", "other", "text_a", "text_b").mapInArrow(verify, "node long, other long").distinct().checkpoint()


def near_copies_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near copies: shingles of 4 words, 85 % in common."""
    return group_near_copies(read_input(spark, data_dir, "documents"), width=4, percent=85)

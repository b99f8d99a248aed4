"""Remove passages that an earlier document already has, word for word.

A passage counts as repeated when ``min_words`` consecutive words of it also stand
in a document with a smaller id. Finding such passages is a question to the suffix
tree over all texts: two suffixes that share ``min_words`` words meet in an internal
node at that depth. Only the nodes there matter, so no tree is built: suffixes are
matched by a hash of their first ``min_words`` words. Those of a large corpus fit no
machine, so they are matched in parts:

1. Texts are packed into blocks of about 2 MB, stored once, and read by every step.
2. Most suffixes are leaves from the root on. To drop them early, every suffix names
   the phrase with the smallest hash among its first ``min_words`` words. Equal
   suffixes name equal phrases, neighbours often name the same one, and a suffix
   whose phrase stands in no other document needs no tree.
3. The suffixes left are split into memory-sized groups by a prefix of variable
   length: it runs to the first word that isn't frequent. Each group is the subtree
   below some prefixes. Sorted by their first ``min_words`` words, suffixes below one
   deep internal node stand together, and the node learns its smallest document.
4. Each block hears, with one bit a suffix, whether a smaller document lies elsewhere
   below the suffix's node, and cuts the repeated words out of its texts.

A block sends each distinct phrase or suffix once, so a passage that stands in a
third of all documents adds one entry per block, not one per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickmart.llm.word_hashes import blocks, hash_words, mix, window_hashes
from clickmart.sources.tables import ensure_checkpoint_dir, read_input

PHRASE_WORDS = 4
FREQUENT_SHARE = 1 / 4000  # words above this share of all words extend a prefix; at most 4000 exist
PACKS_PER_GROUP = 16
NO_ID = np.iinfo(np.int64).max  # a null id counts as the largest

_PACK = "pack long, ids binary, known binary, offsets binary, texts binary"
_GROUPED = "part int, pack long, keys binary, first binary"
_REPLY = "part int, pack long, bits binary"


def remove_repeats(docs: DataFrame, min_words: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_words``, ``removed`` (array of
    ``start, end`` word positions, end exclusive) and ``kept_text`` (the words left,
    joined by one space).

    Null and empty texts have no words. Rows with equal ids do not repeat each other.
    A null id counts as larger than every other. Other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    packs = (
        docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(_pack, _PACK)
        .checkpoint()
    )
    n_packs = packs.count()
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), n_packs // PACKS_PER_GROUP)
    frequent = _frequent_words(packs)

    phrases = packs.mapInArrow(_per_pack(lambda p: p.phrase_rows(min_words, parts)), _GROUPED)
    shared = _replies(phrases.groupBy("part").applyInArrow(_shared_phrases, _REPLY), "phrase_bits")
    packs = packs.join(shared, "pack", "left")

    suffixes = packs.mapInArrow(_per_pack(lambda p: p.suffix_rows(min_words, parts, frequent)), _GROUPED)
    earlier = _replies(suffixes.groupBy("part").applyInArrow(_earlier_elsewhere, _REPLY), "suffix_bits")
    return packs.join(earlier, "pack", "left").mapInArrow(
        _per_pack(lambda p: p.cut(min_words, parts, frequent)),
        "doc_id long, n_words long, removed array<struct<start: int, end: int>>, kept_text string",
    )


def _replies(bits: DataFrame, name: str) -> DataFrame:
    """All answers to one pack in one row (bits, so far smaller than the pack itself)."""
    return bits.groupBy("pack").agg(F.sort_array(F.collect_list(F.struct("part", "bits"))).alias(name)).checkpoint()


def _pack(batches):
    """Pack the texts of a task into compressed blocks."""
    number = TaskContext.get().partitionId() << 32
    squeeze = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        ids = batch.column(0)
        known = ids.is_valid().to_numpy(zero_copy_only=False)
        ids = ids.fill_null(NO_ID).to_numpy(zero_copy_only=False)
        for first, data, offsets in blocks(batch.column(1)):
            rows = slice(first, first + len(offsets) - 1)
            row = (number, ids[rows].tobytes(), known[rows].tobytes(), offsets.tobytes(), squeeze.compress(data))
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row], names=["pack", "ids", "known", "offsets", "texts"])
            number += 1


def _per_pack(work):
    """Run ``work`` on each pack of a batch, one at a time."""

    def over(batches):
        for batch in batches:
            for k in range(batch.num_rows):
                yield work(_Pack({n: batch.column(i)[k].as_py() for i, n in enumerate(batch.schema.names)}))

    return over


def _frequent_words(packs: DataFrame) -> np.ndarray:
    """Hashes of the words above FREQUENT_SHARE of all words, counted over all texts.

    Each pack reports only words above half that share in itself, so it sends at most
    8000 rows; a word missed in some packs merely gives a shorter prefix.
    """
    counts = packs.mapInArrow(_per_pack(lambda p: p.common_words()), "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    counts = counts.checkpoint()
    total = counts.where("word is null").first()
    if total is None or not total.n:
        return np.zeros(0, dtype=np.uint64)
    rows = counts.where("word is not null").where(F.col("n") > total.n * FREQUENT_SHARE).select("word").collect()
    return np.sort(np.array([r.word for r in rows], dtype=np.int64).view(np.uint64))


class _Pack:
    """The words of one pack, and what it sends and hears."""

    def __init__(self, row: dict):
        self.row = row
        self.ids = np.frombuffer(row["ids"], dtype=np.int64)
        self.offsets = np.frombuffer(row["offsets"], dtype=np.int64)
        self.data = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["texts"]), dtype=np.uint8)
        self.starts, self.ends, self.words = hash_words(self.data)
        self.doc = np.searchsorted(self.offsets, self.starts, side="right") - 1

    def common_words(self) -> pa.RecordBatch:
        words, n = np.unique(self.words, return_counts=True)
        often = n > len(self.words) * FREQUENT_SHARE / 2
        values = [None, *words[often].view(np.int64).tolist()]
        return pa.RecordBatch.from_arrays([pa.array(values, pa.int64()), pa.array([len(self.words), *n[often].tolist()], pa.int64())], names=["word", "n"])

    def phrases(self, min_words: int) -> tuple[np.ndarray, np.ndarray]:
        """``(suffixes, phrases)``: where suffixes of ``min_words`` words or more start
        within a document, and the phrase that each names."""
        size = min(PHRASE_WORDS, min_words)
        hashes = window_hashes(self.words, size)
        n = len(self.words) - min_words + 1
        if n <= 0:
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint64)
        least = hashes[:n].copy()
        for k in range(1, min_words - size + 1):
            np.minimum(least, hashes[k : k + n], out=least)
        whole = np.flatnonzero(self.doc[:n] == self.doc[min_words - 1 :])
        return whole, least[whole]

    def _rows(self, part: np.ndarray, keys: np.ndarray, first: np.ndarray) -> pa.RecordBatch:
        """Rows by part; ``part`` rises, and keys rise within a part."""
        cuts = np.flatnonzero(np.diff(part, prepend=-1))
        ends = [*cuts[1:], len(part)][: len(cuts)]  # no row at all where no suffix is long enough
        return pa.RecordBatch.from_arrays(
            [
                pa.array(part[cuts].astype(np.int32)),
                pa.array(np.full(len(cuts), self.row["pack"], dtype=np.int64)),
                pa.array([keys[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary()),
                pa.array([first[a:b].tobytes() for a, b in zip(cuts, ends, strict=True)], pa.binary()),
            ],
            names=["part", "pack", "keys", "first"],
        )

    def _distinct_phrases(self, min_words: int, parts: int):
        """Distinct phrases by part, whether several documents have them, and each suffix's."""
        suffixes, named = self.phrases(min_words)
        keys, index = np.unique(named, return_inverse=True)
        docs = self.ids[self.doc[suffixes]]
        low, high = np.full(len(keys), NO_ID), np.full(len(keys), -NO_ID - 1)
        np.minimum.at(low, index, docs)
        np.maximum.at(high, index, docs)
        part = (keys % np.uint64(parts)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        return suffixes, index, part, order, keys, low < high

    def phrase_rows(self, min_words: int, parts: int) -> pa.RecordBatch:
        _, _, part, order, keys, several = self._distinct_phrases(min_words, parts)
        return self._rows(part[order], keys[order], several[order])

    def _bits(self, name: str, counts: np.ndarray) -> np.ndarray:
        """The answers to the rows sent, in the order of the entries sent."""
        got = [np.unpackbits(np.frombuffer(x["bits"], dtype=np.uint8)) for x in self.row[name] or []]
        return np.concatenate([b[:n] for b, n in zip(got, counts, strict=True)] or [np.zeros(0, np.uint8)]).astype(bool)

    def _candidates(self, min_words: int, parts: int, frequent: np.ndarray):
        """Suffixes whose phrase other documents have: positions, and distinct labels by part."""
        suffixes, index, part, order, keys, _ = self._distinct_phrases(min_words, parts)
        shared = np.zeros(len(keys), dtype=bool)
        shared[order] = self._bits("phrase_bits", np.unique(part, return_counts=True)[1])
        suffixes = suffixes[shared[index]]
        labels = window_hashes(self.words, min_words, seed=1)[suffixes]
        # Equal labels have equal prefixes, so a label has one part.
        labels, one, index = np.unique(labels, return_index=True, return_inverse=True)
        part = (self._prefixes(suffixes[one], min_words, frequent) % np.uint64(parts)).astype(np.int64)
        first = np.full(len(labels), NO_ID)
        np.minimum.at(first, index, self.ids[self.doc[suffixes]])
        return suffixes, index, part, np.argsort(part, kind="stable"), labels, first

    def _prefixes(self, suffixes: np.ndarray, min_words: int, frequent: np.ndarray) -> np.ndarray:
        """Hash of each suffix's prefix: its words up to the first that isn't frequent."""
        often = np.isin(self.words, frequent)
        prefixes = np.zeros(len(suffixes), dtype=np.uint64)
        rows = np.arange(len(suffixes))
        for k in range(min_words):
            at = suffixes[rows] + k
            prefixes[rows] = mix(prefixes[rows] + self.words[at])
            rows = rows[often[at]]
        return prefixes

    def suffix_rows(self, min_words: int, parts: int, frequent: np.ndarray) -> pa.RecordBatch:
        _, _, part, order, labels, first = self._candidates(min_words, parts, frequent)
        return self._rows(part[order], labels[order], first[order])

    def cut(self, min_words: int, parts: int, frequent: np.ndarray) -> pa.RecordBatch:
        suffixes, index, part, order, labels, first = self._candidates(min_words, parts, frequent)
        elsewhere = np.zeros(len(labels), dtype=bool)
        elsewhere[order] = self._bits("suffix_bits", np.unique(part, return_counts=True)[1])
        repeated = suffixes[elsewhere[index] | (self.ids[self.doc[suffixes]] > first[index])]
        steps = np.zeros(len(self.words) + 1, dtype=np.int64)
        np.add.at(steps, repeated, 1)
        np.add.at(steps, repeated + min_words, -1)
        gone = np.cumsum(steps)[:-1] > 0
        return self._output(gone)

    def _output(self, gone: np.ndarray) -> pa.RecordBatch:
        n_docs = len(self.ids)
        n_words = np.bincount(self.doc, minlength=n_docs)
        begins = np.concatenate(([0], np.cumsum(n_words)))
        # Removed spans: a span ends where removal or the document does.
        before = np.concatenate(([False], gone[:-1])) & (np.diff(self.doc, prepend=-1) == 0)
        after = np.concatenate((gone[1:], [False])) & (np.diff(self.doc, append=-1) == 0)
        spans = np.flatnonzero(gone & ~before), np.flatnonzero(gone & ~after) + 1
        of = self.doc[spans[0]]
        span_offsets = np.concatenate(([0], np.cumsum(np.bincount(of, minlength=n_docs)))).astype(np.int32)
        removed = pa.ListArray.from_arrays(
            pa.array(span_offsets),
            pa.StructArray.from_arrays([pa.array((x - begins[of]).astype(np.int32)) for x in spans], names=["start", "end"]),
        )
        # Kept words, each with the byte after it as its space, but for a document's last.
        kept = np.flatnonzero(~gone)
        last = np.diff(self.doc[kept], append=-1) != 0
        text = self.data.copy()
        text[self.ends[kept]] = 32
        steps = np.zeros(len(text) + 2, dtype=np.int32)
        ends = self.ends[kept] + ~last
        np.add.at(steps, self.starts[kept], 1)
        np.add.at(steps, ends, -1)
        sizes = np.zeros(n_docs, dtype=np.int64)
        np.add.at(sizes, self.doc[kept], ends - self.starts[kept])
        texts = pa.LargeStringArray.from_buffers(
            n_docs, pa.py_buffer(np.concatenate(([0], np.cumsum(sizes))).astype(np.int64)), pa.py_buffer(text[np.cumsum(steps)[: len(text)] > 0])
        )
        known = np.frombuffer(self.row["known"], dtype=bool)
        return pa.RecordBatch.from_arrays(
            [pa.array(self.ids, mask=~known), pa.array(n_words.astype(np.int64)), removed, texts.cast(pa.string())],
            names=["doc_id", "n_words", "removed", "kept_text"],
        )


def _joined(table: pa.Table, name: str, kind) -> tuple[np.ndarray, np.ndarray]:
    """The entries of all rows of a group, and how many each row has."""
    parts = [np.frombuffer(x, dtype=kind) for x in table.column(name).to_pylist()]
    return np.concatenate(parts), np.array([len(x) for x in parts])


def _answer(table: pa.Table, flags: np.ndarray, sizes: np.ndarray) -> pa.Table:
    bits = [np.packbits(x).tobytes() for x in np.split(flags, np.cumsum(sizes)[:-1])]
    return pa.table({"part": table.column("part"), "pack": table.column("pack"), "bits": pa.array(bits, pa.binary())})


def _shared_phrases(table: pa.Table) -> pa.Table:
    """Which phrases several documents have, in one pack or in several."""
    keys, sizes = _joined(table, "keys", np.uint64)
    several, _ = _joined(table, "first", bool)
    _, index, n = np.unique(keys, return_inverse=True, return_counts=True)
    return _answer(table, several | (n[index] > 1), sizes)


def _earlier_elsewhere(table: pa.Table) -> pa.Table:
    """Sort the suffixes of a subtree; tell each pack where another has a smaller document."""
    labels, sizes = _joined(table, "keys", np.uint64)
    first, _ = _joined(table, "first", np.int64)
    order = np.argsort(labels, kind="stable")
    nodes = np.flatnonzero(np.diff(labels[order], prepend=labels[order][:1] + np.uint64(1)))
    least = np.repeat(np.minimum.reduceat(first[order], nodes), np.diff(nodes, append=len(labels)))
    smaller = np.zeros(len(labels), dtype=bool)
    smaller[order] = least < first[order]
    return _answer(table, smaller, sizes)


def removal_report(spark, data_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, with a digest of what is left."""
    cut = remove_repeats(read_input(spark, data_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return cut.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2("kept_text", 256).alias("kept_sha256"))

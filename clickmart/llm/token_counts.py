"""Exact token counts of whole texts and of all their prefixes.

A byte-pair tokenizer first cuts a text into pieces and never merges across them, so counts
add up over pieces. Within a piece, counts come from dynamic programming over its prefixes.
Tokens stand side by side in an encoding exactly if the tokenizer leaves the two of them as
they are. So the last token of a prefix is the one that ends there and can follow the last
token of the shorter prefix before it, and it adds one to that prefix's count. This takes one
pass over the piece, however long it is.

With a count stored for every prefix, questions about budgets and truncation are look-ups.
Pieces repeat a lot, so each task remembers their counts, up to a limit.
"""

from __future__ import annotations

import os
import re
from array import array
from bisect import bisect_right
from functools import lru_cache
from itertools import accumulate, filterfalse

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickmart.sources.tables import read_input

REMEMBERED = 700_000  # pieces per task, about 250 MB
REMEMBERED_LETTERS = 50_000_000  # and their letters together, at four bytes each
REMEMBERED_PAIRS = 500_000
# The pieces of byte-level BPE, for texts in the scripts that _PLAIN allows, where
# Python's character classes agree with the tokenizer's.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_PLAIN = re.compile(r"[\t\n\r\x20-\x7E¡-©«¬®-±¿-ɏ‐-‧€]*")
_SPACES = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{2,}")


def _byte_letters() -> dict[int, int]:
    """The letter by which byte-level vocabularies write each byte: printable ones stand for
    themselves, the others for the letters from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + k for k, b in enumerate(others)}


class TokenCounter:
    """Counts tokens as the ``tokenizers`` library does with the tokenizer of ``path``,
    without added special tokens."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer, processors

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        # Adds no tokens, and keeps white space in the places of tokens.
        self.tokenizer.post_processor = processors.ByteLevel(trim_offsets=False)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(map(re.escape, special)) or r"(?!)")
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.space = chr(self.letters[32])
        self.tokens = ahocorasick.Automaton()
        for token in self.tokenizer.get_vocab(with_added_tokens=False):
            self.tokens.add_word(token, token)
        self.tokens.make_automaton()
        self.follows = lru_cache(REMEMBERED_PAIRS)(self._follows)
        self.totals: dict[str, int] = {}
        self.inner: dict[str, array] = {}
        self.remembered_letters = 0

    def encode(self, texts: list[str]) -> list[int]:
        return [len(e) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _follows(self, before: str, token: str) -> bool:
        """Whether the two stay as they are side by side; ``before`` is empty at the begin."""
        return [t.value for t in self.model.tokenize(before + token)] == ([before, token] if before else [token])

    def count_piece(self, piece: str) -> array:
        """Tokens of each prefix of one piece, by its number of characters less one."""
        if piece.isascii() and piece.isprintable():
            data = piece.replace(" ", self.space)
        else:
            data = piece.encode().decode("latin-1").translate(self.letters)
        last, counts, follows = [""], [0], self.follows
        for at, token in self.tokens.iter(data):  # by end, long tokens first
            if at + 1 == len(last):
                start = at + 1 - len(token)
                if follows(last[start], token):
                    last.append(token)
                    counts.append(counts[start] + 1)
        if piece.isascii():
            return array("i", counts[1:])
        return array("i", [counts[end] for end in accumulate(len(c.encode()) for c in piece)])

    def _remember(self, pieces) -> None:
        for piece in filterfalse(self.totals.__contains__, pieces):
            counts = self.count_piece(piece)
            self.inner[piece], self.totals[piece] = counts, counts[-1]
            self.remembered_letters += len(piece)

    def forget(self) -> None:
        """Keep what is remembered within its limits; called between batches of texts."""
        if len(self.inner) > REMEMBERED or self.remembered_letters > REMEMBERED_LETTERS:
            self.inner.clear()
            self.totals.clear()
            self.remembered_letters = 0

    def pieces(self, text: str) -> tuple[list[str], np.ndarray, np.ndarray]:
        """The pieces of a text, where they end, and the tokens up to there."""
        if _PLAIN.fullmatch(text) and not self.special.search(text):
            pieces = _PIECES.findall(text)
            self._remember(pieces)
            ends = np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces)))
            return pieces, ends, np.cumsum(np.fromiter(map(self.totals.__getitem__, pieces), np.int64, len(pieces)))
        # Only the tokenizer itself can tell the pieces. Special strings are one token each.
        pieces, counts, start = [], [], 0
        for end, after in [*(m.span() for m in self.special.finditer(text)), (len(text), len(text))]:
            part = text[start:end]
            own = [part[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(part)]
            self._remember(own)
            pieces += own
            counts += map(self.totals.__getitem__, own)
            if after > end:
                self._remember([text[end:after]])  # as plain text, for prefixes that end in it
                pieces.append(text[end:after])
                counts.append(1)
            start = after
        return pieces, np.cumsum(np.fromiter(map(len, pieces), np.int64, len(pieces))), np.cumsum(np.array(counts, np.int64))

    def count_prefixes(self, text: str, pieces: list[str], ends: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Tokens of every prefix of a text, by its number of characters less one."""
        if not pieces:
            return np.zeros(0, np.int32)
        before = np.concatenate(([0], counts[:-1])).astype(np.int32)
        found = np.frombuffer(b"".join(map(self.inner.__getitem__, pieces)), np.int32) + np.repeat(before, np.diff(ends, prepend=0))
        # A special string that is cut counts as plain text, together with the signs before it.
        border = 0
        for special in self.special.finditer(text):
            start = special.start()
            while start > border and not text[start - 1].isalnum():
                start -= 1
            cut = range(special.start() + 1, special.end())
            found[special.start() : special.end() - 1] = np.array(self.encode([text[start:size] for size in cut])) + (found[start - 1] if start else 0)
            border = special.end()
            found[border - 1] = counts[bisect_right(ends, border) - 1]
        # White space at the end of a prefix is one piece, though its last sign belongs to
        # the next word in the whole text.
        for run in _SPACES.finditer(text):
            self._remember([run.group()])
            found[run.start() : run.end()] = np.frombuffer(self.inner[run.group()], np.int32) + (found[run.start() - 1] if run.start() else 0)
        return found

    def fit(self, ends: np.ndarray, counts: np.ndarray, budget: int) -> int:
        """Length of the longest run of whole pieces from the start within ``budget`` tokens."""
        known = bisect_right(counts, budget) - 1
        return int(ends[known]) if known >= 0 else 0


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    """One per Python worker, so that remembered pieces serve all its tasks."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TokenCounter(path)


def count_tokens(
    docs: DataFrame, tokenizer: str, budget: int = 1024, prefixes: bool = True, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``n_bytes``, ``n_tokens``, ``fits`` (characters
    that fit ``budget`` tokens, in whole pieces) and, with ``prefixes``, ``counts``: the exact
    tokens of the first character, of the first two, and so on to the whole text.

    ``tokenizer`` is the path of a byte-level BPE file on every machine. A null text
    counts as empty. Special strings in a text count as the library takes them.
    """

    def count(batches):
        counter = _counter(tokenizer)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                counter.forget()
                totals, fits, counts = [], [], []
                for text in part.column(1).to_pylist():
                    found = counter.pieces(text)
                    totals.append(int(found[2][-1]) if len(found[2]) else 0)
                    fits.append(counter.fit(*found[1:], budget))
                    if prefixes:
                        counts.append(counter.count_prefixes(text, *found))
                columns = [part.column(0), pa.array(totals, pa.int64()), pa.array(fits, pa.int64()), part.column(2)]
                if prefixes:
                    # Put together as a whole: one by one, converting the numbers costs more than counting.
                    ends = np.cumsum([0, *map(len, counts)], dtype=np.int32)
                    columns.append(pa.ListArray.from_arrays(ends, np.concatenate(counts)))
                yield pa.RecordBatch.from_arrays(columns, names=names)

    names = ["doc_id", "n_tokens", "fits", "n_bytes", *["counts"] * prefixes]
    schema = "doc_id long, n_tokens long, fits long, n_bytes long" + ", counts array<int>" * prefixes
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), text.alias("text"), F.octet_length(text).cast("long").alias("n_bytes"))
    return rows.mapInArrow(count, schema)


def token_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document, and whether it exceeds a context of 1024. The count of the
    whole text is that of its last prefix."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = count_tokens(read_input(spark, data_dir, "documents"), tokenizer)
    n_tokens = F.coalesce(F.try_element_at("counts", F.lit(-1)), F.lit(0)).cast("long")
    return counts.select("doc_id", "n_bytes", n_tokens.alias("n_tokens")).withColumn("over_limit", F.col("n_tokens") > 1024)

"""Word hashes of whole texts, computed with numpy over one byte buffer.

Operators that compare word sequences need a fixed-width code for every word of
every text. Here many texts are joined into one buffer and hashed together, so
the cost is a few vector operations per byte and none per word in Python.

A word is a run of bytes that are not white space (tab to carriage return, and
space). White space is ASCII, so cutting UTF-8 bytes cuts at characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash

BLOCK_BYTES = 2 << 20  # texts hashed together; one longer text is a block of its own
LONG_WORD = 512  # bytes
_BASE = np.uint64(0x9E3779B97F4A7C15)
_MASKS = np.array([(1 << (8 * k)) - 1 for k in range(9)], dtype=np.uint64)

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (the finaliser of splitmix64)."""
    with np.errstate(over="ignore"):
        x = values ^ (values >> np.uint64(30))
        x = x * np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(27)
        x = x * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


def hash_words(data: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(starts, ends, hashes)`` of the words in a byte array (end exclusive).

    Words are read eight bytes at a time: all of them once, those longer than eight
    bytes again, and so on. The few very long ones are hashed one by one.
    """
    if lower:
        data = _LOWER[data]
    space = _SPACE[data]
    edges = np.flatnonzero(np.diff(space, prepend=True, append=True))
    starts, ends = edges[0::2], edges[1::2]
    padded = np.concatenate((data, np.zeros(8, dtype=np.uint8)))
    eight = np.ndarray(len(data) + 1, dtype="<u8", buffer=padded, strides=(1,))
    size = ends - starts
    hashes = mix(size.astype(np.uint64))
    long = np.flatnonzero(size > LONG_WORD)
    for k in long:
        hashes[k] = xxhash.xxh3_64_intdigest(data[starts[k] : ends[k]].tobytes())
    rows = np.flatnonzero(size <= LONG_WORD) if len(long) else np.arange(len(size))
    done = 0
    while len(rows):
        left = np.minimum(size[rows] - done, 8)
        hashes[rows] = mix(hashes[rows] * _BASE + (eight[starts[rows] + done] & _MASKS[left]))
        done += 8
        rows = rows[size[rows] > done]
    return starts, ends, hashes


def window_hashes(words: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash of every run of ``width`` consecutive word hashes (empty if there are fewer)."""
    n = len(words) - width + 1
    if n <= 0:
        return np.zeros(0, dtype=np.uint64)
    with np.errstate(over="ignore"):
        total = np.full(n, np.uint64(seed), dtype=np.uint64)
        for k in range(width):
            total = total * _BASE + words[k : k + n]
    return mix(total)


def blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string column into blocks of about ``block_bytes``.

    Yields ``(first_row, data, offsets)``: the bytes of the texts, each followed
    by one space, and where each text begins in them (one more entry ends the
    last). A null text is empty. Texts are whole; a long one makes a long block.
    """
    rows = texts.cast(pa.large_binary()).fill_null(b"")
    lengths = np.diff(np.frombuffer(rows.buffers()[1], dtype=np.int64)[rows.offset : rows.offset + len(rows) + 1])
    first, size = 0, 0
    for row in range(len(rows) + 1):
        if row == len(rows) or (size and size + lengths[row] > block_bytes):
            if row > first:
                data = b" ".join(rows[first:row].to_pylist()) + b" "
                offsets = np.concatenate(([0], np.cumsum(lengths[first:row] + 1)))
                yield first, np.frombuffer(data, dtype=np.uint8), offsets
            first, size = row, 0
        if row < len(rows):
            size += int(lengths[row]) + 1

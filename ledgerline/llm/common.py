"""Helpers shared by the corpus operators: written intermediate tables and word hashing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ledgerline.session import run_dir

# A word is a run of characters other than space, tab, line feed, vertical tab, form feed
# and carriage return.
WORD = r"[^\x20\x09-\x0D]+"

_CHUNK_BYTES = 1 << 20
_M1, _M2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write `df` once to the cluster's shared folder and return a reader of the copy.

    Cuts the lineage: a lost executor costs a reread of the files, not a recomputation.
    """
    path = run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_names(df: DataFrame, *names: str) -> list[str]:
    """The given names, each with underscores before it until `df` has no such column."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in names:
        while name.lower() in taken:
            name = "_" + name
        out.append(name)
    return out


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = h ^ (h >> np.uint64(33))
    h = h * _M1
    h ^= h >> np.uint64(33)
    h *= _M2
    h ^= h >> np.uint64(33)
    return h


# One random 64-bit value per byte; for words, zero for white space, and A-Z share those of a-z.
_ANY_BYTE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_WORD_BYTE = _ANY_BYTE.copy()
_WORD_BYTE[[9, 10, 11, 12, 13, 32]] = 0
_WORD_BYTE[65:91] = _WORD_BYTE[97:123]
_IS_WORD = np.ones(256, bool)
_IS_WORD[[9, 10, 11, 12, 13, 32]] = False


def _powers(n: int) -> np.ndarray:
    out = np.full(n, 0x5851F42D4C957F2D, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(4096)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row, and the n + 1 offsets of the texts in them."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    n = len(texts)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    if not n:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + n + 1]
    return (np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)), offsets


def span_hashes(data: np.ndarray, start: np.ndarray, values: np.ndarray = _ANY_BYTE) -> np.ndarray:
    """64-bit hash of each run of bytes from one start to the next."""
    place = np.arange(start[0], len(data)) - np.repeat(start, np.diff(np.append(start, len(data))))
    longest = int(place.max()) + 1
    powers = _POWERS if longest <= len(_POWERS) else _powers(longest)
    return mix(np.add.reduceat(values[data[start[0] :]] * powers[place], start - start[0]))


def _chunk_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of the texts in `data`, and where each text's words begin and end."""
    inside = _IS_WORD[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    first[cuts] = inside[cuts]
    start = np.flatnonzero(first)
    hashes = span_hashes(data, start, _WORD_BYTE) if len(start) else np.empty(0, np.uint64)
    return hashes, np.searchsorted(start, offsets)


def word_hashes(texts: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (row, hashes) for every text: 64-bit hashes of its words, A-Z lower-cased.

    Whole texts are hashed, in chunks of about a megabyte of consecutive texts, with
    array operations over their bytes. A null text has no words.
    """
    data, offsets = text_bytes(texts)
    row, n = 0, len(offsets) - 1
    while row < n:
        to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + _CHUNK_BYTES, "right")) - 1)
        hashes, cuts = _chunk_words(data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row])
        cuts = cuts.tolist()
        for i in range(to - row):
            yield row + i, hashes[cuts[i] : cuts[i + 1]]
        row = to


def windows(words: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of `width` consecutive words; of all words if there are fewer."""
    n = len(words)
    if n == 0:
        return words
    k = min(n, width)
    out = np.full(n - k + 1, k, np.uint64)
    for i in range(k):
        out = mix(out * np.uint64(31) + words[i : n - k + 1 + i])
    return out

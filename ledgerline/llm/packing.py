"""Pack tokenized documents into training sequences, by vector best fit."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import saved
from ledgerline.llm.tokens import ByteBpe, share_file

GROUP_PIECES = 16_384  # pieces that one task packs together


def _pieces(name: str, capacity: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(SparkFiles.get(name))
        end = np.array([end_id], "<u4")
        for batch in batches:
            row, piece, start, length, crc = [], [], [], [], []
            for i, ids in enumerate(bpe.ids(batch.column("text"))):
                data = memoryview(np.concatenate([ids, end])).cast("B")
                n, at, k = len(data) // 4, 0, 0
                to = n % capacity or capacity
                while at < n:
                    row.append(i)
                    piece.append(k)
                    start.append(at)
                    length.append(to - at)
                    crc.append(zlib.crc32(data[4 * at : 4 * to]))
                    at, to, k = to, to + capacity, k + 1
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())], [batch.schema.names[0], "piece", "start", "length", "ids_crc32"])

    return run


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize whole texts, each closed with `end_id`, and cut those above `capacity` tokens.

    Only the first piece of a cut text may be shorter than `capacity`. Returns one row per
    piece: (id_col, piece, start, length, ids_crc32), start being the tokens of the text before it
    and the checksum that of the ids as little-endian 32-bit numbers. Null texts are empty.
    """
    rows = docs.select(id_col, F.col(text_col).alias("text"))
    kind = rows.schema[0].dataType.simpleString()
    return rows.mapInArrow(_pieces(share_file(docs.sparkSession, tokenizer), capacity, end_id),
                           f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(items: np.ndarray, capacities: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Bin of every item; `items` has one column for each resource.

    Items go from the largest first resource to the smallest. Each goes to the bin that can
    take it under every capacity and whose weighted norm of what then remains, each resource
    as a share of its capacity, is least; if there is none, to a new bin. An item above a
    capacity has a bin of its own.
    """
    need = items / capacities
    bins = np.empty(len(items), np.int64)
    order = np.argsort(-need[:, 0], kind="stable")
    smallest = need[:, 0].min() if len(items) else 0
    left, names = np.empty((len(items), items.shape[1])), np.empty(len(items), np.int64)
    n_open, n_bins = 0, 0
    for step, i in enumerate(order.tolist()):
        if step % 512 == 0:  # forget bins that no item fits any more
            fits = left[:n_open, 0] >= smallest - 1e-12
            k = int(fits.sum())
            left[:k], names[:k], n_open = left[:n_open][fits], names[:n_open][fits], k
        rest = left[:n_open] - need[i]
        norm = np.where((rest >= -1e-12).all(axis=1), (rest * rest) @ weights, np.inf)
        at = int(norm.argmin()) if n_open else -1
        if at >= 0 and norm[at] < np.inf:
            left[at] = rest[at]
            bins[i] = names[at]
        else:
            left[n_open], names[n_open], bins[i] = 1 - need[i], n_bins, n_bins
            n_open, n_bins = n_open + 1, n_bins + 1
    return bins


def _pack(capacity: int, max_documents: int, max_attention: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("length", "descending"), ("row", "ascending")])
        length = table["length"].to_numpy()
        items = np.c_[length, np.ones(len(length)), length.astype(float) ** 2]
        # A bin's tokens count most; the other two break near ties towards even use.
        bins = best_fit(items, np.array([capacity, max_documents, max_attention], float), np.array([1.0, 0.01, 0.01]))
        order = np.argsort(bins, kind="stable")
        ends = np.cumsum(length[order])
        first = np.flatnonzero(np.diff(bins[order], prepend=-1))
        before = (ends - length[order])[first]
        offset = np.empty(len(bins), np.int64)
        offset[order] = ends - length[order] - np.repeat(before, np.diff(np.append(first, len(bins))))
        group = table["group"].to_numpy().astype(np.int64)
        return table.drop_columns(["group", "row"]).append_column("sequence_id", pa.array((group << 32) + bins)).append_column("offset", pa.array(offset))

    return run


def pack_sequences(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, max_documents: int = 1024,
                   max_attention: float | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pack documents into as few sequences of at most `capacity` tokens as best fit finds.

    A sequence has three capacities: tokens, pieces, and attention cost (the sum of squared
    piece lengths, `capacity` squared unless given). Pieces are those of `token_pieces`. They
    are dealt at random into groups of about `GROUP_PIECES`, which tasks pack on their own; a
    group wastes at most a few sequences in thousands. Returns the pieces with sequence_id and
    offset, their place there, without gaps from 0. Every row of `docs`, repeated or empty,
    has its piece.
    """
    rows = F.monotonically_increasing_id()
    pieces = saved(token_pieces(docs, tokenizer, capacity, end_id, id_col, text_col).withColumn("row", rows), "pieces")
    groups = F.lit(max(1, round(pieces.count() / GROUP_PIECES)))
    kind = pieces.schema[0].dataType.simpleString()
    return pieces.withColumn("group", F.pmod(F.xxhash64("row"), groups)).groupBy("group").applyInArrow(
        _pack(capacity, max_documents, max_attention or float(capacity) ** 2),
        f"`{id_col}` {kind}, piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint")

"""Byte-level BPE with `tiktoken` and a local rank file: texts to token ids and back.

Ids are kept packed, as little-endian unsigned 32-bit numbers in one binary column, which
costs four bytes a token and needs no unpacking to be hashed, stored or decoded.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerline.llm.tokens import PIECES, share_file

# Every piece begins at a space that follows a non-space, so a text may be cut there.
_BORDER = re.compile(r"(?<=\S) ")
LONG_TEXT = 1 << 18


def load(path: str):
    """The encoding of a rank file: one base64 token and its rank per line."""
    import tiktoken

    with open(path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in f if line.strip())}
    return tiktoken.Encoding("ranks", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})


def parts(text: str, size: int = LONG_TEXT) -> Iterator[str]:
    """A long text in parts of about `size` characters that tokenize on their own.

    A part ends at the first safe border after `size` characters, however far that is.
    """
    at = 0
    while len(text) - at > size:
        border = _BORDER.search(text, at + size)
        if not border:
            break
        yield text[at : border.start()]
        at = border.start()
    yield text[at:]


def packed_ids(encoding, text: str | None) -> bytes:
    """The ids of a whole text; none for null."""
    return b"".join(np.array(encoding.encode_ordinary(part), "<u4").tobytes() for part in parts(text or ""))


def unpacked(ids: bytes | None) -> list[int]:
    """Packed ids as a list of numbers."""
    return np.frombuffer(ids or b"", "<u4").tolist()


def _convert(df: DataFrame, ranks: str, source: str, target: str, keep: list[str], convert) -> DataFrame:
    """Rows of `df` with the columns `keep` and, as binary `target`, what `convert` makes of `source`."""
    name = share_file(df.sparkSession, ranks)
    schema = T.StructType([*(df.schema[c] for c in keep), T.StructField(target, T.BinaryType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load(SparkFiles.get(name))
        for batch in batches:
            made = pa.array([convert(encoding, value.as_py()) for value in batch.column(len(keep))], pa.binary())
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], made], [*keep, target])

    return df.select(*keep, source).mapInArrow(run, schema)


def encode_texts(docs: DataFrame, ranks: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Packed token ids of every text: (id_col, ids), one row per row of `docs`.

    `ranks` is a rank file (.tiktoken). No special tokens are added, and their strings in a
    text are ordinary text. A null or empty text has no ids. Very long texts are encoded in
    parts that give the same ids as the whole. Other columns of `docs` don't matter.
    """
    return _convert(docs, ranks, text_col, "ids", [id_col], packed_ids)


def decode_ids(encoded: DataFrame, ranks: str, ids_col: str = "ids") -> DataFrame:
    """The rows of `encoded` with a binary column `bytes`: what the packed ids stand for.

    A token may hold part of a character only, so the result is bytes, not text; the ids of a
    whole text give back its UTF-8 bytes.
    """
    keep = [c for c in encoded.columns if c != "bytes"]
    return _convert(encoded, ranks, ids_col, "bytes", keep, lambda encoding, ids: encoding.decode_bytes(unpacked(ids)))

"""Token ids of whole texts from a public tokenizer file, and a cache of token counts."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.common import span_hashes, text_bytes
from ledgerline.storage import has_files


def share_file(spark: SparkSession, path: str) -> str:
    """Send a tokenizer file (a few megabytes) to every executor; returns its name there."""
    spark.sparkContext.addFile(path)
    return path.rstrip("/").rsplit("/", 1)[-1]


# How byte-level tokenizers cut a text into pieces before merging.
PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_names() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable bytes stand for themselves; the others follow in order from code point 256.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


def is_plain_byte_bpe(made: dict) -> bool:
    """True for a tokenizer file that merges bytes in the order of its ids and does nothing else."""
    split, model = made.get("pre_tokenizer") or {}, made["model"]
    if made.get("normalizer") or split.get("type") != "ByteLevel" or not split.get("use_regex") or split.get("add_prefix_space"):
        return False
    if model.get("type") != "BPE" or model.get("dropout") or model.get("ignore_merges"):
        return False
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    return merged == sorted(merged)


class ByteBpe:
    """Token ids of a plain byte-level BPE tokenizer (.json), without added special tokens.

    The ids are those of the `tokenizers` library; its vocabulary runs in `tiktoken`, whose
    merging is several times faster. Such a tokenizer starts a new piece at every space that
    stands before a non-space, so a text is the sum of its parts from one space to the next.
    Over a few megabytes of texts every distinct part is merged once, and array operations
    put the texts together. Texts with two spaces in a row, where a run of white space could
    reach over a border, are encoded whole; those that name a special token are left to
    `tokenizers`.
    """

    CHUNK_BYTES = 8 << 20

    def __init__(self, path: str):
        import tiktoken
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        names = _byte_names()
        ranks = {bytes(names[c] for c in token): i for token, i in self.tokenizer.get_vocab(with_added_tokens=False).items() if token not in self.special}
        self.merge = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        self.lengths[list(ranks.values())] = [len(token) for token in ranks]

    def encode(self, text: str) -> np.ndarray:
        """The ids of one text, on their own."""
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        return np.array(self.merge(text), "<u4")

    def ids(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of every text, as unsigned 32-bit numbers; none for null."""
        data, offsets = text_bytes(texts)
        row, n = 0, len(offsets) - 1
        while row < n:
            to = max(row + 1, int(np.searchsorted(offsets, offsets[row] + self.CHUNK_BYTES, "right")) - 1)
            yield from self._chunk(data[offsets[row] : offsets[to]], offsets[row : to + 1] - offsets[row])
            row = to

    def _chunk(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[np.ndarray]:
        if not len(data):
            yield from (np.empty(0, "<u4") for _ in offsets[1:])
            return
        space = data == 32
        twice = np.flatnonzero(space[1:] & space[:-1])
        alone = set((np.searchsorted(offsets, twice, "right") - 1).tolist())
        raw = data.tobytes()
        for s in self.special:
            at = raw.find(s.encode())
            while at >= 0:
                alone.add(int(np.searchsorted(offsets, at, "right")) - 1)
                at = raw.find(s.encode(), at + 1)
        first = space
        first[offsets[:-1][np.diff(offsets) > 0]] = True
        start = np.flatnonzero(first)
        end = np.append(start[1:], len(data))
        _, where, part = np.unique(span_hashes(data, start), return_index=True, return_inverse=True)
        # Parts that begin with a space keep their borders when they stand in a row.
        apart = data[start[where]] != 32
        size = (end - start)[where[~apart]]
        ends = np.cumsum(size)
        joined = data[np.arange(size.sum()) + np.repeat(start[where[~apart]] - ends + size, size)].tobytes()
        ids = [np.array(self.merge(joined.decode()), "<u4")]
        cuts = np.searchsorted(np.cumsum(self.lengths[ids[0]]), ends) + 1
        count = np.empty(len(where), np.int64)
        count[~apart] = np.diff(cuts, prepend=0)
        place = np.empty(len(where), np.int64)
        place[~apart] = cuts - count[~apart]
        total = len(ids[0])
        for i in np.flatnonzero(apart).tolist():
            ids.append(self.encode(raw[start[where[i]] : end[where[i]]].decode()))
            count[i], place[i] = len(ids[-1]), total
            total += count[i]
        ids = np.concatenate(ids)
        lengths = count[part]
        ends = np.cumsum(lengths)
        out = ids[np.arange(ends[-1]) + np.repeat(place[part] - ends + lengths, lengths)]
        cuts = np.concatenate([[0], ends])[np.searchsorted(start, offsets)].tolist()
        for i in range(len(offsets) - 1):
            yield self.encode(raw[offsets[i] : offsets[i + 1]].decode()) if i in alone else out[cuts[i] : cuts[i + 1]]


def _counter(name: str):
    """Function from texts to their numbers of tokens, for a .json or .model tokenizer file."""
    path = SparkFiles.get(name)
    if name.endswith(".model"):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        return lambda texts: [len(model.encode(t or "", num_threads=1)) for t in texts.to_pylist()]
    with open(path, encoding="utf-8") as f:
        plain = is_plain_byte_bpe(json.load(f))
    if plain:
        bpe = ByteBpe(path)
        return lambda texts: [len(ids) for ids in bpe.ids(texts)]
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda texts: [len(tokenizer.encode(t or "", add_special_tokens=False).ids) for t in texts.to_pylist()]


def _count_rows(name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = _counter(name)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("digest"), pa.array(count(batch.column("text")), pa.int64())], ["digest", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, tokenizer: str, cache: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Number of tokens of every text, encoding only texts that the cache lacks.

    `tokenizer` is a tokenizer file (.json or .model); `cache` a folder that this function
    creates and appends to, with one row per text digest and digest of the tokenizer file, so a new
    tokenizer version never meets old counts. Of texts that are equal (null counts as
    empty) one is encoded. Runs that append at the same time may both store a count; readers
    take one. Returns (id_col, n_bytes, n_tokens), one row per row of `docs`.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as f:
        version = hashlib.sha256(f.read()).hexdigest()
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    keys = rows.select("id", F.octet_length("text").cast("bigint").alias("n_bytes"), F.unhex(F.sha2("text", 256)).alias("digest"))
    stored = lambda: spark.read.schema("digest binary, n_tokens bigint, tokenizer string").parquet(cache).where(F.col("tokenizer") == version)
    missing = keys.groupBy("digest").agg(F.min("id").alias("id"))
    if has_files(spark, cache):
        missing = missing.join(stored(), "digest", "left_anti")
    # One document of each missing digest; a hash join reads the texts without sorting them.
    texts = rows.join(missing.hint("shuffle_hash"), "id").where(F.unhex(F.sha2("text", 256)) == F.col("digest"))
    nameless = rows.where("id is null").join(missing.where("id is null").drop("id"), F.unhex(F.sha2("text", 256)) == F.col("digest"))
    counted = texts.select("digest", "text").unionByName(nameless.select("digest", "text")).mapInArrow(
        _count_rows(share_file(spark, tokenizer)), "digest binary, n_tokens bigint")
    counted.withColumn("tokenizer", F.lit(version)).write.mode("append").partitionBy("tokenizer").parquet(cache)
    counts = stored().groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))
    return keys.join(counts, "digest").select(F.col("id").alias(id_col), "n_bytes", "n_tokens")

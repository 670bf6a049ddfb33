"""Phrases whose words stand together more often than chance, counted in stripes.

A stripe belongs to a phrase and counts the words that follow it. Tasks build stripes over
megabytes of text at a time; equal stripes are then merged word by word. A merged
stripe gives the counts of all phrases one word longer, which are also what scores need of
the parts of longer phrases, and what tells which phrases longer ones cover.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import mix, saved, span_hashes, text_bytes

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ENDS_PIECE = np.zeros(256, bool)
_ENDS_PIECE[[*b".,;:!?\n\v\f\r"]] = True
_IN_WORD = ~_ENDS_PIECE
_IN_WORD[[*b" \t"]] = False

WINDOW_BYTES = 8 << 20
# Stripes of very frequent words are merged in so many parts.
SECTIONS = 64
FREQUENT_SHARE = 1000
# 2^27 bits (16 MB) tell apart some ten million frequent phrases.
FILTER_BITS = 27
STRIPES = "lang string, prefix string, section int, next array<string>, n array<bigint>"


def _windows(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int]]:
    """Cut the bytes of several texts into windows, at ends of texts or pieces only."""
    breaks = np.union1d(offsets, np.flatnonzero(_ENDS_PIECE[data]))
    start, end = 0, len(data)
    while start < end:
        i = int(np.searchsorted(breaks, start + WINDOW_BYTES, "right")) - 1
        stop = int(breaks[i] if breaks[i] > start else breaks[i + 1])
        yield start, stop
        start = stop


def _combined(h: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix(h * np.uint64(31) + words)


def _bits(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)


def _hash_each(words: pa.Array) -> np.ndarray:
    """A hash of every string of an array."""
    data, offsets = text_bytes(words)
    filled = np.diff(offsets) > 0
    out = np.zeros(len(words), np.uint64)
    if filled.any():
        out[filled] = span_hashes(data[: offsets[-1]], offsets[:-1][filled])
    return out


def _filter_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter's bit for each phrase; all phrases have equally many words."""
    for batch in batches:
        if batch.num_rows:
            words = pc.split_pattern(batch.column("phrase"), " ")
            each = _hash_each(words.flatten()).reshape(batch.num_rows, -1)
            h = _hash_each(batch.column("lang"))
            for i in range(each.shape[1]):
                h = _combined(h, each[:, i])
            yield pa.RecordBatch.from_arrays([pa.array(_bits(h))], ["bit"])


def _phrase_filter(phrases: DataFrame) -> np.ndarray:
    """A bit field of fixed size, set for every phrase of a table of (lang, phrase).

    With very many phrases more bits are set than needed: then more stripes are built, and
    results stay the same.
    """
    at = F.col("bit") + 1
    parts = phrases.select("lang", "phrase").mapInArrow(_filter_places, "bit bigint").groupBy(F.bitmap_bucket_number(at).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(at)).alias("bits")).collect()
    field = np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    for part, bits in parts:
        field[(part - 1) * len(bits) : part * len(bits)] = np.frombuffer(bits, np.uint8)
    return field


def _stripes(data: np.ndarray, offsets: np.ndarray, lang_of: np.ndarray, langs: pa.Array, length: int, field: np.ndarray | None, frequent: pa.Array) -> Iterator[pa.RecordBatch]:
    """Stripes of all phrases of `length` words in one window of texts that pass the filter."""
    inside = _IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = offsets[:-1][offsets[:-1] < len(data)]
    begins[cuts] = inside[cuts]
    start = np.flatnonzero(begins)
    if not len(start):
        return
    letters = data[inside]
    bounds = np.append(np.cumsum(inside)[start] - 1, len(letters))
    words = pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(letters)).dictionary_encode()
    known, code = words.dictionary.cast(pa.string()), words.indices.to_numpy().astype(np.int64)
    size, hashes = len(known), _hash_each(known)
    text = np.searchsorted(offsets, start, "right") - 1
    piece = np.cumsum(_ENDS_PIECE[data])[start]
    lang = lang_of[text]
    # How many words follow in the same piece, as far as it matters.
    ends = np.flatnonzero(np.append((np.diff(text) > 0) | (np.diff(piece) > 0), True))
    rest = ends[np.searchsorted(ends, np.arange(len(code)))] - np.arange(len(code))
    at = np.arange(len(code))
    if length:
        at = np.flatnonzero(rest >= length - 1)
        h = _hash_each(langs)[lang[at]]
        for i in range(length):
            h = _combined(h, hashes[code[at + i]])
        bit = _bits(h)
        passed = (field[bit >> 3] >> (bit & 7).astype(np.uint8)) & 1 == 1
        at = at[passed]
        # A longer phrase is frequent only if its last words are too.
        frequent_at = np.zeros(len(code) + 1, bool)
        frequent_at[at] = True
        at = at[(rest[at] >= length) & frequent_at[at + 1]]
        if not len(at):
            return
    phrase, first = lang[at], None
    for i in range(length):
        phrase = np.unique(phrase * size + code[at + i], return_inverse=True)[1]
    _, first, phrase = np.unique(phrase, return_index=True, return_inverse=True)
    first = at[first]
    keys, n = np.unique(phrase * size + code[at + length], return_counts=True)
    owner, word = keys // size, keys % size
    hot, spelled = np.ones(len(first), bool), pa.repeat(pa.scalar("", pa.string()), len(first))
    is_hot = pc.is_in(known, value_set=frequent).to_numpy(zero_copy_only=False)
    for i in range(length):
        hot &= is_hot[code[first + i]]
        part = known.take(pa.array(code[first + i]))
        spelled = pc.binary_join_element_wise(spelled, part, " ") if i else part
    section = np.where(hot[owner], 1 + (hashes[word] % np.uint64(SECTIONS)).astype(np.int64), 0)
    stripe = owner * (SECTIONS + 1) + section
    order = np.argsort(stripe, kind="stable")
    new = np.flatnonzero(np.diff(stripe[order], prepend=-1))
    owner, cuts = owner[order][new], pa.array(np.append(new, len(order)), pa.int32())
    following = known.take(pa.array(word[order]))
    yield pa.RecordBatch.from_arrays(
        [langs.take(pa.array(lang[first][owner])), spelled.take(pa.array(owner)), pa.array(section[order][new], pa.int32()),
         pa.ListArray.from_arrays(cuts, following), pa.ListArray.from_arrays(cuts, pa.array(n[order], pa.int64()))],
        ["lang", "prefix", "section", "next", "n"])


def _count_stripes(length: int, field, frequent: list[str]):
    """Task that builds the stripes of all phrases of `length` words that are in the broadcast `field`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, hot = field.value if length else None, pa.array(frequent, pa.string())
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            data, offsets = text_bytes(batch.column("text"))
            data, offsets = _LOWER[data[offsets[0] : offsets[-1]]], offsets - offsets[0]
            for start, stop in _windows(data, offsets):
                some = slice(int(np.searchsorted(offsets, start, "right")) - 1, int(np.searchsorted(offsets, stop)) + 1)
                yield from _stripes(data[start:stop], np.clip(offsets[some] - start, 0, stop - start),
                                    langs.indices.to_numpy()[some.start : some.stop - 1].astype(np.int64), langs.dictionary, length, bits, hot)

    return run


def _longer(stripes: DataFrame) -> DataFrame:
    """The frequent phrases one word longer than the prefixes of merged stripes, with their counts."""
    e = stripes.select("lang", "prefix", F.explode("longer").alias("e"))
    return e.select("lang", F.when(F.col("prefix") == "", F.col("e.next")).otherwise(F.concat_ws(" ", "prefix", "e.next")).alias("phrase"), F.col("e.n").alias("a"))


def merged_stripes(docs: DataFrame, max_words: int = 3, min_count: int = 10, lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The stripes of all phrases of fewer than `max_words` words that something follows `min_count` times.

    Returns (lang, prefix, total, longer): `longer` holds (next, n) for next words that follow at
    least `min_count` times. A phrase of very frequent words has its stripe in several rows,
    by next word. The totals of the empty phrase add up to the number of all words.

    The texts are read once for each length, the empty phrase first. A phrase can only be
    frequent if its first and its last words are, so all others stay out of the next
    stripes, which keeps the shuffle small; a bit field of fixed size tells tasks which.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.coalesce(text_col, F.lit("")).alias("text"))
    levels, field, frequent = [], None, []
    for length in range(max_words):
        # Both aggregates keep the partitions of this one shuffle.
        dealt = texts.mapInArrow(_count_stripes(length, field, frequent), STRIPES).repartition("lang", "prefix", "section")
        each = dealt.select("lang", "prefix", "section", F.explode(F.arrays_zip("next", "n")).alias("e"))
        each = each.groupBy("lang", "prefix", "section", F.col("e.next").alias("next")).agg(F.sum("e.n").alias("n"))
        longer = F.when(F.col("n") >= min_count, F.struct("next", "n"))
        merged = each.groupBy("lang", "prefix", "section").agg(F.sum("n").alias("total"), F.collect_list(longer).alias("longer"))
        levels.append(saved(merged.where((F.size("longer") > 0) | (F.col("prefix") == "")).drop("section"), "stripes"))
        if length + 1 < max_words:
            found = _longer(levels[-1])
            field = spark.sparkContext.broadcast(_phrase_filter(found))
        if length == 0:
            # At most one in FREQUENT_SHARE: words whose stripes are merged in parts.
            words = found.groupBy("phrase").agg(F.sum("a").alias("a"))
            least = levels[0].agg(F.sum("total")).first()[0] or 0
            frequent = [r["phrase"] for r in words.where(F.col("a") * FREQUENT_SHARE >= least).select("phrase").collect()]
    return reduce(DataFrame.unionByName, levels)


def _join(words, start, length):
    return F.array_join(F.slice(words, start, length), " ")


def collocations(docs: DataFrame, max_words: int = 3, min_count: int = 10, top: int = 2000, covered_percent: int = 50,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The `top` phrases of 2 to `max_words` words of each language whose words belong together.

    Texts are lower-cased (A-Z) and cut into pieces at `.,;:!?` and line ends, pieces into
    words at spaces and tabs. A phrase that occurs a >= `min_count` times is cut in two at
    the place where its score, floor(1000000 * a * a / (l * r)), is lowest; l and r count the
    two parts. Phrases are left out where a longer one contains them and occurs at least
    `covered_percent` as often. Returns (lang, rank, phrase, a, l, r, n, score), n being all
    words of the language. A null language is `und`; null and empty texts count nothing. Ties
    go by a, then by the phrase's bytes. All counts cover all texts and are exact.
    """
    stripes = merged_stripes(docs, max_words, min_count, lang_col, text_col)
    counted = saved(_longer(stripes), "phrases")
    words, size = F.split("phrase", " "), F.size(F.split("phrase", " "))
    phrases, counts = counted.where(size > 1), counted.where(size < max_words)
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda n: F.transform(F.sequence(F.lit(1), size - n + 1), lambda at: _join(words, at, n))))
    covering = phrases.where(size > 2).select("lang", F.explode(inner).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("most"))
    kept = phrases.join(covering, ["lang", "phrase"], "left").where(F.col("most").isNull() | (100 * F.col("most") < covered_percent * F.col("a")))
    cuts = kept.select("lang", "phrase", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k"))
    cuts = cuts.select("*", _join(words, F.lit(1), F.col("k")).alias("left"), _join(words, F.col("k") + 1, size).alias("right"))
    part = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("a").alias(name))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    # Products pass 64 bits, so they are decimals without a fraction.
    whole = lambda name: F.col(name).cast("decimal(19,0)")
    cuts = cuts.withColumn("above", F.lit(1000000) * whole("a") * whole("a")).withColumn("below", whole("l") * whole("r"))
    best = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("b"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = best.select("lang", "phrase", "a", "b.l", "b.r", "b.score").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.join(stripes.where("prefix = ''").groupBy("lang").agg(F.sum("total").alias("n")), "lang").select(
        "lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")

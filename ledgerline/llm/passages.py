"""Find passages that repeat across documents, allowing for edits, by collinear chaining.

1. Of every 16 consecutive runs of five words the one with the least hash is a seed, so
   texts that share a passage share its seeds. Seeds of one document only are dropped.
2. Every other occurrence of a seed is matched with the first: that in the document with
   the smallest id. That gives one match per occurrence, not one per pair.
3. A document's matches with the same first document are chained in order, gaps costing
   in proportion to their length; a Fenwick tree finds each match's best predecessor.
4. Both sides' words around a chain are aligned: along the chain's diagonals, changing at
   the best place between two, and outwards as long as words mostly agree.
5. A passage can be made of parts that each stand alone in other, earlier documents, which
   then are the first of all its seeds. So where seeds repeat closely and no passage was
   found, whole runs of the least length are matched, each with its own first document.
   This finds every verbatim passage.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import free_names, saved, windows, word_hashes

SEED_WORDS, SEED_WINDOW = 5, 16
GAP = 32  # a longer gap between matches ends a chain; in texts that agree it is at most SEED_WINDOW
MARGIN = 64  # words that are aligned beyond a chain's ends, and the grid on which spans are read
GAP_COST = 0.1
# A match tells of about as many new words as seeds are apart.
MATCH_GAIN = SEED_WINDOW / 2


def _thinned(at: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """The places `at` without most of equal seeds in a row, so that gaps stay within SEED_WINDOW.

    Where a text repeats one word, every place would be a seed, and the same.
    """
    same = seeds[1:] == seeds[:-1]
    inner = np.flatnonzero(same[1:] & same[:-1]) + 1
    if not len(inner):
        return at
    keep, places, last, before = np.ones(len(at), bool), at.tolist(), 0, -1
    for i in inner.tolist():
        if i != before + 1:
            last = places[i - 1]
        if places[i + 1] - last <= SEED_WINDOW:
            keep[i] = False
        else:
            last = places[i]
        before = i
    return at[keep]


def _seeds(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, seeds = [], [], []
            for i, words in word_hashes(batch.column("text")):
                if len(words) >= max(min_words, SEED_WORDS + SEED_WINDOW):
                    h = windows(words, SEED_WORDS)
                    least = np.lib.stride_tricks.sliding_window_view(h, SEED_WINDOW).argmin(axis=1)
                    at = np.unique(least + np.arange(len(least)))
                    at = _thinned(at, h[at])
                    rows.append(np.full(len(at), i))
                    places.append(at)
                    seeds.append(h[at])
            if rows:
                ids = batch.column("id").take(pa.array(np.concatenate(rows)))
                yield pa.RecordBatch.from_arrays(
                    [ids, pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(seeds).view(np.int64))], ["id", "at", "seed"])

    return run


def chains(at: list[int], other: list[int]) -> list[list[int]]:
    """Split matches (at[i], other[i]) into chains that rise on both sides, best first.

    A chain's worth is a gain per match less the cost of the gaps on both sides. The matches come
    in order of `at`. The tree holds, for every place in the order of `other`, the best worth
    of a chain that ends there, with the gap costs counted from the texts' start.
    """
    n = len(at)
    order = sorted(range(n), key=lambda i: (other[i], -i))
    rank = [0] * n
    for r, i in enumerate(order):
        rank[i] = r + 1
    tree: list[tuple[float, int]] = [(-1e18, -1)] * (n + 1)
    worth, before = [0.0] * n, [-1] * n
    waiting: list[int] = []
    for i in range(n):
        if waiting and at[waiting[-1]] < at[i]:  # matches at the same place can't follow each other
            for j in waiting:
                entry, r = (worth[j] + GAP_COST * (at[j] + other[j]), j), rank[j]
                while r <= n:
                    if entry[0] > tree[r][0]:
                        tree[r] = entry
                    r += r & -r
            waiting = []
        best, r = (-1e18, -1), rank[i]
        while r:
            if tree[r][0] > best[0]:
                best = tree[r]
            r -= r & -r
        gain = best[0] - GAP_COST * (at[i] + other[i])
        j = best[1]
        if gain > 0 and other[j] < other[i] and at[i] - at[j] <= GAP and other[i] - other[j] <= GAP:
            worth[i], before[i] = MATCH_GAIN + gain, j
        else:
            worth[i] = MATCH_GAIN
        waiting.append(i)
    out, used = [], [False] * n
    for i in sorted(range(n), key=lambda i: -worth[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            out.append(chain[::-1])
    return out


def _document_chains(matches: list[dict]) -> list[tuple[int, list[int], list[int], bool]]:
    """Chains (first_id, at, first_at, covered) of a document's matches with all first documents.

    The chain with the most matches comes first. Where its matches follow each other as
    closely as seeds do, the texts seem to agree, and matches there with other documents would
    tell of the same passage again. Chains that lose matches so are also given whole, marked as
    covered: they count where the chain above them turns out to be no passage.
    """
    by_first: dict[int, list[tuple[int, int]]] = {}
    for m in matches:
        by_first.setdefault(m["first_id"], []).append((m["at"], m["first_at"]))
    found = []
    for first, places in by_first.items():
        at, other = map(list, zip(*places))
        found += [(first, [at[i] for i in chain], [other[i] for i in chain]) for chain in chains(at, other)]
    found.sort(key=lambda c: (-len(c[1]), c[0]))
    covered = bytearray(max(m["at"] for m in matches) + 1)
    out = []
    for first, at, other in found:
        new = [i for i, x in enumerate(at) if not covered[x]]
        if not new or new[-1] + 1 - new[0] < len(at):
            out.append((first, at, other, True))
        if new:
            # The chain stays whole between the first and the last match that is new.
            low, high = new[0], new[-1] + 1
            out.append((first, at[low:high], other[low:high], False))
            for x, y in zip(at, at[1:]):
                if y - x <= SEED_WINDOW:
                    covered[x : y + 1] = b"\1" * (y + 1 - x)
    return out


def _chain_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, firsts, a, b, under = [], [], [], [], []
        for i, matches in enumerate(batch.column("matches").to_pylist()):
            for first, at, other, covered in _document_chains(matches):
                rows.append(i)
                firsts.append(first)
                a.append(at)
                b.append(other)
                under.append(covered)
        grid = lambda low, high: (pa.array([max(0, x - MARGIN) // MARGIN * MARGIN for x in low], pa.int32()),
                                  pa.array([(x + 2 * MARGIN) // MARGIN * MARGIN for x in high], pa.int32()))
        take = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(take), pa.array(firsts, pa.int64()), pa.array(a, pa.list_(pa.int32())), pa.array(b, pa.list_(pa.int32())),
             *grid([x[0] for x in a], [x[-1] for x in a]), *grid([x[0] for x in b], [x[-1] for x in b]), pa.array(under, pa.bool_())],
            ["id", "first_id", "at", "first_at", "low", "high", "first_low", "first_high", "covered"])


def _span_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words, as 32-bit hashes, of the spans wanted of each document."""
    for batch in batches:
        spans = batch.column("spans").to_pylist()
        rows, low, high, words = [], [], [], []
        for i, hashes in word_hashes(batch.column("text")):
            short = (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
            for s in spans[i]:
                rows.append(i)
                low.append(s["low"])
                high.append(s["high"])
                words.append(short[s["low"] : s["high"]])
        yield pa.RecordBatch.from_arrays(
            [batch.column("id").take(pa.array(rows, pa.int64())), pa.array(low, pa.int32()), pa.array(high, pa.int32()), pa.array(words, pa.list_(pa.int32()))],
            ["id", "low", "high", "words"])


def _outwards(equal: np.ndarray) -> int:
    """How far words keep agreeing, a word that differs cancelling two that agree."""
    if not len(equal):
        return 0
    score = np.cumsum(np.where(equal, 1, -2))
    best = int(score.argmax())
    return best + 1 if score[best] > 0 else 0


def align(a: np.ndarray, b: np.ndarray, at: np.ndarray, other: np.ndarray) -> tuple[int, int, int, int, int]:
    """Align the words a and b along matches of SEED_WORDS words at (at[i], other[i]).

    Returns (start, end, other start, other end, words that agree).
    """
    shift = other - at
    turns = np.flatnonzero(np.diff(shift)) + 1
    firsts, lasts = np.concatenate([[0], turns]), np.concatenate([turns, [len(at)]]) - 1
    x, agree = int(at[0]), 0
    back = min(x, x + int(shift[0]))
    d = int(shift[0])
    left = _outwards((a[x - back : x] == b[x - back + d : x + d])[::-1])
    agree += int((a[x - left : x] == b[x - left + d : x + d]).sum())
    start = x - left
    for k, (i, j) in enumerate(zip(firsts.tolist(), lasts.tolist())):
        d, to = int(shift[i]), int(at[j]) + SEED_WORDS
        agree += int((a[x:to] == b[x + d : to + d]).sum())
        x = max(x, to)
        if k + 1 < len(firsts):
            # Between two diagonals: leave the first where the agreeing words are most.
            d2, stop = int(shift[j + 1]), int(at[j + 1])
            if stop > x:
                one = np.concatenate([[0], np.cumsum(a[x:stop] == b[x + d : stop + d])]) if stop + d <= len(b) else np.zeros(stop - x + 1, int)
                two = np.cumsum((a[x:stop] == b[x + d2 : stop + d2])[::-1])[::-1] if x + d2 >= 0 else np.zeros(stop - x, int)
                agree += int((one + np.append(two, 0)).max())
                x = stop
    ahead = min(len(a) - x, len(b) - x - d)
    right = _outwards(a[x : x + ahead] == b[x + d : x + d + ahead]) if ahead > 0 else 0
    agree += int((a[x : x + right] == b[x + d : x + d + right]).sum())
    return start, x + right, start + int(shift[0]), x + right + d, agree


def _passage_rows(min_words: int, similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            c = {name: batch.column(name) for name in batch.schema.names}
            rows, found = [], []
            low, first_low = c["low"].to_numpy(), c["first_low"].to_numpy()
            for i in range(batch.num_rows):
                a, b, at, other = (np.asarray(c[k][i].values) for k in ("words", "first_words", "at", "first_at"))
                s, e, fs, fe, agree = align(a, b, at - low[i], other - first_low[i])
                if e - s >= min_words and agree >= similarity * max(e - s, fe - fs):
                    rows.append(i)
                    found.append((s + low[i], e + low[i], fs + first_low[i], fe + first_low[i], agree / max(e - s, fe - fs)))
            take = pa.array(rows, pa.int64())
            cols = list(zip(*found)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [c["id"].take(take), *(pa.array(x, pa.int64()) for x in cols[:2]), c["first_id"].take(take), *(pa.array(x, pa.int64()) for x in cols[2:4]),
                 pa.array(cols[4], pa.float64())], ["id", "start", "end", "first_id", "first_start", "first_end", "similarity"])

    return run


def _aligned(rows: DataFrame, chained: DataFrame, min_words: int, similarity: float) -> DataFrame:
    """The passages around chains that are long and similar enough."""
    spans = chained.select("id", "low", "high").unionByName(chained.select(F.col("first_id").alias("id"), F.col("first_low").alias("low"), F.col("first_high").alias("high")))
    wanted = spans.distinct().groupBy("id").agg(F.collect_list(F.struct("low", "high")).alias("spans"))
    words = saved(rows.join(wanted.hint("merge"), "id").mapInArrow(_span_words, "id bigint, low int, high int, words array<int>").dropDuplicates(["id", "low", "high"]), "span-words")
    both = chained.join(words.toDF("first_id", "first_low", "first_high", "first_words"), ["first_id", "first_low", "first_high"]).join(words, ["id", "low", "high"])
    kind = "id bigint, start bigint, end bigint, first_id bigint, first_start bigint, first_end bigint, similarity double"
    return saved(both.mapInArrow(_passage_rows(min_words, similarity), kind).distinct(), "passages")


def _outside(df: DataFrame, found: DataFrame, start: Column, end: Column) -> DataFrame:
    """Rows of `df` whose words from `start` to `end` are not all in one passage found."""
    known = found.select(F.col("id").alias("known"), F.col("start").alias("from"), F.col("end").alias("to"))
    return df.join(known, (F.col("id") == F.col("known")) & (F.col("from") <= start) & (F.col("to") >= end), "left_anti")


def _run_starts(at: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Where runs of `min_words` words can start, as (first, end), whose seeds are all among those at `at`.

    Such a run has a seed in every SEED_WINDOW places.
    """
    cuts = np.flatnonzero(np.diff(at) > SEED_WINDOW) + 1
    low = np.maximum(0, at[np.append(0, cuts)] - SEED_WINDOW + 1)
    high = at[np.append(cuts, len(at)) - 1] + SEED_WINDOW + SEED_WORDS - min_words
    return [(x, y) for x, y in zip(low.tolist(), high.tolist()) if x < y]


def _open_seeds(min_words: int):
    """Seeds of the runs that may stand in an earlier document and are in no passage found."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [np.empty(0, np.int64)]
            for hits, spans in zip(batch.column("hits"), batch.column("spans").to_pylist()):
                at, seeds = (hits.values.field(k).to_numpy() for k in ("at", "seed"))
                is_open = np.zeros(int(at[-1]) + SEED_WINDOW, bool)
                for low, high in _run_starts(at, min_words):
                    is_open[low:high] = True
                for s in spans or []:
                    is_open[s["start"] : s["end"] - min_words + 1] = False
                count = np.append(0, np.cumsum(is_open))
                out.append(seeds[count[at + 1] > count[np.maximum(0, at + SEED_WORDS - min_words)]])
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(out))], ["seed"])

    return run


def _run_hashes(min_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, places, hashes = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
            places_of = batch.column("places")
            for i, words in word_hashes(batch.column("text")):
                for low, high in _run_starts(places_of[i].values.to_numpy(), min_words):
                    part = words[low : high + min_words - 1]
                    if len(part) >= min_words:
                        hashes.append(windows(part, min_words))
                        places.append(low + np.arange(len(hashes[-1])))
                        rows.append(np.full(len(hashes[-1]), i))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(np.concatenate(rows))), pa.array(np.concatenate(places).astype(np.int32)), pa.array(np.concatenate(hashes).view(np.int64))],
                ["id", "at", "seed"])

    return run


def _repeated(seeds: DataFrame, label: str) -> DataFrame:
    """The seeds that several documents have, with the smallest id of these."""
    firsts = seeds.groupBy("seed").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id")).where("first_id < last_id").drop("last_id")
    return saved(seeds.join(firsts, "seed"), label)


def _with_first_place(hits: DataFrame) -> DataFrame:
    """Each later occurrence of a seed with the place of the first."""
    places = hits.where("id = first_id").groupBy("seed").agg(F.min("at").alias("first_at"))
    return hits.where("id <> first_id").join(places, "seed")


def _verbatim(rows: DataFrame, hits: DataFrame, found: DataFrame, min_words: int) -> DataFrame:
    """Passages that agree word for word with an earlier document's and are in none of `found`."""
    spans = found.groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("spans"))
    later = hits.where("id <> first_id").groupBy("id").agg(F.sort_array(F.collect_list(F.struct("at", "seed"))).alias("hits"))
    seeds = later.join(spans, "id", "left").mapInArrow(_open_seeds(min_words), "seed bigint").distinct()
    places = hits.join(seeds, "seed").groupBy("id").agg(F.sort_array(F.collect_list("at")).alias("places"))
    runs = saved(rows.join(places.hint("merge"), "id").mapInArrow(_run_hashes(min_words), "id bigint, at int, seed bigint").distinct(), "runs")
    # Runs that follow each other in both documents are one passage.
    in_both = Window.partitionBy("id", "first_id", F.col("first_at") - F.col("at")).orderBy("at")
    passages = (
        _with_first_place(_repeated(runs, "repeated-runs")).withColumn("passage", F.col("at") - F.row_number().over(in_both))
        .groupBy("id", "first_id", (F.col("first_at") - F.col("at")).alias("shift"), "passage").agg(F.min("at").alias("low"), F.max("at").alias("high"))
        .select("id", F.col("low").cast("bigint").alias("start"), (F.col("high") + min_words).cast("bigint").alias("end"), "first_id",
                (F.col("low") + F.col("shift")).cast("bigint").alias("first_start"), (F.col("high") + F.col("shift") + min_words).cast("bigint").alias("first_end"), F.lit(1.0).alias("similarity"))
    )
    return _outside(passages, found, F.col("start"), F.col("end"))


def repeated_passages(docs: DataFrame, min_words: int = 50, similarity: float = 0.8, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Passages of at least `min_words` words that an earlier document (a smaller id) has too.

    Words are runs of non-space characters with A-Z lower-cased, counted from 0. Returns
    (id_col, start_word, end_word, first_id, first_start, first_end, similarity): where the
    passage stands, end exclusive, where its first occurrence stands, and the share of words
    that agree, at least `similarity`. Passages of a document can overlap when their first
    occurrences are in several documents. Every passage that agrees word for word is found, if
    `min_words` is above 20; edited ones need seeds in common. Null, blank and short texts have none; rows with a
    null id take no part, and rows that repeat an id are one document.
    """
    rows = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    seeds = saved(rows.mapInArrow(_seeds(min_words), "id bigint, at int, seed bigint"), "seeds")
    hits = _repeated(seeds, "repeated-seeds")
    matches = _with_first_place(hits).groupBy("id").agg(F.sort_array(F.collect_list(F.struct("at", "first_at", "first_id"))).alias("matches"))
    kind = "id bigint, first_id bigint, at array<int>, first_at array<int>, low int, high int, first_low int, first_high int, covered boolean"
    chained = saved(matches.mapInArrow(_chain_rows, kind), "chains")
    found = _aligned(rows, chained.where("not covered"), min_words, similarity)
    left = _outside(chained.where("covered"), found, F.element_at("at", 1), F.element_at("at", -1) + SEED_WORDS)
    found = found.unionByName(_aligned(rows, saved(left, "covered-chains"), min_words, similarity))
    return found.unionByName(_verbatim(rows, hits, found, min_words)).toDF(id_col, "start_word", "end_word", "first_id", "first_start", "first_end", "similarity")


_WORDS = re.compile(r"[^\x20\x09-\x0D]+")


def _without(text: str, spans: list[dict]) -> str:
    """`text` without the words of the spans and the white space after them."""
    starts = [m.start() for m in _WORDS.finditer(text)] + [len(text)]
    out, at = [], 0
    for s in sorted(spans, key=lambda s: s["start_word"]):
        out.append(text[at : max(at, starts[s["start_word"]])])
        at = max(at, starts[s["end_word"]])
    return "".join(out) + text[at:]


def remove_passages(docs: DataFrame, passages: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`docs` without the given passages (columns start_word and end_word of `repeated_passages`).

    Documents without a passage stay as they are; one of which no word is left is dropped.
    """
    key, spans = free_names(docs, "passage_id", "passage_spans")
    cut = passages.groupBy(F.col(id_col).alias(key)).agg(F.collect_set(F.struct("start_word", "end_word")).alias(spans))
    marked = docs.join(cut.hint("merge"), F.col(id_col) == F.col(key), "left").drop(key)
    at = docs.columns.index(text_col)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, lists = batch.column(at), batch.column(batch.num_columns - 1)
            changed = np.flatnonzero(lists.is_valid().to_numpy(zero_copy_only=False)).tolist()
            keep = np.ones(batch.num_rows, bool)
            if changed:
                texts = texts.to_pylist()
                for i in changed:
                    texts[i] = _without(texts[i] or "", lists[i].as_py())
                    keep[i] = bool(texts[i].strip(" \t\n\v\f\r"))
                texts = pa.array(texts, batch.schema.field(at).type)
            cols = [texts if i == at else c for i, c in enumerate(batch.columns[:-1])]
            yield pa.RecordBatch.from_arrays(cols, batch.schema.names[:-1]).filter(pa.array(keep))

    return marked.mapInArrow(run, docs.schema)

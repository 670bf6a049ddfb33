"""Similarity join of documents on their word shingles, with prefix trees.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold.
The join is exact and never forms the pairs of a group of copies:

1. documents with equal sets become one class, so exact copies cost one row each;
2. classes that can link are gathered into families, by keys of which a linked pair has
   one in common. From 88 hundredths on, a set is cut by hash into more segments than a
   linked pair can have differing shingles, so it agrees on a segment for certain. Below
   that such segments would be so short that unrelated texts share them; there the keys are
   bands of minimum hashes, which miss a pair at the threshold with a chance of 1e-6 and
   more similar pairs less often still;
3. inside a family the sets, ordered from the most to the least frequent shingle, are
   stored in a prefix tree. Each set runs down the tree, the overlap with a shared prefix
   being counted once for all sets below it, and leaves a subtree when the shingles that
   remain cannot reach the threshold. Large families are cut into blocks, and each pair
   of blocks is a task of its own;
4. the links found (a spanning forest of each block) are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import free_names, mix, saved, windows, word_hashes
from ledgerline.llm.graph import components

# Set sizes are banded by powers of this ratio; pairs across a border meet in the lower band.
_BAND = 1.5
# A block of a family holds about so many sets, or so many shingles if the sets are large.
BLOCK_SETS, BLOCK_SHINGLES = 1000, 500_000


def _segment_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's segments; two sets that link have a key in common.

    With s = |x| + |y|, linked sets differ in at most s (100 - p) / (100 + p) shingles.
    There are at least `spare` + 1 more segments than that, so a linked pair agrees on
    more than `spare` segments. Segments of fewer than two shingles, which unrelated sets
    share by chance, give no key. A set with more than `spare` of them is cut anew by
    another hash as well, until a cut has no more. A pair meets at the first such cut of
    either set: the other was cut that way too, and one segment they agree on is large.
    """
    n = len(shingles)
    band = int(np.log(n) / np.log(_BAND) + 1e-9)
    bands = [band]
    if band and n * percent <= 100 * _BAND**band:
        bands.append(band - 1)  # a partner may be smaller and in the band below
    keys = []
    for b in bands:
        top = _BAND ** (b + 1)  # the smaller set of a pair that meets here is below this
        differ = int((top + top * 100 / percent) * (100 - percent) / (100 + percent)) + 1
        spare = 1 + differ // (40 if percent >= 90 else 12)  # above the share of small segments by chance
        count = differ + 1 + spare
        values, cut = shingles, 0
        while True:
            segment = ((values >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)  # rises with the hash
            size = np.bincount(segment.view(np.int64), minlength=count)
            sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(values + np.uint64(b + 1)))])
            total = np.diff(sums[np.concatenate([[0], np.cumsum(size)])])
            key = mix(total + mix(np.arange(count, dtype=np.uint64) * np.uint64(1009) + np.uint64(b) + np.uint64(cut << 40)))
            small = size < 2
            keys.append(key[~small])
            if small.sum() <= spare:
                break
            cut += 1
            values = np.sort(mix(shingles + np.uint64(cut)))
    return np.concatenate(keys)


def _band_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys from bands of minimum hashes; two sets at the threshold share one but for 1e-6."""
    share = percent / 100
    rows = max(1, round(np.log(0.25) / np.log(share)))
    bands = int(np.ceil(np.log(1e-6) / np.log(1 - share**rows)))
    factors = mix(np.arange(1, rows * bands + 1, dtype=np.uint64)) | np.uint64(1)
    least = np.full(len(factors), np.iinfo(np.uint64).max)
    for at in range(0, len(shingles), 1024):
        least = np.minimum(least, (shingles[at : at + 1024, None] * factors).min(axis=0))
    return mix(mix(least + factors).reshape(bands, rows).sum(axis=1, dtype=np.uint64))


def _keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    if len(shingles) * (100 - percent) < percent:
        return np.empty(0, np.uint64)  # one differing shingle is too many: it links with equal sets only
    return (_segment_keys if percent >= 88 else _band_keys)(shingles, percent)


def _sets(width: int, percent: int):
    """Batches of (id, text) to rows of (id, n_shingles, set_a, set_b, keys)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, a, b, keys = [], [], [], []
            for _, words in word_hashes(batch.column(1)):
                s = np.unique(windows(words, width))
                sizes.append(len(s))
                a.append(int(mix(s + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64)) if len(s) else None)
                b.append(int(mix(s + np.uint64(2)).sum(dtype=np.uint64).astype(np.int64)) if len(s) else None)
                keys.append(_keys(s, percent).view(np.int64) if len(s) else np.empty(0, np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(a, pa.int64()), pa.array(b, pa.int64()),
                 pa.array(keys, pa.list_(pa.int64()))], ["id", "n_shingles", "set_a", "set_b", "keys"])

    return run


def _full_sets(width: int):
    """Batches of (family, id, set_a, blocks, text) to the same with the shingles for the text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets, keep = [], []
            wanted = batch.column("set_a").to_pylist()
            for i, words in word_hashes(batch.column("text")):
                s = np.unique(windows(words, width))
                if len(s) and int(mix(s + np.uint64(1)).sum(dtype=np.uint64).astype(np.int64)) == wanted[i]:
                    sets.append(s.view(np.int64))
                    keep.append(i)
            rows = batch.select(["family", "id", "blocks"]).take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(sets, pa.list_(pa.int64()))], ["family", "id", "blocks", "shingles"])

    return run


class PrefixTree:
    """Ordered sets stored by shared prefixes, one node for each run that no set leaves.

    `sets` are increasing arrays of numbers below `n_values`. Nodes stand in order of depth,
    so a search works on one depth at a time.
    """

    def __init__(self, sets: list[np.ndarray], n_values: int):
        self.n_values = n_values
        order = sorted(range(len(sets)), key=lambda i: sets[i].tolist())
        runs, levels = [], []
        frontier = [(0, len(order), 0, -1)]  # sets order[lo:hi] agree on their first `depth` values
        self.ends: list[tuple[int, int]] = []  # (node, set) of every set that ends at a node
        node = 0
        while frontier:
            below, level = [], []
            for lo, hi, depth, parent in frontier:
                while lo < hi:
                    first = sets[order[lo]]
                    to = lo + 1
                    while to < hi and sets[order[to]][depth] == first[depth]:
                        to += 1
                    last = sets[order[to - 1]]
                    m = min(len(first), len(last))
                    differ = np.flatnonzero(first[depth:m] != last[depth:m])
                    end = depth + int(differ[0]) if len(differ) else m
                    lengths = [len(sets[order[i]]) for i in range(lo, to)]
                    level.append((parent, end, min(lengths), max(lengths)))
                    runs.append(first[depth:end])
                    at = lo
                    while at < to and len(sets[order[at]]) == end:
                        self.ends.append((node, order[at]))
                        at += 1
                    if at < to:
                        below.append((at, to, end, node))
                    node += 1
                    lo = to
            levels.append(np.array(level, np.int64))
            frontier = below
        self.levels = levels
        self.values = np.concatenate(runs)
        self.cuts = np.concatenate([[0], np.cumsum([len(r) for r in runs])])
        self.end_nodes, self.end_sets = map(np.array, zip(*self.ends))
        self.sizes = np.array([len(s) for s in sets])

    def search(self, query: np.ndarray, percent: int) -> np.ndarray:
        """Sets whose Jaccard similarity with `query` is at least `percent` hundredths."""
        has = np.zeros(self.n_values, bool)
        has[query] = True
        hits = np.concatenate([[0], np.cumsum(has[self.values])])
        hits = hits[self.cuts[1:]] - hits[self.cuts[:-1]]
        overlap = np.zeros(len(hits), np.int64)
        n, done = len(query), 0
        for level in self.levels:
            parent, depth, least, most = level.T
            here = slice(done, done + len(level))
            overlap[here] = hits[here] + (np.where(overlap[parent] < 0, -(1 << 40), overlap[parent]) if done else 0)
            # What can still be shared: the rest of the query, or of the longest set below.
            reach = np.minimum(np.minimum(n, most), overlap[here] + most - depth)
            lost = 100 * reach < percent * (n + np.maximum(least, reach) - reach)
            overlap[here][lost] = -(1 << 40)
            done += len(level)
            if lost.all():
                overlap[done:] = -(1 << 40)
                break
        shared = overlap[self.end_nodes]
        return self.end_sets[(shared >= 0) & (100 * shared >= percent * (n + self.sizes[self.end_sets] - shared))]


def _links(percent: int):
    """A group of (id, side, shingles), one or two blocks of a family, to its links.

    Links that close a circle are left out; every linked pair stays connected.
    """

    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        ids, side = table["id"].to_numpy(), table["side"].to_numpy()
        lists = table["shingles"].combine_chunks()
        flat, cuts = lists.flatten().to_numpy(), np.diff(lists.offsets.to_numpy())
        values, inverse, counts = np.unique(flat, return_inverse=True, return_counts=True)
        rank = np.empty(len(values), np.int64)
        rank[np.lexsort((values, -counts))] = np.arange(len(values))
        sets = [np.sort(x) for x in np.split(rank[inverse], np.cumsum(cuts)[:-1])]
        two = bool(side.any()) and not side.all()
        stored = [i for i in range(len(ids)) if not two or side[i] == 1]
        asking = [i for i in range(len(ids)) if not two or side[i] == 0]
        tree = PrefixTree([sets[i] for i in stored], len(values))
        root = list(range(len(ids)))

        def find(i: int) -> int:
            while root[i] != i:
                root[i] = root[root[i]]
                i = root[i]
            return i

        a, b = [], []
        for i in asking:
            for j in tree.search(sets[i], percent).tolist():
                x, y = find(i), find(stored[j])
                if x != y:
                    root[max(x, y)] = min(x, y)
                    a.append(ids[min(x, y)])
                    b.append(ids[max(x, y)])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def similar_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents that are linked by similar texts.

    Words are runs of non-space characters with A-Z lower-cased; a document's set holds its
    distinct runs of `width` words, or its whole text as one if it is shorter. Two documents
    link when 100 |x and y| >= `percent` |x or y|. Returns one row per row of `docs`:
    (id_col, n_shingles, component_id), the smallest id reachable by links, itself included.
    A null or blank text has an empty set and links with nothing. Repeated rows are copies
    of each other; a row with a null id takes the component of its text's other copies.
    Ids are bigint; shingles are compared by 64-bit hashes.
    """
    if not 67 <= percent <= 100:
        raise ValueError("percent is from 67 to 100")
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text"))
    base = saved(rows.mapInArrow(_sets(width, percent), "id bigint, n_shingles bigint, set_a bigint, set_b bigint, keys array<bigint>"), "shingle-sets")
    classes = saved(base.where("n_shingles > 0").groupBy("set_a", "set_b").agg(F.min("id").alias("rep")).where("rep is not null"), "equal-sets")

    reps = base.join(classes.select(F.col("rep").alias("id"), "set_a", "set_b"), ["id", "set_a", "set_b"], "left_semi")
    keys = reps.select("id", F.explode("keys").alias("key"))
    shared = keys.select("id", F.min("id").over(Window.partitionBy("key")).alias("head")).where("id <> head")
    families = components(shared.select(F.col("head").alias("a"), F.col("id").alias("b")))
    members = saved(families.withColumnRenamed("component", "family").join(reps.select("id", "set_a", "n_shingles").distinct(), "id"), "families")
    blocks = members.groupBy("family").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    wanted = members.join(blocks, "family").select("family", "id", "set_a", "blocks")
    # The wanted ids grow with the corpus, so this join is a shuffle at every size.
    sets = (
        rows.join(wanted.hint("merge"), "id").select("family", "id", "set_a", "blocks", "text")
        .mapInArrow(_full_sets(width), "family bigint, id bigint, blocks int, shingles array<bigint>")
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .select("*", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("family", "id", "shingles", F.least("block", "other").alias("lower"), F.greatest("block", "other").alias("upper"),
                F.when(F.col("block") > F.col("other"), 1).otherwise(0).alias("side"))
    )
    links = saved(sets.groupBy("family", "lower", "upper").applyInArrow(_links(percent), "a bigint, b bigint"), "similar")
    found = components(links)
    labels = classes.join(found, classes["rep"] == found["id"], "left").select("set_a", "set_b", F.coalesce("component", "rep").alias("component"))
    return base.select("id", "n_shingles", "set_a", "set_b").join(labels, ["set_a", "set_b"], "left").select(
        F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))


def drop_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document of each group of `similar_documents`: the smallest id.

    Documents without words are in no group and stay; of rows that repeat an id one stays.
    Rows with a null id are in no group that could be told from them and stay.
    """
    (key,) = free_names(docs, "kept_id")
    groups = similar_documents(docs, id_col, text_col, width, percent)
    kept = groups.where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias(key)).distinct()
    named = docs.join(kept, F.col(id_col) == F.col(key), "left_semi").dropDuplicates([id_col])
    return named.unionByName(docs.where(F.col(id_col).isNull()))

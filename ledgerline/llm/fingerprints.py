"""Document fingerprints by one-permutation MinHash, with DataFrame functions only.

Every shingle is hashed once. The hash range is cut into bins, a bin keeps the least hash
that falls into it, and an empty bin copies a full one that its own random sequence of
bins reaches first (optimal densification), so that similar texts fill empty bins alike.
Of each bin the low-order byte is stored; the share of equal bytes, less what chance gives,
estimates the Jaccard similarity of the texts' shingle sets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import saved

BINS = 128
BITS = 8
PROBES = 16  # bins an empty bin looks at; so few are full if all are empty that it hashes them anew
EMPTY = "-"  # fingerprint of a text without words


def _let(value: Column, use) -> Column:
    """`use(value)`, with `value` computed once however often `use` refers to it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def fingerprint_of(text: Column, width: int = 5) -> Column:
    """Fingerprint of a text that is not null: a byte in hexadecimal for each bin."""
    shift = 64 - (BINS.bit_length() - 1)
    bin_of = lambda h: F.shiftrightunsigned(h, shift)

    def dense(bins: Column) -> Column:
        probes = lambda b: F.transform(F.sequence(F.lit(1), F.lit(PROBES)), lambda k: F.get(bins, F.pmod(F.xxhash64(b, k), F.lit(BINS)).cast("int")))
        reached = lambda b: F.get(F.filter(probes(b), lambda h: h.isNotNull()), F.lit(0))
        rehashed = lambda full, b: F.array_min(F.transform(full, lambda h: F.xxhash64(b, h)))
        return _let(F.filter(bins, lambda h: h.isNotNull()), lambda full: F.transform(
            bins, lambda h, b: F.when(h.isNotNull(), h).otherwise(F.coalesce(reached(b), rehashed(full, b)))))

    def packed(hashes: Column) -> Column:
        # Sorted, a bin's least hash is the first with its upper bits.
        first = F.filter(hashes, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(hashes, i - 1))))
        by_bin = _let(first, lambda f: F.map_from_arrays(F.transform(f, bin_of), f))
        bins = _let(by_bin, lambda m: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: F.element_at(m, b.cast("bigint"))))
        low = F.transform(_let(bins, dense), lambda h: F.lpad(F.lower(F.hex(h.bitwiseAND(F.lit(2**BITS - 1)))), BITS // 4, "0"))
        return F.array_join(low, "")

    def shingled(words: Column) -> Column:
        last = F.greatest(F.lit(1), F.size(words) - (width - 1))
        hashes = F.transform(F.sequence(F.lit(1), last), lambda i: F.xxhash64(F.slice(words, i, F.lit(width))))
        return F.when(F.size(words) > 0, _let(F.sort_array(hashes), packed)).otherwise(EMPTY)

    words = F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")
    return _let(F.transform(words, lambda w: F.xxhash64(w)), shingled)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity, 0 to 1, of the texts with fingerprints a and b.

    Different hashes agree on their low-order bits with chance 2^-BITS, which is taken out.
    A text without words is like another such text and unlike all others.
    """
    step = BITS // 4
    equal = F.size(F.filter(F.sequence(F.lit(1), F.lit(BINS * step), F.lit(step)), lambda i: F.substring(a, i, F.lit(step)) == F.substring(b, i, F.lit(step))))
    chance = 2.0**-BITS
    estimate = F.greatest(F.lit(0.0), (equal / BINS - chance) / (1 - chance))
    return F.when(a == b, 1.0).when((a == EMPTY) | (b == EMPTY), 0.0).otherwise(estimate)


def fingerprint(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5) -> DataFrame:
    """Fingerprints of whole texts: (id_col, fingerprint), one row per row of `docs`.

    Words are runs of non-space characters in lower case; shorter texts than `width` words have one
    shingle. Equal texts have equal fingerprints; null texts count as empty.
    """
    return docs.select(id_col, fingerprint_of(F.coalesce(F.col(text_col), F.lit("")), width).alias("fingerprint"))


def compare_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5) -> DataFrame:
    """Fingerprint every text, an edited version of it, and compare both with the next text.

    The edited text has its last half (code points, rounded down) replaced by the first as
    many of the next document in order of id, or by all of it if shorter; the last document
    is followed by the first. Returns (id_col, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited, near_next). Null texts count as empty; rows
    with a null id have no place in the order and are left out.

    Documents are cut into slices of neighbouring ids, of about a hundred each up to 4096
    slices, so that no task sorts them all; the last document of a slice finds its successor
    among the slices' first ones. Rows that repeat an id follow each other.
    """
    rows = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).where("id is not null")
    n = rows.select("id").count()
    if not n:
        return docs.sparkSession.createDataFrame([], f"`{id_col}` bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                                     "edited_fingerprint string, near_edited double, near_next double")
    cuts = max(2, min(4096, n // 100))
    found = rows.select(F.percentile_approx("id", [i / cuts for i in range(1, cuts)], max(10_000, 10 * cuts)).alias("edges"), F.max("id").alias("last")).first()
    edges = sorted(set(found.edges))
    last = sum(e < found.last for e in edges)
    # A document's slice is the number of edges below its id.
    edge = F.split(F.lit(",".join(map(str, edges))), ",").cast("array<bigint>")
    slice_of = (F.array_position(F.sort_array(F.array_append(edge, F.col("id"))), F.col("id")) - 1).cast("int")
    sliced = rows.withColumn("slice", slice_of)

    order = [F.col("id"), F.xxhash64("text")]
    # One row per slice, so their number is bounded by that of the cuts.
    lowest = sliced.select("slice", "id").groupBy("slice").agg(F.min("id").alias("id")).collect()
    lowest = docs.sparkSession.createDataFrame([(r["slice"], r["id"]) for r in lowest], "slice int, id bigint")
    heads = saved(rows.join(F.broadcast(lowest), "id").groupBy("slice").agg(F.min_by("text", order[1]).alias("text")), "slice-heads")
    heads = heads.select(F.when(F.col("slice") == 0, last).otherwise(F.col("slice") - 1).alias("slice"),
                         F.struct("text", fingerprint_of(F.col("text"), width).alias("fingerprint")).alias("head"))

    rows = sliced.withColumn("fingerprint", fingerprint_of(F.col("text"), width))
    rows = rows.withColumn("next", F.lead(F.struct("text", "fingerprint")).over(Window.partitionBy("slice").orderBy(*order)))
    rows = rows.join(heads.hint("merge"), "slice").withColumn("next", F.coalesce("next", "head")).drop("head")
    size = F.length("text")
    half = F.floor(size / 2).cast("int")
    rows = rows.withColumn("edited", F.concat(F.substring("text", F.lit(1), size - half), F.substring(F.col("next.text"), F.lit(1), half)))
    rows = rows.withColumn("edited_fingerprint", fingerprint_of(F.col("edited"), width))
    return rows.select(
        F.col("id").alias(id_col), size.cast("bigint").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"), likeness(F.col("fingerprint"), F.col("next.fingerprint")).alias("near_next"))

"""Mix sources of documents to target weights, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import WORD, free_names, saved


def word_count(text: Column) -> Column:
    """Number of words of a text, 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def source_targets(totals: DataFrame, weights: tuple[float, ...], share: float, max_epochs: float) -> DataFrame:
    """Targets of the sources in `totals` (source, source_size), one row each.

    Sources in code-point order, null last, weigh `weights`, repeating. `share` times the
    whole size is dealt out by weight. A target stops at `max_epochs` times its source, and
    what it leaves goes to the others by weight until none is above. A source is full when
    the level at which the sources before it (by size over weight) are full, and the rest
    share by weight, would reach its bound; sums over that order settle this in one pass.
    """
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    place = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), place.cast("int") + 1)
    s = totals.withColumn("weight", weight).withColumn("bound", F.lit(float(max_epochs)) * F.col("source_size"))
    by_bound = Window.orderBy(F.col("bound") / F.col("weight"), F.col("source").isNull(), F.col("source").cast("binary"))
    before, whole = by_bound.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.lit(float(share)) * F.sum("source_size").over(whole) - F.coalesce(F.sum("bound").over(before), F.lit(0.0))
    open_weight = F.sum("weight").over(by_bound.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    s = s.withColumn("level", left / open_weight).withColumn("full", F.col("level") * F.col("weight") >= F.col("bound"))
    level = F.min(F.when(~F.col("full"), F.struct(F.col("bound") / F.col("weight"), "level"))).over(whole)["level"]
    return s.select("source", "source_size", F.when(F.col("full"), F.col("bound")).otherwise(level * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (1.0,), share: float = 1.0, max_epochs: float = 2.0, seed: int = 0,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """How many words of each document a mix of the sources takes.

    Documents get a random key from their id and `seed`, are ordered by it within their
    source, and are taken from the front until the source's target is used up: whole epochs
    first, then part of one, whose last document is cut at the exact budget. Returns one row
    per row of `docs`: (id_col, size, source_size, target, taken). Sizes are words; null and
    blank texts have none and nothing is taken of them. The same input gives the same mix.

    No source is ordered in one task. Keys are cut into as many equal slices as the square
    root of the number of rows, so that a slice, and a source's list of slices, both stay
    small; a document's place is the sum of the slices before its own and of the documents
    before it in its slice.
    """
    sized = saved(docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"), word_count(F.col(text_col)).alias("size"),
        F.xxhash64(F.lit(seed), F.col(id_col)).alias("key")), "sizes")
    n = F.lit(int(sized.count() ** 0.5) + 1)
    # The upper 31 bits of the key, as a share of their range, give the slice.
    sized = sized.withColumn("slice", F.shiftright(F.shiftrightunsigned("key", 33) * n, 31))
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("words"))
    targets = source_targets(slices.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_epochs)
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("slice_start", F.coalesce(F.sum("words").over(earlier), F.lit(0))).join(
        targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    placed = sized.join(
        slices.select(F.col("source").alias("name"), F.col("slice").alias("part"), "slice_start", "source_size", "target"),
        F.col("source").eqNullSafe(F.col("name")) & (F.col("slice") == F.col("part")))
    within = Window.partitionBy("source", "slice").orderBy(F.shiftrightunsigned("key", 1), "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    start = F.col("slice_start") + F.coalesce(F.sum("size").over(within), F.lit(0))
    budget = F.round("target").cast("bigint")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - start))
    return placed.select(F.col("id").alias(id_col), "size", "source_size", "target", taken.cast("bigint").alias("taken"))


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of a mix with the columns of `docs`: each as often as `mix` takes it.

    The one document of a source at which its budget ends appears once more with its first
    words only. Documents without words are kept once: they cost no budget.
    """
    name, size, taken, words = free_names(docs, "mix_id", "mix_size", "mix_taken", "mix_words")
    plan = mix.groupBy(F.col(id_col).alias(name)).agg(F.max("size").alias(size), F.max("taken").alias(taken))
    part = F.when(F.col(size) > 0, F.col(taken) % F.col(size)).otherwise(0)
    whole = F.when(F.col(size) > 0, F.floor(F.col(taken) / F.greatest(size, F.lit(1)))).otherwise(1)
    copies = F.concat(F.array_repeat(F.lit(None).cast("bigint"), whole.cast("int")), F.filter(F.array(part), lambda n: n > 0))
    rows = docs.join(plan, F.col(id_col).eqNullSafe(F.col(name))).select(*docs.columns, F.explode(copies).alias(words))
    # A text split behind each word, without the part behind the last word wanted.
    parts = F.split(text_col, r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])", F.col(words).cast("int") + 1)
    first_words = F.array_join(F.slice(parts, F.lit(1), F.col(words).cast("int")), "")
    return rows.withColumn(text_col, F.when(F.col(words).isNull(), F.col(text_col)).otherwise(first_words)).drop(words)

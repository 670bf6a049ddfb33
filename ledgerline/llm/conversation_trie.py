"""Prefix trie of conversations, some of which begin with the first turns of another one.

A sequence of turns has a fingerprint: per modulus, the sum of each turn's hash times a
power of a base that grows with its place. Fingerprints compose. That of a sequence put
together from two parts follows from those of the parts, so a conversation that takes
over another one's beginning is never written out: rows refer to stored turns.
"""

from __future__ import annotations

import hashlib
import itertools
import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.llm.common import saved

# Primes below 2^31: products of two remainders fit 64 bits. Two make one 62-bit key.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
LANES = range(len(PRIMES))
IDS_PER_PIECE = 1024


def power(base: int, exponent: Column, prime: int) -> Column:
    """base ** exponent modulo `prime`, for exponents from 0 below 2^32, by hexadecimal digits."""
    out = F.lit(1).cast("bigint")
    for digit in range(8):
        table = F.array(*[F.lit(pow(base, n << (4 * digit), prime)).cast("bigint") for n in range(16)])
        out = (out * F.get(table, F.shiftright(exponent, 4 * digit).bitwiseAND(15).cast("int"))) % prime
    return out


def stored_turns(conversations: DataFrame, bases: list[int]) -> DataFrame:
    """Every turn with its place in its conversation and the fingerprint up to it.

    Returns (conv_id, at, said, size, upto, g0..g3, h0..h3): `said` is a digest of role and
    text, `size` the text's bytes, `upto` the bytes of all texts so far; g and h are the
    fingerprint with and without the turn.

    All turns are sorted at once, by conversation and turn, into slices of about equal size.
    Counts and fingerprints run within a slice, and those of earlier slices of the same
    conversation are composed with them, so a conversation of any length spreads over tasks.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    turns = conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
        F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text), 256)).alias("said"),
        F.octet_length(text).cast("bigint").alias("size"))
    turns = saved(turns.repartitionByRange("conv_id", F.asc_nulls_first("turn"), "said").withColumn("slice", F.spark_partition_id()), "turns")
    w = Window.partitionBy("slice", "conv_id").orderBy(F.asc_nulls_first("turn"), "said").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    turns = turns.withColumn("at", F.row_number().over(w).cast("bigint")).withColumn("upto", F.sum("size").over(w))
    for i in LANES:
        term = (F.pmod(F.xxhash64(F.lit(i), "said"), F.lit(PRIMES[i])) * power(bases[i], F.col("at"), PRIMES[i])) % PRIMES[i]
        turns = turns.withColumn(f"t{i}", term)
    for i in LANES:
        turns = turns.withColumn(f"g{i}", F.sum(f"t{i}").over(w) % PRIMES[i])
    turns = saved(turns.drop("turn"), "numbered")
    slices = turns.groupBy("conv_id", "slice").agg(F.max("at").alias("n"), F.max("upto").alias("bytes"), *[(F.sum(f"t{i}") % PRIMES[i]).alias(f"s{i}") for i in LANES])
    before = Window.partitionBy("conv_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.withColumn("places", F.sum("n").over(before)).withColumn("earlier", F.sum("bytes").over(before))
    slices = slices.select("*", *[power(bases[i], F.coalesce("places", F.lit(0)), PRIMES[i]).alias(f"p{i}") for i in LANES])
    slices = slices.select("*", *[(F.sum(F.col(f"s{i}") * F.col(f"p{i}") % PRIMES[i]).over(before) % PRIMES[i]).alias(f"c{i}") for i in LANES])
    # Only a conversation that a border of slices cuts has anything before a slice: at most one a slice.
    cut = slices.where("places is not null").select("conv_id", "slice", "places", "earlier", *[f"{x}{i}" for i in LANES for x in "pc"])
    turns = turns.join(cut, ["conv_id", "slice"], "left")
    whole = lambda i, name: F.coalesce(f"c{i}", F.lit(0)) + F.coalesce(f"p{i}", F.lit(1)) * F.col(name) % PRIMES[i]
    return turns.select(
        "conv_id", (F.col("at") + F.coalesce("places", F.lit(0))).alias("at"), "said", "size",
        (F.col("upto") + F.coalesce("earlier", F.lit(0))).alias("upto"),
        *[(whole(i, f"g{i}") % PRIMES[i]).alias(f"g{i}") for i in LANES],
        *[F.pmod(F.coalesce(f"c{i}", F.lit(0)) + F.coalesce(f"p{i}", F.lit(1)) * (F.col(f"g{i}") - F.col(f"t{i}")), F.lit(PRIMES[i])).alias(f"h{i}") for i in LANES])


def _keys(lanes: list[Column], names: tuple[str, str]) -> list[Column]:
    return [(F.shiftleft(lanes[2 * j], 31) + lanes[2 * j + 1]).alias(names[j]) for j in range(2)]


def rebuilt_turns(turns: DataFrame, plan: DataFrame, bases: list[int]) -> DataFrame:
    """One row per turn of every rebuilt conversation, and one at depth 0.

    `plan` has (conv_id, base_id, head): a conversation begins with the first `head` turns
    of its base and goes on with its own turns after its first `head`. Returns (conv_id,
    depth, a, b, up_a, up_b, said, size, upto): a and b are the fingerprint of the first `depth`
    turns, up_a and up_b that of one turn fewer.
    """
    lanes = [f"g{i}" for i in LANES]
    lengths = turns.groupBy(F.col("conv_id").alias("base_id")).agg(F.max("at").alias("n"))
    plan = plan.join(lengths, "base_id", "left").withColumn("taken", F.least("head", F.coalesce("n", F.lit(0))))
    taken = turns.select(F.col("conv_id").alias("base_id"), F.col("at").alias("taken"), F.col("upto").alias("base_upto"), *[F.col(g).alias(f"base_{g}") for g in lanes])
    left = turns.select("conv_id", F.col("at").alias("head"), F.col("upto").alias("left_upto"), *[F.col(g).alias(f"left_{g}") for g in lanes])
    plan = saved(plan.join(taken, ["base_id", "taken"], "left").join(left, ["conv_id", "head"], "left").select(
        "conv_id", "base_id", "head", "taken", *[F.coalesce(c, F.lit(0)).alias(c) for k in ("base_", "left_") for c in [f"{k}upto", *[k + g for g in lanes]]]), "plan")
    top = plan.select("conv_id", F.lit(0).cast("bigint").alias("depth"), *[F.lit(0).cast("bigint").alias(c) for c in ("a", "b", "up_a", "up_b")],
                      F.lit(None).cast("binary").alias("said"), *[F.lit(0).cast("bigint").alias(c) for c in ("size", "upto")])
    head = turns.withColumnRenamed("conv_id", "base_id").join(plan.select("conv_id", "base_id", "head"), "base_id").where("at <= head").select(
        "conv_id", F.col("at").alias("depth"), *_keys([F.col(f"g{i}") for i in LANES], ("a", "b")), *_keys([F.col(f"h{i}") for i in LANES], ("up_a", "up_b")), "said", "size", "upto")
    own = turns.join(plan, "conv_id").where("at > head")

    def moved(i: int, name: str) -> Column:
        # The part after the head, moved up by the turns that the base was short of.
        inverse = pow(bases[i], -1, PRIMES[i])
        part = F.pmod(F.col(f"{name}{i}") - F.col(f"left_g{i}"), F.lit(PRIMES[i]))
        return (F.col(f"base_g{i}") + part * power(inverse, F.col("head") - F.col("taken"), PRIMES[i])) % PRIMES[i]

    tail = own.select("conv_id", (F.col("taken") + F.col("at") - F.col("head")).alias("depth"), *_keys([moved(i, "g") for i in LANES], ("a", "b")),
                      *_keys([moved(i, "h") for i in LANES], ("up_a", "up_b")), "said", "size", (F.col("base_upto") + F.col("upto") - F.col("left_upto")).alias("upto"))
    return top.unionByName(head).unionByName(tail)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's comma-joined ids, from rows of ids sorted by node."""
    node, running = None, None
    row = lambda: pa.RecordBatch.from_pylist([{"depth": node[0], "a": node[1], "b": node[2], "ends_sha256": running.hexdigest()}],
                                             pa.schema([("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))
    for batch in batches:
        for depth, a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "a", "b", "ids"))):
            if (depth, a, b) != node:
                if node:
                    yield row()
                node, running = (depth, a, b), hashlib.sha256(ids.encode())
            else:
                running.update(b"," + ids.encode())
    if node:
        yield row()


def prefix_trie(conversations: DataFrame, plan: DataFrame) -> DataFrame:
    """The trie of all rebuilt conversations: one row per distinct sequence of first turns.

    `conversations` has conv_id, turn, role and text, ordered by turn (null first; equal
    turns in a fixed order); null role or text is empty, and rows without conv_id are left out.
    For `plan` see `rebuilt_turns`; it names each conversation once. Returns (conv_id, depth, parent_conv_id,
    n_convs, n_children, n_leaves, saved_tokens, ends_sha256). A node is named by its depth and
    the smallest conversation in it.

    A conversation that is a node's smallest is so in all nodes below on its path. So sums
    over a subtree need no walk: each conversation gives every node on its path what lies
    between that node and the first node that is its own.
    """
    node = ["depth", "a", "b"]
    for attempt in itertools.count():
        bases = [random.Random(f"{attempt} {i}").randrange(1 << 20, PRIMES[i]) for i in LANES]
        rows = saved(rebuilt_turns(stored_turns(conversations, bases), plan, bases), "prefixes")
        nodes = saved(rows.groupBy(*node).agg(
            F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("up_a").alias("up_a"), F.first("up_b").alias("up_b"),
            F.max(F.col("upto") - F.col("size")).alias("before"), F.min("said").alias("said"), F.max("said").alias("said_too")), "nodes")
        # Equal fingerprints whose last turns agree, at every depth, are equal sequences.
        if nodes.where("said <> said_too").isEmpty():
            break
    upper = [(F.col("depth") - 1).alias("depth"), F.col("up_a").alias("a"), F.col("up_b").alias("b")]
    children = nodes.where("depth > 0").groupBy(*upper).agg(F.count(F.lit(1)).alias("n_children"))
    nodes = saved(nodes.drop("said", "said_too").join(children, node, "left").fillna(0, ["n_children"]), "nodes")
    own = nodes.groupBy("conv_id").agg(F.min_by("before", "depth").alias("shared"), F.max((F.col("n_children") == 0).cast("int")).alias("leaf"))
    ends = saved(rows.groupBy("conv_id").agg(F.max(F.struct("depth", "upto", "a", "b")).alias("e")).select("conv_id", "e.*"), "ends")
    # A conversation without a node of its own shares all its bytes.
    own = ends.select("conv_id", "upto").join(own, "conv_id", "left").select("conv_id", F.coalesce("shared", "upto").alias("shared"), F.coalesce("leaf", F.lit(0)).alias("leaf"))
    below = rows.join(own, "conv_id").groupBy(*node).agg(
        F.sum("leaf").alias("n_leaves"), F.sum(F.greatest(F.lit(0), F.col("shared") - F.col("upto") + F.col("size"))).alias("saved_tokens"))
    pieces = ends.groupBy(*node, F.floor(F.col("conv_id") / IDS_PER_PIECE).alias("piece")).agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    lists = pieces.repartition(*node).sortWithinPartitions(*node, "piece").select(*node, "ids").mapInArrow(
        _hash_lists, "depth bigint, a bigint, b bigint, ends_sha256 string")
    parents = nodes.select("depth", "a", "b", F.col("conv_id").alias("parent_conv_id"))
    placed = nodes.join(below, node).join(lists, node, "left").select(
        F.col("depth").alias("level"), *upper, "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    return placed.join(parents, node, "left").select(
        "conv_id", F.col("level").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")

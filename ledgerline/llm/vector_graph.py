"""Near-duplicate vectors, found with a flat graph that is built and searched in shards.

1. Equal vectors become one node. Nodes are at home in the shards of their two nearest centres,
   which have some hundred nodes each however many vectors there are.
2. In each shard nodes get edges to near nodes, robustly pruned: a candidate is left out if
   a neighbour taken before is much nearer to it than the node is. The edges that a node has
   got in both its shards are united.
3. A vector searches all shards whose centres are about as near as its nearest. From the medoid, and nodes far
   from it, a search follows the edges greedily towards the vector and then widens as long as
   it meets vectors within range.
4. Every pair found is verified in double precision, and counted in one task only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.common import saved
from ledgerline.llm.graph import components

HOMES = 2  # shards whose graph a vector is in
MARGIN = 0.18  # it also searches those whose centre is less similar than the nearest by this share of the distance asked
SHARD = 400  # vectors in the graph of a shard
NODE_BLOCK, QUERY_BLOCK = 1000, 4000  # larger shards are split: a task has one block of each
DEGREE, CANDIDATES, ALPHA = 24, 64, 1.2
STARTS, BEAM = 16, 24
SLACK = 0.1  # the search widens through vectors that are so much less similar than asked


def _centres(sample: np.ndarray, k: int) -> np.ndarray:
    """k-means centres of unit vectors by cosine."""
    rng = np.random.default_rng(0)
    centres = sample[rng.choice(len(sample), k, replace=False)]
    for _ in range(6):
        nearest = (sample @ centres.T).argmax(axis=1)
        order = np.argsort(nearest, kind="stable")
        found, first = np.unique(nearest[order], return_index=True)
        centres[found] = np.add.reduceat(sample[order], first, axis=0)
        centres /= np.maximum(np.linalg.norm(centres, axis=1, keepdims=True), 1e-30)
    return centres


def _unit(lists: pa.Array) -> np.ndarray:
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    v = flat.reshape(len(lists), -1)
    return v / np.linalg.norm(v, axis=1, keepdims=True)


def _lists(near: np.ndarray) -> pa.Array:
    ends = np.append(0, np.cumsum(near.sum(axis=1))).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(near)[1].astype(np.int32)))


def _shards(centres, margin: float):
    """Task that adds the shards in whose graph a vector is, and those that it searches."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = centres.value
        for batch in batches:
            if batch.num_rows:
                similar = _unit(batch.column("vec")) @ c.T
                homes = np.zeros(similar.shape, bool)
                np.put_along_axis(homes, np.argpartition(-similar, min(HOMES, len(c)) - 1, axis=1)[:, :HOMES], True, axis=1)
                visits = homes | (similar >= similar.max(axis=1, keepdims=True) - margin)
                yield pa.RecordBatch.from_arrays([*batch.columns, _lists(homes), _lists(visits)], [*batch.schema.names, "homes", "visits"])

    return run


def prune(similar: np.ndarray) -> list[np.ndarray]:
    """Edges of every node, from the matrix of cosines between them."""
    n = len(similar)
    apart = np.sqrt(np.maximum(0, 2 - 2 * similar))
    k = min(CANDIDATES, n - 1)
    edges = []
    for i in range(n):
        row = apart[i].copy()
        row[i] = np.inf
        left = np.argpartition(row, k - 1)[:k] if k else np.empty(0, np.int64)
        left = left[np.argsort(row[left], kind="stable")]
        taken = []
        while len(left) and len(taken) < DEGREE:
            p = left[0]
            taken.append(p)
            left = left[1:]
            left = left[ALPHA * apart[p, left] > row[left]]
        edges.append(np.array(taken, np.int64))
    return edges


def search(queries: np.ndarray, nodes: np.ndarray, edges: np.ndarray, at_least: float) -> np.ndarray:
    """Cosines of queries with the nodes that a search for each has met; -inf elsewhere.

    `edges` is a matrix with 1 where two nodes are neighbours. Searches start from the medoid and
    from nodes far from it and each other, so that a group of near copies is no trap.
    Each round opens a query's best places and all within range, until none is new.
    """
    n = len(nodes)
    met = np.full((len(queries), n), -np.inf)
    start, closest = int((nodes @ nodes.sum(axis=0)).argmax()), np.full(n, -np.inf)
    for _ in range(min(STARTS, n)):
        met[:, start] = queries @ nodes[start]
        closest = np.maximum(closest, nodes @ nodes[start])
        start = int(closest.argmin())
    opened = np.zeros(met.shape, bool)
    while True:
        k = max(0, n - BEAM)
        wide = ((met >= np.partition(met, k, axis=1)[:, k : k + 1]) | (met >= at_least - SLACK)) & ~opened & (met > -np.inf)
        rows = np.flatnonzero(wide.any(axis=1))
        if not len(rows):
            return met
        opened |= wide
        who, where = np.nonzero((wide[rows].astype(np.float32) @ edges > 0) & (met[rows] == -np.inf))
        who = rows[who]
        for at in range(0, len(who), 100_000):
            a, b = who[at : at + 100_000], where[at : at + 100_000]
            met[a, b] = np.einsum("ij,ij->i", queries[a], nodes[b])


def _edges(table: pa.Table) -> pa.Table:
    ids = table["id"].to_numpy()
    v = _unit(table["vec"].combine_chunks())
    return pa.table({"id": ids, "edges": pa.array([ids[e] for e in prune(v @ v.T)], pa.list_(pa.int64()))})


def _earlier(lists: pa.ListArray, shard: int, names: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have which of the shards before `shard`, as a matrix, and these shards."""
    row, of = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
    names = np.unique(of[of < shard]) if names is None else names
    out = np.zeros((len(lists), len(names)), np.float32)
    row, of = row[of < shard], of[of < shard]
    out[row, np.searchsorted(names, of)] = 1
    return out, names


def _found(at_least: float):
    def run(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        ids, size = table["id"].to_numpy(), table["n"].to_numpy().astype(np.float64)
        is_node, is_query, is_home = (table[c].to_numpy() for c in ("node", "query", "home"))
        nodes, queries = np.flatnonzero(is_node), np.flatnonzero(is_query)
        empty = pa.table({"id": pa.array([], pa.int64()), "links": pa.array([], pa.int64()), "root": pa.array([], pa.int64())})
        if not len(nodes) or not len(queries):
            return empty
        v = _unit(table["vec"].combine_chunks())
        lists = table["edges"].combine_chunks().take(pa.array(nodes))
        flat, owner = lists.flatten().to_numpy(), np.repeat(np.arange(len(nodes)), np.diff(lists.offsets.to_numpy()))
        place = np.minimum(np.searchsorted(ids[nodes], flat), len(nodes) - 1)
        here = ids[nodes][place] == flat
        edges = np.zeros((len(nodes), len(nodes)), np.float32)
        edges[owner[here], place[here]] = edges[place[here], owner[here]] = 1  # followed in both directions
        linked = search(v[queries], v[nodes], edges, at_least) >= at_least
        # What one of two nodes has found, both have.
        both = np.flatnonzero(is_node & is_query)
        q, n = np.searchsorted(queries, both), np.searchsorted(nodes, both)
        square = linked[np.ix_(q, n)]
        linked[np.ix_(q, n)] = square | square.T
        # Of two vectors at home here, the one with the smaller id is the node that counts.
        linked &= ~is_home[queries][:, None] | (nodes < queries[:, None])
        linked[queries[:, None] == nodes] = False
        # A pair counts in the first shard where one is at home and the other searches.
        shard = table["shard"][0].as_py()
        visits, names = _earlier(table["visits"].combine_chunks(), shard)
        homes, _ = _earlier(table["homes"].combine_chunks(), shard, names)
        linked &= (visits[queries] @ homes[nodes].T + homes[queries] @ visits[nodes].T) == 0
        links = np.zeros(len(ids))
        links[queries] += linked @ size[nodes]
        links[nodes] += size[queries] @ linked
        a, b = np.nonzero(linked)
        a, b = np.append(queries[a], nodes[b]), np.append(nodes[b], queries[a])
        root = np.arange(len(ids))
        while len(a):  # components of the task's links, so that one link a node is enough
            least = root.copy()
            np.minimum.at(least, a, root[b])
            least = least[least]
            if (least == root).all():
                break
            root = least
        some = links > 0
        return pa.table({"id": ids[some], "links": links[some].astype(np.int64), "root": ids[root[some]]})

    return run


def _near_alike(nodes: DataFrame, at_least: float, max_sample: int) -> DataFrame:
    """Links and local components (id, links, root) among distinct vectors of one length."""
    count = nodes.count()
    k = int(min(max_sample / 8, count * HOMES / SHARD) + 1)
    sample = nodes.orderBy(F.xxhash64("id")).limit(max(8 * k, 2000)).select("vec").toArrow()["vec"].combine_chunks()
    centres = nodes.sparkSession.sparkContext.broadcast(_centres(_unit(sample), min(k, len(sample))))
    placed = saved(nodes.mapInArrow(_shards(centres, MARGIN * (2 - 2 * at_least) ** 0.5), "id bigint, n bigint, vec array<float>, homes array<int>, visits array<int>"), "placed")
    members = placed.select("*", F.explode("visits").alias("shard")).withColumn("home", F.array_contains("homes", F.col("shard")))
    blocks = members.groupBy("shard").agg(F.ceil(F.count_if("home") / NODE_BLOCK).cast("int").alias("node_blocks"), F.ceil(F.count("*") / QUERY_BLOCK).cast("int").alias("query_blocks"))
    members = members.join(blocks.withColumn("node_blocks", F.greatest("node_blocks", F.lit(1))), "shard")
    members = members.withColumn("as_node", F.pmod(F.xxhash64("id"), "node_blocks").cast("int")).withColumn("as_query", F.pmod(F.xxhash64(F.lit(1), "id"), "query_blocks").cast("int"))
    homes = members.where("home")
    edges = homes.select("id", "vec", "shard", "as_node").groupBy("shard", "as_node").applyInArrow(_edges, "id bigint, edges array<bigint>")
    edges = saved(edges.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("edges"))).alias("edges")), "edges")
    # A row goes to every task that needs it as a node or as a query; mostly that is one.
    task = lambda a, b: F.struct(a.cast("int").alias("a"), b.cast("int").alias("b"))
    as_query = F.transform(F.sequence(F.lit(0), F.col("node_blocks") - 1), lambda i: task(i, F.col("as_query")))
    as_node = F.when(F.col("home"), F.transform(F.sequence(F.lit(0), F.col("query_blocks") - 1), lambda i: task(F.col("as_node"), i))).otherwise(F.array().cast("array<struct<a:int,b:int>>"))
    tasks = members.withColumn("task", F.explode(F.array_union(as_query, as_node))).select(
        "id", "n", "vec", "homes", "visits", "shard", "home", "task.a", "task.b",
        (F.col("home") & (F.col("as_node") == F.col("task.a"))).alias("node"), (F.col("as_query") == F.col("task.b")).alias("query"))
    return saved(tasks.join(edges, "id").groupBy("shard", "a", "b").applyInArrow(_found(at_least), "id bigint, links bigint, root bigint"), "near")


def near_vectors(vectors: DataFrame, at_least: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding", max_sample: int = 100_000) -> DataFrame:
    """Links and components of vectors by cosine: (id_col, n_links, component_id, kept).

    n_links counts the other vectors with a cosine of `at_least` or more, component_id is the
    smallest id reachable by links, and kept marks the one vector of each component to keep.
    No link is reported below the threshold; the search may miss some (see `recall`). Vectors
    that are null, empty, zero or hold null or non-finite components link with nothing, and
    vectors of different lengths don't link. Ids are not null; repeated ids count as copies.

    Every vector is in the graphs of its nearest shards and searches those nearly as near, so of
    two near vectors one mostly finds the other. Shards keep their size as the table grows, up
    to `max_sample` / 8 of them (some 2.5 million vectors by default), whose centres are fitted on at most
    `max_sample` vectors. Beyond that, shards grow and are searched in blocks. All vectors are indexed.
    """
    spark = vectors.sparkSession
    v = F.col(vector_col)
    sound = (F.size(v) > 0) & F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(v, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("bigint").alias("id"), F.when(sound, F.transform(v, lambda x: x + F.lit(0.0).cast("float"))).alias("vec"))
    rows = saved(rows.withColumns({"a": F.when(F.col("vec").isNotNull(), F.xxhash64("vec")), "b": F.when(F.col("vec").isNotNull(), F.xxhash64(F.lit(1), F.reverse("vec")))}), "vectors")
    nodes = rows.where("vec is not null").groupBy("a", "b").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    nodes = saved(rows.join(nodes, ["id", "a", "b"]).dropDuplicates(["id", "a", "b"]).select("id", "n", "a", "b", "vec"), "nodes")
    # One table of embeddings rarely has more than a few lengths.
    lengths = [r["size"] for r in nodes.groupBy(F.size("vec").alias("size")).count().where("count > 1").orderBy("size").collect()]
    found = spark.createDataFrame([], "id bigint, links bigint, root bigint")
    for length in lengths:
        found = found.unionByName(_near_alike(nodes.where(F.size("vec") == length).select("id", "n", "vec"), at_least, max_sample))
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = components(found.select(F.col("root").alias("a"), F.col("id").alias("b")))
    classes = nodes.select("id", "n", "a", "b").join(links, "id", "left").join(groups, "id", "left").select(
        "a", "b", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    out = rows.select("id", "a", "b").join(classes, ["a", "b"], "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
    return out.withColumn("kept", F.col(id_col) == F.col("component_id"))


def recall(vectors: DataFrame, found: DataFrame, at_least: float = 0.9, queries: int = 200, id_col: str = "vec_id", vector_col: str = "embedding") -> float:
    """Share of the links of up to `queries` vectors that `found` has, against brute force.

    The query vectors, chosen by a hash of their id, are sent to all tasks; each compares them
    with its vectors. 1.0 if they have no links.
    """
    chosen = vectors.where(F.col(vector_col).isNotNull()).orderBy(F.xxhash64(id_col)).limit(queries).select(id_col, vector_col).toPandas()
    asked = [(i, np.array(v, float)) for i, v in zip(chosen[id_col], chosen[vector_col])]
    asked = [(i, v / np.linalg.norm(v)) for i, v in asked if len(v) and np.isfinite(v).all() and v.any()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(len(asked), np.int64)
            for v in batch.column(0).to_pylist():
                v = np.array(v or [], float)
                if len(v) and np.isfinite(v).all() and v.any():
                    v /= np.linalg.norm(v)
                    counts += [len(q) == len(v) and q @ v >= at_least for _, q in asked]
            yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in asked], pa.int64()), pa.array(counts)], ["id", "n"])

    true = vectors.select(vector_col).mapInArrow(run, "id bigint, n bigint").groupBy("id").agg((F.sum("n") - 1).alias("n"))
    both = true.join(found.select(F.col(id_col).alias("id"), "n_links"), "id").agg(F.sum("n"), F.sum("n_links")).first()
    return both[1] / both[0] if both[0] else 1.0

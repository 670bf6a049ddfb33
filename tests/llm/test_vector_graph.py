"""Near vectors against all pairs."""

import numpy as np
import pytest

from ledgerline.llm import vector_graph


def brute(rows, at_least=0.9):
    good = {}
    for i, v in rows:
        a = np.array([np.nan if x is None else x for x in v], np.float32).astype(float) if v else np.zeros(1)
        if np.isfinite(a).all() and a.any():
            good[i] = a / np.linalg.norm(a)
    ids = sorted(good)
    m = np.array([good[i] for i in ids])
    near = m @ m.T >= at_least
    root = np.arange(len(ids))
    while True:
        least = np.array([root[near[i]].min() for i in range(len(ids))])
        if (least == root).all():
            break
        root = least
    out = {ids[k]: (int(near[k].sum()) - 1, ids[root[k]]) for k in range(len(ids))}
    return {i: out.get(i, (0, i)) for i, _ in rows}


@pytest.mark.parametrize("blocks", [(1000, 4000), (40, 60)])
def test_equals_all_pairs(spark, monkeypatch, blocks):
    monkeypatch.setattr(vector_graph, "NODE_BLOCK", blocks[0])
    monkeypatch.setattr(vector_graph, "QUERY_BLOCK", blocks[1])
    r = np.random.default_rng(4)
    base = r.normal(size=(60, 24))
    rows = [base[i % 60] + r.normal(size=24) * r.choice([0, 0.05, 0.15, 0.6]) for i in range(700)]
    rows = [(i * 3, v.astype(np.float32).tolist()) for i, v in enumerate(rows)]
    rows += [(5000 + i, rows[7][1]) for i in range(40)]
    rows += [(1, None), (2, []), (4, [0.0] * 24), (5, [float("nan")] * 24), (7, [None] * 24), (8, [float("inf")] + [1.0] * 23)]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    found = vector_graph.near_vectors(table)
    got = {g.vec_id: (g.n_links, g.component_id) for g in found.collect()}
    want = brute(rows)
    assert len(got) == len(rows) == found.count()
    assert sum(n for n, _ in got.values()) >= 0.98 * sum(n for n, _ in want.values())
    assert all(got[i][0] <= want[i][0] for i in want)
    assert np.mean([got[i][1] == want[i][1] for i in want]) > 0.97
    assert vector_graph.recall(table.where("vec_id not in (7)"), found) > 0.97


def test_near_pairs_meet_among_many_shards(spark, monkeypatch):
    r = np.random.default_rng(2)
    unit = lambda x: x / np.linalg.norm(x, axis=1, keepdims=True)
    # The centres that a table of several hundred thousand vectors has.
    centres = vector_graph._centres(unit(r.normal(size=(20_000, 64))), 2501)
    monkeypatch.setattr(vector_graph, "_centres", lambda sample, k: centres)
    one, other = unit(r.normal(size=(1500, 64))), r.normal(size=(1500, 64))
    other = unit(other - (other * one).sum(axis=1, keepdims=True) * one)
    pairs = np.concatenate([one, 0.905 * one + (1 - 0.905**2) ** 0.5 * other]).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(pairs)], "vec_id bigint, embedding array<float>")
    linked = vector_graph.near_vectors(table).where("n_links = 1").count()
    assert linked >= 0.98 * len(pairs), linked


def test_every_length_gets_links(spark):
    r = np.random.default_rng(5)
    rows = [(i, (r.normal(size=8 + i % 3) * 0.01 + 1).tolist()) for i in range(60)] + [(99, [1.0])]
    table = spark.createDataFrame(rows, "vec_id bigint, embedding array<float>")
    assert {g.vec_id: (g.n_links, g.component_id) for g in vector_graph.near_vectors(table).collect()} == {i: (19, i % 3) if i < 99 else (0, 99) for i, _ in rows}


def test_empty_table(spark):
    assert vector_graph.near_vectors(spark.createDataFrame([], "vec_id bigint, embedding array<float>")).count() == 0

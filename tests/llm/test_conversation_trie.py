import hashlib
import random
from collections import defaultdict

import pytest

from ledgerline.llm.conversation_trie import prefix_trie


def plain(rows, plan):
    own = defaultdict(list)
    for conv, turn, role, text in sorted(rows, key=lambda r: (r[0], r[1] is not None, r[1] or 0)):
        own[conv].append((role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv, base, head in plan:
        built = own.get(base, [])[:head] + own.get(conv, [])[head:]
        for d in range(len(built) + 1):
            members[tuple(built[:d])].append(conv)
        ends[tuple(built)].append(conv)
    children = defaultdict(list)
    for path in members:
        if path:
            children[path[:-1]].append(path)
    leaves, saved = {}, {}
    for path in sorted(members, key=len, reverse=True):
        below = children[path]
        leaves[path] = sum(leaves[c] for c in below) or 1
        saved[path] = sum(saved[c] for c in below) + ((len(members[path]) - 1) * len(path[-1][1].encode()) if path else 0)
    digest = lambda ids: hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()
    return sorted((min(m), len(p), min(members[p[:-1]]) if p else -1, len(m), len(children[p]), leaves[p], saved[p], digest(ends[p])) for p, m in members.items())


@pytest.fixture
def trie(spark):
    def run(rows, plan):
        table = spark.createDataFrame([(*r, 0, "x") for r in rows], "conv_id bigint, turn bigint, role string, text string, depth int, base_id string")
        out = prefix_trie(table.repartition(3), spark.createDataFrame(plan, "conv_id bigint, base_id bigint, head bigint"))
        return sorted(tuple(-1 if v is None else v for v in r) for r in out.collect())

    return run


@pytest.mark.parametrize("coalesce", ["true", "false"])
def test_equals_building_every_conversation(spark, trie, coalesce):
    # Without coalescing, the long conversations are numbered in several slices.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesce)
    pick = random.Random(3)
    # Made-up turns: few different texts, so that conversations share beginnings.
    rows = [(c, t if t else None, pick.choice(["user", None]), pick.choice(["hello", "é", "", None])) for c in range(150) for t in range(pick.randrange(7)) if c % 11]
    rows += [(1000, t, "user", f"{t % 3}") for t in range(400)] + [(1001, t, "user", f"{t % 3}") for t in range(500)]
    plan = [(c, c - c % 5, pick.randrange(9)) for c in range(150)] + [(1000, 1000, 3), (1001, 1000, 450), (1002, 7777, 2)]
    try:
        assert trie(rows, plan) == plain(rows, plan)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_many_conversations_end_at_one_node(trie):
    # Made-up turns; ids far apart and more than one piece of a node's list.
    ids = [*range(0, 5000, 3), -1, -2000, 10**12]
    rows = [(c, 0, "user", "same") for c in ids]
    plan = [(c, c, 0) for c in ids]
    assert trie(rows, plan) == plain(rows, plan)


def test_no_conversations(trie):
    assert trie([], []) == []
    assert trie([(None, 0, "user", "x")], []) == []

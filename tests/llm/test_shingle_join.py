"""The similarity join against a comparison of all pairs."""

import random
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import shingle_join


def brute(rows, width, percent):
    sets = {}
    for i, text in rows:
        w = (text or "").encode().lower().split()
        k = min(width, len(w))
        sets[i] = {tuple(w[j : j + k]) for j in range(len(w) - k + 1)} if w else set()
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for x in ids:
        for y in ids:
            a, b = sets[x], sets[y]
            if x < y and a and b and 100 * len(a & b) >= percent * len(a | b):
                p, q = find(x), find(y)
                root[max(p, q)] = min(p, q)
    return {(i, len(sets[i]), find(i)) for i in ids}


def texts(seed):
    """Invented words: families of edited copies, shared passages and odd texts."""
    r = random.Random(seed)
    word = lambda: "".join(r.choice("abcdeé") for _ in range(r.randint(1, 6)))
    out = [None, "", " \n\t", "one", "One", "one two", "ONE TWO", "a b c", "A b\tc", "a b c d", " ", "x " * 3000]
    passage = [word() for _ in range(30)]
    for size in (4, 11, 12, 20, 21, 40, 95, 130, 400):
        base = [word() for _ in range(size)]
        for _ in range(9):
            copy = list(base)
            for _ in range(r.randint(0, max(1, size // 25))):
                copy[r.randrange(len(copy))] = word()
            out.append(" ".join(copy))
        out.append(" ".join(base[: size // 2] + passage))
    out.append(out[20])
    r.shuffle(out)
    return [(i * 7 - 50, t) for i, t in enumerate(out)]


@pytest.mark.parametrize("width,percent,block", [(3, 90, 1000), (5, 80, 1000), (3, 90, 3)])
def test_equals_all_pairs(docs, monkeypatch, width, percent, block):
    monkeypatch.setattr(shingle_join, "BLOCK_SETS", block)
    rows = texts(width + block)
    found = shingle_join.similar_documents(docs(rows), width=width, percent=percent)
    assert found.columns == ["doc_id", "n_shingles", "component_id"]
    got = [tuple(r) for r in found.collect()]
    assert len(got) == len(rows) and set(got) == brute(rows, width, percent)


def test_empty_table_nulls_and_repeats(docs):
    assert shingle_join.similar_documents(docs([])).count() == 0
    rows = [(None, "a b c"), (4, "a b c"), (4, "a b c"), (9, None), (9, None)]
    got = sorted(map(tuple, shingle_join.similar_documents(docs(rows)).collect()), key=str)
    assert got == [(4, 1, 4), (4, 1, 4), (9, 0, 9), (9, 0, 9), (None, 1, 4)]


def test_one_document_of_each_group_stays(docs):
    words = [f"word{i}" for i in range(120)]
    near = [*words[:60], "other", *words[61:]]  # five of 121 shingles differ
    far = [*words[:40], *(f"new{i}" for i in range(80))]
    rows = [(7, " ".join(near)), (3, " ".join(words)), (9, " ".join(far)), (5, " ".join(words)), (1, None), (2, ""), (4, "short text"), (6, "short text")]
    kept = shingle_join.drop_similar(docs(rows), width=5, percent=80)
    assert sorted(r["doc_id"] for r in kept.collect()) == [1, 2, 3, 4, 9]
    assert kept.columns == docs(rows).columns


def largest_family(keys_of, percent):
    """Members of the largest family that keys make of unrelated sets with some common shingles."""
    r = np.random.default_rng(percent)
    root, first = list(range(6000)), {}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in root[:]:
        common = shingle_join.mix(r.integers(1, 3000, 1 + i % 12).astype(np.uint64))
        own = r.integers(0, 2**63, i % 150).astype(np.uint64)
        for key in keys_of(np.unique(np.concatenate([common, own])), percent).tolist():
            a, b = find(i), find(first.setdefault(key, i))
            root[max(a, b)] = min(a, b)
    return max(Counter(map(find, root)).values())


@pytest.mark.parametrize("percent", [88, 90, 95])
def test_unrelated_sets_stay_apart(percent):
    assert largest_family(shingle_join._keys, percent) <= 5
    assert not len(shingle_join._keys(np.arange(1, 7, dtype=np.uint64), percent))

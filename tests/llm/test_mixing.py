"""Mixing against a plain computation of the targets, and its promises on every document."""

import random

import pytest

from ledgerline.llm import mixing


def plain_targets(sizes, weights, share, max_epochs):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode("utf-32-be")))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    left, open_, out = share * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > max_epochs * sizes[s]}
        if not full:
            return out | {s: level * weight[s] for s in open_}
        for s in full:
            out[s] = max_epochs * sizes[s]
            left -= out[s]
        open_ -= full
    return out


def test_targets_and_budgets(docs):
    r = random.Random(5)
    names = [None, "a", "b", "é", "Z", "\U0001F600", "ﬁ", "blank"]
    rows = [(i, " ".join(["w"] * r.choice([0, 1, 3, 40, 900])), r.choice(names[:4] + names)) for i in range(600)]
    rows = [(i, None if i % 97 == 0 else "" if s == "blank" else t, s) for i, t, s in rows]
    got = mixing.mix_sources(docs(rows), (3, 1, 2), share=1.5, max_epochs=2).collect()
    source = {i: s for i, _, s in rows}
    sizes = dict.fromkeys({s for _, _, s in rows}, 0)
    for i, t, s in rows:
        sizes[s] += len((t or "").split())
    want = plain_targets(sizes, (3, 1, 2), 1.5, 2)
    taken = dict.fromkeys(sizes, 0)
    assert len(got) == len(rows)
    for g in got:
        s = source[g.doc_id]
        assert g.source_size == sizes[s] and g.target == pytest.approx(want[s])
        assert 0 <= g.taken <= 2 * g["size"]
        taken[s] += g.taken
    for s in sizes:
        assert abs(taken[s] - want[s]) <= 0.5 + 1e-6
    again = mixing.mix_sources(docs(rows[::-1]), (3, 1, 2), share=1.5, max_epochs=2).collect()
    assert sorted(again) == sorted(got)


def test_repeated_documents_add_up_to_the_mix(docs):
    rows = [(i, " \n" + " ".join(f"w{j}" for j in range(i % 7 * 5)) + "\t", "ab"[i % 2]) for i in range(40)] + [(99, None, None)]
    table = docs(rows)
    mix = mixing.mix_sources(table, (1, 5), share=1.4)
    out = mixing.repeat_documents(table, mix)
    assert out.columns == table.columns
    words, text = {}, dict((r[0], r[1]) for r in rows)
    for d in out.collect():
        words[d.doc_id] = words.get(d.doc_id, 0) + len((d.text or "").split())
        assert d.text is None or text[d.doc_id].startswith(d.text)
    assert {m.doc_id: m.taken for m in mix.collect() if m.taken} == {i: n for i, n in words.items() if n}
    assert 99 in words


def test_empty_table(docs):
    assert mixing.mix_sources(docs([]), (3, 1, 2), 1.5).collect() == []

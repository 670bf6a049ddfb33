"""Repeated passages against copies planted in invented text."""

import random

from ledgerline.llm import passages


def build():
    r = random.Random(7)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7)))
    text = lambda n: [word() for _ in range(n)]
    shared = [text(51), text(80), text(300)]
    edited = list(shared[2])
    edited[100] = "changed"
    edited[150:152] = ["one", "more", "word"]
    del edited[220]
    rows = {i: text(r.choice([5, 60, 400])) for i in range(40)}  # clean documents
    rows[50] = text(30) + shared[0] + text(30)
    rows[51] = shared[0] + text(100)
    rows[52] = text(7) + shared[0]
    rows[53] = text(20) + shared[1] + text(9)
    rows[54] = text(90) + shared[1] + text(9) + shared[0] + text(3)
    rows[55] = text(40) + shared[2] + text(60)
    rows[56] = text(80) + edited + text(60)
    rows[57] = text(10) + shared[0][:30] + text(10)  # too short to count
    expected = {51: (0, 51), 52: (7, 58), 54: (90, 170), 56: (80, 80 + len(edited))}
    return [(i, "  ".join(w)) for i, w in rows.items()], expected


def test_finds_planted_passages_and_nothing_else(docs):
    rows, expected = build()
    found = passages.repeated_passages(docs(rows + [(90, None), (91, ""), (None, rows[-3][1])])).collect()
    by_doc = {}
    for f in found:
        by_doc.setdefault(f.doc_id, []).append((f.start_word, f.end_word, f.first_id))
        assert f.first_id < f.doc_id and f.similarity >= 0.8
    assert set(by_doc) == set(expected)
    for i, (start, end) in expected.items():
        assert any(abs(s - start) <= 2 and abs(e - end) <= 2 for s, e, _ in by_doc[i]), (i, by_doc[i])
    assert len(by_doc[54]) == 2


def test_removal_keeps_first_occurrences_and_clean_texts(docs):
    rows, _ = build()
    rows += [(80, rows[0][1] if len(rows[0][1].split()) >= 50 else rows[1][1]), (90, None), (91, ""), (None, "x")]
    table = docs(rows)
    out = passages.remove_passages(table, passages.repeated_passages(table))
    assert out.columns == table.columns
    left = {d.doc_id: d.text for d in out.collect()}
    changed = {i for i, t in rows if left.get(i, 0) != t}
    assert changed >= {51, 52, 54, 56} and changed <= {51, 52, 54, 56, 80}
    assert dict(rows)[51].split()[51:] == left[51].split()


def test_finds_passages_whose_parts_stand_alone_earlier(docs):
    r = random.Random(3)
    text = lambda n: ["".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(n)]
    rows, passages_at = [], {}
    for k in range(0, 200, 5):
        one, two = text(r.randint(27, 45)), text(r.randint(27, 45))
        rows += [(k, text(20) + one + text(20)), (k + 1, text(9) + two + text(30))]
        rows += [(k + 2, text(12) + one + two + text(15)), (k + 3, text(40) + one + two + text(3))]
        passages_at[k + 3] = (40, 40 + len(one + two))
    found = passages.repeated_passages(docs([(i, " ".join(w)) for i, w in rows])).collect()
    assert {f.doc_id for f in found} == set(passages_at)
    for i, (start, end) in passages_at.items():
        assert any(f.first_id == i - 1 and f.start_word <= start and f.end_word >= end for f in found if f.doc_id == i), i


def test_loose_version_does_not_hide_a_close_copy(docs):
    r = random.Random(5)
    text = lambda n: ["".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(n)]
    rows = []
    for k in range(0, 180, 3):
        passage, loose, at = text(80), [], 0
        while at < 80:  # an earlier version with so many words put in that it is no passage
            n = r.randint(15, 20)
            loose += passage[at : at + n] + text(r.randint(8, 10))
            at += n
        edited = passage[:40] + ["changed"] + passage[41:]
        rows += [(k, text(20) + loose + text(20)), (k + 1, text(20) + passage + text(20)), (k + 2, text(30) + edited + text(9))]
    found = passages.repeated_passages(docs([(i, " ".join(w)) for i, w in rows])).collect()
    # In these groups the loose version has most of the first occurrences, but not all.
    for k in (17, 48, 51, 52):
        assert any(f.first_id == 3 * k + 1 and f.start_word <= 31 and f.end_word >= 109 for f in found if f.doc_id == 3 * k + 2), k


def test_chains_skip_crossing_matches():
    found = passages.chains([0, 10, 20, 30, 40], [100, 110, 5, 130, 140])
    assert found[0] == [0, 1, 3, 4] and found[1] == [2]


def test_empty_table(docs):
    assert passages.repeated_passages(docs([])).collect() == []

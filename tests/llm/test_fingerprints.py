"""Fingerprints against exact similarities, and edits against plain string operations."""

import hashlib
import random

from pyspark.sql import functions as F

from ledgerline.llm import fingerprints


def shingles(text):
    w = (text or "").lower().split()
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def similarity(a, b):
    a, b = shingles(a), shingles(b)
    return 1.0 if a == b else len(a & b) / len(a | b)


def test_edits_and_estimates(docs):
    r = random.Random(2)
    base = [f"w{r.randrange(10**6)}" for _ in range(900)]
    rows = [(0, None), (1, ""), (2, "é"), (3, "two words"), (4, "Two  words"), (5, "\U0001F600ab c")]
    for i in range(6, 330):
        n = r.choice([3, 8, 60, 700])
        words = [w if r.random() > 0.02 else "edited" for w in base[:n]]
        rows.append((i * i, " ".join(words)))
    got = {g.doc_id: g for g in fingerprints.compare_edits(docs(rows[::-1])).collect()}
    assert len(got) == len(rows)
    errors = []
    for (i, text), (_, after) in zip(rows, rows[1:] + rows[:1]):
        text, after, g = text or "", after or "", got[i]
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert g.n_chars == len(text) and g.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        errors += [abs(g.near_edited - similarity(text, edited)), abs(g.near_next - similarity(text, after))]
        if edited == text:
            assert g.near_edited == 1 and g.fingerprint == g.edited_fingerprint
    assert sum(errors) / len(errors) < 0.04 and max(errors) < 0.3


def test_equal_texts_and_odd_tables(docs):
    table = docs([(1, "a b c d e f g"), (1, "a b c d e f g"), (None, "x"), (7, "A b c d e f  g"), (9, None)])
    found = fingerprints.fingerprint(table)
    assert found.count() == 5 and found.where("doc_id in (1, 7)").select("fingerprint").distinct().count() == 1
    assert found.where(F.col("fingerprint") == "-").count() == 1
    assert fingerprints.compare_edits(table).count() == 4
    assert fingerprints.compare_edits(docs([])).count() == 0
    one = fingerprints.compare_edits(docs([(5, "ab")])).collect()[0]
    assert one.edited_sha256 == hashlib.sha256(b"aa").hexdigest()

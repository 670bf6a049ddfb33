import random
import re
from collections import Counter, defaultdict

import pytest

from ledgerline.llm import collocations


def plain(rows, max_words, min_count, top, covered):
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\n\x0b\f\r]", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")):
            words = re.findall(r"[^ \t]+", piece)
            n[lang] += len(words)
            for k in range(1, max_words + 1):
                f[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, counts in f.items():
        found = {p: a for p, a in counts.items() if len(p) > 1 and a >= min_count}
        most = Counter()
        for p, a in found.items():
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    most[p[i : i + k]] = max(most[p[i : i + k]], a)
        best = []
        for p, a in found.items():
            if p in most and 100 * most[p] >= covered * a:
                continue
            score, _, l, r = min((1000000 * a * a // (counts[p[:k]] * counts[p[k:]]), k, counts[p[:k]], counts[p[k:]]) for k in range(1, len(p)))
            best.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, n[lang], -score))
    return out


@pytest.fixture
def texts(spark):
    return lambda rows: spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n int").repartition(5)


def some_texts():
    pick = random.Random(1)
    words = ["the", "The", "of", "a", "new", "york", "city", "é", "漢字", "new\tyork", "r s", "in the end"] + [f"w{i}" for i in range(40)]
    rows = [(pick.choice(["en", "de", None]), "".join(pick.choice(words) + pick.choice([" ", " ", "  ", ". ", "\n", ","]) for _ in range(pick.randrange(60)))) for _ in range(400)]
    return rows + [("en", None), ("en", ""), ("fr", "one"), ("fr", " .\n"), (None, "a b " * 3000)]


@pytest.mark.parametrize("max_words, min_count, top, covered", [(3, 5, 2000, 50), (2, 1, 30, 50), (4, 3, 10, 90)])
def test_equals_counting_every_phrase(texts, max_words, min_count, top, covered):
    rows = some_texts()
    got = [tuple(r) for r in collocations.collocations(texts(rows), max_words, min_count, top, covered).collect()]
    assert sorted(got) == sorted(plain(rows, max_words, min_count, top, covered))


def test_windows_cut_between_pieces_only(monkeypatch):
    cut = list(collocations._windows(collocations.np.frombuffer(b"ab cd.ef" * 9, collocations.np.uint8), collocations.np.array([0, 0, 8, 72])))
    assert cut == [(0, 72)]
    monkeypatch.setattr(collocations, "WINDOW_BYTES", 20)
    cut = list(collocations._windows(collocations.np.frombuffer(b"ab cd.ef" * 9, collocations.np.uint8), collocations.np.array([0, 0, 8, 72])))
    assert cut[0][0] == 0 and cut[-1][1] == 72 and len(cut) > 3 and all(a[1] == b[0] for a, b in zip(cut, cut[1:]))


def test_no_rows(texts):
    assert collocations.collocations(texts([])).collect() == []
    assert collocations.collocations(texts([("en", None)])).collect() == []

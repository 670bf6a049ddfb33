"""Token ids, counts and packing against the tokenizer library."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from ledgerline.llm import packing, tokens


@pytest.fixture(scope="module")
def tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    path = os.path.join(folder, "byte_bpe_50k.json")
    return path, Tokenizer.from_file(path)


def odd_texts(n):
    """Invented strings of white space, marks, digits, special tokens and letters of several scripts."""
    r = random.Random(n)
    parts = ["a", "B", "1", "\n", " ", " ", "'s", "'ll", "\t", "é", "!!", "$", "<|endoftext|>", "　", "\r\n", "́", "٣", "日本", "😀", "'", "\0", "_", "\x85"]
    return [None, "", "x" * 5000, " word" * 3000] + ["".join(r.choice(parts) for _ in range(r.randint(0, 12))) for _ in range(n)]


def test_ids_equal_the_library(tokenizer):
    path, library = tokenizer
    texts = odd_texts(4000)
    for text, ids in zip(texts, tokens.ByteBpe(path).ids(pa.array(texts))):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids, repr(text)


def test_counts_use_and_fill_the_cache(spark, docs, tokenizer, scratch):
    path, library = tokenizer
    texts = odd_texts(60)
    rows = [(i, t) for i, t in enumerate(texts + texts[:5])] + [(None, "only here"), (None, None)]
    want = sorted((len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for _, t in rows)
    cache = scratch + "/counts"
    for part in (rows[:30], rows, rows):
        got = tokens.count_tokens(docs(part), path, cache)
        assert got.count() == len(part)
    assert sorted((g.n_bytes, g.n_tokens) for g in got.collect()) == want
    stored = spark.read.parquet(cache)
    assert stored.count() == stored.select("digest").distinct().count() == len({t or "" for _, t in rows})
    assert tokens.count_tokens(docs([]), path, scratch + "/none").count() == 0


def test_packing_keeps_every_token_once(docs, tokenizer):
    path, library = tokenizer
    rows = [(i, t) for i, t in enumerate(odd_texts(200))] + [(3, "again"), (3, "again"), (None, "no id")]
    got = packing.pack_sequences(docs(rows), path, capacity=64, end_id=2, max_documents=9).collect()
    whole = {}
    for i, t in rows:
        ids = np.array(library.encode(t or "", add_special_tokens=False).ids + [2], "<u4")
        cut = len(ids) % 64 or 64
        for k, piece in enumerate([ids[:cut], *np.split(ids[cut:], range(64, len(ids) - cut, 64))] if len(ids) > cut else [ids]):
            key = (i, k, 0 if k == 0 else cut + 64 * (k - 1), len(piece), zlib.crc32(piece.tobytes()))
            whole[key] = whole.get(key, 0) + 1
    sequences = {}
    for g in got:
        whole[tuple(g[:5])] -= 1
        sequences.setdefault(g.sequence_id, []).append((g.offset, g.length))
    assert not any(whole.values())
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64 and len(places) <= 9
    assert len(sequences) <= 1.1 * sum(g.length for g in got) / 64 + 1
    assert packing.pack_sequences(docs([]), path).count() == 0


def test_best_fit_respects_every_capacity():
    r = np.random.default_rng(1)
    items = np.c_[r.integers(1, 100, 500), np.ones(500), r.integers(1, 60, 500)].astype(float)
    capacity = np.array([100.0, 4.0, 80.0])
    bins = packing.best_fit(items, capacity, np.array([1.0, 0.1, 0.1]))
    for b in np.unique(bins):
        assert (items[bins == b].sum(0) <= capacity).all()
    assert len(np.unique(bins)) <= 1.15 * (items.sum(0) / capacity).max()

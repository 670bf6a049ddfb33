import base64
import os

import pytest
import tiktoken

from ledgerline.llm import byte_pairs
from ledgerline.llm.tokens import PIECES


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.tiktoken")


TEXTS = ["", None, "it's a test", "a  b   c \n\n d\t e ", "ÀÉ漢字 🙂👍🏽  x", "<|endoftext|> stays text", "x" * 3000, " " * 3000 + "y", "a.b,c 12345 ½\r\n",
         "\x00\x1c a\x1c b", "same", "same"]


def test_ids_equal_the_library_and_decode_to_the_same_bytes(spark, docs, ranks):
    with open(ranks, "rb") as f:
        table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f)}
    plain = tiktoken.Encoding("plain", pat_str=PIECES, mergeable_ranks=table, special_tokens={})
    rows = docs(list(enumerate(TEXTS))).withColumnRenamed("lang", "ids").withColumnRenamed("source", "bytes")
    encoded = byte_pairs.encode_texts(rows, ranks)
    got = {r["doc_id"]: r for r in byte_pairs.decode_ids(encoded, ranks).collect()}
    assert len(got) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert byte_pairs.unpacked(got[i]["ids"]) == plain.encode_ordinary(text or "")
        assert bytes(got[i]["bytes"]) == (text or "").encode()


def test_long_texts_are_cut_only_where_ids_stay_the_same(ranks):
    encoding = byte_pairs.load(ranks)
    text = "".join(f"{'  ' if i % 7 else ' '}w{i}'s\n\n x  y\x1c {'long' * (i % 50)}" for i in range(2000))
    cut = list(byte_pairs.parts(text, 100))
    assert len(cut) > 100 and "".join(cut) == text
    assert [i for part in cut for i in encoding.encode_ordinary(part)] == encoding.encode_ordinary(text)
    assert list(byte_pairs.parts("x" * 1000, 100)) == ["x" * 1000]


def test_no_rows(docs, ranks):
    assert byte_pairs.decode_ids(byte_pairs.encode_texts(docs([]), ranks), ranks).collect() == []

"""Language detection on held-out documents, and odd input."""

import pyarrow as pa
from conftest import data_dir
from pyspark.sql import functions as F

from ledgerline.llm import language, queries


def test_held_out_accuracy(spark):
    root = data_dir("sf0.1")
    found = queries.document_languages(spark, root)
    truth = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "lang")
    right = found.where("held_out and lang_pred <> 'und'").join(truth, "doc_id").where("lang is not null").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.98


def test_backs_off_from_words_to_shorter_grams(docs):
    rows = [(i, "the house and the garden" if i % 2 else "das haus und der garten") for i in range(20)]
    table = docs(rows).withColumn("lang", F.when(F.col("doc_id") % 2 == 1, "en").otherwise("de"))
    model = language.fit(table)
    # The last two hold unknown words only.
    assert language.predict(model, pa.array(["the house", "Haus!", "housed", "gartens"]))[0] == ["en", "de", "en", "de"]
    odd = docs([(1, None), (2, ""), (3, "12 !! _"), (4, "Ж"), (None, "the the"), (5, "das " * 5000)])
    got = {g.doc_id: (g.lang_pred, g.score) for g in language.detect(odd, model).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0)
    assert got[4][0] in ("de", "en") and got[None][0] == "en" and got[5][0] == "de"
    assert all(0 <= s <= 1 for _, s in got.values())
    nothing = language.fit(docs([]))
    assert {g.lang_pred for g in language.detect(odd, nothing).collect()} == {"und"}

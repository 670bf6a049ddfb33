"""Quality scores on held-out labels, and odd input."""

from conftest import data_dir
from pyspark.sql import functions as F

from ledgerline.llm import quality, queries


def test_held_out_accuracy(spark):
    root = data_dir("sf0.1")
    scores = queries.quality_scores(spark, root)
    tested = scores.where("held_out").join(spark.read.parquet(f"{root}/labels.parquet"), "doc_id").where("quality is not null")
    right = tested.groupBy("quality").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int")).alias("right")).collect()
    right = {r.quality: r.right for r in right}
    assert right[1] > 0.97 and right[0] > 0.85


def test_odd_rows(spark, docs):
    rows = [(i, "plain words in a row " * 5 if i % 2 else "$$$ !!! ### " * 9) for i in range(60)] + [(100, None), (101, ""), (None, "x"), (5, "again")]
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(3, None), (None, 1), (7, 1)], "doc_id bigint, quality int")
    table = docs(rows)
    model = quality.fit(table, labels, "quality")
    got = quality.score(table, model).collect()
    assert len(got) == len(rows) and all(0 <= g.score <= 1 for g in got)
    assert all((g.score >= 0.5) == bool(g.doc_id % 2) for g in got if g.doc_id is not None and 5 < g.doc_id < 60)
    kept = quality.keep_good(table, model)
    assert kept.columns == table.columns and kept.where("doc_id = 7").count() == 1 and kept.where("doc_id = 8").count() == 0
    one_class = quality.fit(table, labels.where("quality = 1"), "quality")
    assert all(g.score > 0.99 for g in quality.score(table, one_class).collect())
    none = quality.fit(docs([]), labels.limit(0), "quality")
    assert {g.score for g in quality.score(table, none).collect()} == {0.5}
    assert quality.score(docs([]), model).count() == 0
